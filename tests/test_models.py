"""Models: regression against numpy, segments and recommendations by their laws, predictions on later plays.

The tracks of the degenerate regressions are made up for the test.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from support import duck_for

from tunelens.operators.clustering import AUDIO_FEATURES, fit_clusters
from tunelens.operators.regression import linear_fit
from tunelens.operators.taste import taste_vectors
from tunelens.plans import listening
from tunelens.plans import models as P


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_regression_matches_least_squares(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    columns = ", ".join(["Hotttness", *AUDIO_FEATURES])
    rows = np.array(duck_for(tables_dir).execute(f"SELECT {columns} FROM audio_features").fetchall(), float)
    rows = rows[np.isfinite(rows).all(axis=1)]
    x, y = np.column_stack([np.ones(len(rows)), rows[:, 1:]]), rows[:, 0]
    weights = np.linalg.lstsq(x, y, rcond=None)[0]
    error = ((y - x @ weights) ** 2).sum()
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * error / (len(y) - 7))
    found = P.popularity_audio_regression(spark, tables_dir).collect()
    assert [r.term for r in found] == ["intercept", *AUDIO_FEATURES]
    assert np.allclose([r.coefficient for r in found], weights, rtol=1e-6, atol=1e-9)
    assert np.allclose([r.standard_error for r in found], errors, rtol=1e-6)
    assert np.allclose([r.r_squared for r in found], 1 - error / ((y - y.mean()) ** 2).sum(), atol=1e-9)


def test_regression_without_a_unique_fit(spark):
    same = spark.createDataFrame([(float(i), float(i % 7), 2.0 * (i % 7)) for i in range(30)], "y double, a double, b double")
    for df, measures in ((same, ["a", "b"]), (same.where("y < 2"), ["a"]), (same.withColumn("y", same.y * 0), ["a"])):
        assert all(r[1:] == (None, None, None) for r in linear_fit(df, "y", measures).collect())


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_segments_are_a_converged_optimum(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    shares = defaultdict(dict)
    for r in listening.listener_genre_affinity(spark, tables_dir).collect():
        shares[r.msno][r.genre_ids] = r.share
    found = {r.msno: r.segment for r in P.listener_taste_segments(spark, tables_dir).collect()}
    assert found.keys() == shares.keys()
    genres = {g: i for i, g in enumerate({g for s in shares.values() for g in s})}
    listeners = sorted(shares)
    points = np.zeros((len(listeners), len(genres)))
    for i, m in enumerate(listeners):
        for g, share in shares[m].items():
            points[i, genres[g]] = share
    segment = np.array([found[m] for m in listeners])
    sizes = np.bincount(segment)
    assert len(sizes) == min(4, len(np.unique(points, axis=0))) and (np.diff(sizes) <= 0).all() and sizes.all()
    means = np.array([points[segment == s].mean(axis=0) for s in range(len(sizes))])
    distances = ((points[:, None] - means) ** 2).sum(axis=2)
    assert (distances[np.arange(len(points)), segment] <= distances.min(axis=1) + 1e-6).all()
    profiles = spark.table("taste_segment_profiles").groupBy("segment").sum("mean_share").collect()
    assert all(r[1] == pytest.approx(1) for r in profiles) and len(profiles) == len(sizes)


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_recommendations_are_new_to_the_listener(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    heard = set(duck_for(tables_dir).execute("SELECT DISTINCT msno, song_id FROM plays").fetchall())
    by_listener = defaultdict(list)
    for r in P.song_recommendations(spark, tables_dir).collect():
        assert (r.msno, r.song_id) not in heard
        by_listener[r.msno].append((r["rank"], -r.listeners, r.song_id))
    for songs in by_listener.values():
        songs.sort()
        assert [s[0] for s in songs] == list(range(1, len(songs) + 1)) and len(songs) <= 10
        assert [s[1:] for s in songs] == sorted(s[1:] for s in songs)
    assert by_listener


@pytest.mark.parametrize("scale", [1e-6, 1.0, 1e6])
def test_centres_rest_when_only_rounding_moves_them(spark, scale):
    points = [(Vectors.dense(scale * (i % 10), scale * (i % 7)),) for i in range(1000)]
    model = fit_clusters(spark.createDataFrame(points, ["features"]), k=2).model
    # Sums in another order differ by about 1e-16 of a value; one row among 1000 moves a centre by about 1e-3.
    assert 1e-13 * scale < model.getTol() < 1e-6 * scale


def test_taste_vectors_hold_only_a_listeners_own_genres(spark):
    rows = [("a", "1", 0.25), ("a", None, 0.75), ("b", "2", 1.0)]
    vectors = taste_vectors(spark.createDataFrame(rows, "msno string, genre_ids string, share double"))
    found = {r.msno: r.features for r in vectors.collect()}
    assert {m: sorted(v.values) for m, v in found.items()} == {"a": [0.25, 0.75], "b": [1.0]}
    assert found["a"].dot(found["b"]) == 0 and found["a"].size == 3
    # No listener is laid out over the genres of all others.
    assert "sequence(" not in vectors._jdf.queryExecution().optimizedPlan().toString()


def test_repeat_predictions_beat_the_mean(spark, sf_dir):
    from pyspark.ml import PipelineModel

    con, day = duck_for(sf_dir), "CAST(played_at AS DATE)"
    last = f"(SELECT max({day}) FROM plays) - 13"
    mean = con.execute(f"SELECT avg(target) FROM plays WHERE {day} < {last}").fetchone()[0]
    rows = P.repeat_listen_predictions(spark, sf_dir).collect()
    assert len(rows) == con.execute(f"SELECT count(*) FROM plays WHERE {day} >= {last}").fetchone()[0]

    def loss(chances):
        return -sum(math.log(p if r.target else 1 - p) for r, p in zip(rows, chances, strict=True)) / len(rows)

    assert loss([r.probability for r in rows]) < loss([mean] * len(rows)) - 0.005
    assert PipelineModel.load(spark.table("repeat_listen_model").first()[0])


def test_repeat_predictions_on_odd_tables(spark, odd_dir):
    assert all(0 < r.probability < 1 for r in P.repeat_listen_predictions(spark, odd_dir).collect())
