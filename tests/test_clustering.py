"""Clustering reports: exact label index and vectors, k-means checked by its defining laws.

The small popularity column in the tie test is made up for the test.
"""

from __future__ import annotations

import numpy as np
import pytest
from support import assert_same_rows, duck_for, duck_rows, spark_rows

from tunelens.operators import clustering as K
from tunelens.plans import clustering as P
from tunelens.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_label_index_and_vectors_match_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    con = duck_for(tables_dir)
    assert_same_rows(spark_rows(P.hotness_label_index(spark, tables_dir)), duck_rows(con, P.HOTNESS_LABEL_INDEX_SQL))
    assert_same_rows(
        spark_rows(P.audio_feature_vectors(spark, tables_dir)), duck_rows(con, P.AUDIO_FEATURE_VECTORS_SQL)
    )


def test_label_ties_sort_as_text(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (2.0,), (10.0,)], "Hotttness double")
    got = dict((h, label) for h, _, label in spark_rows(K.index_label(df)))
    assert got == {3.0: 0.0, 10.0: 1.0, 2.0: 2.0}


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_kmeans_is_a_converged_optimum(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    vectors, assignments = P._run(spark, tables_dir)
    points = {r[0]: np.array(r[2]) for r in K.feature_arrays(vectors).collect()}
    assigned = {r[0]: r[2] for r in assignments.collect()}
    centres = sorted(tuple(r) for r in K.cluster_centroids(assignments).collect())
    assert [c[0] for c in centres] == list(range(len(centres))) and len(centres) == 4
    assert sum(c[1] for c in centres) == len(points)
    coords = [tuple(c[2:]) for c in centres]
    assert coords == sorted(coords)
    C = np.array(coords)
    for t, x in points.items():
        d = ((C - x) ** 2).sum(axis=1)
        assert d[assigned[t]] <= d.min() * (1 + 1e-9) + 1e-9
    for cid in range(4):
        members = np.array([points[t] for t, c in assigned.items() if c == cid])
        assert np.allclose(members.mean(axis=0), C[cid], rtol=1e-6)


def test_mismatch_reports_agree(spark, sf_dir):
    rate = spark_rows(P.cluster_mismatch_rate(spark, sf_dir))[0]
    tracks = spark_rows(P.mismatched_tracks(spark, sf_dir))
    cross = spark_rows(P.cluster_label_agreement(spark, sf_dir))
    mismatches, total, r = rate
    assert mismatches == len(tracks) and total == sum(n for _, _, n in cross)
    assert abs(r - mismatches / total) < 1e-6
    assert mismatches >= sum(n for label, _, n in cross if label >= 4)


def test_k_sweep(spark, sf_dir):
    rows = spark_rows(P.kmeans_k_sweep(spark, sf_dir))
    assert [r[0] for r in rows] == list(range(2, 9))
    assert all(r[1] == r[0] and r[2] > 0 for r in rows)


def test_k_sweep_cost_matches_brute_force(spark, sf_dir):
    vectors, assignments = P._run(spark, sf_dir)
    points = {r[0]: np.array(r[2]) for r in K.feature_arrays(vectors).collect()}
    centres = {r[0]: np.array(r[2:]) for r in K.cluster_centroids(assignments).collect()}
    cost = sum(float(((points[t] - centres[c]) ** 2).sum()) for t, _, c, _ in assignments.collect())
    sweep = {r[0]: r[2] for r in P.kmeans_k_sweep(spark, sf_dir, ks=range(4, 5)).collect()}
    assert abs(sweep[4] - cost) <= 1e-6 * cost


def test_unfinished_clustering_is_an_error(spark, sf_dir):
    tracks = read_table(spark, sf_dir, "audio_features")
    vectors = K.assemble_features(K.complete_rows(tracks), K.index_label(tracks))
    with pytest.raises(RuntimeError, match="did not converge"):
        K.fit_clusters(vectors, max_iter=2)
