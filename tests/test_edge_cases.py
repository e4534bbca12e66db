"""Hand-worked edge cases for the column functions and the listening operators.

Listeners, songs and titles here are made up for the tests.
"""

from __future__ import annotations

from tunelens.functions.cohorts import age_band, gender_exact, gender_prefix
from tunelens.functions.text import trim_control, unwrap
from tunelens.operators import listening as L
from tunelens.operators import titles as T


def values(df):
    return [r[0] for r in df.collect()]


def test_unwrap_and_trim_control(spark):
    df = spark.createDataFrame([("b'Ann'",), ("b''",), ("Hello",)], "v string")
    assert values(df.select(unwrap("v"))) == ["Ann", "", "ll"]
    df = spark.createDataFrame([("\t a\x00",), ("\x00\x1f",)], "v string")
    assert values(df.select(trim_control("v"))) == ["a", ""]


def test_gender_matching(spark):
    df = spark.createDataFrame([("male",), ("male_x",), ("Male",), ("female",), (None,), (" female",)], "gender string")
    assert values(df.select(gender_prefix().expr)) == ["male", "male", None, "female", None, None]
    assert values(df.select(gender_exact().expr)) == ["male", None, None, "female", None, None]


def test_age_bands(spark):
    ages = [-5, 0, 1, 25, 26, 50, 51, 100, 101, None]
    df = spark.createDataFrame([(a,) for a in ages], "bd int")
    got = values(df.select(age_band().expr))
    assert got == [None, None, "1-25", "1-25", "26-50", "26-50", "51-100", "51-100", None, None]


def frames(spark, plays, members, songs, info=None):
    p = spark.createDataFrame(plays, "msno string, song_id string, target int")
    m = spark.createDataFrame(members, "msno string, bd int, gender string")
    s = spark.createDataFrame(songs, "song_id string, genre_ids string, language double")
    if info is None:
        return p, m, s
    return p, m, s, spark.createDataFrame(info, "song_id string, name string")


def test_shares_count_null_genres(spark):
    p, m, s = frames(
        spark,
        [("u", "a", 0), ("u", "a2", 0), ("u", "b", 1), ("u", "n", 0)],
        [("u", 30, "female")],
        [("a", "a", 1.0), ("a2", "a", 1.0), ("b", "b", 1.0), ("n", None, 1.0)],
    )
    got = {(r.genre_ids, r.share) for r in L.cohort_share(p, m, s, {"cohort": gender_prefix()}, "genre_ids").collect()}
    assert got == {("a", 0.5), ("b", 0.25), (None, 0.25)}


def test_mean_age_weights_plays_and_ignores_unknown_ages(spark):
    p, m, s = frames(
        spark,
        [("x", "s", 0)] * 3 + [("y", "s", 0), ("z", "s", 0)],
        [("x", 20, "male"), ("y", 120, "male"), ("z", 0, "male")],
        [("s", "g", 1.0)],
    )
    assert L.mean_age(p, m, s).first()[0] == 45.0


def test_genre_diversity_and_empty_cohort(spark):
    p, m, s = frames(
        spark,
        [("u1", "a", 0), ("u1", "b", 0), ("u1", "n", 0), ("u2", "a", 0), ("u2", "b", 0), ("u2", "c", 0)],
        [("u1", 30, "male"), ("u2", 40, "male")],
        [("a", "a", 1.0), ("b", "b", 1.0), ("c", "c", 1.0), ("n", None, 1.0)],
    )
    per = {r.msno: r.n_genres for r in L.genres_per_listener(p, m, s, gender_exact()).collect()}
    assert per == {"u1": 2, "u2": 3}
    got = {r.cohort: (r.over_2, r.over_3) for r in L.diverse_listeners(p, m, s, gender_exact()).collect()}
    assert got == {"male": (1, 0), "female": (0, 0)}
    assert {r.cohort: r.plays for r in L.cohort_plays(p, m, s, gender_prefix()).collect()} == {"male": 6, "female": 0}


def test_title_words_are_raw(spark):
    p, m, s, info = frames(
        spark,
        [("u", "go", 0), ("u", "go", 0), ("u", "dont", 0), ("u", "orphan", 0)],
        [("u", 30, "female")],
        [("go", "g", 1.0), ("dont", "g", 1.0)],
        [("go", "Go  go"), ("dont", "Don't"), ("orphan", "Lost")],
    )
    got = {(r.word, r.occurrences) for r in T.title_word_counts(p, m, s, info, gender_exact()).collect()}
    assert got == {("Go", 2), ("go", 2), ("", 2)}


def test_titled_listens_need_a_songs_row(spark):
    p, m, s, info = frames(
        spark,
        [("u", "a", 0), ("u", "b", 0)],
        [("u", 30, "female")],
        [("a", "g", 1.0), ("a", "h", 2.0)],
        [("a", "Song A"), ("b", "Song B")],
    )
    got = sorted(tuple(r) for r in L.titled_listens(p, m, s, info).collect())
    assert got == [("Song A", 30, "female"), ("Song A", 30, "female")]
