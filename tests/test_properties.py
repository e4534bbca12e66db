"""Properties on small generated inputs, checked against brute-force pandas versions.

The listeners, songs and plays below are made up for the tests: few keys, repeated dimension
rows, nulls and out-of-band ages, so that joins multiply and cohorts are sometimes empty.
"""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tunelens.functions.cohorts import age_band, gender_exact, gender_prefix
from tunelens.operators import catalog as C
from tunelens.operators import listening as L

MSNO = st.sampled_from(["u1", "u2", "u3", "u4", None])
SONG = st.sampled_from(["s1", "s2", "s3", None])
GENDER = st.sampled_from(["male", "female", "male_x", "Female", " female", None])
AGE = st.sampled_from([-5, 0, 1, 25, 26, 50, 51, 100, 101, 1000, None])
GENRE = st.sampled_from(["465", "458", "465|458", None])
LANG = st.sampled_from([3.0, -1.0, None])

plays_st = st.lists(st.tuples(MSNO, SONG, st.sampled_from([0, 1, None])), min_size=0, max_size=30)
members_st = st.lists(st.tuples(MSNO, AGE, GENDER), min_size=0, max_size=6)
songs_st = st.lists(st.tuples(SONG, GENRE, LANG), min_size=0, max_size=5)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def frames(spark, plays, members, songs, partitions=3):
    p = spark.createDataFrame(plays, "msno string, song_id string, target int").repartition(partitions)
    m = spark.createDataFrame(members, "msno string, bd int, gender string")
    s = spark.createDataFrame(songs, "song_id string, genre_ids string, language double")
    return p, m, s


def brute_listens(plays, members, songs) -> pd.DataFrame:
    p = pd.DataFrame(plays, columns=["msno", "song_id", "target"]).dropna(subset=["msno", "song_id"])
    m = pd.DataFrame(members, columns=["msno", "bd", "gender"]).dropna(subset=["msno"])
    s = pd.DataFrame(songs, columns=["song_id", "genre_ids", "language"]).dropna(subset=["song_id"])
    return p.merge(m, on="msno").merge(s, on="song_id")


def prefix(g):
    if not isinstance(g, str):
        return None
    return "female" if g.startswith("female") else "male" if g.startswith("male") else None


def band(bd):
    if bd is None or pd.isna(bd):
        return None
    for lo, hi in ((0, 25), (25, 50), (50, 100)):
        if lo < bd <= hi:
            return f"{lo + 1}-{hi}"
    return None


def key(v):
    return "<null>" if v is None or (isinstance(v, float) and pd.isna(v)) else v


@SETTINGS
@given(plays_st, members_st, songs_st)
def test_genre_shares_equal_brute_force(spark, plays, members, songs):
    p, m, s = frames(spark, plays, members, songs)
    got = {(r.cohort, key(r.genre_ids)): (r.plays, r.share) for r in L.cohort_share(p, m, s, {"cohort": gender_prefix()}, "genre_ids").collect()}
    rows = brute_listens(plays, members, songs)
    rows["cohort"] = rows["gender"].map(prefix)
    rows = rows.dropna(subset=["cohort"])
    want = {}
    for cohort, part in rows.groupby("cohort"):
        counts = part["genre_ids"].map(key).value_counts()
        for g, n in counts.items():
            want[(cohort, g)] = (int(n), n / len(part))
    assert got.keys() == want.keys()
    for k, (n, share) in want.items():
        assert got[k][0] == n and abs(got[k][1] - share) < 1e-12
    for cohort in {c for c, _ in got}:
        assert abs(sum(v[1] for (c, _), v in got.items() if c == cohort) - 1) < 1e-9


@SETTINGS
@given(plays_st, members_st, songs_st)
def test_band_plays_and_mean_age_equal_brute_force(spark, plays, members, songs):
    p, m, s = frames(spark, plays, members, songs)
    rows = brute_listens(plays, members, songs)
    bands = rows["bd"].map(band)
    got = dict((r.cohort, r.plays) for r in L.cohort_plays(p, m, s, age_band()).collect())
    assert got == {b: int((bands == b).sum()) for b in ("1-25", "26-50", "51-100")}
    mean = L.mean_age(p, m, s).first()[0]
    aged = rows["bd"].dropna()
    aged = aged[aged > 0]
    assert (mean is None and aged.empty) or abs(mean - aged.mean()) < 1e-9


@SETTINGS
@given(plays_st, members_st, songs_st)
def test_diverse_listeners_laws(spark, plays, members, songs):
    p, m, s = frames(spark, plays, members, songs)
    rows = brute_listens(plays, members, songs)
    rows = rows[rows["gender"].isin(["male", "female"])]
    n = rows.groupby(["gender", "msno"])["genre_ids"].nunique()
    got = {r.cohort: (r.over_2, r.over_3) for r in L.diverse_listeners(p, m, s, gender_exact()).collect()}
    for cohort in ("male", "female"):
        sub = n[n.index.get_level_values(0) == cohort] if len(n) else n
        assert got[cohort] == (int((sub > 2).sum()), int((sub > 3).sum()))
        assert got[cohort][1] <= got[cohort][0]


@SETTINGS
@given(plays_st, members_st, songs_st, st.integers(min_value=1, max_value=5))
def test_results_do_not_depend_on_partitioning(spark, plays, members, songs, parts):
    a = L.cohort_listeners(*frames(spark, plays, members, songs, 1), gender_prefix()).collect()
    b = L.cohort_listeners(*frames(spark, plays, members, songs, parts), gender_prefix()).collect()
    assert a == b


LINE = st.text(alphabet=st.sampled_from(["a", "b", ",", " ", "é"]), max_size=8)


@SETTINGS
@given(st.lists(LINE, max_size=20))
def test_pair_dedup_is_idempotent(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    pairs = C.distinct_pairs(df)
    again = C.distinct_pairs(pairs.where("songtitle <> ''").select(F.concat_ws(",", "songid", "songtitle").alias("value")))
    nonempty = sorted(tuple(r) for r in pairs.where("songtitle <> ''").collect())
    assert sorted(tuple(r) for r in again.collect()) == nonempty
    assert len(C.malformed_pairs(df).collect()) + sum(1 for v in lines if len(v.rstrip(",").split(",")) >= 2 and v.rstrip(",") != "") == len(lines)
