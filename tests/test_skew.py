"""Hot-key joins give the same rows as plain joins, whichever way the hot keys are spread.

Keys and rows built inside these tests are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

from tunelens.operators import skew


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_hot_keys_finds_the_heavy_key(spark):
    # Made-up plays: one song holds half of them.
    data = [("hot", i) for i in range(3000)] + [(f"s{i}", i) for i in range(3000)]
    df = spark.createDataFrame(data, "song_id string, n int")
    assert skew.hot_keys(df, "song_id", fraction=0.5) == ["hot"]


def test_split_join_matches_plain_join_both_ways(spark):
    large = spark.createDataFrame(
        [("hot", i) for i in range(500)] + [("k1", 1), ("k2", 2), (None, 3)], "key string, a int"
    )
    other = spark.createDataFrame([("hot", "x"), ("hot", "y"), ("k1", "z"), (None, "w")], "key string, b string")
    plain = rows(large.join(other, "key"))
    assert rows(skew.split_join(large, other, "key", ["hot"], ["a"])) == plain
    assert rows(skew.split_join(large, other, "key", ["hot"], ["a"], buckets=7)) == plain
    assert rows(skew.split_join(large, other, "key", [], ["a"])) == plain


def test_listens_with_forced_hot_keys_match_sql(spark, sf_dir):
    from support import assert_same_rows, duck_for, duck_rows, spark_rows

    from tunelens.operators import listening as L
    from tunelens.plans import listening as P
    from tunelens.sources.tables import read_tables

    plays, members, songs = read_tables(spark, sf_dir, "plays", "members", "songs")
    hot_songs = skew.hot_keys(plays, "song_id", fraction=1.0)
    hot_listeners = skew.hot_keys(plays, "msno", share=0.01, fraction=1.0)
    assert hot_songs and hot_listeners
    got = L.listens(plays, members, songs, hot_listeners=hot_listeners, hot_songs=hot_songs)
    assert_same_rows(spark_rows(got), duck_rows(duck_for(sf_dir), P.LISTENS_SQL))


def test_title_locations_with_forced_hot_titles_match_sql(spark, sf_dir):
    from support import assert_same_rows, duck_for, duck_rows, spark_rows

    from tunelens.operators import catalog as C
    from tunelens.plans import catalog as P

    titles, genres, audio = P.title_table(spark, sf_dir), P.genre_table(spark, sf_dir), P.audio_table(spark, sf_dir)
    keyed = C.title_genres(titles, genres).withColumn("_key", C.lower_text("songtitle"))
    hot = skew.hot_keys(keyed, "_key", share=0.005, fraction=1.0)
    assert hot
    expected = duck_rows(duck_for(sf_dir), P.TITLE_GENRE_LOCATIONS_SQL)
    got = C.title_genre_locations(titles, genres, audio, hot_titles=hot)
    assert_same_rows(spark_rows(got), expected)


def test_hot_keys_for_several_columns(spark):
    # Made-up plays: one song holds half of them, one listener a third.
    data = [(f"u{i % 3 if i % 3 else 0}" if i % 3 == 0 else f"u{i}", "hot" if i % 2 == 0 else f"s{i}") for i in range(6000)]
    df = spark.createDataFrame(data, "msno string, song_id string")
    hot = skew.hot_keys_for(df, ["msno", "song_id"], fraction=0.5)
    assert hot == {"msno": ["u0"], "song_id": ["hot"]}


def test_hot_keys_leave_one_scan_of_plays_and_spread_their_rows(spark, sf_dir):
    from pyspark.sql import functions as F

    from tunelens.operators import listening as L
    from tunelens.sources.tables import read_tables

    plays, members, songs, info = read_tables(spark, sf_dir, "plays", "members", "songs", "song_info")
    hot = skew.hot_keys_for(plays, ["msno", "song_id"], fraction=1.0)
    keys = {"hot_listeners": hot["msno"], "hot_songs": hot["song_id"]}
    assert all(keys.values())
    for joined in (L.listens(plays, members, songs, **keys), L.titled_listens(plays, members, songs, info, **keys)):
        plan = joined._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("played_at") and len(plays.inputFiles()) == 1
        scans = joined._jdf.queryExecution().executedPlan().toString().count("plays.parquet")
        assert scans == 1
    song = plays.where(F.col("song_id") == hot["song_id"][0]).select("*", *L._spread(plays, ["any"]))
    assert song.select(F.pmod(L.SPREAD, F.lit(skew.SALT_BUCKETS))).distinct().count() > skew.SALT_BUCKETS // 2


def test_titled_listens_move_short_ids_and_no_titles_with_the_plays(spark):
    from support import assert_same_rows, spark_rows

    from tunelens.operators.listening import titled_listens

    plays = spark.createDataFrame([("u", "s"), ("u", "s"), ("u", "t"), (None, "s"), ("v", None)], "msno string, song_id string")
    members = spark.createDataFrame([("u", 20, "male"), ("u", 21, None), (None, 1, "x")], "msno string, bd int, gender string")
    songs = spark.createDataFrame([("s",), ("s",), (None,)], "song_id string")
    info = spark.createDataFrame([("s", "Song"), ("t", "No song"), (None, "None")], "song_id string, name string")
    for hot in ([], ["s"]):
        rows = titled_listens(plays, members, songs, info, hot_songs=hot, hot_listeners=["u"] if hot else [])
        assert_same_rows(spark_rows(rows), [("Song", 20, "male"), ("Song", 21, None)] * 4)
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("unhex(md5(") >= 4
