"""Catalog jobs against their SQL statements, plus hand-built edge cases.

The raw lines, ids, titles and artists built inside these tests are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from support import assert_same_rows, duck_for, duck_rows, spark_rows

from tunelens.operators import catalog as C
from tunelens.plans import catalog as P

CASES = [
    (P.dedup_title_pairs, P.DEDUP_TITLE_PAIRS_SQL),
    (P.malformed_pair_lines, P.MALFORMED_PAIR_LINES_SQL),
    (P.incremental_title_pairs_merge, P.DEDUP_TITLE_PAIRS_SQL),
    (P.clean_song_records, P.CLEAN_SONG_RECORDS_SQL),
    (P.clean_song_records_with_title, P.CLEAN_SONG_RECORDS_WITH_TITLE_SQL),
    (P.malformed_song_lines, P.MALFORMED_SONG_LINES_SQL),
    (P.title_table, P.TITLE_TABLE_SQL),
    (P.genre_table, P.GENRE_TABLE_SQL),
    (P.audio_table, P.AUDIO_TABLE_SQL),
    (P.title_genres, P.TITLE_GENRES_SQL),
    (P.title_genres_export, P.TITLE_GENRES_SQL),
    (P.title_genre_locations, P.TITLE_GENRE_LOCATIONS_SQL),
    (P.catalog_build_from_raw, P.CATALOG_BUILD_FROM_RAW_SQL),
    (P.song_master_catalog, P.SONG_MASTER_CATALOG_SQL),
    (P.catalog_change_feed, P.CATALOG_CHANGE_FEED_SQL),
]


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(spark_rows(job(spark, tables_dir)), duck_rows(duck_for(tables_dir), sql))


def lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_split_fields_drops_trailing_empty_fields(spark):
    from tunelens.functions.text import split_fields

    got = [r[0] for r in lines(spark, "a,b,,", "a,,c", "a,", ",,", "").select(split_fields("value")).collect()]
    assert got == [["a", "b"], ["a", "", "c"], ["a"], [], []]


def test_distinct_pairs_edge_cases(spark):
    df = lines(spark, "s1,x,1", "s1,x,2", "s2,,3", "s3,", "S1,,1999")
    assert sorted(spark_rows(C.distinct_pairs(df))) == [("S1", ""), ("s1", "x"), ("s2", "")]
    assert spark_rows(C.malformed_pairs(df)) == [("s3,", 1)]
    with pytest.raises(Exception, match="malformed pair line"):
        C.distinct_pairs(df, on_malformed="error").collect()


def test_pair_output_is_sorted_by_bytes(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="pairs-"), "out")
    job = P.run_pair_cleaning(lines(spark, "a,1", "a b,1", "b,é", "b,z", "x"), out, single_file=True)
    assert job.malformed == 1
    files = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in files)
    assert text.splitlines() == ["a b,1", "a,1", "b,z", "b,é"]


SONG = "0,0,0,0,0,b' Ann ',1.5,b'Oslo',2.5,0,200,5,0.7,120,4,0.9"


def test_clean_song_records_edge_cases(spark):
    f = SONG.split(",")
    empty6 = ",".join(f[:6] + [""] + f[7:])
    wrapped_empty7 = ",".join(f[:7] + ["b''"] + f[8:])
    empty15 = ",".join(f[:15] + [""])
    df = lines(spark, SONG, empty6, wrapped_empty7, empty15)
    got = sorted(spark_rows(C.clean_song_records(df)))
    assert got == [
        ("Ann", "1.5", "", "2.5", "200", "5", "0.7", "120", "4", "0.9"),
        ("Ann", "1.5", "Oslo", "2.5", "200", "5", "0.7", "120", "4", "0.9"),
    ]
    assert spark_rows(C.malformed_song_lines(df)) == [(empty15, "short record")]


def test_delimited_table_rules(spark):
    from tunelens.sources.schemas import SONG_GENRES
    from tunelens.sources.text import delimited_table

    df = lines(spark, r"b,\N,", "c,zz,w,extra", "d", "e,-12,x", "f,99999999999,y", "g,+3,z", "h,12.0,")
    got = spark_rows(delimited_table(df, SONG_GENRES))
    assert got == [
        ("b", None, ""),
        ("c", None, "w"),
        ("d", None, None),
        ("e", -12, "x"),
        ("f", None, "y"),
        ("g", None, "z"),
        ("h", None, ""),
    ]


def test_title_match_ignores_case_not_blanks(spark):
    titles = spark.createDataFrame([("s1", "Home")], "songid string, songtitle string")
    genres = spark.createDataFrame([("s1", 3, "A")], "songid string, songgenre int, artistname string")
    places = spark.createDataFrame(
        [("HOME", "x"), ("home", "y"), ("home ", "z"), (None, "w")], "title string, location string"
    )
    got = sorted(spark_rows(C.title_genre_locations(titles, genres, places)))
    assert got == [("Home", 3, "A", "x"), ("Home", 3, "A", "y")]


def test_record_copies_and_word_helpers(spark):
    from tunelens.functions.text import require_nonempty, split_words

    df = lines(spark, SONG, SONG, SONG.replace("200", "200.0"))
    got = sorted((r.duration, r.copies) for r in C.clean_song_records(df, with_count=True).collect())
    assert got == [("200", 2), ("200.0", 1)]
    words = spark.createDataFrame([("Go  go",), ("a",)], "t string")
    assert [r[0] for r in words.select(split_words("t")).collect()] == [["Go", "", "go"], ["a"]]
    pieces = spark.createDataFrame([("", "x"), ("a", "b"), (None, "c")], "a string, b string")
    assert [r[0] for r in pieces.select(require_nonempty(["a", "b"])).collect()] == [False, True, None]


def test_explode_words(spark):
    from tunelens.operators.titles import explode_words

    df = spark.createDataFrame([("f", "Go  go")], "cohort string, name string")
    assert [tuple(r) for r in explode_words(df).collect()] == [("f", "Go"), ("f", ""), ("f", "go")]


def test_job_counts_come_from_the_same_pass(spark, sf_dir, tmp_path):
    from tunelens.sources.tables import read_table

    pair_lines = read_table(spark, sf_dir, "pair_lines")
    song_lines = read_table(spark, sf_dir, "song_lines")
    bad_pairs = C.malformed_pairs(pair_lines).count()
    bad_songs = C.malformed_song_lines(song_lines).count()
    assert P.run_pair_cleaning(pair_lines, str(tmp_path / "pairs")).malformed == bad_pairs
    assert P.run_record_cleaning(song_lines, str(tmp_path / "records")).malformed == bad_songs
    build = P.run_catalog_build(spark, sf_dir, str(tmp_path / "catalog"))
    assert build.malformed_pairs == bad_pairs
    with_title = C.song_line_status(song_lines, with_title=True).where("status IN ('missing field', 'short record')")
    assert build.malformed_songs == with_title.count()

    P.create_pair_table(spark, str(tmp_path / "kept"))
    first = P.merge_pair_batch(spark, str(tmp_path / "kept"), pair_lines, 0)
    again = P.merge_pair_batch(spark, str(tmp_path / "kept"), pair_lines, 1)
    assert (first.lines, first.malformed) == (pair_lines.count(), bad_pairs)
    assert first.added == C.distinct_pairs(pair_lines).count() and again.added == 0


def test_exports_read_back(spark, sf_dir, tmp_path):
    from tunelens.sources.text import read_delimited

    out = str(tmp_path / "export")
    P.run_title_genres_export(spark, sf_dir, out)
    schema = "songtitle string, songgenre int, artistname string"
    from pyspark.sql.types import _parse_datatype_string

    back = read_delimited(spark, out, _parse_datatype_string(schema))
    assert_same_rows(spark_rows(back), spark_rows(P.title_genres(spark, sf_dir)))
    with pytest.raises(Exception):
        P.run_title_genres_export(spark, sf_dir, out)


def test_pair_output_parts_are_in_byte_order(spark, sf_dir, tmp_path):
    from tunelens.sources.tables import read_table

    out = str(tmp_path / "pairs")
    P.run_pair_cleaning(read_table(spark, sf_dir, "pair_lines"), out)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    written = [line for f in parts for line in open(os.path.join(out, f), encoding="utf-8").read().split("\n") if line]
    as_bytes = [w.encode("utf-8") for w in written]
    assert as_bytes == sorted(as_bytes) and len(set(written)) == len(written)
    assert len(written) == C.distinct_pairs(read_table(spark, sf_dir, "pair_lines")).count()


def test_kept_merge_is_the_same_with_and_without_broadcast(spark, tmp_path):
    from tunelens.sources import kept

    lines = spark.createDataFrame([("s1,a",), ("s2,b",), ("s1,a,1999",), ("s3,",), ("s4,",)], "value string")
    more = spark.createDataFrame([("s2,b",), ("s5,e",), ("s4,",)], "value string")
    results = []
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    for limit in ("-1", usual):
        spark.conf.set(threshold, limit)
        path = str(tmp_path / f"kept{limit}")
        P.create_pair_table(spark, path)
        first = kept.append_new(spark, path, C.distinct_pairs(lines), 0, ["songid", "songtitle"])
        second = kept.append_new(spark, path, C.distinct_pairs(more), 1, ["songid", "songtitle"])
        assert first.count() == 2 and second.count() == 1
        results.append(sorted(tuple(r) for r in kept.read_kept(spark, path).collect()))
    assert results[0] == results[1] == [("s1", "a"), ("s2", "b"), ("s5", "e")]
