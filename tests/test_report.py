"""The whole listening report and the CSV round trip of song titles.

Song ids and titles built inside these tests are made up for the tests.
"""

from __future__ import annotations

import pytest
from support import assert_same_rows, duck_for, duck_rows, norm_rows, spark_rows

from tunelens.plans import listening as P
from tunelens.plans import report as R


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_csv_round_trip_is_lossless(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    expected = duck_rows(duck_for(tables_dir), R.LISTENING_CSV_ROUND_TRIP_SQL)
    assert_same_rows(spark_rows(R.listening_csv_round_trip(spark, tables_dir)), expected)


def test_csv_keeps_null_apart_from_empty(spark, tmp_path):
    from tunelens.sources.schemas import SONG_INFO
    from tunelens.sources.text import read_csv, write_csv

    rows = [("a", None, ""), ("b", "", None), ("c", 'x,"y"\nz\r\nw\t ', " lead "), ("d", "😀 café\r", "\\N")]
    write_csv(spark.createDataFrame(rows, SONG_INFO), str(tmp_path / "out"))
    assert sorted(tuple(r) for r in read_csv(spark, str(tmp_path / "out"), SONG_INFO).collect()) == sorted(rows)
    with pytest.raises(Exception):
        write_csv(spark.createDataFrame(rows, SONG_INFO), str(tmp_path / "out"))


def test_report_sections_agree_with_reports(spark, sf_dir):
    report = R.listening_report(spark, sf_dir)
    sections = {r[0] for r in report.select("section").distinct().collect()}
    assert {"top_genres", "genre_share_by_gender", "mean_age", "top_title_words"} <= sections
    got = spark_rows(report.where("section = 'plays_by_gender'").select("cohort", "value"))
    expected = [(c, float(n)) for c, n in duck_rows(duck_for(sf_dir), P.PLAYS_BY_GENDER_SQL)]
    assert_same_rows(got, expected)


SECTIONS = [
    ("top_languages", P.TOP_LANGUAGES_SQL, lambda r: (None, r[0], r[1])),
    ("top_genres", P.TOP_GENRES_SQL, lambda r: (None, r[0], r[1])),
    ("plays_by_age_band", P.PLAYS_BY_AGE_BAND_SQL, lambda r: (r[0], None, r[1])),
    ("language_share_by_gender", P.LANGUAGE_SHARE_BY_GENDER_SQL, lambda r: (r[0], r[1], r[3])),
    ("genre_share_by_age_band", P.GENRE_SHARE_BY_AGE_BAND_SQL, lambda r: (r[0], r[1], r[3])),
    ("mean_age", P.MEAN_AGE_SQL, lambda r: (None, None, r[0])),
    ("mean_age_by_genre", P.MEAN_AGE_BY_GENRE_SQL, lambda r: (None, r[0], r[1])),
    ("diverse_listeners_over_3", P.DIVERSE_LISTENERS_SQL, lambda r: (r[0], None, r[2])),
]


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_report_sections_match_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    con = duck_for(tables_dir)
    report = R.listening_report(spark, tables_dir).collect()
    for section, sql, shape in SECTIONS:
        got = [(r.cohort, r.item, r.value) for r in report if r.section == section]
        want = []
        for row in duck_rows(con, sql):
            c, item, v = shape(row)
            want.append((c, None if item is None else str(item), None if v is None else float(v)))
        assert_same_rows(norm_rows(got), norm_rows(want))


def test_printed_report_shows_every_row(spark, capfd):
    from tunelens.plans.report import print_report

    rows = [("words", None, f"item{i:03}", float(i)) for i in range(150)]
    print_report(spark.createDataFrame(rows, "section string, cohort string, item string, value double"))
    printed = capfd.readouterr().out
    assert all(f"item{i:03}" in printed for i in range(150))
