"""Audience reports: exact ones against SQL, estimates against exact figures and their stated errors."""

from __future__ import annotations

from collections import defaultdict

import pytest
from support import assert_same_rows, duck_for, duck_rows, spark_rows

from tunelens.plans import audience as P
from tunelens.sources.tables import read_tables, run_folder

TABLES = pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])


@TABLES
@pytest.mark.parametrize(
    "report,sql",
    [
        (P.peak_artist_audience, P.PEAK_ARTIST_AUDIENCE_SQL),
        (P.listening_cube, P.LISTENING_CUBE_SQL),
        (P.genre_gap_by_gender, P.GENRE_GAP_BY_GENDER_SQL),
        (P.listens_join_audit, P.LISTENS_JOIN_AUDIT_SQL),
    ],
    ids=["peaks", "cube", "gap", "audit"],
)
def test_report_matches_sql(spark, request, tables, report, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(spark_rows(report(spark, tables_dir)), duck_rows(duck_for(tables_dir), sql))


def test_lost_plays_are_kept_with_the_reason(spark, sf_dir):
    audit = P.listens_join_audit(spark, sf_dir).where("listens = 0").groupBy().sum("plays").first()[0]
    lost = spark.table("unmatched_plays")
    assert lost.count() == audit > 0
    assert lost.where("song_id is null and song_match <> 'no key'").isEmpty()


def test_overlapping_plays_of_one_listener_count_once(spark):
    from datetime import datetime

    from tunelens.operators.audience import peak_audience

    def at(minute, second=0, hour=10):
        return datetime(2026, 1, 5, hour, minute, second)

    songs = spark.createDataFrame([("a", "X", 120_000), ("b", "X", 120_000), ("c", "X", 0)], "song_id string, artist_name string, song_length int")
    plays = [("u", "a", at(58)), ("u", "b", at(59)), ("v", "a", at(59, 30)), ("w", "b", at(1, 0, 11)), ("w", "c", at(59))]
    found = peak_audience(spark.createDataFrame(plays, "msno string, song_id string, played_at timestamp"), songs, ["a"])
    rows = sorted((r["hour_start"], r["peak_listeners"], r["peak_at"]) for r in found.collect())
    # Two still listen at 11:00. At 11:01 one of them stops as another begins, so the number stays the same.
    assert rows == [(at(0), 2, at(59, 30)), (at(0, 0, 11), 2, at(0, 0, 11))]


EXACT_ROLLING = """WITH heard AS (
    SELECT DISTINCT CAST(p.played_at AS DATE) AS played, s.genre_ids, p.msno
    FROM plays p JOIN songs s ON p.song_id = s.song_id WHERE p.played_at IS NOT NULL
), days AS (SELECT unnest(generate_series(min(played), max(played), INTERVAL 1 DAY))::DATE AS day FROM heard)
SELECT day, genre_ids, count(DISTINCT msno) FROM days JOIN heard ON played <= day AND played > day - 28
GROUP BY day, genre_ids"""


@TABLES
def test_rolling_listeners_stay_within_their_error(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    exact = {(d, g): n for d, g, n in duck_rows(duck_for(tables_dir), EXACT_ROLLING)}
    found = {(d, g): n for d, g, n in spark_rows(P.rolling_listeners_by_genre(spark, tables_dir))}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_new_plays_are_added_without_reading_earlier_ones(spark, sf_dir):
    plays, songs = read_tables(spark, sf_dir, "plays", "songs")
    path = run_folder(spark, "test-daily-listeners")
    parts = ["day(played_at) % 2 = 0", "day(played_at) % 2 = 1"]  # every other day is late
    for i, part in enumerate([*parts, parts[1]]):
        P.add_daily_listeners(spark, plays.where(part), songs, path, min(i, 1))
    at_once = spark_rows(P.rolling_listeners_by_genre(spark, sf_dir))
    assert_same_rows(spark_rows(P.rolling_listeners(spark, path)), at_once)


@TABLES
def test_percentiles_stay_within_their_error(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    lengths = defaultdict(list)
    for cohort, band, seconds in duck_rows(duck_for(tables_dir), P.SESSION_LENGTHS_SQL):
        lengths[cohort, band].append(seconds)
    rows = P.session_length_percentiles(spark, tables_dir).collect()
    assert {(r["cohort"], r["age_band"]): r["sessions"] for r in rows} == {k: len(v) for k, v in lengths.items()}
    for r in rows:
        own = lengths[r["cohort"], r["age_band"]]
        for q, name in ((50, "p50"), (90, "p90"), (99, "p99")):
            value = round(r[name], 6)
            assert value in own
            assert 100 * sum(x < value for x in own) <= (q + 0.5) * len(own)
            assert 100 * sum(x <= value for x in own) >= (q - 0.5) * len(own)
