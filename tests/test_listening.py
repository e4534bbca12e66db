"""Listening reports against their plain-SQL statements, on generated and on odd tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import pytest
from support import assert_same_rows, duck_for, duck_rows, spark_rows

from tunelens.plans import events
from tunelens.plans import listening as P

# (report, its statement in plain SQL, whether the row order is part of the result)
CASES = [
    (P.listens, P.LISTENS_SQL, False),
    (P.dated_profile_listens, P.DATED_PROFILE_LISTENS_SQL, False),
    (P.titled_listens, P.TITLED_LISTENS_SQL, False),
    (P.language_popularity, P.LANGUAGE_POPULARITY_SQL, True),
    (P.genre_popularity, P.GENRE_POPULARITY_SQL, True),
    (P.top_languages, P.TOP_LANGUAGES_SQL, False),
    (P.top_genres, P.TOP_GENRES_SQL, False),
    (P.plays_by_genre_and_language, P.PLAYS_BY_GENRE_AND_LANGUAGE_SQL, False),
    (P.repeat_rate_by_genre, P.REPEAT_RATE_BY_GENRE_SQL, False),
    (P.hourly_plays_by_genre, P.HOURLY_PLAYS_BY_GENRE_SQL, False),
    (P.plays_by_gender, P.PLAYS_BY_GENDER_SQL, True),
    (P.plays_by_age_band, P.PLAYS_BY_AGE_BAND_SQL, True),
    (P.genre_share_by_gender, P.GENRE_SHARE_BY_GENDER_SQL, True),
    (P.language_share_by_gender, P.LANGUAGE_SHARE_BY_GENDER_SQL, True),
    (P.genre_share_by_age_band, P.GENRE_SHARE_BY_AGE_BAND_SQL, True),
    (P.language_share_by_age_band, P.LANGUAGE_SHARE_BY_AGE_BAND_SQL, True),
    (P.genre_share_by_gender_and_age_band, P.GENRE_SHARE_BY_GENDER_AND_AGE_BAND_SQL, False),
    (P.language_share_by_gender_and_age_band, P.LANGUAGE_SHARE_BY_GENDER_AND_AGE_BAND_SQL, False),
    (P.mean_age, P.MEAN_AGE_SQL, False),
    (P.mean_age_by_language, P.MEAN_AGE_BY_LANGUAGE_SQL, True),
    (P.mean_age_by_genre, P.MEAN_AGE_BY_GENRE_SQL, True),
    (P.mean_age_by_gender, P.MEAN_AGE_BY_GENDER_SQL, True),
    (P.listeners_by_gender, P.LISTENERS_BY_GENDER_SQL, True),
    (P.listeners_by_age_band, P.LISTENERS_BY_AGE_BAND_SQL, True),
    (P.genres_per_listener, P.GENRES_PER_LISTENER_SQL, False),
    (P.diverse_listeners, P.DIVERSE_LISTENERS_SQL, True),
    (P.diverse_listeners_by_age_band, P.DIVERSE_LISTENERS_BY_AGE_BAND_SQL, True),
    (P.daily_active_listeners_by_gender, P.DAILY_ACTIVE_LISTENERS_BY_GENDER_SQL, False),
    (P.source_tab_share_by_gender, P.SOURCE_TAB_SHARE_BY_GENDER_SQL, True),
    (P.artist_popularity, P.ARTIST_POPULARITY_SQL, True),
    (P.artist_reach_by_gender, P.ARTIST_REACH_BY_GENDER_SQL, False),
    (P.listener_genre_affinity, P.LISTENER_GENRE_AFFINITY_SQL, False),
    (events.listening_sessions, events.LISTENING_SESSIONS_SQL, False),
    (events.frequent_song_sequences, events.FREQUENT_SONG_SEQUENCES_SQL, False),
]


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("report,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, request, tables, report, sql, ordered):
    tables_dir = request.getfixturevalue(tables)
    con = duck_for(tables_dir)
    assert_same_rows(spark_rows(report(spark, tables_dir)), duck_rows(con, sql), ordered=ordered)


def test_listeners_of_a_day_are_moved_once_per_join(spark):
    from tunelens.functions.cohorts import gender_prefix
    from tunelens.operators.listening import daily_listeners

    plays = spark.sql("select 'u' msno, 's' song_id, timestamp'2026-01-06 12:00:00' played_at union all select 'u', 's', null")
    members = spark.sql("select 'u' msno, 20 bd, 'male' gender union all select 'u', 20, 'female'")
    songs = spark.sql("select 's' song_id union all select 's'")
    rows = daily_listeners(plays, members, songs, gender_prefix(), F.to_date("played_at"))
    assert sorted((r.cohort, r.listeners) for r in rows.collect()) == [("female", 1), ("male", 1)]
    # The plays are not made distinct before they are joined: only members and listeners are.
    assert rows._jdf.queryExecution().analyzed().toString().count("Deduplicate") == 2
