"""Play log hygiene over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelens.operators.events import EVENT_KEY
from tunelens.operators.events import distinct_play_events as _distinct_play_events
from tunelens.operators.events import listening_sessions as _listening_sessions
from tunelens.operators.sequences import frequent_sequences
from tunelens.sources.tables import read_table


def distinct_play_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The play log without repeated or re-sent records, each event with its first arrival time."""
    return _distinct_play_events(read_table(spark, tables_dir, "plays"))


DISTINCT_PLAY_EVENTS_SQL = f"""SELECT {", ".join(EVENT_KEY)}, min(logged_at) AS logged_at
FROM plays GROUP BY {", ".join(EVENT_KEY)}"""


def listening_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long and how varied people listen at a time; half an hour without a play ends a session."""
    return _listening_sessions(read_table(spark, tables_dir, "plays"))


LISTENING_SESSIONS_SQL = f"""WITH e AS (SELECT * FROM ({DISTINCT_PLAY_EVENTS_SQL}) WHERE played_at IS NOT NULL),
g AS (SELECT *, lag(played_at) OVER (PARTITION BY msno ORDER BY played_at) AS before FROM e),
s AS (SELECT *, sum(CASE WHEN played_at <= before + INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
             OVER (PARTITION BY msno ORDER BY played_at) AS session FROM g)
SELECT msno, min(played_at) AS session_start, max(played_at) AS session_end, count(*) AS plays,
       count(DISTINCT song_id) AS songs
FROM s GROUP BY msno, session"""


def frequent_song_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs that three listeners or more play directly one after another; material for playlists."""
    return frequent_sequences(read_table(spark, tables_dir, "plays"))


FREQUENT_SONG_SEQUENCES_SQL = f"""WITH e AS (SELECT * FROM ({DISTINCT_PLAY_EVENTS_SQL}) WHERE played_at IS NOT NULL),
g AS (SELECT *, lag(played_at) OVER (PARTITION BY msno ORDER BY played_at) AS before FROM e),
s AS (SELECT *, sum(CASE WHEN played_at <= before + INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
             OVER (PARTITION BY msno ORDER BY played_at) AS session FROM g),
o AS (SELECT msno, session, list(song_id ORDER BY played_at, song_id NULLS LAST) AS heard FROM s GROUP BY msno, session),
a AS (SELECT *, unnest(range(1, len(heard))) AS first FROM o),
b AS (SELECT *, unnest(range(first + 1, len(heard) + 1)) AS last FROM a),
q AS (SELECT msno, session, heard[first:last] AS songs FROM b)
SELECT songs, count(DISTINCT msno) AS listeners, count(DISTINCT (msno, session)) AS sessions
FROM q WHERE list_aggregate(songs, 'count') = len(songs) GROUP BY songs HAVING count(DISTINCT msno) >= 3"""
