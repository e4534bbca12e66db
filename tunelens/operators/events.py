"""Play log hygiene: one row per listening event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The columns that identify a listening event; re-sent copies differ only in logged_at.
EVENT_KEY = (
    "msno",
    "song_id",
    "source_system_tab",
    "source_screen_name",
    "source_type",
    "target",
    "played_at",
)
#: Those that tell apart the events of one listener, song and moment.
SOURCE = EVENT_KEY[2:6]


def distinct_play_events(plays: DataFrame) -> DataFrame:
    """Each event once, with the earliest ``logged_at`` among its copies.

    Grouping treats nulls as equal, so two rows that agree in every key column, nulls included,
    are the same event. Partial aggregation collapses repeats inside each task before the shuffle.
    """
    return plays.groupBy(*EVENT_KEY).agg(F.min("logged_at").alias("logged_at"))


def _starts(at: str, before: str, by: Window, minutes: int) -> Column:
    """``at`` where it follows ``before`` of the preceding row by more than ``minutes``, else null."""
    last = F.lag(before).over(by)
    return F.when(last.isNull() | (F.col(at) > last + F.expr(f"interval {minutes} minutes")), F.col(at))


def _mark(*columns: str) -> Column:
    """64 bits that stand for the values of ``columns``, nulls included."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def event_marks(plays: DataFrame) -> DataFrame:
    """``(msno, played_at, song, source)``: short marks in place of an event's song and its other columns.

    Marks are only compared within one session, or one moment of one listener, where unequal values do not
    share one in practice. ``song`` is null where the song is unknown.
    """
    song = F.when(F.col("song_id").isNotNull(), F.xxhash64("song_id"))
    return plays.select("msno", "played_at", song.alias("song"), _mark(*SOURCE).alias("source"))


def by_day(events: DataFrame) -> DataFrame:
    """``events`` with the start of their UTC ``day``; a listener's day lies in one partition.

    What follows groups by listener and day, so events are moved only here.
    """
    day = F.timestamp_seconds(F.floor(F.unix_seconds("played_at") / 86_400) * 86_400)
    return events.where("played_at is not null").withColumn("day", day).repartition("msno", "day")


def _near_midnight(minutes: int) -> Column:
    """Whether a session found within a day may go on in another day's."""
    gap = F.expr(f"interval {minutes} minutes")
    return (F.col("part") <= F.col("day") + gap) | (F.col("until") >= F.col("day") + F.expr("interval 24 hours") - gap)


def _day_parts(events: DataFrame, minutes: int) -> DataFrame:
    """``events`` with ``part``, the start of their session on their UTC day."""
    day = Window.partitionBy("msno", "day").orderBy("played_at")
    parts = events.withColumn("begun", _starts("played_at", "played_at", day, minutes))
    return parts.withColumn("part", F.last("begun", ignorenulls=True).over(day)).drop("begun")


def _join_parts(parts: DataFrame, minutes: int) -> DataFrame:
    """``parts``, one row each with its end ``until``, with the ``session_start`` of their whole session."""
    whole = Window.partitionBy("msno").orderBy("part")
    begun = parts.withColumn("begun", _starts("part", "until", whole, minutes))
    return begun.withColumn("session_start", F.last("begun", ignorenulls=True).over(whole)).drop("begun")


def day_sessions(days: DataFrame, minutes: int = 30) -> DataFrame:
    """Songs of the sessions found within each UTC day: ``(msno, day, part, song, n, until)``.

    ``days`` are ``event_marks`` placed ``by_day``. ``part`` is the session's start on that day, ``n`` counts
    the song's events and ``until`` is its last. Repeated events count once.
    """
    parts = _day_parts(days.distinct(), minutes).groupBy("msno", "day", "part", "song")
    return parts.agg(F.count(F.lit(1)).alias("n"), F.max("played_at").alias("until"))


def whole_sessions(heard: DataFrame, minutes: int = 30) -> DataFrame:
    """``(msno, session_start, session_end, plays, songs)`` from the rows of ``day_sessions``.

    Only sessions close to midnight can go on in another day's, so only these keep the list of their songs.
    """
    parts = heard.groupBy("msno", "day", "part").agg(
        F.max("until").alias("until"),
        F.sum("n").alias("plays"),
        F.count("song").alias("songs"),
        F.collect_list("song").alias("heard"),
    )
    parts = parts.withColumn("heard", F.when(_near_midnight(minutes), F.col("heard"))).drop("day")
    joined = F.size(F.array_distinct(F.flatten(F.collect_list("heard"))))
    return (
        _join_parts(parts, minutes)
        .groupBy("msno", "session_start")
        .agg(
            F.max("until").alias("session_end"),
            F.sum("plays").alias("plays"),
            F.greatest(F.max("songs"), joined.cast("long")).alias("songs"),
        )
    )


def session_songs(plays: DataFrame, minutes: int = 30) -> DataFrame:
    """``(msno, session_start, songs)``: the songs of sessions of two events or more, by time, then song.

    Songs are put in order within each day, and the days' lists joined up. A single event that no other
    day's session can reach is a whole session, so it is left out before the lists are moved.
    """
    events = by_day(plays.select("msno", "song_id", "played_at", _mark(*SOURCE).alias("source"))).distinct()
    event = F.struct("played_at", F.col("song_id").isNull().alias("unknown"), "song_id")
    parts = _day_parts(events, minutes).groupBy("msno", "day", "part")
    parts = parts.agg(F.max("played_at").alias("until"), F.array_sort(F.collect_list(event))["song_id"].alias("songs"))
    parts = parts.where((F.size("songs") > 1) | _near_midnight(minutes)).drop("day")
    lists = F.array_sort(F.collect_list(F.struct("part", "songs")))["songs"]
    sessions = _join_parts(parts, minutes).groupBy("msno", "session_start").agg(F.flatten(lists).alias("songs"))
    return sessions.where(F.size("songs") > 1)


def listening_sessions(plays: DataFrame, minutes: int = 30) -> DataFrame:
    """Sessions of each listener: ``(msno, session_start, session_end, plays, songs)``.

    A gap of more than ``minutes`` ends a session. Sessions are first found within each day, so no task
    has to order all events of a busy listener; the days' sessions, few per listener, are then joined up.
    """
    return whole_sessions(day_sessions(by_day(event_marks(plays)), minutes), minutes)
