"""Listening sessions: across midnight, and how often the plays are moved. The plays are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tunelens.operators.events import event_marks, listening_sessions
from tunelens.sources.schemas import TABLES

MIDNIGHT = dt.datetime(2026, 1, 6, tzinfo=dt.timezone.utc)


def _plays(spark, heard):
    rows = []
    for msno, song, minutes in heard:
        at = MIDNIGHT + dt.timedelta(minutes=minutes)
        known = {"msno": msno, "song_id": song, "target": 0, "played_at": at, "logged_at": at}
        rows.append(tuple(known.get(f.name) for f in TABLES["plays"]))
    return spark.createDataFrame(rows, TABLES["plays"])


def test_songs_of_a_session_over_midnight_count_once(spark):
    heard = [("a", "x", -30), ("a", "y", -15), ("a", "x", 15), ("a", None, 20), ("a", "z", 51), ("b", "x", -16), ("b", "x", 15)]
    found = listening_sessions(_plays(spark, [*heard, *heard])).collect()
    minutes = {(r.msno, r.session_start.timestamp() // 60 - MIDNIGHT.timestamp() // 60): (r.plays, r.songs) for r in found}
    assert minutes == {("a", -30): (4, 2), ("a", 51): (1, 1), ("b", -16): (1, 1), ("b", 15): (1, 1)}


def test_sessions_move_the_plays_once(spark):
    sessions = listening_sessions(_plays(spark, [("a", "x", 0)]))
    plan = sessions._jdf.queryExecution().executedPlan().toString()
    # One exchange for the plays, one for the short rows of each day's sessions.
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


def test_sessions_need_only_short_marks_of_the_events(spark):
    plays = _plays(spark, [("a", "x", 0), ("a", None, 0)])
    other = plays.replace(0, 1, ["target"])
    tabs = [F.lit(t).cast("string") for t in ("home", None)]
    sources = [plays.withColumns({"source_system_tab": t, "source_type": u}) for t, u in (tabs, tabs[::-1])]
    every = plays.union(plays).union(other).union(sources[0]).union(sources[1])
    assert [(r.plays, r.songs) for r in listening_sessions(every).collect()] == [(8, 1)]
    assert [name for name, kind in event_marks(plays).dtypes if kind == "string"] == ["msno"]
