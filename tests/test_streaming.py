"""Streaming jobs: final results equal the batch reports, also across stops, restarts and replays."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from support import assert_same_rows, duck_for, duck_rows, spark_rows

from tunelens.plans import events as E
from tunelens.plans import listening as P
from tunelens.plans import streams as S
from tunelens.plans import titles as T
from tunelens.sources.tables import read_table, read_tables, stream_table, table_stream_path
from tunelens.streaming import histories, hourly, running
from tunelens.streaming.listens import create_event_table, keep_distinct_events, read_events

CASES = [
    (S.streaming_listens, S.STREAMING_LISTENS_SQL),
    (S.streaming_language_popularity, P.LANGUAGE_POPULARITY_SQL),
    (S.streaming_listeners_by_gender, P.LISTENERS_BY_GENDER_SQL),
    (S.streaming_diverse_listeners, P.DIVERSE_LISTENERS_SQL),
    (S.streaming_title_word_counts, T.TITLE_WORD_COUNTS_SQL),
    (S.streaming_genre_share_by_gender, P.GENRE_SHARE_BY_GENDER_SQL),
    (S.windowed_hourly_plays_by_genre, P.HOURLY_PLAYS_BY_GENRE_SQL),
    (S.streaming_listening_sessions, E.LISTENING_SESSIONS_SQL),
    (S.repeat_listen_labels, S.REPEAT_LISTEN_LABELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_result_equals_batch(spark, odd_dir, job, sql):
    assert_same_rows(spark_rows(job(spark, odd_dir)), duck_rows(duck_for(odd_dir), sql))


def land(spark, tables_dir: str, chunks: int) -> list[str]:
    """Splits plays into ``chunks`` parquet files in arrival (logged_at) order, one file each."""
    staging = tempfile.mkdtemp(prefix="plays-staging-")
    plays = read_table(spark, tables_dir, "plays")
    plays.repartitionByRange(chunks, "logged_at").sortWithinPartitions("logged_at").write.parquet(f"{staging}/all")
    return sorted(glob.glob(f"{staging}/all/part-*.parquet"))


def drop(files: list[str], landing: str, first: int) -> None:
    for i, f in enumerate(files):
        target = os.path.join(landing, f"plays-{first + i:04d}.parquet")
        shutil.copy(f, target)
        os.utime(target, (1_700_000_000 + first + i, 1_700_000_000 + first + i))


def forget_last_commit(checkpoint: str) -> None:
    """Removes the newest commit marker so that the last batch is replayed on restart."""
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def test_running_counts_survive_restart_and_replay(spark, sf_dir):
    files = land(spark, sf_dir, 6)
    root = tempfile.mkdtemp(prefix="stream-")
    landing = f"{root}/landing"
    os.makedirs(landing)
    members, songs = read_tables(spark, sf_dir, "members", "songs")
    paths = running.StreamPaths(f"{root}/checkpoint", f"{root}/result")
    plays = stream_table(spark, landing, "plays", max_files_per_trigger=1)

    drop(files[:3], landing, 0)
    running.genre_share_by_gender(plays, members, songs, paths).awaitTermination()
    forget_last_commit(paths.checkpoint)
    drop(files[3:], landing, 3)
    running.genre_share_by_gender(plays, members, songs, paths).awaitTermination()
    expected = duck_rows(duck_for(sf_dir), P.GENRE_SHARE_BY_GENDER_SQL)
    assert_same_rows(spark_rows(running.read_result(spark, paths).select(*"cohort genre_ids plays share".split())), expected)


def test_hourly_windows_bounds_and_late_rows(spark, sf_dir):
    files = land(spark, sf_dir, 5)
    root = tempfile.mkdtemp(prefix="hourly-")
    landing = f"{root}/landing"
    os.makedirs(landing)
    drop(files, landing, 0)
    hourly.create_hourly_state(spark, f"{root}/state")
    members, songs = read_tables(spark, sf_dir, "members", "songs")
    plays = stream_table(spark, landing, "plays", max_files_per_trigger=1)
    hourly.count_hours(plays, members, songs, f"{root}/state", f"{root}/checkpoint").awaitTermination()
    forget_last_commit(f"{root}/checkpoint")
    hourly.count_hours(plays, members, songs, f"{root}/state", f"{root}/checkpoint").awaitTermination()
    hourly.close_remaining(spark, f"{root}/state")

    exact = {(h, g): n for h, g, n in duck_rows(duck_for(sf_dir), P.HOURLY_PLAYS_BY_GENRE_SQL)}
    got = spark_rows(hourly.closed_hours(spark, f"{root}/state"))
    keys = [(h, g) for h, g, _ in got]
    assert len(keys) == len(set(keys))
    late = hourly.late_rows(spark, f"{root}/state").count()
    assert sum(n for _, _, n in got) + late == sum(exact.values())
    for h, g, n in got:
        assert 0 < n <= exact[(h, g)]


def test_distinct_events_stream_matches_batch(spark, sf_dir):
    files = land(spark, sf_dir, 4)
    root = tempfile.mkdtemp(prefix="events-")
    landing = f"{root}/landing"
    os.makedirs(landing)
    drop(files, landing, 0)
    create_event_table(spark, f"{root}/events")
    plays = stream_table(spark, landing, "plays", max_files_per_trigger=1)
    keep_distinct_events(plays, f"{root}/events", f"{root}/checkpoint").awaitTermination()
    forget_last_commit(f"{root}/checkpoint")
    keep_distinct_events(plays, f"{root}/events", f"{root}/checkpoint").awaitTermination()
    expected = duck_rows(duck_for(sf_dir), E.DISTINCT_PLAY_EVENTS_SQL)
    assert_same_rows(spark_rows(read_events(spark, f"{root}/events")), expected)


def test_running_results_exist_before_any_play(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="empty-stream-")
    landing = f"{root}/landing"
    os.makedirs(landing)
    members, songs = read_tables(spark, sf_dir, "members", "songs")
    paths = running.StreamPaths(f"{root}/checkpoint", f"{root}/result")
    plays = stream_table(spark, landing, "plays")
    running.listeners_by_gender(plays, members, songs, paths).awaitTermination()
    assert sorted(tuple(r) for r in running.read_result(spark, paths).collect()) == [("female", 0), ("male", 0)]


def test_title_words_survive_restart_and_replay(spark, sf_dir):
    files = land(spark, sf_dir, 4)
    root = tempfile.mkdtemp(prefix="words-")
    landing = f"{root}/landing"
    os.makedirs(landing)
    members, songs, song_info = read_tables(spark, sf_dir, "members", "songs", "song_info")
    paths = running.StreamPaths(f"{root}/checkpoint", f"{root}/result")
    plays = stream_table(spark, landing, "plays", max_files_per_trigger=1)
    drop(files[:2], landing, 0)
    running.title_word_counts(plays, members, songs, song_info, paths).awaitTermination()
    forget_last_commit(paths.checkpoint)
    drop(files[2:], landing, 2)
    running.title_word_counts(plays, members, songs, song_info, paths).awaitTermination()
    expected = duck_rows(duck_for(sf_dir), T.TITLE_WORD_COUNTS_SQL)
    assert_same_rows(spark_rows(running.read_result(spark, paths)), expected)


def test_listener_sets_survive_restart_and_replay(spark, sf_dir):
    files = land(spark, sf_dir, 4)
    root = tempfile.mkdtemp(prefix="sets-")
    landing = f"{root}/landing"
    os.makedirs(landing)
    members, songs = read_tables(spark, sf_dir, "members", "songs")
    plays = stream_table(spark, landing, "plays", max_files_per_trigger=1)
    diverse = running.StreamPaths(f"{root}/checkpoint-d", f"{root}/diverse")
    listeners = running.StreamPaths(f"{root}/checkpoint-l", f"{root}/listeners")
    drop(files[:2], landing, 0)
    running.diverse_listeners(plays, members, songs, diverse).awaitTermination()
    running.listeners_by_gender(plays, members, songs, listeners).awaitTermination()
    forget_last_commit(diverse.checkpoint)
    drop(files[2:], landing, 2)
    running.diverse_listeners(plays, members, songs, diverse).awaitTermination()
    running.listeners_by_gender(plays, members, songs, listeners).awaitTermination()
    con = duck_for(sf_dir)
    assert_same_rows(spark_rows(running.read_result(spark, diverse)), duck_rows(con, P.DIVERSE_LISTENERS_SQL))
    assert_same_rows(spark_rows(running.read_result(spark, listeners)), duck_rows(con, P.LISTENERS_BY_GENDER_SQL))


def test_listens_table_reads_empty_before_any_play(spark, sf_dir):
    from tunelens.streaming.listens import append_listens, read_listens_table

    root = tempfile.mkdtemp(prefix="empty-listens-")
    os.makedirs(f"{root}/landing")
    members, songs = read_tables(spark, sf_dir, "members", "songs")
    plays = stream_table(spark, f"{root}/landing", "plays")
    append_listens(plays, members, songs, f"{root}/listens", f"{root}/checkpoint").awaitTermination()
    assert read_listens_table(spark, f"{root}/listens").count() == 0


def arrived(files: list[str]):
    """DuckDB over the plays of these files only."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW plays AS SELECT * FROM read_parquet({files})")
    return con


HISTORIES = [
    (histories.keep_sessions, histories.read_sessions, E.LISTENING_SESSIONS_SQL),
    (histories.keep_repeat_labels, histories.read_repeat_labels, S.REPEAT_LISTEN_LABELS_SQL),
]


@pytest.mark.parametrize("keep,read,sql", HISTORIES, ids=["sessions", "repeats"])
def test_histories_follow_late_plays_restarts_and_replays(spark, sf_dir, keep, read, sql):
    files = land(spark, sf_dir, 5)
    # The third part comes last, so its plays are late; the second comes twice.
    order = [files[0], files[1], files[3], files[1], files[4], files[2]]
    root = tempfile.mkdtemp(prefix="histories-")
    landing = f"{root}/landing"
    os.makedirs(landing)
    paths = running.StreamPaths(f"{root}/checkpoint", f"{root}/result")
    plays = stream_table(spark, landing, "plays", max_files_per_trigger=1)
    for first, last, replay in ((0, 2, True), (2, 4, False), (4, 6, True)):
        drop(order[first:last], landing, first)
        keep(plays, paths).awaitTermination()
        if replay:
            forget_last_commit(paths.checkpoint)
            keep(plays, paths).awaitTermination()
        assert_same_rows(spark_rows(read(spark, paths)), duck_rows(arrived(order[:last]), sql))


def test_sessions_of_plays_in_time_need_only_recent_state(spark, sf_dir):
    files = land(spark, sf_dir, 6)
    root = tempfile.mkdtemp(prefix="bounded-")
    landing = f"{root}/landing"
    os.makedirs(landing)
    drop(files, landing, 0)
    paths = running.StreamPaths(f"{root}/checkpoint", f"{root}/result")
    query = histories.keep_sessions(stream_table(spark, landing, "plays", max_files_per_trigger=1), paths, late="5 days")
    query.awaitTermination()
    state = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert state[-1] < max(state)
    assert_same_rows(spark_rows(histories.read_sessions(spark, paths)), duck_rows(duck_for(sf_dir), E.LISTENING_SESSIONS_SQL))


def test_days_of_streamed_sessions_are_moved_before_their_events_are_taken_apart(spark, sf_dir, tmp_path, monkeypatch):
    plans, day_sessions = [], histories.day_sessions

    def planned(days):
        plans.append(days._jdf.queryExecution().executedPlan().toString())
        return day_sessions(days)

    monkeypatch.setattr(histories, "day_sessions", planned)
    paths = running.StreamPaths(checkpoint=f"{tmp_path}/checkpoint", result=f"{tmp_path}/result")
    histories.keep_sessions(stream_table(spark, table_stream_path(sf_dir, "plays"), "plays"), paths).awaitTermination()
    assert plans and all(0 < p.index("Generate") < p.index("Exchange hashpartitioning(msno") for p in plans)
