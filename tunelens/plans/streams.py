"""Streaming jobs over a folder of tables: ``plays`` is read as a stream, the other tables statically.

Each function runs its job until the available plays are consumed (``availableNow``), in a fresh
folder under the session's shared storage, and returns the published result. The same jobs keep
running on a live landing folder when started with another trigger through ``tunelens.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelens.plans.listening import LISTENS_CTE
from tunelens.sources.tables import read_tables, run_folder, stream_table, table_stream_path
from tunelens.streaming import histories, hourly, running
from tunelens.streaming.listens import append_listens, read_listens_table


def _plays_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, table_stream_path(tables_dir, "plays"), "plays")


def _run_running(spark: SparkSession, tables_dir: str, job: str, start, *static: str) -> DataFrame:
    root = run_folder(spark, job)
    paths = running.StreamPaths(checkpoint=f"{root}/checkpoint", result=f"{root}/result")
    query = start(_plays_stream(spark, tables_dir), *read_tables(spark, tables_dir, *static), paths)
    query.awaitTermination()
    return running.read_result(spark, paths)


def streaming_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays streamed in arrival order, enriched, and appended to a listens table."""
    root = run_folder(spark, "streaming_listens")
    members, songs = read_tables(spark, tables_dir, "members", "songs")
    query = append_listens(_plays_stream(spark, tables_dir), members, songs, f"{root}/listens", f"{root}/checkpoint")
    query.awaitTermination()
    return read_listens_table(spark, f"{root}/listens")


STREAMING_LISTENS_SQL = f"""WITH {LISTENS_CTE.replace("p.played_at", "p.played_at, p.logged_at")}
SELECT msno, bd, gender, song_id, target, genre_ids, language, played_at, logged_at FROM listens"""


def streaming_language_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per song language, kept up to date as plays stream in."""
    return _run_running(spark, tables_dir, "streaming_language_popularity", running.language_popularity, "members", "songs")


def streaming_genre_share_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre shares of male and female plays, kept up to date as plays stream in."""
    return _run_running(spark, tables_dir, "streaming_genre_share_by_gender", running.genre_share_by_gender, "members", "songs")


def streaming_listeners_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct male and female listeners, kept up to date as plays stream in."""
    return _run_running(spark, tables_dir, "streaming_listeners_by_gender", running.listeners_by_gender, "members", "songs")


def streaming_diverse_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Male and female listeners above two and three genres, kept up to date as plays stream in."""
    return _run_running(spark, tables_dir, "streaming_diverse_listeners", running.diverse_listeners, "members", "songs")


def streaming_title_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title word frequencies per exact gender, kept up to date as plays stream in."""
    return _run_running(
        spark, tables_dir, "streaming_title_word_counts", running.title_word_counts, "members", "songs", "song_info"
    )


def windowed_hourly_plays_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly plays per genre by play time, each hour published once it closes (two hours lateness)."""
    root = run_folder(spark, "windowed_hourly_plays_by_genre")
    hourly.create_hourly_state(spark, root)
    members, songs = read_tables(spark, tables_dir, "members", "songs")
    query = hourly.count_hours(_plays_stream(spark, tables_dir), members, songs, root, f"{root}/checkpoint")
    query.awaitTermination()
    hourly.close_remaining(spark, root)
    return hourly.closed_hours(spark, root)


def _run_histories(spark: SparkSession, tables_dir: str, job: str, keep, read) -> DataFrame:
    root = run_folder(spark, job)
    paths = running.StreamPaths(checkpoint=f"{root}/checkpoint", result=f"{root}/result")
    keep(_plays_stream(spark, tables_dir), paths).awaitTermination()
    return read(spark, paths)


def streaming_listening_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listening sessions, kept up to date as plays stream in, late plays included."""
    return _run_histories(
        spark, tables_dir, "streaming_listening_sessions", histories.keep_sessions, histories.read_sessions
    )


def repeat_listen_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which listens were followed by the same song within 30 days, labelled as plays stream in."""
    return _run_histories(
        spark, tables_dir, "repeat_listen_labels", histories.keep_repeat_labels, histories.read_repeat_labels
    )


REPEAT_LISTEN_LABELS_SQL = """WITH listens AS (
    SELECT DISTINCT msno, song_id, played_at FROM plays WHERE song_id IS NOT NULL AND played_at IS NOT NULL
), following AS (
    SELECT *, lead(played_at) OVER (PARTITION BY msno, song_id ORDER BY played_at) AS later FROM listens
)
SELECT msno, song_id, played_at, CASE WHEN later <= played_at + INTERVAL 720 HOUR THEN later END AS next_played_at,
       CASE WHEN later <= played_at + INTERVAL 720 HOUR THEN true
            WHEN played_at + INTERVAL 720 HOUR < (SELECT max(played_at) FROM plays) THEN false END AS repeated
FROM following"""
