"""Results that late plays may still change, kept up to date from histories in Spark's own state.

A stream of plays is grouped by a key, and each group's distinct rows are collected. Spark keeps the
groups in its state store, merges each batch into them before anything is shuffled, ignores what it has
seen already, and hands on only the groups that a batch changed. Their results are computed anew and
written as the batch's folder ``<result>/batch=<id>``; readers take the newest result of every group.
So a late play replaces what it changes and nothing else. Progress and state lie in the checkpoint; a
batch that runs again after a stop rewrites its own folder with the same rows.

The state holds every distinct row of a group, sessions only short marks of their songs. For long histories, let the session
keep it on disk (``spark.sql.streaming.stateStore.providerClass``), or bound it with ``late``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunelens.operators.events import day_sessions, event_marks, whole_sessions
from tunelens.sources.kept import batch_path
from tunelens.streaming.running import StreamPaths

#: A listen counts as repeated when the same song follows within this many hours.
REPEAT_HOURS = 720

SESSION_DAYS = (
    "msno string, day timestamp, "
    "heard array<struct<part: timestamp, song: bigint, n: bigint, until: timestamp>>"
)
SONG_LISTENS = (
    "msno string, song_id string, listens array<struct<played_at: timestamp, next_played_at: timestamp>>"
)


def _keep_groups(
    plays: DataFrame,
    keys: Sequence[Column | str],
    history: Column,
    results: Callable[[DataFrame], DataFrame],
    schema: str,
    paths: StreamPaths,
    trigger: dict | None,
) -> StreamingQuery:
    """Keeps ``results`` of every group's distinct ``history`` rows, which it gets as ``rows``."""
    plays.sparkSession.createDataFrame([], schema).write.mode("ignore").parquet(batch_path(paths.result, -1))

    def publish(changed: DataFrame, batch_id: int) -> None:
        results(changed).write.mode("overwrite").parquet(batch_path(paths.result, batch_id))

    return (
        plays.groupBy(*keys)
        .agg(F.collect_set(history).alias("rows"))
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _newest(spark: SparkSession, paths: StreamPaths, schema: str, keys: Sequence[str], result: str) -> DataFrame:
    """Every group's newest result."""
    versions = spark.read.schema(f"{schema}, batch int").parquet(paths.result)
    return versions.groupBy(*keys).agg(F.max_by(result, "batch").alias(result))


def keep_sessions(
    plays: DataFrame, paths: StreamPaths, late: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Keeps listening sessions up to date; ``read_sessions`` gives the current ones.

    A play counts however late it arrives, and repeated or re-sent records never count again. With
    ``late``, such as ``"10 days"``, a day's history is dropped from the state once the newest play is that
    much younger; plays that arrive even later are then left out.
    """
    timed = event_marks(plays.where("played_at is not null"))
    timed = timed.withWatermark("played_at", late) if late else timed
    history = F.struct("played_at", "song", "source")

    def sessions(changed: DataFrame) -> DataFrame:
        # Days are moved as one row each, before their events are taken apart.
        days = changed.select("msno", F.col("window.start").alias("day"), "rows").repartition("msno", "day")
        heard = F.collect_list(F.struct("part", "song", "n", "until")).alias("heard")
        return day_sessions(days.select("msno", "day", F.inline("rows"))).groupBy("msno", "day").agg(heard)

    return _keep_groups(timed, ["msno", F.window("played_at", "1 day")], history, sessions, SESSION_DAYS, paths, trigger)


def read_sessions(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The rows of ``listening_sessions`` over all plays read so far; sessions of two days are joined."""
    days = _newest(spark, paths, SESSION_DAYS, ["msno", "day"], "heard")
    return whole_sessions(days.select("msno", "day", F.inline("heard")))


def keep_repeat_labels(plays: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Keeps every listen's next listen to the same song; ``read_repeat_labels`` gives the labels."""

    def labels(changed: DataFrame) -> DataFrame:
        ordered = changed.withColumn("rows", F.array_sort("rows"))
        within = F.expr(f"interval {REPEAT_HOURS} hours")

        def following(at: Column, i: Column) -> Column:
            later = F.get("rows", i + 1)
            return F.struct(at.alias("played_at"), F.when(later <= at + within, later).alias("next_played_at"))

        return ordered.select("msno", "song_id", F.transform("rows", following).alias("listens"))

    return _keep_groups(plays, ["msno", "song_id"], F.col("played_at"), labels, SONG_LISTENS, paths, trigger)


def read_repeat_labels(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """``(msno, song_id, played_at, next_played_at, repeated)`` for every distinct listen so far.

    ``repeated`` is null as long as a repeat may still come.
    """
    listens = _newest(spark, paths, SONG_LISTENS, ["msno", "song_id"], "listens")
    latest = listens.agg(F.max(F.array_max("listens.played_at"))).first()[0]
    settled = F.col("played_at") + F.expr(f"interval {REPEAT_HOURS} hours") < F.lit(latest)
    repeated = F.when(F.col("next_played_at").isNotNull(), True).when(settled, False)
    rows = listens.where("song_id is not null").select("msno", "song_id", F.inline("listens"))
    return rows.withColumn("repeated", repeated)
