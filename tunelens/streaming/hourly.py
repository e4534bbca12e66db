"""Hourly play counts per genre over streamed plays, closed by an event-time watermark.

Every micro-batch of plays is joined to the static members and songs and counted per UTC hour of
``played_at`` and genre string. The watermark is the newest ``played_at`` seen in earlier batches
minus the allowed lateness (two hours by default). A row older than the watermark is too late: it
goes to the late-rows table instead of a count. An hour closes once its end is at or below the
watermark; it is then published exactly once and leaves the open state. ``close_remaining``
publishes the hours still open when the input has ended.

Spark's own watermarked window aggregation would keep the open hours in its state store, but it
never emits the hours still open when the input ends and it drops late rows without exposing
them; both are needed here. The state between batches is small (the hours inside the lateness
window, per genre) and is kept as parquet snapshots under the job folder:

- ``progress/batch=N``:               newest play time after batch N, in microseconds since 1970;
- ``hours/batch=N/state=open|closed``: hours still open after batch N, and hours batch N closed;
- ``late/batch=N``:                    rows of batch N dropped as too late.

A batch only reads snapshots of earlier batches and writes its own folders; replaying a batch
after a restart replaces only the folders of that same batch, with the same content.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunelens.functions.numeric import utc_hour_start
from tunelens.sources.kept import batch_path

COUNT_SCHEMA = "hour_start timestamp, genre_ids string, plays bigint"
HOURS_SCHEMA = f"{COUNT_SCHEMA}, state string"
PROGRESS_SCHEMA = "max_micros bigint"
LATE_SCHEMA = (
    "msno string, song_id string, genre_ids string, hour_start timestamp, played_at timestamp, logged_at timestamp"
)
OPEN, CLOSED = "open", "closed"
HOUR_MICROS = 3_600_000_000


def create_hourly_state(spark: SparkSession, root: str) -> None:
    """Creates the empty state and output tables of an hourly counting job under ``root``.

    Existing state is left as it is, so a restarted job continues where it stopped.
    """
    for name, schema in (("progress", PROGRESS_SCHEMA), ("late", LATE_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(batch_path(f"{root}/{name}", -1))
    spark.createDataFrame([], HOURS_SCHEMA).write.mode("ignore").partitionBy("state").parquet(
        batch_path(f"{root}/hours", -1)
    )


def _last_progress(spark: SparkSession, root: str, before: int) -> tuple[int, int | None]:
    """The newest batch before ``before`` and the newest play time it had seen (one small job)."""
    progress = spark.read.schema(f"{PROGRESS_SCHEMA}, batch int").parquet(f"{root}/progress")
    last = progress.where(F.col("batch") < before).orderBy(F.desc("batch")).limit(1).collect()
    return (int(last[0]["batch"]), last[0]["max_micros"]) if last else (-1, None)


def _open_hours(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    hours = spark.read.schema(HOURS_SCHEMA).parquet(batch_path(f"{root}/hours", batch_id))
    return hours.where(F.col("state") == OPEN).drop("state")


def count_hours(
    plays: DataFrame,
    members: DataFrame,
    songs: DataFrame,
    root: str,
    checkpoint: str,
    lateness: dt.timedelta = dt.timedelta(hours=2),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Starts the hourly counting job over a stream of plays."""
    spark = plays.sparkSession
    m = members.select("msno")
    s = songs.select("song_id", "genre_ids")
    allowed = lateness // dt.timedelta(microseconds=1)

    def process(batch: DataFrame, batch_id: int) -> None:
        timed = batch.where(F.col("played_at").isNotNull())
        rows = (
            timed.select("msno", "song_id", "played_at", "logged_at")
            .join(m, "msno")
            .join(s, "song_id")
            .withColumn("hour_start", utc_hour_start("played_at"))
        ).persist()
        try:
            count_batch(timed, rows, batch_id)
        finally:
            rows.unpersist()

    def count_batch(timed: DataFrame, rows: DataFrame, batch_id: int) -> None:
        prev, seen = _last_progress(spark, root, batch_id)
        too_late = (F.unix_micros("played_at") < seen - allowed) if seen is not None else F.lit(False)
        rows.where(too_late).select("msno", "song_id", "genre_ids", "hour_start", "played_at", "logged_at").write.mode(
            "overwrite"
        ).parquet(batch_path(f"{root}/late", batch_id))

        newest = timed.agg(F.max(F.unix_micros("played_at"))).first()[0]
        if seen is not None and (newest is None or seen > newest):
            newest = seen
        fresh = rows.where(~too_late).groupBy("hour_start", "genre_ids").agg(F.count(F.lit(1)).alias("plays"))
        current = (
            _open_hours(spark, root, prev)
            .unionByName(fresh)
            .groupBy("hour_start", "genre_ids")
            .agg(F.sum("plays").alias("plays"))
        )
        if newest is not None:
            closes = F.unix_micros("hour_start") + HOUR_MICROS <= newest - allowed
        else:
            closes = F.lit(False)
        current.withColumn("state", F.when(closes, F.lit(CLOSED)).otherwise(F.lit(OPEN))).write.mode(
            "overwrite"
        ).partitionBy("state").parquet(batch_path(f"{root}/hours", batch_id))
        spark.createDataFrame([(newest,)], PROGRESS_SCHEMA).write.mode("overwrite").parquet(
            batch_path(f"{root}/progress", batch_id)
        )

    return (
        plays.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def close_remaining(spark: SparkSession, root: str) -> None:
    """Publishes the hours still open once the input has ended, as one more closing batch.

    Call it only when no more plays will arrive for this job.
    """
    last, seen = _last_progress(spark, root, 1 << 30)
    if last < 0:
        return
    final = last + 1
    _open_hours(spark, root, last).withColumn("state", F.lit(CLOSED)).write.mode("overwrite").partitionBy(
        "state"
    ).parquet(batch_path(f"{root}/hours", final))
    spark.createDataFrame([(seen,)], PROGRESS_SCHEMA).write.mode("overwrite").parquet(
        batch_path(f"{root}/progress", final)
    )


def closed_hours(spark: SparkSession, root: str) -> DataFrame:
    """``(hour_start, genre_ids, plays)`` for every hour closed so far."""
    hours = spark.read.schema(f"{HOURS_SCHEMA}, batch int").parquet(f"{root}/hours")
    return hours.where(F.col("state") == CLOSED).select("hour_start", "genre_ids", "plays")


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows dropped as too late so far."""
    return spark.read.parquet(f"{root}/late").drop("batch")
