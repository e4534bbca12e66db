"""Appending enriched plays to the listens table as they stream in, and deduplicating play events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunelens.operators.events import EVENT_KEY
from tunelens.operators.listening import listens
from tunelens.sources import kept
from tunelens.sources.schemas import PLAYS


def append_listens(
    plays: DataFrame,
    members: DataFrame,
    songs: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Joins each micro-batch of plays to the static members and songs and appends it to a parquet table.

    The file sink commits every batch in its own log together with the checkpointed source
    offsets, so stopping at any point and starting again from the same checkpoint neither loses
    nor repeats a row. Repeated plays stay repeated.
    """
    enriched = listens(plays, members, songs, play_columns=("played_at", "logged_at"))
    return (
        enriched.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


STREAMED_LISTENS_SCHEMA = (
    "msno string, bd int, gender string, song_id string, target int, genre_ids string, language double, "
    "played_at timestamp, logged_at timestamp"
)


def read_listens_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed rows of a streamed listens table (empty, not an error, before the first batch)."""
    return spark.read.schema(STREAMED_LISTENS_SCHEMA).parquet(table_path)


def create_event_table(spark: SparkSession, path: str) -> None:
    """Creates the empty kept table of distinct play events."""
    kept.create_kept(spark, path, PLAYS)


def keep_distinct_events(
    plays: DataFrame, events_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Adds each micro-batch's new play events to a kept event table.

    A batch collapses its own copies of an event to the earliest ``logged_at``; an event already
    kept by an earlier batch with an arrival time no later is not written again. Replaying a batch
    after a restart rewrites only that batch's folder, so no event is emitted twice.
    """
    spark = plays.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy(*EVENT_KEY).agg(F.min("logged_at").alias("logged_at")).persist()
        try:
            kept.append_new(spark, events_path, firsts, batch_id, list(EVENT_KEY), newer="logged_at")
        finally:
            firsts.unpersist()

    return (
        plays.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_events(spark: SparkSession, events_path: str) -> DataFrame:
    """Distinct play events kept so far, each with its earliest arrival time."""
    return kept.read_kept(spark, events_path).groupBy(*EVENT_KEY).agg(F.min("logged_at").alias("logged_at"))
