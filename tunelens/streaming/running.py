"""Running listening aggregates over a stream of plays.

Plays arrive as a stream (in ``logged_at`` order); ``members``, ``songs`` and ``song_info`` are
static tables. Every micro-batch is handled in ``foreachBatch`` with the same batch jobs as the
stand-alone reports, so the plays are pre-aggregated before the dimension joins and adaptive
execution handles each batch:

- additive counts (plays per language, plays per cohort and genre, title words) are added to the
  previous snapshot;
- distinct sets (listeners per cohort, genres per listener) grow in a kept table to which each
  batch adds only the rows not yet present.

After each batch the full current result is published as a new snapshot folder
``<result>/batch=<id>``; readers take the newest one. Progress lives in the checkpoint, and a batch
replayed after a failure rewrites only its own folders with the same content, so a restart neither
loses nor double counts a play.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunelens.functions.cohorts import gender_exact, gender_prefix
from tunelens.operators.listening import (
    cohort_keys,
    cohort_share,
    complete_labels,
    listener_keys,
    popularity,
    share_within,
)
from tunelens.operators.titles import title_word_counts as batch_title_word_counts
from tunelens.sources import kept
from tunelens.sources.kept import batch_path


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and publishes its result."""

    checkpoint: str
    result: str

    @property
    def sets(self) -> str:
        """Kept table of distinct rows for jobs that count members of growing sets."""
        return f"{self.result.rstrip('/')}_sets"


def _add_batches(
    plays: DataFrame,
    paths: StreamPaths,
    schema: str,
    keys: list[str],
    batch_counts: Callable[[DataFrame], DataFrame],
    finish: Callable[[DataFrame], DataFrame],
    trigger: dict | None,
) -> StreamingQuery:
    """Running totals of additive ``plays`` counts, kept as one snapshot folder per micro-batch.

    Each batch is counted with a batch job (which pre-aggregates the plays before its joins and
    gets adaptive execution), added to the previous snapshot, finished (for example, shares) and
    written as the batch's own snapshot; a replayed batch rewrites the same folder.
    """
    spark = plays.sparkSession
    empty = spark.createDataFrame([], schema)
    finish(empty).write.mode("ignore").parquet(batch_path(paths.result, -1))

    def merge(batch: DataFrame, batch_id: int) -> None:
        snapshots = spark.read.parquet(paths.result)
        prev = snapshots.where(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
        previous = snapshots.where(F.col("batch") == prev).select(*keys, "plays")
        current = previous.unionByName(batch_counts(batch).select(*keys, "plays"))
        current = current.groupBy(*keys).agg(F.sum("plays").alias("plays"))
        finish(current).write.mode("overwrite").parquet(batch_path(paths.result, batch_id))

    return (
        plays.writeStream.foreachBatch(merge)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def language_popularity(
    plays: DataFrame, members: DataFrame, songs: DataFrame, paths: StreamPaths, trigger: dict | None = None
) -> StreamingQuery:
    """Keeps ``(language, plays)`` up to date: listens rows per song language, null a group."""
    return _add_batches(
        plays,
        paths,
        "language double, plays bigint",
        ["language"],
        lambda batch: popularity(batch, members, songs, "language"),
        lambda counts: counts,
        trigger,
    )


def genre_share_by_gender(
    plays: DataFrame, members: DataFrame, songs: DataFrame, paths: StreamPaths, trigger: dict | None = None
) -> StreamingQuery:
    """Keeps each genre's share of male and female plays (gender by prefix) up to date."""
    cohorts = {"cohort": gender_prefix()}
    return _add_batches(
        plays,
        paths,
        "cohort string, genre_ids string, plays bigint",
        ["cohort", "genre_ids"],
        lambda batch: cohort_share(batch, members, songs, cohorts, "genre_ids"),
        lambda counts: share_within(counts, ["cohort"]),
        trigger,
    )


def _keep_sets(
    plays: DataFrame,
    paths: StreamPaths,
    schema: str,
    keys: list[str],
    batch_sets: Callable[[DataFrame], DataFrame],
    finish: Callable[[DataFrame], DataFrame],
    trigger: dict | None,
) -> StreamingQuery:
    """A growing set of distinct ``keys`` rows kept across batches, published through ``finish``.

    Each batch finds its distinct rows with a batch job (adaptive execution, plays collapsed to
    distinct pairs before the joins), adds the ones not yet kept to the kept table
    (``paths.sets``), and publishes ``finish`` of the whole kept set as its snapshot.
    """
    spark = plays.sparkSession
    empty = spark.createDataFrame([], schema)
    kept.create_kept(spark, paths.sets, empty.schema)
    finish(empty).write.mode("ignore").parquet(batch_path(paths.result, -1))

    def merge(batch: DataFrame, batch_id: int) -> None:
        found = batch_sets(batch).select(*keys).distinct().persist()
        try:
            kept.append_new(spark, paths.sets, found, batch_id, keys)
        finally:
            found.unpersist()
        finish(kept.read_kept(spark, paths.sets)).write.mode("overwrite").parquet(batch_path(paths.result, batch_id))

    return (
        plays.writeStream.foreachBatch(merge)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def listeners_by_gender(
    plays: DataFrame, members: DataFrame, songs: DataFrame, paths: StreamPaths, trigger: dict | None = None
) -> StreamingQuery:
    """Keeps the exact number of distinct male and female listeners up to date.

    The kept set holds the (cohort, listener) pairs seen so far, so a listener seen again in a
    later batch is not counted twice.
    """
    cohort = gender_prefix()
    keys, keep = cohort_keys(cohort)

    def finish(pairs: DataFrame) -> DataFrame:
        counts = pairs.groupBy("cohort").agg(F.count(F.lit(1)).alias("listeners"))
        return complete_labels(counts, cohort, ["listeners"])

    return _keep_sets(
        plays,
        paths,
        "cohort string, msno string",
        ["cohort", "msno"],
        lambda batch: listener_keys(batch, members, songs, member_keys=keys, member_filter=keep),
        finish,
        trigger,
    )


def diverse_listeners(
    plays: DataFrame,
    members: DataFrame,
    songs: DataFrame,
    paths: StreamPaths,
    trigger: dict | None = None,
    thresholds: tuple[int, ...] = (2, 3),
) -> StreamingQuery:
    """Keeps the counts of male and female listeners (exact gender) above each genre threshold.

    Each listener's set of genre strings is kept and only grows, so a listener crosses a
    threshold once and never goes back; null genres are kept but not counted.
    """
    cohort = gender_exact()
    keys, keep = cohort_keys(cohort)
    genre = {"genre_ids": F.col("genre_ids")}

    def finish(sets: DataFrame) -> DataFrame:
        per_listener = sets.groupBy("cohort", "msno").agg(F.count("genre_ids").alias("n"))
        counts = per_listener.groupBy("cohort").agg(*[F.count_if(F.col("n") > t).alias(f"over_{t}") for t in thresholds])
        return complete_labels(counts, cohort, [f"over_{t}" for t in thresholds])

    return _keep_sets(
        plays,
        paths,
        "cohort string, msno string, genre_ids string",
        ["cohort", "msno", "genre_ids"],
        lambda batch: listener_keys(batch, members, songs, member_keys=keys, member_filter=keep, song_keys=genre),
        finish,
        trigger,
    )


WORD_COUNT_SCHEMA = "cohort string, word string, occurrences bigint"


def title_word_counts(
    plays: DataFrame,
    members: DataFrame,
    songs: DataFrame,
    song_info: DataFrame,
    paths: StreamPaths,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keeps word frequencies in played plain titles, per exact gender, up to date.

    Each micro-batch is counted with the batch word-count job, which splits every distinct title
    of the batch once rather than once per play (a popular song with a long title is split once),
    and the batch counts are added to the previous snapshot into the batch's own snapshot folder.
    A replayed batch reads the same earlier snapshot and rewrites the same folder.
    """
    spark = plays.sparkSession
    cohort = gender_exact()
    spark.createDataFrame([], WORD_COUNT_SCHEMA).write.mode("ignore").parquet(batch_path(paths.result, -1))

    def merge(batch: DataFrame, batch_id: int) -> None:
        snapshots = spark.read.schema(f"{WORD_COUNT_SCHEMA}, batch int").parquet(paths.result)
        prev = snapshots.where(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
        previous = snapshots.where(F.col("batch") == (-1 if prev is None else prev)).drop("batch")
        fresh = batch_title_word_counts(batch, members, songs, song_info, cohort)
        current = previous.unionByName(fresh).groupBy("cohort", "word").agg(F.sum("occurrences").alias("occurrences"))
        current.write.mode("overwrite").parquet(batch_path(paths.result, batch_id))

    return (
        plays.writeStream.foreachBatch(merge)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The result published after the newest micro-batch."""
    snapshots = spark.read.parquet(paths.result)
    newest = snapshots.agg(F.max("batch")).first()[0]
    return snapshots.where(F.col("batch") == newest).drop("batch")
