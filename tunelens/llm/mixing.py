"""Mixing sources to target weights, with a limit on how often any source is repeated.

Each source is owed a share of the mix by its weight, but no more than ``max_epochs`` times its own
size. What capped sources cannot take is shared out among the others by weight, again and again
until nobody is above the cap. That fixed point is a water level: every source gets its weight times
the level or its cap, whichever is less. Sorted by cap per weight, the capped sources come first, so
running sums over the list of sources give the level at once.

Every document is then taken a whole number of times, and a seeded selection of documents once
more for the remaining fraction. The selection walks through a source from its long documents to
its short ones and carries the error along, so the words taken end up within a short document of the
target. Large sources are walked in many independent chunks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunelens.llm.corpus import ROW, corpus_table, row_of, saved, unpack, words

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_EPOCHS = 2.0
#: Rows of one source that one task walks through in order.
CHUNK_ROWS = 5_000
#: Share of a source's words up to which chance alone decides about a document.
FREE_SHARE = 0.002


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """``target`` for each row of ``sizes`` (``source``, ``source_size``; one row per source).

    Sources in code point order, null last, take ``weights`` in turn. The targets add up to ``share``
    of all sizes unless every source is capped. The list of sources is small next to the corpus.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, F.lit(len(weights))))
    listed = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before, after = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    left = total * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = listed.withColumn("level", left / F.sum("weight").over(after))
    level = F.max("level").over(Window.partitionBy())
    return levels.withColumn("target", F.least("cap", level * F.col("weight"))).drop("weight", "cap", "level")


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``copies`` to rows that come sorted by ``walk``; the error carries over within a walk."""
    walk, owed = None, 0.0
    for batch in batches:
        columns = ("walk", "size", "ratio", "draw", "source_size")
        walks, sizes, ratios, draws, totals = (batch.column(c).to_numpy() for c in columns)
        # A long document of a small source is taken if at least about half of it is owed: an error there
        # would be more than the shorter ones can make up for.
        free = np.minimum(1.0, FREE_SHARE * totals / np.maximum(sizes, 1))
        limits = np.where(sizes > 0, 0.5 + (draws - 0.5) * free, draws)
        whole = np.floor(ratios)
        extra = np.zeros(len(sizes), np.int32)
        rows = zip(walks.tolist(), sizes.tolist(), (ratios - whole).tolist(), limits.tolist(), strict=True)
        for i, (now, size, part, limit) in enumerate(rows):
            if now != walk:
                walk, owed = now, 0.0
            owed += part * size
            if part and (owed > limit * size if size else limit < part):
                extra[i] = 1
                owed -= size
        copies = pa.array(whole.astype(np.int32) + extra)
        kept = [batch.column(c) for c in (ROW, "size", "source_size", "target")]
        yield pa.RecordBatch.from_arrays([*kept, copies], [ROW, "size", "source_size", "target", "copies"])


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    into: str = "mix",
    columns: Sequence[str] | None = None,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with a struct column ``into``: ``size``, ``source_size``, ``target``, ``copies``.

    ``size`` counts words. ``copies`` says how often the mix takes the row, ``max_epochs`` times at
    most. A null source is a source of its own; a null or empty text has size 0. The selection
    depends on ``seed``, key and text only, so reruns agree, and repeated rows can get different
    ``copies``. An input column named ``into`` is replaced. An empty table gives an empty result.
    ``columns`` names the input columns to return, all by default.
    """
    sized = docs.select(
        row_of(docs, columns),
        F.col(source).alias("source"),
        F.size(words(F.col(text))).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("mark"),
    )
    sized = saved(sized, "mixing")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    targets = saved(source_targets(sizes, weights, share, max_epochs).withColumnRenamed("source", "name"), "mixing")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    chunk = F.pmod(F.xxhash64("mark"), F.ceil(F.col("rows") / F.lit(CHUNK_ROWS)))
    walks = sized.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        ROW,
        "size",
        "source_size",
        "target",
        ratio.alias("ratio"),
        F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull(), chunk).alias("walk"),
        (F.shiftrightunsigned("mark", 11) / F.lit(float(1 << 53))).alias("draw"),
    )
    ordered = walks.repartition("walk").sortWithinPartitions(
        "walk", F.desc(F.floor(F.log2(F.col("size") + 1))), "draw", "size"
    )
    schema = StructType([sized.schema[ROW]])
    for name, kind in {"size": "long", "source_size": "long", "target": "double", "copies": "integer"}.items():
        schema = schema.add(name, kind)
    return unpack(ordered.mapInArrow(_choose, schema), into, F.struct(*schema.names[1:]))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    mixed = mix_sources(corpus_table(spark, tables_dir, "documents"), columns=["doc_id"])
    taken = (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken, "mix.copies")
