"""Prepares the ``documents`` of a tables folder for training a language model.

The stages run in the order of ``STAGES``. Each takes what its predecessor kept, written as Parquet
and read again, so a lost executor never repeats earlier stages. All but the last return rows with
the columns of ``documents``; the last adds ``shard`` and ``slot``.

Columns of any name come through unchanged, since the operators see only the ones they need. Rows with a
null text fail the quality rules; null and repeated ids are ids like any other; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.corpus import corpus_table, row_of, saved
from tunelens.llm.decontamination import find_overlaps
from tunelens.llm.mixing import mix_sources
from tunelens.llm.quality import rate_quality
from tunelens.llm.sharding import assign_shards
from tunelens.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, group_near_duplicates

#: Column that holds a whole document while an operator works on a few of its columns.
DOCUMENT = "document"
#: Column that carries an operator's result within a stage.
RESULT = "result"
#: Column that tells documents apart by id and text.
MARK = "mark"
#: Benchmark items with fewer words may stand in any text, so they don't show that it was copied.
TELLING_WORDS = 5


def _packed(docs: DataFrame, *columns: str) -> DataFrame:
    """Each document as one value, beside the columns that an operator reads and a mark of its id and text."""
    mark = [F.xxhash64("doc_id", "text").alias(MARK)] if MARK in columns else []
    return docs.select(row_of(docs).alias(DOCUMENT), *[F.col(c) for c in columns if c != MARK], *mark)


def _free(name: str, docs: DataFrame) -> str:
    """``name``, with underscores behind it as long as ``docs`` has a column of that name."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail a quality rule."""
    rated = rate_quality(_packed(docs, "text", "lang"), into=RESULT, columns=[DOCUMENT])
    return rated.where(f"{RESULT}.kept").select(f"{DOCUMENT}.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates, once.

    The groups are found without carrying the documents along; only the final selection moves them.
    """
    marked = _packed(docs, "doc_id", "text", MARK)
    grouped = group_near_duplicates(
        marked, into=RESULT, columns=["doc_id", MARK], shingle_words=SHINGLE_WORDS, max_distance=MAX_DISTANCE
    )
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", MARK)).alias("first")
    chosen = saved(grouped.groupBy(f"{RESULT}.centre").agg(first).select(f"first.{MARK}"), "chosen")
    kept = marked.select(DOCUMENT, MARK).join(chosen, MARK, "left_semi")
    return kept.dropDuplicates([MARK]).select(f"{DOCUMENT}.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark, but no others with the same or no id."""
    marked = _packed(docs, "text", MARK)
    found = find_overlaps(marked, corpus_table(spark, sf_dir, "benchmark"), key=MARK, min_words=TELLING_WORDS)
    found = saved(found.select(MARK).distinct(), "contaminated")
    return marked.join(found, MARK, "left_anti").select(f"{DOCUMENT}.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents so that the sources meet their weights."""
    mixed = mix_sources(_packed(docs, "doc_id", "text", "source"), into=RESULT, columns=[DOCUMENT])
    times = F.array_repeat(F.lit(0), F.col(f"{RESULT}.copies"))
    return mixed.select(DOCUMENT, F.explode(times)).select(f"{DOCUMENT}.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives every row a ``shard`` and its place there, ``slot``.

    Where the documents have columns of these names, the new ones get an underscore behind theirs.
    """
    placed = assign_shards(_packed(docs, "doc_id", "text", MARK), into=RESULT, columns=[DOCUMENT])
    added = [F.col(f"{RESULT}.{name}").alias(_free(name, docs)) for name in ("shard", "slot")]
    return placed.select(f"{DOCUMENT}.*", *added)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` in ``sf_dir`` and returns the sharded rows."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
