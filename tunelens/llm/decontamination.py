"""Benchmark passages inside training documents, found by spaced seeds.

A seed hashes four words of a five- or seven-word window and ignores the words between them, so it
still matches when a word there was replaced. Seeds of all benchmark items are joined with the seeds
of all documents. Each hit names an alignment of an item with a document; along it the item's words
are compared with the document's one by one. The overlap counts if enough of them agree, over the whole
item or within any window of it, so parts of an item and copies with words put in or left out count too.
Items too short for two such windows may have one word put in or left out. Items too short for a seed
must stand in the document as they are. Words are compared in lower case and without punctuation.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.corpus import corpus_table, let, saved

#: Share of an item's words that must stand in the document, each at its place.
MIN_OVERLAP = 0.8
#: Words of the windows in which the same share is enough: 13 of 16 words.
WINDOW = 16
#: Word positions that each seed looks at; it ignores the words between them.
MASKS = ((0, 1, 3, 4), (0, 1, 5, 6))
SHORTEST = min(mask[-1] for mask in MASKS) + 1
#: Benchmark words whose seeds and passages are sent to every executor at once, at about 150 bytes a
#: word. A larger benchmark is searched in blocks of about this size, one pass over the documents each.
BLOCK_WORDS = 500_000


def tokens(text: Column) -> Column:
    """Hashes of the text's words in lower case; punctuation and blanks separate words."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", " ")
    return F.transform(F.array_remove(F.split(plain, " "), ""), lambda w: F.xxhash64(w))


def _seeds(texts: DataFrame) -> DataFrame:
    """One row for each seed of ``words``: its hash ``seed`` and the place ``at`` where it starts."""
    n = F.size("words")
    starts = F.when(n >= SHORTEST, F.sequence(F.lit(0), n - SHORTEST))
    placed = texts.withColumn("at", F.explode(starts))
    seeds = [
        F.when(F.col("at") + mask[-1] < n, F.xxhash64(F.lit(m), *[F.get("words", F.col("at") + i) for i in mask]))
        for m, mask in enumerate(MASKS)
    ]
    return placed.withColumn("seed", F.explode(F.array(*seeds))).where("seed is not null")


def _agreeing(document: Column, item: Column, shift: Column) -> Column:
    """Places of the item's words that the document has ``shift`` places further on, in order."""
    places = F.transform(item, lambda w, i: F.when(F.get(document, i + shift) == w, i))
    return F.array_compact(places)


def _dense(places: Column, enough: int) -> Column:
    """Whether a window of ``WINDOW`` words holds ``enough`` of the ``places``."""
    n = F.greatest(F.size(places) - enough + 1, F.lit(0))
    spans = F.zip_with(F.slice(places, 1, n), F.slice(places, F.lit(enough), n), lambda first, last: last - first)
    return F.exists(spans, lambda span: span < WINDOW)


def _continued(first: Column, second: Column) -> Column:
    """The most words that agree if ``second`` takes over somewhere behind the places of ``first``."""
    return F.array_max(F.transform(first, lambda p, i: i + 1 + F.size(F.filter(second, lambda q: q > p))))


def _mended(places: Column, document: Column, item: Column, shift: Column) -> Column:
    """How many words agree if the document may have one word more or less within the item."""

    def either_order(other: Column) -> Column:
        return F.greatest(_continued(places, other), _continued(other, places))

    return F.greatest(*[let(_agreeing(document, item, shift + step), either_order) for step in (1, -1)])


def _short_items(texts: DataFrame, items: DataFrame, lengths: list[int], key: str) -> DataFrame:
    """Where the items of the given ``lengths`` stand word by word in the texts: ``key``, ``item``, ``at``."""

    def runs(n: int) -> DataFrame:
        last = F.size("words") - n
        starts = F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at")
        run = F.slice("words", F.col("at") + 1, F.lit(n)).alias("passage")
        return texts.select(key, "words", starts).select(key, run, "at")

    placed = reduce(DataFrame.union, [runs(n) for n in lengths])
    wanted = F.broadcast(items.select("item", "passage"))
    return placed.join(wanted, "passage").select(key, "item", "at")


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    min_overlap: float = MIN_OVERLAP,
    min_words: int = 1,
) -> DataFrame:
    """Documents that hold a benchmark item: ``key``, ``item_id``, ``start_word``, ``overlap``.

    An item is held if ``min_overlap`` of its words stand in the document, each at its place, or that
    share of any ``WINDOW`` words in a row. One row for each pair of document key and item, with the best
    alignment: ``overlap`` is the share of all the item's words that agree there, and ``start_word`` is
    where the item's first word belongs, below 0 if the document begins later. Items under twice
    ``WINDOW`` words may have one word put in or left out; their ``overlap`` counts both sides of it. Items of one to four words must
    stand in the document unchanged. Items under ``min_words`` words are left out. Null and empty texts hold nothing; rows with a null
    key are searched like others and reported under that key. Repeated rows are reported once. Other
    columns are ignored. Either table may be empty.
    """
    read = benchmark.select(F.col(item_key).alias("item"), tokens(F.col(item_text)).alias("passage")).distinct()
    read = read.where(F.size("passage") >= max(min_words, 1))
    items = saved(read.withColumn("id", F.xxhash64("item", "passage")), "benchmark")
    length = F.size("passage")
    n_words, lengths = items.agg(F.sum(length), F.collect_set(F.when(length < SHORTEST, length))).first()
    blocks = -(-(n_words or 0) // BLOCK_WORDS) or 1
    texts = docs.select(F.col(key).alias(key), tokens(F.col(text)).alias("words"))
    shift = F.col("at") - F.col("item_at")
    enough = math.ceil(min_overlap * WINDOW)
    found = []
    for block in range(blocks):
        part = items.where(F.pmod("id", F.lit(blocks)) == block) if blocks > 1 else items
        wanted = _seeds(part.select("id", F.col("passage").alias("words")))
        wanted = wanted.select("seed", F.col("at").alias("item_at"), "id")
        hits = _seeds(texts).join(F.broadcast(wanted), "seed").join(F.broadcast(part), "id")
        places = _agreeing(F.col("words"), F.col("passage"), shift)

        def measure(p: Column) -> Column:
            mended = F.when(length < 2 * WINDOW, _mended(p, F.col("words"), F.col("passage"), shift))
            return let(
                F.greatest(F.size(p), mended) / length,
                lambda overlap: F.struct(
                    ((overlap >= min_overlap) | _dense(p, enough)).alias("held"),
                    overlap.alias("overlap"),
                    (-shift).alias("back"),
                ),
            )

        found.append(hits.select(key, "item", let(places, measure).alias("measured")))
        if lengths:
            whole = F.struct(F.lit(True).alias("held"), F.lit(1.0).alias("overlap"), (-F.col("at")).alias("back"))
            found.append(_short_items(texts, part, lengths, key).select(key, "item", whole.alias("measured")))
    best = F.max("measured").alias("best")
    # Filtering after the aggregation keeps the comparison out of the join, which then runs as generated code.
    overlaps = reduce(DataFrame.union, found).groupBy(key, "item").agg(best).where("best.held")
    return overlaps.select(key, F.col("item").alias("item_id"), (-F.col("best.back")).alias("start_word"), "best.overlap")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it starts."""
    docs, benchmark = (corpus_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return find_overlaps(docs, benchmark)
