"""Ranked lexical search of many queries at once, sharing the work on terms that queries have in common.

A document's score for a query is the sum of the scores of the query's terms in it. Queries of one
collection repeat each other's terms, so their sums are planned together, as a graph of shared sums:
the pair of terms (or sums) that most queries hold becomes a sum of its own, again and again, until no
two queries share a pair. Each document's score for a shared sum is then computed once and used by
every query above it.

Documents are read once to count the query terms in them, and never move: every task scores its own
documents and passes on only the best few for each query. Queries are searched in blocks of bounded
size, so neither the graph nor a task's memory grows with their number.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelens.llm.corpus import corpus_table, saved

#: Best documents returned for a query.
BEST = 10
#: Query terms planned and searched together.
BLOCK_TERMS = 1 << 15
#: Documents read or scored together within a task, at most.
CHUNK = 1024
#: Scores of nodes held at once within a task; more nodes leave room for fewer documents.
HELD_SCORES = 1 << 22
#: Neighbours in the order of frequency among which a term looks for partners.
REACH = 16

_SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Turns separators into blanks and A-Z into a-z; bytes of other characters stay.
_PLAIN = bytes.maketrans(
    _SEPARATORS + bytes(range(0x41, 0x5B)), b" " * len(_SEPARATORS) + bytes(range(0x61, 0x7B))
)


def terms(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased; null has none."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


@dataclass(frozen=True)
class SharedSums:
    """Sums over terms that several queries use, and what remains to be added for each query.

    Nodes below ``terms`` are terms. Every level holds the numbers of its two addends, and its sums
    are numbered on from the level before. ``parts`` names the nodes that add up to each query.
    """

    terms: int
    levels: list[tuple[np.ndarray, np.ndarray]]
    parts: list[np.ndarray]

    @property
    def size(self) -> int:
        return self.terms + sum(len(left) for left, _ in self.levels)

    def scores(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Each query's scores from ``values``, one row per term and one column per document."""
        nodes = np.zeros((self.size, values.shape[1]), np.int64)
        nodes[: self.terms] = values
        at = self.terms
        for left, right in self.levels:
            np.add(nodes[left], nodes[right], out=nodes[at : at + len(left)])
            at += len(left)
        for part in self.parts:
            yield nodes[part].sum(axis=0)


def share_sums(queries: Sequence[Sequence[int]], n_terms: int) -> SharedSums:
    """Plans the sums of ``queries``, each a set of term numbers below ``n_terms``.

    In every round, pairs of nodes are taken by the number of queries that hold both, most first, as
    long as two queries or more do and neither node is taken yet. Partners are sought among the next
    ``REACH`` nodes of a query in the order of frequency, where terms of the same queries lie close.
    """
    held = [set(q) for q in queries]
    levels, size = [], n_terms
    while True:
        often = Counter(node for q in held for node in q)
        pairs: Counter = Counter()
        for q in held:
            order = sorted((node for node in q if often[node] > 1), key=lambda node: (-often[node], node))
            for i, node in enumerate(order):
                pairs.update((node, other) if node < other else (other, node) for other in order[i + 1 : i + REACH])
        taken: dict[int, tuple[int, int]] = {}
        chosen = []
        for pair, n in sorted(pairs.items(), key=lambda item: (-item[1], item[0])):
            if n < 2:
                break
            if pair[0] not in taken and pair[1] not in taken:
                taken[pair[0]] = taken[pair[1]] = (*pair, size + len(chosen))
                chosen.append(pair)
        if not chosen:
            return SharedSums(n_terms, levels, [np.array(sorted(q), np.int64) for q in held])
        for q in held:
            for a, b, node in {taken[node] for node in q if node in taken}:
                if a in q and b in q:
                    q -= {a, b}
                    q.add(node)
        left, right = np.array(chosen, np.int64).T
        levels.append((left, right))
        size += len(chosen)


def term_weights(frequencies: Sequence[int], documents: int) -> np.ndarray:
    """How much each term tells, from the number of documents that hold it."""
    found = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequencies]
    return np.array(found, np.int64)


class _Best:
    """The best documents of one query so far: higher scores first, then smaller keys, null keys last."""

    def __init__(self, size: int):
        self.size, self.least = size, 1
        self.rows = np.zeros((3, 0), np.int64)

    def offer(self, scores: np.ndarray, missing: np.ndarray, keys: np.ndarray) -> None:
        found = np.flatnonzero(scores >= self.least)
        if not len(found):
            return
        rows = np.concatenate((self.rows, np.stack((-scores[found], missing[found], keys[found]))), axis=1)
        self.rows = rows[:, np.lexsort(rows[::-1])[: self.size]]
        if self.rows.shape[1] == self.size:
            self.least = -int(self.rows[0, -1])


_COUNTED = pa.schema(
    [("key", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))]
)


def _count_terms(vocabulary: dict[bytes, int]):
    """``(key, n, terms, times)`` of each document: all its terms, and those of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                sizes, found, times = [], [], []
                for text in part.column("text"):
                    own = terms(text.as_py())
                    counts = Counter(own)
                    known = [t for t in counts if t in vocabulary]
                    sizes.append(len(own))
                    found.append([vocabulary[t] for t in known])
                    times.append([counts[t] for t in known])
                columns = [part.column("key"), *map(pa.array, (sizes, found, times), _COUNTED.types[1:])]
                yield pa.record_batch(columns, schema=_COUNTED)

    return run


_RANKED = pa.schema([("query", pa.int64()), ("key", pa.int64()), ("score", pa.int64())])


def _score(plan: SharedSums, numbers: Sequence[int], weights: np.ndarray, documents: int, length: int, best: int):
    """The best documents of a task for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = [_Best(best) for _ in numbers]
        width = max(1, min(CHUNK, HELD_SCORES // plan.size))
        for batch in batches:
            for at in range(0, batch.num_rows, width):
                part = batch.slice(at, width)
                found, times = part.column("terms"), part.column("times")
                counts = np.diff(found.offsets.to_numpy())
                place = np.repeat(np.arange(part.num_rows), counts)
                term, tf = found.flatten().to_numpy(), times.flatten().to_numpy()
                n = part.column("n").to_numpy()
                damp = (10 + (90 * n * documents) // length)[place]
                values = np.zeros((plan.terms, part.num_rows), np.int64)
                values[term, place] = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 8 * damp))
                key = part.column("key")
                missing = key.is_null().to_numpy(zero_copy_only=False).astype(np.int64)
                keys = key.fill_null(0).to_numpy()
                for rank, scores in zip(ranks, plan.scores(values), strict=True):
                    rank.offer(scores, missing, keys)
        for number, rank in zip(numbers, ranks, strict=True):
            scores, missing, keys = rank.rows
            columns = [
                pa.array(np.full(len(keys), number), pa.int64()),
                pa.array(keys, pa.int64(), mask=missing.astype(bool)),
                pa.array(-scores, pa.int64()),
            ]
            yield pa.record_batch(columns, schema=_RANKED)

    return run


def _search(docs: DataFrame, queries: list[tuple[int, list[bytes]]], best: int) -> DataFrame | None:
    """``(query, key, score)`` of each task's best documents for one block of queries."""
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, own in queries for t in own}))}
    counted = saved(docs.mapInArrow(_count_terms(vocabulary), "key long, n long, terms array<int>, times array<long>"), "search-terms")
    documents, length = counted.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    if not documents or not vocabulary:
        return None
    frequencies = np.zeros(len(vocabulary), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequencies[term] = df  # one row per term of the block
    plan = share_sums([[vocabulary[t] for t in own] for _, own in queries], len(vocabulary))
    weights = term_weights(frequencies.tolist(), documents)
    score = _score(plan, [number for number, _ in queries], weights, documents, length, best)
    return counted.mapInArrow(score, "query long, key long, score long")


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    query_key: str = "item_id",
    query_text: str = "text",
    best: int = BEST,
) -> DataFrame:
    """``(query_key, rank, key, score)``: the best documents for each query, ranks from 1.

    ``key`` is an integer column. Equal scores go by ascending key, null keys last. Every row of
    ``docs`` and of ``queries`` counts for itself, so a repeated document can take several ranks and a
    repeated query is answered as often. A term counts once in a query, however often it stands there.
    Only scores above 0 are returned: null and empty texts, queries without known terms and empty
    tables give no rows. Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))

    @F.pandas_udf("array<binary>")
    def distinct_terms(column: pd.Series) -> pd.Series:
        return column.map(lambda value: sorted(set(terms(value))))

    asked = queries.select(
        F.col(f"`{query_key}`").alias("query_key"),
        distinct_terms(F.col(f"`{query_text}`")).alias("terms"),
        F.monotonically_increasing_id().alias("query"),
    )
    asked = saved(asked, "search-queries")
    blocks = math.ceil((asked.agg(F.sum(F.size("terms"))).first()[0] or 0) / BLOCK_TERMS)
    found = spark.createDataFrame([], "query long, key long, score long")
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).where(F.size("terms") > 0)
        rows = [(row["query"], [bytes(t) for t in row["terms"]]) for row in own.collect()]  # about BLOCK_TERMS terms
        part = _search(texts, rows, best) if rows else None
        found = found if part is None else found.union(saved(part, "search-found"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(asked.select("query", "query_key"), "query").select(
        F.col("query_key").alias(query_key), "rank", F.col("key").alias(key), "score"
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by weighted common terms."""
    docs, items = (corpus_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return rank_documents(docs, items)
