"""Near-duplicate documents by SimHash fingerprints and a hierarchical index in Gray order.

Every text gets a 64-bit fingerprint: each bit is the majority of that bit over the hashes of the
text's word shingles, so similar texts differ in few bits. To link fingerprints that differ in at
most ``max_distance`` bits:

- the bits are cut into ``max_distance + 2`` blocks. Two close fingerprints agree in at least two
  blocks, so each is entered once under every pair of blocks, and only entries with equal bits in
  their two blocks can match;
- entries are sorted by these bits and the Gray rank, which puts similar patterns side by side, and
  cut into parts of bounded size, so one crowded entry is spread over many tasks;
- over each part stands a tree. A node keeps the bits that all its fingerprints share; the number of
  shared bits in which two nodes differ is a lower bound for everything below them, so whole groups
  are pruned at once. Parts of one crowded entry are compared the same way.

What leaves a part is a spanning set of links, not all pairs. Connected components join the links.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.components import component_centres, join_groups
from tunelens.llm.corpus import ROW, corpus_table, row_of, saved, unpack

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Fingerprints in one part of the index; a part is searched within one task.
PART_SIZE = 4096
FANOUT = 16
#: Node pairs examined together; bounds the memory of a search.
FRONTIER = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a text; 0 when it has no words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in tokens])))
    width = min(shingle_words, len(tokens))
    ends = starts[width:] - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(ends)].tolist(), ends.tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(F.col(text))


def _gray_rank(bits: Column) -> Column:
    """Place of ``bits`` in the sequence of Gray codes: each bit is the parity of all bits above it."""
    for step in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, step))
    return bits


def _entries(distinct: DataFrame, max_distance: int) -> DataFrame:
    """``(entry, fp, rank)``: each fingerprint once under every pair of bit blocks."""
    edges = np.linspace(0, 64, max_distance + 3).astype(int).tolist()
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    signed = [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(masks, 2))]
    fp = F.col("fp")
    keys = [F.xxhash64(F.lit(i), fp.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)]
    return distinct.select(F.explode(F.array(*keys)).alias("entry"), "fp", _gray_rank(fp).alias("rank"))


class _Tree:
    """Levels of nodes over fingerprints sorted by entry and Gray rank; a node never spans entries."""

    def __init__(self, entry: np.ndarray, fps: np.ndarray):
        bits = np.array(fps, np.int64).view(np.uint64)
        self.ones, self.zeros, self.first = [bits], [~bits], []
        while True:
            new = np.flatnonzero(np.concatenate(([True], entry[1:] != entry[:-1])))
            size = np.diff(np.append(new, len(entry)))
            place = np.arange(len(entry)) - np.repeat(new, size)
            start = np.flatnonzero(place % FANOUT == 0)
            self.first.append(np.append(start, len(entry)))
            self.ones.append(np.bitwise_and.reduceat(self.ones[-1], start))
            self.zeros.append(np.bitwise_and.reduceat(self.zeros[-1], start))
            entry = entry[start]
            if len(start) == len(new):
                break


def close_pairs(left: _Tree, right: _Tree, roots: tuple, max_distance: int) -> Iterator[tuple]:
    """Positions of fingerprints within ``max_distance`` bits, in batches, below pairs of root nodes.

    Within one tree (``left is right``) each pair comes once.
    """
    a, b = roots
    stack = [(len(left.first), len(right.first), a, b)]
    while stack:
        up, down, a, b = stack.pop()
        if len(a) > FRONTIER // FANOUT**2 and up + down:
            half = len(a) // 2
            stack += [(up, down, a[:half], b[:half]), (up, down, a[half:], b[half:])]
            continue
        if up == down == 0:
            if len(a):
                yield a, b
            continue
        for tree, level, side in ((left, up, 0), (right, down, 1)):
            if level:
                own = (a, b)[side]
                first = tree.first[level - 1]
                count = first[own + 1] - first[own]
                ends = np.cumsum(count)
                child = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[own] - ends + count, count)
                other = np.repeat((a, b)[1 - side], count)
                a, b = (child, other) if side == 0 else (other, child)
        up, down = max(up - 1, 0), max(down - 1, 0)
        if left is right:
            keep = a < b if up == 0 else a <= b
            a, b = a[keep], b[keep]
        apart = np.bitwise_count(left.ones[up][a] & right.zeros[down][b])
        apart += np.bitwise_count(left.zeros[up][a] & right.ones[down][b])
        near = apart <= max_distance
        stack.append((up, down, a[near], b[near]))


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (smallest position of each component) after linking positions ``a`` and ``b``."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]


LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])
#: A row is either a link or the summary of one entry's fingerprints in one part.
PART = pa.schema(
    [*LINK]
    + [(c, pa.int64()) for c in ("entry", "part", "ones", "zeros")]
    + [("fps", pa.list_(pa.int64())), ("whole", pa.bool_())]
)


def _batch(schema: pa.Schema, n: int, **columns) -> pa.RecordBatch:
    """``n`` rows with the given columns; the others are null."""
    return pa.record_batch([pa.array(columns.get(f.name, [None] * n), f.type) for f in schema], schema=schema)


def _spanning(labels: np.ndarray, fps: np.ndarray) -> dict:
    moved = np.flatnonzero(labels != np.arange(len(fps)))
    return {"n": len(moved), "a": fps[moved], "b": fps[labels[moved]]}


def _link_parts(max_distance: int):
    """Links inside parts, and a summary of each entry that may go on in another part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PART_SIZE):
                entry, fps = (batch.column(c).slice(at, PART_SIZE).to_numpy() for c in ("entry", "fp"))
                tree, labels = _Tree(entry, fps), np.arange(len(fps))
                top = np.arange(len(tree.ones[-1]))
                for a, b in close_pairs(tree, tree, (top, top), max_distance):
                    labels = _join(labels, a, b)
                yield _batch(PART, **_spanning(labels, fps))
                for key in {entry[0], entry[-1]}:
                    own = np.flatnonzero(entry == key)
                    part = fps[own]
                    yield _batch(
                        PART,
                        1,
                        entry=[key],
                        part=[xxhash.xxh64_intdigest(part.tobytes()) >> 1],
                        ones=[np.bitwise_and.reduce(part)],
                        zeros=[np.bitwise_and.reduce(~part)],
                        fps=[part],
                        whole=[bool((labels[own] == labels[own[0]]).all())],
                    )

    return run


def _link_across(max_distance: int):
    """Links between two parts of one entry; one link is enough where each part hangs together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                x, y = np.array(row["fps"], np.int64), np.array(row["other_fps"], np.int64)
                left, right = _Tree(np.zeros(len(x)), x), _Tree(np.zeros(len(y)), y)
                both, labels, root = np.concatenate((x, y)), np.arange(len(x) + len(y)), np.zeros(1, np.int64)
                one_is_enough = row["whole"] and row["other_whole"]
                for a, b in close_pairs(left, right, (root, root), max_distance):
                    if one_is_enough:
                        a, b = a[:1], b[:1]
                    labels = _join(labels, a, b + len(x))
                    if one_is_enough:
                        break
                yield _batch(LINK, **_spanning(labels, both))

    return run


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` within ``max_distance`` bits."""
    ordered = _entries(distinct, max_distance).repartitionByRange("entry", "rank").sortWithinPartitions("entry", "rank")
    found = ordered.select("entry", "fp").mapInArrow(_link_parts(max_distance), "a long, b long, entry long, part long, ones long, zeros long, fps array<long>, whole boolean")
    parts = saved(found, "simhash-parts")
    ends = parts.where("entry is not null").select("entry", "part", "fps", "ones", "zeros", "whole")
    others = ends.select("entry", *[F.col(c).alias(f"other_{c}") for c in ends.columns[1:]])
    apart = F.bit_count(F.col("ones").bitwiseAND(F.col("other_zeros"))) + F.bit_count(
        F.col("zeros").bitwiseAND(F.col("other_ones"))
    )
    pairs = ends.join(others, "entry").where((F.col("part") < F.col("other_part")) & (apart <= max_distance))
    across = pairs.select("fps", "whole", "other_fps", "other_whole").mapInArrow(
        _link_across(max_distance), "a long, b long"
    )
    return parts.where("a is not null").select("a", "b").union(across)


def group_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    into: str = "near_duplicates",
    columns: Sequence[str] | None = None,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``docs`` with a struct column ``into``: ``fingerprint``, ``component_id`` and ``centre``.

    ``component_id`` is the smallest key among all rows that can be reached over links (null only if
    all their keys are null); ``centre`` identifies the group and is never null. Null and empty texts
    have no words and share fingerprint 0, which links like any other. Repeated rows share a group.
    An input column named ``into`` is replaced. An empty table gives an empty result. ``columns``
    names the input columns to return, all by default; ``key`` must be among them.
    """
    marked = docs.select(row_of(docs, columns), fingerprint_column(text, shingle_words).alias("fp"))
    marked = saved(marked, "simhash")
    least = marked.groupBy("fp").agg(F.min(F.col(ROW)[key]).alias("least"))
    centres = component_centres(fingerprint_links(least.select("fp"), max_distance))
    placed = least.join(centres, F.col("fp") == F.col("node"), "left").select(
        "fp", "least", F.coalesce("centre", "fp").alias("centre")
    )
    placed = saved(placed, "simhash-groups")
    groups = placed.groupBy("centre").agg(F.min("least").alias("component_id"), F.count(F.lit(1)).alias("size"))
    found = join_groups(placed.select("fp", "centre"), groups, "centre", placed.count())
    name = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return unpack(marked.join(found, "fp"), into, F.struct(name, "component_id", "centre"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    grouped = group_near_duplicates(corpus_table(spark, tables_dir, "documents"), columns=["doc_id"])
    return grouped.select("doc_id", "near_duplicates.fingerprint", "near_duplicates.component_id")
