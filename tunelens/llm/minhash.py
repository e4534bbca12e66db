"""Near copies of documents by MinHash signatures, checked on the full sets of shingles.

A document is the set of its word pairs. Many universal hash functions each keep their smallest value
over the set, and two sets agree in a value as often as they overlap. The values are cut into bands;
sets that agree in a whole band share a bucket.

- Sets meet the first set of each of their buckets. Pairs whose signatures agree often enough are
  confirmed on the full sets. That links nearly all near copies, in a number of pairs that grows with
  the buckets' members, not with their square.
- A bucket whose sets still lie apart is searched completely. Its sets are sorted by size and cut into
  parts of bounded size, so a crowded bucket is spread over many tasks, and parts are compared
  with each other unless their sizes or earlier links settle the matter.

Documents with equal sets are one set throughout. Connected components join the links.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.components import component_centres, join_groups
from tunelens.llm.corpus import ROW, corpus_table, row_of, saved, unpack
from tunelens.operators.skew import split_join

#: Two sets are near copies when they share at least this percentage of all their shingles.
SHARED_PERCENT = 80
BANDS = 28
#: Values in a band. Near copies agree in no band at all in one of two million cases at most.
BAND_VALUES = 4
#: Share of equal values below which a pair isn't checked further; near copies lie far above it.
LEAST_AGREEMENT = 0.55
#: Shingles of the sets compared together, about; bounds the memory of a task.
PART_SHINGLES = 1 << 18
#: An equal set of shingles is dealt over several tasks from this share of all documents on.
HOT_SHARE = 0.02

_SEEDS = np.random.default_rng(2024).integers(0, 1 << 32, (2, BANDS * BAND_VALUES), np.uint64).astype(np.uint32)
_FACTORS, _SHIFTS = _SEEDS[0] | np.uint32(1), _SEEDS[1]
_FEATURES = "n long, digest string, signature array<int>"


class _Hashes(dict):
    """Hash of every word met so far."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


def _mixed(bits: np.ndarray) -> np.ndarray:
    bits = (bits ^ (bits >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return bits ^ (bits >> np.uint64(32))


def shingle_set(text: str | None, known: _Hashes) -> np.ndarray:
    """Sorted distinct hashes of the word pairs of ``text``; a single word stands for itself."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
    if len(hashes) > 1:
        hashes = _mixed(hashes[:-1]) * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    return np.unique(_mixed(hashes))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a set that is not empty."""
    values = shingles.astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 4096):
        hashed = _FACTORS[:, None] * values[at : at + 4096] + _SHIFTS[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def _sets(texts: pd.Series) -> Iterator[np.ndarray]:
    known = _Hashes()
    for text in texts:
        yield shingle_set(text, known)
        if len(known) > 1 << 20:
            known.clear()


def _features(texts: pd.Series) -> pd.DataFrame:
    rows = [
        (len(found), xxhash.xxh3_128_hexdigest(found.tobytes()), signature(found).view(np.int32) if len(found) else None)
        for found in _sets(texts)
    ]
    return pd.DataFrame(rows, columns=["n", "digest", "signature"])


def _shingles(texts: pd.Series) -> pd.Series:
    return pd.Series([found.view(np.int64) for found in _sets(texts)], dtype=object)


def _near(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether two full sets of shingles are near copies."""
    found = []
    for a, b in zip(left, right, strict=True):
        both = len(np.intersect1d(a, b, assume_unique=True))
        found.append(100 * both >= SHARED_PERCENT * (len(a) + len(b) - both))
    return pd.Series(found, dtype=bool)


def _buckets(sets: DataFrame) -> DataFrame:
    """``(bucket, node)`` for every band of every set."""
    bands = [
        F.xxhash64(F.lit(i), F.slice("signature", i * BAND_VALUES + 1, BAND_VALUES)) for i in range(BANDS)
    ]
    return sets.select(F.explode(F.array(*bands)).alias("bucket"), "node")


def _first_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Near copies among sets and the first sets of their buckets."""
    pairs = members.where("node <> first").select("node", "first").distinct()
    one = sets.select("node", F.col("signature").alias("s"), F.col("shingles").alias("x"))
    other = sets.select(F.col("node").alias("first"), F.col("signature").alias("t"), F.col("shingles").alias("y"))
    equal = F.aggregate(F.zip_with("s", "t", lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, e: n + e)
    likely = pairs.join(one, "node").join(other, "first").where(equal >= LEAST_AGREEMENT * len(_FACTORS))
    return likely.where(F.pandas_udf(_near, "boolean")("x", "y")).select(F.col("node").alias("a"), F.col("first").alias("b"))


_SET = pa.struct([("node", pa.int64()), ("group", pa.int64()), ("shingles", pa.list_(pa.int64()))])
_PART = pa.schema(
    [(c, pa.int64()) for c in ("a", "b", "bucket", "part", "least", "most")] + [("sets", pa.list_(_SET))]
)
_PART_SQL = (
    "a long, b long, bucket long, part long, least long, most long, "
    "sets array<struct<node: long, group: long, shingles: array<long>>>"
)


def _link(sets: list[dict], others: list[dict] | None = None) -> list[tuple[int, int]]:
    """Links that connect all near copies among ``sets``, or between them and ``others``.

    Sets of one group are connected already.
    """
    against = sets if others is None else others
    rows = [np.asarray(s["shingles"], np.int64) for s in against]
    sizes = np.array([len(r) for r in rows])
    flat = np.concatenate(rows)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], np.repeat(np.arange(len(rows)), sizes)[order]
    groups = np.array([s["group"] for s in against])
    links = []
    for i, one in enumerate(sets):
        own = groups[i] if others is None else one["group"]
        if (groups == own).all():
            continue
        mine = np.asarray(one["shingles"], np.int64)
        first, last = np.searchsorted(flat, mine), np.searchsorted(flat, mine, "right")
        counts = last - first
        at = np.arange(int(counts.sum())) + np.repeat(first - np.cumsum(counts) + counts, counts)
        both = np.bincount(owner[at], minlength=len(rows))
        near = (100 * both >= SHARED_PERCENT * (len(mine) + sizes - both)) & (groups != own)
        for group in np.unique(groups[near]):
            found = int(np.flatnonzero(near & (groups == group))[0])
            links.append((one["node"], against[found]["node"]))
        groups[np.isin(groups, groups[near])] = own
    return links


def _rows(links: list[tuple[int, int]], parts: Sequence[dict] = ()) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links] + list(parts), schema=_PART)


def _link_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside parts, and the sets of each bucket that may go on in another part."""
    for batch in batches:
        ends = np.cumsum(batch.column("n").to_numpy())
        at = 0
        while at < batch.num_rows:
            base = ends[at - 1] if at else 0
            until = max(at + 1, int(np.searchsorted(ends, base + PART_SHINGLES, "right")))
            rows = batch.slice(at, until - at).to_pylist()
            links, parts, start = [], [], 0
            for i in range(1, len(rows) + 1):
                if i == len(rows) or rows[i]["bucket"] != rows[start]["bucket"]:
                    run = rows[start:i]
                    links += _link(run)
                    if start == 0 or i == len(rows):
                        sizes = [r["n"] for r in run]
                        part = {"bucket": run[0]["bucket"], "part": run[0]["node"], "sets": run}
                        parts.append(part | {"least": min(sizes), "most": max(sizes)})
                    start = i
            yield _rows(links, parts)
            at = until


def _link_across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the sets of two parts of one bucket."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield _rows(_link(row["sets"], row["others"])).select(["a", "b"])


def _crowded_links(members: DataFrame, sets: DataFrame, centres: DataFrame) -> DataFrame:
    """All further near copies within buckets whose sets are not connected yet."""
    placed = members.join(centres, "node", "left").select(
        "bucket", "node", F.coalesce("centre", "node").alias("group")
    )
    apart = placed.groupBy("bucket").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g <> h")
    open_sets = placed.join(apart.select("bucket"), "bucket", "left_semi").join(
        sets.select("node", "n", "shingles"), "node"
    )
    ordered = open_sets.repartitionByRange("bucket", "n", "node").sortWithinPartitions("bucket", "n", "node")
    found = ordered.select("bucket", "n", "node", "group", "shingles").mapInArrow(_link_parts, _PART_SQL)
    found = saved(found, "minhash-parts")
    parts = found.where("bucket is not null").select("bucket", "part", "least", "most", "sets")
    others = parts.select("bucket", *[F.col(c).alias(f"other_{c}") for c in parts.columns[1:]])
    alike = (F.col("least") * 100 >= F.col("other_most") * SHARED_PERCENT) | (
        (F.col("most") * 100 >= F.col("other_least") * SHARED_PERCENT)
        & (F.col("other_most") * 100 >= F.col("least") * SHARED_PERCENT)
    )
    pairs = parts.join(others, "bucket").where((F.col("part") < F.col("other_part")) & alike)
    across = pairs.select("sets", F.col("other_sets").alias("others")).mapInArrow(_link_across, "a long, b long")
    return found.where("a is not null").select("a", "b").union(across)


def near_copy_links(distinct: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all near copies among the texts whose ``node`` is in ``distinct``.

    ``texts`` holds ``(node, signature, content)``. Full sets are made only where sets share a bucket.
    """
    keyed = _buckets(texts.select("node", "signature").join(distinct, "node", "left_semi"))
    shared = keyed.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    shared = saved(shared.where("first <> last").drop("last"), "minhash-shared")
    members = saved(keyed.join(shared, "bucket"), "minhash-buckets")
    nodes = saved(members.select("node").distinct(), "minhash-nodes")
    shingles = F.pandas_udf(_shingles, "array<long>")
    sets = texts.join(nodes, "node", "left_semi").withColumn("shingles", shingles("content"))
    sets = saved(sets.select("node", F.size("shingles").alias("n"), "signature", "shingles"), "minhash-sets")
    first = saved(_first_links(members, sets), "minhash-links")
    return first.union(_crowded_links(members, sets, component_centres(first)))


def group_near_copies(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    into: str = "near_copies",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest key that can be reached over near copies, the document's own
    included; nulls are passed over. ``kept`` is true where it equals the document's key, so a group
    keeps one document, or more if that key repeats or all its keys are null. Null and empty texts have
    no shingles and link with nothing. Repeated rows are near copies of each other. An input column
    named ``into`` is replaced. An empty table gives an empty result. ``columns`` names the input
    columns to return, all by default; ``key`` must be among them.
    """
    content = F.col(f"`{text}`")
    carried = columns is None or text in columns
    marked = docs.select(
        row_of(docs, columns),
        *([] if carried else [content.alias("content")]),
        F.pandas_udf(_features, _FEATURES)(content).alias("found"),
        F.monotonically_increasing_id().alias("node"),
    )
    marked = saved(marked.select("*", "found.*").drop("found"), "minhash")
    classes = marked.where("n > 0").groupBy("digest").agg(
        F.min("node").alias("node"), F.min(F.col(ROW)[key]).alias("least"), F.count(F.lit(1)).alias("copies")
    )
    classes = saved(classes, "minhash-classes")
    texts = marked.select("node", "signature", (F.col(ROW)[text] if carried else F.col("content")).alias("content"))
    centres = component_centres(near_copy_links(classes.select("node"), texts))
    placed = classes.join(centres, "node", "left").select(
        "digest", "least", "copies", F.coalesce("centre", "node").alias("centre")
    )
    placed = saved(placed, "minhash-centres")
    groups = placed.groupBy("centre").agg(F.min("least").alias("component_id"), F.count(F.lit(1)).alias("size"))
    placed = join_groups(placed, groups, "centre", placed.count()).select("digest", "copies", "component_id")
    placed = saved(placed, "minhash-groups")
    total = placed.agg(F.sum("copies")).first()[0] or 0
    hot = placed.where(F.col("copies") >= max(2, HOT_SHARE * total)).select("digest").collect()  # 50 at most
    rows = marked.select(ROW, "n", "digest", "node")
    own = F.col(ROW)[key]
    alone = rows.where("n = 0").select(ROW, "n", own.alias("component_id"))
    linked = split_join(rows.where("n > 0"), placed.drop("copies"), "digest", [r["digest"] for r in hot], ["node"])
    found = linked.select(ROW, "n", "component_id").union(alone)
    kept = own.eqNullSafe(F.col("component_id")).alias("kept")
    return unpack(found, into, F.struct(F.col("n").alias("n_shingles"), "component_id", kept))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy group of every document, and whether the document stands for it."""
    grouped = group_near_copies(corpus_table(spark, tables_dir, "documents"), columns=["doc_id"])
    return grouped.select("doc_id", "near_copies.n_shingles", "near_copies.component_id", "near_copies.kept")
