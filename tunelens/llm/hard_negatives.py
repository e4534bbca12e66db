"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Every anchor meets every other row, but few are scored where vectors differ in their dimensions. The
rows are dealt into blocks, and each block keeps one list per dimension, sorted by that dimension. For
an anchor, the lists are read from the end that its sign favours, a few places at a time. Each new row
is scored exactly. What the lists hold at the current depth bounds the score of every row not yet seen
(the threshold), so the search of a block ends once the threshold is strictly below the last score
wanted. Blocks report their own best rows; the best of these are the answer.

Anchors are a part of the rows and grow with them. They go to the blocks in groups of bounded size, by
a join on block and group, so no task holds all anchors or all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelens.llm.corpus import corpus_table, saved

#: Rows with sorted lists of their own, on average.
BLOCK_ROWS = 8192
#: Anchors searched together in one block, on average.
GROUP_ANCHORS = 1024
#: Depth of the first look into the sorted lists; each further look goes four times as deep.
FIRST_DEPTH = 16

POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these percentages of the positive's score.
LOWEST, HIGHEST = 30, 90
#: Factor by which components are multiplied before rounding down.
SCALE = 256


class SortedLists:
    """The rows of a block with one list per dimension, sorted by that dimension.

    ``values`` holds the lists, lowest value first. ``places`` says where each row stands in every
    list, read from the top in its first half and from the bottom in the second.
    """

    def __init__(self, vectors: np.ndarray):
        n, self.width = vectors.shape
        lists = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, lists, axis=0)
        place = np.empty((self.width, n), np.min_scalar_type(n))
        np.put_along_axis(place, lists.T, np.arange(n, dtype=place.dtype)[None], axis=1)
        self.places = np.concatenate((n - 1 - place, place))
        self.largest = int(np.abs(vectors).max(initial=0))
        self.vectors = vectors
        self.floats = vectors.astype(np.float32)

    def scores(self, rows: np.ndarray | slice, anchor: np.ndarray) -> np.ndarray:
        """Exact integer scores; floating point is used where it is exact, for its speed."""
        bound = self.largest * int(np.abs(anchor).max(initial=0)) * self.width
        if bound < 1 << 24:
            return (self.floats[rows] @ anchor.astype(np.float32)).astype(np.int64)
        return self.vectors[rows] @ anchor

    def read(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Steps of ``(new rows, their scores, threshold)``: no later row scores above the threshold."""
        n = len(self.vectors)
        used = np.flatnonzero(anchor)
        if not len(used):
            yield np.arange(n), np.zeros(n, np.int64), -math.inf
            return
        rising = anchor[used] < 0
        met = self.places[used + rising * self.width].min(axis=0)  # depth at which each row comes up
        start, depth, every = 0, FIRST_DEPTH, None
        while start < n:
            depth = min(depth, n)
            new = np.flatnonzero((met >= start) & (met < depth))
            last = self.values[np.where(rising, depth - 1, n - depth), used]
            if every is None and 8 * len(new) > n:  # from here on, one pass is cheaper than picking rows
                every = self.scores(slice(None), anchor)
            yield new, self.scores(new, anchor) if every is None else every[new], int(last @ anchor[used])
            start, depth = depth, 4 * depth


class _Wanted:
    """The first ``size`` rows offered with scores from ``low`` to ``high``: best score, then id, then row."""

    def __init__(self, size: int, low: float = -math.inf, high: float = math.inf):
        self.size, self.low, self.high = size, low if low <= high else math.inf, high
        self.rows = np.zeros((3, 0), np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray, numbers: np.ndarray) -> None:
        fit = np.flatnonzero((scores >= self.low) & (scores <= self.high))
        if len(fit) > self.size:
            own = scores[fit]
            fit = fit[own >= np.partition(own, -self.size)[-self.size]]
        if len(fit):
            rows = np.concatenate((self.rows, np.stack((-scores[fit], ids[fit], numbers[fit]))), axis=1)
            self.rows = rows[:, np.lexsort(rows[::-1])[: self.size]]
            if self.rows.shape[1] == self.size:
                self.low = -int(self.rows[0, -1])

    def settled(self, threshold: float) -> bool:
        """No unseen row can enter: each scores strictly less than the last one wanted."""
        return threshold < self.low


def _search(lists: SortedLists, anchor: np.ndarray, fits: np.ndarray, ids, numbers, wanted: list[_Wanted]) -> None:
    for new, scores, threshold in lists.read(anchor):
        own = fits[new]
        new, scores = new[own], scores[own]
        own_ids, own_numbers = ids[new], numbers[new]
        for window in wanted:
            window.offer(scores, own_ids, own_numbers)
        if all(window.settled(threshold) for window in wanted):
            return


_FOUND = pa.schema(
    [(c, pa.int64()) for c in ("anchor", "positive", "positive_id", "positive_score", "score", "id", "number")]
)
_FOUND_SQL = ", ".join(f"{name} long" for name in _FOUND.names)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones end in zeros."""
    rows = column.combine_chunks()
    sizes = np.diff(rows.offsets.to_numpy())
    place = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = np.zeros((len(rows), width), np.int64)
    found[np.repeat(np.arange(len(rows)), sizes), place] = rows.flatten().to_numpy()
    return found


def _in_block(find):
    """Runs ``find`` over every anchor of a group within one block of rows."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[np.ndarray] = []
        if anchors.num_rows and rows.num_rows:
            width = max(int(np.diff(t.column("vector").combine_chunks().offsets.to_numpy()).max()) for t in (anchors, rows))
            lists = SortedLists(_matrix(rows.column("vector"), width))
            labels, ids, numbers = (rows.column(c).to_numpy() for c in ("label", "id", "number"))
            for vector, anchor in zip(_matrix(anchors.column("vector"), width), anchors.drop(["vector"]).to_pylist(), strict=True):
                found += find(lists, vector, anchor, labels, ids, numbers)
        table = np.concatenate(found, axis=1) if found else np.zeros((len(_FOUND), 0), np.int64)
        return pa.table(list(table), schema=_FOUND)

    return run


def _positives(count: int):
    def find(lists, vector, anchor, labels, ids, numbers) -> list[np.ndarray]:
        wanted = _Wanted(count)
        fits = (labels == anchor["label"]) & (numbers != anchor["number"])
        _search(lists, vector, fits, ids, numbers, [wanted])
        score, own, number = wanted.rows
        same = np.full((4, len(own)), [[anchor["number"]], [0], [0], [0]], np.int64)
        return [np.concatenate((same, [-score, own, number]))]

    return find


def _negatives(count: int, lowest: int, highest: int):
    def find(lists, vector, anchor, labels, ids, numbers) -> list[np.ndarray]:
        chosen = anchor["positives"]
        wanted = [
            _Wanted(count, -(-lowest * p["score"] // 100), highest * p["score"] // 100) for p in chosen
        ]
        _search(lists, vector, labels != anchor["label"], ids, numbers, wanted)
        found = []
        for positive, window in zip(chosen, wanted, strict=True):
            score, own, number = window.rows
            same = [[anchor["number"]], [positive["number"]], [positive["id"]], [positive["score"]]]
            found.append(np.concatenate((np.full((4, len(own)), same, np.int64), [-score, own, number])))
        return found

    return find


def _everywhere(anchors: DataFrame, rows: DataFrame, blocks: int, groups: int, find) -> DataFrame:
    """What ``find`` returns for every anchor in every block of rows."""

    def dealt(df: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        place = F.pmod(F.xxhash64("number"), F.lit(n)).cast("int").alias(own)
        # Both sides read one table; columns named anew keep Spark from mixing them up.
        named = [F.col(c).alias(c) for c in df.columns]
        return df.select(*named, place, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    left = dealt(anchors, "part", groups, "block", blocks).groupBy("block", "part")
    right = dealt(rows, "block", blocks, "part", groups).groupBy("block", "part")
    return left.cogroup(right).applyInArrow(_in_block(find), _FOUND_SQL)


def whole_vectors(rows: DataFrame, id: str, vector: str, label: Column, scale: int = SCALE) -> DataFrame:
    """``(id, label, vector, number)`` with components rounded down to integers after scaling.

    Rows without a label or vector, or with a component that is null or not finite, are left out.
    ``number`` tells rows apart, also where ids repeat.
    """
    values = F.transform(F.col(f"`{vector}`"), lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf)))
    kept = rows.where(label.isNotNull() & usable & F.col(f"`{id}`").isNotNull())
    return kept.select(
        F.col(f"`{id}`").cast("long").alias("id"),
        label.cast("long").alias("label"),
        F.transform(values, lambda x: F.floor(x * scale).cast("long")).alias("vector"),
        F.monotonically_increasing_id().alias("number"),
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` is a table as made by ``whole_vectors``; ``is_anchor`` says which of its rows are
    anchors. Scores are integer inner products with the anchor; the highest come first, equal ones by
    ascending id. An anchor's positives are its first other rows of the same label. Each positive gets
    the first rows of other labels that score from ``lowest`` to ``highest`` percent of its own score.
    Rows with equal ids count each for itself. Shorter vectors end in zeros. Anchors without
    positives, positives without negatives and empty tables give no rows.
    """
    rows = saved(vectors, "vectors")
    anchors = rows.where(is_anchor)
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if(is_anchor)).first()
    blocks, groups = max(1, math.ceil(n / BLOCK_ROWS)), max(1, math.ceil((asked or 0) / GROUP_ANCHORS))

    def first(found: DataFrame, size: int, *by: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "id", "number")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)

    near = first(_everywhere(anchors, rows, blocks, groups, _positives(positives)), positives, "anchor")
    chosen = near.groupBy("anchor").agg(F.collect_list(F.struct("number", "id", "score")).alias("positives"))
    chosen = saved(anchors.join(chosen, F.col("number") == F.col("anchor")).drop("anchor"), "positives")
    hard = _everywhere(chosen, rows, blocks, groups, _negatives(negatives, lowest, highest))
    hard = first(hard, negatives, "anchor", "positive")
    names = chosen.select(F.col("number").alias("anchor"), F.col("id").alias("anchor_id"))
    return hard.join(names, "anchor").select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh row first moves to the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = whole_vectors(corpus_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", label)
    return mine_hard_negatives(rows, F.col("id") % 100 == 0)
