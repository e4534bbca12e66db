"""Ordering and top-k with deterministic tie-breaks.

Ties on the metric are broken by the group key, ascending, nulls last, so a cut at rank k is
reproducible. Per-group top-k uses ``row_number`` over a window, which Spark evaluates with a
partial per-partition limit before the shuffle (``WindowGroupLimit``); a global top-k is a
``TakeOrderedAndProject``. Neither sorts or moves the whole input through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def metric_order(metric: str, ties: Sequence[str]) -> list[Column]:
    return [F.desc(metric)] + [F.asc_nulls_last(t) for t in ties]


def sort_by_metric(df: DataFrame, metric: str, ties: Sequence[str], per: Sequence[str] = ()) -> DataFrame:
    """Rows ordered by ``per`` ascending, then ``metric`` descending, then ``ties`` ascending, nulls last."""
    return df.orderBy(*[F.asc_nulls_last(p) for p in per], *metric_order(metric, ties))


def top_k(df: DataFrame, metric: str, ties: Sequence[str], k: int, per: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows of each ``per`` group in metric order, with ``rank`` 1, 2, ... (int)."""
    order = metric_order(metric, ties)
    if per:
        ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(*per).orderBy(*order)))
        return ranked.where(F.col("rank") <= k)
    # A global top-k: keep k rows first, so the numbering window only ever sees k rows.
    head = df.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
