"""Connected components of a graph given as edges, by alternating star operations.

Each pass points every node at the smallest neighbour it knows: first from the side of the larger
nodes (large star), then of the smaller ones (small star). The edges settle as stars whose centre is
the smallest node of the component, after a number of passes that grows with the logarithm of the
component's width. Every pass is an aggregation and a join. Nodes with very many neighbours are few, so
they are sent to every task and no component is gathered in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.corpus import saved


#: Groups with more rows count as large, and with more than a MOST_LARGE-th of all rows.
LARGE = 1000
MOST_LARGE = 10_000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined with ``groups``: one row for each ``key``, with its number of rows in ``size``.

    ``total`` is the sum of the sizes. So at most ``MOST_LARGE`` groups are large; their rows stay where
    they are, and only those of other groups are dealt out by ``key``.
    """
    large = groups.where(F.col("size") > max(LARGE, total // MOST_LARGE))
    rest = rows.join(F.broadcast(large.select(key)), key, "left_anti").join(groups, key)
    return rows.join(F.broadcast(large), key).union(rest).drop("size")


def _large_star(edges: DataFrame, total: int) -> DataFrame:
    both = edges.select("a", "b").union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"), F.count(F.lit(1)).alias("size"))
    return join_groups(both.where("b > a"), least, "a", 2 * total).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame, total: int) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("size"))
    moved = join_groups(down, least, "a", total).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    mark = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mark)).first())


def component_centres(edges: DataFrame) -> DataFrame:
    """``(node, centre)`` for every node of ``edges`` (columns ``a`` and ``b``) but the centres.

    The centre is the smallest node that can be reached. Loops and nulls are ignored.
    """
    stars = saved(edges.where("a <> b").select("a", "b").distinct(), "components")
    before, now = None, _signature(stars)
    while now != before:
        stars = saved(_small_star(_large_star(stars, now[0]), now[0]), "components")
        before, now = now, _signature(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("centre"))
