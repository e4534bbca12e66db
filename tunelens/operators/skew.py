"""Joins that stay balanced when one key holds a large share of the rows.

A hash or sort-merge join sends every row of a key to one task, so a song that holds a third of
all plays would make one task do a third of the work. ``hot_keys`` finds such keys from a small
sample (there can be at most ``1 / share`` of them). ``split_join`` is one equi-join on the key and a
salt: ordinary keys have salt 0, the rows of a hot key are dealt over ``buckets`` salts, and the
other side's rows for hot keys are repeated once per salt. Both inputs are read once, and the plan is
the same at every size. Adaptive execution may still replace the join by a broadcast of a side that
turns out small, and splits keys below the threshold if their partition grows too large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A key is hot when it holds at least this share of the sampled rows.
HOT_SHARE = 0.02
# Fraction of rows sampled to find hot keys.
SAMPLE_FRACTION = 0.01
# Tasks each hot key is spread over when it is salted.
SALT_BUCKETS = 64


def hot_keys(
    df: DataFrame,
    key: str,
    share: float = HOT_SHARE,
    fraction: float = SAMPLE_FRACTION,
    seed: int = 11,
) -> list:
    """Non-null keys holding at least ``share`` of the rows, estimated from a Bernoulli sample.

    One job counts the sampled keys: the largest counts and their total come from the same
    aggregation (its shuffle is reused), so the input is scanned once. At most ``1 / share`` keys
    can qualify, so the list that reaches the driver is bounded whatever the data size.
    """
    limit = int(1 / share) + 1
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n")).limit(limit).withColumn("_total", F.lit(False))
    total = counts.agg(F.sum("n").alias("n")).select(
        F.lit(None).cast(df.schema[key].dataType).alias(key), "n", F.lit(True).alias("_total")
    )
    rows = top.unionByName(total).collect()
    n = next((r["n"] for r in rows if r["_total"]), None) or 0
    return [r[key] for r in rows if not r["_total"] and n and r["n"] >= share * n]


def hot_keys_for(
    df: DataFrame,
    keys: Sequence[str],
    share: float = HOT_SHARE,
    fraction: float = SAMPLE_FRACTION,
    seed: int = 11,
) -> dict[str, list]:
    """``hot_keys`` for several string columns from one sample, one scan and one shuffle.

    The sampled values of all columns are unpivoted into ``(column, value)`` pairs and counted
    together; each column's largest counts (a per-column top-k window, limited before the
    shuffle) and its total both read that one aggregation.
    """
    limit = int(1 / share) + 1
    sample = df.select(*keys).sample(fraction=fraction, seed=seed)
    pairs = sample.select(
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("_key"), F.col(k).cast("string").alias("_value")) for k in keys])
        ).alias("_pair")
    ).select("_pair.*")
    counts = pairs.where(F.col("_value").isNotNull()).groupBy("_key", "_value").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn("_rank", F.row_number().over(Window.partitionBy("_key").orderBy(F.desc("n"))))
    top = ranked.where(F.col("_rank") <= limit).select("_key", "_value", "n", F.lit(False).alias("_total"))
    totals = counts.groupBy("_key").agg(F.sum("n").alias("n")).select(
        "_key", F.lit(None).cast("string").alias("_value"), "n", F.lit(True).alias("_total")
    )
    collected = top.unionByName(totals).collect()
    hot: dict[str, list] = {k: [] for k in keys}
    n_of = {r["_key"]: r["n"] for r in collected if r["_total"]}
    for r in collected:
        n = n_of.get(r["_key"], 0)
        if not r["_total"] and n and r["n"] >= share * n:
            hot[r["_key"]].append(r["_value"])
    return hot


def split_join(
    large: DataFrame,
    other: DataFrame,
    key: str,
    hot: Sequence,
    spread_by: Sequence[str],
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Inner equi-join of ``large`` and ``other`` on ``key`` that spreads the ``hot`` keys.

    The salt is a hash of the columns ``spread_by`` of ``large``, so a repeated task deals its rows the
    same way; they should differ between the rows of a key. Output columns are those of
    ``large.join(other, key)``; rows are the same multiset.
    """
    if not hot:
        return large.join(other, key)
    is_hot = F.col(key).isin(list(hot))
    salt = F.when(is_hot, F.pmod(F.xxhash64(*spread_by), F.lit(buckets)).cast("int")).otherwise(0)
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    copies = other.withColumn("_salt", F.explode(salts))
    return large.withColumn("_salt", salt).join(copies, [key, "_salt"]).drop("_salt")
