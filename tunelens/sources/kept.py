"""A kept table of distinct rows that grows batch by batch and survives restarts.

Each batch writes its own folder ``<path>/batch=<id>``, replacing it if the batch runs again, and
only holds rows not already present in the other batches. Re-running a batch after a stop, or
applying the same rows again under a new id, therefore changes nothing. The table is read back by
partition discovery; no row passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch={batch_id}"


def create_kept(spark: SparkSession, path: str, schema: StructType) -> None:
    """Creates an empty kept table under ``path`` (batch -1), so readers always find a schema.

    An existing kept table is left as it is.
    """
    spark.createDataFrame([], schema).write.mode("ignore").parquet(batch_path(path, -1))


def read_kept(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the kept table, without the batch column."""
    return spark.read.parquet(path).drop("batch")


def append_new(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    newer: str | None = None,
) -> DataFrame:
    """Adds the rows of ``rows`` whose ``keys`` are not yet kept by any other batch.

    ``rows`` must already be distinct on ``keys``. With ``newer``, a row whose key is kept is still
    added when its ``newer`` value is smaller than every kept one (an earlier arrival), and readers
    take the minimum. Returns the added rows, read back from the written batch folder.

    The kept table grows with every batch while a batch stays small, so it is first reduced to the
    batch's keys. Where these turn out small, adaptive execution broadcasts them and the kept table is
    only scanned.
    """
    cols = [*keys, newer] if newer else list(keys)
    earlier = spark.read.parquet(path).where(F.col("batch") != batch_id).select(*cols)
    batch_keys = rows.select(*keys)
    # Null keys compare equal here, as they do in distinct().
    match = [earlier[k].eqNullSafe(batch_keys[k]) for k in keys]
    earlier = earlier.join(batch_keys, match, "left_semi")
    cond = [rows[k].eqNullSafe(earlier[k]) for k in keys]
    if newer:
        cond.append(earlier[newer] <= rows[newer])
    new = rows.join(earlier, cond, "left_anti")
    out = batch_path(path, batch_id)
    new.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
