"""Shards of equal size by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points on a ring of hash values, and a row belongs to the next point clockwise
from the hash of its key. A shard that has reached its capacity takes no more rows; those that
overflow continue clockwise to the next shard with room. Capacities add up to the number of rows, so
the shards' row counts differ by one at most, and only overflowing rows leave their shard.

Rows are counted per cell, a small stretch of the ring. The ring is filled from these counts alone,
whose number is a parameter, and gives each cell the shards and slots for its first, second, ... row.
A crowded cell, such as that of a key with very many rows, is counted and numbered in parts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelens.llm.corpus import ROW, corpus_table, row_of, unpack

SHARDS = 16
POINTS_PER_SHARD = 64
#: The ring is cut into 2**CELL_BITS cells.
CELL_BITS = 16
#: Cells with more rows are cut into parts of about this many, or of a 2**MORE_PARTS_BITS-th of all rows.
PART_ROWS = 10_000
MORE_PARTS_BITS = 17


def ring_owners(shards: int, points: int = POINTS_PER_SHARD) -> np.ndarray:
    """Owner of every cell: the shard whose point comes next clockwise."""
    cells = 1 << CELL_BITS
    at = {xxhash.xxh64_intdigest(f"{s}:{p}") >> (64 - CELL_BITS): s for s in range(shards) for p in range(points)}
    places = np.array(sorted(at))
    return np.array([at[p] for p in places])[np.searchsorted(places, np.arange(cells)) % len(places)]


def fill_ring(counts: np.ndarray, owners: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of rows in ring order that go to one shard: first row, shard, and slot of the first row.

    First every shard takes its own rows, cell by cell, up to its capacity. Then the rest moves on
    clockwise, and each row stops at the first owner with room.
    """
    total = int(counts.sum())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled, starts = [0] * shards, np.concatenate(([0], np.cumsum(counts)))
    runs, waiting = [], []
    for cell in np.flatnonzero(counts).tolist():
        shard, first, n = int(owners[cell]), int(starts[cell]), int(counts[cell])
        stay = min(n, room[shard] - filled[shard])
        if stay:
            runs.append((first, shard, filled[shard]))
            filled[shard] += stay
        if n > stay:
            waiting.append((cell, first + stay, n - stay))
    turns = np.concatenate(([0], np.flatnonzero(np.diff(owners)) + 1))
    for cell, first, n in waiting:
        step = int(np.searchsorted(turns, cell, side="right"))
        while n:
            shard = int(owners[turns[step % len(turns)]])
            move = min(n, room[shard] - filled[shard])
            if move:
                runs.append((first, shard, filled[shard]))
                filled[shard], first, n = filled[shard] + move, first + move, n - move
            step += 1
    first, shard, slot = np.array(sorted(runs), np.int64).reshape(-1, 3).T
    return first, shard, slot


def assign_shards(
    docs: DataFrame,
    key: str = "doc_id",
    into: str = "placement",
    columns: Sequence[str] | None = None,
    shards: int = SHARDS,
) -> DataFrame:
    """``docs`` with a struct column ``into``: ``shard`` from 0 and ``slot``, gapless within a shard.

    Rows with equal keys, null keys included, lie together on the ring but are rows like any other:
    each gets a slot of its own and they can overflow into several shards. Only rows that are equal in all
    plain columns are numbered together. An input column named
    ``into`` is replaced. An empty table gives an empty result. ``columns`` names the input columns to
    return, all by default.
    """
    place = F.xxhash64(F.lit("ring"), F.col(key))
    cell = F.shiftrightunsigned(place, 64 - CELL_BITS).cast("int")
    in_cell = np.zeros(1 << CELL_BITS, np.int64)
    for row in docs.groupBy(cell.alias("cell")).count().collect():  # one row per cell at most
        in_cell[row["cell"]] = row["count"]
    parts = 1 + in_cell // max(PART_ROWS, int(in_cell.sum()) >> MORE_PARTS_BITS)
    first_part = np.cumsum(parts) - parts
    crowded = np.flatnonzero(parts > 1)

    # Rows of one key are told apart by their other columns.
    plain = [F.col(f"`{name}`") for name, kind in docs.dtypes if not kind.startswith(("array", "map", "struct", "variant"))]
    located = docs.select(row_of(docs, columns), place.alias("place"), cell.alias("cell"), F.xxhash64(*plain).alias("mark"))
    counts = np.repeat(in_cell, parts)
    if len(crowded):
        # One row per cell at most.
        cut = docs.sparkSession.createDataFrame([(int(c), int(parts[c])) for c in crowded], "cell int, parts int")
        located = located.join(F.broadcast(cut), "cell", "left")
        located = located.withColumn("part", F.coalesce(F.pmod("mark", "parts"), F.lit(0)).cast("int"))
        for c in crowded:
            counts[first_part[c] : first_part[c] + parts[c]] = 0
        for row in located.where("parts is not null").groupBy("cell", "part").count().collect():
            counts[first_part[row["cell"]] + row["part"]] = row["count"]
    else:
        located = located.withColumn("part", F.lit(0))
    starts = np.cumsum(counts) - counts
    first, shard, slot = fill_ring(counts, np.repeat(ring_owners(shards), parts), shards)

    @F.pandas_udf("shard int, slot long")
    def placed(cells: pd.Series, part: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        at = starts[first_part[cells.to_numpy()] + part.to_numpy()] + numbers.to_numpy() - 1
        run = np.searchsorted(first, at, side="right") - 1
        return pd.DataFrame({"shard": shard[run].astype("int32"), "slot": slot[run] + at - first[run]})

    number = F.row_number().over(Window.partitionBy("cell", "part").orderBy("place"))
    return unpack(located.select(ROW, placed("cell", "part", number).alias("placed")), into, F.col("placed"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, checksum, shard and slot of every document; shards hold equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    docs = corpus_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "placement.shard",
        "placement.slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
