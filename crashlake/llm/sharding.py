"""Shards by jump consistent hashing.

A row's key and the number of shards alone decide its shard: there is no ring table, and when a shard is
appended only the necessary fraction of rows moves, all of it into the new shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups per shard whose rows are numbered apart; places in a shard are sums over them.
SLOT_GROUPS = 4096


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key: follow its jumps to ever higher shard counts and stop before ``shards``."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    following = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = following[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        chance = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        following[moving] = ((shard[moving] + 1) * (float(1 << 31) / chance)).astype(np.int64)
        moving = moving[following[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a key column of any type; null keys share one shard."""
    if shards < 1:
        raise ValueError("there must be a shard at least")

    @F.pandas_udf("int")
    def jumped(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(jump_hash(part.to_numpy(), shards))

    return jumped(F.xxhash64(key))


def shard_rows(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Give each row its ``shard``, its ``grown_shard`` (with one shard more) and its ``slot``, gapless from 0 in the shard.

    All columns of ``rows`` are kept, so pass narrow rows; columns named like the three new ones are replaced. Rows
    are numbered within groups of a hash of all their columns, and a group starts where the counts of the
    groups before it end: no task numbers a whole shard. Equal rows are counted as one with a number of
    copies before they meet, so repeats of one row (null keys too) don't gather in a task either. An empty
    table gives an empty table.
    """
    new = ["shard", "grown_shard", "slot"]
    kept = [c for c in rows.columns if c not in new]
    grouped = rows.groupBy(*kept).agg(F.count(F.lit(1)).alias("__copies"))
    placed = grouped.withColumns(
        {
            "shard": shard_of(F.col(key), shards),
            "grown_shard": shard_of(F.col(key), shards + 1),
            "__group": F.pmod(F.xxhash64(F.lit("slot"), *kept), F.lit(SLOT_GROUPS)).cast("int"),
        }
    )
    counts = placed.groupBy("shard", "__group").agg(F.sum("__copies").alias("__rows"))
    before = Window.partitionBy("shard").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "__group", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    earlier = Window.partitionBy("shard", "__group").orderBy(*kept).rowsBetween(Window.unboundedPreceding, -1)
    numbered = placed.withColumn("__earlier", F.coalesce(F.sum("__copies").over(earlier), F.lit(0)))
    first = F.col("__start") + F.col("__earlier")
    return (
        numbered.join(starts, ["shard", "__group"])
        .withColumn("slot", F.explode(F.sequence(first, first + F.col("__copies") - 1)))
        .select(*kept, *new)
    )
