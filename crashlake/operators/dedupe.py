"""Deterministic deduplication.

``keep_first`` is a ``row_number() == 1`` filter over a window. Spark plans it
with a partial ``WindowGroupLimit`` before the shuffle, so every map task
sends at most one row per key: a key holding a third of all rows (a hot id or
a large group of exact copies) still reaches its reducer as one row per map
task.

Where most keys occur once, ``split_repeated`` takes their rows out first, so
that only rows with a rival are sorted and shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.session import shared_dir

# Rows of a table of marks, 64 marks each: few enough to send to every task, however many keys there are. A power of two.
MARK_ROWS = 1 << 20

ColumnLike = Column | str


def _cols(items: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def keep_first(df: DataFrame, keys: Sequence[ColumnLike], order: Sequence[ColumnLike]) -> DataFrame:
    """One row per key: the first row by ``order``. ``order`` should be total for a deterministic result."""
    window = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))
    return df.withColumn("_keep_rank", F.row_number().over(window)).filter(F.col("_keep_rank") == 1).drop("_keep_rank")


def _mark(hashed: Column) -> tuple[Column, Column]:
    """Row and bit of a hash in a table of marks."""
    return hashed.bitwiseAND(F.lit(MARK_ROWS - 1)), F.pmod(F.shiftright(hashed, 32), F.lit(64)).cast("int")


def split_repeated(df: DataFrame, landed: DataFrame, sign: Column) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``sign`` may occur more than once in ``landed``, and rows whose sign surely doesn't.

    ``landed`` holds all rows of ``df`` and perhaps more. Only hashes of the signs are shuffled. Each repeated one sets a mark, and rows
    look theirs up where they are. Some single signs share a mark with a repeated one; they are more the more keys repeat, and
    their rows then lie in the first part.
    """
    shared_dir(df.sparkSession)
    repeated = landed.groupBy(F.xxhash64(sign).alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return split_marked(df, repeated, sign)


def split_known(df: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``key`` may be among ``keys``, and rows whose key surely isn't.

    Rows look their key up where they are. Only the first part, mostly rows with a known key, is left to join with ``keys``.
    """
    shared_dir(df.sparkSession)
    return split_marked(df, keys.select(F.xxhash64(key).alias("_hash")), F.col(key))


def split_marked(df: DataFrame, hashes: DataFrame, sign: Column) -> tuple[DataFrame, DataFrame]:
    """``df`` in rows whose ``sign`` shares a mark with one of the ``hashes``, and all others."""
    row, bit = _mark(F.col("_hash"))
    bits = hashes.select(row.alias("_row"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    marks = F.broadcast(bits.groupBy("_row").agg(F.bit_or("_bit").alias("_bits")).checkpoint())
    row, bit = _mark(F.xxhash64(sign))
    marked = (row == F.col("_row")) & (F.getbit("_bits", bit) == 1)
    return df.join(marks, marked, "left_semi"), df.join(marks, marked, "left_anti")
