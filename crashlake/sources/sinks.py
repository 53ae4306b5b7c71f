"""Writing tables: parquet facts and dimensions, with control totals taken during the write.

``write_table`` replaces a table folder whole. Partitioned facts are ``gathered``
first by a ``rebalance`` hint on their partition columns, so each year-month
folder is written by few tasks (adaptive execution splits a skewed month and
merges small ones) instead of every task writing a small file into every
folder. Row counts come from an ``Observation`` on the same write, not from a
second pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
#: Partitions that one task writes side by side; it sorts the rows of any further ones.
OPEN_PARTITIONS = 64


def write_unsorted(spark: SparkSession) -> None:
    """Have the session write rows straight to the files of their partitions, unless it has a limit of its own.

    By default a task first sorts its rows by partition. Unpacked from parquet they take many times the room of their
    file, so tasks that read large files would spill them all to disk.
    """
    if spark.conf.get(WRITERS_CONF, None) is None:
        spark.conf.set(WRITERS_CONF, str(OPEN_PARTITIONS))


def gathered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` dealt out so that few tasks write each partition."""
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Replace the parquet table at ``path`` with ``df``; returns the number of rows written.

    Rows for a partitioned table should be ``gathered`` or read from files that hold one partition each.
    """
    # Counted behind the shuffle: map tasks that run again after a lost executor don't count twice.
    observation = Observation(f"rows_written_{abs(hash(path)) % 10**8}")
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        write_unsorted(df.sparkSession)
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # A plan that turns out to be empty is dropped at run time, and its count with it.
    return int(observation.get.get("rows", 0))
