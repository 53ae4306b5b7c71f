"""Joins that stay spread over the cluster when a few keys hold a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to so many keys are sent to every task, which leaves the rows joined with them where they are.
SENT_KEYS = 1_000_000
#: Least number of rows of one key that are dealt to several tasks.
CROWD = 1_000


def crowd_size(rows: int) -> int:
    """Rows from which a key counts as crowded, of ``rows`` in all: at most ``SENT_KEYS`` keys can have more."""
    return max(CROWD, -(-rows // SENT_KEYS))


def pick(rows: DataFrame, keys: DataFrame, on: list[str], how: str) -> DataFrame:
    """Semi or anti join that leaves ``rows`` in place while the keys are few, and shuffles both sides beyond that."""
    return rows.join(F.broadcast(keys) if keys.count() <= SENT_KEYS else keys, on, how)


def spread_join(rows: DataFrame, others: DataFrame, counts: DataFrame, on: list[str], most: int, deal: str, how: str = "inner") -> DataFrame:
    """Join in which no task gets many more than ``most`` of the ``rows`` of one key.

    ``counts`` holds the keys and ``n``, how many rows have them; it may leave out keys with ``most`` rows or fewer. With ``most``
    from ``crowd_size`` the crowded keys are few enough to be sent to every task. Their rows are dealt out by a hash of column
    ``deal``, and ``others`` of these keys are repeated for each part.
    """
    crowded = F.broadcast(counts.where(F.col("n") > most).select(*on, F.ceil(F.col("n") / most).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = rows.join(crowded, on, "left").withColumn("part", F.pmod(F.xxhash64(deal), parts).cast("int")).drop("parts")
    repeated = others.join(crowded, on, "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    return dealt.join(repeated, [*on, "part"], how).drop("part")
