"""Grouped counts, ordered reports and skew-safe row expansion.

Grouped counts use Spark's partial + final hash aggregation, so a hot key
(one district holding a tenth of all incidents, or worse) is combined inside
every map task before the shuffle and never concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str


def _cols(items: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by ``mapping`` in one projection; columns not in it keep their names."""
    return df.withColumnsRenamed({old: new for old, new in mapping.items() if old in df.columns})


def count_by(df: DataFrame, keys: Sequence[ColumnLike], name: str = "incidents") -> DataFrame:
    """Row count per group; null is a group of its own."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def order_by_measure(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Measure descending, ties broken by the group keys ascending with nulls last."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys])


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """First ``k`` rows of ``order_by_measure``; planned as a single top-k (TakeOrderedAndProject)."""
    return order_by_measure(df, measure, keys).limit(k)


def counted_report(df: DataFrame, keys: Sequence[str], name: str = "incidents") -> DataFrame:
    """``count_by`` then ``order_by_measure`` on the count."""
    return order_by_measure(count_by(df, keys, name), name, keys)


def count_conditions(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row with a count per named predicate, all in one pass; always numbers, 0 on empty input."""
    return df.agg(*[F.count_if(F.coalesce(rule, F.lit(False))).cast("long").alias(name) for name, rule in rules.items()])


def stack_counts(frames: dict[str, DataFrame], name_col: str = "table_name", count_col: str = "rows") -> DataFrame:
    """One ``(name, row count)`` row per DataFrame, stacked with UNION ALL."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(n).alias(name_col), count_col) for n, df in frames.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def expand_counts(df: DataFrame, count_col: str, chunk: int = 1 << 16) -> DataFrame:
    """Emit each row ``count_col`` times, spreading large counts over many tasks.

    A row with count n first becomes ceil(n / chunk) chunk rows; those are
    redistributed (one shuffled row per chunk, not per copy, so the shuffle is
    small) before each chunk emits its own rows, so no single task holds or
    emits a hot group whole. ``count_col`` is dropped.
    """
    n = F.col(count_col)
    payload = [c for c in df.columns if c != count_col]
    chunks = df.filter(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), ((n - 1) / F.lit(chunk)).cast("long")))
    )
    sized = chunks.withColumn("_chunk_rows", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * F.lit(chunk)))
    spread = sized.repartition(F.col("_chunk"), *[F.col(c) for c in payload])
    copies = spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_chunk_rows"))))
    return copies.select(*payload)
