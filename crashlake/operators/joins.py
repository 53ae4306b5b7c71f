"""Lookup and range joins.

Lookups are small and bounded by their catalog, so they are broadcast, but
only after a row count proves the bound; above it the join is left to the
planner (sort-merge or adaptive broadcast). Range lookups (rain bands, day
parts) are joined with a broadcast range predicate against the smallest
possible left side, or turned into an equi-join when the range domain is a
handful of integers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to every task without further thought.
LOOKUP_ROW_LIMIT = 100_000
# Largest hourly weather series whose derived tables (clean hours, days) are broadcast:
# about a century of hourly readings, a few tens of megabytes.
WEATHER_ROW_LIMIT = 1_000_000


def row_bound_holds(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = LOOKUP_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast if it provably has at most ``max_rows`` rows, else return it unmarked."""
    return F.broadcast(df) if row_bound_holds(df, max_rows) else df


def source_row_counts(sources: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several sources in one Spark job.

    Selecting only a literal lets a parquet scan answer from row-group
    metadata, so this stays cheap however large the sources are.
    """
    names = list(sources)
    stacked = sources[names[0]].select(F.lit(names[0]).alias("_source"))
    for n in names[1:]:
        stacked = stacked.unionByName(sources[n].select(F.lit(n).alias("_source")))
    counted = stacked.groupBy("_source").agg(F.count(F.lit(1)).alias("n")).collect()
    counts = {r["_source"]: r["n"] for r in counted}
    return {n: counts.get(n, 0) for n in names}


def lookup_join(facts: DataFrame, lookup: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left equi-join that never drops or multiplies fact rows (``lookup`` must be unique on ``on``)."""
    return facts.join(lookup, on=on, how="left")


def band_join(
    df: DataFrame,
    value: Column,
    bands: DataFrame,
    low: str,
    high: str,
    keep: Sequence[str],
) -> DataFrame:
    """Left join each row to the band whose closed range ``[low, high]`` holds ``value``.

    ``bands`` must not overlap, so a row matches at most one band. ``keep`` are
    the band columns added to ``df``; a null value matches nothing.
    """
    b = bands.select(F.col(low).alias("_band_low"), F.col(high).alias("_band_high"), *keep)
    cond = (value >= F.col("_band_low")) & (value <= F.col("_band_high"))
    return df.join(b, cond, "left").drop("_band_low", "_band_high")


def hour_band_map(parts: DataFrame, start: str, end: str, label: str, order: Sequence[str]) -> DataFrame:
    """Expand hour ranges into one row per hour 0-23 -> label, first range by ``order`` winning.

    A range with a null bound, or one that starts after its end, holds no hour.

    Turns a range lookup over hours into an equi-join key, so facts join it with
    a broadcast hash join instead of a nested loop.
    """
    valid = parts.where(F.col(start) <= F.col(end))
    hours = valid.select(
        F.explode(F.filter(F.sequence(F.col(start), F.col(end)), lambda h: h.between(0, 23))).alias("hour_of_day"),
        F.col(label),
        *[F.col(c) for c in order],
    )
    first = F.min_by(F.col(label), F.struct(*[F.col(c) for c in order]))
    return hours.groupBy("hour_of_day").agg(first.alias(label))
