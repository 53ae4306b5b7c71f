"""Lookup maintenance around dated snapshots: snapshot dates, mirroring and landing summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.plans.lookups import latest_snapshot
from crashlake.sources import snapshots


def _max_date(*frames: DataFrame, col: str = "load_date") -> dt.date:
    stacked = frames[0].select(F.col(col).alias("_d"))
    for df in frames[1:]:
        stacked = stacked.unionByName(df.select(F.col(col).alias("_d")))
    return stacked.agg(F.max("_d")).collect()[0][0]


def newest_snapshot_date(catalogs: dict[str, DataFrame]) -> str:
    """The newest snapshot date across the catalogs, as ``yyyy-MM-dd``."""
    return _max_date(*catalogs.values()).isoformat()


def next_snapshot_date(*catalogs: DataFrame) -> str:
    """The day after the newest snapshot date of the given catalogs."""
    return (_max_date(*catalogs) + dt.timedelta(days=1)).isoformat()


def upsert_snapshot_date(catalog: DataFrame, updates: DataFrame) -> str:
    """The day of the newest change in a batch, but never on or before the target snapshot."""
    newest_change = updates.agg(F.max(F.to_date("changed_at"))).collect()[0][0]
    after_target = _max_date(catalog) + dt.timedelta(days=1)
    return max(newest_change or after_target, after_target).isoformat()


def mirror_snapshots(catalog: DataFrame, root: str, table: str) -> None:
    """Land every stored snapshot of a catalog (each date replaced whole) into a snapshot area."""
    snapshots.land_snapshot(catalog, root, table, require_rows=False)


def landed_counts(landed: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, load_date, rows)`` per landed snapshot."""
    parts = [
        df.groupBy("load_date").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "load_date", "rows")
        for name, df in landed.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def seed_summary(seeded: dict[str, DataFrame], catalogs: dict[str, DataFrame]) -> DataFrame:
    """Per catalog: the seed snapshot date, rows seeded and rows of the stored latest snapshot it replaces."""
    parts = []
    for name, df in seeded.items():
        new = df.groupBy("load_date").agg(F.count(F.lit(1)).alias("seeded_rows")).withColumn("table_name", F.lit(name))
        old = latest_snapshot(catalogs[name]).agg(F.count(F.lit(1)).alias("replaced_rows")).withColumn(
            "table_name", F.lit(name)
        )
        parts.append(
            new.join(F.broadcast(old), "table_name", "left").select("table_name", "load_date", "seeded_rows", "replaced_rows")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
