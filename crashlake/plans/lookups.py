"""Lookup snapshots: selection of the latest load, preparation for joins and audits.

Each catalog arrives as dated snapshots (a ``load_date`` column). Joins use
the latest snapshot only. Catalogs are a few dozen rows, so the single-row
"latest date" aggregate is broadcast with a proven bound of one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlake.functions import normalize_text
from crashlake.operators import keep_first, stack_counts
from crashlake.schemas import CATALOG_IDS, CATALOG_REQUIRED


class OverlappingBandsError(ValueError):
    """Two rain bands share a value, so a day could fall into both."""


def latest_snapshot(df: DataFrame, date_col: str = "load_date") -> DataFrame:
    """Rows of the newest ``date_col`` only."""
    newest = df.agg(F.max(date_col).alias("_newest"))
    return df.join(F.broadcast(newest), F.col(date_col) == F.col("_newest"), "inner").drop("_newest")


def snapshot_dates_desc(df: DataFrame, date_col: str = "load_date") -> DataFrame:
    """Distinct snapshot dates numbered from the newest (1) backwards."""
    dates = df.select(F.col(date_col).alias("snapshot_date")).distinct()
    return dates.withColumn("snapshot_age", F.row_number().over(Window.orderBy(F.col("snapshot_date").desc())))


def prepare_districts(catalog: DataFrame) -> DataFrame:
    """One row per district code with upper-trimmed name and zone (accents kept)."""
    rows = latest_snapshot(catalog).filter(F.col("district_id").isNotNull()).select(
        "district_id",
        normalize_text("district_name").alias("district_name"),
        normalize_text("zone").alias("zone"),
    )
    return keep_first(rows, ["district_id"], [F.col("district_name").asc_nulls_last(), F.col("zone").asc_nulls_last()])


def prepare_incident_types(catalog: DataFrame) -> DataFrame:
    """One row per normalised class (valid, labelled rows), lowest type id winning."""
    rows = (
        latest_snapshot(catalog)
        .filter((F.col("is_valid") == 1) & F.col("incident_type").isNotNull())
        .select(
            "type_id",
            normalize_text("incident_type").alias("incident_type"),
            normalize_text("type_category").alias("type_category"),
            normalize_text("risk_level").alias("risk_level"),
        )
    )
    first = keep_first(rows, ["incident_type"], [F.col("type_id").asc_nulls_last(), "type_category", "risk_level"])
    return first.select("incident_type", "type_category", "risk_level")


def prepare_severities(catalog: DataFrame) -> DataFrame:
    """One row per normalised severity (valid, labelled rows), lowest severity id winning."""
    rows = (
        latest_snapshot(catalog)
        .filter((F.col("is_valid") == 1) & F.col("severity").isNotNull())
        .select(
            "severity_id",
            normalize_text("severity").alias("severity"),
            "severity_rank",
            "severity_description",
        )
    )
    first = keep_first(
        rows,
        ["severity"],
        [F.col("severity_id").asc_nulls_last(), F.col("severity_rank").asc_nulls_last(), "severity_description"],
    )
    return first.select("severity", "severity_rank", "severity_description")


def band_rows(snapshot: DataFrame) -> DataFrame:
    """Labelled bands of one snapshot: label upper-trimmed, id dropped, equal rows merged."""
    return (
        snapshot.filter(F.col("rain_band").isNotNull())
        .select("min_mm", "max_mm", normalize_text("rain_band").alias("rain_band"))
        .distinct()
    )


def overlapping_bands(bands: DataFrame) -> DataFrame:
    """Bands whose closed range meets an earlier one (ordered by lower, then upper bound).

    Two closed ranges overlap exactly when, in lower-bound order, a range starts
    at or before the largest upper bound seen so far. The window runs over the
    catalog's handful of rows.
    """
    seen = Window.orderBy("min_mm", "max_mm", "rain_band").rowsBetween(Window.unboundedPreceding, -1)
    return bands.withColumn("_reach", F.max("max_mm").over(seen)).filter(F.col("min_mm") <= F.col("_reach")).drop("_reach")


def assert_no_overlap(bands: DataFrame) -> DataFrame:
    """Raise ``OverlappingBandsError`` when two bands overlap; otherwise return ``bands``."""
    clash = overlapping_bands(bands).limit(1).collect()
    if clash:
        row = clash[0]
        raise OverlappingBandsError(
            f"rain band {row['rain_band']} [{row['min_mm']}, {row['max_mm']}] overlaps an earlier band"
        )
    return bands


def fail_on_overlap(bands: DataFrame) -> DataFrame:
    """``bands`` with an in-plan guard: any job that reads them fails if two bands overlap.

    The guard costs no extra Spark job; it raises while the (tiny, broadcast)
    band table is built.
    """
    seen = Window.orderBy("min_mm", "max_mm", "rain_band").rowsBetween(Window.unboundedPreceding, -1)
    message = F.concat(
        F.lit("overlapping rain bands: "), F.col("rain_band"), F.lit(" ["),
        F.col("min_mm").cast("string"), F.lit(", "), F.col("max_mm").cast("string"), F.lit("]"),
    )
    reach = bands.withColumn("_reach", F.max("max_mm").over(seen))
    guarded = reach.filter(F.when(F.col("min_mm") <= F.col("_reach"), F.raise_error(message)).isNull())
    return guarded.drop("_reach")


def prepare_rain_bands(catalog: DataFrame, check: str = "lazy") -> DataFrame:
    """Bands of the latest snapshot; overlapping bands fail before anything uses them.

    ``check='eager'`` runs the overlap check now (a small Spark job) and raises
    ``OverlappingBandsError``; ``'lazy'`` puts the guard inside the plan;
    ``'none'`` skips it.
    """
    bands = band_rows(latest_snapshot(catalog))
    if check == "eager":
        return assert_no_overlap(bands)
    if check == "lazy":
        return fail_on_overlap(bands)
    return bands


def prepare_day_parts(catalog: DataFrame) -> DataFrame:
    """One row per day part id with its inclusive hour range and upper-trimmed label (Ñ kept)."""
    rows = latest_snapshot(catalog).filter(F.col("part_id").isNotNull()).select(
        "part_id", "start_hour", "end_hour", normalize_text("day_part").alias("day_part")
    )
    return keep_first(
        rows,
        ["part_id"],
        [F.col("start_hour").asc_nulls_last(), F.col("end_hour").asc_nulls_last(), F.col("day_part").asc_nulls_last()],
    )


def list_districts(districts: DataFrame) -> DataFrame:
    return districts.select("district_id", "district_name", "zone").orderBy("district_id")


def list_rain_bands(bands: DataFrame) -> DataFrame:
    return bands.select("min_mm", "max_mm", "rain_band").orderBy("min_mm", "max_mm", "rain_band")


def list_valid_incident_types(catalog: DataFrame) -> DataFrame:
    """Valid rows of the latest snapshot as stored, by id."""
    return (
        latest_snapshot(catalog)
        .filter(F.col("is_valid") == 1)
        .select("type_id", "spelling", "incident_type", "type_category", "risk_level")
        .orderBy(F.col("type_id").asc_nulls_last())
    )


def list_valid_severities(catalog: DataFrame) -> DataFrame:
    """Valid rows of the latest snapshot as stored, by rank then id."""
    return (
        latest_snapshot(catalog)
        .filter(F.col("is_valid") == 1)
        .select("severity_id", "spelling", "severity", "severity_rank", "severity_description")
        .orderBy(F.col("severity_rank").asc_nulls_last(), F.col("severity_id").asc_nulls_last())
    )


def catalog_row_counts(catalogs: dict[str, DataFrame]) -> DataFrame:
    """Rows of each catalog's latest snapshot, repeated and invalid rows included."""
    return stack_counts({name: latest_snapshot(df) for name, df in catalogs.items()})


def catalog_constraints(name: str, df: DataFrame) -> DataFrame:
    """Primary-key and required-column violations of one catalog over all its snapshots."""
    key = CATALOG_IDS[name]
    required = CATALOG_REQUIRED[name]
    null_required = F.lit(False)
    for c in required:
        null_required = null_required | F.col(c).isNull()
    per_key = df.groupBy("load_date", key).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(null_required).alias("_null_required")
    )
    return per_key.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).cast("long").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce(F.sum("_null_required"), F.lit(0)).cast("long").alias("null_required"),
    ).select(F.lit(name).alias("table_name"), "duplicate_keys", "null_keys", "null_required")


def check_catalog_constraints(catalogs: dict[str, DataFrame]) -> DataFrame:
    parts = [catalog_constraints(name, df) for name, df in catalogs.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rain_band_changes(catalog: DataFrame) -> DataFrame:
    """Bands added or removed between the two newest snapshots of the band catalog."""
    ages = snapshot_dates_desc(catalog).filter(F.col("snapshot_age") <= 2)
    aged = catalog.join(F.broadcast(ages), catalog["load_date"] == ages["snapshot_date"], "inner")
    newest = band_rows(aged.filter(F.col("snapshot_age") == 1)).withColumn("_side", F.lit(1))
    before = band_rows(aged.filter(F.col("snapshot_age") == 2)).withColumn("_side", F.lit(2))
    sides = newest.unionByName(before).groupBy("min_mm", "max_mm", "rain_band").agg(
        F.max(F.col("_side") == 1).alias("_in_new"), F.max(F.col("_side") == 2).alias("_in_old")
    )
    return sides.filter(F.col("_in_new") != F.col("_in_old")).select(
        "min_mm", "max_mm", "rain_band", F.when(F.col("_in_new"), F.lit("ADDED")).otherwise(F.lit("REMOVED")).alias("change")
    )


def upsert_by_key(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Insert new keys and replace the other columns of existing keys; repeating it changes nothing.

    ``updates`` must hold one row per key.
    """
    kept = target.join(updates.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(updates.select(*target.columns))


def latest_district_updates(updates: DataFrame) -> DataFrame:
    """One update per district code: the latest change, ties to the greater name, then zone."""
    first = keep_first(
        updates,
        ["district_id"],
        [F.col("changed_at").desc_nulls_last(), F.col("district_name").desc_nulls_last(), F.col("zone").desc_nulls_last()],
    )
    return first.select("district_id", "district_name", "zone")


def upsert_districts(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply an update batch to the latest district snapshot; values taken as given."""
    target = latest_snapshot(catalog).select("district_id", "district_name", "zone")
    return upsert_by_key(target, latest_district_updates(updates), ["district_id"])
