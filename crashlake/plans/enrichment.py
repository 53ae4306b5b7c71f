"""Enrichment of clean incidents with the day's weather and the lookup attributes.

Plan shape: the rain band is attached to the daily weather table first (days x
bands, a few thousand rows), so the range predicate is evaluated once per day
instead of once per incident. The facts then meet four equi-joins: the banded
days on the incident date and the three keyed lookups, all broadcast hash
joins when their row bound is proven, so the facts are never shuffled for
enrichment. All joins are left outer with plain equality, so the fact row
count never changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.operators import band_join, hour_band_map, lookup_join
from crashlake.schemas import ENRICHED_COLUMNS


def band_days(daily_exact: DataFrame, bands: DataFrame) -> DataFrame:
    """Daily weather with the rain band whose closed range holds the exact daily rain."""
    return band_join(daily_exact, F.col("rain_exact"), bands, "min_mm", "max_mm", ["rain_band"])


def enrich_incidents(
    clean: DataFrame,
    banded_days: DataFrame,
    districts: DataFrame,
    incident_types: DataFrame,
    severities: DataFrame,
) -> DataFrame:
    """The 26 published columns: one row per clean incident, lookups left-joined.

    ``banded_days`` is the daily weather with its rain band (``band_days``).
    Join strategies follow the hints already on the inputs (see
    ``Lake.joinable``, which broadcasts sides with a proven row bound).
    """
    days = banded_days.select(
        F.col("weather_date").alias("incident_date"),
        "rain_mm",
        "precipitation_mm",
        "mean_hourly_rain_mm",
        "rainy_hours",
        "rain_band",
    )
    facts = clean.select(
        "report_id",
        "case_id",
        "incident_date",
        "incident_ts",
        "incident_year",
        "incident_month",
        "type_original",
        "incident_type",
        "severity_original",
        "severity",
        "district_id",
        "neighborhood",
        "address",
        "latitude",
        "longitude",
    )
    joined = lookup_join(facts, days, "incident_date")
    joined = lookup_join(joined, districts, "district_id")
    joined = lookup_join(joined, incident_types, "incident_type")
    joined = lookup_join(joined, severities, "severity")
    return joined.select(*ENRICHED_COLUMNS)


def hour_start(ts_col: str = "incident_ts"):
    """The start of the clock hour holding a wall-clock timestamp."""
    ts = F.col(ts_col)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def incident_hour_weather(enriched: DataFrame, clean_hours: DataFrame) -> DataFrame:
    """Each enriched incident with the weather of the clock hour it happened in."""
    hours = clean_hours.select(
        F.col("observed_ts").alias("hour_ts"),
        F.col("rain").alias("hour_rain_mm"),
        F.col("precipitation").alias("hour_precipitation_mm"),
        F.col("is_day").alias("hour_is_day"),
    )
    facts = enriched.select("report_id", "incident_ts", hour_start().alias("hour_ts"))
    return lookup_join(facts, hours, "hour_ts").select(
        "report_id", "incident_ts", "hour_ts", "hour_rain_mm", "hour_precipitation_mm", "hour_is_day"
    )


def label_day_parts(enriched: DataFrame, day_parts: DataFrame) -> DataFrame:
    """Add ``day_part``: the part whose closed hour range holds the incident hour (null if none)."""
    by_hour = hour_band_map(day_parts, "start_hour", "end_hour", "day_part", ["start_hour", "part_id"])
    with_hour = enriched.withColumn("hour_of_day", F.hour("incident_ts"))
    return lookup_join(with_hour, F.broadcast(by_hour), "hour_of_day").drop("hour_of_day")
