"""Data-quality checks over the enriched incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.functions import is_blank
from crashlake.operators import count_by, count_conditions, top_k


def quality_summary(e: DataFrame) -> DataFrame:
    """One row of counts in a single pass; every count is a number, all zeros on empty input."""
    rules = {
        "null_dates": F.col("incident_date").isNull(),
        "null_years": F.col("incident_year").isNull(),
        "null_months": F.col("incident_month").isNull(),
        "unmatched_districts": F.col("district_name").isNull(),
        "unmatched_types": F.col("type_category").isNull(),
        "unmatched_severities": F.col("severity_rank").isNull(),
        "missing_weather": F.col("rain_mm").isNull(),
        "invalid_rainy_hours": F.col("rainy_hours") > 24,
    }
    counts = count_conditions(e, {"total_rows": F.lit(True), **rules})
    return counts.select("total_rows", *rules)


def headline_metrics(summary: DataFrame) -> DataFrame:
    """Dashboard headline: total rows, rows without weather, rows without a catalogued district."""
    return summary.select(
        "total_rows",
        F.col("missing_weather").alias("rows_without_weather"),
        F.col("unmatched_districts").alias("rows_without_district"),
    )


def impossible_rain_hours(e: DataFrame) -> DataFrame:
    """Days claiming more than 24 rainy hours; empty when hourly copies were merged."""
    grouped = count_by(e.filter(F.col("rainy_hours") > 24), ["incident_date", "rain_mm", "rainy_hours", "rain_band"])
    return grouped.orderBy(F.col("rainy_hours").desc(), F.col("incident_date").asc_nulls_last())


def duplicate_report_ids(e: DataFrame, k: int = 50) -> DataFrame:
    """Non-blank report ids still seen more than once (at most ``k``); empty after deduplication."""
    grouped = count_by(e.filter(~is_blank("report_id")), ["report_id"], "occurrences")
    return top_k(grouped.filter(F.col("occurrences") > 1), "occurrences", ["report_id"], k)


def unmatched_districts(e: DataFrame) -> DataFrame:
    """Incidents per district code that found no district; codes 0 and 99 are real groups."""
    grouped = count_by(e.filter(F.col("district_name").isNull()), ["district_id"])
    return grouped.orderBy(F.col("incidents").desc(), F.col("district_id").asc_nulls_last())


def missing_weather_by_year(e: DataFrame) -> DataFrame:
    """Incidents per year lacking the daily rain total, rainy hours or band."""
    missing = F.col("rain_mm").isNull() | F.col("rainy_hours").isNull() | F.col("rain_band").isNull()
    return count_by(e.filter(missing), ["incident_year"]).orderBy(F.col("incident_year").asc_nulls_last())


def unmatched_labels(e: DataFrame) -> DataFrame:
    """Normalised classes and severities unknown to the lookups, with their counts."""
    types = e.filter(F.col("type_category").isNull()).select(F.lit("type").alias("kind"), F.col("incident_type").alias("label"))
    sevs = e.filter(F.col("severity_rank").isNull()).select(F.lit("severity").alias("kind"), F.col("severity").alias("label"))
    grouped = count_by(types.unionByName(sevs), ["kind", "label"])
    return grouped.orderBy(F.col("kind").asc(), F.col("incidents").desc(), F.col("label").asc_nulls_last())
