"""Hourly weather: parsing, deduplication, the daily roll-up and coverage checks.

The weather series is one city-wide point, so its size grows with the span of
years, not with the incident volume; the daily table is a few hundred rows per
year and is what the incident facts join against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.functions import as_mm, parse_weather_time
from crashlake.operators import keep_first
from crashlake.schemas import DAILY_WEATHER_COLUMNS

HOUR_MEASURES = ["rain", "precipitation", "is_day", "source_year"]


def parsed_weather_hours(hours: DataFrame) -> DataFrame:
    """Readings whose time text parses, with ``observed_ts``; copies not yet merged."""
    parsed = hours.select(parse_weather_time("time_raw").alias("observed_ts"), "time_raw", *HOUR_MEASURES)
    return parsed.filter(F.col("observed_ts").isNotNull())


def clean_weather_hours(hours: DataFrame) -> DataFrame:
    """One reading per local hour; among copies the smallest by rain, precipitation,
    daylight flag and source year (nulls last) wins."""
    parsed = parsed_weather_hours(hours).drop("time_raw")
    deduped = keep_first(parsed, ["observed_ts"], [F.col(c).asc_nulls_last() for c in HOUR_MEASURES])
    return deduped.select(
        "observed_ts", F.to_date("observed_ts").alias("observed_date"), *HOUR_MEASURES
    )


def daily_weather_exact(clean_hours: DataFrame) -> DataFrame:
    """Daily roll-up keeping the exact 2-place decimal totals (``rain_exact``) for band matching."""
    daily = clean_hours.groupBy(F.col("observed_date").alias("weather_date")).agg(
        F.sum(as_mm("rain")).alias("rain_exact"),
        F.sum(as_mm("precipitation")).alias("precipitation_exact"),
        F.count("rain").alias("_rain_values"),
        F.count_if(F.col("rain") > 0).cast("long").alias("rainy_hours"),
        F.sum("is_day").cast("long").alias("_day_hours"),
        F.count("is_day").alias("_day_values"),
    )
    return daily.select(
        "weather_date",
        F.col("rain_exact").cast("double").alias("rain_mm"),
        F.col("precipitation_exact").cast("double").alias("precipitation_mm"),
        F.when(F.col("_rain_values") > 0, F.col("rain_exact").cast("double") / F.col("_rain_values")).alias(
            "mean_hourly_rain_mm"
        ),
        "rainy_hours",
        F.when(F.col("_day_values") > 0, F.col("_day_hours").cast("double") / F.col("_day_values")).alias(
            "daylight_share"
        ),
        "rain_exact",
    )


def daily_weather(clean_hours: DataFrame) -> DataFrame:
    """One row per day: rain and precipitation totals (exact, published as double), mean
    hourly rain, hours with rain and daylight share."""
    return daily_weather_exact(clean_hours).select(*DAILY_WEATHER_COLUMNS)


def duplicate_weather_hours(hours: DataFrame) -> DataFrame:
    """Hours delivered more than once, with the number of spellings and of distinct value sets."""
    parsed = parsed_weather_hours(hours)
    # A null counts as a value: compare the triple through a null-safe struct.
    triple = F.struct(
        F.coalesce(F.col("rain").cast("string"), F.lit("<null>")),
        F.coalesce(F.col("precipitation").cast("string"), F.lit("<null>")),
        F.coalesce(F.col("is_day").cast("string"), F.lit("<null>")),
    )
    return (
        parsed.groupBy("observed_ts")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("time_raw").alias("spellings"),
            F.count_distinct(triple).alias("value_sets"),
        )
        .filter(F.col("deliveries") > 1)
    )


def weather_coverage_by_month(clean_hours: DataFrame) -> DataFrame:
    """Clean hours, distinct days and hours without rain per calendar month."""
    return clean_hours.groupBy(
        F.year("observed_ts").alias("year"), F.month("observed_ts").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_distinct("observed_date").alias("days"),
        F.count_if(F.col("rain").isNull()).cast("long").alias("rain_null_hours"),
    )
