"""Streaming weather: daily weather maintained as hourly readings land in any order.

State is the table of clean hours (one reading per local hour, copies merged
with the batch rule) plus the daily table. A micro-batch merges its parsed
readings into the hours and recomputes only the days it touched; untouched
days are carried over. Late hours, repeated hours and a day split across
arrivals all end in the same daily table as a batch run, and replaying a
batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.operators import keep_first
from crashlake.plans import weather
from crashlake.schemas import DAILY_WEATHER_COLUMNS
from crashlake.streaming.maintained import MaintainedTables, drain

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("time_raw", T.StringType(), True),
        T.StructField("rain", T.DoubleType(), True),
        T.StructField("precipitation", T.DoubleType(), True),
        T.StructField("is_day", T.IntegerType(), True),
        T.StructField("source_year", T.IntegerType(), True),
    ]
)
HOURS_SCHEMA = T.StructType(
    [
        T.StructField("observed_ts", T.TimestampNTZType(), True),
        T.StructField("observed_date", T.DateType(), True),
        *LANDED_SCHEMA.fields[1:],
    ]
)
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("weather_date", T.DateType(), True),
        T.StructField("rain_mm", T.DoubleType(), True),
        T.StructField("precipitation_mm", T.DoubleType(), True),
        T.StructField("mean_hourly_rain_mm", T.DoubleType(), True),
        T.StructField("rainy_hours", T.LongType(), True),
        T.StructField("daylight_share", T.DoubleType(), True),
    ]
)


def merge_hours(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Clean hours after adding a batch of landed readings (copies merged as in the batch job)."""
    parsed = weather.parsed_weather_hours(batch).drop("time_raw").withColumn(
        "observed_date", F.to_date("observed_ts")
    )
    merged = current.unionByName(parsed.select(*[f.name for f in HOURS_SCHEMA.fields]))
    return keep_first(merged, ["observed_ts"], [F.col(c).asc_nulls_last() for c in weather.HOUR_MEASURES])


def refresh_days(current_daily: DataFrame, hours: DataFrame, touched: DataFrame) -> DataFrame:
    """Daily rows: recomputed for the touched dates, carried over for all others."""
    kept = current_daily.join(touched, current_daily["weather_date"] == touched["observed_date"], "left_anti")
    fresh = weather.daily_weather(hours.join(touched, "observed_date", "left_semi"))
    return kept.select(*DAILY_WEATHER_COLUMNS).unionByName(fresh)


def weather_merger(tables: MaintainedTables):
    """A ``foreachBatch`` function merging landed readings into the hours and the daily table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = tables.begin()
        hours = version.write("hours", merge_hours(tables.current("hours", HOURS_SCHEMA), batch))
        touched = (
            weather.parsed_weather_hours(batch).select(F.to_date("observed_ts").alias("observed_date")).distinct()
        )
        version.write("daily_weather", refresh_days(tables.current("daily_weather", DAILY_SCHEMA), hours, touched))
        version.commit()

    return merge


def maintain_weather(spark: SparkSession, source: str, state: str) -> DataFrame:
    """Merge newly landed hourly readings into the daily weather kept under ``state``; returns the daily table."""
    tables = MaintainedTables(spark, f"{state}/tables")
    drain(spark, source, f"{state}/checkpoint", LANDED_SCHEMA, weather_merger(tables))
    return tables.store.read("daily_weather")
