"""The hourly weather archive: validating yearly responses, flattening them and landing them by year.

One archive response holds a year of hourly readings as four parallel lists
(time, rain, precipitation, daylight flag). Responses are validated and
flattened with built-in array functions (``arrays_zip`` + ``inline``); each
response is one row, so the work spreads over tasks by response. A response
whose lists differ in length fails the job (``raise_error``) instead of being
padded with nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.operators import keep_first

LANDED_WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("observed_time", T.StringType(), True),
        T.StructField("rain", T.DoubleType(), True),
        T.StructField("precipitation", T.DoubleType(), True),
        T.StructField("is_day", T.IntegerType(), True),
        T.StructField("year", T.IntegerType(), True),
    ]
)

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"'}


def _lengths_equal() -> F.Column:
    n = F.size("hourly.time")
    return (F.size("hourly.rain") == n) & (F.size("hourly.precipitation") == n) & (F.size("hourly.is_day") == n)


def _nulls(list_col: str) -> F.Column:
    return F.size(F.filter(F.col(list_col), lambda x: x.isNull())).cast("long")


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """One row per response: list lengths, expected hours of its year, null counts, and whether it counts."""
    year = F.col("request_year")
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    newest = F.max("fetched_at").over(Window.partitionBy("request_year"))
    return payloads.select(
        "request_year",
        "fetched_at",
        F.size("hourly.time").cast("long").alias("hours"),
        _lengths_equal().alias("lengths_equal"),
        F.when(leap, F.lit(8784)).otherwise(F.lit(8760)).cast("long").alias("expected_hours"),
        _nulls("hourly.rain").alias("null_rain"),
        _nulls("hourly.precipitation").alias("null_precipitation"),
        (F.col("fetched_at") == newest).alias("counted"),
    )


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """For each requested year only the newest fetch counts."""
    return keep_first(payloads, ["request_year"], [F.col("fetched_at").desc_nulls_last()])


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    """Hourly rows ``(year, observed_time, rain, precipitation, is_day)`` from the counted responses."""
    checked = latest_payloads(payloads).withColumn(
        "_checked",
        F.when(
            _lengths_equal(),
            F.arrays_zip(
                F.col("hourly.time").alias("observed_time"),
                F.col("hourly.rain").alias("rain"),
                F.col("hourly.precipitation").alias("precipitation"),
                F.col("hourly.is_day").alias("is_day"),
            ),
        ).otherwise(
            F.raise_error(
                F.concat(F.lit("weather response lists differ in length for year "), F.col("request_year").cast("string"))
            ).cast("array<struct<observed_time:string,rain:double,precipitation:double,is_day:int>>")
        ),
    )
    rows = checked.select(F.col("request_year").alias("year"), F.inline("_checked"))
    return rows.select(
        F.col("year").cast("int"),
        "observed_time",
        F.col("rain").cast("double"),
        F.col("precipitation").cast("double"),
        F.col("is_day").cast("int"),
    )


def land_weather_by_year(rows: DataFrame, path: str) -> None:
    """Write hourly rows as text, one folder per year; a rerun replaces only the years it writes."""
    (
        rows.hint("rebalance", "year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**_CSV_OPTIONS)
        .partitionBy("year")
        .csv(path)
    )


def scan_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed hourly rows from every landed year folder; a bad number becomes null."""
    return read_landed_weather(spark, path)


def read_landed_weather(spark: SparkSession, path: str) -> DataFrame:
    """Every landed year, with the year restored from the folder name."""
    landed = spark.read.schema(LANDED_WEATHER_SCHEMA).options(**_CSV_OPTIONS).option("basePath", path).csv(path)
    return landed.select("year", "observed_time", "rain", "precipitation", "is_day")
