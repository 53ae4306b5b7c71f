"""Approximate reports and rain per incident month, kept up to date from small summaries of each load.

A load is summarised once, in one row for each incident month: its lines, a HyperLogLog sketch of its report ids and
its lines per day. Sketches and counts of several loads merge to those of all their lines, so the profile never reads an old load
again. Rain is joined to the days when the profile is asked for, and thus follows corrected weather.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.functions import is_blank
from crashlake.plans.cleaning import valid_incident_rows

SUMMARY_SCHEMA = (
    "incident_year int, incident_month int, lines bigint, reports binary, days array<struct<day:date,lines:bigint>>, landed_rows bigint, load_date date"
)
# 2^13 counters: a standard error of about 1.2 percent in 8 KB at most.
SKETCH_SIZE = 13


def summarise_loads(raw: DataFrame) -> DataFrame:
    """One row per load and incident month; a load without a valid line has one row without a month."""
    landed = raw.groupBy("load_date").agg(F.count(F.lit(1)).alias("landed_rows"))
    ids = F.when(~is_blank("report_id"), F.col("report_id"))
    by_day = valid_incident_rows(raw).groupBy("load_date", F.to_date("incident_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg(ids, SKETCH_SIZE).alias("reports")
    )
    by_month = by_day.groupBy("load_date", F.year("day").alias("incident_year"), F.month("day").alias("incident_month")).agg(
        F.sum("lines").alias("lines"), F.hll_union_agg("reports").alias("reports"), F.collect_list(F.struct("day", "lines")).alias("days")
    )
    return landed.join(by_month, "load_date", "left").select(*[part.split()[0] for part in SUMMARY_SCHEMA.split(", ")])


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    except AnalysisException:  # nothing stored yet
        return spark.createDataFrame([], SUMMARY_SCHEMA)


def update_summaries(raw: DataFrame, path: str) -> DataFrame:
    """Summarise the loads that are new, or have another number of rows than when they were summarised; returns all summaries.

    Only the load dates of the other rows are read.
    """
    spark = raw.sparkSession
    known = {(r.load_date, r.landed_rows) for r in stored_summaries(spark, path).select("load_date", "landed_rows").distinct().collect()}
    landed = {(r["load_date"], r["count"]) for r in raw.groupBy("load_date").count().collect()}
    new = sorted(date for date, _ in landed - known)
    if new:
        rows = summarise_loads(raw.where(F.col("load_date").isin(new)))
        writer = rows.hint("rebalance", "load_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("load_date").parquet(path)
    return stored_summaries(spark, path).where(F.col("load_date").isin([date for date, _ in landed]))


def month_profile(summaries: DataFrame, daily: DataFrame) -> DataFrame:
    """Lines, approximate distinct reports and rain quantiles per incident month, from the summaries alone."""
    month = ["incident_year", "incident_month"]
    held = summaries.where("incident_year is not null")
    totals = held.groupBy(*month).agg(F.sum("lines").alias("lines"), F.hll_sketch_estimate(F.hll_union_agg("reports")).alias("distinct_reports"))
    days = held.select(*month, F.inline("days")).join(daily.select(F.col("weather_date").alias("day"), "rain_mm"), "day").where("rain_mm is not null")
    values = days.groupBy(*month, "rain_mm").agg(F.sum("lines").alias("n"))
    rising = Window.partitionBy(*month).orderBy("rain_mm")
    placed = values.select(*month, "rain_mm", F.sum("n").over(rising).alias("until"), F.sum("n").over(Window.partitionBy(*month)).alias("all"))

    def quantile(share: float) -> F.Column:
        return F.min(F.when(F.col("until") >= share * F.col("all"), F.col("rain_mm")))

    rain = placed.groupBy(*month).agg(quantile(0.5).alias("median_rain_mm"), quantile(0.9).alias("p90_rain_mm"))
    return totals.join(rain, month, "left").select(*month, "lines", "distinct_reports", "median_rain_mm", "p90_rain_mm")
