"""How many incidents each quarter will have once all its late reports have arrived (the chain-ladder method)."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.plans.cleaning import report_key, valid_incident_rows
from crashlake.schemas import INCIDENT_SOURCE_COLUMNS


def first_deliveries(raw: DataFrame) -> DataFrame:
    """Clean incidents per quarter of their time and load that first brought a line of them.

    One aggregate finds both the first load and the line that counts (as in cleaning), so each map task sends one row a report.
    """
    newest_first = -F.unix_date(F.coalesce("load_date", F.lit("0001-01-01").cast("date")))
    fields = [f for i, c in enumerate(INCIDENT_SOURCE_COLUMNS) for f in (F.col(c).isNull().alias(f"m{i}"), F.col(c).alias(f"f{i}"))]
    winner = F.min(F.struct(newest_first.alias("age"), *fields, F.col("incident_ts").alias("ts")))["ts"]
    keys = [key.alias(f"k{i}") for i, key in enumerate(report_key())]
    reports = valid_incident_rows(raw).groupBy(*keys).agg(F.min("load_date").alias("first_load"), winner.alias("ts"))
    by = [F.year("ts").alias("incident_year"), F.quarter("ts").alias("incident_quarter"), "first_load"]
    return reports.groupBy(*by).agg(F.count(F.lit(1)).alias("incidents"))


def estimate_final_counts(deliveries: DataFrame, loads: list[dt.date]) -> DataFrame:
    """Incidents delivered per quarter, and how many to expect once it is as old as the oldest one.

    ``deliveries`` come from ``first_deliveries``, ``loads`` are the dates of all loads. A quarter's age is the number of loads after its
    end. How much quarters have grown from each age to the next, taken over all that are old enough, carries the younger ones
    on. The counts are one row per quarter and load, and the growth a short list.
    """
    quarter = ["incident_year", "incident_quarter"]
    end = F.last_day(F.make_date("incident_year", F.col("incident_quarter") * 3, F.lit(1)))
    dates = F.array(*(F.lit(d) for d in loads)).cast("array<date>")
    age = F.size(F.filter(dates, lambda d: (d > end) & (d <= F.col("first_load"))))
    newest = F.size(F.filter(dates, lambda d: d > end))
    counted = deliveries.select(*quarter, age.alias("age"), newest.alias("newest"), "incidents")
    quarters = counted.groupBy(*quarter, "newest").agg(F.sum("incidents").alias("delivered"), F.collect_list(F.struct("age", "incidents")).alias("arrived"))

    def until(age: Column) -> Column:
        return F.aggregate("arrived", F.lit(0).cast("long"), lambda total, a: total + F.when(a["age"] <= age, a["incidents"]).otherwise(0))

    steps = quarters.where("newest > 0").select("*", F.explode(F.sequence(F.lit(0), F.col("newest") - 1)).alias("age"))
    grown = steps.groupBy("age").agg(F.sum(until(F.col("age"))).alias("before"), F.sum(until(F.col("age") + 1)).alias("after"))
    growth = {r.age: r.after / r.before if r.before else None for r in grown.collect()}
    oldest = max(growth, default=-1) + 1
    factors = []
    for start in range(oldest + 1):
        ahead = [growth[a] for a in range(start, oldest)]
        factors.append(None if None in ahead else float(math.prod(ahead)))
    factor = F.element_at(F.array(*(F.lit(f).cast("double") for f in factors)), F.col("newest") + 1)
    return quarters.select(*quarter, "delivered", (F.col("delivered") * factor).alias("expected"))
