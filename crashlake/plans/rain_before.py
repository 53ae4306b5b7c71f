"""Rain at and before each incident: the latest reading, the last rain, and the nearest gauge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.functions import as_mm
from crashlake.functions.places import great_circle_metres, usable_place
from crashlake.operators import band_join, lookup_join


def reading_days(hours: DataFrame, dates: DataFrame) -> DataFrame:
    """Per date its readings in time order, and from before it the last reading and the last one with rain.

    ``dates`` are the dates that will be looked up; those without readings get what came before them. There is one row a day, so
    the calendar bounds the table, and the window over all days stays small.
    """
    readings = hours.where("rain is not null").select(F.to_date("observed_ts").alias("incident_date"), F.struct("observed_ts", "rain").alias("reading"))
    by_day = readings.groupBy("incident_date").agg(F.array_sort(F.collect_list("reading")).alias("readings"))
    days = by_day.join(dates.select("incident_date").distinct(), "incident_date", "full")
    before = Window.orderBy("incident_date").rowsBetween(Window.unboundedPreceding, -1)
    last, wet = _last(F.col("readings")), _last(_rainy(F.col("readings")))
    return days.select(
        "incident_date",
        F.coalesce("readings", F.array().cast("array<struct<observed_ts:timestamp_ntz,rain:double>>")).alias("readings"),
        F.last(last, ignorenulls=True).over(before).alias("reading_before"),
        F.last(wet, ignorenulls=True).over(before).alias("rain_before"),
    )


def _last(readings: Column) -> Column:
    return F.try_element_at(readings, F.lit(-1))


def _rainy(readings: Column) -> Column:
    return F.filter(readings, lambda r: r["rain"] > 0)


def last_rain_before_incident(clean: DataFrame, days: DataFrame) -> DataFrame:
    """Each incident with the latest reading at or before it, and when it last rained.

    The join is on the date alone; the reading is then picked from the day's few, so no incident meets more than one row.
    """
    joined = lookup_join(clean.select("report_id", "incident_ts", "incident_date"), days, "incident_date")
    until = F.filter("readings", lambda r: r["observed_ts"] <= F.col("incident_ts"))
    reading, wet = F.coalesce(_last(until), "reading_before"), F.coalesce(_last(_rainy(until)), "rain_before")
    return joined.select(
        "report_id",
        "incident_ts",
        reading["observed_ts"].alias("reading_ts"),
        reading["rain"].alias("reading_rain_mm"),
        wet["observed_ts"].alias("last_rain_ts"),
    )


def station_days(stations: DataFrame, hours: DataFrame, bands: DataFrame) -> DataFrame:
    """Per date the stations that have rain for it (0 mm included), with place, rain and rain band, in one list."""
    daily = hours.where("rain is not null").groupBy("station_id", F.to_date("observed_ts").alias("incident_date")).agg(F.sum(as_mm("rain")).alias("rain"))
    placed = daily.join(stations.where(usable_place()).select("station_id", "longitude", "latitude"), "station_id")
    banded = band_join(placed, F.col("rain"), bands, "min_mm", "max_mm", ["rain_band"])
    station = F.struct("station_id", "longitude", "latitude", F.col("rain").cast("double").alias("rain_mm"), "rain_band")
    return banded.groupBy("incident_date").agg(F.collect_list(station).alias("stations"))


def nearest_station_rain(clean: DataFrame, days: DataFrame) -> DataFrame:
    """Each incident with its day's rain at the nearest station that measured it; of equally near ones the smallest id."""
    joined = lookup_join(clean.select("report_id", "incident_date", "longitude", "latitude"), days, "incident_date")

    def measured(station: Column) -> Column:
        distance = great_circle_metres(F.col("longitude"), F.col("latitude"), station["longitude"], station["latitude"])
        return F.struct(distance.alias("distance_m"), station["station_id"].alias("station_id"), station["rain_mm"].alias("rain_mm"), station["rain_band"].alias("rain_band"))

    nearest = F.when(usable_place(), F.array_min(F.transform("stations", measured)))
    found = joined.select("report_id", "incident_date", nearest.alias("n"))
    return found.select("report_id", "incident_date", "n.station_id", "n.distance_m", "n.rain_mm", "n.rain_band")
