"""Business reports over the enriched incident table.

Every report is a grouped count (partial aggregation per map task, so a hot
district or band never concentrates raw rows) followed by a small ordered or
top-k step over the aggregated groups. Full reports keep every group; the
``top_*`` feeds cut to a display size after a total order, so ties at the cut
are decided by the group keys and not by file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.functions import as_mm, label_missing, mean_half_up_2
from crashlake.operators import count_by, counted_report, top_k

NO_CATALOG = "SIN CATALOGO"
NO_ZONE = "SIN ZONA"
NO_WEATHER = "SIN DATO CLIMA"
NO_CATEGORY = "SIN CATEGORIA"
INJURED = "CON HERIDOS"
HEAVY_RAIN = "LLUVIA FUERTE"

DISTRICT_KEYS = ["district_id", "district_name", "zone"]


def _band_or_label(e: DataFrame) -> DataFrame:
    return e.withColumn("rain_band", label_missing("rain_band", NO_WEATHER))


def incidents_by_year(e: DataFrame) -> DataFrame:
    return counted_report(e, ["incident_year"])


def yearly_trend(by_year: DataFrame) -> DataFrame:
    """The per-year counts in calendar order."""
    return by_year.select("incident_year", "incidents").orderBy("incident_year")


def incidents_by_district(e: DataFrame) -> DataFrame:
    return counted_report(e, DISTRICT_KEYS)


def _labelled_districts(e: DataFrame) -> DataFrame:
    return e.select(
        "district_id",
        label_missing("district_name", NO_CATALOG).alias("district_name"),
        label_missing("zone", NO_ZONE).alias("zone"),
    )


def top_districts(e: DataFrame, k: int = 20) -> DataFrame:
    return top_k(count_by(_labelled_districts(e), DISTRICT_KEYS), "incidents", DISTRICT_KEYS, k)


def injuries_by_district(e: DataFrame) -> DataFrame:
    return counted_report(e.filter(F.col("severity") == INJURED), DISTRICT_KEYS, "injury_incidents")


def top_injury_districts(e: DataFrame, k: int = 20) -> DataFrame:
    injured = _labelled_districts(e.filter(F.col("severity") == INJURED))
    return top_k(count_by(injured, DISTRICT_KEYS, "injury_incidents"), "injury_incidents", DISTRICT_KEYS, k)


def district_leaderboard(by_district: DataFrame, k: int = 15) -> DataFrame:
    """First ``k`` rows of the district report with a label for a missing name."""
    first = top_k(by_district, "incidents", DISTRICT_KEYS, k)
    return first.select("district_id", label_missing("district_name", NO_CATALOG).alias("district_name"), "zone", "incidents")


def incidents_by_rain_band(e: DataFrame) -> DataFrame:
    return counted_report(_band_or_label(e), ["rain_band"])


def heavy_rain_types(e: DataFrame) -> DataFrame:
    return counted_report(e.filter(F.col("rain_band") == HEAVY_RAIN), ["incident_type", "type_category"])


def top_heavy_rain_types(e: DataFrame, k: int = 15) -> DataFrame:
    heavy = e.filter(F.col("rain_band") == HEAVY_RAIN).select(
        "incident_type", label_missing("type_category", NO_CATEGORY).alias("type_category")
    )
    keys = ["incident_type", "type_category"]
    return top_k(count_by(heavy, keys), "incidents", keys, k)


def incidents_by_severity(e: DataFrame) -> DataFrame:
    return counted_report(e, ["severity"])


def rain_by_severity(e: DataFrame) -> DataFrame:
    """Incidents per severity with mean daily rain and rainy hours, weighted by incident,
    from exact sums and rounded half-up to 2 places."""
    grouped = e.groupBy("severity").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum((as_mm("rain_mm") * 100).cast("long")).alias("_rain_hundredths"),
        F.count("rain_mm").alias("_rain_n"),
        F.sum(F.col("rainy_hours") * 100).alias("_hours_hundredths"),
        F.count("rainy_hours").alias("_hours_n"),
    )
    out = grouped.select(
        "severity",
        "incidents",
        mean_half_up_2(F.col("_rain_hundredths"), F.col("_rain_n")).alias("mean_rain_mm"),
        mean_half_up_2(F.col("_hours_hundredths"), F.col("_hours_n")).alias("mean_rainy_hours"),
    )
    return out.orderBy(F.col("mean_rain_mm").desc_nulls_last(), F.col("severity").asc_nulls_last())


def busiest_days(e: DataFrame) -> DataFrame:
    """Incidents per date with that day's band, rain total and rainy hours; all days kept.

    The weather columns depend on the date alone, so grouping by all four keys
    gives one row per date.
    """
    grouped = count_by(e, ["incident_date", "rain_band", "rain_mm", "rainy_hours"])
    return grouped.select("incident_date", "rain_band", "rain_mm", "rainy_hours", "incidents").orderBy(
        F.col("incidents").desc(), F.col("incident_date").asc_nulls_last()
    )


def severity_by_rain_band(e: DataFrame) -> DataFrame:
    return count_by(_band_or_label(e), ["rain_band", "severity"])


def severity_share_by_rain_band(e: DataFrame) -> DataFrame:
    """Share of each severity within its rain band (the band totals are a tiny second aggregate)."""
    pairs = severity_by_rain_band(e)
    totals = pairs.groupBy("rain_band").agg(F.sum("incidents").alias("_band_total"))
    return pairs.join(totals, "rain_band").select(
        "rain_band", "severity", "incidents", (F.col("incidents") / F.col("_band_total")).alias("share")
    )


def monthly_incidents_by_rain_band(e: DataFrame) -> DataFrame:
    return count_by(_band_or_label(e), ["incident_year", "incident_month", "rain_band"])


def top_neighborhoods(e: DataFrame, k: int = 20) -> DataFrame:
    return top_k(count_by(e, ["neighborhood"]), "incidents", ["neighborhood"], k)


def incidents_by_zone(e: DataFrame) -> DataFrame:
    return counted_report(e, ["zone"])


def incidents_by_type_and_severity(e: DataFrame) -> DataFrame:
    return count_by(e, ["incident_type", "severity"])


def district_year_trend(e: DataFrame) -> DataFrame:
    """Incidents per district code and year; the name depends on the code alone."""
    grouped = count_by(e, ["district_id", "incident_year", "district_name"])
    return grouped.select("district_id", "incident_year", "district_name", "incidents")


def incidents_by_day_part(labelled: DataFrame) -> DataFrame:
    """Incidents per day part; ``labelled`` carries ``day_part`` (see ``label_day_parts``)."""
    return counted_report(labelled, ["day_part"])


def daily_rate_by_rain_band(banded_days: DataFrame, e: DataFrame) -> DataFrame:
    """Incidents per weather day in each band; incidents on days without weather are not counted.

    Incidents are first counted per date (partial aggregation), so the join to
    the days is date-grain on both sides.
    """
    days = banded_days.select("weather_date", label_missing("rain_band", NO_WEATHER).alias("rain_band"))
    per_date = e.groupBy(F.col("incident_date").alias("weather_date")).agg(F.count(F.lit(1)).alias("_n"))
    joined = days.join(per_date, "weather_date", "left")
    grouped = joined.groupBy("rain_band").agg(
        F.count(F.lit(1)).alias("days"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("incidents")
    )
    return grouped.select("rain_band", "days", "incidents", (F.col("incidents") / F.col("days")).alias("incidents_per_day"))


def preview(e: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows with all columns."""
    return e.limit(n)


def incidents_by_weekday(e: DataFrame) -> DataFrame:
    """Incidents per ISO day of the week of the incident date (1 Monday .. 7 Sunday), in week order."""
    weekday = (F.weekday("incident_date") + 1).alias("weekday")
    return count_by(e, [weekday]).orderBy("weekday")


def risk_level_by_rain_band(e: DataFrame) -> DataFrame:
    """Incidents per incident-class risk level (null for unknown classes) and daily rain band."""
    return count_by(_band_or_label(e), ["risk_level", "rain_band"])


DRY_HOUR = "SECO"
RAINY_HOUR = "LLUVIA"
NO_HOUR_DATA = "SIN DATO"


def hourly_rain_incidents(hourly: DataFrame) -> DataFrame:
    """Incidents per clock hour and whether that very hour had rain (from the hourly weather join)."""
    state = (
        F.when(F.col("hour_rain_mm") > 0, F.lit(RAINY_HOUR))
        .when(F.col("hour_rain_mm") == 0, F.lit(DRY_HOUR))
        .otherwise(F.lit(NO_HOUR_DATA))
    )
    return count_by(hourly, [F.hour("incident_ts").alias("hour_of_day"), state.alias("hour_weather")])


def incidents_by_calendar_month(e: DataFrame) -> DataFrame:
    """Seasonality: incidents per calendar month over all years, the years seen and the mean per year."""
    grouped = e.groupBy("incident_month").agg(
        F.count(F.lit(1)).alias("incidents"), F.count_distinct("incident_year").alias("years")
    )
    return grouped.select(
        "incident_month", "incidents", "years", (F.col("incidents") / F.col("years")).alias("incidents_per_year")
    ).orderBy("incident_month")


def rain_share_by_district(e: DataFrame) -> DataFrame:
    """Per district code: incidents, those on days with rain (daily total above 0), and their share.

    Incidents without weather count in ``incidents`` but not as rainy.
    """
    grouped = e.groupBy("district_id", "district_name").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("rain_mm") > 0).cast("long").alias("rainy_day_incidents"),
    )
    return grouped.select(
        "district_id",
        "district_name",
        "incidents",
        "rainy_day_incidents",
        (F.col("rainy_day_incidents") / F.col("incidents")).alias("rainy_share"),
    )
