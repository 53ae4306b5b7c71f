"""Reports over a few enriched incidents made up for the tests, with answers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashlake.plans import quality, reports

COLUMNS = "report_id string, day string, severity string, incident_type string, type_category string, district_id int, district_name string, zone string, neighborhood string, rain_mm double, rainy_hours long, rain_band string"
ROWS = [
    ("A", "2015-01-01", "CON HERIDOS", "CHOQUE", "COLISION", 1, "NORTE", "Z1", "X", 0.0, 0, "SIN LLUVIA"),
    ("B", "2015-01-01", "SOLO DANOS", "CHOQUE", "COLISION", 1, "NORTE", "Z1", "X", 0.0, 0, "SIN LLUVIA"),
    ("C", "2015-01-02", "CON HERIDOS", "ATROPELLO", None, 2, "SUR", "Z1", "Y", 30.5, 5, "LLUVIA FUERTE"),
    ("D", "2016-02-29", "CON HERIDOS", "CHOQUE", "COLISION", 9, None, None, None, None, None, None),
    ("D", "2016-02-29", "CON MUERTOS", "CHOQUE", "COLISION", None, None, None, "X", None, None, None),
]


@pytest.fixture(scope="module")
def enriched(spark):
    day = F.to_date("day")
    typed = {"incident_date": day, "incident_year": F.year(day), "incident_month": F.month(day), "incident_ts": F.col("day").cast("timestamp_ntz")}
    extra = {c: F.lit(None).cast("double") for c in ("precipitation_mm", "mean_hourly_rain_mm")}
    return spark.createDataFrame(ROWS, COLUMNS).withColumns(typed | extra).drop("day").persist()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_counts_per_year_district_and_severity(enriched):
    assert rows(reports.incidents_by_year(enriched)) == [(2015, 3), (2016, 2)]
    assert rows(reports.incidents_by_district(enriched)) == [(1, "NORTE", "Z1", 2), (2, "SUR", "Z1", 1), (9, None, None, 1), (None, None, None, 1)]
    assert sorted(rows(reports.incidents_by_severity(enriched))) == [("CON HERIDOS", 3), ("CON MUERTOS", 1), ("SOLO DANOS", 1)]
    assert rows(reports.injuries_by_district(enriched)) == [(1, "NORTE", "Z1", 1), (2, "SUR", "Z1", 1), (9, None, None, 1)]


def test_counts_per_place(enriched):
    assert [r[-1] for r in rows(reports.incidents_by_zone(enriched))] == [3, 2]
    assert rows(reports.top_neighborhoods(enriched))[0] == ("X", 3)


def test_rain_reports(enriched):
    by_band = dict(rows(reports.incidents_by_rain_band(enriched)))
    assert by_band["SIN LLUVIA"] == 2 and by_band["LLUVIA FUERTE"] == 1 and sum(by_band.values()) == 5
    by_severity = {r[0]: r[1:] for r in rows(reports.rain_by_severity(enriched))}
    assert by_severity["CON HERIDOS"] == (3, 15.25, 2.5)
    assert by_severity["CON MUERTOS"] == (1, None, None)
    assert rows(reports.busiest_days(enriched))[0][0] in (dt.date(2015, 1, 1), dt.date(2016, 2, 29))


def test_quality_checks(enriched):
    assert rows(quality.duplicate_report_ids(enriched)) == [("D", 2)]
    assert sorted(rows(quality.unmatched_districts(enriched)), key=str) == [(9, 1), (None, 1)]
    assert rows(quality.impossible_rain_hours(enriched)) == []
    assert rows(quality.missing_weather_by_year(enriched.where("incident_year = 2016"))) == [(2016, 2)]
