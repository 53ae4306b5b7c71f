"""Column functions on small hand-built rows, including the awkward spellings met in landed files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crashlake.functions import (
    normalize_incident_type,
    normalize_severity,
    parse_degrees,
    parse_district_code,
    parse_incident_time,
    parse_weather_time,
)


def _one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_incident_time_layouts(spark):
    values = [
        "03/04/1999 05:06:07",
        "3/4/1999 5:06:07",
        "03/04/1999",
        "3/4/1999",
        "1999-04-03",
        "1999-04-03 05:06:07",
        "1999-04-03T05:06:07",
    ]
    got = _one_column(spark, values, parse_incident_time)
    assert got[0] == got[1] == dt.datetime(1999, 4, 3, 5, 6, 7)
    assert got[2] == got[3] == got[4] == dt.datetime(1999, 4, 3)
    assert got[5] == got[6] == dt.datetime(1999, 4, 3, 5, 6, 7)


def test_incident_time_rejects_without_error(spark):
    values = [
        "31/02/1999 05:06:07",
        "03/04/99 05:06:07",
        "03/04/1999 05:06",
        " 03/04/1999",
        "03/04/1999 ",
        "sin fecha",
        "1999-04-03 24:00:00",
        "1999-4-3",
        "",
        None,
    ]
    assert _one_column(spark, values, parse_incident_time) == [None] * len(values)


def test_weather_time_layouts(spark):
    values = ["2019-01-01T05:00", "2019-01-01 05:00:00", "2019-01-01 05:00", "2019-01-01T05:00:00", "2019-02-30T01:00"]
    got = _one_column(spark, values, parse_weather_time)
    assert got[:3] == [dt.datetime(2019, 1, 1, 5)] * 3
    assert got[3:] == [None, None]


def test_district_codes(spark):
    values = ["01", "00", "0", "4.7", "4.0", " 7", "99", "Sin Inf", "SN", "AU", "In", "", "99999999999", "4.", None]
    got = _one_column(spark, values, parse_district_code)
    assert got == [1, 0, 0, 4, 4, 7, 99, None, None, None, None, None, None, None, None]


def test_degrees(spark):
    got = _one_column(spark, ["-75.56", "6.2", "N/D", "", "0", "6,25", " 6.2"], parse_degrees)
    assert got == [-75.56, 6.2, None, None, 0.0, None, None]


def test_incident_type_labels(spark):
    values = ["Caída de Ocupante", "caida de ocupante", "  Choque  ", "choque", "Derrumbe", "", "   ", "Atropello"]
    got = _one_column(spark, values, normalize_incident_type)
    assert got == ["CAIDA OCUPANTE", "CAIDA OCUPANTE", "CHOQUE", "CHOQUE", "DERRUMBE", "", "", "ATROPELLO"]


def test_severity_spellings_repaired(spark):
    # Mis-encoded spellings as they occur in landed files (made up for the test, not real reports).
    values = ["Solo daños", "Solo da\\xF1os", "Solo daÃ±os", "SOLO DAÃ‘OS", "solo daños ", "Con heridos", "Sin dato"]
    got = _one_column(spark, values, normalize_severity)
    assert got == ["SOLO DANOS"] * 5 + ["CON HERIDOS", "SIN DATO"]
