"""Deduplication, weather roll-up, band joins, lookups and reports on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.operators import expand_counts, top_k
from crashlake.plans import cleaning, enrichment, lookups, quality, weather
from crashlake.schemas import INCIDENT_SOURCE_COLUMNS, RAW_INCIDENT_SCHEMA

BAND_ROWS = [
    (1, Decimal("0.00"), Decimal("0.00"), "SIN LLUVIA", dt.date(2021, 1, 10)),
    (2, Decimal("0.01"), Decimal("10.00"), "LLUVIA LIGERA", dt.date(2021, 1, 10)),
    (3, Decimal("10.01"), Decimal("30.00"), "LLUVIA MODERADA", dt.date(2021, 1, 10)),
    (4, Decimal("30.01"), Decimal("70.00"), "LLUVIA FUERTE", dt.date(2021, 1, 10)),
    (5, Decimal("70.01"), Decimal("999.00"), "LLUVIA MUY FUERTE", dt.date(2021, 1, 10)),
]
BAND_SCHEMA = "band_id int, min_mm decimal(6,2), max_mm decimal(6,2), rain_band string, load_date date"


def incident(spark, rows):
    """Landed incident rows from (report_id, time_raw, load_date, address) tuples; other fields fixed."""
    full = []
    for report_id, time_raw, load_date, address in rows:
        values = {c: "x" for c in INCIDENT_SOURCE_COLUMNS}
        values.update(report_id=report_id, time_raw=time_raw, type_raw="Choque", severity_raw="Con heridos",
                      district_id="01", address=address)
        full.append((*[values[c] for c in INCIDENT_SOURCE_COLUMNS], load_date))
    schema = T.StructType([*RAW_INCIDENT_SCHEMA.fields, T.StructField("load_date", T.DateType(), True)])
    return spark.createDataFrame(full, schema)


def test_later_load_wins(spark):
    raw = incident(spark, [
        ("R1", "01/02/2015", dt.date(2015, 4, 1), "CL 1"),
        ("R1", "01/02/2015", dt.date(2015, 7, 1), "CL 1 BIS"),
    ])
    rows = cleaning.clean_incidents(raw).collect()
    assert [(r.report_id, r.address) for r in rows] == [("R1", "CL 1 BIS")]


def test_undated_later_row_is_dropped_before_dedup(spark):
    raw = incident(spark, [
        ("R1", "01/02/2015", dt.date(2015, 4, 1), "CL 1"),
        ("R1", "sin fecha", dt.date(2015, 7, 1), "CL 1 BIS"),
    ])
    rows = cleaning.clean_incidents(raw).collect()
    assert [r.address for r in rows] == ["CL 1"]


def test_null_ids_merge_only_exact_copies(spark):
    raw = incident(spark, [
        (None, "01/02/2015", dt.date(2015, 4, 1), "CL 1"),
        (None, "01/02/2015", dt.date(2015, 4, 1), "CL 2"),
        (None, "01/02/2015", dt.date(2015, 4, 1), "CL 3"),
        (None, "01/02/2015", dt.date(2015, 7, 1), "CL 3"),
        ("  ", "01/02/2015", dt.date(2015, 4, 1), "CL 3"),
    ])
    kept = cleaning.clean_incidents(raw, null_keys="keep")
    assert kept.count() == 4
    assert cleaning.clean_incidents(raw, null_keys="collapse").filter(F.col("report_id").isNull()).count() == 1


def test_quarantine_accounts_for_every_row(spark):
    raw = incident(spark, [
        ("R1", "01/02/2015", dt.date(2015, 4, 1), "CL 1"),
        ("R1", "01/02/2015", dt.date(2015, 4, 1), "CL 1"),
        ("R1", "01/02/2015", dt.date(2015, 4, 1), "CL 1"),
        ("R2", "31/02/2015", dt.date(2015, 4, 1), "CL 2"),
        ("R3", "01/02/2015", dt.date(2015, 7, 1), "CL 3"),
    ])
    header = incident(spark, [("NRO_RADICADO", "FECHA", dt.date(2015, 4, 1), "DIRECCION")]).withColumn(
        "type_raw", F.lit("CLASE_ACCIDENTE")
    )
    missing = incident(spark, [("R4", "01/02/2015", dt.date(2015, 4, 1), "CL 4")]).withColumn(
        "severity_raw", F.lit(None).cast("string")
    )
    raw = raw.unionByName(header).unionByName(missing)
    reasons = sorted(r.reason for r in cleaning.quarantine_incident_rows(raw).collect())
    assert reasons == ["BAD_TIME", "MISSING_LABEL", "REPEATED_HEADER", "SUPERSEDED", "SUPERSEDED"]
    assert cleaning.clean_incidents(raw).count() + len(reasons) == raw.count()


def test_expand_counts_spreads_large_groups(spark):
    df = spark.createDataFrame([("a", 5), ("b", 0), ("c", 200_003)], "k string, n long")
    out = expand_counts(df, "n", chunk=1000)
    counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 5, "c": 200_003}


def _hours(spark, rows):
    return spark.createDataFrame(rows, "time_raw string, rain double, precipitation double, is_day int, source_year int")


def test_exact_daily_sum_and_bands(spark):
    # 0.3 + 7.9 + 1.8 adds up to 10.000000000000002 in floating point, past the light band's upper bound.
    hours = _hours(spark, [
        ("2015-01-01T00:00", 0.3, 0.3, 0, 2015),
        ("2015-01-01T01:00", 7.9, 7.9, 0, 2015),
        ("2015-01-01T02:00", 1.8, 1.8, 0, 2015),
        ("2015-01-02T00:00", None, None, 0, 2015),
        ("2015-01-02 00:00:00", None, None, 0, 2015),
    ])
    daily = weather.daily_weather_exact(weather.clean_weather_hours(hours))
    bands = lookups.prepare_rain_bands(spark.createDataFrame(BAND_ROWS, BAND_SCHEMA))
    rows = {r.weather_date: r for r in enrichment.band_days(daily, bands).collect()}
    first, second = rows[dt.date(2015, 1, 1)], rows[dt.date(2015, 1, 2)]
    assert first.rain_mm == 10.0 and first.rain_band == "LLUVIA LIGERA" and first.rainy_hours == 3
    assert second.rain_mm is None and second.rainy_hours == 0 and second.rain_band is None


@pytest.mark.parametrize(
    "value,band",
    [("0", "SIN LLUVIA"), ("0.01", "LLUVIA LIGERA"), ("10", "LLUVIA LIGERA"), ("10.01", "LLUVIA MODERADA"),
     ("70", "LLUVIA FUERTE"), ("70.01", "LLUVIA MUY FUERTE"), ("999.01", None), ("-1", None)],
)
def test_band_boundaries(spark, value, band):
    days = spark.createDataFrame([(Decimal(value),)], "rain_exact decimal(12,2)")
    bands = lookups.prepare_rain_bands(spark.createDataFrame(BAND_ROWS, BAND_SCHEMA))
    assert enrichment.band_days(days, bands).collect()[0].rain_band == band


def test_overlapping_bands_fail(spark):
    rows = [*BAND_ROWS, (6, Decimal("25.00"), Decimal("40.00"), "SOLAPADA", dt.date(2021, 1, 10))]
    catalog = spark.createDataFrame(rows, BAND_SCHEMA)
    with pytest.raises(lookups.OverlappingBandsError):
        lookups.prepare_rain_bands(catalog, check="eager")
    with pytest.raises(Exception, match="overlapping rain bands"):
        lookups.prepare_rain_bands(catalog).collect()


def test_latest_snapshot_only(spark):
    older = [(1, Decimal("0.01"), Decimal("5.00"), "LLUVIA LIGERA", dt.date(2020, 11, 30))]
    catalog = spark.createDataFrame(older + BAND_ROWS, BAND_SCHEMA)
    assert lookups.prepare_rain_bands(catalog).count() == 5


def test_day_parts(spark):
    parts = spark.createDataFrame(
        [(1, 0, 5, "MADRUGADA"), (2, 6, 11, "Mañana "), (3, 12, 17, "TARDE"), (4, 18, 23, "NOCHE")],
        "part_id int, start_hour int, end_hour int, day_part string",
    ).withColumn("load_date", F.lit(dt.date(2021, 1, 10)))
    facts = spark.createDataFrame(
        [(dt.datetime(2015, 1, 1, 5, 59),), (dt.datetime(2015, 1, 1, 6),), (dt.datetime(2015, 1, 1, 23, 1),)],
        "incident_ts timestamp_ntz",
    )
    labelled = enrichment.label_day_parts(facts, lookups.prepare_day_parts(parts)).orderBy("incident_ts")
    assert [r.day_part for r in labelled.collect()] == ["MADRUGADA", "MAÑANA", "NOCHE"]


def test_quality_summary_on_empty_input(spark):
    empty = spark.createDataFrame(
        [], "incident_date date, incident_year int, incident_month int, district_name string, type_category string, "
        "severity_rank int, rain_mm double, rainy_hours bigint"
    )
    row = quality.quality_summary(empty).collect()[0]
    assert all(v == 0 for v in row)


def test_top_k_ties_are_decided_by_key(spark):
    df = spark.createDataFrame([(k, 5) for k in ["d", "b", "a", "c"]] + [("z", 9)], "k string, n long")
    for parts in (1, 3, 7):
        got = [r.k for r in top_k(df.repartition(parts), "n", ["k"], 3).collect()]
        assert got == ["z", "a", "b"]


def test_upsert_is_idempotent(spark):
    catalog = spark.createDataFrame(
        [(1, "A", "Z1", dt.date(2021, 1, 10)), (2, "B", "Z1", dt.date(2021, 1, 10))],
        "district_id int, district_name string, zone string, load_date date",
    )
    updates = spark.createDataFrame(
        [(2, "B2", "Z2", dt.datetime(2021, 1, 12)), (2, "B3", "Z2", dt.datetime(2021, 1, 11)),
         (3, "C", "Z3", dt.datetime(2021, 1, 12)), (3, "C", "Z3", dt.datetime(2021, 1, 12))],
        "district_id int, district_name string, zone string, changed_at timestamp_ntz",
    )
    once = lookups.upsert_districts(catalog, updates)
    assert sorted(tuple(r) for r in once.collect()) == [(1, "A", "Z1"), (2, "B2", "Z2"), (3, "C", "Z3")]
    again = lookups.upsert_districts(once.withColumn("load_date", F.lit(dt.date(2021, 1, 13))), updates)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in once.collect())


def test_hot_report_id_with_copies_and_versions(spark):
    # One id holds most rows: 600 exact copies of one line and 300 distinct versions across two loads.
    hot = [("R1", "01/02/2015", dt.date(2015, 4, 1), "CL 1")] * 600
    hot += [("R1", "01/02/2015", dt.date(2015, 4 if i % 2 else 7, 1), f"CL 1 V{i:03d}") for i in range(300)]
    other = [(f"R{i}", "02/03/2016", dt.date(2016, 4, 1), "CL X") for i in range(2, 300)]
    raw = incident(spark, hot + other).repartition(7)
    clean = cleaning.clean_incidents(raw)
    winner = clean.filter(F.col("report_id") == "R1").collect()
    assert len(winner) == 1 and winner[0].address == "CL 1 V000" and str(winner[0].load_date) == "2015-07-01"
    quarantined = cleaning.quarantine_incident_rows(raw)
    assert quarantined.count() + clean.count() == raw.count()
    assert quarantined.filter(F.col("reason") != "SUPERSEDED").count() == 0


def test_source_headers_rename_to_field_names(spark):
    from crashlake.schemas import SOURCE_HEADERS

    # One made-up landed line, with the source file's own header names.
    values = [f"v{i}" for i in range(len(SOURCE_HEADERS))]
    df = spark.createDataFrame([values], T.StructType([T.StructField(h, T.StringType()) for h in SOURCE_HEADERS]))
    renamed = cleaning.from_source_headers(df)
    assert renamed.columns == INCIDENT_SOURCE_COLUMNS
    row = renamed.collect()[0]
    assert row.year_raw == "v0" and row.longitude == "v16" and row.latitude == "v17" and row.report_id == "v11"


def test_only_repeated_keys_are_compared(spark):
    from crashlake.operators import split_repeated

    rows = spark.createDataFrame([(f"R{i}", i) for i in range(50)] + [("R7", 50), ("R7", 51), (None, 52), ("", 53)], "report_id string, n int")
    again, single = split_repeated(rows, rows, cleaning.report_sign())
    assert sorted(r.n for r in again.collect()) == [7, 50, 51, 52, 53]
    assert sorted(r.n for r in single.collect()) == [i for i in range(50) if i != 7]
    assert "Exchange hashpartitioning" not in single._jdf.queryExecution().executedPlan().toString()


def test_rows_with_unknown_keys_stay_in_place(spark):
    from crashlake.operators import split_known

    rows = spark.createDataFrame([(f"R{i}", i) for i in range(50)] + [("R7", 50), (None, 51)], "report_id string, n int")
    known, others = split_known(rows, rows.where("n IN (7, 9)"), "report_id")
    assert sorted(r.n for r in known.collect()) == [7, 9, 50]
    assert sorted(r.n for r in others.collect()) == [i for i in range(52) if i not in (7, 9, 50)]
    assert "Exchange hashpartitioning" not in others._jdf.queryExecution().executedPlan().toString()


def test_rows_are_gathered_by_month_before_columns_are_derived(spark):
    raw = spark.createDataFrame([tuple(None for _ in RAW_INCIDENT_SCHEMA)], RAW_INCIDENT_SCHEMA).withColumn("load_date", F.lit("2015-04-01").cast("date"))
    plan = cleaning.clean_incidents(raw, by_month=True)._jdf.queryExecution().optimizedPlan().toString()
    before, _, after = plan.partition("RebalancePartitions")
    assert "AS district_reported" in before and after and "AS district_reported" not in after
