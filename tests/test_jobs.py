"""Writing jobs, round trips, streams and plan shape, on the small scale folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlake import jobs
from crashlake.plans.context import Lake
from crashlake.plans.sql import reference_sql
from crashlake.schemas import TRUSTED_TABLES
from crashlake.sources.areas import trusted_store
from tests.compare import as_bag
from tests.conftest import data_dir, duck_connection

SMALL = "sf0.001"


@pytest.fixture
def lake_root(spark, scratch):
    spark.conf.set("crashlake.lake.root", scratch)
    yield scratch
    spark.conf.unset("crashlake.lake.root")


def test_trusted_build_is_repeatable(spark, lake_root):
    path = data_dir(SMALL)
    first = {r.table_name: r.rows for r in jobs.build_trusted_tables(spark, path).collect()}
    store = trusted_store(spark, path)
    run_one = store.current_run()
    second = {r.table_name: r.rows for r in jobs.build_trusted_tables(spark, path).collect()}
    run_two = store.current_run()
    assert first == second and list(first) == TRUSTED_TABLES
    assert first["enriched_incidents"] == first["clean_incidents"]
    for table in TRUSTED_TABLES:
        a = spark.read.parquet(store.table_path(run_one, table))
        b = spark.read.parquet(store.table_path(run_two, table))
        assert as_bag(a.collect()) == as_bag(b.select(*a.columns).collect())


def test_published_tables_equal_computed_ones(spark, lake_root):
    path = data_dir(SMALL)
    computed = Lake(spark, path, reuse_published=False)
    published = Lake(spark, path)
    assert as_bag(published.enriched.collect()) == as_bag(computed.computed_enriched.collect())
    assert as_bag(published.clean_table.collect()) == as_bag(computed.clean.collect())


def test_register_and_describe(spark, lake_root):
    path = data_dir(SMALL)
    registered = {r.table_name: r.rows for r in jobs.register_trusted_tables(spark, path, "crashlake_test").collect()}
    again = {r.table_name: r.rows for r in jobs.register_trusted_tables(spark, path, "crashlake_test").collect()}
    built = {r.table_name: r.rows for r in jobs.build_trusted_tables(spark, path).collect()}
    assert registered == again == built
    described = jobs.describe_trusted_tables(spark, path, "crashlake_test").collect()
    types = {(r.table_name, r.column_name): (r.data_type, r.is_partition) for r in described}
    assert types[("enriched_incidents", "incident_ts")] == ("timestamp_ntz", False)
    assert types[("clean_incidents", "incident_year")] == ("int", True)
    assert types[("rain_bands", "min_mm")] == ("decimal(6,2)", False)
    assert {t for t, _ in types} == set(TRUSTED_TABLES)


def test_reports_sum_to_enriched_rows(spark, lake_root):
    path = data_dir(SMALL)
    written = {r.report_name: r.rows for r in jobs.build_reports(spark, path).collect()}
    assert len(written) == 9 and written["quality_summary"] == 1
    total = jobs.quality_summary(spark, path).collect()[0].total_rows
    for name in ("incidents_by_year", "incidents_by_district", "incidents_by_rain_band", "incidents_by_severity"):
        assert getattr(jobs, name)(spark, path).agg(F.sum("incidents")).collect()[0][0] == total


def test_end_to_end(spark, lake_root):
    rows = jobs.run_end_to_end(spark, data_dir(SMALL), "crashlake_e2e").collect()
    assert {r.stage for r in rows} == {"trusted", "report"} and len(rows) == 17


@pytest.mark.parametrize("folder", [SMALL, "odd"])
def test_incident_landing_round_trip(spark, lake_root, folder):
    path = data_dir(folder)
    raw = Lake(spark, path).raw_incidents
    expected = as_bag(raw.collect())
    landed = as_bag(jobs.land_incident_loads(spark, path).select(*raw.columns).collect())
    again = as_bag(jobs.land_incident_loads(spark, path).select(*raw.columns).collect())
    assert landed == expected
    assert again == expected


def test_catalog_landing_survives_read_back(spark, lake_root):
    rows = jobs.land_catalog_snapshots(spark, data_dir(SMALL)).collect()
    assert {r.table_name: r.rows for r in rows} == {r.table_name: r.rows for r in jobs.catalog_row_counts(spark, data_dir(SMALL)).collect()}


@pytest.mark.parametrize("name", ["ingest_weather_archive", "upsert_districts"])
def test_writing_jobs_match_reference(spark, lake_root, name):
    path = data_dir(SMALL)
    got = getattr(jobs, name)(spark, path).collect()
    expected = duck_connection(path).sql(reference_sql(name)).fetchall()
    assert as_bag(got) == as_bag(expected)


def test_upsert_twice_is_unchanged(spark, lake_root):
    path = data_dir(SMALL)
    once = as_bag(jobs.upsert_districts(spark, path).collect())
    assert as_bag(jobs.upsert_districts(spark, path).collect()) == once


def test_reload_hides_older_bands(spark, lake_root):
    path = data_dir(SMALL)
    catalog = Lake(spark, path).table("rain_band_catalog")
    newest = catalog.agg(F.max("load_date")).collect()[0][0]
    batch = catalog.filter(F.col("load_date") == newest).drop("load_date")
    got = as_bag(jobs.reload_rain_bands(spark, path).collect())
    assert got == as_bag(batch.collect())
    assert as_bag(jobs.reload_rain_bands(spark, path).collect()) == got


def test_unequal_weather_lists_fail(spark):
    payloads = Lake(spark, data_dir(SMALL)).table("weather_payloads")
    broken = payloads.withColumn("hourly", F.col("hourly").withField("rain", F.slice("hourly.rain", 1, 10)))
    from crashlake.sources.weather_archive import flatten_payloads

    with pytest.raises(Exception, match="differ in length"):
        flatten_payloads(broken).collect()


def test_seed_catalogs(spark, lake_root):
    rows = {r.table_name: r.seeded_rows for r in jobs.seed_catalogs(spark, data_dir(SMALL)).collect()}
    assert rows == {"district_catalog": 21, "incident_type_catalog": 11, "severity_catalog": 6,
                    "rain_band_catalog": 5, "day_part_catalog": 4}


def test_enrichment_plan_shape(spark, lake_root):
    plan = Lake(spark, data_dir(SMALL), reuse_published=False).computed_enriched._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 4
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan.split("BroadcastExchange")[0]
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_cleaning_plan_limits_before_shuffle(spark):
    plan = Lake(spark, data_dir(SMALL)).clean._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("WindowGroupLimit") > plan.rindex("Exchange hashpartitioning")  # plans print the last step first
    assert "PushedFilters: [IsNotNull(type_raw), IsNotNull(severity_raw)]" in plan


@pytest.mark.parametrize("line_breaks", [True, False])
def test_scan_incident_files_in_source_order(spark, scratch, line_breaks):
    # One incident made up for the test, under the headers of the source's files and in their order.
    from crashlake.schemas import SOURCE_HEADERS
    from crashlake.sources.snapshots import scan_incidents_csv

    values = ["2015", "c", "Choque", 'CL 1, "SUR"', "x", "Tramo", "E1", "01/02/2015", None, "Con heridos", "2", "R1", "01", " B", "A", None, "N/D", "6.2"]
    df = spark.createDataFrame([tuple(values)], ", ".join(f"`{h}` string" for h in SOURCE_HEADERS))
    writer = df.write.options(header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    writer.csv(f"{scratch}/raw/load_date=2015-04-01")
    writer.csv(f"{scratch}/raw/incidentes/fecha_carga=2015-07-01")
    got = scan_incidents_csv(spark, f"{scratch}/raw", line_breaks).orderBy("load_date").collect()
    assert [str(r.load_date) for r in got] == ["2015-04-01", "2015-07-01"]
    assert (got[0].report_id, got[0].year_raw, got[0].parcel_code, got[0].district_id) == ("R1", "2015", "c", "01")
    assert (got[0].address, got[0].neighborhood, got[0].longitude, got[0].latitude) == ('CL 1, "SUR"', " B", "N/D", "6.2")


def test_scan_lookups_in_the_source_layout(spark, scratch):
    import os

    from crashlake.sources.snapshots import scan_lookup_snapshots

    for date, name in (("2015-01-01", "Old"), ("2016-01-01", "New")):
        os.makedirs(f"{scratch}/fecha_carga={date}")
        for table in ("zones", "others"):
            with open(f"{scratch}/fecha_carga={date}/{table}.csv", "w") as file:
                file.write(f"id,name\n1,{name} {table}\n2,\n")
    rows = scan_lookup_snapshots(spark, scratch, "zones", spark.createDataFrame([], "id int, name string").schema)
    assert sorted((r.id, r.name, str(r.load_date)) for r in rows.collect()) == [(1, "New zones", "2016-01-01"), (2, None, "2016-01-01")]


def test_landed_snapshots_tell_empty_from_null(spark, scratch):
    from crashlake.sources.snapshots import land_snapshot, read_snapshots, schema_of

    rows = spark.createDataFrame([(1, "", "a"), (2, None, None), (None, " ", "")], "id int, name string, zone string")
    land_snapshot(rows.withColumn("load_date", F.to_date(F.lit("2020-01-01"))), scratch, "zones")
    back = read_snapshots(spark, scratch, "zones", schema_of(rows)).drop("load_date")
    assert as_bag(back.collect()) == as_bag(rows.collect())


def test_upsert_returns_the_snapshot_it_wrote(spark, lake_root):
    path = data_dir(SMALL)
    usual = as_bag(jobs.upsert_districts(spark, path).collect())
    jobs.upsert_districts(spark, path, "2090-01-01").collect()
    got = jobs.upsert_districts(spark, path)
    assert as_bag(got.collect()) == usual
    assert "2090" not in "".join({r[0] for r in got.select(F.input_file_name()).collect()})


@pytest.mark.parametrize(("job", "table"), [("quarantine_incident_rows", "quarantine"), ("prepare_districts", "districts"), ("daily_weather", "daily_weather")])
def test_jobs_leave_their_table_on_disk(spark, lake_root, job, table):
    from crashlake.sources.areas import area
    from crashlake.sources.store import TableStore

    path = data_dir(SMALL)
    returned = getattr(jobs, job)(spark, path)
    stored = TableStore(spark, area(spark, path, f"tables/{table}")).read(table)
    assert as_bag(stored.collect()) == as_bag(returned.collect())


def test_partition_filters_reach_the_published_table(spark, lake_root):
    plan = Lake(spark, data_dir(SMALL)).enriched.filter("incident_year = 2015 AND incident_month = 3")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(incident_year" in text


def test_replayed_stream_batch_changes_nothing(spark, scratch):
    from crashlake.streaming import incidents as stream_incidents

    raw = Lake(spark, data_dir(SMALL)).table("incident_reports")
    first_load = raw.agg(F.min("load_date")).collect()[0][0]
    batch = raw.filter(F.col("load_date") == first_load)
    winners = stream_incidents.cleaning.valid_incident_rows(batch).select(*stream_incidents.WINNERS_SCHEMA.fieldNames())
    write = stream_incidents.delta_writer(f"{scratch}/deltas")
    write(winners, 0)
    once = as_bag(stream_incidents.winners_from_deltas(spark, f"{scratch}/deltas").collect())
    write(winners, 0)
    assert as_bag(stream_incidents.winners_from_deltas(spark, f"{scratch}/deltas").collect()) == once


def test_landed_lookups_read_back_as_latest_snapshot(spark, lake_root):
    from crashlake.sources.areas import area
    from crashlake.sources.snapshots import scan_lookup_snapshots, schema_of

    path = data_dir(SMALL)
    jobs.land_catalog_snapshots(spark, path).collect()
    catalog = Lake(spark, path).table("district_catalog")
    back = scan_lookup_snapshots(spark, area(spark, path, "catalog_landing"), "district_catalog", schema_of(catalog))
    newest = catalog.agg(F.max("load_date")).collect()[0][0]
    expected = catalog.filter(F.col("load_date") == newest)
    assert as_bag(back.select(*catalog.columns).collect()) == as_bag(expected.collect())


def test_preview_rows_come_from_the_enriched_table(spark, lake_root):
    from collections import Counter

    path = data_dir(SMALL)
    preview = Counter(as_bag(jobs.preview_enriched_rows(spark, path).collect()))
    enriched = Counter(as_bag(jobs.enrich_incidents(spark, path).collect()))
    assert sum(preview.values()) == 10
    assert all(enriched[row] >= n for row, n in preview.items())


def test_control_totals_match_the_build(spark, lake_root):
    path = data_dir(SMALL)
    totals = jobs.trusted_row_counts(spark, path).collect()[0]
    built = {r.table_name: r.rows for r in jobs.build_trusted_tables(spark, path).collect()}
    assert totals.clean_rows == totals.enriched_rows == built["clean_incidents"]
    assert totals.daily_weather_rows == built["daily_weather"]


def test_quarantine_windows_are_limited_before_their_shuffle(spark):
    from crashlake.plans import cleaning

    plan = cleaning.quarantine_incident_rows(Lake(spark, data_dir(SMALL)).raw_incidents)
    text = plan._jdf.queryExecution().executedPlan().toString()
    windows = text.count("Window [row_number()")
    assert windows >= 1
    assert text.count("WindowGroupLimit") == 2 * windows


def test_quarantine_groups_only_rows_with_a_rival(spark):
    from crashlake.plans import cleaning

    plan = cleaning.quarantine_incident_rows(Lake(spark, data_dir(SMALL)).raw_incidents)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("LeftSemi") >= 1
