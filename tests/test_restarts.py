"""Streams and builds that stop go on where they ended, with the results of an uninterrupted run."""

import os

import pytest
from pyspark.sql import functions as F

from crashlake import jobs
from crashlake.plans import cleaning, trusted
from crashlake.plans.context import Lake
from crashlake.schemas import TRUSTED_TABLES
from crashlake.sources.areas import trusted_store
from crashlake.streaming import incidents
from crashlake.streaming.incidents import maintain_district_counts, maintain_incidents
from crashlake.streaming.weather import maintain_weather
from tests.compare import as_bag
from tests.conftest import data_dir

SMALL = "sf0.001"


@pytest.fixture
def lake(spark, scratch):
    spark.conf.set("crashlake.lake.root", f"{scratch}/lake")
    yield Lake(spark, data_dir(SMALL), reuse_published=False)
    spark.conf.unset("crashlake.lake.root")


def loads(raw, groups):
    """The loads in order, dealt into a few arrivals."""
    dates = [r[0] for r in raw.select("load_date").distinct().orderBy("load_date").collect()]
    return [raw.where(F.col("load_date").isin(dates[i * len(dates) // groups : (i + 1) * len(dates) // groups])) for i in range(groups)]


def test_incident_stream_merges_only_what_is_new(spark, scratch, lake, monkeypatch):
    source, state, seen = f"{scratch}/landed", f"{scratch}/state", []
    write = incidents.delta_writer

    def failing_writer(folder):
        def fail(batch, batch_id):
            raise OSError("stopped for the test")

        return fail

    for arrival in loads(lake.raw_incidents, 3):
        arrival.write.mode("append").parquet(source)
        monkeypatch.setattr(incidents, "delta_writer", failing_writer)
        with pytest.raises(Exception, match="stopped for the test"):
            maintain_incidents(spark, source, state)
        monkeypatch.setattr(incidents, "delta_writer", write)
        clean = maintain_incidents(spark, source, state)
        seen.append(len(os.listdir(f"{state}/deltas")))
    assert as_bag(clean.collect()) == as_bag(lake.clean.collect())
    assert seen == sorted(set(seen))
    assert as_bag(maintain_incidents(spark, source, state).collect()) == as_bag(clean.collect()) and len(os.listdir(f"{state}/deltas")) == seen[-1]


def test_district_counts_move_resent_reports(spark, scratch, lake):
    for arrival in loads(lake.raw_incidents, 2):
        arrival.write.mode("append").parquet(f"{scratch}/landed")
        counts = maintain_district_counts(spark, f"{scratch}/landed", f"{scratch}/state", lake.districts)
    assert as_bag(counts.collect()) == as_bag(jobs.incidents_by_district(spark, data_dir(SMALL)).collect())


def test_weather_stream_takes_late_and_repeated_hours(spark, scratch, lake):
    hours = lake.table("weather_hours")
    part = F.pmod(F.xxhash64("time_raw", "source_year"), F.lit(3))
    for k in (2, 0, 1, 2):  # days are split over arrivals, and one arrival comes twice
        hours.where(part == k).write.mode("append").parquet(f"{scratch}/landed")
        daily = maintain_weather(spark, f"{scratch}/landed", f"{scratch}/state")
    assert as_bag(daily.collect()) == as_bag(lake.daily.collect())


@pytest.mark.parametrize(
    ("stream", "batch"),
    [("stream_weather_hours", "daily_weather"), ("stream_incident_loads", "clean_incidents"), ("stream_district_counts", "incidents_by_district")],
)
def test_stream_jobs_equal_their_batch_jobs(spark, lake, stream, batch):
    want = as_bag(getattr(jobs, batch)(spark, lake.data_dir).collect())
    assert as_bag(getattr(jobs, stream)(spark, lake.data_dir).collect()) == want
    assert as_bag(getattr(jobs, stream)(spark, lake.data_dir).collect()) == want


def test_a_stopped_build_is_finished(spark, lake, monkeypatch):
    store = trusted_store(spark, lake.data_dir)
    write = trusted.write_table

    def stops_at_the_enriched_table(df, path, by=()):
        if path.endswith("enriched_incidents"):
            df.where("incident_year = 2015").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
            raise OSError("stopped for the test")
        return write(df, path, by)

    monkeypatch.setattr(trusted, "write_table", stops_at_the_enriched_table)
    with pytest.raises(OSError, match="stopped for the test"):
        jobs.build_trusted_tables(spark, lake.data_dir)
    stopped = store.stopped_run(lake.source_fingerprint)
    assert stopped and store.newest_run_from(lake.source_fingerprint) is None
    monkeypatch.setattr(trusted, "write_table", write)
    before = os.stat(store.table_path(stopped, "clean_incidents")).st_mtime_ns

    counts = {r.table_name: r.rows for r in jobs.resume_trusted_build(spark, lake.data_dir).collect()}
    assert store.current_run() == stopped and list(counts) == TRUSTED_TABLES
    assert os.stat(store.table_path(stopped, "clean_incidents")).st_mtime_ns == before
    assert as_bag(store.read("enriched_incidents").select(*lake.computed_enriched.columns).collect()) == as_bag(lake.computed_enriched.collect())
    assert counts == {t: store.read(t).count() for t in TRUSTED_TABLES}
    assert store.stopped_run(lake.source_fingerprint) is None
    assert {r.table_name: r.rows for r in jobs.resume_trusted_build(spark, lake.data_dir).collect()} == counts


def test_incident_streams_keep_no_rows_in_memory(spark, scratch, lake):
    lake.raw_incidents.write.parquet(f"{scratch}/landed")
    maintain_incidents(spark, f"{scratch}/landed", f"{scratch}/kept")
    assert not [folder for folder, _, files in os.walk(f"{scratch}/kept") if "/state/" in folder and files]


def test_month_profile_builds_no_incident_tables(spark, lake):
    assert jobs.approximate_month_profile(spark, lake.data_dir).count()
    assert trusted_store(spark, lake.data_dir).newest_run_from(lake.source_fingerprint) is None


def test_district_counts_are_taken_once_for_all_batches(spark, scratch, lake, monkeypatch):
    taken, count = [], incidents.district_counts
    monkeypatch.setattr(incidents, "district_counts", lambda *args: taken.append(1) or count(*args))
    lake.raw_incidents.repartition(70).write.parquet(f"{scratch}/landed")  # more files than one batch takes
    maintain_district_counts(spark, f"{scratch}/landed", f"{scratch}/state", lake.districts)
    assert len(os.listdir(f"{scratch}/state/deltas")) > 1 and len(taken) == 1


def test_stream_batches_are_stored_as_they_land(spark, scratch, lake):
    lake.raw_incidents.write.parquet(f"{scratch}/landed")
    clean = maintain_incidents(spark, f"{scratch}/landed", f"{scratch}/kept")
    stored = spark.read.parquet(f"{scratch}/kept/deltas")
    assert stored.count() == cleaning.valid_incident_rows(lake.raw_incidents).count() > clean.count()
