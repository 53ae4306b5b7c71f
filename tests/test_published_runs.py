"""Published runs follow the input: rewrites, other inputs and empty tables."""

import os
import shutil

from pyspark.sql import functions as F

from crashlake import jobs
from crashlake.functions import parse_district_code
from crashlake.operators.joins import hour_band_map
from crashlake.sources.sinks import write_table
from tests.conftest import data_dir


def copy_inputs(scratch):
    folder = os.path.join(scratch, "inputs")
    shutil.copytree(data_dir("sf0.001"), folder, copy_function=shutil.copyfile)
    os.chmod(folder, 0o755)
    return folder


def put_incidents(spark, folder, change):
    """Replace the incident file under its old name."""
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/incident_reports.parquet")
    change(raw).coalesce(1).write.mode("overwrite").parquet(f"{folder}-new")
    part = next(f for f in os.listdir(f"{folder}-new") if f.endswith(".parquet"))
    shutil.copyfile(f"{folder}-new/{part}", f"{folder}/incident_reports.parquet")


def test_reports_follow_a_rewritten_input_and_back(spark, scratch):
    folder = copy_inputs(scratch)
    totals = []
    for change in (lambda d: d, lambda d: d.where("district_id = '10'"), lambda d: d):
        put_incidents(spark, folder, change)
        total = jobs.incidents_by_district(spark, folder).agg(F.sum("incidents")).first()[0]
        registered = {r.table_name: r.rows for r in jobs.register_trusted_tables(spark, folder, "follow_test").collect()}
        assert registered["enriched_incidents"] == total
        totals.append(total)
    assert totals[0] == totals[2] > totals[1] > 0


def test_an_input_without_incidents_gives_zeros(spark, scratch):
    folder = copy_inputs(scratch)
    put_incidents(spark, folder, lambda d: d.limit(0))
    built = {r.table_name: r.rows for r in jobs.build_trusted_tables(spark, folder).collect()}
    assert len(built) == 8 and built["clean_incidents"] == built["enriched_incidents"] == 0
    assert set(jobs.quality_summary(spark, folder).first()) == {0}


def test_edge_values(spark):
    codes = spark.createDataFrame([("7\n",), ("7",)], "c string").select(parse_district_code("c").alias("n"))
    assert [r.n for r in codes.collect()] == [None, 7]
    parts = spark.createDataFrame([(1, 22, 4, "x"), (2, None, 3, "y"), (3, 22, 25, "z")], "part_id int, a int, b int, label string")
    assert sorted(tuple(r) for r in hour_band_map(parts, "a", "b", "label", ["part_id"]).collect()) == [(22, "z"), (23, "z")]


def test_partitioned_tables_are_written_without_a_sort(spark, scratch):
    rows = spark.range(60).select("id", (F.col("id") % 3).cast("int").alias("month"))
    assert write_table(rows, f"{scratch}/months", ["month"]) == 60
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/months").collect())) == [(i, i % 3) for i in range(60)]
    spark.sql(f"CREATE TABLE unsorted_months (id long, month int) USING parquet PARTITIONED BY (month) LOCATION '{scratch}/months'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO unsorted_months SELECT id, CAST(id % 3 AS int) FROM range(60)").first()[0]
    finally:
        spark.sql("DROP TABLE unsorted_months")
    assert "WriteFiles" in plan and "Sort" not in plan
