"""Reading the source system's files: quoted line breaks across tasks, and lookup exports."""

import csv
import os
import random

import pytest
from pyspark.sql import functions as F

from crashlake.schemas import INCIDENT_SOURCE_COLUMNS, SOURCE_HEADER_NAMES, SOURCE_HEADERS
from crashlake.sources.quoted_text import find_splits, read_records
from crashlake.sources.snapshots import import_lookup_exports, scan_incidents_csv


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write_source_file(path, rows, line_end="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(SOURCE_HEADERS)
        writer.writerows([[r[SOURCE_HEADER_NAMES[h]] for h in SOURCE_HEADERS] for r in rows])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_file_with_line_breaks_is_read_by_many_tasks(spark, scratch, small_splits, line_end):
    # Addresses made up for the test; some are longer than a split, so that records cross one or several of them.
    rng = random.Random(4)
    parts = ["CL 10", "\n", '"SUR"', ",", " ", "\\", "Ñ", '""', "\n\n", "NULL"]
    rows = []
    for i in range(900):
        address = "".join(rng.choices(parts, k=rng.choice([1, 4, 30, 30, 3000 if i % 90 == 0 else 9]))) + "."
        rows.append({c: f"{c}{i}" for c in INCIDENT_SOURCE_COLUMNS} | {"address": address, "latitude": None, "longitude": ""})
    write_source_file(f"{scratch}/raw/fecha_carga=2015-04-01/incidentes.csv", rows, line_end)
    write_source_file(f"{scratch}/raw/elsewhere.csv", rows[:3], line_end)

    got = scan_incidents_csv(spark, f"{scratch}/raw")
    assert read_records(spark, f"{scratch}/raw").rdd.getNumPartitions() > 10
    found = sorted((r.report_id, r.address, r.latitude, r.longitude, str(r.load_date)) for r in got.collect())
    want = [(r["report_id"], r["address"], None, None, "2015-04-01") for r in rows] + [(r["report_id"], r["address"], None, None, "None") for r in rows[:3]]
    assert found == sorted(want)


def test_files_without_line_breaks_are_read_once(spark, scratch, small_splits):
    write_source_file(f"{scratch}/a.csv", [{c: f"{c}, {i}" for c in INCIDENT_SOURCE_COLUMNS} for i in range(300)])
    text = spark.read.option("lineSep", "\n").text(scratch)
    splits = find_splits(text.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value"))
    assert not splits.crossed and not splits.opened and splits.size > 0
    plan = read_records(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and scan_incidents_csv(spark, scratch).count() == 300


def test_a_damaged_file_keeps_its_rest(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as file:
        file.write('x,y\n1,"a\nb"\n\n2,"never closed\n3,c\n')
    assert sorted(r.record for r in read_records(spark, scratch).collect()) == ['1,"a\nb"', '2,"never closed\n3,c']


def test_lookup_exports_are_typed_and_null_is_null(spark, scratch):
    # Rows made up for the test.
    files = {
        "comunas": "comuna,nombre,zona\n01, Norte ,NULL\n",
        "tipo_accidente": 'a,b,c,d,e,f\n7,"Choque, leve",,NULL,"",1\n',
        "gravedad_accidente": "a,b,c,d,e,f\n1,NULL,X,2,y,0\n",
        "clasificacion_lluvia": "a,b,c,d\n3,0,2.5,POCA\n",
        "franjas_horarias": "a,b,c,d\n4,0,05,NOCHE\n",
    }
    for date in ("2020-01-01", "2021-01-01"):
        os.makedirs(f"{scratch}/fecha_carga={date}")
        for name, text in files.items():
            with open(f"{scratch}/fecha_carga={date}/{name}.csv", "w") as file:
                file.write(text)
    got = {(r.table_name, str(r.load_date)): (r.row_id, r.fields) for r in import_lookup_exports(spark, scratch).collect()}
    assert len(got) == 10
    assert got["district_catalog", "2020-01-01"] == (1, [" Norte ", None])
    assert got["incident_type_catalog", "2021-01-01"] == (7, ["Choque, leve", None, None, None, "1"])
    assert got["severity_catalog", "2021-01-01"] == (1, [None, "X", "2", "y", "0"])
    assert got["rain_band_catalog", "2021-01-01"] == (3, ["0.00", "2.50", "POCA"])
    assert got["day_part_catalog", "2021-01-01"] == (4, ["0", "5", "NOCHE"])
