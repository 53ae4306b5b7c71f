"""Report versions, neighbourhoods, hotspots and double filings against plain Python versions of the same rules."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crashlake.plans import history, places
from crashlake.plans.context import Lake
from crashlake.schemas import INCIDENT_SOURCE_COLUMNS
from tests.compare import as_bag
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def clean_rows(spark):
    """Clean incidents of each folder, computed once."""
    return {f: Lake(spark, data_dir(f), reuse_published=False).clean.persist() for f in ("sf0.001", "odd")}


def usable(row):
    lon, lat = row.longitude, row.latitude
    return lon is not None and lat is not None and abs(lon) <= 180 and abs(lat) <= 90 and lon != 0 and lat != 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_of_reports(spark, clean_rows, folder):
    raw = Lake(spark, data_dir(folder)).raw_incidents
    got = history.incident_history(raw)
    loads = defaultdict(dict)
    from crashlake.plans.cleaning import valid_incident_rows

    def order(row):
        return tuple((row[c] is None, row[c] or "") for c in INCIDENT_SOURCE_COLUMNS)

    for row in valid_incident_rows(raw).collect():
        if (row.report_id or "").strip(" "):
            held = loads[row.report_id].get(row.load_date)
            loads[row.report_id][row.load_date] = row if held is None else min(held, row, key=order)
    want = []
    for report, by_load in loads.items():
        starts, before = [], None
        for date in sorted(by_load):
            if order(by_load[date]) != before:
                starts.append(date)
            before = order(by_load[date])
        want += [(report, i + 1, a, b) for i, (a, b) in enumerate(zip(starts, [*starts[1:], None]))]
    assert Counter(tuple(r)[:4] for r in got.collect()) == Counter(want)
    columns = ["report_id", "incident_ts", "incident_type", "severity", "district_id", "neighborhood", "address"]
    known = clean_rows[folder].where("trim(report_id) <> ''")
    assert as_bag(got.where("valid_to is null").select(*columns).collect()) == as_bag(known.select(*columns).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_name_for_each_neighborhood_code(spark, clean_rows, folder):
    clean = clean_rows[folder]
    typed, rows = defaultdict(Counter), clean.collect()

    def code(row):
        start = (row.parcel_code or "")[:4]
        return start if len(start) == 4 and all(c in "0123456789" for c in start) else None

    for row in rows:
        if code(row) and row.neighborhood not in (None, "", "SIN INF"):
            typed[code(row)][row.neighborhood] += 1
    names = {c: min(n, key=lambda name: (-n[name], name)) for c, n in typed.items()}
    want = [(r.report_id, code(r), r.neighborhood, names.get(code(r)) if code(r) else (None if r.neighborhood in ("", "SIN INF") else r.neighborhood)) for r in rows]
    got = places.resolve_neighborhoods(clean, places.neighborhood_names(clean))
    assert as_bag(got.collect()) == as_bag(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hotspots_against_a_plain_grid(clean_rows, folder):
    from decimal import Decimal

    cells = Counter(tuple(math.floor(Decimal(repr(v)) * 1000) for v in (r.longitude, r.latitude)) for r in clean_rows[folder].collect() if usable(r))
    n, mean = len(cells), sum(cells.values()) / len(cells)
    deviation = math.sqrt(sum((c - mean) ** 2 for c in cells.values()) / n)
    got = {(r.cell_x, r.cell_y): r for r in places.incident_hotspots(clean_rows[folder]).collect()}
    assert {cell: r.incidents for cell, r in got.items()} == cells
    for (x, y), row in got.items():
        around = [cells[x + i, y + j] for i in (-1, 0, 1) for j in (-1, 0, 1) if (x + i, y + j) in cells]
        score = (sum(around) - len(around) * mean) / (deviation * math.sqrt((n * len(around) - len(around) ** 2) / (n - 1)))
        assert row.nearby_incidents == sum(around) and row.z_score == pytest.approx(score, abs=1e-9)


def test_hotspots_without_variation_have_no_score(spark):
    schema = "longitude double, latitude double"
    assert places.incident_hotspots(spark.createDataFrame([], schema)).count() == 0
    same = places.incident_hotspots(spark.createDataFrame([(-75.567, 6.247), (10.0, 20.0), (0.0, 1.0)], schema)).collect()
    assert sorted(tuple(r) for r in same) == [(-75567, 6247, 1, 1, None), (10000, 20000, 1, 1, None)]


def metres_apart(a, b):
    lat_a, lat_b = math.radians(a[1]), math.radians(b[1])
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(half, 1)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_missing_districts_come_from_the_nearest_known_incident(spark, clean_rows, scratch, folder):
    districts = Lake(spark, data_dir(folder)).districts
    names = {r.district_id: r.district_name for r in districts.collect()}
    # Far places made up for the test: an ocean, the date line and a pole.
    far = [("F1", None, 10.0, -30.0), ("F2", 999, 179.99, 5.0), ("F3", None, 5.0, 89.9), ("F4", None, 0.0, 5.0)]
    clean = clean_rows[folder].select("report_id", "district_id", "longitude", "latitude").unionByName(spark.createDataFrame(far, "report_id string, district_id int, longitude double, latitude double"))
    rows = clean.collect()
    known = {(r.longitude, r.latitude, r.district_id) for r in rows if r.district_id in names and usable(r)}
    places.district_places(clean, districts).write.parquet(f"{scratch}/places")
    got = places.locate_missing_districts(clean, districts, spark.read.parquet(f"{scratch}/places")).collect()
    want = []
    for r in rows:
        if r.district_id not in names:
            found = (None, None, None)
            if usable(r):
                near = [(metres_apart((r.longitude, r.latitude), k), k[2]) for k in known]
                least = min(near)[0]
                district = min(d for m, d in near if m - least < 0.001)
                found = (district, names[district], round(least, 3))
            want.append((r.report_id, r.district_id, *found))
    assert len(want) > 4 and as_bag([(*r[:4], None if r.distance_m is None else round(r.distance_m, 3)) for r in got]) == as_bag(want)


def all_pairs(rows, minutes=30, metres=100):
    """Double filings by comparing every incident with every other."""
    def metres_apart(a, b):
        lat_a, lat_b = math.radians(a.latitude), math.radians(b.latitude)
        half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin(math.radians(b.longitude - a.longitude) / 2) ** 2
        return 2 * 6_371_000 * math.asin(math.sqrt(min(half, 1)))

    rows = sorted(filter(usable, rows), key=lambda r: (r.incident_ts, r.report_id is None, r.report_id or ""))
    found = []
    for i, a in enumerate(rows):
        for b in rows[i + 1 :]:
            seconds = int((b.incident_ts - a.incident_ts).total_seconds())
            if seconds > 60 * minutes:
                break
            if metres_apart(a, b) <= metres:
                found.append((a.report_id, b.report_id, a.incident_ts, b.incident_ts, seconds, round(metres_apart(a, b), 5)))
    return Counter(found)


@pytest.mark.parametrize("crowd", [5_000, 3])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_double_filings_of_the_stored_incidents(clean_rows, folder, crowd):
    got = places.double_filed_incidents(clean_rows[folder], crowd=crowd).collect()
    assert Counter((*r[:5], round(r.distance_m, 5)) for r in got) == all_pairs(clean_rows[folder].collect())


def test_double_filings_at_borders_and_in_crowds(spark):
    # Incidents made up for the test: copies, a crowd, the date line, a pole, midnight.
    rows = [("A", "2015-01-01 23:50:00", 179.9999, 10.0), ("B", "2015-01-02 00:20:00", -179.9998, 10.0), ("C", "2015-01-02 00:20:01", 179.9999, 10.0)]
    rows += [("P", "2015-01-01 10:00:00", 0.001, 89.9999), ("Q", "2015-01-01 10:00:00", 179.0, 89.9999), (None, "2015-01-01 10:00:00", -90.0, 89.9999)]
    rows += [(None, "2016-01-01 00:00:00", -75.5, 6.2)] * 4 + [(f"R{i}", "2016-01-01 00:10:00", -75.5, 6.2 + i * 0.0001) for i in range(30)]
    df = spark.createDataFrame(rows, "report_id string, t string, longitude double, latitude double").select("*", F.col("t").cast("timestamp_ntz").alias("incident_ts"))
    got = places.double_filed_incidents(df, crowd=4).collect()
    want = all_pairs(df.collect())
    assert sum(want.values()) > 100 and Counter((*r[:5], round(r.distance_m, 5)) for r in got) == want
    text = places.double_filed_incidents(df)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in text and "NestedLoop" not in text


def test_searches_among_close_places_end_nearby(spark, monkeypatch):
    from crashlake.operators import nearest

    far, by_size = [], nearest._nearest_by_size
    monkeypatch.setattr(nearest, "_nearest_by_size", lambda left, *more: far.append(left.count()) or by_size(left, *more))
    step = 2e-5  # about two metres
    known = [(i * step + 10, j * step + 50, 100 * i + j) for i in range(12) for j in range(12)]
    asked = [((i + 0.3) * step + 10, (i + 0.4) * step + 50) for i in range(11)] + [(10.5, 50.5), (10.6, 50.3)]
    places = nearest.placed(spark.createDataFrame(known, "longitude double, latitude double, id int"))
    searches = spark.createDataFrame([(k, *at) for k, at in enumerate(asked)], "search int, longitude double, latitude double")
    got = {r.search: (r.id, r.distance_m) for r in nearest.nearest_place(searches, places, "id").collect()}
    pairs = searches.crossJoin(places.select("id", F.col("longitude").alias("x"), F.col("latitude").alias("y")))
    metres = nearest.great_circle_metres(F.col("longitude"), F.col("latitude"), F.col("x"), F.col("y"))
    best = pairs.groupBy("search").agg(F.min(F.struct(metres.alias("m"), "id")).alias("best")).collect()
    assert got == {r.search: (r.best.id, r.best.m) for r in best}
    assert far == [2]


def test_double_filings_shuffle_incidents_once_for_their_join(spark):
    # Places and times made up for the test.
    df = spark.range(100).selectExpr("cast(id as string) AS report_id", "timestamp_ntz'2015-01-01 10:00:00' AS incident_ts", "10.0 + id / 1000 AS longitude", "10.0D AS latitude")
    df = spark.createDataFrame(df.rdd, df.schema)
    text = places.double_filed_incidents(df)._jdf.queryExecution().executedPlan().toString()
    assert text.count("SortMergeJoin") == 2  # one for pairs of single incidents and one for those of copies
