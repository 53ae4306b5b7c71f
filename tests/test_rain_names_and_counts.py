"""Rain before incidents, gauges, name matching, month profiles and final counts against plain Python versions."""

import bisect
import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crashlake.operators.spelling import closest_names
from crashlake.plans import final_counts, month_profile, rain_before
from crashlake.plans.cleaning import valid_incident_rows
from crashlake.plans.context import Lake
from tests.compare import as_bag
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def lake(spark, request):
    found = Lake(spark, data_dir(request.param), reuse_published=False)
    found.__dict__["clean"] = found.clean.persist()
    return found


def test_last_rain_before_each_incident(lake):
    readings = sorted((r.observed_ts, r.rain) for r in lake.clean_hours.where("rain is not null").collect())
    wet = [r for r in readings if r[1] > 0]

    def before(found, ts):
        place = bisect.bisect_right(found, (ts, math.inf))
        return found[place - 1] if place else (None, None)

    want = [(r.report_id, r.incident_ts, *before(readings, r.incident_ts), before(wet, r.incident_ts)[0]) for r in lake.clean.collect()]
    days = rain_before.reading_days(lake.clean_hours, lake.clean)
    assert as_bag(rain_before.last_rain_before_incident(lake.clean, days).collect()) == as_bag(want)


def test_rain_across_gaps(spark):
    # Readings and incidents made up for the test.
    hours = spark.sql("SELECT * FROM VALUES (timestamp_ntz'2015-01-03 23:30:00', 1.5D), (timestamp_ntz'2015-01-05 10:00:00', 0D), (timestamp_ntz'2015-01-05 11:00:00', null) AS t(observed_ts, rain)")
    times = ["2015-01-03 23:00:00", "2015-01-03 23:30:00", "2015-01-04 12:00:00", "2015-01-05 12:00:00", "2016-02-01 00:00:00"]
    rows = spark.createDataFrame([(t,) for t in times], "report_id string").withColumn("incident_ts", F.col("report_id").cast("timestamp_ntz")).withColumn("incident_date", F.to_date("incident_ts"))
    got = rain_before.last_rain_before_incident(rows, rain_before.reading_days(hours, rows)).orderBy("report_id").collect()
    rain, dry = dt.datetime(2015, 1, 3, 23, 30), dt.datetime(2015, 1, 5, 10)
    assert [tuple(r)[2:] for r in got] == [(None, None, None), (rain, 1.5, rain), (rain, 1.5, rain), (dry, 0.0, rain), (dry, 0.0, rain)]


def test_nearest_gauge_that_worked(lake):
    stations = {s.station_id: (s.longitude, s.latitude) for s in lake.table("weather_stations").collect()}
    daily = lake.table("station_hours").where("rain is not null").groupBy("station_id", F.to_date("observed_ts").alias("d")).agg(F.sum(F.col("rain").cast("decimal(12,2)")).alias("rain"))
    working = defaultdict(dict)
    for r in daily.collect():
        working[r.d][r.station_id] = float(r.rain)

    def metres(a, b):
        (lon_a, lat_a), (lon_b, lat_b) = [tuple(map(math.radians, p)) for p in (a, b)]
        half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
        return 2 * 6_371_000 * math.asin(math.sqrt(half))

    days = rain_before.station_days(lake.table("weather_stations"), lake.table("station_hours"), lake.rain_bands)
    want = []
    for r in lake.clean.collect():
        usable = r.longitude and r.latitude and abs(r.longitude) <= 180 and abs(r.latitude) <= 90
        near = min((round(metres((r.longitude, r.latitude), stations[s]), 6), s) for s in working[r.incident_date]) if usable and working[r.incident_date] else (-1, -1)
        want.append((r.report_id or "", r.incident_date, near[1], working[r.incident_date].get(near[1], -1), near[0]))
    rows = rain_before.nearest_station_rain(lake.clean, days).na.fill(-1, ["station_id", "rain_mm", "distance_m"]).na.fill("", ["report_id"]).collect()
    got = sorted((r.report_id, r.incident_date, r.station_id, r.rain_mm, r.distance_m) for r in rows)
    want.sort()
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in want], abs=1e-4)


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_closest_names_against_all_pairs(spark):
    rng = random.Random(8)
    names = ["", "A", "ABA", "CERRO AZUL", "LOS NARANJOS", "LOS SAUCES", "LAS GARZAS", "ÑAME", "EL MIRADOR", "EL MIRADO", "TWIN", "TWIN", None]
    typed = {"", "X", "XYZ"}
    for _ in range(1500):
        name = list(rng.choice(names) or "")
        for _ in range(rng.randint(0, 3)):
            place = rng.randint(0, len(name))
            name[place : place + rng.randint(0, 1)] = rng.choice(["", "A", "O", " ", "Ñ"])
        typed.add("".join(name))
    known = spark.createDataFrame(list(enumerate(names)), "id int, name string")
    asked = spark.createDataFrame([(t,) for t in [*typed, None]], "typed string")
    want = {}
    for t in typed:
        near = sorted((edits_between(t, n), i) for i, n in enumerate(names) if n is not None)
        if near[0][0] <= 2 and near[0][0] < near[1][0]:
            want[t] = (near[0][1], near[0][0])
    assert {r.typed: (r.id, r.edits) for r in closest_names(asked, known, "typed", "name").collect()} == want


def test_month_profile_from_stored_summaries(spark, lake, scratch):
    raw, path = lake.raw_incidents, f"{scratch}/summaries"
    dates = [r[0] for r in raw.select("load_date").distinct().orderBy("load_date").collect()]
    month_profile.update_summaries(raw.where(F.col("load_date") <= F.lit(dates[len(dates) // 2])), path)
    got = month_profile.month_profile(month_profile.update_summaries(raw, path), lake.daily).collect()
    again = month_profile.month_profile(month_profile.update_summaries(raw, path), lake.daily).collect()
    once = month_profile.month_profile(month_profile.summarise_loads(raw), lake.daily).collect()
    assert as_bag(got) == as_bag(again)

    rain = {r.weather_date: r.rain_mm for r in lake.daily.collect()}
    lines, ids, values = Counter(), defaultdict(set), defaultdict(list)
    for r in valid_incident_rows(raw).collect():
        month = (r.incident_ts.year, r.incident_ts.month)
        lines[month] += 1
        if (r.report_id or "").strip(" "):
            ids[month].add(r.report_id)
        if rain.get(r.incident_ts.date()) is not None:
            values[month].append(rain[r.incident_ts.date()])
    for found in (got, once):
        assert {(r.incident_year, r.incident_month): r.lines for r in found} == lines
        for r in found:
            month = (r.incident_year, r.incident_month)
            assert abs(r.distinct_reports - len(ids[month])) <= max(1, 0.05 * len(ids[month]))
            for share, value in ((0.5, r.median_rain_mm), (0.9, r.p90_rain_mm)):
                assert (value is None) == (not values[month])
                if value is not None:
                    assert sum(v < value for v in values[month]) <= (share + 0.02) * len(values[month])
                    assert sum(v <= value for v in values[month]) >= (share - 0.02) * len(values[month])


def test_final_counts_by_hand(spark):
    # Three quarters and three later loads made up for the test.
    rows = [(2015, 1, "2015-04-01", 80), (2015, 1, "2015-07-01", 20), (2015, 2, "2015-07-01", 60), (2015, 2, "2015-10-01", 30), (2015, 3, "2015-10-01", 50)]
    deliveries = spark.createDataFrame(rows, "incident_year int, incident_quarter int, d string, incidents long").withColumn("first_load", F.to_date("d"))
    loads = [dt.date(2015, 4, 1), dt.date(2015, 7, 1), dt.date(2015, 10, 1)]
    got = {r.incident_quarter: (r.delivered, r.expected) for r in final_counts.estimate_final_counts(deliveries, loads).collect()}
    # No quarter had incidents before the first load after its end, so growth from age 0 has no divisor; later ages do.
    assert got[1] == (100, 100.0) and got[2] == (90, 90.0)
    assert got[3] == (50, pytest.approx(50 * (190 / 140) * 1.0))


def test_final_counts_of_the_stored_loads(lake):
    deliveries = final_counts.first_deliveries(lake.raw_incidents)
    loads = [r[0] for r in lake.raw_incidents.select("load_date").distinct().collect()]
    got = final_counts.estimate_final_counts(deliveries, loads).collect()
    assert sum(r.delivered for r in got) == lake.clean.count()
    assert all(r.expected is None or r.expected >= r.delivered for r in got)
    by_quarter = lake.clean.groupBy(F.year("incident_ts").alias("y"), F.quarter("incident_ts").alias("q")).count().collect()
    assert {(r.incident_year, r.incident_quarter): r.delivered for r in got} == {(r.y, r.q): r["count"] for r in by_quarter}
