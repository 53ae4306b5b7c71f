"""Every job with a reference query returns the rows DuckDB computes from the same tables.

Runs on the small scale folder and on the ``odd`` folder (nulls, repeated rows,
repeated keys). Jobs whose row order is part of their result are also
compared in order.
"""

from __future__ import annotations

import pytest

from crashlake import jobs
from crashlake.plans.sql import available, reference_sql
from tests.compare import as_bag, normalize_rows
from tests.conftest import data_dir, duck_connection

ORDERED = {
    "incidents_by_year",
    "yearly_trend",
    "incidents_by_district",
    "top_districts",
    "injuries_by_district",
    "top_injury_districts",
    "district_leaderboard",
    "incidents_by_rain_band",
    "heavy_rain_types",
    "top_heavy_rain_types",
    "incidents_by_severity",
    "rain_by_severity",
    "busiest_days",
    "top_neighborhoods",
    "incidents_by_zone",
    "incidents_by_day_part",
    "impossible_rain_hours",
    "duplicate_report_ids",
    "unmatched_districts",
    "missing_weather_by_year",
    "unmatched_labels",
    "list_districts",
    "list_rain_bands",
    "list_valid_incident_types",
    "list_valid_severities",
    "incidents_by_weekday",
    "incidents_by_calendar_month",
}

# Jobs that write before returning are compared in their own tests.
WRITING = {"ingest_weather_archive", "upsert_districts"}

READ_ONLY = [n for n in available() if n not in WRITING]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", READ_ONLY)
def test_job_matches_reference(spark, folder, name):
    path = data_dir(folder)
    df = getattr(jobs, name)(spark, path)
    got = df.collect()
    expected = duck_connection(path).sql(reference_sql(name)).fetchall()
    assert [f.name for f in df.schema.fields] == duck_connection(path).sql(reference_sql(name)).columns
    if name in ORDERED:
        assert normalize_rows(got) == normalize_rows(expected)
    else:
        assert as_bag(got) == as_bag(expected)
