"""Properties: the time parser against a brute-force reading of its rules, and cleaning that does
not depend on input order or partitioning."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlake.functions import parse_incident_time
from crashlake.plans import cleaning
from tests.compare import as_bag
from tests.conftest import data_dir


def brute_force_time(text: str | None):
    """The accepted layouts, read with plain Python (day-first slashes; a date alone is midnight)."""
    if text is None:
        return None
    slashed = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2}):(\d{2}))?", text, re.ASCII)
    iso = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2}))?", text, re.ASCII)
    if slashed:
        d, m, y, hh, mi, ss = slashed.groups()
    elif iso:
        y, m, d, hh, mi, ss = iso.groups()
    else:
        return None
    try:
        return dt.datetime(int(y), int(m), int(d), int(hh or 0), int(mi or 0), int(ss or 0))
    except ValueError:
        return None


def _two(n):
    return f"{n:02d}"


layouts = st.sampled_from(["dmy_hms", "dmy", "iso_space", "iso_t", "iso", "garbage"])
time_texts = st.builds(
    lambda layout, d, m, y, hh, mi, ss, pad, junk: {
        "dmy_hms": f"{d if pad else _two(d)}/{m if pad else _two(m)}/{y} {hh if pad else _two(hh)}:{_two(mi)}:{_two(ss)}",
        "dmy": f"{d}/{m}/{y}",
        "iso_space": f"{y}-{_two(m)}-{_two(d)} {_two(hh)}:{_two(mi)}:{_two(ss)}",
        "iso_t": f"{y}-{_two(m)}-{_two(d)}T{_two(hh)}:{_two(mi)}:{_two(ss)}",
        "iso": f"{y}-{_two(m)}-{_two(d)}",
        "garbage": junk,
    }[layout],
    layouts,
    st.integers(0, 32),
    st.integers(0, 13),
    st.integers(1000, 9999),
    st.integers(0, 25),
    st.integers(0, 61),
    st.integers(0, 61),
    st.booleans(),
    st.text(alphabet="0123456789/-: Tx", max_size=22),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(time_texts, st.none()), min_size=1, max_size=60))
def test_time_parser_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_incident_time("t")).collect()]
    assert got == [brute_force_time(t) for t in texts]


def test_cleaning_ignores_input_order_and_partitioning(spark):
    raw = spark.read.parquet(f"{data_dir('odd')}/incident_reports.parquet")
    one = as_bag(cleaning.clean_incidents(raw.coalesce(1)).collect())
    shuffled = raw.repartition(13).orderBy(F.rand(seed=7)).repartition(5)
    assert as_bag(cleaning.clean_incidents(shuffled).collect()) == one
    assert as_bag(cleaning.quarantine_incident_rows(shuffled).collect()) == as_bag(
        cleaning.quarantine_incident_rows(raw.coalesce(1)).collect()
    )
