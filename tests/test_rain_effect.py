"""The rain regression against known answers, on days made up for the tests."""

import numpy as np
import pytest

from crashlake.plans.context import Lake
from crashlake.plans.rain_effect import DRY_BAND, counted_days, fit_poisson, rain_effect, rate_ratios
from tests.conftest import data_dir


def test_one_weekday_and_month_give_plain_ratios():
    got = {r[0]: r for r in rate_ratios([(DRY_BAND, 0, 1, 10, 50), ("WET", 0, 1, 4, 40), ("STORM", 0, 1, 2, 0)])}
    assert got[DRY_BAND] == (DRY_BAND, 10, 50, 1.0, 1.0, 1.0)
    error = (1 / 50 + 1 / 40) ** 0.5
    assert got["WET"][3:] == pytest.approx((2.0, 2 * np.exp(-1.96 * error), 2 * np.exp(1.96 * error)), rel=1e-9)
    assert got["STORM"] == ("STORM", 2, 0, 0.0, None, None)


def test_season_and_weekday_are_allowed_for():
    cells = []
    for month in range(24):
        for day in range(7):
            # Rain falls in busy months, which a plain ratio would take for its effect. The counts fit the model exactly.
            for band, effect, days in ((DRY_BAND, 2, 3), ("WET", 3, 1 + month)):
                cells.append((band, day, month, days, days * effect * (1 + month) * (1 + day)))
    got = {r[0]: r for r in rate_ratios(cells)}
    assert got["WET"][3] == pytest.approx(1.5, rel=1e-9) and got["WET"][4] < 1.5 < got["WET"][5]


def test_intervals_hold_the_true_ratio_about_19_times_in_20():
    missed = 0
    for seed in range(60):
        rng = np.random.default_rng(seed)
        season = rng.uniform(1, 30, 12)
        cells = [(band, day, month, 3, int(rng.poisson(3 * effect * season[month]))) for month in range(12) for day in range(7) for band, effect in ((DRY_BAND, 1.0), ("WET", 1.5))]
        wet = {r[0]: r for r in rate_ratios(cells)}["WET"]
        missed += not wet[4] < 1.5 < wet[5]
    assert missed <= 8


def test_ratios_that_the_days_cannot_tell():
    alone = [(DRY_BAND, 0, 1, 5, 10), ("WET", 0, 2, 5, 10)]
    assert [r[3:] for r in rate_ratios(alone)] == [(1.0, 1.0, 1.0), (None, None, None)]
    assert [r[3:] for r in rate_ratios([(DRY_BAND, 0, 1, 5, 0), ("WET", 0, 1, 5, 10)])] == [(None, None, None)] * 2
    quiet = [(DRY_BAND, 0, 1, 5, 10), ("WET", 0, 2, 5, 0)]
    assert rate_ratios(quiet)[1][3:] == (None, None, None)
    # The bands share only month 2, where dry days have no incidents although month 1 has: no finite ratio fits.
    apart = [(DRY_BAND, 0, 1, 5, 10), (DRY_BAND, 0, 2, 5, 0), ("WET", 0, 2, 5, 10)]
    assert rate_ratios(apart)[1][3:] == (None, None, None)
    assert rate_ratios([]) == []


def test_stored_incidents_satisfy_the_likelihood_equations(spark):
    lake = Lake(spark, data_dir("sf0.001"), reuse_published=False)
    cells = [tuple(r) for r in counted_days(lake.banded_days, lake.clean).collect()]
    rows = rain_effect(lake.banded_days, lake.clean).collect()
    assert sum(r.days for r in rows) == lake.banded_days.where("rain_band is not null").count()
    assert all(r.ci_low <= r.rate_ratio <= r.ci_high for r in rows if r.ci_low is not None)
    used = [c for c in cells if any(d[4] for d in cells if d[1] == c[1]) and any(d[4] for d in cells if d[2] == c[2])]
    keys = sorted({(k, c[k]) for c in used for k in (0, 1, 2)}, key=str)
    design = np.array([[float(c[k] == v) for k, v in keys] for c in used])
    days, counts = (np.array([c[k] for c in used], dtype=float) for k in (3, 4))
    effects, _, held = fit_poisson(design, days, counts)
    expected = days[held] * np.exp(design[held] @ effects)
    assert np.allclose(design[held].T @ expected, design[held].T @ counts[held], atol=1e-5)
