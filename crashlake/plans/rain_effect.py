"""How much each rain band raises or lowers daily incidents, with season and weekday allowed for.

Spark counts the days and incidents of every rain band, weekday and month; these counts hold all that a Poisson
regression needs. There are a few for each month of the calendar, whatever the number of incidents, so the regression runs on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The band of days without rain, with which the others are compared.
DRY_BAND = "SIN LLUVIA"
RATIO_SCHEMA = "rain_band string, days bigint, incidents bigint, rate_ratio double, ci_low double, ci_high double"
# Incidents expected in a cell below which its mean is taken to be 0.
NEGLIGIBLE = 1e-7


def counted_days(banded_days: DataFrame, clean: DataFrame) -> DataFrame:
    """Days and incidents per rain band, weekday and month, over all weather days with a band."""
    per_day = clean.groupBy(F.col("incident_date").alias("weather_date")).agg(F.count(F.lit(1)).alias("incidents"))
    days = banded_days.where("rain_band is not null").join(per_day, "weather_date", "left")
    month = F.year("weather_date") * 12 + F.month("weather_date")
    return days.groupBy("rain_band", F.weekday("weather_date").alias("weekday"), month.alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.coalesce(F.sum("incidents"), F.lit(0)).alias("incidents")
    )


def fit_poisson(design: np.ndarray, days: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximum-likelihood effects, their information matrix, and which cells have a mean above 0.

    Where the likelihood only grows as some effects fall without end, the cells that these empty are left out.
    """
    held = np.ones(len(counts), dtype=bool)
    while True:
        x, offset, y = design[held], np.log(days[held]), counts[held]
        effects = np.linalg.pinv(x) @ np.full(len(y), np.log(y.sum() / days[held].sum()))
        best = -np.inf
        for _ in range(100):
            means = np.exp(offset + x @ effects)
            step = np.linalg.pinv(x.T @ (means[:, None] * x), hermitian=True) @ (x.T @ (y - means))
            before, size = y @ (offset + x @ effects) - means.sum(), 1.0
            while size > 1e-6:
                line = offset + x @ (effects + size * step)
                best = y @ line - np.exp(np.minimum(line, 700)).sum()
                if best >= before:
                    break
                size /= 2
            effects = effects + size * step
            if np.abs(x @ step).max() < 1e-12:
                break
        means = np.exp(offset + x @ effects)
        empty = (means < NEGLIGIBLE) & (y == 0)
        if not empty.any():
            return effects, x.T @ (means[:, None] * x), held
        held[np.flatnonzero(held)[empty]] = False


def rate_ratios(cells: list[tuple[str, int, int, int, int]]) -> list[tuple]:
    """Per rain band its days, incidents, mean relative to dry days and the limits of a 95 percent interval.

    ``cells`` are (band, weekday, month, days, incidents). A band without incidents has ratio 0 and no limits. Where the days can't tell
    a ratio, as when a band shares no month with others, it is None, and so are all if dry days have no incidents.
    """
    bands = sorted({cell[0] for cell in cells})
    totals = {band: [sum(c[k] for c in cells if c[0] == band) for k in (3, 4)] for band in bands}
    if not totals.get(DRY_BAND, [0, 0])[1]:
        return [(band, *totals[band], None, None, None) for band in bands]

    def levels(column: int) -> list:
        """Those with incidents; the others have a mean of 0 and say nothing about the bands."""
        return sorted({c[column] for c in cells if c[4]})

    weekdays, months, busy = levels(1), levels(2), levels(0)
    telling = [c for c in cells if c[1] in weekdays and c[2] in months]
    used = [c for c in telling if c[0] in busy]
    columns = [(0, band) for band in busy] + [(1, day) for day in weekdays] + [(2, month) for month in months]
    design = np.array([[float(cell[k] == level) for k, level in columns] for cell in used])
    effects, information, held = fit_poisson(design, *(np.array([c[k] for c in used], dtype=float) for k in (3, 4)))
    told = np.linalg.pinv(design[held]) @ design[held]
    covariance = np.linalg.pinv(information, hermitian=True)

    found = []
    for band in bands:
        ratio = low = high = None
        if band == DRY_BAND:
            ratio = low = high = 1.0
        elif band not in busy:
            ratio = 0.0 if any(c[0] == band for c in telling) else None
        else:
            contrast = np.array([float(column == (0, band)) - float(column == (0, DRY_BAND)) for column in columns])
            if np.abs(contrast @ told - contrast).max() < 1e-8:
                ratio, error = float(np.exp(contrast @ effects)), float(np.sqrt(contrast @ covariance @ contrast))
                low, high = ratio * float(np.exp(-1.96 * error)), ratio * float(np.exp(1.96 * error))
        found.append((band, *totals[band], ratio, low, high))
    return found


def rain_effect(banded_days: DataFrame, clean: DataFrame) -> DataFrame:
    """``rate_ratios`` of the stored weather and incidents as a table."""
    cells = [tuple(r) for r in counted_days(banded_days, clean).collect()]
    return clean.sparkSession.createDataFrame(rate_ratios(cells), RATIO_SCHEMA)
