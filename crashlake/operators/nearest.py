"""The nearest of many places, found through cells of falling size.

All places lie in cubes of space, each divided into 64 smaller ones. A search starts with the few largest cubes and keeps, at every size, only
those that may hold the nearest place: no farther at their near side than another one is at its far corner. So each search compares a few
cubes a size, whether its nearest place is next door or on another continent, and no cube gathers all places in one task.

Where places lie close together, most searches end before that: they first look around within a few short distances. Each is four times
the last, so however dense the places are, a search meets only some of them at the first distance that holds any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.functions.places import EARTH_METRES, great_circle_metres, space_metres

AXES = ["x", "y", "z"]
SMALLEST_METRES = 60.0
PARTS = 4
#: Distances within which searches look for places before they start with the largest cubes.
NEAR_METRES = (1.0, 4.0, 16.0)


def _side(level: int) -> float:
    return SMALLEST_METRES * PARTS**level


def largest_level() -> int:
    """The level at which eight cells, one on each side of every axis, hold the whole sphere."""
    level = 0
    while _side(level) < EARTH_METRES + SMALLEST_METRES:
        level += 1
    return level


def placed(df: DataFrame) -> DataFrame:
    """``df`` with the smallest cell of its ``longitude`` and ``latitude`` in the columns x, y and z."""
    space = space_metres(F.col("longitude"), F.col("latitude"))
    return df.select("*", *(F.floor(c / SMALLEST_METRES).cast("long").alias(a) for a, c in zip(AXES, space)))


def _parent(axis: str, levels: int) -> Column:
    return F.floor(F.col(axis) / PARTS**levels).cast("long").alias(axis)


def _nearest_cells(found: DataFrame, level: int) -> DataFrame:
    """Of each search's cells those that may hold its nearest place."""
    side = _side(level)
    near, far = F.lit(0.0), F.lit(0.0)
    for axis in AXES:
        low, at = F.col(axis) * side, F.col(f"at_{axis}")
        near += F.pow(F.greatest(low - at, at - low - side, F.lit(0.0)), 2)
        far += F.pow(F.greatest(F.abs(at - low), F.abs(at - low - side)), 2)
    farthest = F.min(F.sqrt(far)).over(Window.partitionBy("search"))
    # A centimetre more, for rounding and for places that count as equally near.
    return found.withColumns({"_near": F.sqrt(near), "_far": farthest}).where("_near <= _far + 0.01").drop("_near", "_far")


def _closest(met: DataFrame, rank: str, tie_metres: float) -> DataFrame:
    """Of the places that each search met the smallest ``rank`` among the nearest, and the smallest distance."""
    least = F.min("distance_m").over(Window.partitionBy("search"))
    measured = met.select("search", "_rank", "distance_m", least.alias("_least"))
    equal = measured.where((F.col("distance_m") - F.col("_least") < tie_metres) | (F.col("distance_m") == F.col("_least")))
    return equal.groupBy("search").agg(F.min("_rank").alias(rank), F.min("distance_m").alias("distance_m"))


def _distance() -> Column:
    return great_circle_metres(F.col("longitude"), F.col("latitude"), F.col("_lon"), F.col("_lat")).alias("distance_m")


def _nearest_within(searches: DataFrame, places: DataFrame, rank: str, metres: float, tie_metres: float) -> DataFrame:
    """The nearest place of the searches that have one within ``metres``, less what may count as equally near."""
    side = 2 * metres

    def cell(value: Column) -> Column:
        return F.floor(value / side).cast("long")

    reach = searches.select("search", "longitude", "latitude")
    for axis, at in zip(AXES, space_metres(F.col("longitude"), F.col("latitude"))):
        # A centimetre more, for rounding.
        reach = reach.select("*", F.explode(F.sequence(cell(at - metres - 0.01), cell(at + metres + 0.01))).alias(axis))
    cells = (cell(at).alias(axis) for axis, at in zip(AXES, space_metres(F.col("longitude"), F.col("latitude"))))
    held = places.select(*cells, F.col(rank).alias("_rank"), F.col("longitude").alias("_lon"), F.col("latitude").alias("_lat"))
    met = reach.join(held, AXES).select("search", "_rank", _distance()).where(F.col("distance_m") <= metres)
    return _closest(met, rank, tie_metres).where(F.col("distance_m") <= metres - tie_metres)


def nearest_place(searches: DataFrame, places: DataFrame, rank: str, tie_metres: float = 0.001) -> DataFrame:
    """For each row of ``searches`` (``search``, a unique key, ``longitude``, ``latitude``) the nearest of ``places`` at any distance.

    ``places`` come from ``placed`` and should be stored, as each size of cells reads them. Among places less than ``tie_metres`` farther than the
    nearest the smallest ``rank`` wins. Returns ``search``, ``rank`` and ``distance_m``, the smallest distance; nothing without places.
    """
    near = []
    left = searches.select("search", "longitude", "latitude")
    for metres in NEAR_METRES:
        near.append(_nearest_within(left, places, rank, metres, tie_metres).checkpoint())
        left = left.join(near[-1].select("search"), "search", "left_anti").checkpoint()
    found = _nearest_by_size(left, places, rank, tie_metres)
    for part in near:
        found = found.unionByName(part)
    return found


def _nearest_by_size(searches: DataFrame, places: DataFrame, rank: str, tie_metres: float) -> DataFrame:
    """The nearest place of each search, from the largest cubes down."""
    top = largest_level()
    space = space_metres(F.col("longitude"), F.col("latitude"))
    found = searches.select("search", *(c.alias(f"at_{a}") for a, c in zip(AXES, space)))
    cells = [tuple(r) for r in places.select(*(_parent(a, top) for a in AXES)).distinct().collect()]
    if not cells:
        return searches.sparkSession.createDataFrame([], found.select("search").schema.add(places.schema[rank]).add("distance_m", "double"))
    corners = F.array(*(F.struct(*(F.lit(v).cast("long").alias(a) for a, v in zip(AXES, cell))) for cell in cells))
    found = _nearest_cells(found.select("*", F.inline(corners)), top)
    for level in range(top - 1, -1, -1):
        smaller = places.select(*(_parent(a, level) for a in AXES)).distinct()
        smaller = smaller.select(*(F.col(a).alias(f"in_{a}") for a in AXES), *(_parent(a, 1) for a in AXES))
        found = found.join(smaller, AXES).drop(*AXES).withColumnsRenamed({f"in_{a}": a for a in AXES})
        found = _nearest_cells(found, level)
    met = found.select("search", *AXES).join(places.select(*AXES, F.col(rank).alias("_rank"), F.col("longitude").alias("_lon"), F.col("latitude").alias("_lat")), AXES)
    met = met.join(searches.select("search", "longitude", "latitude"), "search")
    return _closest(met.select("search", "_rank", _distance()), rank, tie_metres)
