"""Where incidents happen: stable neighbourhoods, clusters on the map, and incidents filed twice."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.functions.places import great_circle_metres, space_metres, usable_place, wall_seconds
from crashlake.operators import count_by, expand_counts, keep_first, lookup_join
from crashlake.operators.nearest import nearest_place, placed

# Names that say that the neighbourhood is unknown.
UNKNOWN_NEIGHBORHOODS = ["", "SIN INF"]


def _typed_name() -> Column:
    name = F.col("neighborhood")
    return F.when(~name.isin(UNKNOWN_NEIGHBORHOODS), name)


def neighborhood_code() -> Column:
    """The first four digits of the cadastral code (district, then neighbourhood), or null."""
    return F.nullif(F.regexp_extract("parcel_code", "^[0-9]{4}", 0), F.lit(""))


def neighborhood_names(clean: DataFrame) -> DataFrame:
    """The name typed most often for each neighbourhood code; of names typed equally often the first in code-point order."""
    named = clean.select(neighborhood_code().alias("neighborhood_code"), _typed_name().alias("name")).dropna()
    return keep_first(count_by(named, ["neighborhood_code", "name"]), ["neighborhood_code"], [F.desc("incidents"), "name"]).drop("incidents")


def resolve_neighborhoods(clean: DataFrame, names: DataFrame) -> DataFrame:
    """Each clean incident with the name of its neighbourhood code, or the typed one where it has no code.

    Four digits make 10,000 codes at most, so the names are always small enough to broadcast.
    """
    coded = clean.select("report_id", neighborhood_code().alias("neighborhood_code"), F.col("neighborhood").alias("typed_neighborhood"), _typed_name().alias("_typed"))
    found = F.when(F.col("neighborhood_code").isNull(), F.col("_typed")).otherwise(F.col("name"))
    joined = lookup_join(coded, F.broadcast(names), "neighborhood_code")
    return joined.select("report_id", "neighborhood_code", "typed_neighborhood", found.alias("neighborhood"))


def _cell(degrees: str, per_degree: int) -> Column:
    # As a decimal, a value such as 6.247 lies exactly on its cell's border; as a double it may fall below.
    return F.floor(F.col(degrees).cast("decimal(25,20)") * per_degree).cast("int")


def incident_hotspots(clean: DataFrame, cells_per_degree: int = 1000) -> DataFrame:
    """Every map cell with incidents, scored by how far it and its eight neighbours exceed the average (Getis-Ord Gi*).

    Incidents are counted per cell first, so a crowded cell is one row. Each cell then adds its count to all nine cells around it.
    """
    placed = clean.where(usable_place()).select(_cell("longitude", cells_per_degree).alias("cell_x"), _cell("latitude", cells_per_degree).alias("cell_y"))
    cells = count_by(placed, ["cell_x", "cell_y"])
    count, total, squares = cells.agg(F.count(F.lit(1)), F.sum("incidents"), F.sum(F.col("incidents").cast("decimal(38,0)") * F.col("incidents"))).first()
    steps = F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in (-1, 0, 1) for y in (-1, 0, 1)))
    spread = cells.select("cell_x", "cell_y", "incidents", F.explode(steps).alias("step"))
    own = (F.col("step.x") == 0) & (F.col("step.y") == 0)
    around = spread.groupBy((F.col("cell_x") + F.col("step.x")).alias("cell_x"), (F.col("cell_y") + F.col("step.y")).alias("cell_y")).agg(
        F.max(F.when(own, F.col("incidents"))).alias("incidents"), F.sum("incidents").alias("nearby_incidents"), F.count(F.lit(1)).alias("_held")
    )
    held = around.where(F.col("incidents").isNotNull())
    if not count or count == 1 or count * int(squares) == total**2:
        score = F.lit(None).cast("double")
    else:
        deviation = math.sqrt(count * int(squares) - total**2) / count
        room = F.sqrt((count * F.col("_held") - F.col("_held") * F.col("_held")) / F.lit(float(count - 1)))
        raw = (F.col("nearby_incidents") - F.col("_held") * F.lit(total / count)) / F.nullif(F.lit(deviation) * room, F.lit(0.0))
        score = F.when(F.abs(raw) < 1e-9, F.lit(0.0)).otherwise(raw)
    return held.select("cell_x", "cell_y", "incidents", "nearby_incidents", score.alias("z_score"))


# Incidents of one cell and time slot that one task compares with the others there; more are dealt out.
CROWD = 5_000


def double_filed_incidents(clean: DataFrame, minutes: int = 30, metres: float = 100.0, crowd: int = CROWD) -> DataFrame:
    """All pairs of incidents at most ``minutes`` and ``metres`` apart, the earlier one first.

    Each incident lies in one cell of space and time, and later ones look for it in all cells within reach, so a join on the cell finds
    every pair once. Cells are cubes around the sphere, which have no edge at the date line and no narrow end at the poles.
    Incidents equal in report id, time and place are compared once and their pairs multiplied afterwards. The incidents of a
    crowded cell are dealt out to several tasks. Cells are several times as large as the reach, so that most incidents look in one or two.
    """
    side, slot = 10 * metres, 4 * 60 * minutes
    keys = ["report_id", "incident_ts", "longitude", "latitude"]
    points = clean.where(usable_place()).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    points = points.withColumns({"seconds": wall_seconds(F.col("incident_ts")), "place": F.array(*space_metres(F.col("longitude"), F.col("latitude")))})

    def cell(value: Column, size: float) -> Column:
        return F.floor(value / size).cast("long")

    def within(low: Column, high: Column, size: float) -> Column:
        return F.explode(F.sequence(cell(low, size), cell(high, size)))

    axes = ["x", "y", "z"]
    by = ["slot", *axes]
    places = {axis: F.col("place")[k] for k, axis in enumerate(axes)}
    home = points.select("*", cell(F.col("seconds"), slot).alias("slot"), *(cell(places[a], side).alias(a) for a in axes))
    reach = points.select("*", within(F.col("seconds") - 60 * minutes, F.col("seconds"), slot).alias("slot"))
    for axis in axes:
        # A little more than the distance, for rounding.
        reach = reach.select("*", within(places[axis] - metres - 0.01, places[axis] + metres + 0.01, side).alias(axis))

    # At most one cell for every ``crowd`` incidents: sent to every task, which leaves the incidents where they are.
    crowded = F.broadcast(home.groupBy(*by).agg(F.ceil(F.count(F.lit(1)) / crowd).cast("int").alias("shares")).where("shares > 1"))
    shares = F.coalesce("shares", F.lit(1))
    first = home.join(crowded, by, "left").withColumn("share", F.pmod(F.xxhash64(*keys), shares).cast("int")).drop("shares", "place")
    second = reach.join(crowded, by, "left").withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1))).drop("shares", "place")

    def order(side_name: str) -> Column:
        """By time, then report id with null last; the place only tells apart incidents equal in both."""
        c = {k: F.col(f"{side_name}.{k}") for k in keys}
        return F.struct(c["incident_ts"], c["report_id"].isNull(), F.coalesce(c["report_id"], F.lit("")), c["longitude"], c["latitude"])

    a, b = first.alias("a"), second.alias("b")
    same_cell = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in [*by, "share"]]
    distance = great_circle_metres(F.col("a.longitude"), F.col("a.latitude"), F.col("b.longitude"), F.col("b.latitude"))
    apart = F.col("b.seconds") - F.col("a.seconds")
    met = a.join(b, same_cell).where((order("a") < order("b")) & (apart <= 60 * minutes) & (distance <= metres))
    pairs = met.select(
        F.col("a.report_id").alias("first_report_id"),
        F.col("b.report_id").alias("second_report_id"),
        F.col("a.incident_ts").alias("first_ts"),
        F.col("b.incident_ts").alias("second_ts"),
        apart.cast("long").alias("seconds_apart"),
        distance.alias("distance_m"),
        (F.col("a.copies") * F.col("b.copies")).alias("times"),
    )
    twice = F.col("copies") * (F.col("copies") - 1) / 2
    copies = points.where("copies > 1").select(
        F.col("report_id").alias("first_report_id"),
        F.col("report_id").alias("second_report_id"),
        F.col("incident_ts").alias("first_ts"),
        F.col("incident_ts").alias("second_ts"),
        F.lit(0).cast("long").alias("seconds_apart"),
        F.lit(0.0).alias("distance_m"),
        twice.cast("long").alias("times"),
    )
    single = pairs.where("times = 1").drop("times")
    return single.unionByName(expand_counts(pairs.where("times > 1").unionByName(copies), "times"))


def district_places(clean: DataFrame, districts: DataFrame) -> DataFrame:
    """Every place of an incident with a known district, with the smallest such district; equal places are one row."""
    known = clean.where(usable_place()).join(districts.select("district_id"), "district_id", "left_semi")
    return placed(known.groupBy("longitude", "latitude").agg(F.min("district_id").alias("district_id")))


def locate_missing_districts(clean: DataFrame, districts: DataFrame, known_places: DataFrame) -> DataFrame:
    """Incidents whose district code is missing or unknown, with the district of the nearest incident that has a known one.

    Each different place is searched for once. ``known_places`` come from ``district_places``, stored.
    """
    missing = clean.join(districts.select("district_id"), "district_id", "left_anti")
    place = F.when(usable_place(), F.struct("longitude", "latitude")).alias("search")
    missing = missing.select("report_id", "district_id", place)
    searches = missing.where("search is not null").select("search").distinct().select("search", "search.*")
    found = nearest_place(searches, known_places, "district_id").withColumnRenamed("district_id", "located_district_id")
    names = districts.select(F.col("district_id").alias("located_district_id"), F.col("district_name").alias("located_district_name"))
    joined = missing.join(lookup_join(found, names, "located_district_id"), "search", "left")
    return joined.select("report_id", "district_id", "located_district_id", "located_district_name", "distance_m")
