"""Matching misspelt names without comparing every name with every other.

A known name is cut into one part more than the edits allowed, so at least one part survives them, at most that many places from
where it was. Typed names are looked up by their pieces of the right length around each place; only pairs that share
one are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _part(length: Column, number: Column, parts: int) -> tuple[Column, Column]:
    """Where a part of a name of ``length`` begins (from 0), and how long it is; the last takes what is left over."""
    size = F.floor(length / parts)
    return number * size, F.when(number == parts - 1, length - number * size).otherwise(size)


def closest_names(typed: DataFrame, known: DataFrame, column: str, name: str, edits: int = 2) -> DataFrame:
    """For each typed name the one row of ``known`` whose ``name`` is the fewest edits away, at most ``edits``.

    An edit inserts, deletes or replaces a character. ``typed`` holds different names in ``column``. Returns ``column``, the columns of
    ``known`` and ``edits``; names without a match, or with several rows equally near, are left out. Null names match nothing.
    """
    parts = edits + 1
    numbers = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    length = F.length(name)
    kept = known.where(F.col(name).isNotNull()).select(F.struct(*known.columns).alias("_row"), F.col(name).alias("_name"), length.alias("_length"), numbers.alias("_number"))
    start, size = _part(F.col("_length"), F.col("_number"), parts)
    pieces = kept.select("_row", "_name", "_length", "_number", F.substring(F.col("_name"), (start + 1).cast("int"), size.cast("int")).alias("_piece"))

    near = F.explode(F.sequence(F.greatest(F.length(column) - edits, F.lit(0)), F.length(column) + edits))
    asked = typed.where(F.col(column).isNotNull()).select(column, near.alias("_length")).select("*", numbers.alias("_number"))
    start, size = _part(F.col("_length"), F.col("_number"), parts)
    places = F.explode(F.sequence(F.greatest(start - edits, F.lit(0)), start + edits))
    asked = asked.select("*", size.alias("_size"), places.alias("_place"))
    piece = F.substring(F.col(column), (F.col("_place") + 1).cast("int"), F.col("_size").cast("int"))
    asked = asked.select(column, "_length", "_number", "_size", piece.alias("_piece")).where(F.length("_piece") == F.col("_size")).drop("_size").distinct()

    pairs = asked.join(pieces, ["_length", "_number", "_piece"]).select(column, "_row", "_name").distinct()
    compared = pairs.select(column, "_row", F.levenshtein(F.col(column), F.col("_name")).alias("edits")).where(F.col("edits") <= edits)
    fewest = compared.groupBy(column, "edits").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_row"))
    best = fewest.groupBy(column).agg(F.min(F.struct("edits", "_rows", "_row")).alias("b")).where("b._rows = 1")
    return best.select(column, "b._row.*", "b.edits")
