"""Finding an incident's district from its typed name when the name is misspelt and the code can't be used."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashlake.functions import fold_accents
from crashlake.operators import checked_broadcast, lookup_join
from crashlake.operators.spelling import closest_names


def match_district_names(incidents: DataFrame, districts: DataFrame, column: str = "typed_name", edits: int = 2) -> DataFrame:
    """``incidents`` with the district whose name is the fewest edits from the typed one, accents aside.

    The columns ``district_id``, ``district_name`` and ``edits`` are null without a name, beyond ``edits``, or where several districts are
    equally near. Each different name is matched once, however many incidents have it.
    """
    folded = incidents.withColumn("_folded", fold_accents(column))
    known = districts.select("district_id", "district_name", fold_accents("district_name").alias("_name"))
    found = closest_names(folded.select("_folded").distinct(), known, "_folded", "_name", edits)
    joined = lookup_join(folded, checked_broadcast(found), "_folded")
    return joined.select(*incidents.columns, "district_id", "district_name", "edits")
