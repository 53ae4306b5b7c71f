"""Every version of every report across loads, with its period of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlake.functions import is_blank, normalize_incident_type, normalize_severity, normalize_text, parse_district_code
from crashlake.operators import keep_first
from crashlake.plans.cleaning import valid_incident_rows
from crashlake.schemas import INCIDENT_SOURCE_COLUMNS


def incident_history(raw: DataFrame) -> DataFrame:
    """One row per version of a report: it begins with the load that first brings other source values than the load before.

    Of a load's rows for a report one counts, chosen as in cleaning, so a report's last version is its clean row. Only that row leaves
    a map task for each report and load, and a report never has more rows in one task than there are loads. Rows without a
    report id have no versions.
    """
    rows = valid_incident_rows(raw).where(~is_blank("report_id"))
    delivered = keep_first(rows, ["report_id", "load_date"], [F.col(c).asc_nulls_last() for c in INCIDENT_SOURCE_COLUMNS])
    by_load = Window.partitionBy("report_id").orderBy("load_date")
    values = F.struct(*INCIDENT_SOURCE_COLUMNS)
    compared = delivered.withColumns({"_place": F.row_number().over(by_load), "_before": F.lag(values).over(by_load)})
    begun = compared.where((F.col("_place") == 1) | ~values.eqNullSafe(F.col("_before")))
    return begun.select(
        "report_id",
        F.row_number().over(by_load).alias("version"),
        F.col("load_date").alias("valid_from"),
        F.lead("load_date").over(by_load).alias("valid_to"),
        "incident_ts",
        normalize_incident_type("type_raw").alias("incident_type"),
        normalize_severity("severity_raw").alias("severity"),
        parse_district_code("district_id").alias("district_id"),
        normalize_text("neighborhood").alias("neighborhood"),
        "address",
    )
