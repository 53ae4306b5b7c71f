"""Streaming incident loads: the clean table and district counts maintained as loads land.

A ``foreachBatch`` sink writes the valid rows of each micro-batch as one delta
folder per batch, replacing that batch's folder if the batch is replayed, so
the sink is idempotent and the stream's checkpoint makes it exactly-once across
stops and restarts. The clean table is the winner per report over all deltas,
so it equals the batch deduplication however arrivals were grouped. The stream
shuffles nothing and needs no state but the deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crashlake.operators import lookup_join
from crashlake.plans import cleaning, reports
from crashlake.schemas import CLEAN_INCIDENT_COLUMNS, INCIDENT_SOURCE_COLUMNS
from crashlake.streaming.maintained import MaintainedTables, drain

LANDED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in INCIDENT_SOURCE_COLUMNS]
    + [T.StructField("load_date", T.DateType(), True)]
)
WINNERS_SCHEMA = T.StructType([*LANDED_SCHEMA.fields, T.StructField("incident_ts", T.TimestampNTZType(), True)])


def delta_writer(deltas_dir: str):
    """A ``foreachBatch`` sink writing the valid rows of each batch to its own folder (replay-safe)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{deltas_dir}/batch={batch_id}")

    return write


def winners_from_deltas(spark, deltas_dir: str) -> DataFrame:
    """The current winner per report over all delta folders."""
    deltas = spark.read.schema(WINNERS_SCHEMA).option("basePath", deltas_dir).parquet(f"{deltas_dir}/batch=*")
    deltas = deltas.select(*WINNERS_SCHEMA.fieldNames())
    return cleaning.report_winners(deltas, deltas)


def clean_from_winners(winners: DataFrame) -> DataFrame:
    return cleaning.finish_clean_rows(winners).select(*CLEAN_INCIDENT_COLUMNS)


def district_counts(clean: DataFrame, districts: DataFrame) -> DataFrame:
    """Incidents per district code with name and zone, as in the batch district report."""
    return reports.incidents_by_district(lookup_join(clean.select("district_id"), districts, "district_id"))


def maintain_incidents(spark: SparkSession, source: str, state: str) -> DataFrame:
    """Merge newly landed incident files into the clean table kept under ``state``; returns that table."""
    deltas = f"{state}/deltas"
    drain(spark, source, f"{state}/progress", LANDED_SCHEMA, delta_writer(deltas), cleaning.valid_incident_rows)
    return clean_from_winners(winners_from_deltas(spark, deltas))


def maintain_district_counts(spark: SparkSession, source: str, state: str, districts: DataFrame) -> DataFrame:
    """Merge newly landed incident files into the counts per district kept under ``state``; returns the counts.

    Once all landed files are merged, the counts are taken anew from the winners' district codes and published as a new version.
    """
    counts = MaintainedTables(spark, f"{state}/counts")
    counts.replace({"district_counts": district_counts(maintain_incidents(spark, source, state), districts)})
    return counts.store.read("district_counts")
