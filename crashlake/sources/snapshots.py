"""Dated text snapshots: the landing zone for incident loads and lookup extracts.

A snapshot lives at ``<root>/<table>/load_date=<yyyy-MM-dd>/`` as delimited
text with a header. Writes replace only the dates they carry (dynamic
partition overwrite), so landing a new load never touches older ones and
re-landing a date replaces it whole. Values are quoted with ``"`` (a quote
inside a value is doubled) and leading and trailing spaces are kept, so
commas, quotes, backslashes, padding and accents survive a read-back. An empty
string is written as ``""`` and a null as nothing, so each comes back as itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.operators import row_bound_holds
from crashlake.schemas import INCIDENT_SOURCE_COLUMNS, SOURCE_HEADER_NAMES, SOURCE_HEADERS, SOURCE_LOOKUP_FILES
from crashlake.sources.quoted_text import read_records
from crashlake.sources.store import path_exists

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Landed files hold nothing for a null and "" for an empty text. Spark reads both as null unless its null text is
# another one; no text holds this one, as its control characters separate records in other formats.
_LANDED_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\x1e\x1f"}


class EmptyInputError(ValueError):
    """A landing job was given no rows."""


def snapshot_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def land_snapshot(df: DataFrame, root: str, table: str, date_col: str = "load_date", require_rows: bool = True) -> None:
    """Write ``df`` as text snapshots, one folder per value of ``date_col``, replacing only those dates.

    The rows are rebalanced on the date first, so each date folder is written
    by few tasks; a date holding most rows is split by adaptive execution.
    """
    if require_rows and row_bound_holds(df, 0):
        raise EmptyInputError(f"nothing to land for {table}")
    (
        df.hint("rebalance", date_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**_CSV_OPTIONS)
        .partitionBy(date_col)
        .csv(snapshot_path(root, table))
    )


def read_snapshots(
    spark: SparkSession, root: str, table: str, schema: T.StructType, date_col: str = "load_date"
) -> DataFrame:
    """Read every dated snapshot of ``table`` with a fixed schema plus the date from the folder name."""
    full = T.StructType([*schema.fields, T.StructField(date_col, T.DateType(), True)])
    path = snapshot_path(root, table)
    return (
        spark.read.schema(full)
        .options(**_LANDED_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("basePath", path)
        .csv(path)
    )


def schema_of(df: DataFrame, exclude: Sequence[str] = ("load_date",)) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name not in exclude])


# Folder-name keys that carry a snapshot date: ours, and the source system's Spanish one.
DATE_FOLDER_KEYS = ["load_date", "fecha_carga"]


def scan_incidents_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Every incident file of the source system under ``path``, in any folder depth: 18 text fields plus ``load_date``.

    Fields are bound by their position in the source's files (header text is
    ignored, as it is mis-encoded there), ``""`` escapes a quote, malformed rows
    are kept (short rows padded with nulls). The load date is taken from a
    ``load_date=`` or ``fecha_carga=`` folder in the file's path; files outside
    such a folder get a null date. An empty text is null. A large file is read by many
    tasks; with ``line_breaks`` false, which spares a pass to count quotes, no value may hold a line break.
    """
    in_file_order = T.StructType([T.StructField(SOURCE_HEADER_NAMES[h], T.StringType()) for h in SOURCE_HEADERS])
    if line_breaks:
        parsed = F.from_csv("record", in_file_order.toDDL(), {**_CSV_OPTIONS, "mode": "PERMISSIVE"})
        rows = read_records(spark, path).select("path", parsed.alias("fields")).select("path", "fields.*")
    else:
        text = spark.read.schema(in_file_order).options(**_CSV_OPTIONS).option("mode", "PERMISSIVE").option("recursiveFileLookup", "true")
        rows = text.csv(path).withColumn("path", F.col("_metadata.file_path"))
    return rows.select(*INCIDENT_SOURCE_COLUMNS, _date_from_path(F.col("path")).alias("load_date"))


def scan_lookup_snapshots(
    spark: SparkSession, root: str, table: str, schema: T.StructType, latest: bool = True
) -> DataFrame:
    """One lookup across its dated snapshots; only the newest snapshot when ``latest``.

    Reads ``<root>/<table>/load_date=<date>/`` as this library lands it or, where ``root`` has no such
    folder, the source system's ``<root>/fecha_carga=<date>/<table>.csv``.
    """
    from crashlake.plans.lookups import latest_snapshot

    landed = snapshot_path(root, table)
    if path_exists(spark, landed):
        text = spark.read.schema(schema).options(**_LANDED_OPTIONS).option("multiLine", "true").option("recursiveFileLookup", "true")
        rows = text.csv(landed).withColumn("load_date", _date_from_path(F.col("_metadata.file_path")))
    else:
        rows = scan_lookup_export(spark, root, table, schema)
    return latest_snapshot(rows) if latest else rows


def scan_lookup_export(spark: SparkSession, root: str, file: str, schema: T.StructType) -> DataFrame:
    """One lookup in every dated folder ``<root>/fecha_carga=<date>/<file>.csv`` of the source system's exports.

    The source writes a null as the word ``NULL``; that word and an empty text are null.
    """
    text = spark.read.schema(schema).options(**_CSV_OPTIONS).option("nullValue", "NULL").option("multiLine", "true")
    rows = text.csv(f"{root.rstrip('/')}/fecha_carga=*/{file}.csv").withColumn("load_date", _date_from_path(F.col("_metadata.file_path")))
    texts = {f.name: F.nullif(F.col(f.name), F.lit("")) for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return rows.withColumns(texts) if texts else rows


def import_lookup_exports(spark: SparkSession, root: str) -> DataFrame:
    """All five lookups of the source's exports, every snapshot, in one table.

    One row per lookup row: the lookup's ``table_name``, ``load_date``, ``row_id`` (its id) and ``fields``, its typed other columns as text.
    """
    stacked = None
    for file, (table, columns) in SOURCE_LOOKUP_FILES.items():
        schema = T.StructType.fromDDL(columns)
        key, *others = schema.names
        fields = F.array(*(F.col(c).cast("string") for c in others))
        rows = scan_lookup_export(spark, root, file, schema).select(F.lit(table).alias("table_name"), "load_date", F.col(key).alias("row_id"), fields.alias("fields"))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked


def _date_from_path(path: F.Column) -> F.Column:
    pattern = "(?:" + "|".join(DATE_FOLDER_KEYS) + r")=([0-9]{4}-[0-9]{2}-[0-9]{2})"
    text = F.regexp_extract(path, pattern, 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))
