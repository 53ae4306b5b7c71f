"""SQL catalog: making written tables queryable by ``database.table``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DESCRIBE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("is_partition", T.BooleanType(), False),
    ]
)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_tables(spark: SparkSession, database: str, locations: dict[str, str]) -> None:
    """Register each parquet folder as an external table of ``database``; repeating it is harmless.

    An existing registration is dropped first (the files of an external table
    stay) so the table always points at the given, published location; its
    partitions are then recovered from the folder layout.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
    for table, path in locations.items():
        qualified = f"{_quoted(database)}.{_quoted(table)}"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(f"{database}.{table}", path=path, source="parquet")
        if any(c.isPartition for c in spark.catalog.listColumns(f"{database}.{table}")):
            spark.catalog.recoverPartitions(f"{database}.{table}")


def describe_tables(spark: SparkSession, database: str, tables: Iterable[str]) -> DataFrame:
    """Every column of the registered tables with its SQL type and whether it is a partition column."""
    rows = []
    for table in tables:
        for column in spark.catalog.listColumns(f"{database}.{table}"):
            rows.append((table, column.name, column.dataType, bool(column.isPartition)))
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)
