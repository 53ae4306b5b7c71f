"""Reading the landed input tables (one parquet dataset per table under a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = [
    "incident_reports",
    "weather_hours",
    "weather_payloads",
    "district_catalog",
    "incident_type_catalog",
    "severity_catalog",
    "rain_band_catalog",
    "day_part_catalog",
    "district_updates",
    "weather_stations",
    "station_hours",
]


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters reach the parquet scan."""
    return spark.read.parquet(input_path(data_dir, name))


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read every part file of a written table, partition columns restored."""
    return spark.read.parquet(path)
