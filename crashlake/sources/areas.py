"""Where jobs write: one folder per input folder under the session's lake root."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from crashlake.session import lake_root
from crashlake.sources.store import TableStore


def input_slug(data_dir: str) -> str:
    clean = data_dir.rstrip("/")
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{os.path.basename(clean) or 'input'}-{digest}"


def area(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of one written area for the inputs in ``data_dir``."""
    return f"{lake_root(spark)}/{input_slug(data_dir)}/{name}"


def trusted_store(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore(spark, area(spark, data_dir, "trusted"))


def report_store(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore(spark, area(spark, data_dir, "reports"))
