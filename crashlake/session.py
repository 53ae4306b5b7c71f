"""Session helpers: a default builder for command-line runs and the shared work folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LAKE_ROOT_CONF = "crashlake.lake.root"
FREE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app_name: str = "crashlake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time; the UI stays off for batch runs.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the checkpoint folder set on the
    context). Only a local-mode session without either gets a fresh folder of
    its own, registered as its checkpoint folder.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crashlake-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(f"{CHECKPOINT_CONF} is not set; the jobs need a shared folder for their tables")


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have every query inside delete its shuffle files when it ends, not when the driver next collects garbage.

    For operators of many steps that each store their result. A DataFrame made inside shuffles again each time it is run,
    so the one that a caller gets should be made after it.
    """
    before = spark.conf.get(FREE_SHUFFLES_CONF, None)
    spark.conf.set(FREE_SHUFFLES_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES_CONF)
        else:
            spark.conf.set(FREE_SHUFFLES_CONF, before)


def lake_root(spark: SparkSession) -> str:
    """Default root of the written lake: ``crashlake.lake.root`` or a folder under the shared dir."""
    configured = spark.conf.get(LAKE_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark)}/crashlake-lake"
