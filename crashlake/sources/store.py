"""A table store with atomic publication of whole runs.

Every build run writes its tables into a folder of its own,
``<root>/runs/<run_id>/<table>``, and publishes them all at once by appending
a commit record under ``<root>/commits/<run_id>``. Readers resolve the newest
commit, so they see either the previous complete set of tables or the new
complete set, never a half-written table. A run that stops before its commit
is simply never visible; a later complete run publishes a full, fresh set of
tables. The commit log is append-only and written with Spark, so it works on
any file system Spark can write to.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("committed_at", T.TimestampNTZType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("source_fingerprint", T.StringType(), True),
    ]
)


class NoCommittedRunError(LookupError):
    """The store has no published run yet."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system Spark uses for it."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the path, length and modification time of every file under ``paths``.

    Spark lists the files and folds them into one row, so no file name reaches
    the client and no content is read. A rewrite changes the digest even if
    names and sizes stay.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(sorted(paths))
    each = F.xxhash64("path", "length", "modificationTime")
    count, first, second = files.agg(F.count(F.lit(1)), F.bit_xor(each), F.bit_xor(F.xxhash64(each, "path"))).first()
    return hashlib.sha256(f"{sorted(paths)}|{count}|{first}|{second}".encode()).hexdigest()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jvm_path)]


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder tree through the Hadoop file system Spark uses for it."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jvm_path, True)


class TableStore:
    """Versioned runs of a set of tables, published by an append-only commit log.

    A commit is a one-file parquet record under ``commits/<run_id>.<fingerprint>``;
    the folder name alone tells which run it publishes and from which inputs,
    so finding the newest run is a directory listing, not a Spark job, however
    long the log grows. Only commits whose write finished (``_SUCCESS``) count.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        """``run_id`` fixes the run that readers see; without it they see the newest."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id

    @staticmethod
    def new_run_id() -> str:
        """Run ids sort by start time."""
        return dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]

    def table_path(self, run_id: str, table: str) -> str:
        return f"{self.root}/runs/{run_id}/{table}"

    def run_path(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def start(self, run_id: str, source_fingerprint: str) -> None:
        """Note that a run from these inputs has begun, so that it can be finished if it stops."""
        self.spark.range(0).write.parquet(f"{self.root}/started/{run_id}.{source_fingerprint}")

    def stopped_run(self, source_fingerprint: str) -> str | None:
        """The newest run begun from inputs with this fingerprint, unless it was published."""
        started = [n.partition(".")[0] for n in list_names(self.spark, f"{self.root}/started") if n.partition(".")[2] == source_fingerprint]
        newest = max(started, default=None)
        return None if newest is None or newest == self.newest_run_from(source_fingerprint) else newest

    def finished(self, run_id: str, table: str) -> bool:
        """Whether a run's table was written to its end."""
        return path_exists(self.spark, f"{self.table_path(run_id, table)}/_SUCCESS")

    def commit(self, run_id: str, row_counts: dict[str, int], source_fingerprint: str | None = None) -> None:
        """Publish a run: one append-only record listing its tables, their row counts and,
        optionally, a fingerprint of the input files the run was built from."""
        now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
        rows = [(run_id, now, table, int(n), source_fingerprint) for table, n in row_counts.items()]
        record = self.spark.createDataFrame(rows, COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").parquet(self._commit_path(run_id, source_fingerprint))

    def _commit_path(self, run_id: str, source_fingerprint: str | None) -> str:
        return f"{self.root}/commits/{run_id}.{source_fingerprint or 'none'}"

    def _newest_finished_commit(self, source_fingerprint: str | None = None) -> str | None:
        """Run id of the newest finished commit, optionally only among commits for one fingerprint."""
        entries = []
        for name in list_names(self.spark, f"{self.root}/commits"):
            run_id, _, fingerprint = name.partition(".")
            if source_fingerprint is None or fingerprint == source_fingerprint:
                entries.append((run_id, name))
        for run_id, name in sorted(entries, reverse=True):
            if path_exists(self.spark, f"{self.root}/commits/{name}/_SUCCESS"):
                return run_id
        return None

    def commits(self) -> DataFrame:
        """Every commit record."""
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits/*")

    def current_run(self) -> str:
        """The run this store is fixed to, else the newest published one."""
        if self.run_id:
            return self.run_id
        newest = self._newest_finished_commit()
        if newest is None:
            raise NoCommittedRunError(f"no published run under {self.root}")
        return newest

    def newest_run_from(self, source_fingerprint: str) -> str | None:
        """The newest published run built from inputs with this fingerprint, if any."""
        return self._newest_finished_commit(source_fingerprint)

    def committed_counts(self, run_id: str | None = None) -> DataFrame:
        """``(table_name, rows)`` as recorded by a run's commit (the newest by default)."""
        run = run_id or self.current_run()
        names = [n for n in list_names(self.spark, f"{self.root}/commits") if n.partition(".")[0] == run]
        if not names:
            raise NoCommittedRunError(f"run {run} is not published under {self.root}")
        record = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits/{names[0]}")
        return record.select("table_name", "rows")

    def current_path(self, table: str) -> str:
        return self.table_path(self.current_run(), table)

    def read(self, table: str) -> DataFrame:
        """The published version of ``table``."""
        return self.spark.read.parquet(self.current_path(table))
