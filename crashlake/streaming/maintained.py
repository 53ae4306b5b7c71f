"""Maintained tables fed by Structured Streaming.

A stream lands new files in a source folder; a ``foreachBatch`` sink merges
each micro-batch into a maintained table. The table lives in a ``TableStore``:
each merge writes a complete new version and publishes it with a commit, so
readers never see a half-merged table, and a merge never overwrites the
version it is reading.

Every merge used here is idempotent (deduplication with a total order, or a
per-key recomputation), so a micro-batch replayed after a failure changes
nothing; together with the stream's checkpoint this gives exactly-once
results across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crashlake.sources.sinks import write_table
from crashlake.sources.store import NoCommittedRunError, TableStore, delete_path


class MaintainedTables:
    """A set of tables replaced together by each merge.

    With ``prune`` set, the version a merge supersedes is deleted once the new
    one is published, but only if this object wrote it (a version made by an
    earlier run of the job is left alone).
    """

    def __init__(self, spark: SparkSession, root: str, prune: bool = True):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.prune = prune
        self._written_here: set[str] = set()
        self._published: str | None = None

    def current(self, table: str, schema: T.StructType) -> DataFrame:
        """The published version of ``table``; empty (with ``schema``) before the first merge."""
        try:
            return self.store.read(table)
        except NoCommittedRunError:
            return self.spark.createDataFrame([], schema)

    def replace(self, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Write new versions of ``tables`` and publish them together."""
        version = self.begin()
        for name, df in tables.items():
            version.write(name, df)
        return version.commit()

    def begin(self) -> "Version":
        return Version(self)


class Version:
    """One new version of the maintained tables, published by ``commit``."""

    def __init__(self, tables: MaintainedTables):
        self.tables = tables
        self.run_id = tables.store.new_run_id()
        self.counts: dict[str, int] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table of this version and return it as written (lineage cut)."""
        path = self.tables.store.table_path(self.run_id, name)
        self.counts[name] = write_table(df, path)
        return self.tables.spark.read.parquet(path)

    def commit(self) -> dict[str, int]:
        tables = self.tables
        tables.store.commit(self.run_id, self.counts)
        tables._written_here.add(self.run_id)
        superseded, tables._published = tables._published, self.run_id
        if tables.prune and superseded in tables._written_here:
            delete_path(tables.spark, tables.store.run_path(superseded))
        return self.counts


def drain(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    schema: T.StructType,
    merge: Callable[[DataFrame, int], None],
    transform: Callable[[DataFrame], DataFrame] | None = None,
    output_mode: str = "append",
) -> None:
    """Merge the parquet files that have landed under ``source`` since the last call with this ``checkpoint``, then stop.

    The checkpoint keeps which files were merged and any streaming state, so calls may be stopped and repeated at any time.
    ``transform`` turns the landed rows into the streamed result (for example a stateful aggregation, with
    ``output_mode='update'``).
    """
    # Written as a pattern, the path may also be that of a single file, which a stream refuses otherwise.
    source = source.rstrip("/")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 64).parquet(f"{source[:-1]}[{source[-1]}]")
    if transform is not None:
        stream = transform(stream)
    writer = stream.writeStream.foreachBatch(merge).outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
