"""The raw-to-trusted build and the report build.

The trusted build writes eight tables in one run of a ``TableStore`` and
publishes them together:

1. rain bands are checked for overlap first, so a bad band table fails the
   job before anything is written;
2. ``clean_incidents`` and ``daily_weather`` are written and read back, which
   cuts the lineage: enrichment starts from the written tables instead of
   recomputing the cleaning and the weather roll-up;
3. the five prepared lookups are written; their observed row counts prove the
   bound behind broadcasting them;
4. ``enriched_incidents`` is written and its row count must equal the clean
   count, else the run fails unpublished;
5. the run is committed with all eight row counts (taken during the writes).

Re-running on the same input publishes identical tables; a run that stops
midway is never published and leaves the previous tables visible.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.functions import as_mm
from crashlake.operators import source_row_counts
from crashlake.operators.joins import LOOKUP_ROW_LIMIT, WEATHER_ROW_LIMIT
from crashlake.plans import enrichment, lookups, quality, reports
from crashlake.plans.context import Lake
from crashlake.schemas import FACT_PARTITION_COLUMNS, STORED_REPORTS, TRUSTED_TABLES
from crashlake.sources.catalog import register_tables
from crashlake.sources.sinks import gathered, write_table
from crashlake.sources.store import TableStore

PARTITIONED = {"clean_incidents", "enriched_incidents"}

COUNT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("rows", T.LongType(), False)]
)


class RowCountMismatchError(RuntimeError):
    """Enrichment changed the number of incident rows."""


# Independent table writes submitted at once; Spark runs their jobs side by side.
CONCURRENT_WRITES = 4


def write_tables_concurrently(jobs: dict[str, tuple[DataFrame, str, tuple]]) -> dict[str, int]:
    """Write independent tables as concurrent Spark jobs; returns rows written per table.

    Small lookup and report writes are dominated by per-job latency, so running
    them side by side (next to a large write) shortens the build without
    changing any table. The first failure is raised after all writes finish.
    """
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        futures = {name: pool.submit(write_table, df, path, list(by)) for name, (df, path, by) in jobs.items()}
        return {name: future.result() for name, future in futures.items()}


def _broadcast_within(df: DataFrame, rows: int, limit: int) -> DataFrame:
    return F.broadcast(df) if rows <= limit else df


def enriches_in_place(counts: dict[str, int]) -> bool:
    """Whether enrichment broadcasts all its other tables, so that clean rows stay in the tasks that read them."""
    limits = {"daily_weather": WEATHER_ROW_LIMIT} | dict.fromkeys(["rain_bands", "districts", "incident_types", "severities"], LOOKUP_ROW_LIMIT)
    return all(counts.get(table, limit + 1) <= limit for table, limit in limits.items())


def enrich_written(clean: DataFrame, written: dict[str, DataFrame], counts: dict[str, int]) -> DataFrame:
    """Enriched rows of ``clean`` from the written weather and lookup tables, each broadcast if its row count is known and small."""

    def joinable(table: str, limit: int = LOOKUP_ROW_LIMIT) -> DataFrame:
        return _broadcast_within(written[table], counts.get(table, limit + 1), limit)

    daily = written["daily_weather"].withColumn("rain_exact", as_mm("rain_mm"))
    days = enrichment.band_days(daily, joinable("rain_bands"))
    days = _broadcast_within(days, counts.get("daily_weather", WEATHER_ROW_LIMIT + 1), WEATHER_ROW_LIMIT)
    return enrichment.enrich_incidents(clean, days, joinable("districts"), joinable("incident_types"), joinable("severities"))


def write_trusted_tables(
    lake: Lake, store: TableStore, run_id: str, tables: list[str] | None = None, finished: dict[str, int] | None = None
) -> dict[str, int]:
    """Write the trusted tables of one run (all eight by default) without publishing them.

    ``finished`` has the row counts of tables that the run holds already; they are returned with those written.
    """
    wanted = TRUSTED_TABLES if tables is None else tables
    spark = lake.spark
    counts = dict(finished or {})

    def path(table: str) -> str:
        return store.table_path(run_id, table)

    lookups.assert_no_overlap(lookups.prepare_rain_bands(lake.table("rain_band_catalog"), check="none"))

    sources = {
        "clean_incidents": lambda: lake.clean,
        "daily_weather": lambda: lake.daily,
        "districts": lambda: lake.districts,
        "incident_types": lambda: lake.incident_types,
        "severities": lambda: lake.severities,
        "rain_bands": lambda: lookups.prepare_rain_bands(lake.table("rain_band_catalog"), check="none"),
        "day_parts": lambda: lake.day_parts,
    }
    independent = [t for t in TRUSTED_TABLES if t in wanted and t in sources]
    jobs = {t: (sources[t](), path(t), ()) for t in independent}
    if "clean_incidents" in jobs:
        jobs["clean_incidents"] = (lake.clean_by_month, path("clean_incidents"), FACT_PARTITION_COLUMNS)
    counts.update(write_tables_concurrently(jobs))

    if "enriched_incidents" in wanted:
        # With their schemas given, partitioned tables without a row can be read too.
        written = {t: spark.read.schema(table().schema).parquet(path(t)) for t, table in sources.items()}
        enriched = enrich_written(written["clean_incidents"], written, counts)
        if not enriches_in_place(counts):
            enriched = gathered(enriched, FACT_PARTITION_COLUMNS)
        counts["enriched_incidents"] = write_table(enriched, path("enriched_incidents"), FACT_PARTITION_COLUMNS)
        if "clean_incidents" in counts and counts["enriched_incidents"] != counts["clean_incidents"]:
            raise RowCountMismatchError(
                f"enriched rows {counts['enriched_incidents']} != clean rows {counts['clean_incidents']}"
            )
    return {t: counts[t] for t in TRUSTED_TABLES if t in counts}


def build_trusted(lake: Lake, store: TableStore) -> dict[str, int]:
    """Write all eight trusted tables in a fresh run and publish them together.

    The commit records a fingerprint of the input files (taken before they are
    read), so later jobs can tell whether the published run is current.
    """
    fingerprint = lake.source_fingerprint
    run_id = store.new_run_id()
    store.start(run_id, fingerprint)
    counts = write_trusted_tables(lake, store, run_id)
    store.commit(run_id, counts, fingerprint)
    return counts


def resume_trusted(lake: Lake, store: TableStore) -> dict[str, int]:
    """Finish and publish the newest run that stopped on these inputs, or build anew if there is none."""
    run_id = store.stopped_run(lake.source_fingerprint)
    if run_id is None:
        return build_trusted(lake, store)
    done = [t for t in TRUSTED_TABLES if store.finished(run_id, t)]
    if "clean_incidents" not in done:
        done = [t for t in done if t != "enriched_incidents"]
    held = source_row_counts({t: _written(lake, store.table_path(run_id, t), t) for t in done}) if done else {}
    counts = write_trusted_tables(lake, store, run_id, [t for t in TRUSTED_TABLES if t not in held], held)
    store.commit(run_id, counts, lake.source_fingerprint)
    return counts


def _written(lake: Lake, path: str, table: str) -> DataFrame:
    """A written table; a partitioned one without a row has no file to tell its columns."""
    return lake.spark.read.schema("incident_year int, incident_month int").parquet(path) if table in PARTITIONED else lake.spark.read.parquet(path)


def counts_frame(spark: SparkSession, counts: dict[str, int], name_col: str = "table_name") -> DataFrame:
    rows = [(name, int(n)) for name, n in counts.items()]
    return spark.createDataFrame(rows, COUNT_SCHEMA).withColumnRenamed("table_name", name_col)


def stored_reports(enriched: DataFrame) -> dict[str, DataFrame]:
    """The nine stored reports, in write order, each over the whole enriched table."""
    return {
        "incidents_by_year": reports.incidents_by_year(enriched),
        "incidents_by_district": reports.incidents_by_district(enriched),
        "injuries_by_district": reports.injuries_by_district(enriched),
        "incidents_by_rain_band": reports.incidents_by_rain_band(enriched),
        "heavy_rain_types": reports.heavy_rain_types(enriched),
        "incidents_by_severity": reports.incidents_by_severity(enriched),
        "rain_by_severity": reports.rain_by_severity(enriched),
        "busiest_days": reports.busiest_days(enriched),
        "quality_summary": quality.quality_summary(enriched),
    }


def build_reports(trusted: TableStore, report_store: TableStore) -> dict[str, int]:
    """Write the nine reports, in full, from the published enriched table, and publish them together.

    Reports are stored sorted as their order defines; a reader re-sorting by
    the same keys gets the same order back.
    """
    enriched = trusted.read("enriched_incidents")
    run_id = report_store.new_run_id()
    jobs = {name: (df.coalesce(1), report_store.table_path(run_id, name), ()) for name, df in stored_reports(enriched).items()}
    counts = write_tables_concurrently(jobs)
    report_store.commit(run_id, counts)
    return {n: counts[n] for n in STORED_REPORTS}


def register_trusted(spark: SparkSession, database: str, trusted: TableStore) -> dict[str, int]:
    """Register the published trusted tables in ``database``; returns row counts queried by name."""
    run_id = trusted.current_run()
    register_tables(spark, database, {t: trusted.table_path(run_id, t) for t in TRUSTED_TABLES})
    counted = None
    for table in TRUSTED_TABLES:
        q = spark.sql(f"SELECT '{table}' AS table_name, COUNT(*) AS rows FROM `{database}`.`{table}`")
        counted = q if counted is None else counted.unionByName(q)
    return {r["table_name"]: int(r["rows"]) for r in counted.collect()}
