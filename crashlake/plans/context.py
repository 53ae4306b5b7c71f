"""Lazily built intermediate plans shared by the jobs of one run.

A ``Lake`` reads the input tables of one folder and exposes the clean,
daily, prepared and enriched DataFrames, each built at most once per run.
Building them runs no Spark job except small ones: one metadata count of the
join-side sources (the row bounds behind every broadcast) and, for reports,
a look at the commit log of published trusted runs (with a one-time build
when no run matches the current inputs).
"""

from __future__ import annotations

import functools
import hashlib
import os
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.functions import as_mm
from crashlake.operators import source_row_counts
from crashlake.operators.joins import LOOKUP_ROW_LIMIT, WEATHER_ROW_LIMIT
from crashlake.plans import cleaning, enrichment, lookups, weather
from crashlake.schemas import CLEAN_INCIDENT_COLUMNS, ENRICHED_COLUMNS
from crashlake.sources.areas import trusted_store
from crashlake.sources.store import files_fingerprint
from crashlake.sources.tables import input_path, read_input, scan_parquet

# Inputs the trusted build reads; their files fingerprint a published run.
TRUSTED_INPUTS = [
    "incident_reports",
    "weather_hours",
    "district_catalog",
    "incident_type_catalog",
    "severity_catalog",
    "rain_band_catalog",
    "day_part_catalog",
]


@functools.cache
def code_fingerprint() -> str:
    """A digest of this package's source (Python and SQL), so tables built by other code are not reused."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha256()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(folder, name), "rb") as handle:
                    digest.update(name.encode("utf-8"))
                    digest.update(handle.read())
    return digest.hexdigest()[:16]


class Lake:
    """Plans over the inputs of one folder.

    With ``reuse_published`` (the default) the clean and enriched incident
    tables are read from the published trusted run built from exactly these
    input files (checked by a metadata fingerprint); if there is none, the
    trusted build runs once and publishes it. Reports then scan the written
    enriched table, as a reporting job over a trusted zone does, instead of
    recomputing cleaning and enrichment per report.
    """

    def __init__(self, spark: SparkSession, data_dir: str, reuse_published: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.reuse_published = reuse_published
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """An input table, read (listed and its footer resolved) once per run."""
        if name not in self._tables:
            self._tables[name] = read_input(self.spark, self.data_dir, name)
        return self._tables[name]

    def with_incidents(self, rows: DataFrame) -> Lake:
        """The same inputs with other landed incident rows; its tables are computed, not taken from published runs."""
        other = Lake(self.spark, self.data_dir, reuse_published=False)
        other._tables = {**self._tables, "incident_reports": rows}
        return other

    @cached_property
    def raw_incidents(self) -> DataFrame:
        """Landed incident rows, as the files split them.

        Deduplication takes a partial top-1 of them before its only shuffle.
        """
        return self.table("incident_reports")

    @cached_property
    def clean(self) -> DataFrame:
        """Clean incidents computed from the landed rows."""
        return cleaning.clean_incidents(self.raw_incidents)

    @cached_property
    def clean_by_month(self) -> DataFrame:
        """The same rows, gathered to be written by month."""
        return cleaning.clean_incidents(self.raw_incidents, by_month=True)

    @cached_property
    def clean_table(self) -> DataFrame:
        """The clean incident table: published if reusable, else computed."""
        if self.reuse_published:
            return self.published("clean_incidents").select(*CLEAN_INCIDENT_COLUMNS)
        return self.clean

    @cached_property
    def clean_hours(self) -> DataFrame:
        return weather.clean_weather_hours(self.table("weather_hours"))

    @cached_property
    def daily_exact(self) -> DataFrame:
        return weather.daily_weather_exact(self.clean_hours)

    @cached_property
    def daily(self) -> DataFrame:
        return weather.daily_weather(self.clean_hours)

    @cached_property
    def districts(self) -> DataFrame:
        return lookups.prepare_districts(self.table("district_catalog"))

    @cached_property
    def incident_types(self) -> DataFrame:
        return lookups.prepare_incident_types(self.table("incident_type_catalog"))

    @cached_property
    def severities(self) -> DataFrame:
        return lookups.prepare_severities(self.table("severity_catalog"))

    @cached_property
    def rain_bands(self) -> DataFrame:
        return lookups.prepare_rain_bands(self.table("rain_band_catalog"))

    @cached_property
    def day_parts(self) -> DataFrame:
        return lookups.prepare_day_parts(self.table("day_part_catalog"))

    # Source table of each join-side table, and the row bound under which it is broadcast.
    _JOIN_SOURCES = {
        "districts": ("district_catalog", LOOKUP_ROW_LIMIT),
        "incident_types": ("incident_type_catalog", LOOKUP_ROW_LIMIT),
        "severities": ("severity_catalog", LOOKUP_ROW_LIMIT),
        "rain_bands": ("rain_band_catalog", LOOKUP_ROW_LIMIT),
        "day_parts": ("day_part_catalog", LOOKUP_ROW_LIMIT),
        "banded_days": ("weather_hours", WEATHER_ROW_LIMIT),
        "clean_hours": ("weather_hours", WEATHER_ROW_LIMIT),
    }

    @cached_property
    def bounded(self) -> dict[str, bool]:
        """Whether each join-side table has a proven row bound.

        Every join-side table is a filter, deduplication or grouping of its
        source, so the source's row count bounds it. One Spark job counts all
        the sources from parquet metadata.
        """
        sources = {t: self.table(t) for t, _ in self._JOIN_SOURCES.values()}
        counts = source_row_counts(sources)
        return {name: counts[t] <= limit for name, (t, limit) in self._JOIN_SOURCES.items()}

    def joinable(self, name: str) -> DataFrame:
        """A join-side table, marked for broadcast when its row bound is proven."""
        df = getattr(self, name)
        return F.broadcast(df) if self.bounded[name] else df

    @cached_property
    def banded_days(self) -> DataFrame:
        """Daily weather with its rain band: days x bands, once per day, not per incident."""
        return enrichment.band_days(self.daily_exact, self.joinable("rain_bands"))

    @cached_property
    def enriched(self) -> DataFrame:
        """The enriched incident table: published if reusable, else computed."""
        if self.reuse_published:
            return self.published("enriched_incidents").select(*ENRICHED_COLUMNS)
        return self.computed_enriched

    @cached_property
    def source_fingerprint(self) -> str:
        """Input files and the build code: a published run is reused only if both are unchanged."""
        inputs = files_fingerprint(self.spark, [input_path(self.data_dir, t) for t in TRUSTED_INPUTS])
        return f"{inputs}-{code_fingerprint()}"

    @cached_property
    def published_run(self) -> str:
        """The newest trusted run built from these exact inputs; built now if there is none."""
        from crashlake.plans import trusted

        store = trusted_store(self.spark, self.data_dir)
        run = store.newest_run_from(self.source_fingerprint)
        if run is None:
            trusted.build_trusted(Lake(self.spark, self.data_dir, reuse_published=False), store)
            run = store.newest_run_from(self.source_fingerprint)
        return run

    def ensure_published(self) -> str:
        """Make sure a trusted run built from the current inputs is published; returns its id."""
        return self.published_run

    @cached_property
    def published_counts(self) -> dict[str, int]:
        """Row counts recorded when the published run was written: proven bounds for broadcasting."""
        store = trusted_store(self.spark, self.data_dir)
        return {r["table_name"]: int(r["rows"]) for r in store.committed_counts(self.published_run).collect()}

    def published_lookup(self, table: str, limit: int = LOOKUP_ROW_LIMIT) -> DataFrame:
        """A published lookup, marked for broadcast when its recorded row count is within ``limit``."""
        df = self.published(table)
        return F.broadcast(df) if self.published_counts.get(table, limit + 1) <= limit else df

    @cached_property
    def report_days(self) -> DataFrame:
        """Weather days with their rain band, for reports: from the published run when reusable."""
        if not self.reuse_published:
            return self.banded_days
        daily = self.published("daily_weather").withColumn("rain_exact", as_mm("rain_mm"))
        return enrichment.band_days(daily, self.published_lookup("rain_bands"))

    @cached_property
    def report_day_parts(self) -> DataFrame:
        """Day parts for reports (broadcast behind a proven bound): published when reusable."""
        return self.published_lookup("day_parts") if self.reuse_published else self.joinable("day_parts")

    def published(self, table: str) -> DataFrame:
        """A table of the published trusted run (a partitioned table without rows has no files: it is computed)."""
        path = trusted_store(self.spark, self.data_dir).table_path(self.published_run, table)
        try:
            return scan_parquet(self.spark, path)
        except AnalysisException:
            if table == "clean_incidents":
                return self.clean
            if table == "enriched_incidents":
                return self.computed_enriched
            raise

    @cached_property
    def computed_enriched(self) -> DataFrame:
        return enrichment.enrich_incidents(
            self.clean,
            self.joinable("banded_days"),
            self.joinable("districts"),
            self.joinable("incident_types"),
            self.joinable("severities"),
        )

    def catalogs(self) -> dict[str, DataFrame]:
        return {
            name: self.table(name)
            for name in (
                "district_catalog",
                "incident_type_catalog",
                "severity_catalog",
                "rain_band_catalog",
                "day_part_catalog",
            )
        }
