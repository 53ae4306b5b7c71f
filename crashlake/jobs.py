"""Published jobs: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<table>.parquet``
(incident_reports, weather_hours, weather_payloads, the five ``*_catalog``
snapshot tables and district_updates). Every job reads those tables, or
tables Spark derives from them, and returns a DataFrame; jobs that write
(landing, builds, snapshots) write under the lake root of the session (see
``crashlake.session.lake_root``) and return what they wrote or read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.operators.joins import WEATHER_ROW_LIMIT, checked_broadcast
from crashlake.plans import (
    catalog_ops,
    cleaning,
    enrichment,
    final_counts,
    history,
    lookups,
    month_profile,
    places,
    quality,
    rain_before,
    rain_effect,
    reports,
    seed,
    trusted,
    weather,
)
from crashlake.plans.context import Lake, code_fingerprint
from crashlake.plans.refresh import TrustedRefresh
from crashlake.schemas import RAW_INCIDENT_SCHEMA, TRUSTED_TABLES
from crashlake.sources import catalog, snapshots, weather_archive
from crashlake.sources.areas import area, report_store, trusted_store
from crashlake.sources.monthly import MonthlyStore
from crashlake.sources.sinks import write_table
from crashlake.sources.store import TableStore
from crashlake.sources.tables import input_path
from crashlake.streaming.incidents import maintain_district_counts, maintain_incidents
from crashlake.streaming.weather import maintain_weather

# ---------------------------------------------------------------- cleaning


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, typed, one row per report across all loads (the published trusted table)."""
    return Lake(spark, data_dir).clean_table


def quarantine_incident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows rejected by cleaning, with the first reason; written as a table beside the clean one."""
    return write_and_read(spark, data_dir, "quarantine", cleaning.quarantine_incident_rows(Lake(spark, data_dir).raw_incidents))


def normalize_type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw incident-class spelling with its trimmed original and normalised label."""
    return cleaning.type_label_map(Lake(spark, data_dir).raw_incidents)


def normalize_severity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw severity spelling, mis-encoded ones included, with its trimmed original and normalised label."""
    return cleaning.severity_label_map(Lake(spark, data_dir).raw_incidents)


def parse_district_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw district code text with its integer code, or null where it is not a number."""
    return cleaning.district_code_map(Lake(spark, data_dir).raw_incidents)


def parse_incident_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw incident time text with its wall-clock timestamp, or null where no accepted layout fits."""
    return cleaning.incident_time_map(Lake(spark, data_dir).raw_incidents)


def load_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct report ids per load and incident month, exposing late and re-sent rows."""
    return cleaning.load_arrival_profile(Lake(spark, data_dir).raw_incidents)


def report_id_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids landed in more than one load, with how many distinct row versions arrived."""
    return cleaning.report_id_revisions(Lake(spark, data_dir).raw_incidents)


# ---------------------------------------------------------------- weather


def clean_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean reading per local hour, copies and second spellings of an hour merged."""
    return Lake(spark, data_dir).clean_hours


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day: exact rain and precipitation totals, mean hourly rain, rainy hours, daylight share; written as a table."""
    return write_and_read(spark, data_dir, "daily_weather", Lake(spark, data_dir).daily)


def duplicate_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours delivered more than once, with how many spellings and distinct value sets they came in."""
    return weather.duplicate_weather_hours(Lake(spark, data_dir).table("weather_hours"))


def weather_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean hours, days and hours without rain values per calendar month."""
    return weather.weather_coverage_by_month(Lake(spark, data_dir).clean_hours)


# ---------------------------------------------------------------- lookups


def prepare_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district lookup from its latest snapshot: one row per code, names and zones upper-trimmed."""
    return write_and_read(spark, data_dir, "districts", Lake(spark, data_dir).districts)


def prepare_incident_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident-class lookup from its latest snapshot: one row per normalised class."""
    return write_and_read(spark, data_dir, "incident_types", Lake(spark, data_dir).incident_types)


def prepare_severities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The severity lookup from its latest snapshot: one row per normalised severity."""
    return write_and_read(spark, data_dir, "severities", Lake(spark, data_dir).severities)


def prepare_rain_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rain bands of the latest snapshot; any job reading them fails if two bands overlap."""
    return write_and_read(spark, data_dir, "rain_bands", Lake(spark, data_dir).rain_bands)


def prepare_day_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day-part lookup from its latest snapshot: one row per part with its inclusive hours."""
    return write_and_read(spark, data_dir, "day_parts", Lake(spark, data_dir).day_parts)


def list_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit listing of the prepared districts in code order."""
    return lookups.list_districts(Lake(spark, data_dir).districts)


def list_rain_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit listing of the prepared rain bands by lower bound."""
    return lookups.list_rain_bands(Lake(spark, data_dir).rain_bands)


def list_valid_incident_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit listing of the valid incident-class rows as stored, by id."""
    return lookups.list_valid_incident_types(Lake(spark, data_dir).table("incident_type_catalog"))


def list_valid_severities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit listing of the valid severity rows as stored, by rank."""
    return lookups.list_valid_severities(Lake(spark, data_dir).table("severity_catalog"))


def catalog_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each lookup's latest snapshot, stacked into one audit table."""
    return lookups.catalog_row_counts(Lake(spark, data_dir).catalogs())


def check_catalog_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key and required-column violations of every lookup snapshot."""
    return lookups.check_catalog_constraints(Lake(spark, data_dir).catalogs())


def rain_band_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain bands added or removed between the two newest snapshots."""
    return lookups.rain_band_changes(Lake(spark, data_dir).table("rain_band_catalog"))


# ---------------------------------------------------------------- enrichment


def enrich_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean incident with the day's weather, rain band, district, class and severity attributes."""
    return Lake(spark, data_dir).enriched


def incident_hour_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched incident with the weather of the clock hour it happened in."""
    lake = Lake(spark, data_dir)
    return enrichment.incident_hour_weather(lake.enriched, lake.joinable("clean_hours"))


def preview_enriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten enriched rows, all columns, as a sanity check."""
    return reports.preview(Lake(spark, data_dir).enriched)


# ---------------------------------------------------------------- reports


def incidents_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per year, most first."""
    return reports.incidents_by_year(Lake(spark, data_dir).enriched)


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per year in calendar order (dashboard feed)."""
    return reports.yearly_trend(incidents_by_year(spark, data_dir))


def incidents_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per district code with name and zone, unmatched and null codes kept, most first."""
    return reports.incidents_by_district(Lake(spark, data_dir).enriched)


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 district groups with most incidents, missing names and zones labelled."""
    return reports.top_districts(Lake(spark, data_dir).enriched)


def injuries_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents with injured people per district code, name and zone."""
    return reports.injuries_by_district(Lake(spark, data_dir).enriched)


def top_injury_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 district groups with most injury incidents, missing names and zones labelled."""
    return reports.top_injury_districts(Lake(spark, data_dir).enriched)


def district_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 15 rows of the district report, a missing name labelled (dashboard feed)."""
    return reports.district_leaderboard(incidents_by_district(spark, data_dir))


def incidents_by_rain_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per daily rain band, incidents without weather labelled."""
    return reports.incidents_by_rain_band(Lake(spark, data_dir).enriched)


def heavy_rain_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents on heavy-rain days per incident class and category."""
    return reports.heavy_rain_types(Lake(spark, data_dir).enriched)


def top_heavy_rain_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 incident classes most frequent on heavy-rain days, a missing category labelled."""
    return reports.top_heavy_rain_types(Lake(spark, data_dir).enriched)


def incidents_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per normalised severity, labels missing from the lookup kept."""
    return reports.incidents_by_severity(Lake(spark, data_dir).enriched)


def rain_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per severity: incidents, mean daily rain and mean rainy hours of their days, weighted by incident."""
    return reports.rain_by_severity(Lake(spark, data_dir).enriched)


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per day with that day's band, rain total and rainy hours, busiest first."""
    return reports.busiest_days(Lake(spark, data_dir).enriched)


def severity_by_rain_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per rain band and severity, to show whether rain goes with worse outcomes."""
    return reports.severity_by_rain_band(Lake(spark, data_dir).enriched)


def severity_share_by_rain_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each severity within each rain band."""
    return reports.severity_share_by_rain_band(Lake(spark, data_dir).enriched)


def monthly_incidents_by_rain_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per year, month and rain band."""
    return reports.monthly_incidents_by_rain_band(Lake(spark, data_dir).enriched)


def daily_rate_by_rain_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per weather day in each band, so rainy and dry days compare fairly."""
    lake = Lake(spark, data_dir)
    return reports.daily_rate_by_rain_band(lake.report_days, lake.enriched)


def top_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 neighbourhoods with most incidents."""
    return reports.top_neighborhoods(Lake(spark, data_dir).enriched)


def incidents_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per zone of the city, incidents without a zone kept."""
    return reports.incidents_by_zone(Lake(spark, data_dir).enriched)


def incidents_by_type_and_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per normalised class and severity."""
    return reports.incidents_by_type_and_severity(Lake(spark, data_dir).enriched)


def district_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per district code and year, to show each district's trend."""
    return reports.district_year_trend(Lake(spark, data_dir).enriched)


def incidents_by_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per part of the day of their hour."""
    lake = Lake(spark, data_dir)
    return reports.incidents_by_day_part(enrichment.label_day_parts(lake.enriched, lake.report_day_parts))


def incidents_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per ISO day of the week, Monday first."""
    return reports.incidents_by_weekday(Lake(spark, data_dir).enriched)


def risk_level_by_rain_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per incident-class risk level and rain band."""
    return reports.risk_level_by_rain_band(Lake(spark, data_dir).enriched)


def incidents_by_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonality: incidents per calendar month over all years."""
    return reports.incidents_by_calendar_month(Lake(spark, data_dir).enriched)


def rain_share_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: incidents, those on rainy days and their share."""
    return reports.rain_share_by_district(Lake(spark, data_dir).enriched)


def hourly_rain_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per clock hour and whether that hour had rain."""
    return reports.hourly_rain_incidents(incident_hour_weather(spark, data_dir))


# ---------------------------------------------------------------- quality


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of data-quality counts over the enriched incidents."""
    return write_and_read(spark, data_dir, "quality_summary", quality.quality_summary(Lake(spark, data_dir).enriched))


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total incidents, incidents without weather and without a catalogued district (dashboard feed)."""
    return quality.headline_metrics(quality.quality_summary(Lake(spark, data_dir).enriched))


def impossible_rain_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days claiming more than 24 rainy hours; empty when hourly copies were merged."""
    return quality.impossible_rain_hours(Lake(spark, data_dir).enriched)


def duplicate_report_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids still seen more than once in the enriched table (at most 50); empty after cleaning."""
    return quality.duplicate_report_ids(Lake(spark, data_dir).enriched)


def unmatched_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per district code that found no district."""
    return quality.unmatched_districts(Lake(spark, data_dir).enriched)


def missing_weather_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per year lacking any daily weather attribute."""
    return quality.missing_weather_by_year(Lake(spark, data_dir).enriched)


def unmatched_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised classes and severities unknown to the lookups, with their counts."""
    return quality.unmatched_labels(Lake(spark, data_dir).enriched)


# ---------------------------------------------------------------- versions and places


def build_incident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every report with its period of validity, written as a table."""
    return write_and_read(spark, data_dir, "incident_history", history.incident_history(Lake(spark, data_dir).raw_incidents))


def resolve_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incident with a stable neighbourhood name by its cadastral code; the names are written as a table."""
    clean = Lake(spark, data_dir).clean_table
    names = write_and_read(spark, data_dir, "neighborhood_names", places.neighborhood_names(clean))
    return places.resolve_neighborhoods(clean, names)


def incident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cells of a thousandth of a degree, scored by how far their surroundings exceed the average."""
    return places.incident_hotspots(Lake(spark, data_dir).clean_table)


def find_double_filed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of incidents at most 30 minutes and 100 metres apart: probably one incident filed twice."""
    return places.double_filed_incidents(Lake(spark, data_dir).clean_table)


def locate_missing_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents with a missing or unknown district code, with the district of the nearest incident that has a known one."""
    lake = Lake(spark, data_dir)
    districts = lake.published_lookup("districts")
    known = write_and_read(spark, data_dir, "district_places", places.district_places(lake.clean_table, districts))
    return places.locate_missing_districts(lake.clean_table, districts, known)


def last_rain_before_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incident with the latest rain reading before it and when it last rained."""
    lake = Lake(spark, data_dir)
    days = rain_before.reading_days(lake.clean_hours, lake.clean_table)
    return rain_before.last_rain_before_incident(lake.clean_table, checked_broadcast(days, WEATHER_ROW_LIMIT))


def nearest_station_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incident with its day's rain at the nearest rain gauge that worked on that day."""
    lake = Lake(spark, data_dir)
    days = rain_before.station_days(lake.table("weather_stations"), lake.table("station_hours"), lake.published_lookup("rain_bands"))
    return rain_before.nearest_station_rain(lake.clean_table, checked_broadcast(days))


def approximate_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, distinct reports and rain quantiles per incident month, from summaries stored for each load."""
    lake = Lake(spark, data_dir)
    summaries = month_profile.update_summaries(lake.raw_incidents, area(spark, data_dir, f"load_summaries/{code_fingerprint()}"))
    return month_profile.month_profile(summaries, lake.daily)


def estimate_final_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents delivered so far for each quarter, and how many to expect once all late reports are in."""
    raw = Lake(spark, data_dir).raw_incidents
    deliveries = write_and_read(spark, data_dir, "first_deliveries", final_counts.first_deliveries(raw))
    loads = [r[0] for r in raw.select("load_date").distinct().collect()]
    return final_counts.estimate_final_counts(deliveries, loads)


def rain_effect_on_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rain band, daily incidents relative to dry days with season and weekday allowed for, and the interval of that ratio."""
    lake = Lake(spark, data_dir)
    return rain_effect.rain_effect(lake.report_days, lake.clean_table)


# ---------------------------------------------------------------- weather archive


def validate_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of every archive response: list lengths, expected hours, nulls, and which fetch counts."""
    return weather_archive.validate_payloads(Lake(spark, data_dir).table("weather_payloads"))


def ingest_weather_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the counted archive responses, land them one folder per year and read them back."""
    rows = weather_archive.flatten_payloads(Lake(spark, data_dir).table("weather_payloads"))
    path = area(spark, data_dir, "weather_archive")
    weather_archive.land_weather_by_year(rows, path)
    return weather_archive.scan_weather_csv(spark, path)


# ---------------------------------------------------------------- landing


def land_incident_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the incident rows as one text snapshot per load date and read every load back."""
    raw = Lake(spark, data_dir).raw_incidents
    root = area(spark, data_dir, "landing")
    snapshots.land_snapshot(raw, root, "incident_reports")
    return snapshots.read_snapshots(spark, root, "incident_reports", RAW_INCIDENT_SCHEMA)


def land_catalog_snapshots(spark: SparkSession, data_dir: str, landing_date: str | None = None) -> DataFrame:
    """Land the latest rows of each lookup as a text snapshot dated ``landing_date``.

    The landing date defaults to the newest snapshot date among the catalogs.
    Returns the rows counted back from the landed folders.
    """
    lake = Lake(spark, data_dir)
    catalogs = lake.catalogs()
    date = landing_date or catalog_ops.newest_snapshot_date(catalogs)
    root = area(spark, data_dir, "catalog_landing")
    landed = {}
    for name, df in catalogs.items():
        rows = lookups.latest_snapshot(df).drop("load_date").withColumn("load_date", F.to_date(F.lit(date)))
        snapshots.land_snapshot(rows, root, name, require_rows=False)
        back = snapshots.read_snapshots(spark, root, name, snapshots.schema_of(df))
        landed[name] = back.filter(F.col("load_date") == F.to_date(F.lit(date)))
    return catalog_ops.landed_counts(landed)


def upsert_districts(spark: SparkSession, data_dir: str, snapshot_date: str | None = None) -> DataFrame:
    """Apply the district update batch and write the result as a new district snapshot.

    Returns the new snapshot as read back. The snapshot date defaults to the
    day of the newest change, or the day after the target snapshot if later.
    """
    lake = Lake(spark, data_dir)
    catalog, updates = lake.table("district_catalog"), lake.table("district_updates")
    result = lookups.upsert_districts(catalog, updates)
    date = snapshot_date or catalog_ops.upsert_snapshot_date(catalog, updates)
    root = area(spark, data_dir, "district_upserts")
    catalog_ops.mirror_snapshots(catalog, root, "district_catalog")
    snapshots.land_snapshot(result.withColumn("load_date", F.to_date(F.lit(date))), root, "district_catalog")
    back = snapshots.read_snapshots(spark, root, "district_catalog", snapshots.schema_of(catalog))
    return back.where(F.col("load_date") == F.to_date(F.lit(date))).select("district_id", "district_name", "zone")


def reload_rain_bands(spark: SparkSession, data_dir: str, reload_date: str | None = None) -> DataFrame:
    """Write the latest band rows as a complete new snapshot and return it as read back."""
    lake = Lake(spark, data_dir)
    catalog = lake.table("rain_band_catalog")
    batch = lookups.latest_snapshot(catalog).drop("load_date")
    date = reload_date or catalog_ops.next_snapshot_date(catalog)
    root = area(spark, data_dir, "rain_band_reloads")
    catalog_ops.mirror_snapshots(catalog, root, "rain_band_catalog")
    snapshots.land_snapshot(batch.withColumn("load_date", F.to_date(F.lit(date))), root, "rain_band_catalog")
    back = snapshots.read_snapshots(spark, root, "rain_band_catalog", snapshots.schema_of(catalog))
    return back.where(F.col("load_date") == F.to_date(F.lit(date))).select("band_id", "min_mm", "max_mm", "rain_band")


def seed_catalogs(spark: SparkSession, data_dir: str, seed_date: str | None = None) -> DataFrame:
    """Recreate the five lookups from the fixed seed rows as a new snapshot after the stored ones.

    Returns one row per table: the seed snapshot date, the rows seeded, and the
    rows of the stored latest snapshot it supersedes.
    """
    lake = Lake(spark, data_dir)
    catalogs = lake.catalogs()
    date = seed_date or catalog_ops.next_snapshot_date(*catalogs.values())
    root = area(spark, data_dir, "seeded_catalogs")
    seeded = {}
    for name, df in catalogs.items():
        catalog_ops.mirror_snapshots(df, root, name)
        rows = seed.seed_table(spark, name).withColumn("load_date", F.to_date(F.lit(date)))
        snapshots.land_snapshot(rows, root, name)
        back = snapshots.read_snapshots(spark, root, name, snapshots.schema_of(df))
        seeded[name] = back.filter(F.col("load_date") == F.to_date(F.lit(date)))
    return catalog_ops.seed_summary(seeded, catalogs)


# ---------------------------------------------------------------- trusted build and reports


def build_trusted_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw-to-trusted build; one row per written table with its row count."""
    counts = trusted.build_trusted(Lake(spark, data_dir), trusted_store(spark, data_dir))
    return trusted.counts_frame(spark, counts)


def trusted_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control totals of the clean, enriched and daily weather tables, as recorded when the current run wrote them."""
    counts = Lake(spark, data_dir).published_counts
    row = [(counts["clean_incidents"], counts["enriched_incidents"], counts["daily_weather"])]
    return spark.createDataFrame(row, "clean_rows bigint, enriched_rows bigint, daily_weather_rows bigint")


def resume_trusted_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish the newest trusted build that stopped before it was published; without one, build anew.

    Tables that the stopped run finished are kept, half-written ones are replaced whole. Readers see the run only when all its
    tables are there.
    """
    counts = trusted.resume_trusted(Lake(spark, data_dir, reuse_published=False), trusted_store(spark, data_dir))
    return trusted.counts_frame(spark, counts)


def refresh_trusted_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the trusted tables up to date with the newest load, writing only the months it changes.

    The tables of all earlier loads are built first if there are none. One row per month with its clean rows before
    and after the load; running again without a new load returns the same rows and writes nothing.
    """
    return TrustedRefresh(Lake(spark, data_dir), MonthlyStore(spark, area(spark, data_dir, "refreshed"))).run()


def register_trusted_tables(spark: SparkSession, data_dir: str, database: str = "crashlake_trusted") -> DataFrame:
    """Register the published trusted tables in ``database`` (building them first if none are published)."""
    counts = trusted.register_trusted(spark, database, ensure_trusted(spark, data_dir))
    rows = [(database, t, counts[t]) for t in counts]
    return spark.createDataFrame(rows, "database string, table_name string, rows bigint")


def describe_trusted_tables(spark: SparkSession, data_dir: str, database: str = "crashlake_trusted") -> DataFrame:
    """Columns, SQL types and partition flags of the registered trusted tables."""
    trusted.register_trusted(spark, database, ensure_trusted(spark, data_dir))
    return catalog.describe_tables(spark, database, TRUSTED_TABLES)


def build_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine stored reports from the published enriched table; one row per report."""
    counts = trusted.build_reports(ensure_trusted(spark, data_dir), report_store(spark, data_dir))
    return trusted.counts_frame(spark, counts, "report_name")


def run_end_to_end(spark: SparkSession, data_dir: str, database: str = "crashlake_trusted") -> DataFrame:
    """Build the trusted tables, register them, write the reports; every written table with its row count."""
    built = trusted.build_trusted(Lake(spark, data_dir), trusted_store(spark, data_dir))
    store = ensure_trusted(spark, data_dir)
    trusted.register_trusted(spark, database, store)
    written = trusted.build_reports(store, report_store(spark, data_dir))
    rows = [("trusted", t, n) for t, n in built.items()] + [("report", t, n) for t, n in written.items()]
    return spark.createDataFrame(rows, "stage string, table_name string, rows bigint")


# ---------------------------------------------------------------- streaming


def stream_incident_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the clean incident table up to date with the incident files landed since the last run.

    The job reads the incident table as a stream and stops when it has merged what is there. Its checkpoint stays with the input,
    so the next run, also after a failure, goes on where this one ended.
    """
    return maintain_incidents(spark, input_path(data_dir, "incident_reports"), area(spark, data_dir, "streams/incident_loads"))


def stream_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the incident counts per district up to date with newly landed incident files, each report counted once."""
    districts = Lake(spark, data_dir).joinable("districts")
    return maintain_district_counts(spark, input_path(data_dir, "incident_reports"), area(spark, data_dir, "streams/district_counts"), districts)


def stream_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring daily weather up to date with newly landed hourly readings, which may come late, twice and in any order."""
    return maintain_weather(spark, input_path(data_dir, "weather_hours"), area(spark, data_dir, "streams/weather_hours"))


# ---------------------------------------------------------------- where jobs write


def write_and_read(spark: SparkSession, data_dir: str, table: str, rows: DataFrame) -> DataFrame:
    """Publish ``rows`` as a new run of a table of its own and return that run as read back."""
    root = area(spark, data_dir, f"tables/{table}")
    run_id = TableStore.new_run_id()
    store = TableStore(spark, root, run_id)
    store.commit(run_id, {table: write_table(rows, store.table_path(run_id, table))})
    return store.read(table)


def ensure_trusted(spark: SparkSession, data_dir: str) -> TableStore:
    """The trusted store for ``data_dir``, fixed to the published run built from the current inputs."""
    run_id = Lake(spark, data_dir).ensure_published()
    return TableStore(spark, trusted_store(spark, data_dir).root, run_id)
