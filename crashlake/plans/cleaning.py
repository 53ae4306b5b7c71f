"""Incident cleaning: label rules, strict parsing and cross-load deduplication.

The steps, in order: drop rows missing a label, drop repeated header lines,
parse the incident time and drop undated rows, then keep one row per report.
Deduplication compares the raw source fields, so it runs before any field is
rewritten; the rewrites then touch only the surviving rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.functions import (
    is_blank,
    normalize_incident_type,
    normalize_severity,
    normalize_text,
    parse_degrees,
    parse_district_code,
    parse_incident_time,
    trim_spaces,
)
from crashlake.operators import expand_counts, keep_first, rename_columns, split_repeated
from crashlake.schemas import (
    CLEAN_INCIDENT_COLUMNS,
    FACT_PARTITION_COLUMNS,
    INCIDENT_SOURCE_COLUMNS,
    SOURCE_HEADER_NAMES,
    SEVERITY_HEADER_TOKEN,
    TYPE_HEADER_TOKEN,
)
from crashlake.sources.sinks import gathered

# Reasons a landed row does not reach the clean table, in the order they are tested.
MISSING_LABEL = "MISSING_LABEL"
REPEATED_HEADER = "REPEATED_HEADER"
BAD_TIME = "BAD_TIME"
SUPERSEDED = "SUPERSEDED"


def from_source_headers(df: DataFrame) -> DataFrame:
    """Landed rows read with the source file's header names, renamed to the library's field names
    and put in source-field order (a ``load_date`` column is kept last)."""
    renamed = rename_columns(df, SOURCE_HEADER_NAMES)
    extra = ["load_date"] if "load_date" in renamed.columns else []
    return renamed.select(*INCIDENT_SOURCE_COLUMNS, *extra)


def missing_label() -> Column:
    return F.col("type_raw").isNull() | F.col("severity_raw").isNull()


def repeated_header() -> Column:
    return (normalize_text("type_raw") == F.lit(TYPE_HEADER_TOKEN)) | (
        normalize_text("severity_raw") == F.lit(SEVERITY_HEADER_TOKEN)
    )


def rejection_reason(ts: Column) -> Column:
    """First cleaning rule a row fails, or null when it passes all three."""
    return (
        F.when(missing_label(), F.lit(MISSING_LABEL))
        .when(repeated_header(), F.lit(REPEATED_HEADER))
        .when(ts.isNull(), F.lit(BAD_TIME))
    )


def report_key() -> list[Column]:
    """Deduplication key: the report id as stored; rows with a null or blank id
    are additionally keyed by all their other source fields, so they merge only
    with exact copies (and do not all fall into one task).

    A hash stands in front: sorting by it rarely has to compare the ids, which begin alike."""
    others = F.when(is_blank("report_id"), F.struct(*(c for c in INCIDENT_SOURCE_COLUMNS if c != "report_id")))
    return [F.xxhash64("report_id", others), F.col("report_id"), others]


def collapsed_report_key() -> list[Column]:
    """Key that merges every null id into one report, as a plain drop-duplicates on the id does."""
    return [F.col("report_id")]


def report_sign() -> Column:
    """The report id, with all null and blank ones taken as one: rows of one report have one sign."""
    return F.when(is_blank("report_id"), F.lit("")).otherwise(F.col("report_id"))


def report_order() -> list[Column]:
    """Winner of a key: the latest load, then the smallest row in source-field order, nulls last."""
    return [F.col("load_date").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in INCIDENT_SOURCE_COLUMNS]


def valid_incident_rows(raw: DataFrame) -> DataFrame:
    """Rows that pass the three row rules, with ``incident_ts`` parsed; not yet deduplicated."""
    staged = raw.select(*INCIDENT_SOURCE_COLUMNS, "load_date", parse_incident_time("time_raw").alias("incident_ts"))
    return staged.filter(~missing_label()).filter(~repeated_header()).filter(F.col("incident_ts").isNotNull())


def report_winners(valid: DataFrame, landed: DataFrame, keys: list[Column] | None = None) -> DataFrame:
    """The winning row of each report among ``valid`` rows; ``landed`` are the rows they were taken from.

    Most reports are delivered once. Their rows win where they are, and only the others are compared.
    """
    rivals, single = split_repeated(valid, landed, report_sign())
    return single.unionByName(keep_first(rivals, keys or report_key(), report_order()))


def finish_clean_rows(deduped: DataFrame) -> DataFrame:
    """Typed and normalised columns of the clean table, computed on deduplicated rows."""
    return deduped.select(
        "report_id",
        "case_id",
        "time_raw",
        "time_alt_raw",
        "year_raw",
        "month_raw",
        "type_raw",
        "severity_raw",
        "road_layout",
        parse_district_code("district_id").alias("district_id"),
        normalize_text("district_reported").alias("district_reported"),
        normalize_text("neighborhood").alias("neighborhood"),
        "parcel_code",
        "address",
        "address_coded",
        "location",
        parse_degrees("longitude").alias("longitude"),
        parse_degrees("latitude").alias("latitude"),
        "load_date",
        "incident_ts",
        F.to_date("incident_ts").alias("incident_date"),
        F.year("incident_ts").alias("incident_year"),
        F.month("incident_ts").alias("incident_month"),
        trim_spaces("type_raw").alias("type_original"),
        normalize_incident_type("type_raw").alias("incident_type"),
        trim_spaces("severity_raw").alias("severity_original"),
        normalize_severity("severity_raw").alias("severity"),
    )


def clean_incidents(raw: DataFrame, null_keys: str = "keep", by_month: bool = False) -> DataFrame:
    """One clean row per report across all loads.

    ``null_keys='keep'`` merges rows with a null or blank id only when all 18
    source fields match; ``'collapse'`` merges all null ids into one row.
    ``by_month`` gathers the rows for a table partitioned by month, before
    columns derived from others make them wider.
    """
    keys = report_key() if null_keys == "keep" else collapsed_report_key()
    deduped = report_winners(valid_incident_rows(raw), raw, keys)
    if by_month:
        months = {"incident_year": F.year("incident_ts"), "incident_month": F.month("incident_ts")}
        deduped = gathered(deduped.withColumns(months), FACT_PARTITION_COLUMNS)
    return finish_clean_rows(deduped).select(*CLEAN_INCIDENT_COLUMNS)


def quarantine_incident_rows(raw: DataFrame) -> DataFrame:
    """Every landed row that cleaning rejects, with the first reason that applies.

    Rows failing a rule are tagged in a single pass. A valid row is superseded
    only by another of its report, so rows of reports delivered once are left
    out. For the others every shuffle is skew-safe, even if one report id or one
    group of exact copies holds a third of all rows:

    1. valid rows fold into groups of exact copies (a partial aggregate);
    2. the winning group of each report key is found with ``keep_first``
       (a partial top-1 before its shuffle);
    3. groups and winners meet in one more aggregate keyed by the full row,
       which marks the winning group;
    4. every copy but the winner is re-emitted as SUPERSEDED with a chunked
       expansion that spreads a huge group over many tasks.
    """
    source = [*INCIDENT_SOURCE_COLUMNS, "load_date"]
    tagged = raw.select(*source, rejection_reason(parse_incident_time("time_raw")).alias("reason"))
    rejected = tagged.filter(F.col("reason").isNotNull())

    rivals, _ = split_repeated(tagged.filter(F.col("reason").isNull()), raw, report_sign())
    copies = rivals.groupBy(*source).agg(F.count(F.lit(1)).alias("_copies"))
    winners = keep_first(copies, report_key(), report_order())
    marked = (
        copies.withColumn("_won", F.lit(0))
        .unionByName(winners.withColumn("_copies", F.lit(0).cast("long")).withColumn("_won", F.lit(1)))
        .groupBy(*source)
        .agg(F.sum("_copies").alias("_copies"), F.max("_won").alias("_won"))
    )
    superseded_counts = marked.select(*source, (F.col("_copies") - F.col("_won")).alias("_superseded"))
    superseded = expand_counts(superseded_counts, "_superseded").withColumn("reason", F.lit(SUPERSEDED))
    return rejected.unionByName(superseded).select(*source, "reason")


def row_digest() -> Column:
    """128 bits that tell apart rows with different source fields.

    Spark's hash skips nulls, so where they stand is hashed as well.
    """
    nulls = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in INCIDENT_SOURCE_COLUMNS))
    return F.struct(F.xxhash64(nulls, *INCIDENT_SOURCE_COLUMNS).alias("a"), F.xxhash64(F.lit(1), nulls, *INCIDENT_SOURCE_COLUMNS).alias("b"))


def type_label_map(raw: DataFrame) -> DataFrame:
    """Each distinct non-null raw class spelling with its trimmed original and normalised label."""
    spellings = raw.select("type_raw").filter(F.col("type_raw").isNotNull()).distinct()
    return spellings.select(
        "type_raw",
        trim_spaces("type_raw").alias("type_original"),
        normalize_incident_type("type_raw").alias("incident_type"),
    )


def severity_label_map(raw: DataFrame) -> DataFrame:
    """Each distinct non-null raw severity spelling with its trimmed original and normalised label."""
    spellings = raw.select("severity_raw").filter(F.col("severity_raw").isNotNull()).distinct()
    return spellings.select(
        "severity_raw",
        trim_spaces("severity_raw").alias("severity_original"),
        normalize_severity("severity_raw").alias("severity"),
    )


def district_code_map(raw: DataFrame) -> DataFrame:
    """Each distinct district code text (null included) with its integer code."""
    texts = raw.select(F.col("district_id").alias("district_raw")).distinct()
    return texts.select("district_raw", parse_district_code("district_raw").alias("district_code"))


def incident_time_map(raw: DataFrame) -> DataFrame:
    """Each distinct non-null incident time text with its parsed wall-clock timestamp."""
    texts = raw.select("time_raw").filter(F.col("time_raw").isNotNull()).distinct()
    return texts.select("time_raw", parse_incident_time("time_raw").alias("incident_ts"))


def load_arrival_profile(raw: DataFrame) -> DataFrame:
    """Rows and distinct report ids per load and incident month, before deduplication.

    Rows are first counted per (load, month, id) and then rolled up, two
    partial aggregates, so a heavily repeated id never concentrates raw rows.
    """
    valid = valid_incident_rows(raw)
    per_id = valid.groupBy(
        "load_date",
        F.year("incident_ts").alias("incident_year"),
        F.month("incident_ts").alias("incident_month"),
        F.when(~is_blank("report_id"), F.col("report_id")).alias("_id"),
    ).agg(F.count(F.lit(1)).alias("_rows"))
    return per_id.groupBy("load_date", "incident_year", "incident_month").agg(
        F.sum("_rows").cast("long").alias("rows"), F.count("_id").alias("distinct_ids")
    )


def report_id_revisions(raw: DataFrame) -> DataFrame:
    """Report ids landed in more than one load, with how many distinct row versions arrived.

    Versions are distinct combinations of the 18 source fields. Only a digest
    of them is shuffled, and each once per map task, before they are counted
    per id, so a heavily repeated id never carries its raw rows through one task.
    """
    ids = raw.filter(~is_blank("report_id"))
    per_version = ids.select("report_id", row_digest().alias("version")).distinct()
    per_load = ids.select("report_id", "load_date").distinct()
    loads = per_load.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("load_date").alias("first_load"),
        F.max("load_date").alias("last_load"),
    )
    versions = per_version.groupBy("report_id").agg(F.count(F.lit(1)).alias("versions"))
    return (
        loads.filter(F.col("loads") > 1)
        .join(versions, "report_id", "inner")
        .select("report_id", "loads", "versions", "first_load", "last_load")
    )
