"""Table layouts shared by the jobs: column lists, raw schemas and table names."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 text fields of one landed incident line, in file order.
INCIDENT_SOURCE_COLUMNS = [
    "report_id",
    "case_id",
    "time_raw",
    "time_alt_raw",
    "year_raw",
    "month_raw",
    "type_raw",
    "severity_raw",
    "road_layout",
    "district_id",
    "district_reported",
    "neighborhood",
    "parcel_code",
    "address",
    "address_coded",
    "location",
    "longitude",
    "latitude",
]

# Header text of the source incident file, field by field, in file order (the first and sixth
# headers are mis-encoded in the source: they stand for AÑO and DISEÑO).
SOURCE_HEADERS = [
    "AÃ‘O",
    "CBML",
    "CLASE_ACCIDENTE",
    "DIRECCION",
    "DIRECCION ENCASILLADA",
    "DISEÃ‘O",
    "EXPEDIENTE",
    "FECHA_ACCIDENTE",
    "FECHA_ACCIDENTES",
    "GRAVEDAD_ACCIDENTE",
    "MES",
    "NRO_RADICADO",
    "NUMCOMUNA",
    "BARRIO",
    "COMUNA",
    "LOCATION",
    "X",
    "Y",
]

# Library name of each source header field (X is longitude and Y latitude).
SOURCE_HEADER_NAMES = {
    "AÃ‘O": "year_raw",
    "CBML": "parcel_code",
    "CLASE_ACCIDENTE": "type_raw",
    "DIRECCION": "address",
    "DIRECCION ENCASILLADA": "address_coded",
    "DISEÃ‘O": "road_layout",
    "EXPEDIENTE": "case_id",
    "FECHA_ACCIDENTE": "time_raw",
    "FECHA_ACCIDENTES": "time_alt_raw",
    "GRAVEDAD_ACCIDENTE": "severity_raw",
    "MES": "month_raw",
    "NRO_RADICADO": "report_id",
    "NUMCOMUNA": "district_id",
    "BARRIO": "neighborhood",
    "COMUNA": "district_reported",
    "LOCATION": "location",
    "X": "longitude",
    "Y": "latitude",
}

# All-text schema of a landed incident file; load_date comes from the folder name.
RAW_INCIDENT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in INCIDENT_SOURCE_COLUMNS]
)

CLEAN_INCIDENT_COLUMNS = [
    "report_id",
    "case_id",
    "time_raw",
    "time_alt_raw",
    "year_raw",
    "month_raw",
    "type_raw",
    "severity_raw",
    "road_layout",
    "district_id",
    "district_reported",
    "neighborhood",
    "parcel_code",
    "address",
    "address_coded",
    "location",
    "longitude",
    "latitude",
    "load_date",
    "incident_ts",
    "incident_date",
    "incident_year",
    "incident_month",
    "type_original",
    "incident_type",
    "severity_original",
    "severity",
]

ENRICHED_COLUMNS = [
    "report_id",
    "case_id",
    "incident_date",
    "incident_ts",
    "type_original",
    "incident_type",
    "type_category",
    "risk_level",
    "severity_original",
    "severity",
    "severity_rank",
    "severity_description",
    "district_id",
    "district_name",
    "zone",
    "neighborhood",
    "address",
    "latitude",
    "longitude",
    "rain_mm",
    "precipitation_mm",
    "mean_hourly_rain_mm",
    "rainy_hours",
    "rain_band",
    "incident_year",
    "incident_month",
]

DAILY_WEATHER_COLUMNS = [
    "weather_date",
    "rain_mm",
    "precipitation_mm",
    "mean_hourly_rain_mm",
    "rainy_hours",
    "daylight_share",
]

# Partition columns of the two fact tables.
FACT_PARTITION_COLUMNS = ["incident_year", "incident_month"]

# Source header text of the two label columns; a line carrying it is a repeated header.
TYPE_HEADER_TOKEN = "CLASE_ACCIDENTE"
SEVERITY_HEADER_TOKEN = "GRAVEDAD_ACCIDENTE"

# The five lookup tables as landed (dated snapshots) and their id columns.
CATALOG_IDS = {
    "district_catalog": "district_id",
    "incident_type_catalog": "type_id",
    "severity_catalog": "severity_id",
    "rain_band_catalog": "band_id",
    "day_part_catalog": "part_id",
}

# The source system's lookup exports: file name -> lookup table and its columns in file order.
SOURCE_LOOKUP_FILES = {
    "comunas": ("district_catalog", "district_id int, district_name string, zone string"),
    "tipo_accidente": (
        "incident_type_catalog",
        "type_id int, spelling string, incident_type string, type_category string, risk_level string, is_valid int",
    ),
    "gravedad_accidente": (
        "severity_catalog",
        "severity_id int, spelling string, severity string, severity_rank int, severity_description string, is_valid int",
    ),
    "clasificacion_lluvia": ("rain_band_catalog", "band_id int, min_mm decimal(6,2), max_mm decimal(6,2), rain_band string"),
    "franjas_horarias": ("day_part_catalog", "part_id int, start_hour int, end_hour int, day_part string"),
}

# Non-id columns a catalog row must fill.
CATALOG_REQUIRED = {
    "district_catalog": ["district_name", "zone"],
    "incident_type_catalog": [],
    "severity_catalog": [],
    "rain_band_catalog": ["min_mm", "max_mm", "rain_band"],
    "day_part_catalog": ["start_hour", "end_hour", "day_part"],
}

# Tables written by the trusted build, in write order.
TRUSTED_TABLES = [
    "clean_incidents",
    "enriched_incidents",
    "daily_weather",
    "districts",
    "incident_types",
    "severities",
    "rain_bands",
    "day_parts",
]

# Reports stored by the report build, in write order.
STORED_REPORTS = [
    "incidents_by_year",
    "incidents_by_district",
    "injuries_by_district",
    "incidents_by_rain_band",
    "heavy_rain_types",
    "incidents_by_severity",
    "rain_by_severity",
    "busiest_days",
    "quality_summary",
]
