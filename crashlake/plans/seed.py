"""The fixed seed rows of the five lookup tables, as the project's setup script inserts them.

Ids follow insertion order (the setup script generates them); validity
defaults to 1. These values are data, kept exactly as the setup script has
them, including the corregimiento codes 50 to 90.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

# District code, name and zone: 16 urban districts, then the 5 corregimientos.
DISTRICT_SEED = [
    (1, "POPULAR", "NORORIENTAL"),
    (2, "SANTA CRUZ", "NORORIENTAL"),
    (3, "MANRIQUE", "NORORIENTAL"),
    (4, "ARANJUEZ", "NORORIENTAL"),
    (5, "CASTILLA", "NOROCCIDENTAL"),
    (6, "DOCE DE OCTUBRE", "NOROCCIDENTAL"),
    (7, "ROBLEDO", "NOROCCIDENTAL"),
    (8, "VILLA HERMOSA", "CENTRORIENTAL"),
    (9, "BUENOS AIRES", "CENTRORIENTAL"),
    (10, "LA CANDELARIA", "CENTRO"),
    (11, "LAURELES ESTADIO", "CENTROCCIDENTAL"),
    (12, "LA AMERICA", "CENTROCCIDENTAL"),
    (13, "SAN JAVIER", "CENTROCCIDENTAL"),
    (14, "EL POBLADO", "SURORIENTAL"),
    (15, "GUAYABAL", "SUROCCIDENTAL"),
    (16, "BELEN", "SUROCCIDENTAL"),
    (50, "SAN SEBASTIAN DE PALMITAS", "CORREGIMIENTO"),
    (60, "SAN CRISTOBAL", "CORREGIMIENTO"),
    (70, "ALTAVISTA", "CORREGIMIENTO"),
    (80, "SAN ANTONIO DE PRADO", "CORREGIMIENTO"),
    (90, "SANTA ELENA", "CORREGIMIENTO"),
]

# Incident class spelling, normalised class, category, risk level and validity, in insertion order.
INCIDENT_TYPE_SEED = [
    ("Choque", "CHOQUE", "COLISION", "MEDIO", 1),
    ("Atropello", "ATROPELLO", "PERSONA INVOLUCRADA", "ALTO", 1),
    ("Volcamiento", "VOLCAMIENTO", "PERDIDA DE CONTROL", "ALTO", 1),
    ("Incendio", "INCENDIO", "EVENTO ESPECIAL", "ALTO", 1),
    ("Otro", "OTRO", "OTRO", "BAJO", 1),
    ("Caida Ocupante", "CAIDA OCUPANTE", "PERDIDA DE CONTROL", "MEDIO", 1),
    ("Caída Ocupante", "CAIDA OCUPANTE", "PERDIDA DE CONTROL", "MEDIO", 1),
    ("Caida de Ocupante", "CAIDA OCUPANTE", "PERDIDA DE CONTROL", "MEDIO", 1),
    ("Caída de Ocupante", "CAIDA OCUPANTE", "PERDIDA DE CONTROL", "MEDIO", 1),
    ("", "NO INFORMADO", "NO INFORMADO", "NO INFORMADO", 0),
    ("CLASE_ACCIDENTE", "NO VALIDO", "ENCABEZADO REPETIDO", "NO VALIDO", 0),
]

# Severity spelling (two of them mis-encoded on purpose), normalised label, rank, description, validity.
SEVERITY_SEED = [
    ("Solo daños", "SOLO DANOS", 1, "Accidente con daños materiales", 1),
    ("Solo da\\xF1os", "SOLO DANOS", 1, "Accidente con daños materiales", 1),
    ("Solo daÃ±os", "SOLO DANOS", 1, "Accidente con daños materiales", 1),
    ("Con heridos", "CON HERIDOS", 2, "Accidente con una o más personas lesionadas", 1),
    ("Con muertos", "CON MUERTOS", 3, "Accidente con una o más víctimas fatales", 1),
    ("GRAVEDAD_ACCIDENTE", "NO VALIDO", 0, "Encabezado repetido o fila no válida", 0),
]

# Daily rain bands in mm, inclusive bounds.
RAIN_BAND_SEED = [
    ("0.00", "0.00", "SIN LLUVIA"),
    ("0.01", "10.00", "LLUVIA LIGERA"),
    ("10.01", "30.00", "LLUVIA MODERADA"),
    ("30.01", "70.00", "LLUVIA FUERTE"),
    ("70.01", "999.00", "LLUVIA MUY FUERTE"),
]

# Parts of the day, inclusive hour ranges.
DAY_PART_SEED = [
    (0, 5, "MADRUGADA"),
    (6, 11, "MAÑANA"),
    (12, 17, "TARDE"),
    (18, 23, "NOCHE"),
]


def _numbered(rows: list[tuple]) -> list[tuple]:
    return [(i, *row) for i, row in enumerate(rows, start=1)]


def seed_table(spark: SparkSession, catalog: str) -> DataFrame:
    """The seed rows of one catalog, with the catalog's column names and types (no ``load_date``)."""
    if catalog == "district_catalog":
        return spark.createDataFrame(DISTRICT_SEED, "district_id int, district_name string, zone string")
    if catalog == "incident_type_catalog":
        return spark.createDataFrame(
            _numbered(INCIDENT_TYPE_SEED),
            "type_id int, spelling string, incident_type string, type_category string, risk_level string, is_valid int",
        )
    if catalog == "severity_catalog":
        return spark.createDataFrame(
            _numbered(SEVERITY_SEED),
            "severity_id int, spelling string, severity string, severity_rank int, severity_description string, is_valid int",
        )
    if catalog == "rain_band_catalog":
        rows = [(i, Decimal(lo), Decimal(hi), band) for i, lo, hi, band in _numbered(RAIN_BAND_SEED)]
        return spark.createDataFrame(rows, "band_id int, min_mm decimal(6,2), max_mm decimal(6,2), rain_band string")
    if catalog == "day_part_catalog":
        return spark.createDataFrame(_numbered(DAY_PART_SEED), "part_id int, start_hour int, end_hour int, day_part string")
    raise KeyError(catalog)
