"""Column expressions: label normalisation, strict parsers and exact arithmetic."""

from crashlake.functions.numeric import as_mm, label_missing, mean_half_up_2
from crashlake.functions.parsing import (
    parse_degrees,
    parse_district_code,
    parse_incident_time,
    parse_weather_time,
)
from crashlake.functions.text import (
    fold_accents,
    is_blank,
    map_synonyms,
    normalize_incident_type,
    normalize_severity,
    normalize_text,
    repair_severity_encoding,
    trim_spaces,
)

__all__ = [
    "as_mm",
    "fold_accents",
    "is_blank",
    "label_missing",
    "map_synonyms",
    "mean_half_up_2",
    "normalize_incident_type",
    "normalize_severity",
    "normalize_text",
    "parse_degrees",
    "parse_district_code",
    "parse_incident_time",
    "parse_weather_time",
    "repair_severity_encoding",
    "trim_spaces",
]
