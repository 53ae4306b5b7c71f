"""Strict parsers for the text fields of landed rows.

Each parser validates the whole text with a regular expression and builds the
value with a ``try_`` cast or constructor, so impossible dates and out-of-range numbers become null
instead of failing the job (Spark runs with ANSI mode on). Everything stays
inside whole-stage codegen; there is no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end of the text; ``$`` would also match before a last newline.
# d/M/yyyy with an optional " H:mm:ss"; 1- or 2-digit day, month and hour.
SLASHED_TIME = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
DAY_FIRST = "^([0-9]+)/([0-9]+)/([0-9]+)"
# yyyy-MM-dd with an optional " HH:mm:ss" or "'T'HH:mm:ss".
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
# Hourly weather: yyyy-MM-dd'T'HH:mm, yyyy-MM-dd HH:mm:ss or yyyy-MM-dd HH:mm.
WEATHER_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T([01][0-9]|2[0-3]):[0-5][0-9]| ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)\z"
)
# District code: optional spaces and sign, digits, optional dot with digits, optional spaces.
DISTRICT_CODE = r"^ *([+-]?[0-9]+)(\.[0-9]+)? *\z"
# Decimal degrees: optional minus, digits, optional dot with digits; nothing else.
DEGREES = r"^-?[0-9]+(\.[0-9]+)?\z"

# Separators between the numeric fields of the accepted time layouts.
_TIME_SEPARATORS = "[-/ :T]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _field(parts: Column, position: int, default: int | None = None) -> Column:
    """Integer at 1-based ``position`` of a split text; ``default`` when the text is shorter."""
    value = F.try_element_at(parts, F.lit(position)).cast("int")
    return value if default is None else F.coalesce(value, F.lit(default))


def parse_incident_time(c: Column | str) -> Column:
    """Wall-clock timestamp of an incident time text, or null.

    Accepted in full: ``d/M/yyyy`` (day first) alone or with `` H:mm:ss``, and
    ``yyyy-MM-dd`` alone or with a space or ``T`` and ``HH:mm:ss``. Date-only
    texts are midnight. Padding, 2-digit years, missing seconds and impossible
    dates give null.
    """
    c = _col(c)
    # Year first, Spark's own cast reads each layout in one pass, and gives null for impossible dates.
    year_first = F.regexp_replace(c, DAY_FIRST, "$3-$2-$1")
    text = F.when(F.regexp_like(c, F.lit(SLASHED_TIME)), year_first).when(F.regexp_like(c, F.lit(ISO_TIME)), c)
    return text.try_cast("timestamp_ntz")


def parse_weather_time(c: Column | str) -> Column:
    """Wall-clock timestamp of an hourly weather time text, or null.

    Accepted in full: ``yyyy-MM-dd'T'HH:mm``, ``yyyy-MM-dd HH:mm:ss`` and
    ``yyyy-MM-dd HH:mm``; a ``T`` together with seconds is not accepted.
    """
    c = _col(c)
    parts = F.split(c, _TIME_SEPARATORS)
    ts = F.try_make_timestamp_ntz(
        _field(parts, 1), _field(parts, 2), _field(parts, 3), _field(parts, 4), _field(parts, 5), _field(parts, 6, 0)
    )
    return F.when(F.regexp_like(c, F.lit(WEATHER_TIME)), ts).otherwise(F.lit(None).cast("timestamp_ntz"))


def parse_district_code(c: Column | str) -> Column:
    """Integer district code: the digits before an optional decimal part; null when not a number.

    ``01`` gives 1, ``4.0`` gives 4, `` 7`` gives 7; words, empty text and values
    outside the int range give null. No range check.
    """
    c = _col(c)
    digits = F.regexp_extract(c, DISTRICT_CODE, 1)
    return F.when(F.regexp_like(c, F.lit(DISTRICT_CODE)), digits.try_cast("int")).otherwise(F.lit(None).cast("int"))


def parse_degrees(c: Column | str) -> Column:
    """Decimal degrees as double; ``N/D``, empty text or a decimal comma give null."""
    c = _col(c)
    return F.when(F.regexp_like(c, F.lit(DEGREES)), c.try_cast("double")).otherwise(F.lit(None).cast("double"))
