"""Label normalisation as Spark column expressions (all JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented capitals folded in incident classes, and their plain letters, position by position.
ACCENTED_CAPITALS = "ÁÉÍÓÚÜÑ"
PLAIN_CAPITALS = "AEIOUUN"

# Whole-value synonyms of incident classes: spelling -> label.
TYPE_SYNONYMS = {"CAIDA DE OCUPANTE": "CAIDA OCUPANTE"}

# Spellings of the letter Ñ met in severity labels, each replaced by N: the letter itself,
# its UTF-8 bytes read as Latin-1 (U+00C3 U+00B1), the same upper-cased by a Windows-1252
# reader (U+00C3 U+2018), and the escaped text \XF1 left by an exporter (upper-cased).
SEVERITY_N_SPELLINGS = ["Ñ", "Ã±", "Ã‘", "\\XF1"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters (only U+0020)."""
    return F.trim(_col(c))


def normalize_text(c: Column | str) -> Column:
    """Trim spaces and upper-case; accents are kept."""
    return F.upper(F.trim(_col(c)))


def is_blank(c: Column | str) -> Column:
    """True when the value is null or empty after trimming spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def fold_accents(c: Column | str) -> Column:
    """Fold accented capitals to plain ones with a single translate."""
    return F.translate(_col(c), ACCENTED_CAPITALS, PLAIN_CAPITALS)


def map_synonyms(c: Column | str, mapping: dict[str, str]) -> Column:
    """Replace whole values found in ``mapping``; anything else passes through."""
    c = _col(c)
    out = c
    for spelling, label in mapping.items():
        out = F.when(c == F.lit(spelling), F.lit(label)).otherwise(out)
    return out


def normalize_incident_type(raw: Column | str) -> Column:
    """Incident class label: trim, upper-case, fold accents, then apply whole-value synonyms."""
    return map_synonyms(fold_accents(normalize_text(raw)), TYPE_SYNONYMS)


def repair_severity_encoding(c: Column | str) -> Column:
    """Replace every spelling of Ñ (proper and mis-encoded) by N in one regex pass."""
    pattern = "|".join(_regex_quote(s) for s in SEVERITY_N_SPELLINGS)
    return F.regexp_replace(_col(c), pattern, "N")


def normalize_severity(raw: Column | str) -> Column:
    """Severity label: trim, upper-case, then repair the spellings of Ñ."""
    return repair_severity_encoding(normalize_text(raw))


def _regex_quote(text: str) -> str:
    special = set("\\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)
