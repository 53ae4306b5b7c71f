"""Exact arithmetic helpers for measures published as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Millimetres are added as 2-place decimals so that 0.3 + 7.9 + 1.8 is exactly 10.00.
MM_DECIMAL = "decimal(12,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_mm(c: Column | str) -> Column:
    """A millimetre value as an exact 2-place decimal (rounded half-up from a double)."""
    return _col(c).cast(MM_DECIMAL)


def mean_half_up_2(total_hundredths: Column, count: Column) -> Column:
    """Mean of non-negative values rounded half-up to 2 places, by integer arithmetic.

    ``total_hundredths`` is the exact sum expressed in hundredths (a long) and
    ``count`` the number of summed values; a zero count gives null.
    """
    numerator = total_hundredths.cast("long") * F.lit(2) + count
    denominator = count * F.lit(2)
    # Exact floor division of non-negative longs: subtract the remainder, then divide.
    rounded = ((numerator - numerator % denominator) / denominator).cast("long")
    return F.when(count > 0, rounded / F.lit(100)).cast("double")


def label_missing(c: Column | str, label: str) -> Column:
    """Replace null by a display label."""
    return F.coalesce(_col(c), F.lit(label))
