"""Arithmetic and casts that give NULL instead of failing, in any ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Floating-point quotient; NULL when the divisor is 0 or either side is NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def as_long_id(value: Column | str) -> Column:
    """Reads an id string as a 64-bit integer.

    Only optional sign and decimal digits qualify; anything else (``'x'``,
    ``'12.5'``, blanks) gives NULL rather than an error, so a bad lookup id
    simply matches nothing.
    """
    s = _col(value)
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("bigint"))
