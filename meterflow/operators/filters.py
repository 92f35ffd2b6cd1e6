"""Row filters: periods, exact matches, thresholds and zone comparisons.

Each predicate compares a bare column with a literal wherever it can, so that
Catalyst pushes it into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.temporal import column_type, month_number, timestamp_literal


def period_predicate(df: DataFrame, ts: str, lo: str | None, hi: str | None) -> Column:
    """``lo <= ts < hi`` with the bounds typed like the column; NULL times fail."""
    dtype = column_type(df, ts)
    parts = []
    if lo is not None:
        parts.append(F.col(ts) >= timestamp_literal(lo, dtype))
    if hi is not None:
        parts.append(F.col(ts) < timestamp_literal(hi, dtype))
    if not parts:
        return F.col(ts).isNotNull()
    return reduce(lambda a, b: a & b, parts)


def in_period(df: DataFrame, ts: str, lo: str | None, hi: str | None) -> DataFrame:
    """Keeps rows with ``lo <= ts < hi``; the upper bound is excluded."""
    return df.where(period_predicate(df, ts, lo, hi))


def equals(df: DataFrame, column: str, value) -> DataFrame:
    """Exact, case-sensitive match; NULL never matches."""
    return df.where(F.col(column) == F.lit(value))


def in_month(df: DataFrame, ts: str, month: int) -> DataFrame:
    """Keeps one calendar month number of any year."""
    return df.where(month_number(ts) == F.lit(month))


def above(df: DataFrame, column: str, bound) -> DataFrame:
    """Strict threshold: ``column > bound``; NULL is dropped."""
    return df.where(F.col(column) > F.lit(bound))


def columns_differ(df: DataFrame, a: str, b: str) -> DataFrame:
    """Both values known and unequal; a NULL on either side drops the row."""
    return df.where(F.col(a) != F.col(b))


def columns_distinct(df: DataFrame, a: str, b: str) -> DataFrame:
    """NULL-safe inequality: one NULL keeps the row, two NULLs drop it."""
    return df.where(~F.col(a).eqNullSafe(F.col(b)))


def all_of(df: DataFrame, predicates: Iterable[Column]) -> DataFrame:
    """Applies several predicates at once; a NULL result drops the row."""
    preds = list(predicates)
    if not preds:
        return df
    return df.where(reduce(lambda p, q: p & q, preds))


def equal_to_max(df: DataFrame, column: str) -> DataFrame:
    """Every row whose value equals the table-wide maximum; all ties kept.

    The maximum is a scalar subquery: a partial and a final aggregate that
    return one value, which Spark then uses as a filter on a second scan.
    """
    top = df.select(F.max(column)).scalar()
    return df.where(F.col(column) == top)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns)
