"""Calendar expressions on wall-clock pickup times.

Trip times are wall-clock values without a zone (``timestamp_ntz``). Every
expression here reads the calendar fields directly, so results do not move with
the session time zone, and an hour that a daylight-saving jump would skip keeps
its written value. ``date_format`` is avoided for that reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Full English weekday names in the order of Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_literal(value: str, data_type: T.DataType | None = None) -> Column:
    """A timestamp constant of the column's own type (wall-clock by default).

    Casting the string to the column's type keeps the comparison free of an
    implicit zone conversion, so the filter reaches the Parquet scan as is.
    """
    return F.lit(value).cast(data_type or T.TimestampNTZType())


def column_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def calendar_date(ts: Column | str) -> Column:
    """The calendar date of a timestamp, time of day dropped."""
    return F.to_date(_col(ts))


def month_number(ts: Column | str) -> Column:
    """Calendar month 1-12, the same for every year."""
    return F.month(_col(ts))


def year_number(ts: Column | str) -> Column:
    return F.year(_col(ts))


def day_of_month(ts: Column | str) -> Column:
    """Calendar day 1-31; a pickup at midnight belongs to the day it starts."""
    return F.dayofmonth(_col(ts))


def year_month(ts: Column | str) -> Column:
    """'YYYY-MM' text of the pickup month, built from calendar fields."""
    ts = _col(ts)
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, independent of locale and session zone."""
    ts = _col(ts)
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(ts.isNotNull(), F.element_at(names, F.dayofweek(F.to_date(ts))))


def clock_hour_number(ts: Column | str) -> Column:
    """Hour of the day numbered 1-24: midnight is 24 and stays on its own date."""
    h = F.hour(_col(ts))
    return F.when(h == 0, F.lit(24)).otherwise(h)


def clock_hour(ts: Column | str) -> Column:
    """Hour of the day as unpadded text '1'..'24'."""
    return clock_hour_number(ts).cast("string")


def days_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Whole calendar days from ``start_date`` to ``end_date``."""
    return F.datediff(_col(end_date), _col(start_date))


def floor_bucket(days: Column | str, width: int) -> Column:
    """Floor-divides a day offset into a bucket number (a long)."""
    if width <= 0:
        raise ValueError("bucket width must be positive")
    return F.floor(_col(days) / F.lit(width))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from one wall-clock time to another, fractions dropped."""
    return (_col(end) - _col(start)).cast("interval second").cast("bigint")
