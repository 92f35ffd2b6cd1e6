"""Grouped and global aggregates.

All of them are built-in aggregate functions, so Spark splits each into a
partial aggregate before the shuffle and a final one after it: a key holding a
third of the rows still sends one partial row per task, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.numeric import safe_divide
from meterflow.functions.temporal import calendar_date


def global_max(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """One row holding the largest non-NULL value; NULL for an empty input."""
    return df.agg(F.max(column).alias(alias or f"max_{column}"))


def earliest(df: DataFrame, ts: str, ts_alias: str = "first_pickup", date_alias: str = "first_date") -> DataFrame:
    """One row: the earliest timestamp and its calendar date (NULL when empty)."""
    first = F.min(ts)
    return df.agg(first.alias(ts_alias), calendar_date(first).alias(date_alias))


def earliest_date(df: DataFrame, ts: str) -> Column:
    """The calendar date of the earliest timestamp, as a scalar subquery."""
    return df.select(calendar_date(F.min(ts))).scalar()


def grouped_avg(
    df: DataFrame,
    keys: Sequence[Column | str],
    columns: dict[str, str],
    count_alias: str | None = None,
) -> DataFrame:
    """Several means in one pass, each skipping its own NULLs.

    ``columns`` maps input column to output name. With ``count_alias`` the row
    count of each group is added too.
    """
    aggs = [F.avg(c).alias(name) for c, name in columns.items()]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(*keys).agg(*aggs)


def ratio_of_sums(
    df: DataFrame,
    keys: Sequence[Column | str],
    numerator: str,
    denominator: str,
    alias: str,
) -> DataFrame:
    """Sum of ``numerator`` over sum of ``denominator`` per group.

    A ratio of sums, not a mean of per-row ratios; NULL when the divisor sums
    to 0 or has no value.
    """
    return df.groupBy(*keys).agg(safe_divide(F.sum(numerator), F.sum(denominator)).alias(alias))


def sum_count_mean(
    df: DataFrame,
    keys: Sequence[Column | str],
    column: str,
    sum_alias: str,
    count_alias: str,
    mean_alias: str,
) -> DataFrame:
    """Sum and count of the non-NULL values and their quotient per group."""
    total = F.sum(column)
    n = F.count(column)
    return df.groupBy(*keys).agg(
        total.alias(sum_alias),
        n.alias(count_alias),
        safe_divide(total, n).alias(mean_alias),
    )


def time_extent(
    df: DataFrame,
    keys: Sequence[Column | str],
    ts: str,
    first_alias: str = "first_pickup",
    last_alias: str = "last_pickup",
) -> DataFrame:
    """First and last observed timestamp of each group."""
    return df.groupBy(*keys).agg(F.min(ts).alias(first_alias), F.max(ts).alias(last_alias))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, percents: dict[str, int], count_alias: str) -> DataFrame:
    """Exact percentiles of a whole-numbered column per group, with the row count.

    ``percents`` maps output name to percent; each is the smallest value that at
    least so many percent of the group's rows do not exceed. Rows are counted per
    value first, so a hot group is a short list of counts wherever it is ranked.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*keys)
    up_to = F.sum("_rows").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.select(*keys, value, "_rows", up_to.alias("_up_to"), F.sum("_rows").over(group).alias("_all"))
    found = [F.min(F.when(F.col("_up_to") * 100 >= F.col("_all") * p, F.col(value))).alias(name) for name, p in percents.items()]
    return ranked.groupBy(*keys).agg(F.sum("_rows").alias(count_alias), *found)


def exact_sum(column: str, scale: int = 6) -> Column:
    """The sum of a column of doubles in fixed-point numbers, which is the same in
    whatever order rows arrive; NULL without values."""
    return F.sum(F.col(column).try_cast(f"decimal(28,{scale})"))
