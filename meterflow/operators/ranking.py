"""Rankings, per-group top-k with explicit tie rules, and group maxima.

Three tie rules are offered because they answer different questions:
``top_k_exact`` cuts at k (ties broken by the given order), ``top_k_with_ties``
keeps every row tied at the cut, and ``group_max_rows`` keeps every row equal
to its group's maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small


def _window(keys: Sequence[Column | str], order: Sequence[Column]):
    return Window.partitionBy(*keys).orderBy(*order)


def row_number_within(keys: Sequence[Column | str], order: Sequence[Column]) -> Column:
    """1, 2, 3, ... per partition in the given order, no gaps or repeats."""
    return F.row_number().over(_window(keys, order))


def rank_within(keys: Sequence[Column | str], order: Sequence[Column]) -> Column:
    """Standard competition rank: ties share a rank, the next rank skips."""
    return F.rank().over(_window(keys, order))


def top_k_exact(df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column], k: int, rank_alias: str = "rank") -> DataFrame:
    """At most ``k`` rows per group, numbered in ``order``.

    Filtering the row number with a literal lets Spark apply a partial group
    limit before the shuffle, so each task sends at most k rows per key.
    """
    return df.withColumn(rank_alias, row_number_within(keys, order)).where(F.col(rank_alias) <= k)


def top_k_with_ties(df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column], k: int, rank_alias: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group; every row tied at the cut is kept."""
    return df.withColumn(rank_alias, rank_within(keys, order)).where(F.col(rank_alias) <= k)


def _group_maxima(df: DataFrame, keys: Sequence[str], column: str, max_alias: str) -> DataFrame:
    maxes = df.groupBy(*keys).agg(F.max(column).alias(max_alias))
    return maxes.select(*[F.col(k).alias(f"_gk{i}") for i, k in enumerate(keys)], max_alias)


def attach_group_max(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    alias: str,
    known_groups: int | None = None,
    max_groups: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Adds each row's group maximum of ``column``, keeping every row.

    The maxima are a partial-then-final aggregate (one small row per group),
    broadcast back to the rows when the group count is proven small: the rows
    themselves are never shuffled, so a hot key costs nothing extra. NULL keys
    form their own group.
    """
    side = broadcast_if_small(_group_maxima(df, keys, column, alias), max_groups, known_groups)
    cond = [df[k].eqNullSafe(side[f"_gk{i}"]) for i, k in enumerate(keys)]
    joined = df.join(side, cond, "left")
    return joined.select(*[df[c] for c in df.columns], side[alias])


def group_max_rows(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    known_groups: int | None = None,
    max_groups: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Every whole row whose ``column`` equals its group's maximum.

    All ties are kept and repeated rows stay repeated; NULL values never
    qualify, NULL keys form their own group. Works as a semi-join of the rows
    against the broadcast per-group maxima, so the tied rows are emitted by the
    scanning tasks in parallel instead of gathering each group in one task.
    """
    side = broadcast_if_small(_group_maxima(df, keys, column, "_group_max"), max_groups, known_groups)
    cond = [df[k].eqNullSafe(side[f"_gk{i}"]) for i, k in enumerate(keys)]
    cond.append(df[column] == side["_group_max"])
    return df.join(side, cond, "left_semi")


def sort_spread(df: DataFrame, order: Sequence[Column | str], settle: bool = False) -> DataFrame:
    """Sorts the whole table by ``order``; rows with equal keys come in any order.

    A global sort range-partitions on its keys, and a single key value (one
    hot timestamp, or many copies of one row) cannot be split by ranges. A row
    position (fixed for a given input split, so a retried task sees the same
    value) is added as the last key, so that equal keys spread over as many
    ranges as their rows need.

    The sort reads its input twice, first to sample it. ``settle`` shuffles the
    rows once before, so that few rows that are costly to compute are computed once.
    """
    spread = "_sort_spread"
    placed = df.withColumn(spread, F.monotonically_increasing_id())
    if settle:
        placed = placed.repartition(spread)
    return placed.orderBy(*order, F.col(spread)).drop(spread)


def sort_bounded(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Orders a result whose size is bounded by its keys (one row per window,
    bucket or day of a period: thousands of rows at most) inside one task.

    Only the finished rows move there; what computes them stays parallel. A
    global sort first samples its input to pick range bounds, an extra job
    that a result this small does not need. Trip rows, whose number grows
    with the data, go through :func:`sort_spread` instead.
    """
    return df.repartition(1).sortWithinPartitions(*order)


def first_row(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The single first row in ``order`` (none for an empty input).

    Planned as a distributed top-1: each task keeps its own first row.
    """
    return df.orderBy(*order).limit(1)
