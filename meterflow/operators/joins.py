"""Dimension joins whose broadcast side has a checked size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.numeric import as_long_id

# A lookup side up to this many rows is shipped to every task; above it the
# join falls back to a shuffle join planned by Spark.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_count(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> int | None:
    """The row count of ``df`` when it is at most ``max_rows``, else None.

    Counts at most ``max_rows + 1`` rows, so a large input is not read in full.
    """
    n = df.limit(max_rows + 1).count()
    return n if n <= max_rows else None


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, known_rows: int | None = None) -> DataFrame:
    """Marks ``df`` for broadcast when its row count is proven to be small.

    ``known_rows`` is a bound the caller can prove from the key domain (such
    as twelve months); otherwise the rows are counted here, with the
    count capped at ``max_rows + 1`` so a large side is not scanned in full.
    A side that is too large is returned unchanged and joined by shuffle.
    """
    if known_rows is not None and known_rows <= max_rows:
        return F.broadcast(df)
    if bounded_count(df, max_rows) is not None:
        return F.broadcast(df)
    return df


def with_numeric_key(lookup: DataFrame, id_column: str, alias: str = "_dim_key") -> DataFrame:
    """Adds a lookup's text id read as a long; malformed ids become NULL."""
    return lookup.withColumn(alias, as_long_id(id_column))


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    dim_columns: Sequence[str] | None = None,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    dim_rows: int | None = None,
) -> DataFrame:
    """Equi-joins a fact table to a lookup on a numeric fact key.

    The lookup's key is a string read as a long; ids that are not integers, and
    NULL keys on either side, match nothing. A lookup id listed twice repeats the
    fact row (this is a join, not a semi-join). The output is every fact column,
    then ``dim_columns`` of the matched lookup row. The lookup is broadcast when
    its size is proven small, so the fact side is never shuffled for it;
    ``dim_rows``, a row count of the lookup the caller already holds, saves
    counting it again.
    """
    keyed = with_numeric_key(dim, dim_key)
    cols = list(dim_columns) if dim_columns is not None else [c for c in dim.columns if c != dim_key]
    right = keyed.select(F.col("_dim_key"), *[F.col(c) for c in cols]).where(F.col("_dim_key").isNotNull())
    right = broadcast_if_small(right, max_rows, known_rows=dim_rows)
    joined = fact.join(right, fact[fact_key] == right["_dim_key"], how)
    return joined.select(*[fact[c] for c in fact.columns], *[right[c] for c in cols])
