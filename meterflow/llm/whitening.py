"""Whitening of embeddings: directions without correlation, each of variance one.

Entries are first rounded to a grid, and each distinct vector counts once, so copies
do not bend the result. Blocks of centred rows are reduced to small triangular factors
by QR in the tasks, these are joined in two steps, and the last one is taken apart by
the solver in :mod:`meterflow.llm.bidiagonal`. Nothing larger than one such factor
reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import in_small_batches
from meterflow.llm.bidiagonal import right_singular
from meterflow.session import fresh_subdir

# Grid steps per unit of an embedding's entries.
STEPS = 256
COMPONENTS = 4


@dataclass
class Whitening:
    """What was learned from ``count`` distinct grid vectors with the given ``sums``:
    unit ``directions`` as columns, their ``variances``, and the total variance."""

    count: int = 0
    sums: list[int] = field(default_factory=list)
    directions: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    variances: np.ndarray = field(default_factory=lambda: np.zeros(0))
    total: float = 0.0

    def apply(self, points: np.ndarray) -> np.ndarray:
        """Rows of grid vectors as whitened rows."""
        return (points - np.array(self.sums) / max(self.count, 1)) @ self.directions / np.sqrt(self.variances)


def on_grid(vectors: DataFrame, column: str) -> DataFrame:
    """``vectors`` with their grid vector ``x``, without those that are NULL or hold a
    NULL or an entry that is not finite."""
    whole = F.forall(column, lambda c: c.isNotNull() & (F.abs(c) < math.inf))
    return vectors.where(whole).withColumn("x", F.transform(column, lambda c: F.floor(c.cast("double") * STEPS)))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summed(points: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum of ``measure`` over all blocks of rows, entry by entry."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_rows(b)) for b in batches if b.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"part": [total.tolist()]})

    parts = points.select("x").mapInArrow(partial, f"part array<{kind}>")
    entries = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("total"))
    return [r.total for r in entries.orderBy("pos").collect()]


def triangular_factor(points: DataFrame, centre: np.ndarray, tasks: int) -> np.ndarray:
    """The triangular QR factor of all centred rows, up to signs.

    Each task keeps one factor; about the square root of ``tasks`` further ones join
    those, and one joins the rest, reading a few factors at a time.
    """
    size = len(centre)

    def reduce(of_rows: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            factor = np.zeros((0, size))
            for batch in batches:
                rows = _rows(batch) - centre if of_rows else _rows(batch).reshape(-1, size)
                factor = np.linalg.qr(np.vstack([factor, rows]), mode="r")
            if len(factor):
                yield pa.RecordBatch.from_pydict({"x": [factor.ravel().tolist()]})

        return run

    factors = points.select("x").mapInArrow(reduce(True), "x array<double>")
    for parts in (math.isqrt(tasks), 1):
        factors = factors.repartition(parts).mapInArrow(reduce(False), "x array<double>")
    return np.array(factors.first().x).reshape(-1, size)


def fit_whitening(grid: DataFrame, components: int = COMPONENTS) -> tuple[Whitening, float]:
    """Learns from the distinct vectors ``x`` of a table.

    Returns the whitening and its error: the largest difference between the whitened
    vectors' covariance and the identity, measured in a pass of its own. Directions
    without variance are left out, so there may be fewer than ``components``. All
    vectors have one length; without any, the whitening is empty.
    """
    path = fresh_subdir(grid.sparkSession, "grid-vectors")
    grid.select("x").distinct().write.parquet(path)
    points = in_small_batches(grid.sparkSession.read.schema("x array<bigint>").parquet(path))
    count, tasks = points.select(F.spark_partition_id().alias("task")).agg(F.count("*"), F.max("task")).first()
    if not count:
        return Whitening(), 0.0
    sums = _summed(points, lambda x: x.sum(0), "bigint")
    factor = triangular_factor(points, np.array(sums) / count, tasks + 1)
    factor = np.vstack([factor, np.zeros((max(len(sums) - len(factor), 0), len(sums)))])
    total = float((factor**2).sum())
    squares, directions = right_singular(factor, min(components, len(sums))) if total else (np.zeros(0), np.zeros((len(sums), 0)))
    real = squares > total * len(sums) * np.finfo(float).eps
    fitted = Whitening(count, sums, directions[:, real], squares[real] / count, total / count)

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.hstack([fitted.apply(x), np.ones((len(x), 1))])
        return (white.T @ white).ravel()

    k = int(real.sum())
    second = np.array(_summed(points, moments, "double")).reshape(k + 1, k + 1) / count
    error = np.abs(second[:k, :k] - np.outer(second[k, :k], second[k, :k]) - np.eye(k)).max(initial=0.0)
    return fitted, float(error)


def whitened(x: Column | str, fitted: Whitening) -> Column:
    """A column of grid vectors as whitened vectors of doubles."""

    @F.pandas_udf("array<double>")
    def white(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            rows = fitted.apply(np.stack(vectors.to_list())) if len(vectors) else []
            yield pd.Series(list(rows), dtype=object)

    return white(x)


def whiten_embeddings(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every whole vector with its grid vector ``x`` and its ``whitened`` one.

    Constant columns tell of the fit: ``n`` distinct vectors, their ``sums`` per
    dimension, the share of all variance ``explained`` by each component, and the
    ``identity_error``. Rows whose vector is NULL or holds NULL, NaN or an infinite entry
    are dropped; repeated rows stay, but count once for the fit; an empty table gives
    an empty result. Columns named like the new ones are replaced. Sums are exact
    while they fit in 64 bits.
    """
    grid = on_grid(in_small_batches(vectors), column)
    fitted, error = fit_whitening(grid, components)
    explained = fitted.variances / fitted.total if fitted.total else fitted.variances
    return grid.withColumns(
        {
            "whitened": whitened("x", fitted),
            "n": F.lit(fitted.count).cast("long"),
            "sums": F.lit(fitted.sums).cast("array<bigint>"),
            "explained": F.lit(explained.tolist()).cast("array<double>"),
            "identity_error": F.lit(error),
        }
    )
