"""Mixing of document sources to target weights, by weighted fair queueing.

Every source has a queue of its documents in shuffled order. A document's virtual finish
time is the number of its source's words up to its end over the source's target, so all
targets are reached at time 1, and with them the budget. The mix is what ends until
then, in order of time; a source smaller than its target starts its queue again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.arrays import words

# Weights that sources take in turn, in order of their names.
WEIGHTS = (5, 2, 1)
# How often the mix may take one document.
MOST_REPEATS = 3


def in_turn(weights: tuple[float, ...] = WEIGHTS) -> Column:
    """Weights given out in turn to sources in order of their names, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return F.element_at(F.lit(list(weights)), (place - 1) % len(weights) + 1)


def source_targets(totals: DataFrame, weight: Column, budget: float = 1.0, repeats: int = MOST_REPEATS) -> DataFrame:
    """Each source's ``target`` of words; ``totals`` has a row per ``source`` with its
    ``source_size``.

    ``budget`` times all words are shared by weight. No source gets more than
    ``repeats`` times its size; what it can't take goes to the others by weight.
    """
    weighed = totals.select("source", "source_size", weight.cast("double").alias("weight"))
    limit, everything = F.col("source_size") * repeats, Window.partitionBy()
    # At this level of words per unit of weight the source is full.
    weighed = weighed.withColumns({"limit": limit, "full_at": limit / F.col("weight")})
    until = Window.orderBy("full_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rest = F.sum("weight").over(everything) - F.sum("weight").over(until)
    budgeted = F.sum("source_size").over(everything) * F.lit(float(budget))
    used = F.sum("limit").over(until) + F.col("full_at") * rest
    weighed = weighed.withColumns({"budget": budgeted, "full": used <= budgeted})
    left = F.first("budget").over(everything) - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(everything)
    sharing = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(left * F.col("weight") / sharing)
    return weighed.select("source", "source_size", target.cast("double").alias("target"))


def _queued(sized: DataFrame) -> DataFrame:
    """Documents with ``ends``, the words of their source's queue up to their end.

    Queues are summed in slices, about as many as a slice has documents, so a source
    with most of the documents is spread over many tasks.
    """
    slices = max(int(sized.count() ** 0.5), 1)
    sliced = sized.withColumn("slice", F.pmod("shuffled", F.lit(slices)))
    sums = sliced.groupBy("source", "slice").agg(F.sum("size").alias("sum"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("_source"), F.col("slice").alias("_slice"), F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "slice").orderBy("shuffled", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ended = sliced.withColumn("inside", F.sum("size").over(inside))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice"))
    return ended.join(sums, same).select("doc_id", "source", "size", (F.col("before") + F.col("inside")).alias("ends"))


def plan_mix(docs: DataFrame, weight: Column | None = None, budget: float = 1.0, repeats: int = MOST_REPEATS, seed: int = 1) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target``, ``ends`` (the source's words up to the document's end) and ``copies``
    for every row. The last document of a source is taken when at least half of it
    fits. ``weight`` is an expression over ``source`` and ``source_size``. A NULL
    source is one of its own, NULL and empty texts are never taken, repeated rows
    queue on their own, and the same table gives the same mix again.
    """
    size = F.size(words(F.col("text"))).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("shuffled")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, in_turn() if weight is None else weight, budget, repeats).withColumnRenamed("source", "_source")
    queued = _queued(sized).join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    fitting = F.floor((F.col("target") - F.col("ends") + F.col("size") / 2) / F.col("source_size")) + 1
    copies = F.when(F.col("size") > 0, F.greatest(F.least(fitting, F.lit(repeats)), F.lit(0))).otherwise(0)
    return queued.withColumn("copies", copies.cast("int"))


def mixed_order(plan: DataFrame) -> DataFrame:
    """The mix in training order: ``doc_id``, ``repeat`` (from 0) and the virtual
    ``finish`` time that the rows are sorted by."""
    taken = plan.where("copies > 0").withColumn("repeat", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    finish = (F.col("repeat") * F.col("source_size") + F.col("ends")) / F.col("target")
    return taken.select("doc_id", "repeat", finish.alias("finish")).orderBy("finish", "doc_id", "repeat")
