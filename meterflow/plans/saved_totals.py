"""Daily summaries that are saved per delivery and merged when they are read.

A delivery brings late trips of earlier days, so each is summed on its own and added as
a part of the saved table. Questions are answered from these parts, a few hundred
rows for each month, and no delivery is ever read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.temporal import calendar_date
from meterflow.operators.aggregates import exact_sum
from meterflow.schema import DISTANCE, FARE, PICKUP_TS, PICKUP_ZONE, TIP, TOTAL
from meterflow.sources.parts import add_part, read_parts

SUMMED = (DISTANCE, FARE, TIP, TOTAL)
TOTALS_SCHEMA = T.StructType(
    [T.StructField("pickup_date", T.DateType()), T.StructField(PICKUP_ZONE, T.LongType()), T.StructField("trips", T.LongType())]
    + [T.StructField(c, T.DecimalType(38, 6)) for c in SUMMED]
)
FARES_SCHEMA = T.StructType(
    [T.StructField("pickup_date", T.DateType()), T.StructField("trips", T.LongType()), T.StructField("fares", T.BinaryType())]
)
# Values that a fare summary keeps; ranks are then right to about half a percent.
SUMMARY_SIZE = 800


def add_to_daily_totals(trips: DataFrame, path: str, delivery: str) -> bool:
    """Adds a delivery's sums per pickup date and zone to the totals saved at ``path``.

    ``delivery`` names it; one that was added before changes nothing. Returns whether
    the delivery was new.
    """
    keys = [calendar_date(PICKUP_TS).alias("pickup_date"), F.col(PICKUP_ZONE)]
    sums = [exact_sum(c).alias(c) for c in SUMMED]
    return add_part(trips.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"), *sums), path, delivery)


def read_daily_totals(spark: SparkSession, path: str) -> DataFrame:
    """Trips and sums per pickup date and zone over all deliveries added so far.

    Sums skip NULL and are rounded to cents; a NULL date or zone is a group of its own.
    """
    parts = read_parts(spark, path, TOTALS_SCHEMA)
    sums = [F.round(F.sum(c), 2).cast("double").alias(c) for c in SUMMED]
    return parts.groupBy("pickup_date", PICKUP_ZONE).agg(F.sum("trips").alias("trips"), *sums)


def add_fare_summaries(trips: DataFrame, path: str, delivery: str) -> bool:
    """Adds one small summary of fares per pickup date to those saved at ``path``."""
    dated = trips.where(F.col(PICKUP_TS).isNotNull()).groupBy(calendar_date(PICKUP_TS).alias("pickup_date"))
    return add_part(dated.agg(F.count(F.lit(1)).alias("trips"), F.kll_sketch_agg_double(FARE, SUMMARY_SIZE).alias("fares")), path, delivery)


def fare_percentiles(spark: SparkSession, path: str, ranges: Sequence[tuple[str, str]], percents: Sequence[int]) -> DataFrame:
    """Trips and estimated fare percentiles for each range of dates, from the saved
    summaries alone; first and last date are included.

    Ranks are right to about half a percent. A range without trips has a NULL fare.
    """
    asked = spark.createDataFrame(list(dict.fromkeys(ranges)), "first_date string, last_date string")
    asked = asked.select(F.to_date("first_date").alias("first_date"), F.to_date("last_date").alias("last_date"))
    known = F.array(*[F.struct(F.lit(a).cast("date").alias("first_date"), F.lit(b).cast("date").alias("last_date")) for a, b in dict.fromkeys(ranges)])
    within = F.filter(known, lambda r: F.col("pickup_date").between(r["first_date"], r["last_date"]))
    dated = read_parts(spark, path, FARES_SCHEMA).select("trips", "fares", F.explode(within).alias("range"))
    merged = dated.groupBy("range.first_date", "range.last_date").agg(F.sum("trips").alias("trips"), F.kll_merge_agg_double("fares").alias("fares"))
    quantile = lambda p: F.when(F.col("trips") > 0, F.kll_sketch_get_quantile_double("fares", F.lit(p / 100)))
    answers = F.explode(F.array(*[F.struct(F.lit(p).alias("percent"), quantile(p).alias("fare")) for p in percents]))
    joined = asked.join(merged, ["first_date", "last_date"], "left").withColumn("answer", answers)
    return joined.select("first_date", "last_date", "answer.percent", F.coalesce("trips", F.lit(0)).alias("trips"), "answer.fare")
