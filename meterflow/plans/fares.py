"""What a trip should cost, learned from earlier trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.numeric import safe_divide
from meterflow.functions.temporal import seconds_between
from meterflow.operators.joins import broadcast_if_small
from meterflow.plans.analyses import Period, period_trips
from meterflow.plans.quality import distinct_trips
from meterflow.schema import DISTANCE, DROPOFF_TS, FARE, PICKUP_TS, TRIP_ID

RATE = "RatecodeID"
# Trips outside of these bounds teach nothing and are not told from their distance and time.
MOST_MILES, MOST_MINUTES = 100.0, 300.0
# A rate code with fewer trips is taken like any other trip.
LEAST_TRIPS = 30


def _measured(trips: DataFrame, period: Period) -> DataFrame:
    """Each trip once, with its ``miles`` and ``minutes``, NULL where either is absurd."""
    columns = [TRIP_ID, PICKUP_TS, DROPOFF_TS, DISTANCE, FARE, RATE]
    once = distinct_trips(period_trips(trips, period).select(columns))
    minutes = seconds_between(PICKUP_TS, DROPOFF_TS) / 60
    sound = (F.col(DISTANCE) > 0) & (F.col(DISTANCE) <= MOST_MILES) & (minutes > 0) & (minutes <= MOST_MINUTES)
    return once.select(TRIP_ID, FARE, RATE, F.when(sound, F.col(DISTANCE)).alias("miles"), F.when(sound, minutes).alias("minutes"))


def _tariff() -> list[Column]:
    """Least-squares ``start``, ``per_mile`` and ``per_minute`` of a group's fares, from
    variances and covariances that Spark sums in parts."""
    miles, minutes, both = F.var_pop("miles"), F.var_pop("minutes"), F.covar_pop("miles", "minutes")
    fare_miles, fare_minutes = F.covar_pop("miles", FARE), F.covar_pop("minutes", FARE)
    spread = miles * minutes - both * both
    per_mile = F.coalesce(safe_divide(fare_miles * minutes - fare_minutes * both, spread), F.lit(0.0))
    per_minute = F.coalesce(safe_divide(fare_minutes * miles - fare_miles * both, spread), F.lit(0.0))
    start = F.avg(FARE) - per_mile * F.avg("miles") - per_minute * F.avg("minutes")
    return [start.alias("start"), per_mile.alias("per_mile"), per_minute.alias("per_minute"), F.count(F.lit(1)).alias("seen"), F.avg(FARE).alias("usual")]


def expected_fares(trips: DataFrame, learn: Period, estimate: Period) -> DataFrame:
    """``trip_id``, ``fare_amount`` and ``expected_fare`` of each trip of a period.

    A tariff per rate code (start, per mile, per minute) is fitted to the trips of the
    ``learn`` period. Only distance, times and rate code of a trip are used for its own
    estimate. Absurd or missing ones get the usual fare of their rate code, and rare or
    new rate codes the tariff of all trips; without any trips to learn from, 0.
    """
    known = _measured(trips, learn).where(F.col("miles").isNotNull() & (F.col(FARE) > 0))
    rates = known.groupBy(F.col(RATE).alias("_rate")).agg(*_tariff()).where(F.col("seen") >= LEAST_TRIPS)
    every = [F.col(c).alias(f"any_{c}") for c in ("start", "per_mile", "per_minute", "usual")]
    overall = F.broadcast(known.agg(*_tariff()).select(F.lit(1).alias("_one"), *every))
    asked = _measured(trips, estimate).withColumn("_one", F.lit(1)).join(overall, "_one")
    rates = broadcast_if_small(rates)
    asked = asked.join(rates, F.col(RATE).eqNullSafe(F.col("_rate")), "left")
    by_tariff = lambda of: F.col(f"{of}start") + F.col(f"{of}per_mile") * F.col("miles") + F.col(f"{of}per_minute") * F.col("minutes")
    fare = F.coalesce(by_tariff(""), F.when(F.col("seen").isNull(), by_tariff("any_")), "usual", "any_usual", F.lit(0.0))
    return asked.select(TRIP_ID, FARE, fare.alias("expected_fare"))
