"""Reports kept current while trips stream in.

Each report is a streaming aggregate whose keys are bounded by the period
filter (at most 13 windows, 168 weekday hours or 181 days), so its state stays
small however many trips arrive and no watermark is needed: a row arriving
weeks late still updates its group. After every batch the complete aggregate,
a few hundred rows, is ranked as an ordinary DataFrame and stored as one
snapshot per batch; :func:`read_latest` returns the newest snapshot.

A restart with the same checkpoint resumes from the stored state and offsets,
so a row is never counted twice or lost; a replayed batch rewrites only its
own snapshot folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.temporal import calendar_date
from meterflow.operators.aggregates import exact_sum
from meterflow.plans import analyses as A
from meterflow.schema import PICKUP_TS, TOTAL, TRIP_ID, VENDOR
from meterflow.session import is_complete, subfolders

SNAPSHOT_COLUMN = "batch_id"


def live_window_averages(trips: DataFrame) -> DataFrame:
    """Streaming 15-day window averages of trips between different zones."""
    return A.window_averages(trips)


def live_weekday_hour_groups(trips: DataFrame) -> DataFrame:
    """Streaming busiest-trip passenger count per (clock hour, weekday)."""
    return A.weekday_hour_groups(trips)


def live_tip_ratio_days(trips: DataFrame) -> DataFrame:
    """Streaming tip-to-fare ratio per (day of month, month) of the half-year."""
    return A.tip_ratio_days(A.period_trips(trips))


def live_vendor_takings(trips: DataFrame, period: A.Period = A.HALF_YEAR) -> DataFrame:
    """Streaming trips and exact takings per pickup date and meter vendor.

    Each trip id counts once, however often and however late it is sent: the state keeps
    every id of the period, so run large streams with a state store on disk (RocksDB).
    """
    taken = A.period_trips(trips, period).select(TRIP_ID, calendar_date(PICKUP_TS).alias("pickup_date"), VENDOR, TOTAL)
    once = taken.dropDuplicates([TRIP_ID])
    return once.groupBy("pickup_date", VENDOR).agg(F.count(F.lit(1)).alias("trips"), exact_sum(TOTAL).alias(TOTAL))


def takings_in_cents(takings: DataFrame) -> DataFrame:
    """The takings rounded to cents, as numbers."""
    return takings.withColumn(TOTAL, F.round(TOTAL, 2).cast("double"))


def start_live_report(
    aggregate: DataFrame,
    finish: Callable[[DataFrame], DataFrame],
    target_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Runs a streaming aggregate in complete mode and stores, per batch, the
    snapshot ``finish(aggregate)`` below ``target_dir/batch_id=<n>``.

    Complete mode hands every batch the whole aggregate, so it is meant for
    aggregates with bounded keys (windows, weekday hours, days of a period);
    each snapshot is then a few hundred rows and is written as one file.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        snapshot = finish(batch).repartition(1)
        snapshot.write.mode("overwrite").parquet(f"{target_dir.rstrip('/')}/{SNAPSHOT_COLUMN}={batch_id}")

    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(store)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest(spark: SparkSession, target_dir: str, empty: DataFrame | None = None) -> DataFrame:
    """The newest stored snapshot of a live report.

    Before the first batch has stored anything, ``empty`` (a result with the
    report's columns and no rows) is returned when given.
    """
    prefix = f"{SNAPSHOT_COLUMN}="
    # A snapshot without its success marker is still being written.
    batches = [int(n.removeprefix(prefix)) for n in subfolders(spark, target_dir) if n.startswith(prefix)]
    for batch in sorted(batches, reverse=True):
        path = f"{target_dir.rstrip('/')}/{prefix}{batch}"
        if is_complete(spark, path):
            return spark.read.parquet(path)
    if empty is None:
        raise FileNotFoundError(f"no snapshot below {target_dir}")
    return empty


def identity(df: DataFrame) -> DataFrame:
    return df


def empty_result(spark: SparkSession, aggregate: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The report over no trips: ``finish`` applied to an empty aggregate."""
    return finish(spark.createDataFrame([], aggregate.schema))
