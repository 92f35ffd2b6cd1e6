"""Jobs that keep daily summaries per delivery and answer from these, over a warehouse
folder; the summaries go to fresh folders below the shared folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterflow.plans import saved_totals, tables
from meterflow.plans.analyses import period_trips
from meterflow.plans.ingest_jobs import SCAN_MERGE_SCHEMA_SQL
from meterflow.session import fresh_subdir
from meterflow.sources.trips import read_deliveries

# Ranges of dates and percents that fares are reported for unless others are asked.
RANGES = (("2022-01-01", "2022-06-30"), ("2022-03-01", "2022-03-31"), ("2022-05-30", "2022-06-05"))
PERCENTS = (10, 50, 90)

INCREMENTAL_DAILY_TOTALS_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID, count(*) AS trips,
    round(sum(trip_distance), 2) AS trip_distance, round(sum(fare_amount), 2) AS fare_amount,
    round(sum(tip_amount), 2) AS tip_amount, round(sum(total_amount), 2) AS total_amount
FROM ({SCAN_MERGE_SCHEMA_SQL}) GROUP BY ALL
"""


def incremental_daily_totals(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Totals per day and pick-up zone: saved for the half-year, then brought up to date
    from the July delivery alone. With a ``target`` that holds them already, nothing is
    added twice."""
    target = target or fresh_subdir(spark, "daily_totals")
    for name in (tables.TRIPS, tables.LATE_DELIVERY):
        delivery = read_deliveries(spark, [tables.table_path(base_dir, name)])
        saved_totals.add_to_daily_totals(delivery, target, name)
    return saved_totals.read_daily_totals(spark, target)


def fare_percentiles_by_period(
    spark: SparkSession, base_dir: str, ranges: Sequence[tuple[str, str]] = RANGES, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Low, typical and high fares of any range of dates, from saved daily summaries."""
    target = fresh_subdir(spark, "daily_fares")
    saved_totals.add_fare_summaries(period_trips(tables.trips(spark, base_dir)), target, tables.TRIPS)
    return saved_totals.fare_percentiles(spark, target, ranges, percents)
