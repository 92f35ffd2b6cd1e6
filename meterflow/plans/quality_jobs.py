"""Data-quality jobs over a warehouse folder, each a function of (spark,
folder), with SQL (DuckDB dialect) stating the same result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.plans import analyses as A
from meterflow.plans import quality, tables
from meterflow.plans.report_jobs import MONTHLY_TOP_TIP_DAYS_SQL, WINDOWED_TRIP_AVERAGES_SQL
from meterflow.schema import DISTANCE, FARE, PASSENGERS, PICKUP_TS, TIP, TOLLS, TOTAL, TRIP_ID, VENDOR
from meterflow.sources.trips import read_deliveries

TRIP_COPIES_SQL = "SELECT trip_id, count(*) AS copies FROM yellow_trips GROUP BY trip_id HAVING count(*) > 1"


def trip_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip ids delivered more than once, with their number of copies."""
    return quality.trip_copies(tables.trips(spark, base_dir))


IMPLAUSIBLE_TRIPS_SQL = """
SELECT "check", trip_rows FROM (
  SELECT count_if(tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup,
         count_if(trip_distance = 0) AS zero_distance,
         count_if(trip_distance > 500.0) AS absurd_distance,
         count_if(total_amount < 0) AS negative_total,
         count_if(abs(total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
                  + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
                  + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0))) > 0.01) AS total_mismatch
  FROM yellow_trips
) UNPIVOT (trip_rows FOR "check" IN (dropoff_before_pickup, zero_distance, absurd_distance, negative_total, total_mismatch))
"""


def implausible_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows failing each plausibility check of the trip table."""
    return quality.implausible_trips(tables.trips(spark, base_dir))


DEDUPLICATED_MONTHLY_TOP_TIP_DAYS_SQL = MONTHLY_TOP_TIP_DAYS_SQL.replace(
    "SELECT * FROM yellow_trips", "SELECT DISTINCT * FROM yellow_trips"
)


def deduplicated_monthly_top_tip_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's five best tip days with repeated deliveries counted once.

    Copies are equal in every column, so the period filter can run first and
    reach the scan; only half-year rows are shuffled by trip id."""
    half_year = A.period_trips(tables.trips(spark, base_dir))
    return A.monthly_top_tip_days(quality.distinct_trips(half_year))


DEDUPLICATED_WINDOWED_TRIP_AVERAGES_SQL = WINDOWED_TRIP_AVERAGES_SQL.replace(
    "SELECT * FROM yellow_trips", "SELECT DISTINCT * FROM yellow_trips"
)


def deduplicated_windowed_trip_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15-day window averages with repeated deliveries counted once."""
    half_year = A.period_trips(tables.trips(spark, base_dir))
    return A.windowed_trip_averages(quality.distinct_trips(half_year))


LATE_DELIVERY_STRAGGLERS_SQL = """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trip_rows,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM yellow_trips_drift WHERE tpep_pickup_datetime >= TIMESTAMP '2022-01-01' AND tpep_pickup_datetime < TIMESTAMP '2022-07-01'
GROUP BY 1
"""


def late_delivery_stragglers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips of the half-year that only arrived in the later July delivery,
    per pickup month, with their first and last pickup."""
    delivery = spark.read.parquet(tables.table_path(base_dir, tables.LATE_DELIVERY))
    return quality.stragglers(delivery, A.HALF_YEAR)


LATE_ARRIVALS_SQL = """
WITH arrived AS (
    SELECT delivery_month, tpep_pickup_datetime AS pickup
    FROM yellow_trips JOIN trip_deliveries USING (trip_id) WHERE delivery_month IS NOT NULL
    UNION ALL SELECT '2022-07', tpep_pickup_datetime FROM yellow_trips_drift
), aged AS (
    SELECT delivery_month, count(*) OVER (PARTITION BY delivery_month) AS delivery_rows,
        CAST(substr(delivery_month, 1, 4) AS INT) * 12 + CAST(substr(delivery_month, 6, 2) AS INT)
            - year(pickup) * 12 - month(pickup) AS months_late
    FROM arrived
)
SELECT delivery_month, CAST(months_late AS INT) AS months_late, count(*) AS late_rows, any_value(delivery_rows) AS delivery_rows
FROM aged WHERE months_late >= 1 GROUP BY ALL
"""


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery, how many trips arrived how many months after their pickup."""
    log = spark.read.parquet(tables.table_path(base_dir, tables.DELIVERY_LOG))
    known = tables.trips(spark, base_dir).join(log.select(TRIP_ID, "delivery_month"), TRIP_ID)
    july = spark.read.parquet(tables.table_path(base_dir, tables.LATE_DELIVERY))
    july = july.select(F.lit(tables.LATE_DELIVERY_MONTH).alias("delivery_month"), PICKUP_TS)
    return quality.late_arrivals(known.select("delivery_month", PICKUP_TS).union(july))


# What the reports read of a trip besides times and zones.
MEASURES = (PASSENGERS, DISTANCE, FARE, TIP, TOLLS, TOTAL)

DELIVERY_VALUE_DRIFT_SQL = """
WITH rows AS (
    SELECT *, 1 AS e, 0 AS n FROM (SELECT VendorID, passenger_count, trip_distance, fare_amount, tip_amount, tolls_amount, total_amount FROM yellow_trips)
    UNION ALL
    SELECT *, 0, 1 FROM (SELECT VendorID, passenger_count, trip_distance, fare_amount, tip_amount, tolls_amount, total_amount FROM yellow_trips_drift)
), each AS (
    SELECT VendorID, e, n, unnest(['passenger_count', 'trip_distance', 'fare_amount', 'tip_amount', 'tolls_amount', 'total_amount']) AS measure,
        unnest([passenger_count, trip_distance, fare_amount, tip_amount, tolls_amount, total_amount]) + 0.0 AS v
    FROM rows
), counted AS (
    SELECT VendorID, measure, v, sum(e) AS e, sum(n) AS n FROM each WHERE v IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT VendorID, measure, sum(e) OVER upto / nullif(sum(e) OVER vendor, 0) AS es, sum(n) OVER upto / nullif(sum(n) OVER vendor, 0) AS ns
    FROM counted
    WINDOW vendor AS (PARTITION BY VendorID, measure), upto AS (PARTITION BY VendorID, measure ORDER BY v)
), apart AS (SELECT VendorID, measure, max(abs(es - ns)) AS distance FROM shares GROUP BY ALL),
counts AS (
    SELECT VendorID, measure, CAST(sum(e) AS BIGINT) AS earlier_rows, CAST(sum(n) AS BIGINT) AS new_rows,
        count(*) FILTER (v IS NULL AND e = 1) AS earlier_missing, count(*) FILTER (v IS NULL AND n = 1) AS new_missing
    FROM each GROUP BY ALL
)
SELECT counts.*, distance FROM counts LEFT JOIN apart USING (VendorID, measure)
"""


def delivery_value_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the July delivery's values differ from the half-year's, per meter vendor
    and measure."""
    earlier, new = (read_deliveries(spark, [tables.table_path(base_dir, name)]) for name in (tables.TRIPS, tables.LATE_DELIVERY))
    return quality.value_drift(earlier, new, VENDOR, MEASURES)
