"""Jobs for the trip reports, each a function of (spark, warehouse folder).

Beside each job is SQL (DuckDB dialect, tables as views under their names)
that states the same result; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.plans import analyses as A
from meterflow.plans import tables

# Half-year pickups, the first step of every report.
PERIOD_CTE = """
WITH p AS (
  SELECT * FROM yellow_trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2022-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2022-07-01 00:00:00'
)"""



def zone_key_sql(column: str = "LocationID") -> str:
    """A lookup id read as a number; anything but optional sign and digits is NULL."""
    return f"CASE WHEN regexp_full_match({column}, '[+-]?[0-9]+') THEN TRY_CAST({column} AS BIGINT) END"


TOP_TIP_TRIPS_SQL = PERIOD_CTE + f""",
sel AS (
  SELECT p.* FROM p JOIN taxi_zones z ON p.PULocationID = {zone_key_sql('z.LocationID')}
  WHERE z.Zone = 'Battery Park' AND month(p.tpep_pickup_datetime) = 3
)
SELECT * FROM sel WHERE tip_amount = (SELECT max(tip_amount) FROM sel)
"""


def top_tip_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """March trips from zone 'Battery Park' tied for the highest tip."""
    return A.top_tip_trips(tables.trips(spark, base_dir), tables.zones(spark, base_dir))


MONTHLY_TOP_TOLL_TRIPS_SQL = PERIOD_CTE + """
SELECT * FROM p WHERE tolls_amount > 0
QUALIFY tolls_amount = max(tolls_amount) OVER (PARTITION BY month(tpep_pickup_datetime))
ORDER BY tpep_pickup_datetime
"""


def monthly_top_toll_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's trips tied for the highest positive toll, by pickup time."""
    return A.monthly_top_toll_trips(tables.trips(spark, base_dir))


def _window_sql(offset: str) -> str:
    return PERIOD_CTE + f"""
SELECT w AS "start", w + INTERVAL 15 DAY AS "end",
       avg(trip_distance) AS avg_trip_distance, avg(total_amount) AS avg_total_amount
FROM (SELECT *, time_bucket(INTERVAL 15 DAY, tpep_pickup_datetime, TIMESTAMP '{offset}') AS w
      FROM p WHERE PULocationID <> DOLocationID)
GROUP BY w ORDER BY w
"""


WINDOWED_TRIP_AVERAGES_SQL = _window_sql("1970-01-01 00:00:00")
WINDOWED_TRIP_AVERAGES_OFFSET_SQL = _window_sql("1970-01-04 00:00:00")


def windowed_trip_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean distance and total of trips between different zones per 15-day
    window aligned to the Unix epoch."""
    return A.windowed_trip_averages(tables.trips(spark, base_dir))


def windowed_trip_averages_offset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15-day window averages with windows shifted three days, so that one
    starts on the first day of the half-year."""
    return A.windowed_trip_averages(tables.trips(spark, base_dir), offset_days=3)


def _weekday_hours_sql(measure: str, alias: str) -> str:
    return PERIOD_CTE + f"""
SELECT CAST(h AS VARCHAR) AS hour_of_the_day, week_day, {alias},
       CAST(row_number() OVER (PARTITION BY week_day ORDER BY {alias} DESC NULLS LAST, h) AS INTEGER) AS "rank"
FROM (SELECT (hour(tpep_pickup_datetime) + 23) % 24 + 1 AS h, dayname(tpep_pickup_datetime) AS week_day,
             {measure}(passenger_count) AS {alias}
      FROM p GROUP BY 1, 2)
QUALIFY "rank" <= 3
"""


WEEKDAY_PEAK_HOURS_SQL = _weekday_hours_sql("max", "max_passengers")
WEEKDAY_PEAK_HOURS_TOTAL_SQL = _weekday_hours_sql("sum", "total_passengers")


def weekday_peak_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each weekday's three clock hours whose busiest trip carried the most
    passengers; ties broken by the earlier hour."""
    return A.weekday_peak_hours(tables.trips(spark, base_dir))


def weekday_peak_hours_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each weekday's three clock hours carrying the most passengers in total."""
    return A.weekday_peak_hours(tables.trips(spark, base_dir), measure="sum")


def _tip_days_sql(source: str) -> str:
    return f"""
WITH p AS (
  SELECT * FROM {source}
  WHERE tpep_pickup_datetime >= TIMESTAMP '2022-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2022-07-01 00:00:00'
)
SELECT *, CAST(rank() OVER (PARTITION BY "month" ORDER BY average_tip_percentage DESC NULLS LAST) AS INTEGER) AS "rank"
FROM (SELECT CAST(day(tpep_pickup_datetime) AS INTEGER) AS day_of_month,
             CAST(month(tpep_pickup_datetime) AS INTEGER) AS "month",
             sum(tip_amount) / nullif(sum(fare_amount), 0) AS average_tip_percentage
      FROM p GROUP BY 1, 2)
QUALIFY "rank" <= 5
"""


MONTHLY_TOP_TIP_DAYS_SQL = _tip_days_sql("yellow_trips")


def monthly_top_tip_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's five best days by total tips over total fares, ties kept."""
    return A.monthly_top_tip_days(tables.trips(spark, base_dir))


def _anchored_sql(days: int) -> str:
    return PERIOD_CTE + f"""
SELECT min(tpep_pickup_datetime) AS "start", max(tpep_pickup_datetime) AS "end",
       avg(trip_distance) AS avg_trip_distance, avg(total_amount) AS avg_total_amount
FROM (SELECT *, (CAST(tpep_pickup_datetime AS DATE) - CAST(min(tpep_pickup_datetime) OVER () AS DATE)) // {days} AS b
      FROM p WHERE PULocationID IS DISTINCT FROM DOLocationID)
GROUP BY b ORDER BY b
"""


ANCHORED_TRIP_AVERAGES_SQL = _anchored_sql(15)
DAILY_TRIP_AVERAGES_SQL = _anchored_sql(1)


def anchored_trip_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean distance and total per 15-day bucket counted from the first
    trip's date, with each bucket's first and last pickup."""
    return A.anchored_trip_averages(tables.trips(spark, base_dir))


def daily_trip_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The anchored summary with one bucket per calendar day."""
    return A.daily_trip_averages(tables.trips(spark, base_dir))


LIMIT_FIRST_SQL = f"SELECT * FROM ({DAILY_TRIP_AVERAGES_SQL}) ORDER BY \"start\" LIMIT 1"


def first_daily_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earliest daily bucket of the daily averages."""
    return A.first_daily_average(tables.trips(spark, base_dir))


# ---------------------------------------------------------------- variants

YEAR_MONTH_TOP_TOLL_TRIPS_SQL = """
SELECT * FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL AND tolls_amount > 0
QUALIFY tolls_amount = max(tolls_amount) OVER (PARTITION BY year(tpep_pickup_datetime), month(tpep_pickup_datetime))
ORDER BY tpep_pickup_datetime
"""


def year_month_top_toll_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Over every recorded pickup, each year-and-month's top-toll trips."""
    return A.year_month_top_toll_trips(tables.trips(spark, base_dir))


YEAR_MONTH_TOP_TIP_DAYS_SQL = """
SELECT *, CAST(rank() OVER (PARTITION BY "year", "month" ORDER BY average_tip_percentage DESC NULLS LAST) AS INTEGER) AS "rank"
FROM (SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS "year",
             CAST(month(tpep_pickup_datetime) AS INTEGER) AS "month",
             CAST(day(tpep_pickup_datetime) AS INTEGER) AS day_of_month,
             sum(tip_amount) / nullif(sum(fare_amount), 0) AS average_tip_percentage
      FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2, 3)
QUALIFY "rank" <= 5
"""


def year_month_top_tip_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Over every recorded pickup, each year-and-month's five best tip days."""
    return A.year_month_top_tip_days(tables.trips(spark, base_dir))


# Both deliveries as one table; the drifted integer columns compare as numbers.
ALL_DELIVERIES_VIEW_SQL = """
SELECT trip_id, tpep_pickup_datetime, PULocationID, DOLocationID, trip_distance, total_amount,
       tip_amount, fare_amount FROM yellow_trips
UNION ALL
SELECT trip_id, tpep_pickup_datetime, PULocationID, DOLocationID, trip_distance, total_amount,
       tip_amount, fare_amount FROM yellow_trips_drift
"""

WINDOWED_TRIP_AVERAGES_ALL_DELIVERIES_SQL = WINDOWED_TRIP_AVERAGES_SQL.replace(
    "SELECT * FROM yellow_trips", f"SELECT * FROM ({ALL_DELIVERIES_VIEW_SQL})"
)
MONTHLY_TOP_TIP_DAYS_ALL_DELIVERIES_SQL = _tip_days_sql(f"({ALL_DELIVERIES_VIEW_SQL})")


def windowed_trip_averages_all_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15-day window averages over every delivery, late July-file
    stragglers from the half-year included."""
    return A.windowed_trip_averages(tables.all_deliveries(spark, base_dir))


def monthly_top_tip_days_all_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's five best tip days over every delivery, ties kept."""
    return A.monthly_top_tip_days(tables.all_deliveries(spark, base_dir))


ZONE_TOP_TIP_TRIPS_SQL = PERIOD_CTE + f""",
j AS (SELECT p.*, z.Zone FROM p JOIN taxi_zones z ON p.PULocationID = {zone_key_sql('z.LocationID')})
SELECT * FROM j
QUALIFY tip_amount = max(tip_amount) OVER (PARTITION BY Zone, month(tpep_pickup_datetime))
"""


def zone_top_tip_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pick-up zone name and month, the trips tied for the highest tip."""
    return A.zone_top_tip_trips(tables.trips(spark, base_dir), tables.zones(spark, base_dir))


MONTHLY_TOP_TOLL_TRIPS_WITH_ZONES_SQL = f"""
WITH w AS ({MONTHLY_TOP_TOLL_TRIPS_SQL.replace('ORDER BY tpep_pickup_datetime', '')}),
z AS (SELECT {zone_key_sql()} AS id, Zone FROM taxi_zones)
SELECT w.*, zp.Zone AS pickup_zone, zd.Zone AS dropoff_zone
FROM w LEFT JOIN z zp ON w.PULocationID = zp.id LEFT JOIN z zd ON w.DOLocationID = zd.id
ORDER BY w.tpep_pickup_datetime
"""


def monthly_top_toll_trips_with_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's top-toll trips with pick-up and drop-off zone names."""
    return A.monthly_top_toll_trips_with_zones(tables.trips(spark, base_dir), tables.zones(spark, base_dir))


BOROUGH_WINDOWED_TRIP_AVERAGES_SQL = PERIOD_CTE + f"""
SELECT Borough, w AS "start", w + INTERVAL 15 DAY AS "end", count(*) AS trips,
       avg(trip_distance) AS avg_trip_distance, avg(total_amount) AS avg_total_amount
FROM (SELECT p.*, z.Borough, time_bucket(INTERVAL 15 DAY, tpep_pickup_datetime, TIMESTAMP '1970-01-01') AS w
      FROM p JOIN taxi_zones z ON p.PULocationID = {zone_key_sql('z.LocationID')}
      WHERE PULocationID <> DOLocationID)
GROUP BY Borough, w
"""


def borough_windowed_trip_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15-day window averages of trips between zones, per pick-up borough."""
    return A.borough_windowed_trip_averages(tables.trips(spark, base_dir), tables.zones(spark, base_dir))


OUT_OF_PERIOD_TRIPS_SQL = """
SELECT reason, count(*) AS trip_rows, min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM (SELECT *, CASE WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup'
                     WHEN tpep_pickup_datetime < TIMESTAMP '2022-01-01 00:00:00' THEN 'before_period'
                     WHEN tpep_pickup_datetime >= TIMESTAMP '2022-07-01 00:00:00' THEN 'after_period'
                     ELSE 'in_period' END AS reason FROM yellow_trips)
GROUP BY reason
"""


def out_of_period_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip rows per reason the half-year filter keeps or drops them."""
    return A.out_of_period_trips(tables.trips(spark, base_dir))


ZONE_PAIR_TRIP_COUNTS_SQL = PERIOD_CTE + f""",
g AS (SELECT PULocationID, DOLocationID, count(*) AS trips,
             avg(trip_distance) AS avg_trip_distance, avg(total_amount) AS avg_total_amount
      FROM p GROUP BY PULocationID, DOLocationID),
z AS (SELECT {zone_key_sql()} AS id, Zone FROM taxi_zones)
SELECT g.PULocationID, g.DOLocationID, zp.Zone AS pickup_zone, zd.Zone AS dropoff_zone,
       trips, avg_trip_distance, avg_total_amount
FROM g LEFT JOIN z zp ON g.PULocationID = zp.id LEFT JOIN z zd ON g.DOLocationID = zd.id
"""


def zone_pair_trip_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips, mean distance and mean total per (pick-up, drop-off) zone pair of
    the half-year, with both zone names: the busiest routes."""
    return A.zone_pair_summary(tables.trips(spark, base_dir), tables.zones(spark, base_dir))


ZONE_PAIR_TOP_ROUTES_SQL = PERIOD_CTE + f""",
g AS (SELECT PULocationID, DOLocationID, count(*) AS trips FROM p GROUP BY PULocationID, DOLocationID),
b AS (SELECT DISTINCT {zone_key_sql()} AS id, Borough FROM taxi_zones),
r AS (SELECT g.*, b.Borough AS pickup_borough,
             rank() OVER (PARTITION BY b.Borough ORDER BY g.trips DESC) AS rank
      FROM g LEFT JOIN b ON g.PULocationID = b.id),
z AS (SELECT {zone_key_sql()} AS id, Zone FROM taxi_zones)
SELECT r.pickup_borough, r.rank, r.PULocationID, r.DOLocationID,
       zp.Zone AS pickup_zone, zd.Zone AS dropoff_zone, r.trips
FROM r LEFT JOIN z zp ON r.PULocationID = zp.id LEFT JOIN z zd ON r.DOLocationID = zd.id
WHERE r.rank <= 5
"""


def zone_pair_top_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pick-up borough, the five zone pairs with the most half-year trips,
    ties kept, with both zone names: each borough's busiest routes."""
    return A.zone_pair_top_routes(tables.trips(spark, base_dir), tables.zones(spark, base_dir))


CARD_MONTHLY_TOP_TIP_DAYS_SQL = _tip_days_sql("(SELECT * FROM yellow_trips WHERE payment_type = 1)")


def card_monthly_top_tip_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's five best tip-to-fare days over card-paid trips, whose
    tips are the only ones recorded; ties kept."""
    return A.card_monthly_top_tip_days(tables.trips(spark, base_dir))


PAYMENT_TYPE_TIP_RATIOS_SQL = PERIOD_CTE + """
SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS "month", payment_type, count(*) AS trips,
       sum(tip_amount) AS total_tips, sum(fare_amount) AS total_fares,
       sum(tip_amount) / nullif(sum(fare_amount), 0) AS tip_ratio
FROM p GROUP BY 1, 2
"""


def payment_type_tip_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and payment type of the half-year: trips, tips, fares and
    tips over fares, to show how much unrecorded cash tips dilute the ratio."""
    return A.payment_type_tip_ratios(tables.trips(spark, base_dir))
