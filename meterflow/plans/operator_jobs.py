"""Single-operator jobs over the trip tables, each a function of (spark,
warehouse folder). They show one operator at a time on the whole tables and
are the building blocks the reports compose.

Beside each job is SQL (DuckDB dialect) stating the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.numeric import as_long_id
from meterflow.functions.temporal import calendar_date, clock_hour, day_of_month, month_number, weekday_name
from meterflow.operators import filters
from meterflow.plans import analyses as A
from meterflow.plans import tables
from meterflow.plans.report_jobs import PERIOD_CTE, zone_key_sql
from meterflow.schema import DROPOFF_ZONE, PICKUP_TS, PICKUP_ZONE, TOLLS, TRIP_ID, ZONE_ID

# ---------------------------------------------------------------- filters

FILTER_TIME_RANGE_SQL = PERIOD_CTE + "\nSELECT * FROM p"


def filter_time_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips picked up in the half-open half-year."""
    return A.period_trips(tables.trips(spark, base_dir))


FILTER_EQUALS_SQL = "SELECT LocationID FROM taxi_zones WHERE Zone = 'Battery Park'"


def filter_equals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup ids of the zones named exactly 'Battery Park'."""
    return A.zone_ids_named(tables.zones(spark, base_dir), "Battery Park")


FILTER_MONTH_SQL = "SELECT * FROM yellow_trips WHERE month(tpep_pickup_datetime) = 3"


def filter_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips picked up in March of any year."""
    return filters.in_month(tables.trips(spark, base_dir), PICKUP_TS, 3)


FILTER_ABOVE_SQL = "SELECT * FROM yellow_trips WHERE tolls_amount > 0"


def filter_above(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips with a strictly positive toll."""
    return filters.above(tables.trips(spark, base_dir), TOLLS, 0)


FILTER_COLUMNS_DIFFER_SQL = "SELECT * FROM yellow_trips WHERE PULocationID <> DOLocationID"


def filter_columns_differ(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips whose pick-up and drop-off zones are both known and different."""
    return filters.columns_differ(tables.trips(spark, base_dir), PICKUP_ZONE, DROPOFF_ZONE)


FILTER_COLUMNS_DISTINCT_SQL = "SELECT * FROM yellow_trips WHERE PULocationID IS DISTINCT FROM DOLocationID"


def filter_columns_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips whose zones differ under NULL-safe comparison."""
    return filters.columns_distinct(tables.trips(spark, base_dir), PICKUP_ZONE, DROPOFF_ZONE)


FILTER_CONJUNCTION_SQL = PERIOD_CTE + "\nSELECT * FROM p WHERE tolls_amount > 0"


def filter_conjunction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-year trips with a positive toll, all conditions in one filter."""
    trips = tables.trips(spark, base_dir)
    return filters.all_of(trips, [filters.period_predicate(trips, PICKUP_TS, *A.HALF_YEAR), F.col(TOLLS) > 0])


FILTER_GLOBAL_MAX_SQL = PERIOD_CTE + "\nSELECT * FROM p WHERE tip_amount = (SELECT max(tip_amount) FROM p)"


def filter_global_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-year trips whose tip equals the half-year's largest tip."""
    return filters.equal_to_max(A.period_trips(tables.trips(spark, base_dir)), "tip_amount")


# ---------------------------------------------------------------- projections and joins

PROJECT_COLUMNS_SQL = PERIOD_CTE + "\nSELECT tpep_pickup_datetime, PULocationID, DOLocationID, trip_distance, total_amount FROM p"


def project_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-year trips narrowed to the columns the time-bucket reports use."""
    return filters.select_columns(
        A.period_trips(tables.trips(spark, base_dir)),
        [PICKUP_TS, PICKUP_ZONE, DROPOFF_ZONE, "trip_distance", "total_amount"],
    )


_HOUR_SQL = "CAST((hour(tpep_pickup_datetime) + 23) % 24 + 1 AS VARCHAR)"

PROJECT_DERIVED_SQL = PERIOD_CTE + f"""
SELECT trip_id, tpep_pickup_datetime, dayname(tpep_pickup_datetime) AS week_day, {_HOUR_SQL} AS hour_of_the_day FROM p"""


def project_derived(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-year trips with the pickup's weekday name and clock hour added."""
    return A.with_weekday_and_hour(tables.trips(spark, base_dir))


JOIN_DIMENSION_SQL = PERIOD_CTE + f"""
SELECT p.*, z.Borough, z.Zone, z.service_zone
FROM p JOIN taxi_zones z ON p.PULocationID = {zone_key_sql('z.LocationID')}"""


def join_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-year trips with their pick-up zone's borough, name and service zone."""
    return A.trips_with_zone_names(tables.trips(spark, base_dir), tables.zones(spark, base_dir))


PROJECT_JOIN_SIDE_SQL = PERIOD_CTE + f"""
SELECT p.* FROM p JOIN taxi_zones z ON p.PULocationID = {zone_key_sql('z.LocationID')}
WHERE z.Zone = 'Battery Park'"""


def project_join_side(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip columns only of half-year trips that start in 'Battery Park'."""
    return A.trips_from_zone(A.period_trips(tables.trips(spark, base_dir)), tables.zones(spark, base_dir), "Battery Park")


# ---------------------------------------------------------------- scalar functions


def _per_trip(spark: SparkSession, base_dir: str, **derived) -> DataFrame:
    trips = tables.trips(spark, base_dir)
    return trips.select(TRIP_ID, PICKUP_TS, *[c.alias(n) for n, c in derived.items()])


FN_WEEKDAY_NAME_SQL = "SELECT trip_id, tpep_pickup_datetime, dayname(tpep_pickup_datetime) AS week_day FROM yellow_trips"


def fn_weekday_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full English weekday name of each pickup."""
    return _per_trip(spark, base_dir, week_day=weekday_name(PICKUP_TS))


FN_CLOCK_HOUR_SQL = f"SELECT trip_id, tpep_pickup_datetime, {_HOUR_SQL} AS hour_of_the_day FROM yellow_trips"


def fn_clock_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clock hour of each pickup as text '1'..'24', midnight written '24'."""
    return _per_trip(spark, base_dir, hour_of_the_day=clock_hour(PICKUP_TS))


FN_TO_DATE_SQL = "SELECT trip_id, tpep_pickup_datetime, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM yellow_trips"


def fn_to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar date of each pickup."""
    return _per_trip(spark, base_dir, pickup_date=calendar_date(PICKUP_TS))


FN_MONTH_SQL = "SELECT trip_id, tpep_pickup_datetime, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month FROM yellow_trips"


def fn_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar month of each pickup."""
    return _per_trip(spark, base_dir, month=month_number(PICKUP_TS))


FN_DAY_OF_MONTH_SQL = "SELECT trip_id, tpep_pickup_datetime, CAST(day(tpep_pickup_datetime) AS INTEGER) AS day_of_month FROM yellow_trips"


def fn_day_of_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day of the month of each pickup."""
    return _per_trip(spark, base_dir, day_of_month=day_of_month(PICKUP_TS))


FN_DIVIDE_SQL = "SELECT trip_id, tip_amount, fare_amount, tip_amount / nullif(fare_amount, 0) AS tip_ratio FROM yellow_trips"


def fn_divide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tip as a fraction of fare per trip; NULL where the fare is zero."""
    return A.tip_ratios(tables.trips(spark, base_dir))


FN_COERCE_SQL = f"SELECT LocationID, {zone_key_sql()} AS zone_id FROM taxi_zones"


def fn_coerce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each lookup id read as a number, NULL for malformed ids."""
    return tables.zones(spark, base_dir).select(ZONE_ID, as_long_id(ZONE_ID).alias("zone_id"))


_ANCHOR_SQL = "(SELECT CAST(min(tpep_pickup_datetime) AS DATE) FROM p)"

FN_DATE_DIFF_SQL = PERIOD_CTE + f"""
SELECT trip_id, tpep_pickup_datetime, CAST(CAST(tpep_pickup_datetime AS DATE) - {_ANCHOR_SQL} AS INTEGER) AS days_since_first FROM p"""


def fn_date_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole days from the first half-year pickup date to each trip's date."""
    return A.days_since_first(tables.trips(spark, base_dir))


FN_FLOOR_DIVIDE_SQL = PERIOD_CTE + f"""
SELECT trip_id, tpep_pickup_datetime, CAST((CAST(tpep_pickup_datetime AS DATE) - {_ANCHOR_SQL}) // 15 AS BIGINT) AS bucket FROM p"""


def fn_floor_divide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each half-year trip's 15-day bucket counted from the first date."""
    return A.bucket_numbers(tables.trips(spark, base_dir))


# ---------------------------------------------------------------- aggregates

AGG_GLOBAL_MAX_SQL = PERIOD_CTE + "\nSELECT max(tip_amount) AS max_tip_amount FROM p"


def agg_global_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """The largest tip of the half-year."""
    return A.largest_tip(tables.trips(spark, base_dir))


AGG_EARLIEST_SQL = PERIOD_CTE + """
SELECT min(tpep_pickup_datetime) AS first_pickup, CAST(min(tpep_pickup_datetime) AS DATE) AS first_date
FROM p WHERE PULocationID IS DISTINCT FROM DOLocationID"""


def agg_earliest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earliest half-year pickup between distinct zones, and its date."""
    return A.earliest_distinct_zone_pickup(tables.trips(spark, base_dir))


AGG_GROUPED_MAX_SQL = PERIOD_CTE + f"""
SELECT {_HOUR_SQL} AS hour_of_the_day, dayname(tpep_pickup_datetime) AS week_day,
       max(passenger_count) AS max_passengers FROM p GROUP BY 1, 2"""


def agg_grouped_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest single-trip passenger count per weekday and clock hour."""
    return A.weekday_hour_maxima(tables.trips(spark, base_dir))


AGG_GROUPED_AVG_SQL = PERIOD_CTE + """
SELECT PULocationID, avg(trip_distance) AS avg_trip_distance, avg(total_amount) AS avg_total_amount,
       count(*) AS trips FROM p GROUP BY PULocationID"""


def agg_grouped_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean distance and total per pick-up zone over the half-year."""
    return A.zone_averages(tables.trips(spark, base_dir))


AGG_RATIO_OF_SUMS_SQL = PERIOD_CTE + """
SELECT CAST(day(tpep_pickup_datetime) AS INTEGER) AS day_of_month, CAST(month(tpep_pickup_datetime) AS INTEGER) AS "month",
       sum(tip_amount) / nullif(sum(fare_amount), 0) AS average_tip_percentage FROM p GROUP BY 1, 2"""


def agg_ratio_of_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total tips over total fares for every day of the half-year."""
    return A.tip_ratio_days(A.period_trips(tables.trips(spark, base_dir)))


AGG_TUMBLING_WINDOW_SQL = PERIOD_CTE + """
SELECT w AS "start", w + INTERVAL 15 DAY AS "end", count(*) AS trips
FROM (SELECT time_bucket(INTERVAL 15 DAY, tpep_pickup_datetime, TIMESTAMP '1970-01-01') AS w FROM p) GROUP BY w"""


def agg_tumbling_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-year trips per 15-day window aligned to the Unix epoch."""
    return A.trip_counts_per_window(tables.trips(spark, base_dir))


AGG_ANCHORED_BUCKETS_SQL = PERIOD_CTE + f""",
b AS (SELECT (CAST(tpep_pickup_datetime AS DATE) - {_ANCHOR_SQL}) // 15 AS bucket FROM p)
SELECT CAST(bucket AS BIGINT) AS bucket, CAST({_ANCHOR_SQL} + CAST(15 * bucket AS INTEGER) AS DATE) AS first_date, count(*) AS trips
FROM b GROUP BY bucket"""


def agg_anchored_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-year trips per 15-day bucket counted from the first trip's date."""
    return A.trip_counts_per_bucket(tables.trips(spark, base_dir))


AGG_TIME_EXTENT_SQL = PERIOD_CTE + """
SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS "month", min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup FROM p GROUP BY 1"""


def agg_time_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last pickup of each month of the half-year."""
    return A.monthly_pickup_extent(tables.trips(spark, base_dir))


AGG_SUM_COUNT_MEAN_SQL = PERIOD_CTE + """
SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS "month", sum(total_amount) AS total_amount_sum,
       count(total_amount) AS priced_trips, sum(total_amount) / nullif(count(total_amount), 0) AS avg_total_amount
FROM p GROUP BY 1"""


def agg_sum_count_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, the sum and count of total amounts and their quotient."""
    return A.monthly_total_amounts(tables.trips(spark, base_dir))


# ---------------------------------------------------------------- windows, rankings and order

WINDOW_PARTITION_MAX_SQL = PERIOD_CTE + """
SELECT trip_id, tpep_pickup_datetime, tolls_amount,
       max(tolls_amount) OVER (PARTITION BY month(tpep_pickup_datetime)) AS max_tolls_amount
FROM p WHERE tolls_amount > 0"""


def window_partition_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tolled half-year trip with the largest toll of its month."""
    return A.tolls_with_month_max(tables.trips(spark, base_dir))


WINDOW_ROW_NUMBER_SQL = PERIOD_CTE + f"""
SELECT CAST(h AS VARCHAR) AS hour_of_the_day, week_day, max_passengers,
       CAST(row_number() OVER (PARTITION BY week_day ORDER BY max_passengers DESC NULLS LAST, h) AS INTEGER) AS "rank"
FROM (SELECT (hour(tpep_pickup_datetime) + 23) % 24 + 1 AS h, dayname(tpep_pickup_datetime) AS week_day,
             max(passenger_count) AS max_passengers FROM p GROUP BY 1, 2)"""


def window_row_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every weekday's clock hours numbered by busiest trip, ties by hour."""
    return A.weekday_hours_numbered(tables.trips(spark, base_dir))


WINDOW_RANK_SQL = f"""
SELECT *, CAST(rank() OVER (PARTITION BY "month" ORDER BY average_tip_percentage DESC NULLS LAST) AS INTEGER) AS "rank"
FROM ({AGG_RATIO_OF_SUMS_SQL})"""


def window_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every day of each month ranked by tip-to-fare ratio, ties sharing a rank."""
    return A.ranked_tip_days(tables.trips(spark, base_dir))


TOPK_EXACT_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY "month" ORDER BY average_tip_percentage DESC NULLS LAST, day_of_month) AS INTEGER) AS "rank"
FROM ({AGG_RATIO_OF_SUMS_SQL})
QUALIFY "rank" <= 5"""


def topk_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly five days per month by tip-to-fare ratio, ties to the earlier day."""
    return A.monthly_top_tip_days_exact(tables.trips(spark, base_dir))


TOPK_WITH_TIES_SQL = f"""
SELECT *, CAST(rank() OVER (PARTITION BY week_day ORDER BY max_passengers DESC NULLS LAST) AS INTEGER) AS "rank"
FROM ({AGG_GROUPED_MAX_SQL})
QUALIFY "rank" <= 3"""


def topk_with_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each weekday's top three hours by busiest trip, ties at the cut kept."""
    return A.weekday_peak_hours_with_ties(tables.trips(spark, base_dir))


GROUP_MAX_ROWS_SQL = PERIOD_CTE + """
SELECT * FROM p WHERE PULocationID IS NOT NULL AND tip_amount IS NOT NULL
QUALIFY tip_amount = max(tip_amount) OVER (PARTITION BY PULocationID)"""


def group_max_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pick-up zone, every half-year trip tied for the zone's highest tip."""
    return A.zone_top_tip_rows(tables.trips(spark, base_dir))


SORT_ASCENDING_SQL = PERIOD_CTE + "\nSELECT * FROM p ORDER BY tpep_pickup_datetime"


def sort_ascending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every half-year trip, ordered by pickup time."""
    return A.trips_by_pickup_time(tables.trips(spark, base_dir))
