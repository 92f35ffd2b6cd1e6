"""The trip analyses, as functions from trip (and zone) DataFrames to results.

Each analysis first keeps the pickups of its period (half-open, wall clock),
then composes operators from :mod:`meterflow.operators`. Nothing is collected:
the caller decides whether to show, save or stream the result.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.numeric import as_long_id, safe_divide
from meterflow.functions.temporal import (
    calendar_date,
    clock_hour,
    clock_hour_number,
    day_of_month,
    days_between,
    floor_bucket,
    month_number,
    weekday_name,
    year_number,
)
from meterflow.operators.aggregates import (
    earliest,
    earliest_date,
    global_max,
    grouped_avg,
    ratio_of_sums,
    sum_count_mean,
    time_extent,
)
from meterflow.operators.buckets import window_aggregate
from meterflow.operators.filters import (
    above,
    columns_differ,
    columns_distinct,
    equal_to_max,
    equals,
    in_month,
    in_period,
    period_predicate,
)
from meterflow.operators.joins import bounded_count, broadcast_if_small, join_dimension
from meterflow.operators.ranking import (
    attach_group_max,
    first_row,
    group_max_rows,
    rank_within,
    row_number_within,
    top_k_exact,
    sort_bounded,
    sort_spread,
    top_k_with_ties,
)
from meterflow.schema import (
    DISTANCE,
    DROPOFF_ZONE,
    FARE,
    HALF_YEAR,
    PASSENGERS,
    PICKUP_TS,
    PICKUP_ZONE,
    TIP,
    TOLLS,
    TOTAL,
    TRIP_ID,
    ZONE_BOROUGH,
    ZONE_ID,
    ZONE_NAME,
    ZONE_SERVICE,
)

Period = tuple[str, str]

# Bounds on group counts that follow from the domain of the key.
MONTHS_PER_YEAR = 12
YEARS = 9999

# The two means the time-bucket reports give, by input column.
_AVERAGES = {DISTANCE: "avg_trip_distance", TOTAL: "avg_total_amount"}


# ---------------------------------------------------------------- periods


def period_trips(trips: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    """Trips picked up in ``[lo, hi)``; NULL pickups are out."""
    return in_period(trips, PICKUP_TS, *period)


def _month_range(period: Period, month: int) -> Period | None:
    """The part of ``period`` in calendar ``month``, when the period lies in
    one year; a plain range lets the scan skip row groups, ``month()`` cannot."""
    lo, hi = (datetime.fromisoformat(p) for p in period)
    last = hi - timedelta(microseconds=1)
    if lo.year != last.year:
        return None
    start = datetime(lo.year, month, 1)
    end = datetime(lo.year + 1, 1, 1) if month == 12 else datetime(lo.year, month + 1, 1)
    start, end = max(start, lo), min(end, hi)
    if start >= end:
        return (str(lo), str(lo))
    return (str(start), str(end))


def month_trips(trips: DataFrame, month: int, period: Period = HALF_YEAR) -> DataFrame:
    """Period trips picked up in calendar ``month``."""
    narrowed = _month_range(period, month)
    base = in_period(trips, PICKUP_TS, *narrowed) if narrowed else period_trips(trips, period)
    return in_month(base, PICKUP_TS, month)


def zone_ids_named(zones: DataFrame, zone_name: str) -> DataFrame:
    """Lookup ids of the zones named exactly ``zone_name`` (case and blanks matter)."""
    return equals(zones, ZONE_NAME, zone_name).select(ZONE_ID)


# ---------------------------------------------------------------- top trips


def top_tip_trips(trips: DataFrame, zones: DataFrame, zone_name: str = "Battery Park", month: int = 3, period: Period = HALF_YEAR) -> DataFrame:
    """All trips of ``month`` starting in zones named ``zone_name`` that tie for
    the highest tip. Whole trip rows; a lookup id listed twice repeats a trip."""
    selected = trips_from_zone(month_trips(trips, month, period), zones, zone_name)
    return equal_to_max(selected, TIP)


def trips_from_zone(trips: DataFrame, zones: DataFrame, zone_name: str) -> DataFrame:
    """Trips whose pickup zone is one of the zones named ``zone_name``; trip
    columns only, one row per matching lookup row."""
    return join_dimension(trips, zone_ids_named(zones, zone_name), PICKUP_ZONE, ZONE_ID, dim_columns=[])


def monthly_toll_winners(trips: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    """Per calendar month, every trip tied for the month's highest positive
    toll, in no particular order."""
    tolled = above(period_trips(trips, period), TOLLS, 0).withColumn("_month", month_number(PICKUP_TS))
    return group_max_rows(tolled, ["_month"], TOLLS, known_groups=MONTHS_PER_YEAR).drop("_month")


def monthly_top_toll_trips(trips: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    """Per calendar month, every trip tied for the month's highest positive
    toll, ordered by pickup time."""
    return sort_spread(monthly_toll_winners(trips, period), [PICKUP_TS], settle=True)


def year_month_top_toll_trips(trips: DataFrame) -> DataFrame:
    """Per (year, month) of every recorded pickup, the trips tied for the
    highest positive toll, ordered by pickup time."""
    tolled = above(trips.where(F.col(PICKUP_TS).isNotNull()), TOLLS, 0).withColumns(
        {"_year": year_number(PICKUP_TS), "_month": month_number(PICKUP_TS)}
    )
    winners = group_max_rows(tolled, ["_year", "_month"], TOLLS, known_groups=YEARS * MONTHS_PER_YEAR)
    return sort_spread(winners.drop("_year", "_month"), [PICKUP_TS], settle=True)


def attach_zone_names(df: DataFrame, zones: DataFrame, columns: dict[str, str], lookup_rows: int | None = None) -> DataFrame:
    """Adds the lookup's zone name for each id column (``{id column: name
    column}``); an id without a lookup row, or NULL, gets a NULL name and the
    row is kept. The lookup is broadcast once its size is proven small, by
    ``lookup_rows`` when the caller has counted it already."""
    names = broadcast_if_small(
        zones.select(as_long_id(ZONE_ID).alias("_id"), F.col(ZONE_NAME).alias("_name")).where(F.col("_id").isNotNull()),
        known_rows=lookup_rows,
    )
    out = df
    for id_column, name_column in columns.items():
        side = names.select(F.col("_id").alias(f"_id_{name_column}"), F.col("_name").alias(name_column))
        out = out.join(side, out[id_column] == side[f"_id_{name_column}"], "left").drop(f"_id_{name_column}")
    return out


def monthly_top_toll_trips_with_zones(trips: DataFrame, zones: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    """The monthly top-toll trips with pick-up and drop-off zone names; a trip
    without a matching lookup row keeps NULL names."""
    winners = monthly_toll_winners(trips, period)
    named = attach_zone_names(winners, zones, {PICKUP_ZONE: "pickup_zone", DROPOFF_ZONE: "dropoff_zone"})
    return sort_spread(named.select(*winners.columns, "pickup_zone", "dropoff_zone"), [PICKUP_TS], settle=True)


def zone_pair_summary(trips: DataFrame, zones: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    """Trips, mean distance and mean total per (pick-up zone, drop-off zone)
    pair of the period, with both zone names. NULL ids form their own pairs.

    The pairs are aggregated first (partial counts per task, so a hot zone
    costs nothing extra) and only the pair summaries meet the lookup."""
    pairs = grouped_avg(period_trips(trips, period), [PICKUP_ZONE, DROPOFF_ZONE], _AVERAGES, count_alias="trips")
    named = attach_zone_names(pairs, zones, {PICKUP_ZONE: "pickup_zone", DROPOFF_ZONE: "dropoff_zone"})
    return named.select(PICKUP_ZONE, DROPOFF_ZONE, "pickup_zone", "dropoff_zone", "trips", *_AVERAGES.values())


def zone_pair_top_routes(trips: DataFrame, zones: DataFrame, period: Period = HALF_YEAR, k: int = 5) -> DataFrame:
    """Per pick-up borough, the ``k`` (pick-up zone, drop-off zone) pairs with
    the most trips of the period, ranked with ties kept at the cut, with both
    zone names.

    A pair ranks under every borough the lookup gives its pick-up id (once per
    distinct borough); a pick-up id without a lookup row, or NULL, ranks under a
    NULL borough. Trips are counted per pair before any ranking (partial counts
    per task), so the ranking window only sees pair counts, whose number is
    bounded by the zone ids rather than by the trips; the rank filter also lets
    Spark keep at most the top rows per borough before that window's shuffle.
    """
    pairs = period_trips(trips, period).groupBy(PICKUP_ZONE, DROPOFF_ZONE).agg(F.count(F.lit(1)).alias("trips"))
    # One count of the lookup bounds both broadcast sides: neither has more rows.
    lookup_rows = bounded_count(zones)
    boroughs = broadcast_if_small(
        zones.select(as_long_id(ZONE_ID).alias("_id"), F.col(ZONE_BOROUGH).alias("pickup_borough"))
        .where(F.col("_id").isNotNull())
        .distinct(),
        known_rows=lookup_rows,
    )
    keyed = pairs.join(boroughs, pairs[PICKUP_ZONE] == boroughs["_id"], "left").drop("_id")
    ranked = top_k_with_ties(keyed, ["pickup_borough"], [F.col("trips").desc()], k)
    named = attach_zone_names(ranked, zones, {PICKUP_ZONE: "pickup_zone", DROPOFF_ZONE: "dropoff_zone"}, lookup_rows)
    return named.select("pickup_borough", "rank", PICKUP_ZONE, DROPOFF_ZONE, "pickup_zone", "dropoff_zone", "trips")


def zone_top_tip_trips(trips: DataFrame, zones: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    """Per pick-up zone name and calendar month, every trip tied for the
    highest tip. Ids sharing a name form one group; NULL names one of their own."""
    lookup_rows = bounded_count(zones)
    joined = join_dimension(period_trips(trips, period), zones, PICKUP_ZONE, ZONE_ID, dim_columns=[ZONE_NAME], dim_rows=lookup_rows)
    keyed = joined.withColumn("_month", month_number(PICKUP_TS))
    # Every group is a lookup name and a month, so the lookup's size bounds them.
    groups = lookup_rows * MONTHS_PER_YEAR if lookup_rows is not None else None
    return group_max_rows(keyed, [ZONE_NAME, "_month"], TIP, known_groups=groups).drop("_month")


def zone_top_tip_rows(trips: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    """Per pick-up zone id, every trip tied for the zone's highest tip."""
    known = period_trips(trips, period).where(F.col(PICKUP_ZONE).isNotNull() & F.col(TIP).isNotNull())
    return group_max_rows(known, [PICKUP_ZONE], TIP)


def tolls_with_month_max(trips: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    """Each tolled period trip with the largest toll of its calendar month."""
    tolled = above(period_trips(trips, period), TOLLS, 0).withColumn("_month", month_number(PICKUP_TS))
    out = attach_group_max(tolled, ["_month"], TOLLS, "max_tolls_amount", known_groups=MONTHS_PER_YEAR)
    return out.select(TRIP_ID, PICKUP_TS, TOLLS, "max_tolls_amount")


# ---------------------------------------------------------------- time buckets


def _average_columns() -> list[Column]:
    return [F.avg(c).alias(name) for c, name in _AVERAGES.items()]


def window_averages(trips: DataFrame, period: Period = HALF_YEAR, days: int = 15, offset_days: int = 0) -> DataFrame:
    """Mean distance and total of trips between two known, different zones,
    per epoch-aligned window of ``days`` (shifted by ``offset_days``); unordered,
    so it also runs as a streaming aggregate."""
    moving = columns_differ(period_trips(trips, period), PICKUP_ZONE, DROPOFF_ZONE)
    return window_aggregate(moving, PICKUP_TS, days, _average_columns(), offset_days=offset_days)


def windowed_trip_averages(trips: DataFrame, period: Period = HALF_YEAR, days: int = 15, offset_days: int = 0) -> DataFrame:
    """:func:`window_averages` ordered by window start."""
    return sort_bounded(window_averages(trips, period, days, offset_days), ["start"])


def borough_windowed_trip_averages(trips: DataFrame, zones: DataFrame, period: Period = HALF_YEAR, days: int = 15) -> DataFrame:
    """The windowed averages split by pick-up borough, with trip counts."""
    moving = columns_differ(period_trips(trips, period), PICKUP_ZONE, DROPOFF_ZONE)
    joined = join_dimension(moving, zones, PICKUP_ZONE, ZONE_ID, dim_columns=[ZONE_BOROUGH])
    aggs = [F.count(F.lit(1)).alias("trips"), *_average_columns()]
    return window_aggregate(joined, PICKUP_TS, days, aggs, keys=[ZONE_BOROUGH])


def trips_by_pickup_time(trips: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    """Every period trip, ordered by pickup time (equal times in any order)."""
    return sort_spread(period_trips(trips, period), [PICKUP_TS])


def trip_counts_per_window(trips: DataFrame, period: Period = HALF_YEAR, days: int = 15) -> DataFrame:
    """Period trips per epoch-aligned window; empty windows give no row."""
    return window_aggregate(period_trips(trips, period), PICKUP_TS, days, [F.count(F.lit(1)).alias("trips")])


def _date_buckets(dates: DataFrame, days: int) -> DataFrame:
    """One row per ``_date`` with ``_first``, the earliest of them, and the
    ``days``-wide ``_bucket`` counted from it.

    The period bounds the dates, so a single window sees a few hundred rows and the
    trips are read once.
    """
    dated = dates.withColumn("_first", F.min("_date").over(Window.partitionBy()))
    return dated.withColumn("_bucket", floor_bucket(days_between(F.col("_first"), F.col("_date")), days))


def anchored_trip_averages(trips: DataFrame, period: Period = HALF_YEAR, days: int = 15) -> DataFrame:
    """Mean distance and total per ``days``-wide bucket counted from the first
    kept pickup's date, with each bucket's first and last pickup, by start.

    Zones are compared NULL-safe: one unknown zone keeps the trip."""
    kept = columns_distinct(period_trips(trips, period), PICKUP_ZONE, DROPOFF_ZONE)
    parts = [f(c).alias(f"_{f.__name__}_{c}") for c in _AVERAGES for f in (F.sum, F.count)]
    dates = kept.groupBy(calendar_date(PICKUP_TS).alias("_date")).agg(
        F.min(PICKUP_TS).alias("start"), F.max(PICKUP_TS).alias("end"), *parts
    )
    means = [safe_divide(F.sum(f"_sum_{c}"), F.sum(f"_count_{c}")).alias(name) for c, name in _AVERAGES.items()]
    out = _date_buckets(dates, days).groupBy("_bucket").agg(F.min("start").alias("start"), F.max("end").alias("end"), *means)
    return sort_bounded(out.drop("_bucket"), ["start"])


def daily_trip_averages(trips: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    """The anchored averages with one bucket per calendar day."""
    return anchored_trip_averages(trips, period, days=1)


def first_daily_average(trips: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    """The earliest daily bucket of :func:`daily_trip_averages`."""
    return first_row(daily_trip_averages(trips, period), [F.col("start")])


def trip_counts_per_bucket(trips: DataFrame, period: Period = HALF_YEAR, days: int = 15) -> DataFrame:
    """Period trips per ``days``-wide bucket counted from the first date."""
    dates = period_trips(trips, period).groupBy(calendar_date(PICKUP_TS).alias("_date")).agg(F.count(F.lit(1)).alias("_trips"))
    counted = _date_buckets(dates, days).groupBy(F.col("_bucket").alias("bucket"), "_first").agg(F.sum("_trips").alias("trips"))
    return counted.select("bucket", F.date_add("_first", (F.col("bucket") * days).cast("int")).alias("first_date"), "trips")


def days_since_first(trips: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    """Whole days from the first period pickup's date to each trip's date."""
    rows = period_trips(trips, period)
    anchor = earliest_date(rows, PICKUP_TS)
    return rows.select(TRIP_ID, PICKUP_TS, days_between(anchor, calendar_date(PICKUP_TS)).alias("days_since_first"))


def bucket_numbers(trips: DataFrame, period: Period = HALF_YEAR, days: int = 15) -> DataFrame:
    """Each period trip's ``days``-wide bucket counted from the first date."""
    rows = period_trips(trips, period)
    anchor = earliest_date(rows, PICKUP_TS)
    return rows.select(TRIP_ID, PICKUP_TS, floor_bucket(days_between(anchor, calendar_date(PICKUP_TS)), days).alias("bucket"))


def earliest_distinct_zone_pickup(trips: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    """The earliest period pickup between NULL-safe distinct zones, and its date."""
    kept = columns_distinct(period_trips(trips, period), PICKUP_ZONE, DROPOFF_ZONE)
    return earliest(kept, PICKUP_TS)


# ---------------------------------------------------------------- weekday hours


def weekday_hour_groups(trips: DataFrame, period: Period = HALF_YEAR, measure: str = "max", alias: str = "max_passengers") -> DataFrame:
    """Passenger count per (clock hour 1-24, weekday) of period pickups,
    aggregated by ``measure`` (``max`` or ``sum``); keeps the numeric hour
    in ``_hour`` for ordering."""
    agg = {"max": F.max, "sum": F.sum}[measure]
    rows = period_trips(trips, period).select(
        clock_hour_number(PICKUP_TS).alias("_hour"),
        weekday_name(PICKUP_TS).alias("week_day"),
        PASSENGERS,
    )
    return rows.groupBy("_hour", "week_day").agg(agg(PASSENGERS).alias(alias))


def _hour_output(df: DataFrame, measure_alias: str, with_rank: bool = True) -> DataFrame:
    cols = [F.col("_hour").cast("string").alias("hour_of_the_day"), "week_day", measure_alias]
    if with_rank:
        cols.append("rank")
    return df.select(*cols)


def peak_hours_from_groups(groups: DataFrame, k: int = 3, alias: str = "max_passengers") -> DataFrame:
    """Top ``k`` hours per weekday from (hour, weekday) groups; ties by hour."""
    ranked = top_k_exact(groups, ["week_day"], [F.col(alias).desc_nulls_last(), F.col("_hour").asc()], k)
    return _hour_output(ranked, alias)


def weekday_peak_hours(trips: DataFrame, period: Period = HALF_YEAR, k: int = 3, measure: str = "max") -> DataFrame:
    """Per weekday, the ``k`` clock hours whose busiest single trip (``max``) or
    whose total (``sum``) carried the most passengers; ties broken by hour."""
    alias = "max_passengers" if measure == "max" else "total_passengers"
    return peak_hours_from_groups(weekday_hour_groups(trips, period, measure, alias), k, alias)


def weekday_hours_numbered(trips: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    """Every (hour, weekday) group numbered within its weekday, without gaps."""
    groups = weekday_hour_groups(trips, period)
    numbered = groups.withColumn("rank", row_number_within(["week_day"], [F.col("max_passengers").desc_nulls_last(), F.col("_hour").asc()]))
    return _hour_output(numbered, "max_passengers")


def weekday_peak_hours_with_ties(trips: DataFrame, period: Period = HALF_YEAR, k: int = 3) -> DataFrame:
    """Per weekday, hours ranked 1..k by busiest trip; ties at the cut kept."""
    groups = weekday_hour_groups(trips, period)
    ranked = top_k_with_ties(groups, ["week_day"], [F.col("max_passengers").desc_nulls_last()], k)
    return _hour_output(ranked, "max_passengers")


def weekday_hour_maxima(trips: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    """Largest single-trip passenger count per (clock hour, weekday)."""
    return _hour_output(weekday_hour_groups(trips, period), "max_passengers", with_rank=False)


# ---------------------------------------------------------------- tip days


def tip_ratio_days(rows: DataFrame, with_year: bool = False) -> DataFrame:
    """Total tips over total fares per (day of month, month) of the pickup,
    optionally also per year."""
    keys = [day_of_month(PICKUP_TS).alias("day_of_month"), month_number(PICKUP_TS).alias("month")]
    if with_year:
        keys.insert(0, year_number(PICKUP_TS).alias("year"))
    return ratio_of_sums(rows, keys, TIP, FARE, "average_tip_percentage")


def _ratio_desc() -> list[Column]:
    return [F.col("average_tip_percentage").desc_nulls_last()]


_TIP_DAY_COLUMNS = ["day_of_month", "month", "average_tip_percentage", "rank"]


def top_days_from_ratios(days: DataFrame, k: int = 5) -> DataFrame:
    """Per month, days ranked 1..k by tip-to-fare ratio; ties at the cut kept."""
    return top_k_with_ties(days, ["month"], _ratio_desc(), k).select(*_TIP_DAY_COLUMNS)


def monthly_top_tip_days(trips: DataFrame, period: Period = HALF_YEAR, k: int = 5) -> DataFrame:
    """Per month, the ``k`` best days by tip-to-fare ratio; ties at the cut kept."""
    return top_days_from_ratios(tip_ratio_days(period_trips(trips, period)), k)


# Payment type of trips paid by card: the only trips whose tips are recorded.
CARD_PAYMENT = 1


def card_monthly_top_tip_days(trips: DataFrame, period: Period = HALF_YEAR, k: int = 5) -> DataFrame:
    """:func:`monthly_top_tip_days` over card-paid trips only. Cash tips are
    not recorded, so mixing cash fares into the divisor understates tipping."""
    return monthly_top_tip_days(equals(trips, "payment_type", CARD_PAYMENT), period, k)


def payment_type_tip_ratios(trips: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    """Per pickup month and payment type of the period: trips, total tips,
    total fares, and total tips over total fares (NULL when the fares sum to 0).

    Only card tips are recorded, so the card rows show actual tipping and the
    others how far they pull an all-payments ratio down. Both keys are small
    domains and the sums are split into partial and final steps, so a payment
    type holding most trips sends one partial row per task.
    """
    return period_trips(trips, period).groupBy(month_number(PICKUP_TS).alias("month"), F.col("payment_type")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(TIP).alias("total_tips"),
        F.sum(FARE).alias("total_fares"),
        safe_divide(F.sum(TIP), F.sum(FARE)).alias("tip_ratio"),
    )


def monthly_top_tip_days_exact(trips: DataFrame, period: Period = HALF_YEAR, k: int = 5) -> DataFrame:
    """Exactly ``min(k, days)`` days per month; ties go to the earlier day."""
    order = _ratio_desc() + [F.col("day_of_month").asc()]
    ranked = top_k_exact(tip_ratio_days(period_trips(trips, period)), ["month"], order, k)
    return ranked.select(*_TIP_DAY_COLUMNS)


def ranked_tip_days(trips: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    """Every day of each month ranked by tip-to-fare ratio, ties sharing a rank."""
    days = tip_ratio_days(period_trips(trips, period))
    return days.withColumn("rank", rank_within(["month"], _ratio_desc())).select(*_TIP_DAY_COLUMNS)


def year_month_top_tip_days(trips: DataFrame, k: int = 5) -> DataFrame:
    """Per (year, month) of every recorded pickup, the ``k`` best tip days."""
    days = tip_ratio_days(trips.where(F.col(PICKUP_TS).isNotNull()), with_year=True)
    ranked = top_k_with_ties(days, ["year", "month"], _ratio_desc(), k)
    return ranked.select("year", "month", "day_of_month", "average_tip_percentage", "rank")


# ---------------------------------------------------------------- summaries


def zone_averages(trips: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    """Mean distance and total per pick-up zone id, with trip counts."""
    return grouped_avg(period_trips(trips, period), [PICKUP_ZONE], _AVERAGES, count_alias="trips")


def monthly_pickup_extent(trips: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    """First and last pickup time of each calendar month."""
    return time_extent(period_trips(trips, period), [month_number(PICKUP_TS).alias("month")], PICKUP_TS)


def monthly_total_amounts(trips: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    """Per month, the sum and count of total amounts and their quotient."""
    return sum_count_mean(
        period_trips(trips, period),
        [month_number(PICKUP_TS).alias("month")],
        TOTAL,
        "total_amount_sum",
        "priced_trips",
        "avg_total_amount",
    )


def largest_tip(trips: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    return global_max(period_trips(trips, period), TIP, "max_tip_amount")


def out_of_period_trips(trips: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    """Trip rows per reason the period filter keeps or drops them, with the
    first and last pickup seen for each reason."""
    lo_pred = period_predicate(trips, PICKUP_TS, period[0], None)
    hi_pred = period_predicate(trips, PICKUP_TS, None, period[1])
    reason = (
        F.when(F.col(PICKUP_TS).isNull(), "null_pickup")
        .when(~lo_pred, "before_period")
        .when(~hi_pred, "after_period")
        .otherwise("in_period")
    )
    return trips.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("trip_rows"),
        F.min(PICKUP_TS).alias("first_pickup"),
        F.max(PICKUP_TS).alias("last_pickup"),
    )


def trips_with_zone_names(trips: DataFrame, zones: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    """Period trips with their pick-up zone's borough, name and service zone."""
    return join_dimension(period_trips(trips, period), zones, PICKUP_ZONE, ZONE_ID, dim_columns=[ZONE_BOROUGH, ZONE_NAME, ZONE_SERVICE])


def with_weekday_and_hour(trips: DataFrame, period: Period = HALF_YEAR) -> DataFrame:
    return period_trips(trips, period).select(TRIP_ID, PICKUP_TS, weekday_name(PICKUP_TS).alias("week_day"), clock_hour(PICKUP_TS).alias("hour_of_the_day"))


def tip_ratios(trips: DataFrame) -> DataFrame:
    return trips.select(TRIP_ID, TIP, FARE, safe_divide(TIP, FARE).alias("tip_ratio"))
