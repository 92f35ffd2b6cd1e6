"""The reports on a hand-built fixture whose answers were worked out by hand:
period bounds, ties at each cut, NULL zones and measures, zero fares,
midnight pickups, and empty periods."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from meterflow.plans import analyses as A
from tests.fixtures import edge_trips, edge_zones


@pytest.fixture(scope="module")
def trips(spark):
    return edge_trips(spark)


@pytest.fixture(scope="module")
def zones(spark):
    return edge_zones(spark)


def ids(df):
    return sorted(r.trip_id for r in df.collect())


def test_top_tip_trips_keeps_the_tie(trips, zones):
    assert ids(A.top_tip_trips(trips, zones)) == [6, 7]


def test_top_tip_trips_repeats_for_a_lookup_id_listed_twice(spark, trips):
    doubled = edge_zones(spark, extra=[("12", "Manhattan", "Battery Park", "Yellow Zone")])
    assert ids(A.top_tip_trips(trips, doubled)) == [6, 6, 7, 7]


def test_malformed_lookup_id_matches_nothing(spark, trips):
    bad = spark.createDataFrame([("x", "Manhattan", "Battery Park", None), ("12.5", "M", "Battery Park", None)], "LocationID string, Borough string, Zone string, service_zone string")
    assert A.top_tip_trips(trips, bad).collect() == []


def test_monthly_top_toll_trips(trips):
    rows = A.monthly_top_toll_trips(trips).collect()
    assert [r.trip_id for r in rows] == [2, 3, 7]


def test_windowed_trip_averages(trips):
    rows = [(r.start, r.avg_trip_distance, r.avg_total_amount) for r in A.windowed_trip_averages(trips).collect()]
    assert rows == [
        (datetime(2021, 12, 29), 2.0, 16.0),
        (datetime(2022, 1, 13), 5.0, 21.0),
        (datetime(2022, 2, 27), 4.0, pytest.approx(152 / 3)),
        (datetime(2022, 6, 27), 8.0, -17.0),
    ]
    ends = [r.end for r in A.windowed_trip_averages(trips).collect()]
    assert ends[0] == datetime(2022, 1, 13)


def test_windowed_trip_averages_offset_starts_on_new_year(trips):
    starts = [r.start for r in A.windowed_trip_averages(trips, offset_days=3).collect()]
    assert starts[0] == datetime(2022, 1, 1)


def test_weekday_peak_hours(trips):
    rows = A.weekday_peak_hours(trips).collect()
    per_day = {}
    for r in rows:
        per_day.setdefault(r.week_day, []).append((r.rank, r.hour_of_the_day, r.max_passengers))
    counts = {d: len(v) for d, v in per_day.items()}
    assert counts == {"Monday": 3, "Tuesday": 1, "Wednesday": 1, "Thursday": 3, "Friday": 1, "Saturday": 2, "Sunday": 2}
    assert sorted(per_day["Monday"]) == [(1, "8", 4.0), (2, "9", 4.0), (3, "10", 4.0)]
    assert sorted(per_day["Saturday"]) == [(1, "12", 1.0), (2, "24", 1.0)]
    assert sorted(per_day["Thursday"]) == [(1, "24", 2.0), (2, "12", 1.0), (3, "23", None)]


def test_weekday_peak_hours_with_ties_keeps_the_cut(trips):
    monday = [r for r in A.weekday_peak_hours_with_ties(trips).collect() if r.week_day == "Monday"]
    assert sorted(r.hour_of_the_day for r in monday) == ["10", "24", "8", "9"]
    assert {r.rank for r in monday} == {1}


def test_monthly_top_tip_days(trips):
    rows = A.monthly_top_tip_days(trips).collect()
    assert len(rows) == 12
    jan = sorted((r.day_of_month, r.rank) for r in rows if r.month == 1)
    assert jan == [(1, 2), (13, 2), (16, 1)]
    feb = [(r.day_of_month, r.average_tip_percentage, r.rank) for r in rows if r.month == 2]
    assert feb == [(10, None, 1)]
    mar = [r.average_tip_percentage for r in rows if r.month == 3]
    assert mar == [pytest.approx(0.66)]
    apr = sorted((r.day_of_month, r.rank) for r in rows if r.month == 4)
    assert apr == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 5)]
    jun = [r.average_tip_percentage for r in rows if r.month == 6]
    assert jun == [pytest.approx(0.1)]


def test_monthly_top_tip_days_exact_cuts_at_k(trips):
    apr = sorted((r.rank, r.day_of_month) for r in A.monthly_top_tip_days_exact(trips).collect() if r.month == 4)
    assert apr == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]


def test_anchored_trip_averages(trips):
    rows = [(r.start, r.avg_trip_distance, r.avg_total_amount) for r in A.anchored_trip_averages(trips).collect()]
    assert rows == [
        (datetime(2022, 1, 1), 3.0, 21.5),
        (datetime(2022, 1, 16), 6.0, 15.0),
        (datetime(2022, 3, 7, 0, 40), 5.0, 43.0),
        (datetime(2022, 6, 30, 23, 59, 59), 8.0, -17.0),
    ]
    ends = [r.end for r in A.anchored_trip_averages(trips).collect()]
    assert ends[2] == datetime(2022, 3, 7, 10, 30)


def test_daily_trip_averages(trips):
    days = [r.start.date() for r in A.daily_trip_averages(trips).collect()]
    assert days == [date(2022, 1, 1), date(2022, 1, 13), date(2022, 1, 16), date(2022, 3, 7), date(2022, 6, 30)]
    first = A.first_daily_average(trips).collect()
    assert [r.start for r in first] == [datetime(2022, 1, 1)]


def test_trip_nine_counts_in_anchored_but_not_windowed(trips):
    march_window = [r for r in A.windowed_trip_averages(trips).collect() if r.start == datetime(2022, 2, 27)]
    assert march_window[0].avg_total_amount == pytest.approx(152 / 3)
    march_bucket = [r for r in A.anchored_trip_averages(trips).collect() if r.start.month == 3]
    assert march_bucket[0].avg_total_amount == 43.0


def test_out_of_period_reasons(trips):
    rows = {r.reason: r.trip_rows for r in A.out_of_period_trips(trips).collect()}
    assert rows == {"before_period": 2, "after_period": 1, "null_pickup": 1, "in_period": 16}


EMPTY_PERIOD = ("2030-01-01 00:00:00", "2030-07-01 00:00:00")


@pytest.mark.parametrize(
    "build",
    [
        lambda t, z: A.top_tip_trips(t, z, period=EMPTY_PERIOD),
        lambda t, z: A.monthly_top_toll_trips(t, EMPTY_PERIOD),
        lambda t, z: A.windowed_trip_averages(t, EMPTY_PERIOD),
        lambda t, z: A.weekday_peak_hours(t, EMPTY_PERIOD),
        lambda t, z: A.monthly_top_tip_days(t, EMPTY_PERIOD),
        lambda t, z: A.anchored_trip_averages(t, EMPTY_PERIOD),
        lambda t, z: A.daily_trip_averages(t, EMPTY_PERIOD),
        lambda t, z: A.first_daily_average(t, EMPTY_PERIOD),
        lambda t, z: A.zone_top_tip_trips(t, z, EMPTY_PERIOD),
    ],
)
def test_empty_period_gives_empty_result_with_schema(trips, zones, build):
    full = build(trips, zones)
    empty = full.collect()
    assert empty == []
    assert len(full.columns) >= 2


def test_empty_period_scalars_are_null(trips):
    assert [tuple(r) for r in A.largest_tip(trips, EMPTY_PERIOD).collect()] == [(None,)]
    assert [tuple(r) for r in A.earliest_distinct_zone_pickup(trips, EMPTY_PERIOD).collect()] == [(None, None)]


@pytest.mark.parametrize(
    "report",
    [A.monthly_top_toll_trips, A.windowed_trip_averages, A.weekday_peak_hours, A.monthly_top_tip_days, A.anchored_trip_averages],
    ids=lambda f: f.__name__,
)
def test_zone_aware_pickups_give_the_same_answers_in_utc(spark, trips, report):
    from pyspark.sql import functions as F

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        aware = trips.withColumn("tpep_pickup_datetime", F.col("tpep_pickup_datetime").cast("timestamp"))
        got = [tuple(r) for r in report(aware).collect()]
        expected = [tuple(r) for r in report(trips).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(map(str, got)) == sorted(map(str, expected))


def _routes(df):
    return sorted((r.pickup_borough or "", r.rank, r.PULocationID or 0, r.DOLocationID or 0, r.trips) for r in df.collect())


def test_zone_pair_top_routes_keeps_ties_past_the_cut(trips, zones):
    assert _routes(A.zone_pair_top_routes(trips, zones)) == [
        ("", 1, 0, 0, 1),
        ("Manhattan", 1, 4, 4, 7),
        ("Manhattan", 2, 4, 13, 2),
        ("Manhattan", 2, 12, 4, 2),
        ("Manhattan", 4, 4, 12, 1),
        ("Manhattan", 4, 12, 0, 1),
        ("Manhattan", 4, 12, 13, 1),
        ("Manhattan", 4, 13, 12, 1),
    ]
    named = {(r.PULocationID, r.DOLocationID): (r.pickup_zone, r.dropoff_zone) for r in A.zone_pair_top_routes(trips, zones).collect()}
    assert named[(12, 13)] == ("Battery Park", "Battery Park City")
    assert named[(12, None)] == ("Battery Park", None)


def test_zone_pair_top_routes_cut_at_two(trips, zones):
    rows = _routes(A.zone_pair_top_routes(trips, zones, k=2))
    assert rows == [("", 1, 0, 0, 1), ("Manhattan", 1, 4, 4, 7), ("Manhattan", 2, 4, 13, 2), ("Manhattan", 2, 12, 4, 2)]


def test_zone_pair_top_routes_ranks_an_id_under_each_of_its_boroughs(spark, trips):
    listed_twice = edge_zones(spark, extra=[("13", "Brooklyn", "Other Park", None)])
    brooklyn = {row[1:] for row in _routes(A.zone_pair_top_routes(trips, listed_twice)) if row[0] == "Brooklyn"}
    assert brooklyn == {(1, 13, 12, 1)}


def test_payment_type_tip_ratios(spark):
    # Made-up trips: card (1) and cash (2) in March, a zero-fare cash trip in
    # April, and one card trip on the period's upper bound.
    rows = [
        (datetime(2022, 3, 1, 8), 1, 10.0, 2.0),
        (datetime(2022, 3, 2, 9), 1, 30.0, 6.0),
        (datetime(2022, 3, 3, 10), 2, 20.0, 0.0),
        (datetime(2022, 4, 1, 0), 2, 0.0, 0.0),
        (datetime(2022, 7, 1, 0), 1, 50.0, 50.0),
    ]
    trips = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, payment_type bigint, fare_amount double, tip_amount double")
    got = sorted((r.month, r.payment_type, r.trips, r.total_tips, r.total_fares, r.tip_ratio) for r in A.payment_type_tip_ratios(trips).collect())
    assert got == [(3, 1, 2, 8.0, 40.0, 0.2), (3, 2, 1, 0.0, 20.0, 0.0), (4, 2, 1, 0.0, 0.0, None)]
