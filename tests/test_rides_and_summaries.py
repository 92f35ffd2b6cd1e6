"""Rides under way, travel times, expected fares, saved summaries and chosen months."""

from __future__ import annotations

import heapq
import os
import random
import shutil
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from meterflow.operators.aggregates import exact_percentiles
from meterflow.plans import fares, report_runs, saved_jobs, saved_totals, tables
from meterflow.sources.parts import add_part, read_parts
from meterflow.sources.trips import read_deliveries
from meterflow.streaming import live_reports, sources
from tests.conftest import assert_same_rows, data_dir

RIDES = "trip_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"


def test_exact_percentiles_equal_a_sorted_list(spark):
    dice = random.Random(2)
    rows = [(dice.choice(["hot"] * 8 + ["b", None]), dice.randint(0, 40)) for _ in range(3000)]
    got = exact_percentiles(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", {"half": 50, "most": 90}, "n").collect()
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    ranked = {k: sorted(v) for k, v in groups.items()}
    assert {r.k: (r.n, r.half, r.most) for r in got} == {k: (len(v), v[(len(v) + 1) // 2 - 1], v[(9 * len(v) + 9) // 10 - 1]) for k, v in ranked.items()}


LEARN, ASK = ("2022-01-01", "2022-06-01"), ("2022-06-01", "2022-07-01")


def test_expected_fares_are_close_and_ignore_the_money_charged(spark):
    trips = tables.trips(spark, data_dir())
    rows = fares.expected_fares(trips, LEARN, ASK).collect()
    assert len(rows) == len({r.trip_id for r in rows}) and all(abs(r.expected_fare) < 1e6 for r in rows)
    known = sorted(r[0] for r in trips.where("fare_amount > 0 and tpep_pickup_datetime between '2022-01-01' and '2022-05-31'").select("fare_amount").collect())
    middle = lambda values: sorted(values)[len(values) // 2]
    paid = [r for r in rows if r.fare_amount > 0]
    assert middle([abs(r.expected_fare - r.fare_amount) for r in paid]) <= middle([abs(known[len(known) // 2] - r.fare_amount) for r in paid]) / 4
    june = F.col("tpep_pickup_datetime") >= "2022-06-01"
    changed = trips.withColumn("fare_amount", F.when(june, -7.0).otherwise(F.col("fare_amount")))
    again = {r.trip_id: r.expected_fare for r in fares.expected_fares(changed, LEARN, ASK).collect()}
    assert all(again[r.trip_id] == pytest.approx(r.expected_fare) for r in rows)


def test_expected_fares_without_anything_to_learn_from(spark):
    june = tables.trips(spark, data_dir("sf0.001")).where("tpep_pickup_datetime >= '2022-06-01'")
    assert {r.expected_fare for r in fares.expected_fares(june, LEARN, ASK).collect()} == {0.0}


# ------------------------------------------------------------------ saved summaries


def test_deliveries_are_added_once_and_in_any_order(spark, tmp_path):
    parts = {name: read_deliveries(spark, [tables.table_path(data_dir("sf0.001"), name)]) for name in (tables.TRIPS, tables.LATE_DELIVERY)}
    results = []
    for order in (list(parts), list(parts)[::-1]):
        path = f"{tmp_path}/{order[0]}"
        assert saved_totals.read_daily_totals(spark, path).count() == 0
        assert [saved_totals.add_to_daily_totals(parts[n], path, n) for n in order] == [True, True]
        assert not saved_totals.add_to_daily_totals(parts[order[0]], path, order[0])
        results.append(saved_totals.read_daily_totals(spark, path).collect())
    assert sorted(map(str, results[0])) == sorted(map(str, results[1]))


def test_half_written_parts_do_not_count(spark, tmp_path):
    rows = spark.createDataFrame([(1,), (2,)], "v long")
    assert add_part(rows, str(tmp_path), "a")
    attempt = os.path.join(tmp_path, "b", "0")  # as a lost writer leaves it
    rows.write.parquet(attempt)
    os.remove(os.path.join(attempt, "_SUCCESS"))
    assert read_parts(spark, str(tmp_path), rows.schema).count() == 2
    assert add_part(rows, str(tmp_path), "b") and not add_part(rows, str(tmp_path), "b")
    assert read_parts(spark, str(tmp_path), rows.schema).count() == 4


def test_fare_percentiles_keep_their_error(spark):
    ranges = [*saved_jobs.RANGES, ("2021-01-01", "2021-02-01")]
    rows = saved_jobs.fare_percentiles_by_period(spark, data_dir(), ranges, [1, 50, 90]).collect()
    trips = tables.trips(spark, data_dir()).where("tpep_pickup_datetime >= '2022-01-01' and tpep_pickup_datetime < '2022-07-01'")
    paid = [(r[0], r[1]) for r in trips.select(F.to_date("tpep_pickup_datetime"), "fare_amount").collect()]
    assert len(rows) == 12
    for row in rows:
        known = [fare for day, fare in paid if row.first_date <= day <= row.last_date]
        assert row.trips == len(known)
        if known:
            assert sum(f <= row.fare for f in known) >= len(known) * (row.percent - 1) / 100
            assert sum(f >= row.fare for f in known) >= len(known) * (99 - row.percent) / 100
        else:
            assert row.fare is None


# ------------------------------------------------------------------ chosen months


def test_reports_follow_the_chosen_months(spark, tmp_path):
    base = data_dir("sf0.001")
    shutil.copy(f"{base}/yellow_trips_drift.parquet", tmp_path / "2022-07.parquet")
    spark.createDataFrame([("1", "b", "z", "s")], "LocationID string, Borough string, Zone string, service_zone string").write.csv(f"{tmp_path}/zones", header=True)
    run = lambda name: report_runs.compute_report(spark, name, f"{tmp_path}/{{month}}.parquet", f"{tmp_path}/zones", ["2022-07"])
    days = [r.start.date() for r in run("daily_trip_averages").collect()]
    assert len(days) == 31 and {d.month for d in days} == {7}
    tolled = run("monthly_top_toll_trips")
    assert "cbd_congestion_fee" in tolled.columns and {r.tpep_pickup_datetime.month for r in tolled.collect()} == {7}


def test_periods_of_months():
    assert report_runs.period_of(["2022-12", "2022-02"]) == ("2022-02-01 00:00:00", "2023-01-01 00:00:00")
    assert [report_runs.tip_month(m) for m in (["2022-01", "2022-03"], ["2022-06", "2022-07"])] == [3, 7]


def test_months_left_out_between_chosen_ones(spark):
    trips = tables.trips(spark, data_dir("sf0.001"))
    kept = report_runs.trips_of(trips, ["2022-01", "2022-04"]).select(F.month("tpep_pickup_datetime")).distinct().collect()
    assert {r[0] for r in kept} == {1, 4}


# ------------------------------------------------------------------ streams


def test_a_delivery_with_new_types_joins_a_running_ingest(spark, tmp_path):
    base, folder = data_dir("sf0.001"), tmp_path / "in"
    folder.mkdir()
    target, checkpoint = f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    run = lambda: sources.start_delivery_ingest(sources.arriving_files(spark, tables.every_delivery(str(folder))), target, checkpoint).awaitTermination()
    shutil.copy(f"{base}/yellow_trips.parquet", folder)
    run()
    assert sources.read_ingested(spark, target).count() == tables.trips(spark, base).count()
    spark.read.parquet(f"{base}/yellow_trips_drift.parquet").repartition(3).write.parquet(str(folder / "yellow_trips_drift.parquet"))
    run()
    run()
    assert_same_rows(sources.read_ingested(spark, target).collect(), tables.all_deliveries(spark, base).collect())


def test_takings_count_a_trip_once_across_restarts(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    path = f"{data_dir('sf0.001')}/yellow_trips.parquet"

    def run() -> list:
        takings = live_reports.live_vendor_takings(sources.trip_stream(spark, str(source)))
        live_reports.start_live_report(takings, live_reports.takings_in_cents, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
        return sorted(map(str, live_reports.read_latest(spark, f"{tmp_path}/out").collect()))

    shutil.copy(path, source / "first.parquet")
    once = run()
    shutil.copy(path, source / "again.parquet")
    assert run() == once
