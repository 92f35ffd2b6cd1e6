"""Reports and streams over folders that change, and deliveries whose types differ."""

from __future__ import annotations

import os
import shutil
import time
from datetime import datetime

import pytest

from meterflow.functions.numeric import as_long_id
from meterflow.operators.ranking import group_max_rows
from meterflow.plans import analyses as A
from meterflow.plans.report_runs import compute_report
from meterflow.schema import TRIP_SCHEMA
from meterflow.sources.trips import conform
from meterflow.streaming import start_trip_ingest, trip_stream
from tests.conftest import data_dir


def _trip_file(spark, rows, folder, name):
    """One file of made-up trips: (trip_id, pickup, zone, tip, toll)."""
    schema = "trip_id bigint, tpep_pickup_datetime timestamp_ntz, PULocationID bigint, tip_amount double, tolls_amount double"
    staged = os.path.join(folder, f"_{name}")
    conform(spark.createDataFrame(rows, schema), TRIP_SCHEMA).coalesce(1).write.parquet(staged)
    part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.makedirs(os.path.join(folder, "trips"), exist_ok=True)
    return shutil.copy(os.path.join(staged, part), os.path.join(folder, "trips", f"{name}.parquet"))


def test_old_files_still_enter_a_stream(spark, tmp_path):
    day = datetime(2022, 3, 1)
    _trip_file(spark, [(1, day, 5, 1.0, 0.0)], str(tmp_path), "first")
    paths = [f"{tmp_path}/{p}" for p in ("trips", "out", "checkpoint")]
    start_trip_ingest(trip_stream(spark, paths[0]), *paths[1:]).awaitTermination()
    late = _trip_file(spark, [(2, day, 5, 1.0, 0.0)], str(tmp_path), "late")
    old = time.time() - 10 * 86400
    os.utime(late, (old, old))
    start_trip_ingest(trip_stream(spark, paths[0]), *paths[1:]).awaitTermination()
    assert sorted(r.trip_id for r in spark.read.parquet(paths[1]).collect()) == [1, 2]


def test_maxima_follow_a_folder_that_grows(spark, tmp_path):
    day = datetime(2022, 3, 1)
    _trip_file(spark, [(1, day, 5, 1.0, 2.0), (2, day, 6, 4.0, 1.0)], str(tmp_path), "a")
    read = lambda: spark.read.schema(TRIP_SCHEMA).parquet(f"{tmp_path}/trips")
    assert {r.trip_id for r in A.zone_top_tip_rows(read()).collect()} == {1, 2}
    assert {r.trip_id for r in A.year_month_top_toll_trips(read()).collect()} == {1}
    _trip_file(spark, [(3, day, 5, 9.0, 9.0)], str(tmp_path), "b")
    assert {r.trip_id for r in A.zone_top_tip_rows(read()).collect()} == {2, 3}
    assert {r.trip_id for r in A.year_month_top_toll_trips(read()).collect()} == {3}


def test_maxima_beyond_the_broadcast_limit(spark):
    rows = spark.createDataFrame([(1, 5), (1, 7), (2, 3), (None, 1)], "k int, v int")
    got = group_max_rows(rows, ["k"], "v", max_groups=0).collect()
    assert {(r.k, r.v) for r in got} == {(1, 7), (2, 3), (None, 1)}


def test_report_over_deliveries_with_other_types(spark, tmp_path):
    base = data_dir("sf0.001")
    os.symlink(f"{base}/yellow_trips.parquet", tmp_path / "2022-06.parquet")
    os.symlink(f"{base}/yellow_trips_drift.parquet", tmp_path / "2022-07.parquet")
    spark.createDataFrame([("1", "b", "z", "s")], "LocationID string, Borough string, Zone string, service_zone string").write.csv(
        f"{tmp_path}/zones", header=True
    )
    run = lambda months: compute_report(spark, "weekday_peak_hours", f"{tmp_path}/{{month}}.parquet", f"{tmp_path}/zones", months)
    assert run(["2022-06", "2022-07"]).count() == 21
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run(["2022-06", "2022-08"]).count()


def test_column_names_match_in_any_case(spark):
    stored = spark.createDataFrame([(1.25,)], "Airport_fee double")
    assert conform(stored, TRIP_SCHEMA).select("airport_fee").first()[0] == 1.25


def test_ids_with_a_line_break_are_no_numbers(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), (" 12",)], "s string")
    assert [r[0] for r in rows.select(as_long_id("s")).collect()] == [12, None, None]
