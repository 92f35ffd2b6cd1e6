"""Streaming ingest and live reports across stops and restarts."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from meterflow.plans import analyses as A
from meterflow.schema import TRIP_SCHEMA
from meterflow.streaming import (
    live_tip_ratio_days,
    live_weekday_hour_groups,
    live_window_averages,
    read_latest,
    start_live_report,
    start_trip_ingest,
    trip_stream,
)
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def arrivals(spark):
    """Three trip files; the last holds January pickups, so it arrives late."""
    trips = spark.read.parquet(f"{data_dir('sf0.001')}/yellow_trips.parquet")
    staging = tempfile.mkdtemp(prefix="meterflow-arrivals-")
    late = F.month("tpep_pickup_datetime") == 1
    parts = [trips.where(~late & (F.pmod("trip_id", F.lit(2)) == 0)), trips.where(~late & (F.pmod("trip_id", F.lit(2)) == 1)), trips.where(late | F.col("tpep_pickup_datetime").isNull())]
    files = []
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{staging}/part{i}")
        files.append(glob.glob(f"{staging}/part{i}/*.parquet")[0])
    return trips, files


def _deliver(files, source):
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(source, f"delivery-{os.path.basename(os.path.dirname(f))}-{i}.parquet"))


def test_ingest_survives_a_restart(spark, arrivals):
    trips, files = arrivals
    root = tempfile.mkdtemp(prefix="meterflow-ingest-")
    source, target, checkpoint = f"{root}/in", f"{root}/out", f"{root}/checkpoint"
    os.makedirs(source)
    _deliver(files[:2], source)
    start_trip_ingest(trip_stream(spark, source, max_files_per_trigger=1), target, checkpoint).awaitTermination()
    first = spark.read.parquet(target).count()
    _deliver(files[2:], source)
    start_trip_ingest(trip_stream(spark, source, max_files_per_trigger=1), target, checkpoint).awaitTermination()
    start_trip_ingest(trip_stream(spark, source), target, checkpoint).awaitTermination()
    table = spark.read.parquet(target)
    assert first < table.count() == trips.count()
    assert table.schema == TRIP_SCHEMA
    assert_same_rows(table.collect(), trips.collect())


@pytest.mark.parametrize(
    "build, finish, batch",
    [
        (live_window_averages, lambda df: df, lambda t: A.window_averages(t)),
        (live_weekday_hour_groups, A.peak_hours_from_groups, lambda t: A.weekday_peak_hours(t)),
        (live_tip_ratio_days, A.top_days_from_ratios, lambda t: A.monthly_top_tip_days(t)),
    ],
    ids=["windowed_averages", "peak_hours", "tip_days"],
)
def test_live_report_resumes_and_counts_late_rows(spark, arrivals, build, finish, batch):
    trips, files = arrivals
    root = tempfile.mkdtemp(prefix="meterflow-live-")
    source, target, checkpoint = f"{root}/in", f"{root}/out", f"{root}/checkpoint"
    os.makedirs(source)
    _deliver(files[:2], source)
    start_live_report(build(trip_stream(spark, source, max_files_per_trigger=1)), finish, target, checkpoint).awaitTermination()
    _deliver(files[2:], source)
    start_live_report(build(trip_stream(spark, source, max_files_per_trigger=1)), finish, target, checkpoint).awaitTermination()
    got = read_latest(spark, target)
    expected = batch(trips)
    assert got.columns == expected.columns
    assert_same_rows(got.collect(), expected.collect())


def test_streaming_jobs_read_a_table_stored_as_a_folder(spark):
    from meterflow.plans import streaming_jobs

    base = tempfile.mkdtemp(prefix="meterflow-folder-table-")
    trips = spark.read.parquet(f"{data_dir('sf0.001')}/yellow_trips.parquet")
    trips.repartition(3).write.parquet(f"{base}/yellow_trips.parquet")
    assert streaming_jobs.streaming_trip_ingest(spark, base).count() == trips.count()
    assert_same_rows(streaming_jobs.streaming_windowed_trip_averages(spark, base).collect(), A.windowed_trip_averages(trips).collect())


def test_live_report_over_no_files_is_empty_with_its_columns(spark):
    from meterflow.streaming.live_reports import empty_result

    root = tempfile.mkdtemp(prefix="meterflow-empty-")
    os.makedirs(f"{root}/in")
    aggregate = live_tip_ratio_days(trip_stream(spark, f"{root}/in"))
    start_live_report(aggregate, A.top_days_from_ratios, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    got = read_latest(spark, f"{root}/out", empty_result(spark, aggregate, A.top_days_from_ratios))
    assert got.collect() == []
    assert got.columns == ["day_of_month", "month", "average_tip_percentage", "rank"]


def test_live_report_recovers_from_a_failed_batch(spark, arrivals):
    trips, files = arrivals
    root = tempfile.mkdtemp(prefix="meterflow-crash-")
    source, target, checkpoint = f"{root}/in", f"{root}/out", f"{root}/checkpoint"
    os.makedirs(source)
    _deliver(files, source)
    calls = {"n": 0}

    def failing_finish(batch):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("storage went away")  # a made-up failure in the second batch
        return A.top_days_from_ratios(batch)

    query = start_live_report(live_tip_ratio_days(trip_stream(spark, source, max_files_per_trigger=1)), failing_finish, target, checkpoint)
    with pytest.raises(Exception):
        query.awaitTermination()
    start_live_report(live_tip_ratio_days(trip_stream(spark, source, max_files_per_trigger=1)), A.top_days_from_ratios, target, checkpoint).awaitTermination()
    assert_same_rows(read_latest(spark, target).collect(), A.monthly_top_tip_days(trips).collect())
