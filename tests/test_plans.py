"""Plan shape: no Python evaluation, filters and columns pushed to the scan,
broadcast lookups, group maxima without shuffling the trip rows."""

from __future__ import annotations

import contextlib
import io

import pytest

from meterflow.plans import analyses as A
from meterflow.plans import operator_jobs, report_jobs, tables
from tests.conftest import data_dir


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


BATCH_JOBS = [
    report_jobs.top_tip_trips,
    report_jobs.monthly_top_toll_trips,
    report_jobs.windowed_trip_averages,
    report_jobs.weekday_peak_hours,
    report_jobs.monthly_top_tip_days,
    report_jobs.anchored_trip_averages,
    report_jobs.daily_trip_averages,
    report_jobs.zone_top_tip_trips,
    report_jobs.borough_windowed_trip_averages,
    operator_jobs.fn_weekday_name,
    operator_jobs.fn_coerce,
    operator_jobs.join_dimension,
    operator_jobs.window_partition_max,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    text = plan_text(job(spark, data_dir()))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text


def test_period_filter_reaches_the_scan(spark):
    text = plan_text(report_jobs.monthly_top_tip_days(spark, data_dir()))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2022-01-01T00:00)" in text
    assert "LessThan(tpep_pickup_datetime,2022-07-01T00:00)" in text


def test_month_filter_adds_a_pushable_range(spark):
    text = plan_text(report_jobs.top_tip_trips(spark, data_dir()))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2022-03-01T00:00)" in text
    assert "LessThan(tpep_pickup_datetime,2022-04-01T00:00)" in text


def test_only_needed_columns_are_read(spark):
    text = plan_text(operator_jobs.agg_global_max(spark, data_dir()))
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,tip_amount:double>" in text


def test_lookup_is_broadcast(spark):
    assert "BroadcastHashJoin" in plan_text(report_jobs.top_tip_trips(spark, data_dir()))
    assert "BroadcastHashJoin" in plan_text(operator_jobs.join_dimension(spark, data_dir()))


def test_group_maxima_join_back_by_broadcast(spark):
    text = plan_text(report_jobs.monthly_top_toll_trips(spark, data_dir()))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    assert "Window" not in text.split("===== Subqueries")[0].replace("WindowGroupLimit", "")


def test_aggregates_are_partial_before_the_shuffle(spark):
    text = plan_text(report_jobs.windowed_trip_averages(spark, data_dir()))
    assert "partial_avg" in text


def test_top_k_limits_before_the_window(spark):
    trips = tables.trips(spark, data_dir())
    text = plan_text(A.weekday_peak_hours(trips))
    assert "WindowGroupLimit" in text


def test_zone_month_maxima_need_no_cache(spark):
    text = plan_text(report_jobs.zone_top_tip_trips(spark, data_dir()))
    assert "InMemoryRelation" not in text
    assert text.count("BroadcastHashJoin") >= 2


def test_key_bounded_results_sort_without_sampling(spark):
    text = plan_text(report_jobs.windowed_trip_averages(spark, data_dir()))
    assert "rangepartitioning" not in text
