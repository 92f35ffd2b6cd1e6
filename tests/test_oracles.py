"""Every job against the SQL written beside it, over the sf0.01 tables."""

from __future__ import annotations

import inspect

import pytest

from meterflow.plans import operator_jobs, quality_jobs, report_jobs, saved_jobs, streaming_jobs
from tests.conftest import assert_same, data_dir, odd_dir

# Jobs whose rows come back ordered, with the position of the ordering column.
ORDERED = {
    "monthly_top_toll_trips": 2,
    "year_month_top_toll_trips": 2,
    "monthly_top_toll_trips_with_zones": 2,
    "sort_ascending": 2,
    "windowed_trip_averages": 0,
    "windowed_trip_averages_offset": 0,
    "windowed_trip_averages_all_deliveries": 0,
    "anchored_trip_averages": 0,
    "daily_trip_averages": 0,
    "streaming_windowed_trip_averages": 0,
    "deduplicated_windowed_trip_averages": 0,
}

# Jobs whose SQL constant is named for what it computes rather than the job.
SQL_NAMES = {"first_daily_average": "LIMIT_FIRST_SQL"}


MODULES = (report_jobs, operator_jobs, streaming_jobs, quality_jobs, saved_jobs,)


def _jobs():
    """Public functions of (spark, base_dir) defined in the job modules."""
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base_dir"]:
                yield module, name, fn


def _cases():
    for module, name, fn in _jobs():
        sql = getattr(module, SQL_NAMES.get(name, f"{name.upper()}_SQL"), None)
        if sql is not None:
            yield pytest.param(fn, sql, ORDERED.get(name), id=name)


@pytest.mark.parametrize("job, sql, order_key", list(_cases()))
def test_job_matches_sql(spark, duck, job, sql, order_key):
    assert_same(job(spark, data_dir()), duck, sql, order_key=order_key)


@pytest.mark.parametrize("job, sql, order_key", list(_cases()))
def test_job_matches_sql_on_odd_rows(spark, odd_duck, job, sql, order_key):
    assert_same(job(spark, odd_dir()), odd_duck, sql, order_key=order_key)
