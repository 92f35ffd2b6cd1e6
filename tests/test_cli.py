"""The command line over monthly delivery files and a lookup CSV it is given."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from meterflow import cli
from meterflow.plans import analyses as A
from meterflow.plans import tables
from meterflow.plans.report_runs import run_report
from meterflow.sources import write_zone_lookup
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def deliveries(spark):
    """Six monthly files split from the small trip table, a lookup CSV, and a
    seventh month that must stay unread."""
    root = tempfile.mkdtemp(prefix="meterflow-cli-")
    trips = tables.trips(spark, data_dir("sf0.001"))
    for m in range(1, 8):
        trips.where(F.pmod("trip_id", F.lit(7)) == m - 1).write.parquet(f"{root}/yellow_tripdata_2022-{m:02d}.parquet")
    write_zone_lookup(tables.zones(spark, data_dir("sf0.001")), f"{root}/zones.csv")
    six = trips.where(F.pmod("trip_id", F.lit(7)) != 6)
    return root, six, tables.zones(spark, data_dir("sf0.001"))


def test_report_run_keeps_order_and_refuses_to_overwrite(spark, deliveries):
    root, six, zones = deliveries
    out = tempfile.mkdtemp(prefix="meterflow-run-")
    template = f"{root}/yellow_tripdata_{{month}}.parquet"
    saved = run_report(spark, "monthly_top_toll_trips", template, f"{root}/zones.csv", out)
    rows = saved.collect()
    times = [r.tpep_pickup_datetime for r in rows]
    assert times == sorted(times)
    assert_same_rows(rows, A.monthly_top_toll_trips(six).collect())
    with pytest.raises(Exception, match="already exists"):
        run_report(spark, "monthly_top_toll_trips", template, f"{root}/zones.csv", out)
    again = run_report(spark, "monthly_top_toll_trips", template, f"{root}/zones.csv", out, mode="overwrite")
    assert again.count() == len(rows)


def test_top_tip_trips_from_the_csv(spark, deliveries):
    root, six, zones = deliveries
    out = tempfile.mkdtemp(prefix="meterflow-run-")
    saved = run_report(spark, "top_tip_trips", f"{root}/yellow_tripdata_{{month}}.parquet", f"{root}/zones.csv", out)
    assert_same_rows(saved.collect(), A.top_tip_trips(six, zones).collect())
