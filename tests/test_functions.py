"""Calendar and arithmetic expressions: zone and locale independence, NULLs."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.functions import (
    as_long_id,
    calendar_date,
    clock_hour,
    day_of_month,
    days_between,
    floor_bucket,
    month_number,
    safe_divide,
    weekday_name,
    year_month,
)


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def _one(spark, value, *cols):
    df = spark.createDataFrame([(value,)], "ts timestamp_ntz")
    return tuple(df.select(*cols).first())


def test_hour_in_a_daylight_saving_gap_keeps_its_written_value(spark, new_york):
    ts = datetime(2022, 3, 13, 2, 30)
    got = _one(spark, ts, clock_hour("ts"), weekday_name("ts"), calendar_date("ts"), day_of_month("ts"), month_number("ts"))
    assert got == ("2", "Sunday", date(2022, 3, 13), 13, 3)


def test_midnight_is_hour_24_on_its_own_date(spark, new_york):
    got = _one(spark, datetime(2022, 1, 1), clock_hour("ts"), weekday_name("ts"), calendar_date("ts"))
    assert got == ("24", "Saturday", date(2022, 1, 1))


def test_null_pickup_gives_null_parts(spark):
    got = _one(spark, None, clock_hour("ts"), weekday_name("ts"), calendar_date("ts"), year_month("ts"), month_number("ts"))
    assert got == (None, None, None, None, None)


def test_every_weekday_name(spark):
    df = spark.createDataFrame([(datetime(2022, 1, d, 12),) for d in range(2, 9)], "ts timestamp_ntz")
    names = [r[0] for r in df.select(weekday_name("ts")).collect()]
    assert names == ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def test_bucket_arithmetic(spark):
    df = spark.createDataFrame([(date(2022, 1, 1), date(2022, 1, d)) for d in (1, 15, 16, 31)], "a date, b date")
    got = [tuple(r) for r in df.select(days_between("a", "b"), floor_bucket(days_between("a", "b"), 15)).collect()]
    assert got == [(0, 0), (14, 0), (15, 1), (30, 2)]


def test_safe_divide(spark):
    df = spark.createDataFrame([(1.0, 4.0), (1.0, 0.0), (None, 2.0), (-1.0, -10.0), (3.0, -0.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_divide("a", "b")).collect()] == [0.25, None, None, 0.1, None]


def test_as_long_id_rejects_malformed_ids(spark):
    # Made-up ids, some deliberately malformed.
    values = ["12", "x", "12.5", " 12", "", None, "-3", "99999999999999999999", "0265"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(as_long_id("v")).collect()]
    assert got == [12, None, None, None, None, None, -3, None, 265]


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet="0123456789+-. x", max_size=6))
def test_as_long_id_agrees_with_python(spark, text):
    def parse_id(s):
        body = s[1:] if s[:1] in "+-" else s
        if not body or not body.isdigit():
            return None
        n = int(s)
        return n if -(2**63) <= n < 2**63 else None

    got = spark.createDataFrame([(text,)], "v string").select(as_long_id("v")).first()[0]
    assert got == parse_id(text)


def test_results_do_not_move_with_the_session_zone(spark):
    df = spark.createDataFrame([(datetime(2022, 11, 6, 1, 30),), (datetime(2022, 3, 13, 2, 0),)], "ts timestamp_ntz")
    cols = [clock_hour("ts"), weekday_name("ts"), calendar_date("ts"), year_month("ts")]
    before = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        seen.append([tuple(r) for r in df.select(*cols).collect()])
    spark.conf.set("spark.sql.session.timeZone", before)
    assert seen[0] == seen[1] == seen[2]
