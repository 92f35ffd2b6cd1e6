"""Sources and sinks against files the tests write into fresh folders."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.schema import DELIVERY_SCHEMA, TRIP_SCHEMA
from meterflow.sources import (
    audit_schema,
    read_deliveries,
    read_monthly_trips,
    read_zone_lookup,
    write_zone_lookup,
)
from tests.conftest import data_dir


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="meterflow-src-")


@pytest.fixture(scope="module")
def small_trips(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/yellow_trips.parquet")


def _write_months(small_trips, folder, months, extra_column_month=None):
    for i, m in enumerate(months):
        part = small_trips.where(F.pmod(F.col("trip_id"), F.lit(len(months))) == i)
        if m == extra_column_month:
            part = part.withColumn("cbd_congestion_fee", F.lit(2.5))
        part.write.parquet(f"{folder}/trips_{m}.parquet")


def test_reads_only_the_requested_months(spark, small_trips, folder):
    months = [f"2022-{m:02d}" for m in range(1, 8)]
    _write_months(small_trips, folder, months)
    got = read_monthly_trips(spark, f"{folder}/trips_{{month}}.parquet", months[:6])
    files = {r.f.rsplit("/", 2)[-2] for r in got.select(F.input_file_name().alias("f")).distinct().collect()}
    assert files == {f"trips_{m}.parquet" for m in months[:6]}
    assert got.count() == small_trips.where(F.pmod("trip_id", F.lit(7)) != 6).count()
    assert got.schema == small_trips.schema


def test_missing_month_is_an_error(spark, small_trips, folder):
    _write_months(small_trips, folder, ["2022-01", "2022-02"])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_monthly_trips(spark, f"{folder}/trips_{{month}}.parquet", ["2022-01", "2022-02", "2022-03"])


def test_merge_schema_fills_missing_columns(spark, small_trips, folder):
    _write_months(small_trips, folder, ["2022-01", "2022-02"], extra_column_month="2022-02")
    got = read_monthly_trips(spark, f"{folder}/trips_{{month}}.parquet", ["2022-01", "2022-02"])
    assert "cbd_congestion_fee" in got.columns
    per_file = got.groupBy(F.col("cbd_congestion_fee").isNull().alias("n")).count().collect()
    assert {r.n for r in per_file} == {True, False}


def test_declared_schema_reads_drifted_types(spark, folder):
    a = spark.createDataFrame([(1, 2.0)], "trip_id bigint, passenger_count double")
    b = spark.createDataFrame([(2, 3)], "trip_id bigint, passenger_count bigint")
    a.write.parquet(f"{folder}/a")
    b.write.parquet(f"{folder}/b")
    with pytest.raises(Exception, match="CANNOT_MERGE|Failed to merge"):
        spark.read.option("mergeSchema", "true").parquet(f"{folder}/a", f"{folder}/b").collect()
    schema = T.StructType([T.StructField("trip_id", T.LongType()), T.StructField("passenger_count", T.DoubleType())])
    got = sorted(tuple(r) for r in read_deliveries(spark, [f"{folder}/a", f"{folder}/b"], schema).collect())
    assert got == [(1, 2.0), (2, 3.0)]


def test_declared_schema_over_both_deliveries(spark):
    base = data_dir("sf0.001")
    got = read_deliveries(spark, [f"{base}/yellow_trips.parquet", f"{base}/yellow_trips_drift.parquet"])
    assert got.schema == DELIVERY_SCHEMA
    n_a = spark.read.parquet(f"{base}/yellow_trips.parquet").count()
    n_b = spark.read.parquet(f"{base}/yellow_trips_drift.parquet").count()
    assert got.count() == n_a + n_b
    assert got.where(F.col("cbd_congestion_fee").isNotNull()).count() <= n_b


def test_zone_csv_keeps_text_blanks_and_nulls(spark, folder):
    # Made-up lookup rows: a trailing blank, a NULL service zone, an all-NULL row.
    rows = [("1", "EWR", "Newark Airport", "EWR"), ("2", "Queens", "Jamaica Bay ", None), ("265", None, None, None), ("007", "X", "Leading zero", "Core Zone")]
    df = spark.createDataFrame(rows, "LocationID string, Borough string, Zone string, service_zone string")
    write_zone_lookup(df, f"{folder}/zones.csv")
    got = read_zone_lookup(spark, f"{folder}/zones.csv")
    assert got.columns == ["LocationID", "Borough", "Zone", "service_zone"]
    assert all(isinstance(f.dataType, T.StringType) for f in got.schema.fields)
    assert sorted(tuple(r) for r in got.collect()) == sorted(rows)


def test_audit_reports_every_status(spark, folder):
    spark.createDataFrame([(1, 2)], "trip_id bigint, VendorID int").write.parquet(f"{folder}/d")
    declared = T.StructType([T.StructField("trip_id", T.LongType()), T.StructField("VendorID", T.LongType()), T.StructField("fee", T.DoubleType())])
    spark.createDataFrame([(1, "x")], "trip_id bigint, note string").write.parquet(f"{folder}/e")
    got = {(r.source_table, r.column_name): r.status for r in audit_schema(spark, {"d": f"{folder}/d", "e": f"{folder}/e"}, declared).collect()}
    assert got == {
        ("d", "trip_id"): "ok",
        ("d", "VendorID"): "drift",
        ("d", "fee"): "missing",
        ("e", "trip_id"): "ok",
        ("e", "VendorID"): "missing",
        ("e", "fee"): "missing",
        ("e", "note"): "extra",
    }


def test_trip_schema_matches_the_delivered_table(spark):
    stored = spark.read.parquet(f"{data_dir('sf0.001')}/yellow_trips.parquet").schema
    assert [(f.name, f.dataType) for f in stored.fields] == [(f.name, f.dataType) for f in TRIP_SCHEMA.fields]


def test_declared_schema_refuses_to_narrow(spark, folder):
    spark.createDataFrame([(1, 2.5)], "trip_id bigint, passenger_count double").write.parquet(f"{folder}/n")
    schema = T.StructType([T.StructField("trip_id", T.LongType()), T.StructField("passenger_count", T.LongType())])
    with pytest.raises(ValueError, match="passenger_count"):
        read_deliveries(spark, [f"{folder}/n"], schema)


def test_merging_footers_fails_on_the_drifted_delivery(spark):
    base = data_dir("sf0.001")
    paths = [f"{base}/yellow_trips.parquet", f"{base}/yellow_trips_drift.parquet"]
    with pytest.raises(Exception, match="CANNOT_MERGE|Failed to merge"):
        spark.read.option("mergeSchema", "true").parquet(*paths).collect()
    assert read_deliveries(spark, paths).where(F.col("VendorID").isNull()).count() == 0


def test_declared_schema_skips_inference(spark, folder):
    from meterflow.schema import TRIP_SCHEMA
    from meterflow.sources import read_trips

    got = read_trips(spark, [f"{data_dir('sf0.001')}/yellow_trips.parquet"], schema=TRIP_SCHEMA)
    assert got.schema == TRIP_SCHEMA
    assert got.count() == spark.read.parquet(f"{data_dir('sf0.001')}/yellow_trips.parquet").count()
