"""Streaming jobs over a warehouse folder: the trip table is read as a stream
of arriving files, run until everything available is processed, and the
resulting table or newest report snapshot is returned. Checkpoints and
outputs go to fresh folders below the shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.ranking import sort_bounded
from meterflow.plans import analyses as A
from meterflow.plans import tables
from meterflow.plans.ingest_jobs import SCAN_MERGE_SCHEMA_SQL
from meterflow.plans.report_jobs import MONTHLY_TOP_TIP_DAYS_SQL, WEEKDAY_PEAK_HOURS_SQL, WINDOWED_TRIP_AVERAGES_SQL
from meterflow.session import fresh_subdir
from meterflow.streaming import live_reports as L
from meterflow.streaming.sources import arriving_files, read_ingested, start_delivery_ingest, start_trip_ingest, table_stream


def _trip_file_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_stream(spark, tables.table_path(base_dir, tables.TRIPS))


STREAMING_TRIP_INGEST_SQL = "SELECT * FROM yellow_trips"


def streaming_trip_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingests the trip files as they arrive into a table, exactly once."""
    target, checkpoint = fresh_subdir(spark, "trip_ingest"), fresh_subdir(spark, "trip_ingest_checkpoint")
    start_trip_ingest(_trip_file_stream(spark, base_dir), target, checkpoint).awaitTermination()
    return spark.read.parquet(target)


def _live(spark: SparkSession, base_dir: str, name: str, build, finish) -> DataFrame:
    target, checkpoint = fresh_subdir(spark, name), fresh_subdir(spark, f"{name}_checkpoint")
    aggregate = build(_trip_file_stream(spark, base_dir))
    L.start_live_report(aggregate, finish, target, checkpoint).awaitTermination()
    return L.read_latest(spark, target, L.empty_result(spark, aggregate, finish))


STREAMING_WINDOWED_TRIP_AVERAGES_SQL = WINDOWED_TRIP_AVERAGES_SQL


def streaming_windowed_trip_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15-day window averages, kept current while trips stream in."""
    return sort_bounded(_live(spark, base_dir, "live_window_averages", L.live_window_averages, L.identity), ["start"])


STREAMING_WEEKDAY_PEAK_HOURS_SQL = WEEKDAY_PEAK_HOURS_SQL


def streaming_weekday_peak_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each weekday's top three hours, kept current while trips stream in."""
    return _live(spark, base_dir, "live_peak_hours", L.live_weekday_hour_groups, A.peak_hours_from_groups)


STREAMING_MONTHLY_TOP_TIP_DAYS_SQL = MONTHLY_TOP_TIP_DAYS_SQL


def streaming_monthly_top_tip_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's five best tip days, kept current while trips stream in."""
    return _live(spark, base_dir, "live_tip_days", L.live_tip_ratio_days, A.top_days_from_ratios)


STREAMING_DRIFTED_INGEST_SQL = SCAN_MERGE_SCHEMA_SQL


def streaming_drifted_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingests every delivery as it arrives, the drifted July file included, into one
    table under the declared schema, exactly once."""
    target, checkpoint = fresh_subdir(spark, "drifted_ingest"), fresh_subdir(spark, "drifted_ingest_checkpoint")
    start_delivery_ingest(arriving_files(spark, tables.every_delivery(base_dir)), target, checkpoint).awaitTermination()
    return read_ingested(spark, target)


STREAMING_VENDOR_TAKINGS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, VendorID, count(*) AS trips, round(sum(total_amount), 2) AS total_amount
FROM (SELECT DISTINCT ON (trip_id) * FROM yellow_trips)
WHERE tpep_pickup_datetime >= TIMESTAMP '2022-01-01' AND tpep_pickup_datetime < TIMESTAMP '2022-07-01'
GROUP BY ALL
"""


def streaming_vendor_takings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each meter vendor's daily takings, kept current while trips stream in, with
    every trip counted once."""
    return _live(spark, base_dir, "live_vendor_takings", L.live_vendor_takings, L.takings_in_cents)
