"""Streaming ingest and live reports over arriving trip files."""

from meterflow.streaming.live_reports import (
    live_tip_ratio_days,
    live_vendor_takings,
    live_weekday_hour_groups,
    live_window_averages,
    read_latest,
    start_live_report,
)
from meterflow.streaming.sources import (
    arriving_files,
    read_ingested,
    start_delivery_ingest,
    start_trip_ingest,
    table_stream,
    trip_stream,
)

__all__ = [
    "arriving_files",
    "live_tip_ratio_days",
    "live_vendor_takings",
    "live_weekday_hour_groups",
    "live_window_averages",
    "read_ingested",
    "read_latest",
    "start_delivery_ingest",
    "start_live_report",
    "start_trip_ingest",
    "table_stream",
    "trip_stream",
]
