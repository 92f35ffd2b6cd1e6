"""Readers for trip deliveries and the zone lookup, and result sinks."""

from meterflow.sources.parts import add_part, read_parts
from meterflow.sources.trips import audit_schema, conform, month_paths, read_deliveries, read_monthly_trips, read_trips
from meterflow.sources.zones import read_zone_lookup, read_zone_table, write_zone_lookup

__all__ = [
    "add_part",
    "audit_schema",
    "conform",
    "month_paths",
    "read_deliveries",
    "read_monthly_trips",
    "read_parts",
    "read_trips",
    "read_zone_lookup",
    "read_zone_table",
    "write_zone_lookup",
]
