"""Where the trip tables live inside a warehouse folder, and how to read them.

A warehouse folder holds one Parquet table per name: the half-year trip
deliveries (``yellow_trips``), the later July delivery with its drifted schema
(``yellow_trips_drift``) and the zone lookup (``taxi_zones``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterflow.schema import DELIVERY_SCHEMA, HALF_YEAR_MONTHS
from meterflow.sources.trips import read_deliveries, read_trips
from meterflow.sources.zones import read_zone_table

TRIPS = "yellow_trips"
LATE_DELIVERY = "yellow_trips_drift"
LATE_DELIVERY_MONTH = "2022-07"
DELIVERY_LOG = "trip_deliveries"
ZONES = "taxi_zones"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def every_delivery(base_dir: str) -> str:
    """A path pattern for all trip deliveries, those still to come included."""
    return table_path(base_dir, f"{TRIPS}*")


def trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """The half-year trip deliveries (January to June), as stored."""
    return read_trips(spark, [table_path(base_dir, TRIPS)])


def zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """The zone lookup, every column a string."""
    return read_zone_table(spark, table_path(base_dir, ZONES))


def all_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivery, the drifted July file included, under the declared schema."""
    return read_deliveries(spark, [table_path(base_dir, TRIPS), table_path(base_dir, LATE_DELIVERY)], DELIVERY_SCHEMA)


def delivery_paths(base_dir: str, months: Sequence[str]) -> list[str]:
    """The tables that hold the deliveries of the given months; a month that was not
    delivered is an error."""
    held = {m: TRIPS for m in HALF_YEAR_MONTHS} | {LATE_DELIVERY_MONTH: LATE_DELIVERY}
    if missing := [m for m in months if m not in held]:
        raise ValueError(f"not delivered: {', '.join(missing)}")
    return [table_path(base_dir, name) for name in dict.fromkeys(held[m] for m in months)]
