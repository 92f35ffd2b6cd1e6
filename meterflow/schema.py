"""Names, types and periods shared by the trip analyses."""

from __future__ import annotations

from pyspark.sql import types as T

# Trip record columns, as the meter vendors deliver them.
TRIP_ID = "trip_id"
VENDOR = "VendorID"
PICKUP_TS = "tpep_pickup_datetime"
DROPOFF_TS = "tpep_dropoff_datetime"
PICKUP_ZONE = "PULocationID"
DROPOFF_ZONE = "DOLocationID"
PASSENGERS = "passenger_count"
DISTANCE = "trip_distance"
FARE = "fare_amount"
TIP = "tip_amount"
TOLLS = "tolls_amount"
TOTAL = "total_amount"

# Zone lookup columns, all strings as read from the CSV header.
ZONE_ID = "LocationID"
ZONE_BOROUGH = "Borough"
ZONE_NAME = "Zone"
ZONE_SERVICE = "service_zone"
ZONE_COLUMNS = (ZONE_ID, ZONE_BOROUGH, ZONE_NAME, ZONE_SERVICE)

# The half-year the analyses cover: pickups in [lo, hi), wall-clock times.
HALF_YEAR = ("2022-01-01 00:00:00", "2022-07-01 00:00:00")
HALF_YEAR_MONTHS = tuple(f"2022-{m:02d}" for m in range(1, 7))

# The trip schema every delivery is ingested under. Later deliveries may store
# some integer columns with other widths, and may add columns at the end.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)
TRIP_COLUMNS = tuple(f.name for f in TRIP_SCHEMA.fields)

# The declared schema for ingesting every delivery, including the fee column
# that only later deliveries carry.
DELIVERY_SCHEMA = T.StructType(
    TRIP_SCHEMA.fields + [T.StructField("cbd_congestion_fee", T.DoubleType())]
)

ZONE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ZONE_COLUMNS])
