"""Small hand-built trips and zones whose report results were worked out by
hand. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import types as T

ZONES = [("4", "Manhattan", "Alphabet City", "Yellow Zone"), ("12", "Manhattan", "Battery Park", "Yellow Zone"), ("13", "Manhattan", "Battery Park City", "Yellow Zone")]

EDGE_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)


def _t(s):
    return datetime.fromisoformat(s) if s else None


# trip_id, pickup, pickup zone, drop-off zone, passengers, distance, fare, tip, tolls, total
EDGE_TRIPS = [
    (1, "2021-12-31 23:59:59", 12, 4, 9, 1, 10, 99, 99, 208),  # just before the period
    (2, "2022-01-01 00:00:00", 12, 4, 1, 2, 10, 1, 5, 16),  # lower bound and hour 24
    (3, "2022-01-13 00:00:00", 4, 13, 2, 4, 20, 2, 5, 27),  # epoch window edge, toll tie
    (4, "2022-01-16 00:00:00", 4, 13, 3, 6, 10, 5, 0, 15),  # anchored bucket edge
    (5, "2022-02-10 12:00:00", 4, 4, 1, 1, 0, 3, 0, 3),  # zero fare, no toll that month
    (6, "2022-03-07 08:10:00", 12, 4, 4, 3, 20, 8, 0, 28),  # top tip tie
    (7, "2022-03-07 09:20:00", 12, 13, 4, 5, 20, 8, 6, 34),  # top tip tie
    (8, "2022-03-07 10:30:00", 13, 12, 4, None, 40, 50, 0, 90),  # other zone, NULL distance
    (9, "2022-03-07 00:40:00", 12, None, 4, 7, 20, None, 0, 20),  # NULL drop-off and tip
    (10, "2022-06-30 23:59:59", 4, 12, None, 8, -10, -1, -6, -17),  # refund in the last second
    (11, "2022-07-01 00:00:00", 12, 4, 9, 1, 10, 99, 99, 208),  # upper bound
    (12, "2021-03-15 10:00:00", 12, 4, 9, 1, 10, 99, 99, 208),  # March of another year
    (13, None, 12, 4, 9, 1, 10, 99, 99, 208),  # NULL pickup
    (14, "2022-04-01 12:00:00", 4, 4, 1, 1, 10, 6, 0, 16),  # ratio rank 1
    (15, "2022-04-02 12:00:00", 4, 4, 1, 1, 10, 5, 0, 15),  # ratio rank 2
    (16, "2022-04-03 12:00:00", 4, 4, 1, 1, 10, 4, 0, 14),  # ratio rank 3
    (17, "2022-04-04 12:00:00", 4, 4, 1, 1, 10, 3, 0, 13),  # ratio rank 4
    (18, "2022-04-05 12:00:00", 4, 4, 1, 1, 10, 2, 0, 12),  # tie at rank 5
    (19, "2022-04-06 12:00:00", 4, 4, 1, 1, 10, 2, 0, 12),  # tie at rank 5
    (20, "2022-04-07 12:00:00", None, None, 1, 1, 10, 1, 0, 11),  # rank 7, both zones NULL
]


def _num(v):
    return None if v is None else float(v)


def edge_trips(spark: SparkSession):
    rows = [(r[0], _t(r[1]), r[2], r[3], *[_num(v) for v in r[4:]]) for r in EDGE_TRIPS]
    return spark.createDataFrame(rows, EDGE_SCHEMA)


def edge_zones(spark: SparkSession, extra=()):
    schema = "LocationID string, Borough string, Zone string, service_zone string"
    return spark.createDataFrame(ZONES + list(extra), schema)
