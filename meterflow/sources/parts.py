"""Tables made of named parts, each of which is added once.

A part lies in a folder of its own name, with one folder per attempt to write it. Only
an attempt that Spark finished counts, and only the first of them, so a part that was
added twice or broke off halfway changes nothing and nothing needs to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterflow.session import is_complete, subfolders


def finished_part(spark: SparkSession, path: str, name: str) -> str | None:
    """The folder that holds a part; None while it was not added in full."""
    folder = f"{path.rstrip('/')}/{name}"
    attempts = (f"{folder}/{attempt}" for attempt in sorted(subfolders(spark, folder)))
    return next((a for a in attempts if is_complete(spark, a)), None)


def add_part(df: DataFrame, path: str, name: str) -> bool:
    """Adds the rows as part ``name``, unless the table has it; tells whether it did."""
    if finished_part(df.sparkSession, path, name):
        return False
    df.write.parquet(f"{path.rstrip('/')}/{name}/{uuid.uuid4().hex}")
    return True


def read_parts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All parts as one table; no rows before the first was added."""
    found = [finished_part(spark, path, name) for name in sorted(subfolders(spark, path))]
    folders = [f for f in found if f]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
