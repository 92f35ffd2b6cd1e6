"""The zone lookup: a small CSV with a header, every column kept as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Reads the lookup CSV with its header row as column names.

    No type inference and no trimming: ids stay strings and a name that ends
    in a blank keeps it. An empty field reads as NULL.
    """
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_zone_table(spark: SparkSession, path: str) -> DataFrame:
    """Reads a lookup stored as Parquet, with every column as a string."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def write_zone_lookup(df: DataFrame, path: str) -> None:
    """Writes a lookup as CSV with a header, keeping blanks and NULLs; the
    folder it makes reads back with :func:`read_zone_lookup`."""
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
