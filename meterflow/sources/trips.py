"""Trip sources: monthly Parquet deliveries, declared-schema ingest and audit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.schema import DELIVERY_SCHEMA, TRIP_COLUMNS


def month_paths(path_template: str, months: Sequence[str]) -> list[str]:
    """Paths of the requested monthly deliveries, e.g. ``{month}`` = ``2022-03``."""
    return [path_template.format(month=m) for m in months]


def read_trips(
    spark: SparkSession,
    paths: Sequence[str],
    merge_schema: bool = False,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Reads trip Parquet files or folders as one table.

    A missing path is an error (``PATH_NOT_FOUND``), never an empty table. With
    ``merge_schema`` the columns of all footers are united and a column missing
    from a file reads as NULL; footers whose types disagree cannot be merged,
    and :func:`read_deliveries` is the way to read those. A declared
    ``schema`` skips footer inference altogether (no job over many thousands
    of footers); its columns missing from a file read as NULL.
    """
    if not paths:
        raise ValueError("no trip paths given")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    elif merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(*paths)


def read_monthly_trips(
    spark: SparkSession,
    path_template: str,
    months: Sequence[str],
    merge_schema: bool = True,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Reads exactly the requested monthly deliveries as one table.

    Only the listed files are opened, so a later delivery lying in the same
    folder is never read. A file's month does not bound its timestamps: stray
    clocks stay in the table until a period filter removes them.
    """
    return read_trips(spark, month_paths(path_template, months), merge_schema=merge_schema, schema=schema)


# Stored type -> declared types it may be read as without losing a value the
# trip data can hold (whole counts and ids below 2**53).
_WIDENINGS = {
    T.ByteType(): (T.ShortType(), T.IntegerType(), T.LongType(), T.DoubleType()),
    T.ShortType(): (T.IntegerType(), T.LongType(), T.DoubleType()),
    T.IntegerType(): (T.LongType(), T.DoubleType()),
    T.LongType(): (T.DoubleType(),),
    T.FloatType(): (T.DoubleType(),),
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Projects ``df`` onto ``schema``: columns of the same name, whatever its
    case, are widened to the
    declared type, declared columns the input lacks become NULL, undeclared
    columns are left out. A stored type that would have to be narrowed
    (double to long, say) is an error rather than a silent truncation.
    """
    present = {f.name.lower(): f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        stored = present.get(field.name.lower())
        if stored is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif stored == field.dataType:
            cols.append(F.col(field.name).alias(field.name))
        elif field.dataType in _WIDENINGS.get(stored, ()):
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"column {field.name}: stored {stored.simpleString()} cannot be widened to {field.dataType.simpleString()}")
    return df.select(*cols)


def read_deliveries(spark: SparkSession, paths: Sequence[str], schema: T.StructType = DELIVERY_SCHEMA) -> DataFrame:
    """Reads every delivery under one declared schema, whatever each stored.

    Each path is read with its own footer schema and conformed to the declared
    one; the parts are combined by name. No row is rejected or de-duplicated.
    """
    if not paths:
        raise ValueError("no delivery paths given")
    parts = [conform(spark.read.parquet(p), schema) for p in paths]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def delivered_schema(spark: SparkSession, paths: Sequence[str]) -> T.StructType:
    """The declared trip columns, and of the later ones those that a delivery stores."""
    stored = {name.lower() for p in paths for name in spark.read.parquet(p).columns}
    return T.StructType([f for f in DELIVERY_SCHEMA.fields if f.name in TRIP_COLUMNS or f.name.lower() in stored])


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("found_type", T.StringType()),
        T.StructField("declared_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def audit_schema(spark: SparkSession, tables: Mapping[str, str], schema: T.StructType = DELIVERY_SCHEMA) -> DataFrame:
    """Compares each delivery's stored column types with the declared schema.

    Reads only Parquet footers. One row per (table, column) over the declared
    columns and the columns each table holds: ``ok``, ``drift`` (types differ),
    ``missing`` (declared, not stored) or ``extra`` (stored, not declared).
    """
    declared = {f.name: f.dataType.simpleString() for f in schema.fields}
    rows = []
    for table, path in tables.items():
        found = {f.name: f.dataType.simpleString() for f in spark.read.parquet(path).schema.fields}
        names = list(declared) + [n for n in found if n not in declared]
        for name in names:
            f_type, d_type = found.get(name), declared.get(name)
            if f_type is None:
                status = "missing"
            elif d_type is None:
                status = "extra"
            elif f_type == d_type:
                status = "ok"
            else:
                status = "drift"
            rows.append((table, name, f_type, d_type, status))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)
