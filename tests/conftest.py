"""Shared fixtures: one local Spark session and DuckDB views over the tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import SparkSession

TABLES = ("yellow_trips", "yellow_trips_drift", "taxi_zones", "trip_deliveries")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def odd_dir() -> str:
    """The small copy of the tables with NULLs, repeated rows and repeated
    keys, in the same folder as the scale folders."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="meterflow-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("meterflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_views(folder: str):
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck():
    con = duck_views(data_dir())
    yield con
    con.close()


@pytest.fixture(scope="session")
def odd_duck():
    if not os.path.isdir(odd_dir()):
        pytest.skip("no odd tables beside the scale folders")
    con = duck_views(odd_dir())
    yield con
    con.close()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, float(v))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, (datetime, date)):
        return (4, v.isoformat())
    return (5, str(v))


def _sort_key(row):
    return tuple((k, round(x, 6)) if isinstance(x, float) else (k, x) for k, x in row)


def normalize(rows, ordered: bool = False):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_sort_key)


def rows_equal(a, b) -> bool:
    """Rows equal value by value; floats to a relative 1e-9."""
    if len(a) != len(b):
        return False
    for (ka, va), (kb, vb) in zip(a, b):
        if ka != kb:
            return False
        if isinstance(va, float) and isinstance(vb, float):
            if not math.isclose(va, vb, rel_tol=1e-9, abs_tol=1e-12):
                return False
        elif va != vb:
            return False
    return True


def assert_same(spark_df, duck, sql: str, ordered: bool = False, order_key: int | None = None):
    """Compares a Spark result with the DuckDB result of ``sql``: columns,
    row count and values (floats to a relative 1e-9). With ``order_key`` the
    Spark rows must also be sorted on that column."""
    rel = duck.execute(sql)
    expected_cols = [d[0] for d in rel.description]
    expected = rel.fetchall()
    got = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == expected_cols
    assert len(got) == len(expected)
    if order_key is not None:
        keys_got = [_norm(r[order_key]) for r in got]
        assert keys_got == sorted(keys_got)
    a, b = normalize(got, ordered), normalize(expected, ordered)
    bad = [(x, y) for x, y in zip(a, b) if not rows_equal(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"


def assert_same_rows(got_rows, expected_rows):
    """Two row lists hold the same rows in any order; floats to a relative 1e-9."""
    a, b = normalize([tuple(r) for r in got_rows]), normalize([tuple(r) for r in expected_rows])
    assert len(a) == len(b)
    bad = [(x, y) for x, y in zip(a, b) if not rows_equal(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
