"""Runs reports end to end, as a scheduled job would: read the monthly trip
deliveries and the zone lookup, compute over the period of those months, save each result
as a table named after the report, and return what was saved.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.temporal import year_month
from meterflow.operators.ranking import sort_bounded, sort_spread
from meterflow.plans import analyses as A
from meterflow.schema import HALF_YEAR, HALF_YEAR_MONTHS, PICKUP_TS
from meterflow.sources.sinks import read_result, write_result
from meterflow.sources.trips import delivered_schema, month_paths, read_deliveries
from meterflow.sources.zones import read_zone_lookup

# The month whose highest tips are reported unless another is asked for.
TIP_MONTH = 3

# Each report as a function of trips, zones, period and the month of the highest tips,
# and the column its saved rows are ordered by when the report is an ordered list.
# Trip rows are ordered by pickup time; the other ordered reports have one row per
# window or bucket.
Report = Callable[..., DataFrame]
REPORTS: dict[str, tuple[Report, str | None]] = {
    "top_tip_trips": (lambda t, z, period=HALF_YEAR, month=TIP_MONTH: A.top_tip_trips(t, z, month=month, period=period), None),
    "monthly_top_toll_trips": (lambda t, z, period=HALF_YEAR, month=None: A.monthly_top_toll_trips(t, period), PICKUP_TS),
    "windowed_trip_averages": (lambda t, z, period=HALF_YEAR, month=None: A.windowed_trip_averages(t, period), "start"),
    "weekday_peak_hours": (lambda t, z, period=HALF_YEAR, month=None: A.weekday_peak_hours(t, period), None),
    "monthly_top_tip_days": (lambda t, z, period=HALF_YEAR, month=None: A.monthly_top_tip_days(t, period), None),
    "anchored_trip_averages": (lambda t, z, period=HALF_YEAR, month=None: A.anchored_trip_averages(t, period), "start"),
    "daily_trip_averages": (lambda t, z, period=HALF_YEAR, month=None: A.daily_trip_averages(t, period), "start"),
}


def period_of(months: Sequence[str]) -> A.Period:
    """From the start of the first of the months ('YYYY-MM') to the end of the last."""
    first, last = (datetime.strptime(m, "%Y-%m") for m in (min(months), max(months)))
    return str(first), str(last.replace(year=last.year + last.month // 12, month=last.month % 12 + 1))


def trips_of(trips: DataFrame, months: Sequence[str]) -> DataFrame:
    """Trips without those of months between the chosen ones that were not chosen."""
    lo, hi = (datetime.fromisoformat(p) for p in period_of(months))
    if (hi.year - lo.year) * 12 + hi.month - lo.month == len(set(months)):
        return trips
    return trips.where(year_month(PICKUP_TS).isin(*months))


def tip_month(months: Sequence[str], month: int | None = None) -> int:
    """The asked month, else March where it was chosen, else the last of the months."""
    return month or (TIP_MONTH if any(int(m[-2:]) == TIP_MONTH for m in months) else int(max(months)[-2:]))


def compute_report(
    spark: SparkSession, name: str, trips_template: str, zones_csv: str, months: Sequence[str] = HALF_YEAR_MONTHS, month: int | None = None
) -> DataFrame:
    """The report over the requested months, from exactly their deliveries, whose stored
    types may differ; a month that was not delivered is an error."""
    paths = month_paths(trips_template, months)
    trips = trips_of(read_deliveries(spark, paths, delivered_schema(spark, paths)), months)
    return REPORTS[name][0](trips, read_zone_lookup(spark, zones_csv), period_of(months), tip_month(months, month))


def run_reports(trips: DataFrame, zones: DataFrame, out_dir: str, months: Sequence[str], month: int | None = None) -> DataFrame:
    """Saves all reports over the chosen months as tables below ``out_dir``.

    Returns per report its name as ``query``, the ``rows`` saved and the ``seconds`` taken.
    """
    spark, period, ran = trips.sparkSession, period_of(months), []
    for name, (build, _) in REPORTS.items():
        began = time.monotonic()
        path = f"{out_dir.rstrip('/')}/{name}"
        write_result(build(trips_of(trips, months), zones, period, tip_month(months, month)), path)
        ran.append((name, read_result(spark, path).count(), time.monotonic() - began))
    return spark.createDataFrame(ran, "query string, rows bigint, seconds double")


def run_report(
    spark: SparkSession,
    name: str,
    trips_template: str,
    zones_csv: str,
    out_dir: str,
    months: Sequence[str] = HALF_YEAR_MONTHS,
    mode: str = "errorifexists",
    fmt: str = "parquet",
    month: int | None = None,
) -> DataFrame:
    """Computes a report, saves it as ``out_dir/<name>`` (Parquet, or CSV with
    a header) and returns the saved rows (ordered again where the report is an
    ordered list)."""
    path = f"{out_dir.rstrip('/')}/{name}"
    result = compute_report(spark, name, trips_template, zones_csv, months, month)
    write_result(result, path, fmt, mode)
    saved = read_result(spark, path, fmt)
    if fmt != "parquet":
        saved = saved.select(*[saved[c].cast(t) for c, t in result.dtypes])
    order = REPORTS[name][1]
    if order is None:
        return saved
    return sort_spread(saved, [order]) if order == PICKUP_TS else sort_bounded(saved, [order])
