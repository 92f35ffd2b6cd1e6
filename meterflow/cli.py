"""Command line: run a report over monthly deliveries and save it.

    spark-submit --py-files meterflow.zip meterflow/cli.py top_tip_trips \\
        --trips 'hdfs:///raw/yellow_tripdata_{month}.parquet' \\
        --zones hdfs:///raw/taxi_zone_lookup.csv --out hdfs:///reports

or, on one machine, ``python -m meterflow.cli top_tip_trips ...``.

``{month}`` in ``--trips`` is replaced by each requested month (``2022-01``
to ``2022-06`` unless ``--months`` says otherwise), and the report covers those months.
"""

from __future__ import annotations

import argparse
import time

from meterflow.plans.report_runs import REPORTS, run_report
from meterflow.schema import HALF_YEAR_MONTHS
from meterflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="meterflow", description="Run a trip report and save it as a table.")
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument("--trips", required=True, help="path template of the monthly deliveries, with {month}")
    parser.add_argument("--zones", required=True, help="zone lookup CSV with a header")
    parser.add_argument("--out", required=True, help="folder that receives <report>/")
    parser.add_argument("--months", nargs="*", default=list(HALF_YEAR_MONTHS))
    parser.add_argument("--month", type=int, help="month of the highest tips (top_tip_trips), 1 to 12")
    parser.add_argument("--overwrite", action="store_true", help="replace an earlier saved result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of the saved result")
    parser.add_argument("--show", type=int, default=0, metavar="N", help="also print the first N saved rows")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"meterflow-{args.report}")
    mode = "overwrite" if args.overwrite else "errorifexists"
    began = time.monotonic()
    saved = run_report(spark, args.report, args.trips, args.zones, args.out, args.months, mode, args.format, args.month)
    seconds = time.monotonic() - began
    print(f"{args.report}: {saved.count()} rows saved under {args.out} in {seconds:.1f} s")
    if args.show > 0:
        saved.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
