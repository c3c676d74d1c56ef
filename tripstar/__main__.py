"""Command line for scheduled runs, e.g. ``spark-submit -m tripstar load-month ...``.

Commands:

* ``land DATA_DIR RAW_ROOT``: land every requested month in the raw zone and
  print the month report.
* ``load-month DATA_DIR WAREHOUSE MONTH``: load one month of the trip records
  (or of the drifted text file when the month lives there) into the warehouse.
* ``backfill DATA_DIR WAREHOUSE``: load every month not loaded yet, in order.
* ``rebuild DATA_DIR WAREHOUSE``: build an empty warehouse from all months in
  one pass.
* ``snapshot WAREHOUSE TARGET``: write the current star view to ``TARGET``.
* ``report NAME DATA_DIR TARGET``: write one report job's result to ``TARGET``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tripstar.model import MONTH
from tripstar.plans import ingest, loads, models
from tripstar.plans import reports as report_jobs
from tripstar.plans.deliveries import load_conformed
from tripstar.plans.warehouse import Warehouse
from tripstar.session import ensure_checkpoint_dir
from tripstar.sources.tables import trip_records, trip_text_rows
from tripstar.sources.trips import month_rows, months_of

REPORT_MODULES = (report_jobs, ingest, loads, models)


def _month_source(spark: SparkSession, data_dir: str, month: str):
    trips = trip_records(spark, data_dir)
    if trips.where(F.col(MONTH) == month).limit(1).count():
        return month_rows(trips, month)
    drifted = month_rows(trip_text_rows(spark, data_dir), month)
    if drifted.isEmpty():
        raise SystemExit(f"{data_dir} holds no trips of {month}; nothing was loaded")
    return drifted


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripstar")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("land")
    p.add_argument("data_dir")
    p.add_argument("raw_root")
    p = sub.add_parser("load-month")
    p.add_argument("data_dir")
    p.add_argument("warehouse")
    p.add_argument("month")
    p = sub.add_parser("backfill")
    p.add_argument("data_dir")
    p.add_argument("warehouse")
    p = sub.add_parser("rebuild")
    p.add_argument("data_dir")
    p.add_argument("warehouse")
    p = sub.add_parser("snapshot")
    p.add_argument("warehouse")
    p.add_argument("target")
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("data_dir")
    p.add_argument("target")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tripstar-{args.command}").getOrCreate()
    ensure_checkpoint_dir(spark)
    if args.command == "land":
        ingest.extract_months_to_raw(spark, args.data_dir, args.raw_root).orderBy(MONTH).show(100, False)
    elif args.command == "load-month":
        rows = _month_source(spark, args.data_dir, args.month)
        print(load_conformed(Warehouse(spark, args.warehouse), rows, args.month))
    elif args.command == "backfill":
        wh = Warehouse(spark, args.warehouse)
        for result in loads.backfill(wh, trip_records(spark, args.data_dir)):
            print(result)
        text = trip_text_rows(spark, args.data_dir)
        for month in months_of(text):
            print(load_conformed(wh, month_rows(text, month), month))
    elif args.command == "rebuild":
        print(Warehouse(spark, args.warehouse).rebuild(trip_records(spark, args.data_dir)))
    elif args.command == "snapshot":
        Warehouse(spark, args.warehouse).star_view(name=None).write.mode("overwrite").parquet(args.target)
    elif args.command == "report":
        job = next((getattr(m, args.name) for m in REPORT_MODULES if hasattr(m, args.name)), None)
        if job is None:
            parser.error(f"unknown report {args.name}")
        job(spark, args.data_dir).write.mode("overwrite").parquet(args.target)
    return 0


if __name__ == "__main__":
    sys.exit(main())
