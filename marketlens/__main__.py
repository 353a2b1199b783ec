"""Command line: run a job and store its result, or refresh a warehouse.

    python -m marketlens run JOB DATA_FOLDER OUTPUT [--format parquet|csv]
    python -m marketlens refresh DATA_FOLDER WAREHOUSE [--full] [--lookback-days N]
                                 [--as-of YYYY-MM-DD] [--run-ts "YYYY-MM-DD HH:MM:SS"]
    python -m marketlens list

``run`` writes the job's DataFrame to OUTPUT. ``refresh`` brings the
sixteen staged and model tables under WAREHOUSE up to date from the raw
feed tables in DATA_FOLDER and prints their row counts. The session comes
from ``spark-submit`` settings when present.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from marketlens import jobs
from marketlens.plans import refresh
from marketlens.schemas import FEEDS
from marketlens.sources.tables import read_feed


def job_names() -> list[str]:
    helpers = {"staged", "latest_drop", "drop_months", "replay_refresh"}
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_") and name not in helpers)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job and store its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("data_folder")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    ref = sub.add_parser("refresh", help="refresh the sixteen stored tables")
    ref.add_argument("data_folder")
    ref.add_argument("warehouse")
    ref.add_argument("--full", action="store_true")
    ref.add_argument("--lookback-days", type=int, default=0)
    ref.add_argument("--as-of", default=None)
    ref.add_argument("--run-ts", default=None)
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = SparkSession.builder.appName(f"marketlens-{args.command}").getOrCreate()
    if args.command == "run":
        df = getattr(jobs, args.job)(spark, args.data_folder)
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").csv(args.output)
        else:
            writer.parquet(args.output)
        return 0
    as_of = dt.date.fromisoformat(args.as_of) if args.as_of else dt.date.today()
    run_ts = dt.datetime.fromisoformat(args.run_ts) if args.run_ts else dt.datetime.now().replace(microsecond=0)
    raw = {n: read_feed(spark, args.data_folder, n, with_drop_month=False) for n in FEEDS}
    tables = refresh.refresh_models(spark, raw, args.warehouse, as_of, run_ts, full_refresh=args.full,
                                    lookback_days=args.lookback_days)
    for row in refresh.row_counts(tables).collect():
        print(f"{row.table_name}\t{row.row_count}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
