"""Command line for the application job.

    python -m shoreline process --input <run folder> --output <dir> [--format csv|json|parquet]
                                [--etl-time <label>] [--no-stats]
    python -m shoreline backfill --root <landing root> --output <dir> --runs <label> [<label> ...]
                                 [--format csv|json|parquet]

The session comes from ``spark-submit`` (or a local default); settings such
as ``spark.checkpoint.dir`` are read from it.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shoreline.plans import application_runs as R
from shoreline.sources.files import SUPPORTED_FORMATS


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m shoreline")
    sub = p.add_subparsers(dest="command", required=True)
    run = sub.add_parser("process", help="process one run folder")
    run.add_argument("--input", required=True)
    run.add_argument("--output", required=True)
    run.add_argument("--format", default="csv", choices=SUPPORTED_FORMATS)
    run.add_argument("--etl-time", default=None, help="run label; default UTC now as yyyyMMddHHmmss")
    run.add_argument("--no-stats", action="store_true", help="do not append the run's statistics row")
    back = sub.add_parser("backfill", help="reprocess named runs of a landing root")
    back.add_argument("--root", required=True)
    back.add_argument("--output", required=True)
    back.add_argument("--runs", required=True, nargs="+")
    back.add_argument("--format", default="csv", choices=SUPPORTED_FORMATS)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName("shoreline").getOrCreate()
    if args.command == "process":
        out = R.process_application_batch(spark, args.input, args.output, args.format, args.etl_time,
                                          stats=not args.no_stats)
    else:
        out = R.backfill_runs(spark, args.root, args.output, args.runs, args.format)
    counts = {bool(r[0]): r[1] for r in out.groupBy("accepted").count().collect()}
    print(f"accepted {counts.get(True, 0)} rejected {counts.get(False, 0)}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
