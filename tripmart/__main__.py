"""Run one job from the command line.

    python -m tripmart list
    python -m tripmart JOB FOLDER [--show N] [--out PATH] [--location PATH] [--database NAME]

FOLDER holds the raw tables. The job's result is shown (first N rows) or, with
--out, written as Parquet to PATH. Jobs that store tables put them under the
session's spark.checkpoint.dir, which must name shared storage on a cluster.

``refresh_warehouse`` keeps its tables under --location, where its next run goes on, and
names them in --database. It ends with an error if a step fails, and ``check_report`` if a
test does, each after its report.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tripmart.jobs import bronze, loads, marts, quality, refresh, silver, streams

MODULES = (silver, marts, quality, bronze, loads, refresh, streams)

#: Jobs whose result says what failed.
REPORTS = ("check_report", "refresh_warehouse")


def jobs() -> dict:
    """Every job function (name ending in ``_job``) by its name without the suffix."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tripmart", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing")
    parser.add_argument("--location", help="folder of the lasting warehouse")
    parser.add_argument("--database", help="catalog database that names the warehouse's tables")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    options = {k: v for k, v in (("location", args.location), ("database", args.database)) if v}
    if options.keys() - inspect.signature(available[args.job]).parameters:
        parser.error(f"{args.job} keeps no warehouse")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tripmart-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if args.job in REPORTS and not result.where("status = 'error'").isEmpty():
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
