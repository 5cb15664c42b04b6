"""Run one job from the command line: ``python -m epiwarehouse <job> <inputs folder>``.

The job is looked up by name in ``epiwarehouse.jobs``; its result is shown, or written as
Parquet with ``--write``. The Spark session is whatever ``spark-submit`` or the environment
configures (``getOrCreate``), so the same command runs locally and on a cluster.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import SparkSession

JOB_MODULES = ("products", "feeds", "crosstab", "columns", "reports", "measures", "warehouse")


def available_jobs() -> dict[str, object]:
    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"epiwarehouse.jobs.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"]:
                jobs[fname] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m epiwarehouse", description=__doc__)
    parser.add_argument("job", choices=sorted(jobs), metavar="job", help="job name; see --list")
    parser.add_argument("root", help="folder holding one Parquet table per input")
    parser.add_argument("--write", metavar="PATH", help="write the result as Parquet to PATH")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument(
        "--explain", action="store_true", help="print the result's formatted physical plan"
    )
    if argv is None and "--list" in sys.argv[1:]:
        for name in sorted(jobs):
            print(f"{name:40s} {(jobs[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"epiwarehouse-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.root)
    if args.explain:
        result.explain("formatted")
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
