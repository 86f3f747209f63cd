"""Command-line runner: run one job over a folder of stored tables and save its result.

    spark-submit --py-files tickwatch.zip tickwatch/cli.py detection.alert_detection_batch \\
        /data/market --output /data/results/alerts

JOB names a function of tickwatch.plans as module.function; it receives the
session and the tables folder.  With --output the result is written as Parquet
(replacing earlier output), otherwise its row count is printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PLAN_MODULES = ("detection", "feeds", "streams", "triage")


def resolve(job: str):
    module, _, name = job.partition(".")
    if module not in PLAN_MODULES or not name or name.startswith("_"):
        raise SystemExit(f"unknown job {job!r}: use <{'|'.join(PLAN_MODULES)}>.<function>")
    fn = getattr(importlib.import_module(f"tickwatch.plans.{module}"), name, None)
    if not callable(fn):
        raise SystemExit(f"unknown job {job!r}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function in tickwatch.plans, e.g. detection.alert_detection_batch")
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    args = parser.parse_args(argv)
    fn = resolve(args.job)
    spark = SparkSession.builder.appName(f"tickwatch {args.job}").getOrCreate()
    result = fn(spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
