"""Run one job from the command line and store its result.

    spark-submit --py-files millstream.zip millstream/__main__.py hourly_error_summary /data/tables /data/out/summary
    python -m millstream hourly_summary_job /data/tables /data/out/hour --param hour=2025071012

The Spark master, resources and `spark.checkpoint.dir` come from spark-submit
or the cluster defaults; nothing here overrides them except the session time
zone, which the jobs' hour fields are defined in.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from millstream import jobs


def available_jobs() -> dict:
    """Public functions of millstream.jobs that take (spark, tables_dir) and return a table."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        signature = inspect.signature(fn)
        if list(signature.parameters)[:2] == ["spark", "tables_dir"] and signature.return_annotation == "DataFrame":
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    catalog = available_jobs()
    parser = argparse.ArgumentParser(prog="millstream", description="Run a telemetry job and store its result.")
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "errorifexists"])
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE", help="extra job argument")
    args = parser.parse_args(argv)

    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"millstream-{args.job}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    result = catalog[args.job](spark, args.tables_dir, **params)
    result.write.mode(args.mode).format(args.format).save(args.output)


if __name__ == "__main__":
    main()
