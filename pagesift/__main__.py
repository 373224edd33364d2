"""Run one job from the shell.

    python -m pagesift <job> <tables folder> [--out <folder>] [--show N]
    python -m pagesift --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pagesift import streaming
from pagesift.plans import jobs


def available() -> dict:
    """Every job: public functions taking (spark, tables_dir, ...)."""
    out = {}
    for module in (jobs, streaming):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="pagesift", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    known = available()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    from pyspark.sql import SparkSession

    from pagesift.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName(f"pagesift-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = known[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
