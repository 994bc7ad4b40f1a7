"""Run one job over a folder of tables: ``python -m tidewater JOB TABLES_FOLDER [--show N] [--out PATH]``.

Without ``--out`` the first rows are printed; with it the whole result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tidewater import jobs


def _jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main() -> None:
    available = _jobs()
    parser = argparse.ArgumentParser(prog="tidewater", description=__doc__)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables", help="folder holding measurements.parquet, processed_files.parquet, ...")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the whole result here as Parquet instead of printing")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"tidewater-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
