"""Run one job from the command line, e.g. under spark-submit:

    spark-submit --py-files shopstar.zip -m shopstar year_month_rollup s3://exports/2024-06-01 --year 2020
    python -m shopstar quality_gate_run /data/exports --show 20
    python -m shopstar state_totals /data/exports --output /data/reports/state_totals
    python -m shopstar csv_to_mart /data/csv --storage /data/shop
    python -m shopstar kpi_refresh --storage /data/shop

Jobs are the functions of `shopstar.plans.jobs` and `shopstar.plans.mart`
that take (spark, raw export folder). The result is shown, or written as
Parquet to a new folder given by --output. Stored tables lie below the folder
named by --storage or spark.checkpoint.dir; jobs without an export folder use
the mart that an earlier run has stored there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from shopstar.plans import jobs, mart
from shopstar.settings import apply_recommended


def available_jobs() -> dict:
    found = {}
    for module in (jobs, mart):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            returns_frame = sig.return_annotation in ("DataFrame", "'DataFrame'")
            from_raw = params[:2] in (["spark", "root"], ["spark", "raw_root"])
            if fn.__module__ == module.__name__ and returns_frame and (from_raw or params == ["spark"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="shopstar", description="Run a shopstar job on a raw export folder.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("raw_root", nargs="?", help="folder holding one Parquet dataset per raw table; "
                        "for csv_to_mart, one CSV file or folder per table; "
                        "without it, jobs on the stored mart use what an earlier run has stored")
    parser.add_argument("--storage", help="folder for stored tables, shared by the cluster; default: spark.checkpoint.dir")
    parser.add_argument("--year", type=int, help="year for the year-month rollups")
    parser.add_argument("--show", type=int, default=50, help="rows to print (default 50)")
    parser.add_argument("--output", help="write the result as Parquet to this new folder instead")
    args = parser.parse_args(argv)
    fn = registry[args.job]
    takes = list(inspect.signature(fn).parameters.values())[1:]
    if args.raw_root is None and takes and takes[0].default is not None:
        parser.error(f"{args.job} needs a raw_root")
    if args.raw_root is not None and not takes:
        parser.error(f"{args.job} reads the stored mart and takes no raw_root")

    builder = SparkSession.builder.appName(f"shopstar-{args.job}")
    if args.storage:
        builder = builder.config("spark.checkpoint.dir", args.storage)
    spark = builder.getOrCreate()
    apply_recommended(spark)
    kwargs = {"year": args.year} if args.year is not None and "year" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.raw_root, **kwargs) if takes else fn(spark)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
