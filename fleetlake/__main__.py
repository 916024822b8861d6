"""Command line: run one job over a folder of shop tables.

    python -m fleetlake list
    python -m fleetlake <job> <tables-folder> [--out <folder>] [--show N]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _jobs() -> dict:
    from fleetlake.plans import jobs

    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlake", description="Run a vehicle-hire analytics job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder with one <table>.parquet per shop table")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    available = _jobs()
    if args.job == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing tables folder; try 'list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"fleetlake-{args.job}").getOrCreate()
    df = available[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
