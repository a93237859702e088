"""Run one job over a data folder: ``python -m adpulse JOB DATA_DIR [--begin DAY --end DAY | --day DAY] [--show N] [--out PATH]``.

The job's result is written as Parquet to ``--out`` (or only counted), and
``--show`` prints its first rows.  Session settings come from ``spark-submit``
or ``SPARK_*`` environment variables; run ``python -m adpulse --list`` for jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from adpulse.plans import (approx, bidding, geo, identity, ingest, nightly, profiles, reports, tagging,
                           warehouse)

_MODULES = [reports, ingest, nightly, tagging, geo, identity, profiles, bidding, warehouse, approx]


def jobs() -> dict:
    """Every public ``job(spark, data_dir)`` of the plan modules, by name."""
    found = {}
    for mod in _MODULES:
        for name, fn in vars(mod).items():
            if (callable(fn) and not name.startswith(("_", "load_")) and name != "tagged_users"
                    and getattr(fn, "__module__", "") == mod.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "data_dir")
                    and fn.__annotations__.get("return") == "DataFrame"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse arguments, run one job and print or write its result."""
    parser = argparse.ArgumentParser(prog="adpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--begin", help="first day (yyyy-MM-dd) of a job that works on a day range")
    parser.add_argument("--end", help="day after the last one, or the same day for that day alone")
    parser.add_argument("--day", help="day (yyyy-MM-dd) of a job that works on one day")
    parser.add_argument("--cut", help="arrival time that parts known from new rows in a merge")
    parser.add_argument("--show", type=int, default=0)
    parser.add_argument("--out")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    parameters = inspect.signature(available[args.job]).parameters
    given = {k: getattr(args, k) for k in ("begin", "end", "day", "cut") if getattr(args, k) is not None}
    missing = [k for k, v in list(parameters.items())[2:] if v.default is v.empty and k not in given]
    if missing or not given.keys() <= parameters.keys():
        parser.error(f"{args.job} takes {', '.join(parameters)}; missing: {', '.join(missing) or 'none'}")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"adpulse-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
