"""Run one job from the command line and show or save its result.

    python -m crashlake --list
    python -m crashlake incidents_by_rain_band /data/incidents
    python -m crashlake build_trusted_tables /data/incidents --master local[8]
    python -m crashlake busiest_days /data/incidents --output /data/out/busiest_days
"""

from __future__ import annotations

import argparse
import inspect

from crashlake import jobs
from crashlake.session import build_session


def available_jobs() -> dict:
    """Every public ``(spark, data_dir)`` function of ``crashlake.jobs``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        signature = inspect.signature(fn)
        required = [p for p in signature.parameters.values() if p.default is inspect.Parameter.empty]
        returns_frame = signature.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
        if [p.name for p in required] == ["spark", "data_dir"] and returns_frame:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="crashlake", description="Run one crashlake job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--output", default=None, help="write the result as parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to show")
    args = parser.parse_args(argv)

    known = available_jobs()
    if args.list or not args.job:
        for name in sorted(known):
            print(name)
        return
    if args.job not in known or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; use --list")

    spark = build_session(args.master) if args.master else build_session_from_submit()
    result = known[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def build_session_from_submit():
    from pyspark.sql import SparkSession

    return SparkSession.builder.appName("crashlake").getOrCreate()


if __name__ == "__main__":
    main()
