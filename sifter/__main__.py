"""Command line: list the jobs, or run one over a data folder and save or show its result.

    python -m sifter list
    python -m sifter run top_outflow_customers /data/raw --out /data/out/top --format parquet
    python -m sifter run keyword_weights /data/raw --show 20
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from sifter.plans import baskets, catalog, market, monitoring, registry, retention
from sifter.streaming import jobs as streaming


def available_jobs() -> dict[str, Callable]:
    """Every public function of the job modules that takes (spark, root)."""
    found = {}
    for mod in (retention, monitoring, market, catalog, baskets, registry, streaming):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sifter", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="where to write the result")
    run.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master; default from the environment")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; try: python -m sifter list", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    from sifter.session import RECOMMENDED_CONF
    builder = SparkSession.builder.appName(f"sifter {args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.root)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
