"""Command-line runner: ``python -m tradelens <job> <root> <out> [--format F] [--as-of T]``.

Runs one job over the extracts in ``root`` and writes its result to ``out``
(a new folder). ``python -m tradelens --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tradelens.plans import (
    attribution,
    audiences,
    campaigns,
    fulfilment,
    funnels,
    growth,
    invitations,
    kpis,
    loads,
    maintenance,
    management,
    reports,
    rings,
    warehouse,
)
from tradelens.streaming import jobs as streams
from tradelens.streaming import parcels

MODULES = [warehouse, kpis, attribution, campaigns, audiences, funnels, fulfilment, reports, maintenance, management, rings,
           growth, invitations, loads, streams, parcels]


def available_jobs() -> dict[str, object]:
    """Every job function ``name(spark, root, ...)`` of the plan and stream modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and all(
                    p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tradelens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet extracts")
    parser.add_argument("out", nargs="?", help="new folder for the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--as-of", default=None, help="report clock, 'YYYY-MM-DD HH:MM:SS' business time")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.root and args.out) or args.job not in jobs:
        parser.error("give a job (see --list), the extracts folder and an output folder")
    spark = SparkSession.builder.appName(f"tradelens {args.job}").getOrCreate()
    if args.as_of:
        spark.conf.set("spark.tradelens.asOf", args.as_of)
    jobs[args.job](spark, args.root).write.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
