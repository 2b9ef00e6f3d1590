"""Run one job over a folder of source tables and write its result.

    python -m session_analytics next_day_retention /data/player-events /warehouse/retention
    python -m session_analytics ingest_offered_batches /data/player-events /tmp/landed --landing /lake/landing
    python -m session_analytics --list

The job's result is written with the chosen format and save mode (Parquet,
overwrite by default); ``spark.checkpoint.dir`` must name a shared folder for
jobs that stage tables.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from session_analytics.plans import corrections, learning, offered, publishing, reports
from session_analytics.sources.warehouse import Target, write_table

MODULES = [reports, offered, publishing, corrections, learning]


def jobs() -> dict:
    """Every public job taking (spark, folder) in the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="session_analytics", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding the source tables")
    parser.add_argument("out", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "ignore", "error"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--landing", dest="landing_path", help="landing table to change (ingest jobs; else they work on a copy)")
    parser.add_argument("--manifest", dest="manifest_path", help="manifest of batch attempts to go on from and add to")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables and args.out):
        parser.error("job, tables and out are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    given = {k: v for k, v in vars(args).items() if k.endswith("_path") and v}
    unknown = given.keys() - inspect.signature(available[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"session_analytics {args.job}").getOrCreate()
    result = available[args.job](spark, args.tables, **given)
    write_table(result, Target(path=args.out, fmt=args.format), args.mode)
    return 0


if __name__ == "__main__":
    sys.exit(main())
