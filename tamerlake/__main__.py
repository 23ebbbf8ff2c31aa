"""Run one job from the command line.

    python -m tamerlake list
    python -m tamerlake run guild_tiers --tables /data/game --out /data/reports/guild_tiers
    python -m tamerlake bucket --tables /data/game --database game --buckets 512

``--tables`` is the folder holding ``<table>.parquet`` for the base tables and
request batches.  Without ``--out`` the first rows are shown.  Jobs that
change tables need ``spark.checkpoint.dir`` (pass ``--conf`` or set it in the
cluster's defaults).
"""

from __future__ import annotations

import argparse
import inspect

from tamerlake.plans import entrypoints
from tamerlake.session import build_session
from tamerlake.sources.catalog import store_bucketed
from tamerlake.sources.tables import load_tables


def jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(entrypoints, inspect.isfunction)
        if fn.__module__ == entrypoints.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tamerlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder with <table>.parquet files")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--mode", default="errorifexists", help="write mode for --out")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    run.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    bucket = sub.add_parser("bucket", help="store the base tables as bucketed catalog tables")
    bucket.add_argument("--tables", required=True, help="folder with <table>.parquet files")
    bucket.add_argument("--database", required=True)
    bucket.add_argument("--buckets", type=int, required=True)
    bucket.add_argument("--master")
    bucket.add_argument("--conf", action="append", default=[])
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    if args.command == "bucket":
        spark = build_session(args.master, conf=dict(item.split("=", 1) for item in args.conf))
        store_bucketed(load_tables(spark, args.tables), args.database, args.buckets)
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, conf=conf)
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode(args.mode).parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
