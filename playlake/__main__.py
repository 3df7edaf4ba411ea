"""Command line: run one job over a tables folder and print or save its result.

    python -m playlake list
    python -m playlake top_songs /data/music
    python -m playlake daily_top_artists /data/music --save /data/reports/daily_top_artists
"""

from __future__ import annotations

import argparse
import sys

from playlake.plans import dimensions, engagement, facts, graph, lake, learning, loads, model, quality, query_tables
from playlake.plans import reports, sketches, staging
from playlake.session import build_session
from playlake.streaming import jobs as streaming

MODULES = [facts, dimensions, engagement, model, staging, query_tables, quality, reports, loads, lake, sketches, graph, learning,
           streaming]


def jobs() -> dict:
    """Every public job ``f(spark, tables_dir, ...) -> DataFrame`` in the plan and streaming modules."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and code is not None and code.co_varnames[:2] == ("spark", "tables_dir")
                    and getattr(fn, "__annotations__", {}).get("return") == "DataFrame"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="playlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--save", help="write the result as Parquet to this folder instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see 'python -m playlake list'")
    spark = build_session(args.master)
    result = available[args.job](spark, args.tables_dir)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
