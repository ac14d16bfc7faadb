"""Command line: ``python -m reelhouse <job> <source folder> [--show N | --output PATH]``."""

from __future__ import annotations

import argparse
import inspect
import sys

from reelhouse import jobs
from reelhouse.session import warehouse_session
from reelhouse.streaming import loads as streams


def available_jobs() -> dict:
    found = {}
    for module in (jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == module.__name__ and params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelhouse", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet for every source table")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this folder instead of printing")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)

    known = available_jobs()
    if args.list or not args.job:
        print("\n".join(known))
        return 0
    if args.job not in known or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source folder")
    spark = warehouse_session(args.master)
    result = known[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
