"""Run one job over a data root and write its result as Parquet.

    python -m snaplog current_active_calls /data/calls /data/out/current_active_calls

Jobs are the functions of ``snaplog.plans``; ``python -m snaplog --list`` names them.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import addresses, feed, history, messages, staging, streams
from .session import build_session

MODULES = (history, feed, addresses, staging, messages, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="snaplog", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("out", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master; defaults to the environment's")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.root or not args.out:
        parser.error("give a job from --list, a data root and an output folder")
    spark = build_session(args.master or "local[*]")
    available[args.job](spark, args.root).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
