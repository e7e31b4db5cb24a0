"""Run one job from the command line.

    python -m kestrel list
    python -m kestrel <job> <data_dir> [--out <path>] [--show <n>]

``data_dir`` holds the job's input tables as ``<table>.parquet``. With ``--out`` the result is
written there as parquet; otherwise the first ``--show`` rows (default 20) are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from kestrel.plans import books, documents, keyed, nested, orders, relational, tickets
from kestrel.session import build_session

MODULES = (tickets, orders, keyed, relational, documents, nested, books)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kestrel", description="Run one kestrel job.")
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error("unknown job or missing data_dir; try: python -m kestrel list")
    spark = build_session(f"kestrel-{args.job}")
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
