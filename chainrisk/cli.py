"""Command-line entry points for scheduled runs.

``python -m chainrisk.cli run-feature-batch --root <folder> [--head N] [--hours H]`` runs one
locked feature batch and prints its status row as JSON; the exit code is 0 for success or no
data, 1 for an error and 2 when another run holds the lock.
"""

from __future__ import annotations

import argparse
import json
import sys

from chainrisk.plans.batch import RunRefused, scheduled_run
from chainrisk.session import builder


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chainrisk")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run-feature-batch", help="run the trailing-window feature batch once")
    run.add_argument("--root", required=True, help="folder of landed tables")
    run.add_argument("--head", type=int, default=None, help="head block (default: largest landed)")
    run.add_argument("--hours", type=int, default=24, help="window length in hours")
    run.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    spark = builder(args.master).getOrCreate()
    try:
        status, _ = scheduled_run(spark, args.root, args.head, args.hours)
    except RunRefused as exc:
        print(json.dumps({"status": "refused", "reason": str(exc)}))
        return 2
    row = status.collect()[0].asDict()
    print(json.dumps(row))
    return 0 if row["status"] in ("success", "no_data") else 1


if __name__ == "__main__":
    sys.exit(main())
