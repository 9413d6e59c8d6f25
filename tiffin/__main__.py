"""Command line: list the jobs, or run one over a folder of tables.

    python -m tiffin list
    python -m tiffin run top_restaurant_per_city --tables /data/food_delivery --out /out/top_restaurants

``run`` writes the job's result as Parquet to ``--out`` (or shows the first
rows when ``--out`` is omitted). Spark settings come from the environment
(``spark-submit`` or ``PYSPARK_SUBMIT_ARGS``).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tiffin.session import build_session


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    from tiffin import jobs
    from tiffin.streaming import jobs as stream_jobs

    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tiffin", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="where to write the result as Parquet")
    run.add_argument("--checkpoint-dir", help="shared folder for checkpoints, if the session names none")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.command == "list":
        print("\n".join(found))
        return 0
    if args.name not in found:
        parser.error(f"unknown job {args.name!r}; see 'python -m tiffin list'")
    spark = build_session(f"tiffin {args.name}", args.checkpoint_dir)
    result = found[args.name](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
