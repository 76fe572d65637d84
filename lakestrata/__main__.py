"""Command entry point: ``python -m lakestrata TASK [TASK ...] --catalog NAME [--trips PATH] [--forecast PATH] [--seeds PATH]``.

Runs the named tasks in order against the environment catalog and exits with
status 1 at the first unknown name or failing task, else 0.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from lakestrata.plans.tasks import DEFAULT_CATALOG, TripSources, run_tasks


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run pipeline tasks by name.")
    parser.add_argument("tasks", nargs="+", help="task names, run in order")
    parser.add_argument("--catalog", default=DEFAULT_CATALOG, help="environment catalog")
    parser.add_argument("--trips", help="Parquet path of the trip records")
    parser.add_argument("--forecast", help="Parquet path of the forecast feed")
    parser.add_argument("--seeds", help="file or folder of the shop's CSV files")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName("lakestrata-tasks").getOrCreate()
    sources = TripSources(
        trips=lambda s: s.read.parquet(args.trips),
        forecast=lambda s: s.read.parquet(args.forecast),
        seed_files=args.seeds,
    )
    results, status = run_tasks(spark, args.tasks, sources, args.catalog)
    for pos, name, state in results:
        print(f"{pos}\t{name}\t{state}")
    return status


if __name__ == "__main__":
    sys.exit(main())
