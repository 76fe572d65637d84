"""Run named tasks one after another against an environment catalog.

The known tasks are the three trips steps and the shop build from CSV files; more can be added with ``register_task``.
Names match exactly, with case. Tasks run in list order, repeats included; the first
unknown name or failing task stops the run, and later tasks do not run. Tables written
by earlier tasks stay.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakestrata.names import Environment
from lakestrata.plans.shop import shop_from_files
from lakestrata.plans.trips import bronze_forecast, bronze_trips, silver_trip_summary

log = logging.getLogger(__name__)

DEFAULT_CATALOG = "lake_dev"


@dataclass(frozen=True)
class TripSources:
    """Where the tasks read their inputs: lazy DataFrame factories, and the folder of CSV files."""

    trips: Callable[[SparkSession], DataFrame]
    forecast: Callable[[SparkSession], DataFrame]
    seed_files: str | None = None


TASKS: dict[str, Callable[[SparkSession, TripSources, Environment], object]] = {
    "BronzeTaxiTask": lambda spark, src, env: bronze_trips(spark, src.trips(spark), env),
    "BronzeAccuweatherTask": lambda spark, src, env: bronze_forecast(spark, src.forecast(spark), env),
    "SilverTaxiAggTask": lambda spark, src, env: silver_trip_summary(spark, env),
    "ShopBuildTask": lambda spark, src, env: shop_from_files(spark, src.seed_files, env),
}


def register_task(name: str):
    """Decorator adding a task ``fn(spark, sources, env)`` to the runner under ``name``."""

    def add(fn: Callable[[SparkSession, TripSources, Environment], object]):
        if name in TASKS:
            raise ValueError(f"task {name!r} is already registered")
        TASKS[name] = fn
        return fn

    return add


def run_tasks(
    spark: SparkSession,
    names: Sequence[str],
    sources: TripSources,
    catalog: str = DEFAULT_CATALOG,
    tag: str | None = None,
) -> tuple[list[tuple[int, str, str]], int]:
    """Run tasks in order; returns ``[(position, task_name, status)]`` and the exit status."""
    env = Environment(catalog=catalog, tag=tag)
    results: list[tuple[int, str, str]] = []
    failed = False
    for pos, name in enumerate(names, start=1):
        if failed:
            results.append((pos, name, "not_run"))
            continue
        task = TASKS.get(name)
        if task is None:
            log.error("Unknown task %r; known tasks: %s", name, sorted(TASKS))
            results.append((pos, name, "failed"))
            failed = True
            continue
        log.info("Starting task %s", name)
        try:
            task(spark, sources, env)
        except Exception as exc:  # any task error stops the run with status 1
            log.error("Failed task %s: %s", name, exc)
            results.append((pos, name, "failed"))
            failed = True
            continue
        log.info("Completed task %s", name)
        results.append((pos, name, "succeeded"))
    return results, 1 if failed else 0


def results_frame(spark: SparkSession, results: list[tuple[int, str, str]]) -> DataFrame:
    return spark.createDataFrame(results, "position int, task_name string, status string")
