"""Seed load jobs over the stored CSV seed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestrata.names import Environment
from lakestrata.plans.seeds import load_seeds
from lakestrata.sources.files import read_input


def _load(spark: SparkSession, data_dir: str):
    return load_seeds(spark, read_input(spark, data_dir, "csv_lines"), Environment())


def csv_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all seed files; return the stored per-file report."""
    return _load(spark, data_dir).report.df


def csv_raw_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all seed files; return the stored typed ``raw_orders`` table."""
    return _load(spark, data_dir).raw["raw_orders"].df


def csv_rejected_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all seed files; return the stored quarantine."""
    return _load(spark, data_dir).quarantine.df
