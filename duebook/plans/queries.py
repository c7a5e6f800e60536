"""Predefined pipeline runs. Each takes the raw input folder and runs in a new warehouse."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from duebook.defaults import EXPORT_DATE
from duebook.operators.lineage import scratch_path
from duebook.plans.benchmarks import benchmark_models
from duebook.plans.book import RawBook
from duebook.plans.ingest import ingest
from duebook.sources.raw import RawInputs
from duebook.sources.warehouse import Warehouse


def run_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load companies, receivables and indicators, and report the row counts."""
    return ingest(Warehouse.scratch(spark), RawInputs(spark, folder), EXPORT_DATE)
