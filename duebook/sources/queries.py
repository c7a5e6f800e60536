"""Predefined inbox readers. Each takes the raw input directory and records unreadable files in a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from duebook import tables
from duebook.operators.lineage import checkpoint
from duebook.sources.raw import RawInputs
from duebook.sources.warehouse import Warehouse
