"""Input tables of the named queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators.common import spread_thin_input
from ..schema import BRONZE_SCHEMA, MESSAGE_SCHEMA

# The report date the named queries use when one date is asked for.
REPORT_DATE = "2026-03-15"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message archive; spread over the cores when it arrives in few splits or files, as parsing is CPU-heavy."""
    return spread_thin_input(spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, "order_messages")))


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(table_path(data_dir, "bronze_orders"))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "products"))


def report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "report_requests"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "events"))
