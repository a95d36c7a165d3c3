"""Named queries that run the streaming ingest over the archived order messages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import metrics
from ..session import work_dir
from ..sources import lake
from ..sources.bus import archive_batch, archive_stream
from ..streaming import lateness
from ..streaming.ingest import IngestPaths, run_ingest_until_caught_up
from ..streaming.replay import replay_with_restarts
from .tables import table_path

RESTART_SLICES = 4


def thin_archive_partitions(spark: SparkSession, path: str) -> int | None:
    """The core count when the archive at ``path`` is read in fewer splits than that, else None."""
    cores = spark.sparkContext.defaultParallelism
    return cores if archive_batch(spark, path).rdd.getNumPartitions() < cores else None


def run_archive_ingest(spark: SparkSession, data_dir: str, bronze: bool = True, silver: bool = True) -> IngestPaths:
    """Stream the whole message archive through the ingest once; returns its folders."""
    paths = IngestPaths.under(work_dir(spark, "ingest"))
    source = table_path(data_dir, "order_messages")
    run_ingest_until_caught_up(
        archive_stream(spark, source),
        paths,
        bronze=bronze,
        silver=silver,
        parse_partitions=thin_archive_partitions(spark, source),
    )
    return paths


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze contents after streaming every message into bronze and silver."""
    paths = run_archive_ingest(spark, data_dir)
    return lake.bronze_scan(spark, paths.bronze)


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze contents after streaming every message into bronze only."""
    paths = run_archive_ingest(spark, data_dir, silver=False)
    return lake.bronze_scan(spark, paths.bronze)


def bronze_committed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch read of the bronze folder the ingest wrote: committed micro-batches only."""
    paths = run_archive_ingest(spark, data_dir, silver=False)
    return lake.bronze_scan(spark, paths.bronze)


def silver_minute_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-minute revenue after streaming every message through the watermark."""
    paths = run_archive_ingest(spark, data_dir, bronze=False)
    return lake.silver_scan(spark, paths.silver)


def stream_restart_resume(spark: SparkSession, data_dir: str, slices: int = RESTART_SLICES) -> DataFrame:
    """Bronze contents after delivering the messages in arrival slices, restarting after each."""
    root = work_dir(spark, "restart")
    paths = IngestPaths.under(root)
    source = table_path(data_dir, "order_messages")
    replay_with_restarts(
        archive_batch(spark, source),
        os.path.join(root, "landing"),
        paths,
        slices=slices,
        parse_partitions=thin_archive_partitions(spark, source),
    )
    return lake.bronze_scan(spark, paths.bronze)


def event_time_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watermark the minute stream reaches after all messages: latest event time - 5 minutes."""
    source = table_path(data_dir, "order_messages")
    return lateness.event_time_watermark(
        spark, source, work_dir(spark, "watermark"), parse_partitions=thin_archive_partitions(spark, source)
    )


def silver_gold_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: bronze revenue against streamed closed-minute revenue."""
    paths = run_archive_ingest(spark, data_dir)
    return metrics.reconcile_minutes_with_orders(
        lake.bronze_scan(spark, paths.bronze), lake.silver_scan(spark, paths.silver)
    )


def withheld_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes whose streamed revenue falls short of (or exceeds) the bronze history's."""
    paths = run_archive_ingest(spark, data_dir)
    return metrics.withheld_minutes(lake.bronze_scan(spark, paths.bronze), lake.silver_scan(spark, paths.silver))
