"""Named queries that run the ingest through what happens in operation: wrong clocks, late and repeated
messages, downtime, compaction and rebuilds that break off."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ..functions.money import cents_sum
from ..functions.times import utc_date
from ..operators import metrics, monitoring
from ..operators.parsing import parse_messages, to_bronze
from ..schema import BRONZE_COLUMNS
from ..session import settings, work_dir
from ..sources import lake, lookup
from ..sources.bus import archive_stream
from ..sources.compaction import compact, compacted_scan
from ..sources.snapshots import open_snapshot, publish_snapshot
from ..streaming import minutes
from ..streaming.backlog import BACKLOG_SCHEMA, BATCH, POSITION, ingest_backlog as catch_up
from ..streaming.ingest import IngestPaths, ingest_settings, run_ingest_until_caught_up
from ..streaming.replay import replay_batches
from . import jobs
from .tables import bronze_orders, order_messages

# Messages from here on arrive after the compaction, or after the first snapshot.
SECOND_PART = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
BACKLOG_BATCHES = 10
# What some producers send besides the seven order fields.
NEW_FIELDS = StructType([StructField("tip", DoubleType()), StructField("channel", StringType()), StructField("note", StringType())])
# Watermark delays to compare, in minutes.
DELAYS = (0, 1, 5, 15, 60, 1440)


def _guarded(spark: SparkSession, data_dir: str, name: str, distinct_messages: bool) -> minutes.MinutePaths:
    root = work_dir(spark, name)
    paths = minutes.MinutePaths.under(root)
    with settings(spark, ingest_settings()):
        replay_batches(
            minutes.message_rows(order_messages(spark, data_dir)), root, minutes.ARRIVAL_DATE,
            lambda stream: minutes.start_guarded_minutes(stream, paths, distinct_messages=distinct_messages),
        )
    return paths


def guarded_minute_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed minutes when each date's messages arrive together and events from the future are quarantined."""
    return lake.silver_scan(spark, _guarded(spark, data_dir, "guarded", False).minutes)


def live_minute_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed and open minutes after the last date's messages, each message counted once."""
    return minutes.live_minutes(spark, _guarded(spark, data_dir, "live", True))


def corrected_minute_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every minute when late events correct it date by date."""
    root = work_dir(spark, "corrected")
    log, checkpoint = os.path.join(root, "minutes"), os.path.join(root, "_checkpoints", "minutes")
    rows = minutes.message_rows(order_messages(spark, data_dir)).select("event_ts", "total_price", minutes.ARRIVAL_DATE)
    with settings(spark, ingest_settings()):
        replay_batches(rows, root, minutes.ARRIVAL_DATE, lambda stream: [minutes.start_corrected_minutes(stream, log, checkpoint)])
    return minutes.corrected_minutes(spark, log)


def ingest_backlog(spark: SparkSession, data_dir: str, batches: int = BACKLOG_BATCHES) -> DataFrame:
    """Bronze rows with the batch that wrote them, after all messages had piled up."""
    messages = order_messages(spark, data_dir)
    paths = catch_up(messages, work_dir(spark, "backlog"), max(1, -(-messages.count() // batches)))
    return spark.read.schema(BACKLOG_SCHEMA).parquet(paths.bronze).select(*POSITION, *BRONZE_COLUMNS, BATCH)


def _ingest_in_two_parts(spark: SparkSession, data_dir: str, root: str, since: dt.datetime, between: Callable[[IngestPaths], None], **later) -> IngestPaths:
    """Run the bronze ingest up to ``since``, do something, and resume it on its checkpoint for the rest."""
    paths, landing, messages = IngestPaths.under(root), os.path.join(root, "landing"), order_messages(spark, data_dir)
    messages.where(F.col("timestamp") < F.lit(since)).write.parquet(f"{landing}/part-0")
    run_ingest_until_caught_up(archive_stream(spark, f"{landing}/part-*"), paths, silver=False)
    between(paths)
    messages.where(F.col("timestamp") >= F.lit(since)).write.parquet(f"{landing}/part-1")
    run_ingest_until_caught_up(archive_stream(spark, f"{landing}/part-*"), paths, silver=False, **later)
    return paths


def compact_bronze(spark: SparkSession, data_dir: str, since: dt.datetime = SECOND_PART) -> DataFrame:
    """The bronze history after a compaction between two runs of the ingest."""
    root = work_dir(spark, "compaction")
    compacted = os.path.join(root, "compacted")
    paths = _ingest_in_two_parts(spark, data_dir, root, since, lambda paths: compact(spark, paths.bronze, compacted))
    return compacted_scan(spark, paths.bronze, compacted)


def widen_bronze_schema(spark: SparkSession, data_dir: str, since: dt.datetime = SECOND_PART) -> DataFrame:
    """The bronze history when the ingest stores three more JSON fields from some time on."""
    paths = _ingest_in_two_parts(spark, data_dir, work_dir(spark, "widening"), since, lambda _: None, extra=NEW_FIELDS)
    return lake.bronze_scan(spark, paths.bronze, extra=NEW_FIELDS)


def snapshot_tables(messages: DataFrame) -> dict:
    """The snapshot's tables, all made from the one set of orders that it holds."""
    return {
        "orders": lambda _: to_bronze(messages),
        "minute_metrics": lambda built: metrics.minute_revenue(built["orders"]),
        "daily_kpis": lambda built: metrics.daily_totals(built["orders"]),
    }


class BrokenOff(RuntimeError):
    """A rebuild that is stopped on purpose."""


def atomic_snapshot(spark: SparkSession, data_dir: str, since: dt.datetime = SECOND_PART) -> DataFrame:
    """What readers find in the snapshot after a first build, a rebuild that breaks off, and a complete one."""

    def stop(_) -> DataFrame:
        raise BrokenOff

    root, messages = work_dir(spark, "snapshot"), order_messages(spark, data_dir)
    first, complete = snapshot_tables(messages.where(F.col("timestamp") < F.lit(since))), snapshot_tables(messages)
    seen = None
    for attempt, tables in enumerate((first, complete | {"minute_metrics": stop}, complete), 1):
        try:
            publish_snapshot(spark, root, tables)
        except BrokenOff:
            pass
        for name, table in open_snapshot(spark, root).items():
            amount = {"orders": "total_price", "minute_metrics": "revenue", "daily_kpis": "revenue_usd"}[name]
            row = table.agg(F.count("*").alias("row_count"), cents_sum(amount).alias("revenue"))
            row = row.select(F.lit(attempt).alias("attempt"), F.lit(name).alias("table_name"), "row_count", "revenue")
            seen = row if seen is None else seen.unionByName(row)
    return seen


def kpi_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the daily KPIs said at the end of every day on which messages for them arrived."""
    history = os.path.join(work_dir(spark, "history"), "kpis")
    jobs.add_kpi_arrivals(parse_messages(order_messages(spark, data_dir), "timestamp"), history)
    return jobs.kpi_history(spark, history)


def watermark_delay_report(spark: SparkSession, data_dir: str, delays: tuple[int, ...] = DELAYS) -> DataFrame:
    """Messages, revenue and minutes that the minute stream would lose under different watermark delays."""
    parsed = parse_messages(order_messages(spark, data_dir), "timestamp").where(~minutes.ahead_of_arrival())
    return monitoring.delay_losses(parsed, list(delays))


def find_orders(spark: SparkSession, data_dir: str, ids: list[str] | None = None) -> DataFrame:
    """All records of some orders; without ``ids``, of the greatest order id of every event date."""
    bronze = bronze_orders(spark, data_dir)
    if ids is None:
        # One id for each calendar day.
        greatest = bronze.where("event_ts is not null").groupBy(utc_date("event_ts")).agg(F.max("order_id").alias("id"))
        ids = [r.id for r in greatest.collect()]
    path = os.path.join(work_dir(spark, "lookup"), "orders")
    lookup.write_searchable(bronze, path)
    return lookup.find_orders(spark, path, ids)
