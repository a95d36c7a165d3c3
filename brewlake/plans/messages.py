"""Named queries over the raw order messages (batch reads of the topic archive)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.messages import clean_order, order_columns, parse_event_time as parse_time
from ..operators import metrics, monitoring, quality
from ..operators.parsing import (
    computed_once,
    decoded_messages,
    parse_messages as parse_all,
    parsed_records,
    parsed_records_with_text,
)
from ..schema import MESSAGE_SCHEMA
from ..session import WRITE_SETTINGS, settings, work_dir
from ..sources import lake
from ..streaming.lateness import late_drops
from . import jobs, tables

# Messages from here on are new to the gold history that the refresh starts from.
REFRESH_SINCE = dt.datetime(2026, 3, 16, 12, tzinfo=dt.timezone.utc)

REDELIVERED_MESSAGES_SQL = """
SELECT key, value, COUNT(*) AS copies,
       first("offset" ORDER BY "timestamp", "partition", "offset") AS first_offset,
       min("timestamp") AS first_timestamp
FROM order_messages GROUP BY key, value HAVING COUNT(*) >= 2
"""


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.order_messages(spark, data_dir)


def _parsed(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return parse_all(_messages(spark, data_dir), *keep)


def decode_payload_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """(partition, offset, json_str): each message value as UTF-8 text."""
    return decoded_messages(_messages(spark, data_dir))


def parse_order_json_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """(partition, offset, order): each message parsed into the seven-field record."""
    records = parsed_records(_messages(spark, data_dir), "partition", "offset")
    return records.select("partition", "offset", clean_order("order").alias("order"))


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat bronze rows with their message position, one per message."""
    return _parsed(spark, data_dir, "partition", "offset")


def flat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """(partition, offset) and the seven parsed order fields, flattened, for every message."""
    records = parsed_records(_messages(spark, data_dir), "partition", "offset")
    return records.select("partition", "offset", *order_columns("order"))


def parse_event_time_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """(partition, offset, event_time, event_ts) for every message."""
    records = parsed_records(_messages(spark, data_dir), "partition", "offset")
    text = records.select("partition", "offset", F.col("order.event_time").alias("event_time"))
    return text.withColumn("event_ts", parse_time("event_time"))


def tumbling_minute_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message with an event time, with its epoch-aligned one-minute window."""
    parsed = _parsed(spark, data_dir, "partition", "offset").where(F.col("event_ts").isNotNull())
    return parsed.select(
        "partition",
        "offset",
        "event_ts",
        F.window("event_ts", "1 minute").alias("w"),
    ).select(
        "partition",
        "offset",
        "event_ts",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
    )


def malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that parse to nothing or lack a readable event time, with the reason."""
    records = parsed_records_with_text(_messages(spark, data_dir), "partition", "offset")
    flat = records.select("partition", "offset", "json_str", *order_columns("order"))
    parsed = flat.withColumn("event_ts", computed_once(parse_time("event_time")))
    return quality.malformed(parsed)


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-identical (key, value) messages delivered more than once."""
    return quality.redeliveries(_messages(spark, data_dir))


def key_store_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed messages whose key differs from the store id inside the JSON."""
    records = parsed_records(_messages(spark, data_dir), "partition", "offset", "key")
    parsed = records.select("partition", "offset", "key", F.col("order.store_id").alias("store_id"))
    return quality.key_store_mismatches(parsed)


def future_event_report(spark: SparkSession, data_dir: str, horizon: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Messages whose event time lies more than ``horizon`` after their broker arrival."""
    return quality.future_events(_parsed(spark, data_dir, "partition", "offset", "timestamp"), horizon)


def late_arrival_report(spark: SparkSession, data_dir: str, delay: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Messages that reached the broker more than ``delay`` after their event time."""
    return quality.late_arrivals(_parsed(spark, data_dir, "partition", "offset", "timestamp"), delay)


def daily_kpis_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders and revenue straight from the messages, for dates with events."""
    return metrics.daily_totals(_parsed(spark, data_dir))


def minute_revenue_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per minute rebuilt from the messages, late events included."""
    return metrics.minute_revenue(_parsed(spark, data_dir))


def late_event_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events that the minute stream leaves out, as their minute had closed when they arrived."""
    return late_drops(_messages(spark, data_dir), work_dir(spark, "late"))


def store_silence_report(spark: SparkSession, data_dir: str, longest: dt.timedelta = dt.timedelta(hours=12)) -> DataFrame:
    """Periods of more than ``longest`` in which a store sent no message."""
    return monitoring.store_silences(spark.read.schema(MESSAGE_SCHEMA).parquet(tables.table_path(data_dir, "order_messages")), longest)


def message_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON fields and value types that messages carry, and how many values parsing loses."""
    return monitoring.message_fields(_messages(spark, data_dir))


def refresh_daily_kpis(spark: SparkSession, data_dir: str, since: dt.datetime = REFRESH_SINCE) -> DataFrame:
    """Bring gold, built from the messages before ``since``, up to date with those that came later."""
    root = work_dir(spark, "refresh")
    parsed = _parsed(spark, data_dir, "timestamp").select("timestamp", "event_ts", "total_price")
    # Parsed once: gold so far, the touched dates and their new values all read these three columns.
    with settings(spark, WRITE_SETTINGS):
        parsed.write.parquet(os.path.join(root, "orders"))
    history = spark.read.schema(parsed.schema).parquet(os.path.join(root, "orders"))
    gold = os.path.join(root, "gold")
    lake.write_gold_dates(metrics.daily_totals(history.where(F.col("timestamp") < F.lit(since))), gold)
    arrived = history.where(F.col("timestamp") >= F.lit(since))
    return jobs.refresh_daily_kpis(history, arrived, gold, os.path.join(root, "changes"))
