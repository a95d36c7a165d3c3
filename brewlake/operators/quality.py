"""Data-quality reports over bronze rows and raw messages.

Each report is a filter or an aggregation that Spark can split across tasks;
none collects a group into one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.messages import key_text
from ..schema import BRONZE_COLUMNS, ORDER_FIELDS
from ..session import checkpoint_root
from .common import DIMENSION_BROADCAST_ROWS

UNPARSED = "unparsed"
MISSING_EVENT_TS = "missing_event_ts"
MISSING_FIELD = "missing_field"
BAD_TIME = "bad_time"


def _micros(td: dt.timedelta) -> int:
    return int(td / dt.timedelta(microseconds=1))


def with_validation(orders: DataFrame) -> DataFrame:
    """Adds ``valid`` and ``reason``; a row is valid when all eight bronze columns are set.

    reason is null for valid rows, else ``unparsed`` (all eight null), else
    ``missing_event_ts``, else ``missing_field``. Values are not checked further.
    """
    present = [F.col(c).isNotNull() for c in BRONZE_COLUMNS]
    all_set = present[0]
    any_set = present[0]
    for p in present[1:]:
        all_set = all_set & p
        any_set = any_set | p
    reason = (
        F.when(all_set, F.lit(None).cast("string"))
        .when(~any_set, F.lit(UNPARSED))
        .when(F.col("event_ts").isNull(), F.lit(MISSING_EVENT_TS))
        .otherwise(F.lit(MISSING_FIELD))
    )
    return orders.select(*BRONZE_COLUMNS, all_set.alias("valid"), reason.alias("reason"))


def distinct_rows(orders: DataFrame) -> DataFrame:
    """One copy of each distinct bronze row; nulls compare equal. Combined map-side."""
    return orders.select(*BRONZE_COLUMNS).distinct()


def duplicate_order_ids(orders: DataFrame, candidate_limit: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """(order_id, copies, distinct_rows) for non-null order ids seen at least twice.

    Ids are counted first (a narrow shuffle of the id alone); only rows of
    repeated ids, broadcast-filtered when at most ``candidate_limit`` ids
    repeat, are then grouped over all eight columns. Both aggregations combine
    map-side, so a hot id is spread over tasks instead of landing in one.
    """
    checkpoint_root(orders.sparkSession)
    ids = orders.where(F.col("order_id").isNotNull())
    repeated = (
        ids.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("order_id").checkpoint()
    )
    if repeated.limit(candidate_limit + 1).count() <= candidate_limit:
        ids = ids.join(F.broadcast(repeated), "order_id", "left_semi")
    per_row = ids.groupBy(*BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("order_id")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("copies") >= 2)
    )


def malformed(parsed: DataFrame) -> DataFrame:
    """Messages that parsed to nothing (``unparsed``) or lack a readable time (``bad_time``).

    ``parsed`` has partition, offset, json_str and the eight bronze columns.
    """
    any_field = F.lit(False)
    for name in ORDER_FIELDS:
        any_field = any_field | F.col(name).isNotNull()
    reason = F.when(~any_field, F.lit(UNPARSED)).when(F.col("event_ts").isNull(), F.lit(BAD_TIME))
    return parsed.select("partition", "offset", reason.alias("reason"), "json_str").where(
        F.col("reason").isNotNull()
    )


def redeliveries(messages: DataFrame, candidate_limit: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Groups of byte-identical (key, value) messages with at least two copies.

    first_offset/first_timestamp belong to the earliest copy by broker time,
    ties broken by lower partition, then lower offset. ``min`` of a struct is
    algebraic, so the earliest copy is found without gathering the group.

    Most messages are unique, so grouping all of them by their bytes would
    shuffle the whole topic. A narrow pre-pass first counts a 64-bit digest of
    (key, value) and keeps the digests seen at least twice; identical messages
    share a digest, so no copy is missed, and a collision only adds a
    candidate that the exact grouping then rejects. The candidates are
    checkpointed and broadcast when at most ``candidate_limit``; then only
    those messages move. Beyond that, every message is grouped exactly.
    """
    checkpoint_root(messages.sparkSession)
    digest = F.xxhash64("key", "value")
    repeated = (
        messages.groupBy(digest.alias("digest"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select("digest")
        .checkpoint()
    )
    if repeated.limit(candidate_limit + 1).count() <= candidate_limit:
        messages = messages.join(F.broadcast(repeated), digest == repeated["digest"], "left_semi")
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (
        messages.groupBy("key", "value")
        .agg(F.count(F.lit(1)).alias("copies"), first.alias("first"))
        .where(F.col("copies") >= 2)
        .select(
            "key",
            "value",
            "copies",
            F.col("first.offset").alias("first_offset"),
            F.col("first.timestamp").alias("first_timestamp"),
        )
    )


def key_store_mismatches(parsed: DataFrame) -> DataFrame:
    """Keyed messages whose key text differs from the parsed store id (or the id is null).

    ``parsed`` has partition, offset, key and store_id.
    """
    keyed = parsed.where(F.col("key").isNotNull()).select(
        "partition", "offset", key_text("key").alias("key_text"), "store_id"
    )
    return keyed.where(F.col("store_id").isNull() | (F.col("store_id") != F.col("key_text")))


def future_events(parsed: DataFrame, horizon: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Messages whose event time lies more than ``horizon`` after their broker arrival."""
    ahead = F.unix_micros("event_ts") > F.unix_micros("timestamp") + F.lit(_micros(horizon))
    return parsed.where(F.col("event_ts").isNotNull() & ahead).select(
        "partition", "offset", "timestamp", "event_ts"
    )


def late_arrivals(parsed: DataFrame, delay: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Messages that reached the broker more than ``delay`` after their event time."""
    lag = F.unix_micros("timestamp") - F.unix_micros("event_ts")
    return parsed.where(F.col("event_ts").isNotNull() & (lag > F.lit(_micros(delay)))).select(
        "partition",
        "offset",
        "timestamp",
        "event_ts",
        (lag.cast("double") / F.lit(1_000_000.0)).alias("lag_seconds"),
    )
