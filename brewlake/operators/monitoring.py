"""Reports on what producers send: stores that fall silent, the fields their messages carry, and how late they come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.messages import decode_payload, key_text, order_columns, parse_order_json
from ..functions.money import cents
from ..functions.times import MICROS_PER_MINUTE, minute_start
from ..schema import ORDER_FIELDS
from .parsing import computed_once


def store_silences(messages: DataFrame, longest: dt.timedelta = dt.timedelta(hours=12)) -> DataFrame:
    """Periods of more than ``longest`` without a message of a store: (store_id, silent_from, silent_until, silent_seconds).

    A silence that lasts to the end of the table has a null ``silent_until``. Messages are first
    reduced to the earliest and latest of each store and period of length ``longest``: a longer
    gap never lies inside one period, so the ordered step sees a few rows per store and day,
    however many messages a store sends.
    """
    limit = int(longest / dt.timedelta(microseconds=1))
    at = F.unix_micros("timestamp")
    periods = (
        messages.where(F.col("key").isNotNull())
        .groupBy(key_text("key").alias("store_id"), F.floor(at / F.lit(limit)).alias("period"))
        .agg(F.min(at).alias("first"), F.max(at).alias("last"))
    )
    end = messages.agg(F.unix_micros(F.max("timestamp"))).scalar()
    following = periods.withColumn("next", F.lead("first").over(Window.partitionBy("store_id").orderBy("period")))
    silence = F.coalesce("next", end) - F.col("last")
    return following.where(silence > limit).select(
        "store_id",
        F.timestamp_micros("last").alias("silent_from"),
        F.timestamp_micros("next").alias("silent_until"),
        (silence / F.lit(1_000_000)).alias("silent_seconds"),
    )


def _json_type(value: Column) -> Column:
    """The JSON type of a variant value."""
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (kind == "VOID"), "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def message_fields(messages: DataFrame) -> DataFrame:
    """Which top-level fields messages carry, by JSON type, and how many of their values parsing loses.

    Only messages that are one complete JSON object count. A value is lost when it is not null
    in the message but does not reach the parsed order: unknown fields, quoted prices and the
    like. If an object repeats a field, its first value counts.
    """
    decoded = messages.select("timestamp", decode_payload("value").alias("json_str"))
    record = F.struct(parse_order_json("json_str").alias("order"), F.from_json("json_str", "map<string,variant>").alias("fields"))
    parsed = decoded.select("timestamp", computed_once(record).alias("r")).where(F.col("r.order").isNotNull())
    flat = parsed.select("timestamp", F.col("r.fields").alias("fields"), *order_columns("r.order"))
    kept = F.array_compact(F.array(*[F.when(F.col(name).isNotNull(), name) for name in ORDER_FIELDS]))
    names, values = F.map_keys("fields"), F.map_values("fields")
    pairs = F.zip_with(names, F.transform(values, _json_type), lambda n, t: F.struct(n.alias("field"), t.alias("json_type")))
    first = F.filter(pairs, lambda pair, i: F.array_position(names, pair["field"]) == i + 1)
    fields = flat.select("timestamp", kept.alias("kept"), F.explode(first).alias("f")).select("timestamp", "kept", "f.*")
    lost = (F.col("json_type") != "null") & ~F.array_contains("kept", F.col("field"))
    return fields.groupBy("field", "json_type").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(lost).alias("lost"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def delay_losses(parsed: DataFrame, delays: list[int]) -> DataFrame:
    """What the minute stream would lose under each watermark delay, in minutes: messages, revenue and minutes cut short.

    ``parsed`` has timestamp, event_ts and total_price. A message is late if its event's minute ended at
    or before the latest event time of all messages that arrived earlier, less the delay. That latest
    time is looked up in two steps, over the arrival minutes before (one row each) and within the
    message's own, so no task has to go through the whole history.
    """
    arrival = F.unix_micros("timestamp")
    rows = parsed.where(F.col("event_ts").isNotNull()).select(
        arrival.alias("arrival"), F.unix_micros("event_ts").alias("event"), cents("total_price").alias("price"),
        F.floor(arrival / F.lit(MICROS_PER_MINUTE)).alias("arrived_in"), F.unix_micros(minute_start("event_ts")).alias("minute"),
    )
    # One row for each arrival time and event minute is enough, however many messages share them.
    rows = rows.groupBy("arrived_in", "arrival", "minute").agg(F.max("event").alias("event"), F.count("*").alias("messages"), F.sum("price").alias("price"))
    before = rows.groupBy("arrived_in").agg(F.max("event").alias("event"))
    earlier = Window.orderBy("arrived_in").rowsBetween(Window.unboundedPreceding, -1)
    before = before.select("arrived_in", F.max("event").over(earlier).alias("before"))
    within = Window.partitionBy("arrived_in").orderBy("arrival").rangeBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("within", F.max("event").over(within)).join(before, "arrived_in")
    behind = F.greatest("within", "before") - F.col("minute") - F.lit(MICROS_PER_MINUTE)
    late = [behind >= F.lit(delay * MICROS_PER_MINUTE) for delay in delays]
    each = [F.sum(F.when(is_late, F.col(c))).alias(f"{c}_{i}") for i, is_late in enumerate(late) for c in ("messages", "price")]
    minutes = seen.groupBy("minute").agg(*each)
    totals = minutes.agg(
        *(F.sum(f"{c}_{i}").alias(f"{c}_{i}") for i in range(len(delays)) for c in ("messages", "price")),
        *(F.count(f"messages_{i}").alias(f"minutes_{i}") for i in range(len(delays))),
    )
    found = [
        F.struct(
            F.lit(delay).cast("int").alias("delay_minutes"), F.coalesce(f"messages_{i}", F.lit(0)).cast("long").alias("late_messages"),
            F.col(f"price_{i}").cast("double").alias("late_revenue"), F.col(f"minutes_{i}").alias("short_minutes"),
        )
        for i, delay in enumerate(delays)
    ]
    return totals.select(F.inline(F.array(*found)))
