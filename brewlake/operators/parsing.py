"""Messages -> parsed order rows (the bronze shape)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.messages import decode_payload, order_columns, parse_event_time, parse_order_json
from ..schema import BRONZE_COLUMNS


def computed_once(value: Column) -> Column:
    """``value`` as the output of a Generate (explode of a one-element array).

    Catalyst pushes a filter below a projection by copying the projected
    expression into the filter, so an expensive expression (a JSON parse, a
    regular-expression time parse) would run again for every reference in
    every pushed filter. A filter cannot move below the Generate that produces
    its column, so the expression runs once per row. An array holding one
    element, even a null one, always yields exactly one row.
    """
    return F.explode(F.array(value))


def decoded_messages(messages: DataFrame) -> DataFrame:
    """partition, offset and the value decoded as text (``json_str``)."""
    return messages.select("partition", "offset", decode_payload("value").alias("json_str"))


def parsed_records(messages: DataFrame, *keep: str, extra: StructType = StructType()) -> DataFrame:
    """``keep`` columns plus ``order``, the parsed seven-field struct of each message.

    The struct comes out of ``computed_once``, so every message is parsed
    exactly once however many filters later read its fields.
    """
    parsed = parse_order_json(decode_payload("value"), extra)
    return messages.select(*keep, computed_once(parsed).alias("order"))


def parsed_records_with_text(messages: DataFrame, *keep: str) -> DataFrame:
    """As ``parsed_records``, plus ``json_str``, the decoded text the record was parsed from."""
    decoded = messages.select(*keep, decode_payload("value").alias("json_str"))
    record = F.struct("json_str", parse_order_json("json_str").alias("order"))
    return decoded.select(*keep, F.inline(F.array(record)))


def parse_messages(messages: DataFrame, *keep: str, extra: StructType = StructType()) -> DataFrame:
    """One flat bronze row per message, preceded by the ``keep`` columns and followed by the ``extra`` JSON fields.

    Nothing is filtered, trimmed or deduplicated: a malformed message gives a
    row whose eight order columns are all null.
    """
    records = parsed_records(messages, *keep, extra=extra)
    flat = records.select(*keep, *order_columns("order", extra))
    event_ts = computed_once(parse_event_time("event_time")).alias("event_ts")
    return flat.select(*keep, *BRONZE_COLUMNS[:-1], event_ts, *extra.names)


def to_bronze(messages: DataFrame, extra: StructType = StructType()) -> DataFrame:
    """Messages -> the eight bronze columns and the ``extra`` JSON fields, one row per message."""
    return parse_messages(messages, extra=extra)
