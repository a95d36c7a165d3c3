"""Order message codec: bytes <-> text <-> order record.

Decoding never fails on a bad message. A value that is not a JSON object gives
an all-null record, a field of the wrong JSON type gives a null field while its
neighbours survive, and an unreadable event time gives a null instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from ..schema import ORDER_SCHEMA
from .times import parse_event_time, utc_text


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(value: Column | str = "value") -> Column:
    """Message value bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def _finite(x: Column) -> Column:
    # A JSON number is always finite; NaN or infinity can only come from
    # quoted words such as "NaN", which are not numbers.
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


# Written after the message's text; it is only read back if the text before it was one whole JSON value.
END = "end of message"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _text_field(order: Column, name: str, text: Column) -> Column:
    """A text field; null if the message holds a boolean, an object or an array there.

    Spark reads those as their JSON text. Only a value that looks like one is looked up again
    to see whether it was a string.
    """
    value = order.getField(name)
    sent = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.{name}", "variant"))
    return F.when(~value.rlike(r"^(?:true$|false$|[\[{])") | (sent == "STRING"), value)


def parse_order_json(text: Column | str, extra: StructType = StructType()) -> Column:
    """JSON text to the seven-field order struct; null unless the text is one complete JSON object.

    Field names match case-sensitively and unknown fields are ignored. Text
    fields take strings or numbers, price fields JSON numbers, quantity only
    32-bit integers. Select this struct as a column of its own and read its
    fields in a later ``select`` (``order_columns``): Spark then parses each
    value once, instead of once per field read from the same expression. ``extra`` names
    further text and double fields to read by the same rules.

    Spark's reader ignores whatever follows the first JSON value. The text is therefore read
    as the first of two elements of an array, whose second one marks the end.
    """
    text, schema = _col(text), StructType(ORDER_SCHEMA.fields + extra.fields)
    closed = F.concat(F.lit("["), text, F.lit(f',{{"order_id":"{END}"}}]'))

    def checked(found: Column) -> Column:
        order = found[0]
        fields = [
            (_text_field(order, f.name, text) if isinstance(f.dataType, StringType) else order.getField(f.name)).alias(f.name)
            for f in schema.fields
        ]
        whole = (F.size(found) == 2) & order.isNotNull() & (F.get(found, F.lit(1)).getField("order_id") == END)
        return F.when(whole, F.struct(*fields))

    # As a lambda's argument the parsed array is computed once, however often it is read.
    return F.transform(F.array(F.from_json(closed, ArrayType(schema), STRICT_JSON)), checked)[0]


def order_columns(order: Column | str = "order", extra: StructType = StructType()) -> list[Column]:
    """The seven fields of a parsed order struct and those in ``extra``, flattened; non-numbers in double fields become null."""
    o = _col(order)
    columns = []
    for field in ORDER_SCHEMA.fields + extra.fields:
        value = o.getField(field.name)
        if isinstance(field.dataType, DoubleType):
            value = _finite(value)
        columns.append(value.alias(field.name))
    return columns


def clean_order(order: Column | str = "order") -> Column:
    """The parsed order struct with non-numbers in price fields set to null."""
    return F.struct(*order_columns(order))


def format_event_time(ts: Column | str) -> Column:
    """Instant as ``yyyy-MM-ddTHH:mm:ss.ffffffZ`` in UTC, the form messages carry."""
    return utc_text(ts, sep="T", fraction=True, zone="Z")


def encode_order_json(
    order_id: Column | str = "order_id",
    store_id: Column | str = "store_id",
    product_id: Column | str = "product_id",
    unit_price: Column | str = "unit_price",
    quantity: Column | str = "quantity",
    total_price: Column | str = "total_price",
    event_ts: Column | str = "event_ts",
) -> Column:
    """Compact UTF-8 JSON message bytes of one order; null fields are omitted.

    ``event_time`` is written from the instant, never from stored text, so the
    ingest parser reads back exactly ``event_ts``.
    """
    record = F.struct(
        _col(order_id).alias("order_id"),
        _col(store_id).alias("store_id"),
        _col(product_id).alias("product_id"),
        _col(unit_price).alias("unit_price"),
        _col(quantity).alias("quantity"),
        _col(total_price).alias("total_price"),
        format_event_time(event_ts).alias("event_time"),
    )
    return F.to_json(record).cast("binary")


def encode_store_key(store_id: Column | str = "store_id") -> Column:
    """Store id as message key bytes, exactly as stored."""
    return _col(store_id).cast("binary")


def key_text(key: Column | str = "key") -> Column:
    """Message key bytes as UTF-8 text."""
    return decode_payload(key)


__all__ = [
    "decode_payload",
    "parse_order_json",
    "order_columns",
    "clean_order",
    "parse_event_time",
    "format_event_time",
    "encode_order_json",
    "encode_store_key",
    "key_text",
]
