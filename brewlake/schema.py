"""Schemas of the order data model.

Every column is nullable: messages come from producers we do not control, and a
malformed message still lands in bronze as a row of nulls.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The seven fields of one order event, as producers write them into the JSON value.
ORDER_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("store_id", StringType()),
        StructField("product_id", StringType()),
        StructField("unit_price", DoubleType()),
        StructField("quantity", IntegerType()),
        StructField("total_price", DoubleType()),
        StructField("event_time", StringType()),
    ]
)

ORDER_FIELDS = [f.name for f in ORDER_SCHEMA.fields]

# Bronze keeps the sent fields untouched and adds the parsed event instant.
BRONZE_SCHEMA = StructType(ORDER_SCHEMA.fields + [StructField("event_ts", TimestampType())])

BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

# A message as a message-bus source (or an archive of one) delivers it.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Silver: revenue per closed event-time minute, [minute_start, minute_end).
MINUTE_SCHEMA = StructType(
    [
        StructField("minute_start", TimestampType()),
        StructField("minute_end", TimestampType()),
        StructField("revenue", DoubleType()),
    ]
)

# Gold: one row per UTC date.
DAILY_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("orders_count", LongType()),
        StructField("revenue_usd", DoubleType()),
    ]
)

DAILY_COLUMNS = [f.name for f in DAILY_SCHEMA.fields]
MINUTE_COLUMNS = [f.name for f in MINUTE_SCHEMA.fields]
