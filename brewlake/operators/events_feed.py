"""Map a generic web-events table onto order records.

Lets the order jobs run on an events table (event_id, ts, user_id,
event_type, ...): each event type stands for one menu item, the user picks one
of three stores and the event id gives the quantity.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from ..functions.messages import format_event_time
from ..functions.times import ntz_as_utc
from ..schema import BRONZE_COLUMNS

# Event type -> (product id, unit price): the five-item menu.
MENU = {
    "click": ("espresso", Decimal("2.50")),
    "error": ("americano", Decimal("3.00")),
    "purchase": ("latte", Decimal("3.80")),
    "signup": ("cappuccino", Decimal("3.80")),
    "view": ("mocha", Decimal("4.20")),
}

# user_id remainder by 3 -> store; any other remainder (or null) goes to the last one.
STORES = ("store_istanbul_01", "store_ankara_02", "store_izmir_03")


def order_feed(events: DataFrame) -> DataFrame:
    """One order row per event whose type is exactly one of the menu's event types."""
    etype = F.col("event_type")
    product = F.lit(None).cast("string")
    price = F.lit(None).cast("decimal(4,2)")
    for name, (pid, p) in reversed(list(MENU.items())):
        product = F.when(etype == name, F.lit(pid)).otherwise(product)
        price = F.when(etype == name, F.lit(p).cast("decimal(4,2)")).otherwise(price)
    user_mod = F.col("user_id") % 3
    store = (
        F.when(user_mod == 0, F.lit(STORES[0]))
        .when(user_mod == 1, F.lit(STORES[1]))
        .otherwise(F.lit(STORES[2]))
    )
    quantity = (F.col("event_id") % 3 + 1).cast("int")
    ts_type = events.schema["ts"].dataType
    event_ts = ntz_as_utc("ts") if isinstance(ts_type, TimestampNTZType) else F.col("ts").cast("timestamp")
    feed = events.where(etype.isin(*MENU)).select(
        F.col("event_id").cast("string").alias("order_id"),
        store.alias("store_id"),
        product.alias("product_id"),
        price.cast("double").alias("unit_price"),
        quantity.alias("quantity"),
        (price * quantity).cast("double").alias("total_price"),
        event_ts.alias("event_ts"),
    )
    return feed.withColumn("event_time", format_event_time("event_ts")).select(*BRONZE_COLUMNS)
