"""Order counts and revenue per UTC day, minute, store and product.

All revenue is summed exactly in cents (see ``functions.money``). Every
aggregation here is algebraic, so Spark combines rows map-side before the
shuffle: a hot store or minute sends at most one partial row per task, which
keeps the heavy store skew of real order streams out of the reduce stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import cents_sum
from ..functions.times import MICROS_PER_MINUTE, minute_end, minute_start, on_utc_date, utc_date
from ..schema import DAILY_COLUMNS, MINUTE_COLUMNS
from .common import broadcast_if_small

DEFAULT_DELAY = dt.timedelta(minutes=5)


def _count() -> Column:
    return F.count(F.lit(1))


def orders_on_date(orders: DataFrame, day: dt.date, ts: str = "event_ts") -> DataFrame:
    """Rows whose ``ts`` lies on UTC date ``day``; the range filter reaches the scan.

    When the rows carry the bronze ``event_date`` partition column, it is
    filtered too, so only that date's folder is listed and read.
    """
    cond = on_utc_date(ts, day)
    if "event_date" in orders.columns:
        cond = (F.col("event_date") == F.lit(day)) & cond
    return orders.where(cond)


def kpis_for_date(orders: DataFrame, day: dt.date) -> DataFrame:
    """Exactly one row (date, orders_count, revenue_usd) for ``day``, also when it is empty.

    A global aggregate (no grouping key) always yields a row, so an empty day
    gives (day, 0, null).
    """
    return (
        orders_on_date(orders, day)
        .agg(_count().alias("orders_count"), cents_sum("total_price").alias("revenue_usd"))
        .select(F.lit(day).alias("date"), "orders_count", "revenue_usd")
    )


def daily_totals(orders: DataFrame) -> DataFrame:
    """One row per UTC date that has orders; rows without an event time are left out."""
    return (
        orders.where(F.col("event_ts").isNotNull())
        .groupBy(utc_date("event_ts").alias("date"))
        .agg(_count().alias("orders_count"), cents_sum("total_price").alias("revenue_usd"))
    )


def fill_dates(dates: DataFrame, totals: DataFrame) -> DataFrame:
    """KPIs for each row of ``dates``: (date, 0, null) where ``totals`` has no row."""
    return dates.join(totals, "date", "left").select(
        "date",
        F.coalesce("orders_count", F.lit(0).cast("long")).alias("orders_count"),
        "revenue_usd",
    )


def daily_backfill(orders: DataFrame) -> DataFrame:
    """KPIs for every date between the first and last event dates, empty days included.

    Built from the per-day totals alone (one scan of the orders): each day
    with orders is followed by the empty days up to the next day with orders.
    The ordering window runs over one row per day with orders, a calendar-bound
    size, not over orders.
    """
    totals = daily_totals(orders)
    following = F.lead("date").over(Window.orderBy("date"))
    spans = totals.withColumn("next", following)
    last_empty = F.coalesce(F.date_sub("next", 1), F.col("date"))
    days = spans.select(
        F.explode(F.sequence("date", F.greatest("date", last_empty))).alias("day"),
        "date",
        "orders_count",
        "revenue_usd",
    )
    has_orders = F.col("day") == F.col("date")
    return days.select(
        F.col("day").alias("date"),
        F.when(has_orders, F.col("orders_count")).otherwise(F.lit(0).cast("long")).alias("orders_count"),
        F.when(has_orders, F.col("revenue_usd")).alias("revenue_usd"),
    )


def kpis_for_dates(dates: DataFrame, orders: DataFrame) -> DataFrame:
    """KPIs for each distinct date in ``dates`` (column ``date``), as single-date runs would give.

    Orders are first semi-joined with the wanted dates (broadcast after a
    bounded count; at most one row per calendar day), so only the requested
    days are aggregated. When the orders carry the bronze ``event_date``
    partition column the join is on it, which lets dynamic partition pruning
    skip the folders of other dates.
    """
    wanted = broadcast_if_small(dates.select("date").where(F.col("date").isNotNull()).distinct())
    if "event_date" in orders.columns:
        relevant = orders.join(wanted.withColumnRenamed("date", "event_date"), "event_date", "left_semi")
    else:
        relevant = orders.join(wanted, utc_date("event_ts") == wanted["date"], "left_semi")
    return fill_dates(wanted, daily_totals(relevant))


def minute_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per UTC minute over all rows, no watermark and no gap filling.

    Rows with a null event time form one extra group with null bounds.
    """
    return (
        orders.groupBy(minute_start("event_ts").alias("minute_start"))
        .agg(cents_sum("total_price").alias("revenue"))
        .select("minute_start", minute_end("minute_start").alias("minute_end"), "revenue")
    )


def closed_minute_revenue(orders: DataFrame, delay: dt.timedelta = DEFAULT_DELAY) -> DataFrame:
    """Minutes already closed by a watermark of (latest event time - ``delay``).

    What an in-order stream would have emitted: a minute is closed when its end
    is at or before the watermark. The watermark comes from a scan of its own,
    which reads the event times only.
    """
    delay_micros = int(delay / dt.timedelta(microseconds=1))
    per_minute = (
        orders.where(F.col("event_ts").isNotNull())
        .groupBy(minute_start("event_ts").alias("minute_start"))
        .agg(cents_sum("total_price").alias("revenue"))
    )
    watermark = orders.agg(F.unix_micros(F.max("event_ts")) - F.lit(delay_micros)).scalar()
    return per_minute.where(
        F.unix_micros("minute_start") + F.lit(MICROS_PER_MINUTE) <= watermark
    ).select("minute_start", minute_end("minute_start").alias("minute_end"), "revenue")


def minutes_on_date(minutes: DataFrame, day: dt.date) -> DataFrame:
    """Minute rows whose start lies on UTC date ``day``, ascending; the null minute never matches."""
    return minutes.where(on_utc_date("minute_start", day)).orderBy("minute_start").select(*MINUTE_COLUMNS)


def sort_daily(daily: DataFrame) -> DataFrame:
    """Daily KPIs by ascending date, a null date last."""
    return daily.orderBy(F.col("date").asc_nulls_last()).select(*DAILY_COLUMNS)


def sort_minutes(minutes: DataFrame) -> DataFrame:
    """Minute rows by ascending start, the null minute last."""
    return minutes.orderBy(F.col("minute_start").asc_nulls_last()).select(*MINUTE_COLUMNS)


def earliest_dates(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest dates, ascending (a top-n, not a full sort)."""
    return sort_daily(daily).limit(n)


def store_daily_kpis(orders: DataFrame) -> DataFrame:
    """Orders and revenue per (store_id, UTC date); store ids are compared byte-exactly."""
    return (
        orders.where(F.col("event_ts").isNotNull())
        .groupBy("store_id", utc_date("event_ts").alias("date"))
        .agg(_count().alias("orders_count"), cents_sum("total_price").alias("revenue_usd"))
    )


def product_daily_kpis(orders: DataFrame) -> DataFrame:
    """Orders, units and revenue per (product_id, UTC date)."""
    return (
        orders.where(F.col("event_ts").isNotNull())
        .groupBy("product_id", utc_date("event_ts").alias("date"))
        .agg(
            _count().alias("orders_count"),
            F.sum(F.col("quantity").cast("long")).alias("units"),
            cents_sum("total_price").alias("revenue_usd"),
        )
    )


def revenue_by_date(orders: DataFrame, name: str) -> DataFrame:
    """(date, ``name``): cent sum of total_price per UTC date of rows with an event time."""
    return (
        orders.where(F.col("event_ts").isNotNull())
        .groupBy(utc_date("event_ts").alias("date"))
        .agg(cents_sum("total_price").alias(name))
    )


def reconcile_minutes_with_orders(orders: DataFrame, minutes: DataFrame) -> DataFrame:
    """Per UTC date: revenue in the order history against revenue in a minute series.

    ``withheld`` is what the minute series lacks (late drops, open minutes),
    nulls counting as zero; it may be negative when a dropped order had a
    negative total.
    """
    history = revenue_by_date(orders, "bronze_revenue")
    series = (
        minutes.where(F.col("minute_start").isNotNull())
        .groupBy(utc_date("minute_start").alias("date"))
        .agg(F.sum(F.col("revenue").try_cast("decimal(28,2)")).cast("double").alias("silver_revenue"))
    )
    joined = history.join(series, "date", "full")
    withheld = (
        F.coalesce(F.col("bronze_revenue").try_cast("decimal(28,2)"), F.lit(0).cast("decimal(28,2)"))
        - F.coalesce(F.col("silver_revenue").try_cast("decimal(28,2)"), F.lit(0).cast("decimal(28,2)"))
    ).cast("double")
    return joined.select("date", "bronze_revenue", "silver_revenue", withheld.alias("withheld"))


def withheld_minutes(orders: DataFrame, minutes: DataFrame) -> DataFrame:
    """Minutes where a minute series (silver) lacks revenue the order history holds.

    One row per minute whose cent revenue differs between the history and the
    series, nulls counting as zero: minutes dropped whole (every event late),
    minutes cut short by late events, and open minutes never emitted. Rows
    without an event time belong to no minute.
    """
    history = (
        orders.where(F.col("event_ts").isNotNull())
        .groupBy(minute_start("event_ts").alias("minute_start"))
        .agg(cents_sum("total_price").alias("bronze_revenue"))
    )
    series = minutes.select("minute_start", F.col("revenue").alias("silver_revenue"))
    zero = F.lit(0).cast("decimal(28,2)")
    withheld = (
        F.coalesce(F.col("bronze_revenue").try_cast("decimal(28,2)"), zero)
        - F.coalesce(F.col("silver_revenue").try_cast("decimal(28,2)"), zero)
    )
    return (
        history.join(series, "minute_start", "full")
        .select(
            "minute_start",
            minute_end("minute_start").alias("minute_end"),
            "bronze_revenue",
            "silver_revenue",
            withheld.cast("double").alias("withheld"),
        )
        .where(withheld != zero)
    )
