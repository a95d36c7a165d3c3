"""Named queries over the bronze order history (and the product catalog)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.messages import encode_order_json, encode_store_key, format_event_time
from ..functions.money import line_total as line_total_expr
from ..functions.times import check_report_date, minute_end, minute_start, parse_report_date, utc_date
from ..operators import metrics, pricing, quality
from ..schema import BRONZE_SCHEMA
from ..sources import lake
from ..sources.bus import order_messages as message_frames
from . import tables
from .tables import REPORT_DATE

# DuckDB reference SQL: the same results over the tables registered as views.
# Day D is [D 00:00, D+1 00:00) UTC; money is summed as DECIMAL(18,2).

CENT_SUM = "CAST(SUM(TRY_CAST({c} AS DECIMAL(18,2))) AS DOUBLE)"
ON_REPORT_DATE = (
    "event_ts >= TIMESTAMPTZ '2026-03-15 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-03-16 00:00:00+00'"
)
UTC_DAY = "CAST(event_ts AT TIME ZONE 'UTC' AS DATE)"
UTC_MINUTE = "(date_trunc('minute', event_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"

ORDERS_ON_REPORT_DATE_SQL = f"SELECT * FROM bronze_orders WHERE {ON_REPORT_DATE}"

ALL_ORDERS_SQL = "SELECT * FROM bronze_orders"

DAILY_ORDER_COUNT_SQL = (
    f"SELECT DATE '2026-03-15' AS date, COUNT(*) AS orders_count FROM bronze_orders WHERE {ON_REPORT_DATE}"
)

DAILY_REVENUE_SQL = (
    f"SELECT DATE '2026-03-15' AS date, {CENT_SUM.format(c='total_price')} AS revenue_usd "
    f"FROM bronze_orders WHERE {ON_REPORT_DATE}"
)

DAILY_KPIS_SQL = (
    f"SELECT DATE '2026-03-15' AS date, COUNT(*) AS orders_count, "
    f"{CENT_SUM.format(c='total_price')} AS revenue_usd FROM bronze_orders WHERE {ON_REPORT_DATE}"
)

MINUTE_REVENUE_SQL = f"""
SELECT minute_start, minute_start + INTERVAL 1 MINUTE AS minute_end, revenue
FROM (SELECT {UTC_MINUTE} AS minute_start, {CENT_SUM.format(c='total_price')} AS revenue
      FROM bronze_orders GROUP BY 1)
ORDER BY minute_start NULLS LAST
"""

MINUTES_ON_REPORT_DATE_SQL = f"""
SELECT * FROM ({MINUTE_REVENUE_SQL}) m
WHERE minute_start >= TIMESTAMPTZ '2026-03-15 00:00:00+00' AND minute_start < TIMESTAMPTZ '2026-03-16 00:00:00+00'
ORDER BY minute_start
"""

CLOSED_MINUTE_REVENUE_SQL = f"""
SELECT minute_start, minute_start + INTERVAL 1 MINUTE AS minute_end, revenue
FROM (SELECT {UTC_MINUTE} AS minute_start, {CENT_SUM.format(c='total_price')} AS revenue
      FROM bronze_orders WHERE event_ts IS NOT NULL GROUP BY 1)
WHERE minute_start + INTERVAL 1 MINUTE <= (SELECT max(event_ts) - INTERVAL 5 MINUTE FROM bronze_orders)
"""

DAILY_TOTALS = f"""
SELECT {UTC_DAY} AS date, COUNT(*) AS orders_count, {CENT_SUM.format(c='total_price')} AS revenue_usd
FROM {{src}} WHERE event_ts IS NOT NULL GROUP BY 1
"""

DAILY_BACKFILL = f"""
WITH t AS ({DAILY_TOTALS}),
span AS (SELECT CAST(d AS DATE) AS date
         FROM (SELECT min(date) AS lo, max(date) AS hi FROM t) b,
              generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d))
SELECT span.date, COALESCE(t.orders_count, 0) AS orders_count, t.revenue_usd
FROM span LEFT JOIN t USING (date)
ORDER BY span.date
"""

DAILY_BACKFILL_SQL = DAILY_BACKFILL.format(src="bronze_orders")

DAILY_DEDUPLICATED_SQL = DAILY_BACKFILL.format(src="(SELECT DISTINCT * FROM bronze_orders)")

STORE_DAILY_KPIS_SQL = f"""
SELECT store_id, {UTC_DAY} AS date, COUNT(*) AS orders_count, {CENT_SUM.format(c='total_price')} AS revenue_usd
FROM bronze_orders WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_DAILY_KPIS_SQL = f"""
SELECT product_id, {UTC_DAY} AS date, COUNT(*) AS orders_count, CAST(SUM(quantity) AS BIGINT) AS units,
       {CENT_SUM.format(c='total_price')} AS revenue_usd
FROM bronze_orders WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""

EVENT_DATE_SQL = f"SELECT order_id, event_ts, {UTC_DAY} AS event_date FROM bronze_orders"

MINUTE_FLOOR_SQL = (
    f"SELECT order_id, event_ts, {UTC_MINUTE} AS minute_start, "
    f"{UTC_MINUTE} + INTERVAL 1 MINUTE AS minute_end FROM bronze_orders"
)

FORMAT_EVENT_TIME_SQL = (
    "SELECT order_id, event_ts, strftime(event_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') "
    "AS event_time_iso FROM bronze_orders"
)

LINE_TOTAL_SQL = (
    "SELECT order_id, unit_price, quantity, "
    "CAST(ROUND(TRY_CAST(unit_price AS DECIMAL(20,8)) * quantity, 2) AS DOUBLE) AS line_total FROM bronze_orders"
)

ENCODE_STORE_KEY_SQL = "SELECT order_id, store_id, encode(store_id) AS key FROM bronze_orders"

DEDUP_BRONZE_SQL = "SELECT DISTINCT * FROM bronze_orders"

DUPLICATE_ORDERS_SQL = """
SELECT order_id, SUM(n) AS copies, COUNT(*) AS distinct_rows
FROM (SELECT order_id, store_id, product_id, unit_price, quantity, total_price, event_time, event_ts,
             COUNT(*) AS n
      FROM bronze_orders WHERE order_id IS NOT NULL GROUP BY ALL)
GROUP BY order_id HAVING SUM(n) >= 2
"""

VALIDATE_ORDERS_SQL = """
SELECT *, reason IS NULL AS valid FROM (
SELECT *, CASE
  WHEN order_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL AND unit_price IS NOT NULL
   AND quantity IS NOT NULL AND total_price IS NOT NULL AND event_time IS NOT NULL AND event_ts IS NOT NULL
  THEN NULL
  WHEN order_id IS NULL AND store_id IS NULL AND product_id IS NULL AND unit_price IS NULL
   AND quantity IS NULL AND total_price IS NULL AND event_time IS NULL AND event_ts IS NULL
  THEN 'unparsed'
  WHEN event_ts IS NULL THEN 'missing_event_ts'
  ELSE 'missing_field' END AS reason
FROM bronze_orders)
"""

CATALOG_LOOKUP_SQL = """
SELECT o.order_id, o.product_id, p.unit_price AS catalog_price
FROM bronze_orders o LEFT JOIN products p ON o.product_id = p.product_id
"""

REPRICE_ORDERS_SQL = """
SELECT o.order_id, o.store_id, o.product_id, p.unit_price AS unit_price, o.quantity,
       CAST(ROUND(TRY_CAST(p.unit_price AS DECIMAL(20,8)) * o.quantity, 2) AS DOUBLE) AS total_price,
       o.event_time, o.event_ts
FROM bronze_orders o LEFT JOIN products p ON o.product_id = p.product_id
"""

PRICE_MISMATCH_SQL = """
SELECT * FROM (
  SELECT o.order_id, o.product_id, o.unit_price, p.unit_price AS catalog_price, o.quantity, o.total_price,
         CAST(ROUND(TRY_CAST(o.unit_price AS DECIMAL(20,8)) * o.quantity, 2) AS DOUBLE) AS expected_total,
         COALESCE(TRY_CAST(o.unit_price AS DECIMAL(18,2)) = TRY_CAST(p.unit_price AS DECIMAL(18,2)), false)
           AS price_ok,
         COALESCE(TRY_CAST(o.total_price AS DECIMAL(18,2))
           = TRY_CAST(CAST(ROUND(TRY_CAST(o.unit_price AS DECIMAL(20,8)) * o.quantity, 2) AS DOUBLE)
                      AS DECIMAL(18,2)), false) AS total_ok
  FROM bronze_orders o JOIN products p ON o.product_id = p.product_id
  WHERE o.unit_price IS NOT NULL AND o.quantity IS NOT NULL AND o.total_price IS NOT NULL)
WHERE NOT price_ok OR NOT total_ok
"""

UNKNOWN_PRODUCTS_SQL = f"""
SELECT product_id, COUNT(*) AS orders, {CENT_SUM.format(c='total_price')} AS revenue
FROM bronze_orders
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
GROUP BY product_id
"""

CATEGORY_DAILY_KPIS_SQL = f"""
SELECT p.category, {UTC_DAY} AS date, COUNT(*) AS orders_count, CAST(SUM(o.quantity) AS BIGINT) AS units,
       {CENT_SUM.format(c='o.total_price')} AS revenue_usd
FROM bronze_orders o LEFT JOIN products p ON o.product_id = p.product_id
WHERE o.event_ts IS NOT NULL GROUP BY 1, 2
"""

TARGET_DATE_SQL = """
SELECT run_id, ds, report_date, report_date IS NOT NULL AS valid FROM (
  SELECT run_id, ds,
         CASE WHEN regexp_full_match(ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ds AS DATE) END AS report_date
  FROM report_requests)
"""


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.bronze_orders(spark, data_dir)


def parquet_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plain Parquet file of the bronze history matched by a glob, read as one table."""
    return lake.parquet_glob_scan(spark, tables.table_path(data_dir, "bronze_orders*"), BRONZE_SCHEMA)


def filter_event_date(spark: SparkSession, data_dir: str, day: str = REPORT_DATE) -> DataFrame:
    """Bronze rows whose event instant falls on UTC date ``day``."""
    return metrics.orders_on_date(_orders(spark, data_dir), check_report_date(day))


def daily_order_count(spark: SparkSession, data_dir: str, day: str = REPORT_DATE) -> DataFrame:
    """(date, orders_count) for one UTC date; one row even when the day is empty."""
    return metrics.kpis_for_date(_orders(spark, data_dir), check_report_date(day)).select("date", "orders_count")


def daily_revenue(spark: SparkSession, data_dir: str, day: str = REPORT_DATE) -> DataFrame:
    """(date, revenue_usd) for one UTC date, summed exactly in cents."""
    return metrics.kpis_for_date(_orders(spark, data_dir), check_report_date(day)).select("date", "revenue_usd")


def one_day_kpis(spark: SparkSession, data_dir: str, day: str = REPORT_DATE) -> DataFrame:
    """(date, orders_count, revenue_usd) of one UTC date, the date label put before the KPIs."""
    return metrics.kpis_for_date(_orders(spark, data_dir), check_report_date(day))


def minute_revenue_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per UTC minute over the whole history; one null minute for unparsed times."""
    return metrics.minute_revenue(_orders(spark, data_dir))


def minute_metrics_for_date(spark: SparkSession, data_dir: str, day: str = REPORT_DATE) -> DataFrame:
    """The minute rows starting on one UTC date, ascending."""
    # Filtering the orders first lets the scan skip other days.
    wanted = check_report_date(day)
    return metrics.minutes_on_date(metrics.minute_revenue(metrics.orders_on_date(_orders(spark, data_dir), wanted)), wanted)


def sort_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All minute rows in ascending order, the null minute last."""
    return metrics.sort_minutes(metrics.minute_revenue(_orders(spark, data_dir)))


def closed_minute_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute revenue of the minutes a five-minute watermark has closed."""
    return metrics.closed_minute_revenue(_orders(spark, data_dir))


def store_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders and revenue per store."""
    return metrics.store_daily_kpis(_orders(spark, data_dir))


def product_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units, orders and revenue per product id."""
    return metrics.product_daily_kpis(_orders(spark, data_dir))


def sort_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPIs over the whole bronze span, ascending by date."""
    return metrics.sort_daily(metrics.daily_backfill(_orders(spark, data_dir)))


def daily_kpis_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPIs over the whole span after removing exact repeated rows."""
    return metrics.daily_backfill(quality.distinct_rows(_orders(spark, data_dir)))


def dedup_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct bronze row."""
    return quality.distinct_rows(_orders(spark, data_dir))


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids seen more than once, with their copies and distinct rows."""
    return quality.duplicate_order_ids(_orders(spark, data_dir))


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze row's UTC event date."""
    return _orders(spark, data_dir).select("order_id", "event_ts", utc_date("event_ts").alias("event_date"))


def minute_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze row's UTC minute, as start and exclusive end."""
    return _orders(spark, data_dir).select(
        "order_id",
        "event_ts",
        minute_start("event_ts").alias("minute_start"),
        minute_end(minute_start("event_ts")).alias("minute_end"),
    )


def iso_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze row's event instant as ISO-8601 UTC text with six fraction digits."""
    return _orders(spark, data_dir).select("order_id", "event_ts", format_event_time("event_ts").alias("event_time_iso"))


def encoded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze row's seven fields as compact UTF-8 JSON message bytes."""
    return _orders(spark, data_dir).select("order_id", encode_order_json().alias("value"))


def store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze row's store id as message key bytes."""
    return _orders(spark, data_dir).select("order_id", "store_id", encode_store_key("store_id").alias("key"))


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze row's unit price times quantity, rounded to cents."""
    return _orders(spark, data_dir).select(
        "order_id", "unit_price", "quantity", line_total_expr("unit_price", "quantity").alias("line_total")
    )


def catalog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze row's current catalog price, null for unknown products."""
    return pricing.catalog_lookup(_orders(spark, data_dir), tables.products(spark, data_dir))


def reprice_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows repriced from the catalog."""
    return pricing.reprice(_orders(spark, data_dir), tables.products(spark, data_dir))


def price_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of known products whose sent price or total disagrees with the catalog."""
    return pricing.price_mismatches(_orders(spark, data_dir), tables.products(spark, data_dir))


def unknown_product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per product id missing from the catalog."""
    return pricing.unknown_products(_orders(spark, data_dir), tables.products(spark, data_dir))


def category_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders, units and revenue per catalog category; unknown products in a null category."""
    return pricing.category_daily_kpis(_orders(spark, data_dir), tables.products(spark, data_dir))


def target_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report request's date text validated as an existing yyyy-MM-dd day."""
    requests = tables.report_requests(spark, data_dir)
    return requests.select("run_id", "ds", parse_report_date("ds").alias("report_date")).withColumn(
        "valid", F.col("report_date").isNotNull()
    )


def publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """(key, value) message frames for every bronze row, ready for a Kafka write."""
    return message_frames(_orders(spark, data_dir))

