"""Named queries over the order feed mapped from a generic events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.times import check_report_date
from ..operators import metrics
from ..operators.events_feed import order_feed
from . import tables

# The smallest end-to-end slice: one day's orders and revenue.
EVENTS_REPORT_DATE = "2024-01-15"

EVENTS_ORDER_FEED_SQL = """
WITH menu(event_type, product_id, unit_price) AS (VALUES
  ('click', 'espresso', 2.50), ('error', 'americano', 3.00), ('purchase', 'latte', 3.80),
  ('signup', 'cappuccino', 3.80), ('view', 'mocha', 4.20))
SELECT CAST(event_id AS VARCHAR) AS order_id,
       CASE user_id % 3 WHEN 0 THEN 'store_istanbul_01' WHEN 1 THEN 'store_ankara_02'
            ELSE 'store_izmir_03' END AS store_id,
       product_id,
       CAST(unit_price AS DOUBLE) AS unit_price,
       CAST(event_id % 3 + 1 AS INT) AS quantity,
       CAST(unit_price * (event_id % 3 + 1) AS DOUBLE) AS total_price,
       strftime(ts, '%Y-%m-%dT%H:%M:%S.%fZ') AS event_time,
       ts AT TIME ZONE 'UTC' AS event_ts
FROM events JOIN menu USING (event_type)
"""

EVENTS_DAILY_KPIS_SQL = f"""
SELECT DATE '2024-01-15' AS date, COUNT(*) AS orders_count,
       CAST(SUM(CAST(total_price AS DECIMAL(18,2))) AS DOUBLE) AS revenue_usd
FROM ({EVENTS_ORDER_FEED_SQL}) f
WHERE event_ts >= TIMESTAMPTZ '2024-01-15 00:00:00+00' AND event_ts < TIMESTAMPTZ '2024-01-16 00:00:00+00'
"""

EVENTS_MINUTE_REVENUE_SQL = f"""
SELECT minute_start, minute_start + INTERVAL 1 MINUTE AS minute_end, revenue
FROM (SELECT date_trunc('minute', event_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS minute_start,
             CAST(SUM(CAST(total_price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
      FROM ({EVENTS_ORDER_FEED_SQL}) f GROUP BY 1)
"""


def events_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records mapped from the events table."""
    return order_feed(tables.events(spark, data_dir))


def events_daily_kpis(spark: SparkSession, data_dir: str, day: str = EVENTS_REPORT_DATE) -> DataFrame:
    """One day's order count and revenue over the mapped order feed."""
    return metrics.kpis_for_date(events_order_feed(spark, data_dir), check_report_date(day))


def events_minute_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per minute over the mapped order feed."""
    return metrics.minute_revenue(events_order_feed(spark, data_dir))
