"""Invariants that hold whatever the data: time-zone independence and additivity."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from brewlake.plans import events, messages, orders, reports


@pytest.mark.parametrize(
    "query", [orders.event_date, orders.minute_floor, orders.iso_event_times, messages.parse_messages,
              events.events_order_feed, reports.export_minute_csv]
)
def test_results_ignore_the_session_time_zone(spark, sf0001, query):
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(Counter(tuple(r) for r in query(spark, sf0001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1] == results[2]


def _cents(x):
    return 0 if x is None else round(x * 100)


def test_minutes_and_breakdowns_add_up_to_days(spark, sf001):
    days = {r.date: (r.orders_count, _cents(r.revenue_usd)) for r in orders.sort_daily_kpis(spark, sf001).collect()}
    minutes = defaultdict(int)
    for r in orders.minute_revenue_batch(spark, sf001).where(F.col("minute_start").isNotNull()).collect():
        minutes[r.minute_start.date()] += _cents(r.revenue)
    assert {d: c for d, c in minutes.items() if c} == {d: v[1] for d, v in days.items() if v[1]}
    for query, key in ((orders.store_daily_kpis, "store_id"), (orders.product_daily_kpis, "product_id"),
                       (orders.category_daily_kpis, "category")):
        counts, revenue = defaultdict(int), defaultdict(int)
        for r in query(spark, sf001).collect():
            counts[r.date] += r.orders_count
            revenue[r.date] += _cents(r.revenue_usd)
        assert dict(counts) == {d: v[0] for d, v in days.items() if v[0]}, key
        assert {d: c for d, c in revenue.items() if c} == {d: v[1] for d, v in days.items() if v[1]}, key


def test_dedup_keeps_each_distinct_row_once(spark, odd_dir):
    bronze = orders._orders(spark, odd_dir)
    deduped = orders.dedup_bronze(spark, odd_dir)
    assert deduped.count() == bronze.distinct().count() == deduped.distinct().count()
    assert deduped.count() < bronze.count()
