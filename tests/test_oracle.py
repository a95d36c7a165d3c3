"""Each query against its DuckDB reference SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from brewlake.plans import events, messages, orders, reports

from .conftest import duck_for, same_rows

# (query, reference SQL, whether row order is part of the result)
CASES = {
    "filter_event_date": (orders.filter_event_date, orders.ORDERS_ON_REPORT_DATE_SQL, False),
    "daily_order_count": (orders.daily_order_count, orders.DAILY_ORDER_COUNT_SQL, False),
    "daily_revenue": (orders.daily_revenue, orders.DAILY_REVENUE_SQL, False),
    "minute_revenue_batch": (orders.minute_revenue_batch, orders.MINUTE_REVENUE_SQL, False),
    "sort_minute_metrics": (orders.sort_minute_metrics, orders.MINUTE_REVENUE_SQL, True),
    "minute_metrics_for_date": (orders.minute_metrics_for_date, orders.MINUTES_ON_REPORT_DATE_SQL, True),
    "closed_minute_revenue": (orders.closed_minute_revenue, orders.CLOSED_MINUTE_REVENUE_SQL, False),
    "store_daily_kpis": (orders.store_daily_kpis, orders.STORE_DAILY_KPIS_SQL, False),
    "product_daily_kpis": (orders.product_daily_kpis, orders.PRODUCT_DAILY_KPIS_SQL, False),
    "sort_daily_kpis": (orders.sort_daily_kpis, orders.DAILY_BACKFILL_SQL, True),
    "daily_kpis_deduplicated": (orders.daily_kpis_deduplicated, orders.DAILY_DEDUPLICATED_SQL, False),
    "dedup_bronze": (orders.dedup_bronze, orders.DEDUP_BRONZE_SQL, False),
    "duplicate_orders": (orders.duplicate_orders, orders.DUPLICATE_ORDERS_SQL, False),
    "event_date": (orders.event_date, orders.EVENT_DATE_SQL, False),
    "minute_floor": (orders.minute_floor, orders.MINUTE_FLOOR_SQL, False),
    "format_event_time": (orders.iso_event_times, orders.FORMAT_EVENT_TIME_SQL, False),
    "line_total": (orders.line_total, orders.LINE_TOTAL_SQL, False),
    "encode_store_key": (orders.store_keys, orders.ENCODE_STORE_KEY_SQL, False),
    "catalog_lookup": (orders.catalog_lookup, orders.CATALOG_LOOKUP_SQL, False),
    "reprice_orders": (orders.reprice_orders, orders.REPRICE_ORDERS_SQL, False),
    "price_mismatch_audit": (orders.price_mismatch_audit, orders.PRICE_MISMATCH_SQL, False),
    "unknown_product_orders": (orders.unknown_product_orders, orders.UNKNOWN_PRODUCTS_SQL, False),
    "target_date": (orders.target_date, orders.TARGET_DATE_SQL, False),
    "category_daily_kpis": (orders.category_daily_kpis, orders.CATEGORY_DAILY_KPIS_SQL, False),
    "parquet_glob_scan": (orders.parquet_glob_scan, orders.ALL_ORDERS_SQL, False),
    "one_day_kpis": (orders.one_day_kpis, orders.DAILY_KPIS_SQL, False),
    "redelivered_messages": (messages.redelivered_messages, messages.REDELIVERED_MESSAGES_SQL, False),
    "events_order_feed": (events.events_order_feed, events.EVENTS_ORDER_FEED_SQL, False),
    "events_daily_kpis": (events.events_daily_kpis, events.EVENTS_DAILY_KPIS_SQL, False),
    "events_minute_revenue": (events.events_minute_revenue, events.EVENTS_MINUTE_REVENUE_SQL, False),
    "daily_kpis": (reports.daily_kpis, orders.DAILY_KPIS_SQL, False),
    "daily_kpis_backfill": (reports.daily_kpis_backfill, orders.DAILY_BACKFILL_SQL, False),
    "daily_kpis_for_dates": (reports.daily_kpis_for_dates, reports.DAILY_KPIS_FOR_DATES_SQL, False),
    "gold_csv_scan": (reports.gold_csv_scan, reports.DAILY_KPIS_FOR_DATES_SQL, False),
    "daily_kpis_preview": (reports.daily_kpis_preview, reports.DAILY_KPIS_PREVIEW_SQL, True),
    "export_daily_csv": (reports.export_daily_csv, reports.EXPORT_DAILY_CSV_SQL, True),
    "export_minute_csv": (reports.export_minute_csv, reports.EXPORT_MINUTE_CSV_SQL, True),
    "orders_snapshot_table": (reports.orders_snapshot_table, reports.ORDERS_SNAPSHOT_SQL, False),
    "validate_orders_quarantine": (reports.validate_orders_quarantine, orders.VALIDATE_ORDERS_SQL, False),
}


def _check(spark, data_dir, name):
    query, sql, ordered = CASES[name]
    actual = query(spark, data_dir)
    con = duck_for(data_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = rel.fetchall()
    actual = actual.select(*names).collect() if set(names) == set(actual.columns) else actual.collect()
    same_rows(actual, expected, ordered)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)


def test_minimum_slice_values(spark, sf0001, sf001):
    assert [tuple(r) for r in events.events_daily_kpis(spark, sf0001).collect()][0][1:] == (26, 172.4)
    assert [tuple(r) for r in events.events_daily_kpis(spark, sf001).collect()][0][1:] == (317, 2216.8)
    empty = events.events_daily_kpis(spark, sf001, day="2024-01-31").collect()[0]
    assert (empty.orders_count, empty.revenue_usd) == (0, None)


def test_events_minute_counts(spark, sf0001, sf001):
    assert events.events_minute_revenue(spark, sf0001).count() == 988
    assert events.events_minute_revenue(spark, sf001).count() == 8961
