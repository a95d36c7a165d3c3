"""Named queries for the gold KPIs, the snapshot tables and the CSV reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..functions.times import check_report_date
from ..operators import metrics
from ..session import work_dir
from ..sources import lake
from . import jobs, tables
from .orders import CENT_SUM, MINUTES_ON_REPORT_DATE_SQL, UTC_DAY
from .streams import run_archive_ingest
from .tables import REPORT_DATE

# DuckDB reference SQL for the KPI history of the valid requested dates.
DAILY_KPIS_FOR_DATES_SQL = f"""
WITH wanted AS (
  SELECT DISTINCT TRY_CAST(ds AS DATE) AS date FROM report_requests
  WHERE regexp_full_match(ds, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(ds AS DATE) IS NOT NULL),
t AS (SELECT {UTC_DAY} AS date, COUNT(*) AS orders_count, {CENT_SUM.format(c='total_price')} AS revenue_usd
      FROM bronze_orders WHERE event_ts IS NOT NULL GROUP BY 1)
SELECT wanted.date, COALESCE(t.orders_count, 0) AS orders_count, t.revenue_usd
FROM wanted LEFT JOIN t USING (date)
ORDER BY wanted.date
"""

DAILY_KPIS_PREVIEW_SQL = f"SELECT * FROM ({DAILY_KPIS_FOR_DATES_SQL}) k ORDER BY date LIMIT 10"

EXPORT_DAILY_CSV_SQL = f"""
SELECT CAST(date AS VARCHAR) AS date, CAST(orders_count AS VARCHAR) AS orders_count,
       COALESCE(CAST(CAST(revenue_usd AS DECIMAL(20,2)) AS VARCHAR), '') AS revenue_usd
FROM ({DAILY_KPIS_FOR_DATES_SQL}) k ORDER BY k.date
"""

EXPORT_MINUTE_CSV_SQL = f"""
SELECT strftime(minute_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS minute_start,
       strftime(minute_end AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS minute_end,
       COALESCE(CAST(CAST(revenue AS DECIMAL(20,2)) AS VARCHAR), '') AS revenue
FROM ({MINUTES_ON_REPORT_DATE_SQL}) m ORDER BY m.minute_start
"""

ORDERS_SNAPSHOT_SQL = "SELECT * FROM bronze_orders"

def _gold_for_requests(spark: SparkSession, data_dir: str, root: str) -> str:
    gold = os.path.join(root, "gold")
    jobs.daily_kpis_for_dates(
        tables.report_requests(spark, data_dir),
        tables.bronze_orders(spark, data_dir),
        gold,
        os.path.join(root, "rejected_requests"),
    )
    return gold


def daily_kpis(spark: SparkSession, data_dir: str, day: str = REPORT_DATE) -> DataFrame:
    """One date's gold KPI row, written as a one-row CSV and read back."""
    root = work_dir(spark, "gold")
    return jobs.daily_kpis(tables.bronze_orders(spark, data_dir), os.path.join(root, "gold"), day)


def daily_kpis_for_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold KPI rows for every valid requested report date."""
    root = work_dir(spark, "gold")
    return jobs.daily_kpis_for_dates(
        tables.report_requests(spark, data_dir),
        tables.bronze_orders(spark, data_dir),
        os.path.join(root, "gold"),
        os.path.join(root, "rejected_requests"),
    )


def daily_kpis_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold KPI rows for every date of the bronze span, empty days included."""
    root = work_dir(spark, "gold")
    return jobs.daily_kpis_backfill(tables.bronze_orders(spark, data_dir), os.path.join(root, "gold"))


def gold_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All per-date gold CSV folders of the requested dates, read back as one typed table."""
    gold = _gold_for_requests(spark, data_dir, work_dir(spark, "gold"))
    return lake.gold_scan(spark, gold)


def daily_kpis_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten earliest dates of the daily KPI table."""
    gold = _gold_for_requests(spark, data_dir, work_dir(spark, "gold"))
    return metrics.earliest_dates(lake.gold_scan(spark, gold), 10)


def export_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date-sorted daily KPI report, returned as its written text fields."""
    root = work_dir(spark, "report")
    gold = _gold_for_requests(spark, data_dir, root)
    return lake.export_daily_report(lake.gold_scan(spark, gold), os.path.join(root, "daily_kpis"))


def export_minute_csv(spark: SparkSession, data_dir: str, day: str = REPORT_DATE) -> DataFrame:
    """One date's minute report from the bronze minutes (no silver), as written text fields."""
    root = work_dir(spark, "report")
    orders = metrics.orders_on_date(tables.bronze_orders(spark, data_dir), check_report_date(day))
    minutes = jobs.minute_metrics(spark, os.path.join(root, "silver"), orders)
    return lake.export_minute_report(
        metrics.minutes_on_date(minutes, check_report_date(day)), os.path.join(root, f"minute_metrics_{day}")
    )


def orders_snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze history materialised as the snapshot's ``orders`` table."""
    root = work_dir(spark, "snapshot")
    lake.ensure_database(spark, jobs.SNAPSHOT_DATABASE, os.path.join(root, f"{jobs.SNAPSHOT_DATABASE}.db"))
    return lake.replace_table(tables.bronze_orders(spark, data_dir), jobs.SNAPSHOT_DATABASE, "orders")


def minute_metrics_or_fallback(spark: SparkSession, data_dir: str, source: str = "auto") -> DataFrame:
    """Minute revenue for the snapshot: streamed silver when it has rows, else bronze minutes."""
    paths = run_archive_ingest(spark, data_dir, bronze=False)
    return jobs.minute_metrics(spark, paths.silver, tables.bronze_orders(spark, data_dir), source)


def snapshot_export(spark: SparkSession, data_dir: str, day: str = REPORT_DATE) -> DataFrame:
    """Rebuild the snapshot tables and reports; returns the daily KPI table."""
    paths = run_archive_ingest(spark, data_dir, bronze=False)
    root = work_dir(spark, "snapshot")
    gold = _gold_for_requests(spark, data_dir, root)
    return jobs.snapshot_export(tables.bronze_orders(spark, data_dir), paths.silver, gold, root, day)


def validate_orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows split into validated and quarantine tables, with the reason."""
    root = work_dir(spark, "validation")
    return jobs.write_validation(tables.bronze_orders(spark, data_dir), root)
