"""Batch jobs: gold KPIs per date, the minute-metrics source choice and the snapshot.

Each job takes DataFrames and folder paths, so the same code runs on a bronze
folder written by the ingest stream or on any table with the bronze columns.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import cents
from ..functions.times import check_report_date, is_report_date, parse_report_date, utc_date
from ..operators import metrics, quality
from ..schema import BRONZE_COLUMNS, MINUTE_COLUMNS
from ..session import WRITE_SETTINGS, settings
from ..sources import lake
from ..sources.snapshots import publish_snapshot

MINUTE_SOURCES = ("auto", "silver", "bronze")
SNAPSHOT_DATABASE = "order_snapshot"


def daily_kpis(bronze: DataFrame, gold_root: str, day: str | None = None) -> DataFrame:
    """Order count and revenue of one UTC date, written as that date's one-row gold CSV.

    ``day`` must be ``yyyy-MM-dd`` (checked before any data is read); ``None``
    means today's UTC date. A rerun overwrites only that date's folder.
    Returns the row as written.
    """
    target = check_report_date(day)
    folder = lake.write_gold_date(metrics.kpis_for_date(bronze, target), gold_root, target)
    return lake.gold_scan(bronze.sparkSession, folder)


def valid_report_dates(requests: DataFrame) -> DataFrame:
    """Requests with their parsed ``date``; null for rejected text."""
    return requests.withColumn("date", parse_report_date("ds"))


def daily_kpis_for_dates(
    requests: DataFrame, bronze: DataFrame, gold_root: str, rejected_path: str | None = None
) -> DataFrame:
    """Gold KPI rows for every distinct valid requested date, as repeated single-date runs.

    Rejected requests (run_id, ds) are written to ``rejected_path`` when given;
    they never stop the valid ones. Returns the gold rows of the requested dates.
    """
    dated = valid_report_dates(requests)
    if rejected_path:
        dated.where(F.col("date").isNull()).select("run_id", "ds").write.mode("overwrite").parquet(rejected_path)
    wanted = dated.where(is_report_date("ds")).select("date").distinct()
    lake.write_gold_dates(metrics.kpis_for_dates(wanted, bronze), gold_root)
    return lake.gold_scan(bronze.sparkSession, gold_root).join(wanted, "date", "left_semi")


def daily_kpis_backfill(bronze: DataFrame, gold_root: str) -> DataFrame:
    """Gold KPI rows for every date from the first to the last event date, empty days included."""
    lake.write_gold_dates(metrics.daily_backfill(bronze), gold_root)
    return lake.gold_scan(bronze.sparkSession, gold_root)


def refresh_daily_kpis(orders: DataFrame, arrived: DataFrame, gold_root: str, work: str) -> DataFrame:
    """Redo the gold KPIs of the dates that newly ``arrived`` orders touch, and no others.

    ``orders`` holds all orders, the new ones included. Returns each touched date with its new
    values and those gold held before (0 and null if none). They are written to the new folder
    ``work`` before gold changes, so a refresh that breaks off can be repeated.
    """
    spark = orders.sparkSession
    touched = arrived.where(F.col("event_ts").isNotNull()).select(utc_date("event_ts").alias("date")).distinct()
    before = lake.gold_scan(spark, gold_root).select(
        "date", F.col("orders_count").alias("orders_before"), F.col("revenue_usd").alias("revenue_before")
    )
    fresh = metrics.kpis_for_dates(touched, orders).join(before, "date", "left").select(
        "date", "orders_count", "revenue_usd", F.coalesce("orders_before", F.lit(0).cast("long")).alias("orders_before"), "revenue_before"
    )
    fresh.write.parquet(work)
    changes = spark.read.schema(fresh.schema).parquet(work)
    lake.write_gold_dates(changes, gold_root)
    return changes


def add_kpi_arrivals(arrived: DataFrame, history: str) -> None:
    """Add whole days of arrivals to the KPI history: each day's orders and revenue for every event date it touched.

    ``arrived`` has timestamp, event_ts and total_price. Older messages are not read again. A day that
    is added once more replaces its earlier rows, and other days stay as they are.
    """
    days = arrived.where(F.col("event_ts").isNotNull()).groupBy(utc_date("timestamp").alias("as_of"), utc_date("event_ts").alias("date"))
    added = days.agg(F.count("*").alias("orders_added"), F.sum(cents("total_price")).alias("revenue_added"))
    added.repartition("as_of").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(history)


def kpi_history(spark: SparkSession, history: str) -> DataFrame:
    """What the daily KPIs said at the end of every day, for the dates that the day's arrivals changed.

    The days' sums are exact, so adding them up gives what a run over all messages would have given.
    """
    added = spark.read.schema("date date, orders_added long, revenue_added decimal(38,2), as_of date").parquet(history)
    so_far = Window.partitionBy("date").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return added.select(
        "as_of", "date", F.sum("orders_added").over(so_far).alias("orders_count"), F.sum("revenue_added").over(so_far).cast("double").alias("revenue_usd"),
        "orders_added", F.col("revenue_added").cast("double").alias("revenue_added"),
    )


def read_silver_if_present(spark: SparkSession, silver_path: str) -> DataFrame | None:
    """Silver rows, or ``None`` when the folder is missing or holds no row.

    Any other read error propagates.
    """
    try:
        silver = lake.silver_scan(spark, silver_path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return None if silver.isEmpty() else silver


def minute_metrics(spark: SparkSession, silver_path: str, bronze: DataFrame, source: str = "auto") -> DataFrame:
    """Minute revenue for the snapshot.

    ``silver``: the streamed series as written. ``bronze``: minutes recomputed
    from the history, late events, open minutes and the null minute included.
    ``auto``: silver when it exists and has rows, otherwise bronze.
    """
    if source not in MINUTE_SOURCES:
        raise ValueError(f"source must be one of {MINUTE_SOURCES}, got {source!r}")
    if source == "silver":
        return lake.silver_scan(spark, silver_path)
    if source == "auto":
        silver = read_silver_if_present(spark, silver_path)
        if silver is not None:
            return silver
    return metrics.minute_revenue(bronze).select(*MINUTE_COLUMNS)


def write_validation(bronze: DataFrame, root: str) -> DataFrame:
    """Write the complete rows to table ``validated`` and the others, with a reason, to ``quarantine``.

    Both are Parquet folders below ``root``; returns the rows of both with
    ``valid`` and ``reason``.
    """
    checked = quality.with_validation(bronze)
    spark, validated, quarantine = bronze.sparkSession, os.path.join(root, "validated"), os.path.join(root, "quarantine")
    with settings(spark, WRITE_SETTINGS):
        checked.where("valid").select(*BRONZE_COLUMNS).write.mode("overwrite").parquet(validated)
        checked.where("not valid").select(*BRONZE_COLUMNS, "reason").write.mode("overwrite").parquet(quarantine)
    good = spark.read.parquet(validated).withColumns({"valid": F.lit(True), "reason": F.lit(None).cast("string")})
    return good.unionByName(spark.read.parquet(quarantine).withColumn("valid", F.lit(False))).select(*BRONZE_COLUMNS, "valid", "reason")


def snapshot_export(
    bronze: DataFrame,
    silver_path: str,
    gold_root: str,
    snapshot_root: str,
    report_day: str,
    database: str = SNAPSHOT_DATABASE,
    minute_source: str = "auto",
) -> DataFrame:
    """Rebuild the queryable snapshot and its two reports; returns the daily KPI table.

    Builds ``orders`` (all bronze rows), ``minute_metrics`` and ``daily_kpis`` (every gold date folder)
    in a new folder and only then changes the tables of ``database`` over to it, so a rebuild that
    fails leaves the last snapshot whole (``sources.snapshots``). Then writes the
    date-sorted daily report and ``report_day``'s minute report. Fails when
    bronze or gold is missing; a missing silver only switches the minute source.
    """
    spark = bronze.sparkSession
    day = check_report_date(report_day)
    folder = os.path.join(snapshot_root, f"{database}.db")
    tables = {
        "orders": lambda _: bronze.select(*BRONZE_COLUMNS),
        "minute_metrics": lambda built: minute_metrics(spark, silver_path, built["orders"], minute_source),
        "daily_kpis": lambda _: lake.gold_scan(spark, gold_root),
    }
    lake.ensure_database(spark, database, folder)
    build = publish_snapshot(spark, folder, tables)
    _, minutes, daily = (lake.point_table(spark, database, name, f"{build}/{name}") for name in tables)
    reports = os.path.join(snapshot_root, "reports")
    lake.export_daily_report(daily, os.path.join(reports, "daily_kpis"))
    lake.export_minute_report(
        metrics.minutes_on_date(minutes, day), os.path.join(reports, f"minute_metrics_{day.isoformat()}")
    )
    return daily


