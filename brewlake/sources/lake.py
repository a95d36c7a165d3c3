"""Bronze, gold and snapshot storage.

Layout below a data root::

    bronze/                Parquet written by the ingest stream, partitioned by event_date
    silver/                Parquet minute revenue written by the ingest stream
    gold/day=YYYY-MM-DD/   one CSV with header per date
    snapshot/              catalog tables of the snapshot database
    reports/               CSV reports
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from ..functions.times import utc_text
from ..schema import BRONZE_COLUMNS, BRONZE_SCHEMA, DAILY_COLUMNS, DAILY_SCHEMA, MINUTE_COLUMNS, MINUTE_SCHEMA
from ..session import WRITE_SETTINGS, settings
from .folders import Versions

GOLD_PARTITION = "day"
BRONZE_PARTITION = "event_date"
# Bronze as stored by the ingest: the eight bronze columns plus the date partition column.
BRONZE_STORED_SCHEMA = StructType(BRONZE_SCHEMA.fields + [StructField(BRONZE_PARTITION, DateType())])


def bronze_scan(spark: SparkSession, path: str, with_event_date: bool = False, extra: StructType = StructType()) -> DataFrame:
    """Batch read of a bronze folder written by the ingest stream.

    Reading the folder (not a glob of its files) goes through the sink's
    commit log, so only files of committed micro-batches are seen. With
    ``with_event_date`` the ``event_date`` partition column is kept, so date
    filters (``operators.metrics.orders_on_date``) prune whole folders. ``extra`` fields that
    the ingest stores are null in files from before it did.
    """
    columns = BRONZE_COLUMNS + extra.names + ([BRONZE_PARTITION] if with_event_date else [])
    return spark.read.schema(StructType(BRONZE_STORED_SCHEMA.fields + extra.fields)).parquet(path).select(*columns)


def parquet_glob_scan(spark: SparkSession, pattern: str, schema: StructType | None = None) -> DataFrame:
    """All plain Parquet files matching ``pattern``, without partition columns from paths.

    Not for folders written by a stream: a glob also picks up uncommitted files.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(pattern)


def silver_scan(spark: SparkSession, path: str) -> DataFrame:
    """Committed rows of a silver minute folder."""
    return spark.read.schema(MINUTE_SCHEMA).parquet(path).select(*MINUTE_COLUMNS)


def _money_text(c: str) -> F.Column:
    # Two fraction digits, never an exponent.
    return F.col(c).try_cast("decimal(28,2)").cast("string")


def _gold_text(daily: DataFrame) -> DataFrame:
    return daily.select(
        F.col("date").cast("string").alias("date"),
        F.col("orders_count").cast("string").alias("orders_count"),
        _money_text("revenue_usd").alias("revenue_usd"),
    )


def write_gold_date(daily_row: DataFrame, gold_root: str, day: dt.date) -> str:
    """Write one date's KPI row as a single CSV with header into its own gold folder.

    A rerun overwrites that folder only. Returns the folder path.
    """
    target = f"{gold_root.rstrip('/')}/{GOLD_PARTITION}={day.isoformat()}"
    _gold_text(daily_row).coalesce(1).write.mode("overwrite").option("header", "true").csv(target)
    return target


def write_gold_dates(daily: DataFrame, gold_root: str) -> None:
    """Write many dates' KPI rows, one CSV folder per date, in one job.

    Dynamic partition overwrite replaces the folders of the dates written and
    leaves every other date untouched, as repeated single-date runs would.
    """
    text = _gold_text(daily).withColumn(GOLD_PARTITION, F.col("date"))
    (
        text.repartition(GOLD_PARTITION)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", "true")
        .partitionBy(GOLD_PARTITION)
        .csv(gold_root)
    )


def gold_scan(spark: SparkSession, gold_root: str) -> DataFrame:
    """Every per-date gold CSV as one table with declared types; empty revenue reads as null."""
    return (
        spark.read.schema(DAILY_SCHEMA)
        .option("header", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .csv(gold_root)
        .select(*DAILY_COLUMNS)
    )


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` at ``location`` unless the catalog already has it."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def point_table(spark: SparkSession, database: str, name: str, location: str) -> DataFrame:
    """Make catalog table ``database.name`` show the Parquet files at ``location``; files it showed before stay."""
    qualified = f"`{database}`.`{name}`"
    files = spark.read.parquet(location)
    if spark.catalog.tableExists(qualified) and spark.table(qualified).schema == files.schema:
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(qualified, path=location, source="parquet")
    return spark.table(qualified)


def replace_table(df: DataFrame, database: str, name: str, folder: str | None = None) -> DataFrame:
    """Materialise ``df`` as table ``database.name``, replacing any earlier version entirely.

    Every version has its own folder inside ``folder`` (by default the database's), and the table
    changes over when the new one is complete. A rebuild that fails leaves the table as it was, and
    readers that opened an earlier version can finish on it. A rebuild also works from a new session
    whose catalog no longer lists the table (as with Spark's in-memory catalog).
    """
    spark = df.sparkSession
    versions = Versions(spark, f"{(folder or spark.catalog.getDatabase(database).locationUri).rstrip('/')}/{name}")
    last, build = versions.last(), versions.new_build()
    with settings(spark, WRITE_SETTINGS):
        df.write.parquet(build)
    return point_table(spark, database, name, versions.publish(build, last))


def _write_report(typed: DataFrame, order_by: str, text: list, path: str) -> None:
    # One task sorts the (small, already aggregated) rows and writes one file.
    (
        typed.repartition(1)
        .sortWithinPartitions(F.col(order_by).asc_nulls_last())
        .select(*text)
        .write.mode("overwrite")
        .option("header", "true")
        .csv(path)
    )


def _read_report(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    schema = StructType([StructField(n, StringType()) for n in names])
    lines = spark.read.schema(schema).option("header", "true").option("pathGlobFilter", "*.csv").csv(path)
    return lines.select(*[F.coalesce(F.col(n), F.lit("")).alias(n) for n in names])


def export_daily_report(daily: DataFrame, path: str) -> DataFrame:
    """Write all daily KPIs, ascending by date, to one CSV file with header under ``path``.

    Returns the written data lines as text fields (empty text for a null revenue).
    """
    text = [
        F.col("date").cast("string").alias("date"),
        F.col("orders_count").cast("string").alias("orders_count"),
        _money_text("revenue_usd").alias("revenue_usd"),
    ]
    _write_report(daily, "date", text, path)
    return _read_report(daily.sparkSession, path, DAILY_COLUMNS)


def export_minute_report(minutes_of_day: DataFrame, path: str) -> DataFrame:
    """Write one day's minutes, ascending by start, to one CSV file with header.

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss`` UTC and revenue with two
    fraction digits. An empty day gives a header-only file. Returns the data lines.
    """
    text = [
        utc_text("minute_start", sep=" ", fraction=False, zone="").alias("minute_start"),
        utc_text("minute_end", sep=" ", fraction=False, zone="").alias("minute_end"),
        _money_text("revenue").alias("revenue"),
    ]
    _write_report(minutes_of_day, "minute_start", text, path)
    return _read_report(minutes_of_day.sparkSession, path, MINUTE_COLUMNS)
