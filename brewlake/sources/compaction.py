"""Compaction of the bronze history while the ingest goes on.

The ingest's sink keeps its own list of files, which only the ingest may change. A compaction therefore
copies the history into few large files in a folder of its own, with a list of the files that
the copy stands for. A reader takes the last copy, and from bronze only the files not on its list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import BRONZE_COLUMNS
from ..session import WRITE_SETTINGS, settings
from .folders import Versions
from .lake import BRONZE_PARTITION, BRONZE_STORED_SCHEMA, bronze_scan

# Data a written file takes from the shuffle before it; the file itself comes out smaller.
FILE_SIZE = "512m"


def _history(spark: SparkSession, bronze: str, version: str | None) -> tuple[DataFrame, list[str]]:
    """All rows, and the bronze files they come from."""
    committed = bronze_scan(spark, bronze, with_event_date=True)
    if version is None:
        return committed, committed.inputFiles()
    listed = committed.inputFiles()
    replaced = {row.file for row in spark.read.parquet(f"{version}/replaced").toLocalIterator()}
    rows = spark.read.schema(BRONZE_STORED_SCHEMA).parquet(f"{version}/rows")
    fresh = [file for file in listed if file not in replaced]
    if fresh:
        rows = rows.unionByName(spark.read.schema(BRONZE_STORED_SCHEMA).option("basePath", bronze).parquet(*fresh))
    return rows.select(*BRONZE_COLUMNS, BRONZE_PARTITION), listed


def compacted_scan(spark: SparkSession, bronze: str, compacted: str, with_event_date: bool = False) -> DataFrame:
    """Batch read of the bronze history through its last compaction, if there is one.

    The version is chosen once, so a compaction that ends while the rows are read doesn't affect them.
    """
    rows, _ = _history(spark, bronze, Versions(spark, compacted).last())
    return rows if with_event_date else rows.select(*BRONZE_COLUMNS)


def compact(spark: SparkSession, bronze: str, compacted: str, file_size: str = FILE_SIZE) -> str:
    """Copy the history committed so far into files of about ``file_size``; returns the new version's folder.

    Rows are gathered by event date. Large dates, and rows without one, are spread over many tasks,
    small ones share a task; so the number of files follows the data. The list of replaced files passes
    through the driver, as Spark's own list of a table's files does.
    """
    versions = Versions(spark, compacted)
    last = versions.last()
    rows, files = _history(spark, bronze, last)
    build = versions.new_build()
    with settings(spark, WRITE_SETTINGS | {"spark.sql.adaptive.enabled": "true", "spark.sql.adaptive.advisoryPartitionSizeInBytes": file_size}):
        rows.hint("rebalance", BRONZE_PARTITION).write.partitionBy(BRONZE_PARTITION).parquet(f"{build}/rows")
        spark.createDataFrame([(file,) for file in files], "file string").write.parquet(f"{build}/replaced")
    return versions.publish(build, last)
