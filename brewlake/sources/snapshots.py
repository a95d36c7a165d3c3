"""Snapshots of several tables that readers see change together."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from ..session import WRITE_SETTINGS, settings
from .folders import Versions, subfolders


def publish_snapshot(spark: SparkSession, root: str, tables: Mapping[str, Callable[[Mapping[str, DataFrame]], DataFrame]]) -> str:
    """Build every table and then switch readers to all of them at once; returns the snapshot's folder.

    Each table is made by a function of those built before it. If one fails, readers keep the last
    snapshot, whole. Earlier snapshots stay on disk for readers that have opened them.
    """
    versions = Versions(spark, root)
    last, build = versions.last(), versions.new_build()
    built: dict[str, DataFrame] = {}
    with settings(spark, WRITE_SETTINGS):
        for name, make in tables.items():
            make(built).write.parquet(f"{build}/{name}")
            built[name] = spark.read.parquet(f"{build}/{name}")
    return versions.publish(build, last)


def open_snapshot(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the last published snapshot by name, all from one build; empty before the first."""
    last = Versions(spark, root).last()
    return {name: spark.read.parquet(f"{last}/{name}") for name in subfolders(spark, last)} if last else {}
