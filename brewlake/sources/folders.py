"""Folders on the cluster's file system that appear all at once.

A table that takes many tasks to write is first written beside its place and then moved there in
one rename. Readers that list the place see the whole table or nothing. This holds on HDFS and on local
or mounted disks; an object store without atomic renames needs a table format with its own log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    files, where = _located(spark, path)
    return files.exists(where)


def make(spark: SparkSession, path: str) -> None:
    """Create a folder and those above it, unless they exist."""
    files, where = _located(spark, path)
    files.mkdirs(where)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible folders directly below ``path``, shorter names first, so that numbers are in order."""
    files, where = _located(spark, path)
    if not files.exists(where):
        return []
    names = [s.getPath().getName() for s in files.listStatus(where) if s.isDirectory()]
    return sorted((n for n in names if n[0] not in "._"), key=lambda n: (len(n), n))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder its new name; fails if that is taken."""
    files, old = _located(spark, source)
    _, new = _located(spark, target)
    if files.exists(new) or not files.rename(old, new):
        raise FileExistsError(f"{source} could not be moved to {target}")


class Versions:
    """Numbered versions of something kept in folders, the last of which counts.

    A version is built in a hidden folder and published by a rename. A build that breaks off leaves
    the last version in place, and readers of an older version keep its files. If two builds end at the
    same time, the later one fails instead of hiding the other.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def last(self) -> str | None:
        """Folder of the version that counts now, or None before the first."""
        names = [n for n in subfolders(self.spark, self.root) if n.startswith("version-")]
        return f"{self.root}/{names[-1]}" if names else None

    def new_build(self) -> str:
        """A hidden folder for the next version."""
        make(self.spark, self.root)
        return f"{self.root}/_building-{uuid.uuid4().hex[:12]}"

    def publish(self, build: str, after: str | None) -> str:
        """Make a finished build the version that follows ``after``, the last version when the build began."""
        number = int(after.rsplit("-", 1)[1]) + 1 if after else 1
        target = f"{self.root}/version-{number:08d}"
        move(self.spark, build, target)
        return target
