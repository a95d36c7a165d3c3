"""Session settings and working folders.

The jobs are written so that their results do not depend on the session time
zone (all calendar and minute arithmetic is done on epoch microseconds), but
``configure`` still pins the settings a production session should run with.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # INT96 timestamps carry no usable min/max statistics; microsecond
    # timestamps let a date filter skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.streaming.stateless.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every brewlake job expects; returns the session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


# Settings the Parquet outputs are written with: microsecond timestamps keep
# min/max statistics, so time-range filters skip row groups when read back.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Apply session settings for the enclosed work, then restore them.

    A streaming query copies the session settings on its own thread some time
    after ``start()`` returns, so a stream must run to completion inside the
    block (as ``streaming.ingest.start_ingest`` does for bounded runs).
    """
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, stream sinks and materialised intermediate tables go
    below it, so that every executor and a restarted driver can see them. When
    the session names no such folder, a session with a local master gets a fresh
    local folder; on a cluster, whose executors would each write to their own
    disk, this is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="brewlake-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), "brewlake", f"{name}-{uuid.uuid4().hex[:12]}")
