"""Replay an archived message topic into the ingest in arrival-time slices.

Backfills and restart drills deliver the archive one slice of broker time at a
time: each slice is written to its own folder below a landing folder, and the
ingest then runs until caught up on its checkpoints, as after an outage.

``replay_batches`` instead keeps its queries running and hands them one slice after
another, each as exactly one micro-batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import WRITE_SETTINGS, settings
from ..sources import folders
from ..sources.bus import ANY_AGE, archive_batch, archive_stream
from .ingest import IngestPaths, run_ingest_until_caught_up


def arrival_bounds(messages: DataFrame, slices: int) -> list[int]:
    """``slices + 1`` broker-time boundaries (epoch microseconds) splitting the span evenly.

    One aggregate row is brought to the driver; the messages stay distributed.
    """
    micros = F.unix_micros("timestamp")
    row = messages.agg(F.min(micros).alias("lo"), F.max(micros).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return []
    return [lo + (hi - lo) * i // slices for i in range(slices)] + [hi]


def arrival_slice(messages: DataFrame, bounds: list[int], i: int) -> DataFrame:
    """Messages of slice ``i``: [bounds[i], bounds[i+1]), the last slice closed on the right."""
    ts = F.col("timestamp")
    cond = ts >= F.timestamp_micros(F.lit(bounds[i]))
    if i + 1 < len(bounds) - 1:
        cond = cond & (ts < F.timestamp_micros(F.lit(bounds[i + 1])))
    return messages.where(cond)


def slice_folder(landing: str, i: int) -> str:
    """Folder of arrival slice ``i`` below the landing folder."""
    return f"{landing.rstrip('/')}/slice-{i:05d}"


def slice_delivered(spark: SparkSession, folder: str) -> bool:
    """Whether a slice folder holds committed messages.

    A slice write that failed leaves no committed data file (only the
    writer's hidden temporary folder), so it counts as not delivered.
    """
    try:
        return not archive_batch(spark, folder).isEmpty()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def replay_with_restarts(
    messages: DataFrame, landing: str, paths: IngestPaths, slices: int = 4, **options
) -> int:
    """Deliver ``messages`` slice by slice, restarting the ingest after each one.

    Returns the number of runs. Every run starts fresh query objects on the same
    checkpoints, so offsets, the watermark and open windows are restored. Each
    slice lands in its own folder and is written only if that folder holds no
    committed messages yet, so a replay restarted after a driver failure
    resumes without delivering any message twice: the stream's checkpoint
    already knows every file it consumed.
    """
    spark = messages.sparkSession
    bounds = arrival_bounds(messages, slices)
    source = f"{landing.rstrip('/')}/slice-*"
    runs = 0
    for i in range(len(bounds) - 1):
        folder = slice_folder(landing, i)
        if not slice_delivered(spark, folder):
            arrival_slice(messages, bounds, i).write.mode("overwrite").parquet(folder)
        run_ingest_until_caught_up(archive_stream(spark, source), paths, **options)
        runs += 1
    return runs


def state_partitions(spark: SparkSession) -> dict[str, str]:
    """As many state partitions as cores, but no more than the session's shuffles have.

    Every micro-batch commits every state partition, however few rows it has, so partitions beyond the
    cores only add to the time of each batch. A stream's first checkpoint fixes the number.
    """
    key = "spark.sql.shuffle.partitions"
    return {key: str(min(int(spark.conf.get(key)), spark.sparkContext.defaultParallelism))}


def replay_batches(
    rows: DataFrame,
    root: str,
    column: str,
    start: Callable[[DataFrame], list[StreamingQuery]],
    after: Callable[[str], None] | None = None,
) -> None:
    """Stream ``rows`` in one micro-batch for each value of ``column``, in ascending order.

    The rows are written once, in a folder for each value, by as many tasks as they need. ``start``
    gets them as a stream and starts the queries that read it, or one another, in order. A folder is moved to
    where the stream looks only when every query has taken in the one before, and the move is atomic, so
    a micro-batch never holds part of a folder or two of them. ``after`` is called with the name of
    each folder once it is processed.

    Run again with the same ``root`` and checkpoints after a stop, the replay goes on where it was.
    """
    spark = rows.sparkSession
    waiting, landing = os.path.join(root, "waiting"), os.path.join(root, "landing")
    with settings(spark, WRITE_SETTINGS):
        if not folders.exists(spark, os.path.join(waiting, "_SUCCESS")):
            rows.write.mode("overwrite").partitionBy(column).parquet(waiting)
        folders.make(spark, landing)
    with settings(spark, WRITE_SETTINGS | state_partitions(spark)):
        queries = start(spark.readStream.schema(rows.schema).options(**ANY_AGE).parquet(landing))
        try:
            # A folder that was moved before a stop may still be unread.
            for query in queries:
                query.processAllAvailable()
            for name in folders.subfolders(spark, waiting):
                folders.move(spark, os.path.join(waiting, name), os.path.join(landing, name))
                for query in queries:
                    query.processAllAvailable()
                if after:
                    after(name)
        finally:
            for query in queries:
                query.stop()
