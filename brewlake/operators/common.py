"""Join-strategy helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension side is broadcast only when it has at most this many rows;
# beyond it the join falls back to a shuffle join (with AQE skew handling).
DIMENSION_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a bounded count shows it has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so checking a large table
    costs no more than reading that many rows.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_thin_input(df: DataFrame, target: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``target`` partitions (default: the cluster's cores) when fewer tasks may read it.

    For CPU-heavy work on an input that arrives in few splits or few files, so that every core
    takes a share. A file may be a single row group, which one task reads whole however many splits
    the file has. An input of at least ``target`` splits and files, as any large table is, is
    returned unchanged: no shuffle is added at scale.
    """
    target = target or df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    readers = min(splits, len(df.inputFiles()) or splits)
    return df.repartition(max(target, splits)) if readers < target else df
