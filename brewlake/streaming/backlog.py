"""Catching up on messages that piled up, in batches of limited size."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ..operators.parsing import parse_messages
from ..schema import BRONZE_SCHEMA
from ..session import WRITE_SETTINGS, settings
from ..sources import folders
from ..sources.bus import ANY_AGE
from ..sources.lake import BRONZE_PARTITION
from .ingest import IngestPaths, ingest_settings, start_bronze, start_silver
from .replay import replay_batches

BATCH = "batch"
# About as many messages are sorted in one task, however many are waiting.
PART_MESSAGES = 100_000
POSITION = ["partition", "offset"]
# Bronze of a backlog also tells each message's position and the batch that wrote it.
BACKLOG_SCHEMA = f"partition int, offset long, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in BRONZE_SCHEMA)}, {BATCH} long, {BRONZE_PARTITION} date"


def in_batches(messages: DataFrame, most: int, work: str) -> DataFrame:
    """``messages`` with ``batch``, numbered from 0 in order of arrival; none has more than ``most`` messages.

    The messages are sorted once, in parts of about PART_MESSAGES, and written to ``work``, unless an earlier run did
    so. A message's rank is its place in its part plus the sizes of the parts before, of which only the counts
    reach the driver. However many messages share a time, they are spread over parts and batches.
    """
    if most < 1:
        raise ValueError("a batch must hold at least one message")
    spark = messages.sparkSession
    order = ["timestamp", *POSITION]
    if not folders.exists(spark, os.path.join(work, "_SUCCESS")):
        parts = max(spark.sparkContext.defaultParallelism, -(-messages.count() // PART_MESSAGES))
        # Within a task these ids count up by one in the order of the rows.
        ranged = messages.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
        with settings(spark, WRITE_SETTINGS):
            ranged.write.mode("overwrite").parquet(work)
    ranged = spark.read.schema(StructType([*messages.schema, StructField("place", LongType())])).parquet(work)
    ranged = ranged.withColumn("part", F.shiftright("place", 33)).withColumn("place", F.col("place").bitwiseAND(F.lit((1 << 33) - 1)))
    before, starts = 0, []
    for part, size in sorted(ranged.groupBy("part").count().collect()):
        starts.append((part, before))
        before += size
    starts = spark.createDataFrame(starts, "part long, before long")
    rank = F.col("place") + F.col("before")
    return ranged.join(F.broadcast(starts), "part").withColumn(BATCH, F.floor(rank / F.lit(most)).cast("long")).select(*messages.columns, BATCH)


def ingest_backlog(messages: DataFrame, root: str, most: int, delay: str = "5 minutes") -> IngestPaths:
    """Take waiting ``messages`` into bronze and silver below ``root``, at most ``most`` at a time.

    Every batch is one micro-batch of the bronze query and then one of the silver query, which reads
    what bronze committed. Run again with the same ``root`` after a stop, it goes on where it was; another
    backlog needs its own ``root``. (A topic that is still on the broker can be read in limited batches
    by ``kafka_stream`` itself.)
    """
    spark, paths = messages.sparkSession, IngestPaths.under(root)

    def start(stream: DataFrame) -> list[StreamingQuery]:
        parsed = parse_messages(stream, *POSITION, BATCH)
        bronze = start_bronze(parsed, paths.bronze, paths.bronze_checkpoint)
        rows = spark.readStream.schema(BACKLOG_SCHEMA).options(**ANY_AGE).parquet(paths.bronze)
        return [bronze, start_silver(rows.select("event_ts", "total_price"), paths.silver, paths.silver_checkpoint, delay=delay)]

    with settings(spark, ingest_settings()):
        replay_batches(in_batches(messages, most, os.path.join(root, "sorted")), root, BATCH, start)
    return paths
