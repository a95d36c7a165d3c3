"""Streaming ingest of order messages.

Two queries, each with its own checkpoint:

* bronze: every message parsed once and appended to Parquet, partitioned by
  UTC event date, with no filter or deduplication;
* silver: revenue per one-minute event-time window under a watermark, over the
  committed bronze rows (the same parsed rows), written once per window in
  append mode when the watermark passes the window's end.

Both restart from their checkpoints without losing or repeating output. The
message stream may come from Kafka (``sources.bus.kafka_stream``) or from an
archive of the topic (``sources.bus.archive_stream``).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.money import cents_sum
from ..functions.times import utc_date
from ..operators.parsing import to_bronze
from ..schema import BRONZE_COLUMNS
from ..session import WRITE_SETTINGS, settings
from ..sources.bus import ANY_AGE
from ..sources.lake import BRONZE_PARTITION, BRONZE_STORED_SCHEMA

DEFAULT_WINDOW = "1 minute"
DEFAULT_DELAY = "5 minutes"
# Lets Spark fit the write tasks of a micro-batch to its size, as in batch jobs.
FIT_TO_SIZE = {"spark.sql.adaptive.enabled": "true", "spark.sql.adaptive.streaming.stateless.enabled": "true"}


@dataclass(frozen=True)
class IngestPaths:
    """Sink and checkpoint folders of one ingest deployment."""

    bronze: str
    silver: str
    bronze_checkpoint: str
    silver_checkpoint: str

    @classmethod
    def under(cls, root: str) -> "IngestPaths":
        return cls(
            bronze=os.path.join(root, "bronze"),
            silver=os.path.join(root, "silver"),
            bronze_checkpoint=os.path.join(root, "_checkpoints", "bronze"),
            silver_checkpoint=os.path.join(root, "_checkpoints", "silver"),
        )


def minute_revenue_stream(
    parsed: DataFrame, window: str = DEFAULT_WINDOW, delay: str = DEFAULT_DELAY
) -> DataFrame:
    """Revenue per tumbling event-time window, with a watermark of ``delay`` on event_ts.

    Events with a null event_ts belong to no window. In append mode a window is
    emitted once its end is at or before the watermark; events for a window
    that has already closed are dropped (bronze still holds them).
    """
    return (
        parsed.withWatermark("event_ts", delay)
        .groupBy(F.window("event_ts", window))
        .agg(cents_sum("total_price").alias("revenue"))
        .select(
            F.col("window.start").alias("minute_start"),
            F.col("window.end").alias("minute_end"),
            "revenue",
        )
    )


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_bronze(
    parsed: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append every parsed message to Parquet under ``path``, partitioned by UTC event date.

    Each write task writes one file per date it holds. The parsed rows are
    therefore rebalanced by date: small dates share a task, so that many parse tasks do
    not leave a swarm of small files, and a date with much data, or the malformed
    messages, which have none, are spread over as many tasks as their size needs
    (``spark.sql.adaptive.advisoryPartitionSizeInBytes``). ``files_per_batch`` spreads a
    micro-batch over that many tasks instead. The parse itself keeps its full parallelism.
    """
    parsed = parsed.withColumn(BRONZE_PARTITION, utc_date("event_ts"))
    if files_per_batch:
        parsed = parsed.repartition(files_per_batch)
    else:
        parsed = parsed.hint("rebalance", BRONZE_PARTITION)
    writer = (
        parsed.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(BRONZE_PARTITION)
        .outputMode("append")
    )
    return _trigger(writer, available_now, processing_time).start()


def start_silver(
    parsed: DataFrame,
    path: str,
    checkpoint: str,
    window: str = DEFAULT_WINDOW,
    delay: str = DEFAULT_DELAY,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append closed minute windows to Parquet under ``path``."""
    writer = (
        minute_revenue_stream(parsed, window, delay)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, processing_time).start()


def bronze_stream(spark, bronze_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The committed bronze rows as a stream: each new committed bronze file once.

    The bronze folder is a file sink's output, so the file source follows its
    commit log and never reads files of an unfinished micro-batch.
    """
    reader = spark.readStream.schema(BRONZE_STORED_SCHEMA).options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(bronze_path).select(*BRONZE_COLUMNS)


def ingest_settings(state_partitions: int | None = None) -> dict[str, str]:
    """Session settings the ingest queries run with.

    Microsecond Parquet timestamps, bronze files that fit the data and, if given, the
    state-store partition count of the minute aggregate (recorded in its first checkpoint;
    a restart keeps it).
    """
    values = WRITE_SETTINGS | FIT_TO_SIZE
    if state_partitions:
        values["spark.sql.shuffle.partitions"] = str(state_partitions)
    return values


def start_ingest(
    messages: DataFrame,
    paths: IngestPaths,
    window: str = DEFAULT_WINDOW,
    delay: str = DEFAULT_DELAY,
    available_now: bool = False,
    processing_time: str | None = None,
    bronze: bool = True,
    silver: bool = True,
    parse_partitions: int | None = None,
    state_partitions: int | None = None,
    files_per_batch: int | None = None,
    extra: StructType = StructType(),
) -> list[StreamingQuery]:
    """Start the bronze and silver queries; messages are read and parsed once.

    With both sinks, silver streams the committed bronze rows, so the JSON
    parse (the dominant cost) and the source read happen only in the bronze
    query, and both sinks see exactly the same parsed rows. With silver alone,
    silver parses the messages itself.

    ``parse_partitions`` round-robins each micro-batch's raw messages over that
    many tasks before parsing; use it when the source delivers fewer splits
    than there are cores (a topic with few partitions, a small archive file).
    ``files_per_batch`` bounds the bronze files a micro-batch writes per date.
    ``extra`` names further JSON fields (text or double) that bronze stores from now on. An ingest
    can be resumed with them on its old checkpoints: files written before stay as they are and read as
    null there, and jobs that know only the eight columns see no difference.

    A streaming query copies the session settings on its own thread after it
    starts. A bounded run (``available_now``) therefore holds the
    ``ingest_settings`` until its queries have finished (bronze first, so
    silver sees every bronze row of the run), and returns finished queries. A
    continuous run uses the session as ``session.configure`` set it up and leaves
    it unchanged; its minute aggregate has the session's shuffle partitions.
    """
    spark = messages.sparkSession
    if parse_partitions:
        messages = messages.repartition(parse_partitions)
    parsed = to_bronze(messages, extra)

    def start_all() -> list[StreamingQuery]:
        queries = []
        if bronze:
            q = start_bronze(
                parsed, paths.bronze, paths.bronze_checkpoint, available_now, processing_time, files_per_batch
            )
            if available_now:
                q.awaitTermination()
            queries.append(q)
        if silver:
            rows = bronze_stream(spark, paths.bronze) if bronze else parsed
            q = start_silver(rows, paths.silver, paths.silver_checkpoint, window, delay, available_now, processing_time)
            if available_now:
                q.awaitTermination()
            queries.append(q)
        return queries

    if available_now:
        with settings(spark, ingest_settings(state_partitions)):
            return start_all()
    if state_partitions:
        raise ValueError("state_partitions needs a bounded run; set spark.sql.shuffle.partitions on the session instead")
    return start_all()


def run_ingest_until_caught_up(messages: DataFrame, paths: IngestPaths, **options) -> list[StreamingQuery]:
    """Process everything available now, then stop (a bounded run, e.g. after an outage).

    Raises if a query fails.
    """
    queries = start_ingest(messages, paths, available_now=True, **options)
    for q in queries:
        q.awaitTermination()
    return queries


def run_ingest_forever(messages: DataFrame, paths: IngestPaths, processing_time: str | None = None, **options) -> None:
    """Run bronze and silver continuously until either query stops; a failure is raised."""
    queries = start_ingest(messages, paths, processing_time=processing_time, **options)
    queries[0].sparkSession.streams.awaitAnyTermination()
