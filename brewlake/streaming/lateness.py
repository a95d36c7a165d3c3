"""Watermark and late-drop reporting for the minute stream.

The minute stream's watermark is the latest event time seen minus the delay,
over all stores and partitions. A micro-batch drops an event when the event's
minute ended at or before the watermark that earlier micro-batches reached;
bronze still keeps it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.times import MICROS_PER_MINUTE, minute_start, utc_date
from ..operators.parsing import parse_messages, to_bronze
from ..session import settings
from ..sources.bus import archive_stream
from .ingest import DEFAULT_DELAY, IngestPaths, ingest_settings, start_silver
from .replay import replay_batches


def _micros(td: dt.timedelta) -> int:
    return int(td / dt.timedelta(microseconds=1))


def stream_max_event_time(
    messages_stream: DataFrame, path: str, checkpoint: str, parse_partitions: int | None = None
) -> None:
    """Track the latest event time of a message stream as a one-row table at ``path``.

    A streaming global ``max`` kept in the state store; each micro-batch
    rewrites the row, so the table always holds the value the watermark is
    derived from. Runs until the stream is caught up.
    """
    if parse_partitions:
        messages_stream = messages_stream.repartition(parse_partitions)
    latest = to_bronze(messages_stream).agg(F.max("event_ts").alias("max_event_ts"))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(path)

    query = (
        latest.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def watermark_from(latest: DataFrame, delay: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """One row: ``watermark`` = max_event_ts - delay (null when no event time was seen)."""
    return latest.agg(
        F.timestamp_micros(F.max(F.unix_micros("max_event_ts")) - F.lit(_micros(delay))).alias("watermark")
    )


def event_time_watermark(
    spark, messages_path: str, work: str, delay=dt.timedelta(minutes=5), parse_partitions: int | None = None
) -> DataFrame:
    """Stream the archived messages and return the watermark the minute stream reaches."""
    path = f"{work}/latest_event_time"
    stream_max_event_time(
        archive_stream(spark, messages_path), path, f"{work}/_checkpoints/latest", parse_partitions
    )
    return watermark_from(spark.read.parquet(path), delay)


def late_drops(messages: DataFrame, work: str, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Messages that the minute stream leaves out when each UTC date of arrival is one micro-batch.

    The minute stream itself runs, over parsed rows below ``work``, and tells in its progress the
    watermark under which it handled each date. The events of that date whose minute ended at or
    before it are the ones it dropped. Each message is parsed once, and only one watermark for each
    date reaches the driver. The closed minutes are in ``work``/silver.
    """
    spark, paths = messages.sparkSession, IngestPaths.under(work)
    wanted = ("partition", "offset", "timestamp")
    rows = parse_messages(messages, *wanted).select(*wanted, "order_id", "store_id", "total_price", "event_ts")
    rows = rows.withColumn("arrival_date", utc_date("timestamp"))
    queries: list[StreamingQuery] = []
    watermarks: list[tuple[str, dt.datetime]] = []

    def start(stream: DataFrame) -> list[StreamingQuery]:
        queries.append(start_silver(stream, paths.silver, paths.silver_checkpoint, delay=delay))
        return queries

    def note(folder: str) -> None:
        # The date's own micro-batch; those without rows only close minutes.
        (progress,) = [p for p in queries[0].recentProgress if p["numInputRows"]][-1:]
        watermarks.append((folder.split("=")[1], dt.datetime.fromisoformat(progress["eventTime"]["watermark"].replace("Z", "+00:00"))))

    with settings(spark, ingest_settings()):
        replay_batches(rows, work, "arrival_date", start, after=note)
    minute = minute_start("event_ts")
    reached = spark.createDataFrame(watermarks, "arrived string, watermark timestamp")
    delivered = spark.read.schema(rows.schema).parquet(os.path.join(work, "landing"))
    late = F.unix_micros("minute_start") + F.lit(MICROS_PER_MINUTE) <= F.unix_micros("watermark")
    dated = delivered.withColumns({"minute_start": minute, "arrived": F.col("arrival_date").cast("string")})
    return dated.join(F.broadcast(reached), "arrived").where(late).select(*wanted, "order_id", "store_id", "total_price", "event_ts", "minute_start", "watermark")
