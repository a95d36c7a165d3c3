"""Minute revenue that stands up to wrong clocks, redeliveries and late events.

Parsed messages (``message_rows``) feed three kinds of minute series:

* guarded: events dated far ahead of their arrival go to a quarantine table before they can move
  the watermark, so one wrong clock doesn't close every minute before it;
* live: as guarded, with byte-identical messages counted once, and with the minutes still open, read from
  the stream's own state;
* corrected: no event is too late; every batch that touches a minute appends a new version of it.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.money import cents, cents_sum
from ..functions.times import utc_date
from ..operators.parsing import parse_messages
from ..schema import MINUTE_COLUMNS
from ..sources import folders, lake
from .ingest import DEFAULT_DELAY, DEFAULT_WINDOW

ARRIVAL_DATE = "arrival_date"
HORIZON = dt.timedelta(hours=1)
VERSION = "batch"


@dataclass(frozen=True)
class MinutePaths:
    """Tables and checkpoints of one minute stream."""

    minutes: str
    quarantine: str
    minutes_checkpoint: str
    quarantine_checkpoint: str

    @classmethod
    def under(cls, root: str) -> "MinutePaths":
        return cls(
            minutes=os.path.join(root, "minutes"),
            quarantine=os.path.join(root, "quarantine"),
            minutes_checkpoint=os.path.join(root, "_checkpoints", "minutes"),
            quarantine_checkpoint=os.path.join(root, "_checkpoints", "quarantine"),
        )


def message_rows(messages: DataFrame) -> DataFrame:
    """Parsed orders with their position, arrival time and date, and ``message``, a digest of key and value.

    Equal digests mean byte-identical messages; a null key or value differs from an empty one.
    """
    part = lambda c: F.coalesce(F.sha2(c, 256), F.lit("null"))
    kept = messages.select("partition", "offset", "timestamp", "value", F.sha2(F.concat(part("key"), part("value")).cast("binary"), 256).alias("message"))
    return parse_messages(kept, "partition", "offset", "timestamp", "message").withColumn(ARRIVAL_DATE, utc_date("timestamp"))


def ahead_of_arrival(horizon: dt.timedelta = HORIZON) -> Column:
    """The event lies more than ``horizon`` after the arrival of its message; false without an event time."""
    most = F.unix_micros("timestamp") + F.lit(int(horizon / dt.timedelta(microseconds=1)))
    return F.coalesce(F.unix_micros("event_ts") > most, F.lit(False))


def start_guarded_minutes(
    rows: DataFrame,
    paths: MinutePaths,
    horizon: dt.timedelta = HORIZON,
    delay: str = DEFAULT_DELAY,
    window: str = DEFAULT_WINDOW,
    distinct_messages: bool = False,
) -> list[StreamingQuery]:
    """Start the quarantine and the minute query over a stream of ``message_rows``.

    Each writes its table exactly once, also across restarts on the same checkpoints. With
    ``distinct_messages``, messages with the same bytes count once while their minute is open; the
    state for that is dropped when the minute closes, as later copies are late anyway.
    """
    ahead = ahead_of_arrival(horizon)
    quarantine = (
        rows.where(ahead).writeStream.format("parquet").option("path", paths.quarantine)
        .option("checkpointLocation", paths.quarantine_checkpoint).outputMode("append").start()
    )
    good = rows.where(~ahead & F.col("event_ts").isNotNull()).withWatermark("event_ts", delay)
    if distinct_messages:
        good = good.select(F.window("event_ts", window).alias("window"), "message", "total_price").dropDuplicates(["window", "message"])
        grouped = good.groupBy("window")
    else:
        grouped = good.groupBy(F.window("event_ts", window))
    minutes = grouped.agg(F.sum(cents("total_price")).alias("revenue")).select(
        F.col("window.start").alias("minute_start"), F.col("window.end").alias("minute_end"), F.col("revenue").cast("double").alias("revenue")
    )
    closed = (
        minutes.writeStream.format("parquet").option("path", paths.minutes)
        .option("checkpointLocation", paths.minutes_checkpoint).outputMode("append").start()
    )
    return [quarantine, closed]


def open_minutes(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Revenue so far of the minutes that a minute stream has not closed, from its last committed state.

    Reading changes nothing in the stream, which may be running.
    """
    operators = spark.read.format("state-metadata").load(checkpoint)
    sums = operators.where("operatorName = 'stateStoreSave'").agg(F.max("operatorId")).first()[0]
    state = spark.read.format("statestore").option("operatorId", sums).load(checkpoint)
    # Spark keeps a decimal sum together with whether it has met no value yet.
    total, none = (F.col("value").getField(name) for name in state.schema["value"].dataType.names)
    window = F.col("key").getField(state.schema["key"].dataType.names[0])
    return state.select(
        window["start"].alias("minute_start"), window["end"].alias("minute_end"), F.when(~none, total).cast("double").alias("revenue")
    )


def live_minutes(spark: SparkSession, paths: MinutePaths) -> DataFrame:
    """All minutes up to the newest orders; ``closed`` tells those that will not change any more."""
    closed = lake.silver_scan(spark, paths.minutes).withColumn("closed", F.lit(True))
    return closed.unionByName(open_minutes(spark, paths.minutes_checkpoint).withColumn("closed", F.lit(False)))


def start_corrected_minutes(rows: DataFrame, log: str, checkpoint: str, window: str = DEFAULT_WINDOW) -> StreamingQuery:
    """Append a new version of every minute that a micro-batch touches to ``log``.

    The state holds one sum for each minute that ever had an event. A batch has its own folder, which
    a repetition after a stop writes again with the same rows, so no version is added twice.
    """
    minutes = rows.where(F.col("event_ts").isNotNull()).groupBy(F.window("event_ts", window)).agg(cents_sum("total_price").alias("revenue"))
    minutes = minutes.select(F.col("window.start").alias("minute_start"), F.col("window.end").alias("minute_end"), "revenue")

    def append(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(log, f"{VERSION}={number}"))

    return minutes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append).start()


def corrected_minutes(spark: SparkSession, log: str) -> DataFrame:
    """The newest version of every minute, its first revenue, and how many versions there are."""
    folders.make(spark, log)
    versions = spark.read.schema(f"minute_start timestamp, minute_end timestamp, revenue double, {VERSION} long").parquet(log)
    version = F.struct(VERSION, "revenue")
    return versions.groupBy(*MINUTE_COLUMNS[:2]).agg(F.max(version).alias("newest"), F.min(version).alias("first"), F.count("*").alias("versions")).select(
        *MINUTE_COLUMNS[:2], F.col("newest.revenue").alias("revenue"), F.col("first.revenue").alias("first_revenue"), "versions"
    )
