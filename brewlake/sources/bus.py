"""Order message sources and sinks.

Production reads the ``orders`` topic of a Kafka broker. The same ingest also
accepts an archive of the topic written as Parquet files with the Kafka source
schema (key, value, topic, partition, offset, timestamp, timestampType), which
is how a topic dump is replayed for backfills and tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.messages import encode_order_json, encode_store_key
from ..schema import MESSAGE_SCHEMA

_GLOB_CHARS = set("*?[{")


def exact_glob(path: str) -> str:
    """A glob pattern matching exactly ``path``.

    A file stream source needs a directory or a glob; wrapping the last
    character in brackets lets it follow a single archive file as well.
    """
    path = path.rstrip("/")
    if any(c in _GLOB_CHARS for c in path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


# By default a file stream ignores files much older than the newest one it has seen. Archived
# files may arrive in any order of age, so no age is too old.
ANY_AGE = {"maxFileAge": "36500d"}


def archive_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of archived messages under ``path`` (a folder, file or glob)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(exact_glob(path))


def archive_batch(spark: SparkSession, path: str) -> DataFrame:
    """The archived messages under ``path`` as a batch DataFrame."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def kafka_stream(
    spark: SparkSession,
    bootstrap: str = "localhost:9092",
    topic: str = "orders",
    starting_offsets: str = "latest",
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to ``topic``; a new query starts at ``starting_offsets``.

    Needs the ``spark-sql-kafka-0-10`` connector matching the Spark build on
    the classpath. ``min_partitions`` splits large Kafka partitions over more
    tasks; ``max_offsets_per_trigger`` bounds a micro-batch after downtime.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def order_messages(orders: DataFrame) -> DataFrame:
    """(key, value) message frames for bronze rows: key is the store id, value compact JSON."""
    return orders.select(encode_store_key("store_id").alias("key"), encode_order_json().alias("value"))


def publish_to_kafka(
    frames: DataFrame, bootstrap: str = "localhost:9092", topic: str = "orders", linger_ms: int = 50
) -> None:
    """Write (key, value) frames to ``topic``.

    Kafka's default partitioner hashes the key, so every message of one store
    lands on the same partition.
    """
    (
        frames.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("kafka.linger.ms", linger_ms)
        .option("topic", topic)
        .save()
    )
