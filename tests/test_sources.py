"""Message sources: archive paths and the broker source's requirements."""

from __future__ import annotations

import os

from brewlake.sources.bus import archive_stream, exact_glob, kafka_stream


def test_exact_glob_matches_only_the_given_path():
    assert exact_glob("/data/order_messages.parquet") == "/data/order_messages.parque[t]"
    assert exact_glob("/data/archive/") == "/data/archiv[e]"
    assert exact_glob("/data/archive/slice-*") == "/data/archive/slice-*"


def test_archive_stream_follows_a_single_file_and_a_folder(spark, sf0001, scratch_dir):
    source = os.path.join(sf0001, "order_messages.parquet")
    spark.read.parquet(source).write.parquet(os.path.join(scratch_dir, "folder"))
    for path in (source, os.path.join(scratch_dir, "folder")):
        stream = archive_stream(spark, path)
        assert stream.isStreaming
        query = (
            stream.writeStream.format("noop")
            .option("checkpointLocation", os.path.join(scratch_dir, "cp-" + os.path.basename(path)))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        assert sum(p["numInputRows"] for p in query.recentProgress) == 1100


def test_broker_source_needs_the_kafka_connector(spark):
    try:
        stream = kafka_stream(spark, "localhost:9092", "orders", min_partitions=16, max_offsets_per_trigger=1000)
    except Exception as err:
        assert "kafka" in str(err).lower()
    else:
        assert stream.isStreaming
