"""Real streams: file source, availableNow runs, checkpoints and restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brewlake.schema import MESSAGE_SCHEMA
from brewlake.sources import lake
from brewlake.sources.bus import archive_stream
from brewlake.streaming import lateness
from brewlake.streaming.ingest import IngestPaths, run_ingest_until_caught_up
from brewlake.streaming.replay import replay_with_restarts
from brewlake.operators import metrics
from brewlake.operators.metrics import closed_minute_revenue
from brewlake.operators.parsing import parse_messages
from brewlake.plans import messages, streams
from brewlake.plans.tables import order_messages

from . import reference_parser as ref
from .conftest import norm, same_rows

DAY = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _message(offset: int, clock: str, price: float) -> tuple:
    # A made-up order message at the given UTC clock time on DAY.
    t = dt.datetime.combine(DAY.date(), dt.time.fromisoformat(clock), tzinfo=dt.timezone.utc)
    value = {"order_id": f"o{offset}", "store_id": "s1", "product_id": "p1", "unit_price": price,
             "quantity": 1, "total_price": price, "event_time": t.strftime("%Y-%m-%dT%H:%M:%S.%fZ")}
    return (b"s1", json.dumps(value).encode(), "orders", 0, offset, t, 0)


def _run_step(spark, landing, paths, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    queries = run_ingest_until_caught_up(archive_stream(spark, landing), paths)
    silver_query = queries[-1]
    dropped = sum(
        op["numRowsDroppedByWatermark"] for p in silver_query.recentProgress for op in p["stateOperators"]
    )
    minutes = {(norm(r.minute_start).time().isoformat(), r.revenue) for r in lake.silver_scan(spark, paths.silver).collect()}
    return minutes, dropped


def test_watermark_script_with_restarts(spark, scratch_dir):
    landing, paths = os.path.join(scratch_dir, "landing"), IngestPaths.under(scratch_dir)
    steps = [
        [_message(0, "10:00:10", 2.5), _message(1, "10:00:50", 3.0), _message(2, "10:01:00", 3.8)],
        [_message(3, "10:06:30", 4.2)],
        [_message(4, "10:00:30", 7.6), _message(5, "10:01:10", 5.0)],
        [_message(6, "10:07:00", 6.0)],
    ]
    expected_after = [set(), {("10:00:00", 5.5)}, {("10:00:00", 5.5)}, {("10:00:00", 5.5), ("10:01:00", 8.8)}]
    # Only the 10:00:30 event of step 3 comes after its minute closed.
    expected_drops = [0, 0, 1, 0]
    for rows, expected, drops in zip(steps, expected_after, expected_drops):
        assert _run_step(spark, landing, paths, rows) == (expected, drops)
    bronze = lake.bronze_scan(spark, paths.bronze)
    assert bronze.count() == 7
    assert round(bronze.agg(F.sum("total_price")).first()[0], 2) == 32.1
    # Step 1 left only zero-row silver files: the auto minute source must fall back.
    assert lake.silver_scan(spark, paths.silver).count() == 2


def test_restart_without_new_messages_adds_nothing(spark, sf0001, scratch_dir):
    paths = IngestPaths.under(scratch_dir)
    source = os.path.join(sf0001, "order_messages.parquet")
    for _ in range(2):
        run_ingest_until_caught_up(archive_stream(spark, source), paths)
    expected = [ref.parse_message(m["value"]) for m in pq.read_table(source).to_pylist()]
    same_rows(lake.bronze_scan(spark, paths.bronze).collect(), expected)


def test_bronze_scan_ignores_uncommitted_files(spark, sf0001, scratch_dir):
    paths = IngestPaths.under(scratch_dir)
    run_ingest_until_caught_up(archive_stream(spark, os.path.join(sf0001, "order_messages.parquet")), paths, silver=False)
    committed = lake.bronze_scan(spark, paths.bronze).count()
    # A leftover data file of a failed attempt, made up for the test.
    stray = lake.bronze_scan(spark, paths.bronze).limit(5).withColumn("event_date", F.lit(None).cast("date"))
    stray.write.mode("append").parquet(os.path.join(scratch_dir, "stray"))
    for name in os.listdir(os.path.join(scratch_dir, "stray")):
        if name.endswith(".parquet"):
            os.link(os.path.join(scratch_dir, "stray", name), os.path.join(paths.bronze, "leftover-" + name))
    assert lake.bronze_scan(spark, paths.bronze).count() == committed == 1100


def test_sliced_replay_equals_single_run(spark, sf0001, scratch_dir):
    single = streams.ingest_orders(spark, sf0001).collect()
    paths = IngestPaths.under(os.path.join(scratch_dir, "sliced"))
    messages_df = spark.read.schema(MESSAGE_SCHEMA).parquet(os.path.join(sf0001, "order_messages.parquet"))
    assert replay_with_restarts(messages_df, os.path.join(scratch_dir, "landing"), paths, slices=3) == 3
    same_rows(lake.bronze_scan(spark, paths.bronze).collect(), single)
    silver = lake.silver_scan(spark, paths.silver).collect()
    starts = [r.minute_start for r in silver]
    assert len(starts) == len(set(starts))


def test_silver_equals_closed_minutes_of_one_trigger(spark, sf0001):
    """Everything in one trigger: silver is every minute closed by max(event_ts) - 5 minutes."""
    parsed = messages.parse_messages(spark, sf0001).where(F.col("event_ts").isNotNull())
    same_rows(streams.silver_minute_stream(spark, sf0001).collect(), closed_minute_revenue(parsed).collect())


def test_watermark_is_latest_event_minus_delay(spark, sf0001):
    rows = [ref.parse_message(m["value"])[7] for m in pq.read_table(os.path.join(sf0001, "order_messages.parquet")).to_pylist()]
    latest = max(t for t in rows if t is not None)
    got = streams.event_time_watermark(spark, sf0001).collect()
    assert [norm(r.watermark) for r in got] == [latest - dt.timedelta(minutes=5)]


def test_late_drops_are_what_silver_lacks(spark, sf0001, scratch_dir):
    """In every closed minute, the stream's revenue and that of the listed events add up to all revenue."""
    archive = order_messages(spark, sf0001)
    dropped = lateness.late_drops(archive, scratch_dir).collect()
    cents = lambda price: round((price or 0) * 100)
    streamed = Counter()
    closed = lake.silver_scan(spark, IngestPaths.under(scratch_dir).silver).collect()
    for r in closed:
        streamed[r.minute_start] += cents(r.revenue)
    for r in dropped:
        streamed[r.minute_start] += cents(r.total_price)
        assert r.minute_start + dt.timedelta(minutes=1) <= r.watermark
    table = pq.read_table(os.path.join(sf0001, "order_messages.parquet")).to_pylist()
    parsed = parse_messages(archive, "partition", "offset").where("event_ts is not null").collect()
    every = Counter()
    for r in parsed:
        every[r.event_ts.replace(second=0, microsecond=0)] += cents(r.total_price)
    minutes = {r.minute_start for r in closed} | {r.minute_start for r in dropped}
    assert {m: streamed[m] for m in minutes} == {m: every[m] for m in minutes}
    assert 0 < len(dropped) < len(table) and len({(r.partition, r.offset) for r in dropped}) == len(dropped)


def test_late_drops_of_known_dates(spark, scratch_dir):
    # Made-up messages: the second date brings one event of a minute that closed before, and one of an open minute.
    rows = [_message(0, "10:00:10", 2.5), _message(1, "10:20:00", 3.0)]
    late, open_still = _message(2, "10:00:30", 7.0), _message(3, "10:15:20", 5.0)
    rows += [(*m[:5], DAY + dt.timedelta(days=1), 0) for m in (late, open_still)]
    found = lateness.late_drops(spark.createDataFrame(rows, MESSAGE_SCHEMA), scratch_dir).collect()
    assert [(r.offset, norm(r.watermark).time()) for r in found] == [(2, dt.time(10, 15))]
    empty = lateness.late_drops(spark.createDataFrame([], MESSAGE_SCHEMA), os.path.join(scratch_dir, "none"))
    assert empty.count() == 0


def test_ingest_silver_equals_silver_alone(spark, sf0001):
    """Silver fed from committed bronze equals silver parsing the messages itself."""
    both = streams.run_archive_ingest(spark, sf0001)
    alone = streams.run_archive_ingest(spark, sf0001, bronze=False)
    same_rows(lake.silver_scan(spark, both.silver).collect(), lake.silver_scan(spark, alone.silver).collect())


def test_withheld_minutes_brute_force(spark, sf0001):
    paths = streams.run_archive_ingest(spark, sf0001)
    bronze = {}
    for r in lake.bronze_scan(spark, paths.bronze).where(F.col("event_ts").isNotNull()).collect():
        start = norm(r.event_ts).replace(second=0, microsecond=0)
        bronze.setdefault(start, []).append(r.total_price)
    silver = {norm(r.minute_start): r.revenue for r in lake.silver_scan(spark, paths.silver).collect()}
    expected = set()
    for start in set(bronze) | set(silver):
        prices = [round(p * 100) for p in bronze.get(start, []) if p is not None]
        b = sum(prices) if prices else None
        s = None if silver.get(start) is None else round(silver[start] * 100)
        if (b or 0) != (s or 0):
            expected.add(start)
    got = {norm(r.minute_start) for r in metrics.withheld_minutes(
        lake.bronze_scan(spark, paths.bronze), lake.silver_scan(spark, paths.silver)).collect()}
    assert got == expected and expected


def test_ingest_over_odd_messages_matches_brute_force(spark, odd_dir):
    paths = streams.run_archive_ingest(spark, odd_dir)
    expected = [ref.parse_message(m["value"]) for m in pq.read_table(os.path.join(odd_dir, "order_messages.parquet")).to_pylist()]
    same_rows(lake.bronze_scan(spark, paths.bronze).collect(), expected)


def test_replay_resumes_after_a_driver_restart(spark, sf0001, scratch_dir):
    """Running the whole replay again on the same folders delivers nothing twice."""
    messages_df = spark.read.schema(MESSAGE_SCHEMA).parquet(os.path.join(sf0001, "order_messages.parquet"))
    landing, paths = os.path.join(scratch_dir, "landing"), IngestPaths.under(os.path.join(scratch_dir, "ingest"))
    replay_with_restarts(messages_df, landing, paths, slices=2)
    first = lake.bronze_scan(spark, paths.bronze).count()
    replay_with_restarts(messages_df, landing, paths, slices=2)
    assert lake.bronze_scan(spark, paths.bronze).count() == first == 1100


def _feed_files(spark, sf001, landing, delay):
    """The events order feed as messages, split into three files by day, late orders delayed."""
    from brewlake.functions.messages import encode_order_json, encode_store_key
    from brewlake.operators.events_feed import order_feed

    feed = order_feed(spark.read.parquet(os.path.join(sf001, "events.parquet")))
    late = (F.col("order_id").cast("long") % 50) == 0
    file_of = F.least(
        F.lit(2), F.floor((F.dayofmonth("event_ts") - 1) / 10) + F.when(late, F.lit(delay)).otherwise(F.lit(0))
    )
    framed = feed.select(
        encode_store_key().alias("key"), encode_order_json().alias("value"), file_of.cast("int").alias("file")
    )
    meta = [F.lit("orders").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")]
    folders = []
    for i in range(3):
        folder = os.path.join(landing, f"file-{i}")
        framed.where(F.col("file") == i).select("key", "value", *meta).coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _silver_run(spark, source, paths, max_files):
    queries = run_ingest_until_caught_up(archive_stream(spark, source, max_files), paths, bronze=False)
    return sum(op["numRowsDroppedByWatermark"] for p in queries[0].recentProgress for op in p["stateOperators"])


@pytest.mark.parametrize("delay,restart,drops,rows", [(1, False, 0, 8960), (2, False, 67, 8904), (1, True, 134, 8850)])
def test_feed_replay_drops_match_measured_values(spark, sf001, scratch_dir, delay, restart, drops, rows):
    folders = _feed_files(spark, sf001, os.path.join(scratch_dir, "landing"), delay)
    paths = IngestPaths.under(os.path.join(scratch_dir, "ingest"))
    glob_all = os.path.join(scratch_dir, "landing", "file-*")
    if restart:
        dropped = 0
        staged = os.path.join(scratch_dir, "staged")
        for folder in folders:
            os.makedirs(staged, exist_ok=True)
            for name in sorted(os.listdir(folder)):
                if name.endswith(".parquet"):
                    os.link(os.path.join(folder, name), os.path.join(staged, os.path.basename(folder) + name))
            dropped += _silver_run(spark, staged, paths, 1)
    else:
        dropped = _silver_run(spark, glob_all, paths, 1)
    assert dropped == drops
    assert lake.silver_scan(spark, paths.silver).count() == rows


def test_bronze_files_per_batch_bounds_the_file_count(spark, sf0001, scratch_dir):
    import glob as globmod

    paths = IngestPaths.under(scratch_dir)
    source = os.path.join(sf0001, "order_messages.parquet")
    run_ingest_until_caught_up(archive_stream(spark, source), paths, silver=False, parse_partitions=8, files_per_batch=2)
    per_date = Counter(os.path.basename(os.path.dirname(f)) for f in globmod.glob(os.path.join(paths.bronze, "*", "*.parquet")))
    assert max(per_date.values()) <= 2
    assert lake.bronze_scan(spark, paths.bronze).count() == 1100


def test_continuous_ingest_feeds_both_sinks(spark, sf0001, scratch_dir):
    import time

    from brewlake.streaming.ingest import ingest_settings, start_ingest

    saved = {k: spark.conf.get(k) for k in ingest_settings()}
    paths = IngestPaths.under(scratch_dir)
    source = os.path.join(sf0001, "order_messages.parquet")
    queries = start_ingest(archive_stream(spark, source), paths, processing_time="1 second")
    try:
        expected = closed_minute_revenue(messages.parse_messages(spark, sf0001)).count()
        deadline = time.time() + 120
        while time.time() < deadline:
            for q in queries:
                q.processAllAvailable()
            if lake.silver_scan(spark, paths.silver).count() == expected:
                break
            time.sleep(1)
        assert lake.bronze_scan(spark, paths.bronze).count() == 1100
        assert lake.silver_scan(spark, paths.silver).count() == expected
        assert all(q.isActive for q in queries)
    finally:
        for q in queries:
            q.stop()
        for key, value in saved.items():
            spark.conf.set(key, value)
