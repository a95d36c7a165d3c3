"""Minute streams, backlog, compaction and snapshots under stops, wrong clocks and late events."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from brewlake.operators import monitoring
from brewlake.operators.parsing import parse_messages, to_bronze
from brewlake.plans import jobs, operations
from brewlake.schema import MESSAGE_SCHEMA
from brewlake.session import settings
from brewlake.sources import lake, lookup
from brewlake.sources.bus import archive_stream
from brewlake.sources.compaction import compact, compacted_scan
from brewlake.sources.snapshots import open_snapshot, publish_snapshot
from brewlake.streaming import backlog, minutes
from brewlake.streaming.backlog import BACKLOG_SCHEMA, in_batches, ingest_backlog
from brewlake.streaming.ingest import IngestPaths, ingest_settings, run_ingest_until_caught_up
from brewlake.streaming.replay import replay_batches

from . import reference_parser as ref
from .conftest import norm, same_rows

DAY = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
MINUTE = dt.timedelta(minutes=1)


def made_up_messages() -> list[tuple]:
    """Four days of orders made up for the tests: late, far ahead, repeated, unpriced and malformed ones among them."""
    draw, rows = random.Random(6), []
    for offset in range(240):
        arrival = DAY + dt.timedelta(days=offset // 60, hours=8, minutes=offset % 60 * 2, seconds=draw.randint(0, 59))
        event = arrival - dt.timedelta(seconds=draw.choice([1, 1, 1, 20, 400, 100_000]))
        if offset % 50 == 20:
            event = arrival + dt.timedelta(days=2)
        order = {"order_id": f"o{offset}", "store_id": "s", "total_price": None if offset % 17 == 0 else offset / 4, "event_time": event.isoformat()}
        value = b"{broken" if offset % 40 == 7 else json.dumps(order).encode()
        if offset % 9 == 4:
            value = rows[-3][1]
        rows.append((b"s" if offset % 5 else None, value, "orders", offset % 3, offset, arrival, 0))
    # The same bytes again on the last day, a minute later.
    rows.append((*rows[-1][:4], 240, rows[-1][5] + MINUTE, 0))
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_messages()


@pytest.fixture(scope="module")
def archive(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(3)


def start_of(event: dt.datetime) -> dt.datetime:
    return event.replace(second=0, microsecond=0)


def kept_messages(rows) -> tuple[dict, list, dt.datetime]:
    """Minutes with the messages they keep, the quarantined offsets, and the last watermark, day by day."""
    days = defaultdict(list)
    for row in rows:
        days[row[5].date()].append((row, ref.parse_message(row[1])))
    watermark, latest, kept, quarantined = dt.datetime.min, dt.datetime.min, defaultdict(list), []
    for _, messages in sorted(days.items()):
        for row, order in messages:
            event = order[7]
            if event is None:
                continue
            if event > row[5].replace(tzinfo=None) + dt.timedelta(hours=1):
                quarantined.append(row[4])
                continue
            latest = max(latest, event)
            if start_of(event) + MINUTE > watermark:
                kept[start_of(event)].append((row[0], row[1], order[5]))
        watermark = latest - 5 * MINUTE
    return kept, quarantined, watermark


def revenue(prices) -> float | None:
    cents = [round(p * 100) for p in prices if p is not None]
    return sum(cents) / 100 if cents else None


@pytest.mark.parametrize("distinct", [False, True])
def test_guarded_and_live_minutes_across_a_stop(spark, scratch_dir, archive, rows, distinct):
    paths = minutes.MinutePaths.under(scratch_dir)
    parsed = minutes.message_rows(archive)

    class Stop(Exception):
        pass

    def stop_after_the_second(folder):
        if folder.endswith("-02"):
            raise Stop

    start = lambda stream: minutes.start_guarded_minutes(stream, paths, distinct_messages=distinct)
    with settings(spark, ingest_settings()):
        with pytest.raises(Stop):
            replay_batches(parsed, scratch_dir, minutes.ARRIVAL_DATE, start, after=stop_after_the_second)
        replay_batches(parsed, scratch_dir, minutes.ARRIVAL_DATE, start)
    kept, quarantined, watermark = kept_messages(rows)
    expected = {m: revenue([p for *_, p in (set(k) if distinct else k)]) for m, k in kept.items()}
    closed = {m for m in expected if m + MINUTE <= watermark}
    assert 0 < len(closed) < len(expected) and len(quarantined) > 3
    same_rows(lake.silver_scan(spark, paths.minutes).collect(), [(m, m + MINUTE, expected[m]) for m in closed])
    same_rows(minutes.live_minutes(spark, paths).collect(), [(m, m + MINUTE, r, m in closed) for m, r in expected.items()])
    assert sorted(r.offset for r in spark.read.parquet(paths.quarantine).collect()) == quarantined


def test_quarantined_messages_change_no_minute(spark, scratch_dir, archive, rows):
    found, (_, quarantined, _) = [], kept_messages(rows)
    for name, messages in (("all", archive), ("good", archive.where(~F.col("offset").isin(quarantined)))):
        root = os.path.join(scratch_dir, name)
        paths = minutes.MinutePaths.under(root)
        with settings(spark, ingest_settings()):
            replay_batches(minutes.message_rows(messages), root, minutes.ARRIVAL_DATE, lambda s: minutes.start_guarded_minutes(s, paths))
        found.append(lake.silver_scan(spark, paths.minutes).collect())
    same_rows(*found)


def test_corrected_minutes_across_a_stop(spark, scratch_dir, archive, rows):
    log, checkpoint = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "checkpoint")
    parsed = minutes.message_rows(archive)

    def stop(folder):
        if folder.endswith("-02"):
            raise KeyError

    start = lambda stream: [minutes.start_corrected_minutes(stream, log, checkpoint)]
    with settings(spark, ingest_settings()):
        with pytest.raises(KeyError):
            replay_batches(parsed, scratch_dir, minutes.ARRIVAL_DATE, start, after=stop)
        replay_batches(parsed, scratch_dir, minutes.ARRIVAL_DATE, start)
    touched = defaultdict(lambda: defaultdict(list))
    for row in rows:
        order = ref.parse_message(row[1])
        if order[7] is not None:
            touched[start_of(order[7])][row[5].date()].append(order[5])
    expected = []
    for minute, days in touched.items():
        first = days[min(days)]
        expected.append((minute, minute + MINUTE, revenue(sum(days.values(), [])), revenue(first), len(days)))
    assert max(e[4] for e in expected) > 1
    same_rows(minutes.corrected_minutes(spark, log).collect(), expected)


def test_batches_follow_arrival_and_the_limit(spark, scratch_dir, archive):
    # Most messages share one arrival time.
    tied = archive.withColumn("timestamp", F.greatest("timestamp", F.lit(DAY + dt.timedelta(days=2))))
    found = in_batches(tied, 32, os.path.join(scratch_dir, "sorted")).collect()
    sizes = Counter(r.batch for r in found)
    assert set(sizes) == set(range(8)) and max(sizes.values()) == 32 and sum(sizes.values()) == 241
    in_order = [r.timestamp for r in sorted(found, key=lambda r: (r.batch, r.timestamp))]
    assert in_order == sorted(in_order)
    assert in_batches(archive.limit(0), 5, os.path.join(scratch_dir, "none")).count() == 0
    with pytest.raises(ValueError):
        in_batches(archive, 0, scratch_dir)


def test_backlog_is_sorted_in_parts_of_limited_size(spark, scratch_dir, archive, monkeypatch):
    monkeypatch.setattr(backlog, "PART_MESSAGES", 5)
    work = os.path.join(scratch_dir, "sorted")
    found = in_batches(archive, 32, work).collect()
    assert max(Counter(r.batch for r in found).values()) == 32
    in_order = [r.timestamp for r in sorted(found, key=lambda r: (r.batch, r.timestamp))]
    assert in_order == sorted(in_order)
    parts = spark.read.parquet(work).groupBy(F.input_file_name()).count().collect()
    assert len(parts) > 30 and max(r["count"] for r in parts) < 25


def test_replay_keeps_no_more_state_partitions_than_cores(spark, scratch_dir, archive):
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    start = lambda stream: [minutes.start_corrected_minutes(stream, os.path.join(scratch_dir, "log"), checkpoint)]
    cores = spark.sparkContext.defaultParallelism
    with settings(spark, ingest_settings() | {"spark.sql.shuffle.partitions": str(cores + 5)}):
        replay_batches(minutes.message_rows(archive.limit(5)), scratch_dir, minutes.ARRIVAL_DATE, start)
    assert len([n for n in os.listdir(os.path.join(checkpoint, "state", "0")) if n.isdigit()]) == cores


def test_backlog_resumes_after_a_stop(spark, scratch_dir, archive, rows, monkeypatch):
    from brewlake.streaming import backlog

    moves, move = [], backlog.folders.move

    def failing_move(*args):
        if len(moves) == 3:
            moves.append(None)
            raise OSError("stopped")
        moves.append(args)
        move(*args)

    monkeypatch.setattr(backlog.folders, "move", failing_move)
    with pytest.raises(OSError):
        ingest_backlog(archive, scratch_dir, 50)
    paths = ingest_backlog(archive, scratch_dir, 50)
    found = spark.read.schema(BACKLOG_SCHEMA).parquet(paths.bronze).collect()
    assert max(Counter(r.batch for r in found).values()) <= 50 and len({r.batch for r in found}) == 5
    same_rows([r[:10] for r in found], [(r[3], r[4], *ref.parse_message(r[1])) for r in rows])
    same_rows(lake.bronze_scan(spark, paths.bronze).collect(), [ref.parse_message(r[1]) for r in rows])
    starts = [r.minute_start for r in lake.silver_scan(spark, paths.silver).collect()]
    assert starts and len(starts) == len(set(starts))


def data_files(folder: str) -> list[str]:
    return glob.glob(os.path.join(folder, "**", "*.parquet"), recursive=True)


def test_compaction_between_runs_of_the_ingest(spark, scratch_dir, archive, rows, monkeypatch):
    paths, compacted, landing = IngestPaths.under(scratch_dir), os.path.join(scratch_dir, "compacted"), os.path.join(scratch_dir, "landing")
    order = lambda r: ref.parse_message(r[1])

    def ingest(low, high):
        archive.where(F.col("offset").between(low, high - 1)).coalesce(1).write.mode("append").parquet(landing)
        run_ingest_until_caught_up(archive_stream(spark, landing), paths, silver=False)

    for low in range(0, 120, 20):
        ingest(low, low + 20)
    same_rows(compacted_scan(spark, paths.bronze, compacted).collect(), [order(r) for r in rows[:120]])
    first = compact(spark, paths.bronze, compacted)
    early_reader = compacted_scan(spark, paths.bronze, compacted)
    assert len(data_files(f"{first}/rows")) < len(data_files(paths.bronze)) / 2
    same_rows(early_reader.collect(), [order(r) for r in rows[:120]])
    ingest(120, 241)
    same_rows(compacted_scan(spark, paths.bronze, compacted).collect(), [order(r) for r in rows])

    # A compaction that breaks off before its last step.
    from brewlake.sources import folders

    with monkeypatch.context() as patch:
        patch.setattr(folders, "move", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            compact(spark, paths.bronze, compacted)
    same_rows(compacted_scan(spark, paths.bronze, compacted).collect(), [order(r) for r in rows])
    for _ in range(2):
        last = compact(spark, paths.bronze, compacted)
        same_rows(compacted_scan(spark, paths.bronze, compacted).collect(), [order(r) for r in rows])
    assert last.endswith("version-00000003")
    # The history that a reader opened before is still whole, and dates still select folders.
    assert early_reader.count() == 120
    one_day = compacted_scan(spark, paths.bronze, compacted, with_event_date=True).where("event_date = '2025-03-02'")
    assert "PartitionFilters: [isnotnull(event_date" in one_day._jdf.queryExecution().toString()


def test_compacted_files_follow_the_data(spark, scratch_dir):
    # One date with much data, and as many rows without a date.
    rows = spark.range(200_000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("value"), F.when(F.col("id") % 2 == 0, F.lit(DAY)).alias("time")
    )
    value = F.concat(F.lit('{"order_id":"'), "value", F.lit('","event_time":"'), F.coalesce(F.lit("2025-03-01T08:00:00Z"), "value"), F.lit('"}'))
    broken = F.when(F.col("time").isNull(), F.concat(F.lit('{"order_id":"'), "value", F.lit('"}'))).otherwise(value)
    messages = rows.select(F.lit(None).cast("binary").alias("key"), broken.cast("binary").alias("value"), F.lit("orders").alias("topic"), F.lit(0).alias("partition"),
                           F.lit(0).cast("long").alias("offset"), F.lit(DAY).alias("timestamp"), F.lit(0).alias("timestampType"))
    landing, paths = os.path.join(scratch_dir, "landing"), IngestPaths.under(scratch_dir)
    messages.repartition(16).write.parquet(landing)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}):
        run_ingest_until_caught_up(archive_stream(spark, landing), paths, silver=False)
    per_date = Counter(os.path.basename(os.path.dirname(f)) for f in data_files(paths.bronze))
    assert len(per_date) == 2 and min(per_date.values()) > 4
    spread = compact(spark, paths.bronze, os.path.join(scratch_dir, "small"), file_size="1m")
    whole = compact(spark, paths.bronze, os.path.join(scratch_dir, "large"))
    assert len(data_files(f"{spread}/rows")) > 8 and len(data_files(f"{whole}/rows")) == 2


def test_snapshot_changes_as_a_whole(spark, scratch_dir, archive):
    assert open_snapshot(spark, scratch_dir) == {}
    part = operations.snapshot_tables(archive.where("offset < 100"))
    publish_snapshot(spark, scratch_dir, part)
    reader = open_snapshot(spark, scratch_dir)
    before = {name: table.collect() for name, table in reader.items()}
    assert set(before) == {"orders", "minute_metrics", "daily_kpis"} and len(before["orders"]) == 100

    def fail(_):
        raise OSError("stopped")

    complete = operations.snapshot_tables(archive)
    with pytest.raises(OSError):
        publish_snapshot(spark, scratch_dir, complete | {"daily_kpis": fail})
    for name, table in open_snapshot(spark, scratch_dir).items():
        same_rows(table.collect(), before[name])
    publish_snapshot(spark, scratch_dir, complete)
    same_rows(open_snapshot(spark, scratch_dir)["orders"].collect(), to_bronze(archive).collect())
    for name, table in reader.items():
        same_rows(table.collect(), before[name])


def test_history_of_daily_kpis(spark, scratch_dir, archive, rows):
    path = os.path.join(scratch_dir, "kpis")
    parsed = parse_messages(archive, "timestamp")
    days = sorted({r[5].date() for r in rows})
    # Day by day; the second one twice.
    for day in [*days, days[1]]:
        jobs.add_kpi_arrivals(parsed.where(F.col("timestamp").cast("date") == F.lit(day)), path)
    expected = []
    orders = [(r[5].date(), order[7].date(), order[5]) for r in rows if (order := ref.parse_message(r[1]))[7] is not None]
    for day, date in {o[:2] for o in orders}:
        so_far, added = [o[2] for o in orders if o[0] <= day and o[1] == date], [o[2] for o in orders if o[:2] == (day, date)]
        expected.append((day, date, len(so_far), revenue(so_far), len(added), revenue(added)))
    same_rows(jobs.kpi_history(spark, path).collect(), expected)


def test_losses_under_watermark_delays(spark, archive, rows):
    delays = [0, 5, 60, 3000]
    # Half of the messages share their arrival time with others.
    tied = archive.withColumn("timestamp", F.when(F.col("offset") % 2 == 0, F.date_trunc("hour", "timestamp")).otherwise(F.col("timestamp")))
    parsed = parse_messages(tied, "timestamp").where(~minutes.ahead_of_arrival(dt.timedelta(days=1))).select("timestamp", "event_ts", "total_price")
    orders = [tuple(norm(x) for x in r) for r in parsed.where("event_ts is not null").collect()]
    expected = []
    for delay in delays:
        late = []
        for arrival, event, price in orders:
            before = [e for a, e, _ in orders if a < arrival]
            if before and start_of(event) + MINUTE <= max(before) - delay * MINUTE:
                late.append((start_of(event), price))
        expected.append((delay, len(late), revenue([p for _, p in late]), len({m for m, _ in late})))
    assert expected[0][1] > expected[2][1] > 0
    same_rows(monitoring.delay_losses(parsed, delays).collect(), expected)
    same_rows(monitoring.delay_losses(parsed.limit(0), [5]).collect(), [(5, 0, None, 0)])


def test_orders_are_found_while_most_rows_are_skipped(spark, scratch_dir):
    # Made-up orders on two dates and without one; every id ending in 7 comes twice, in different dates.
    ids = spark.range(300_000).select(F.sha2(F.col("id").cast("string"), 256).alias("order_id"), (F.col("id") % 3).alias("day"))
    again = ids.where(F.col("order_id").endswith("7")).withColumn("day", (F.col("day") + 1) % 3)
    day = F.when(F.col("day") < 2, F.lit(DAY) + F.make_dt_interval(F.col("day").cast("int")))
    orders = ids.union(again).select("order_id", *(F.lit(None).cast(t).alias(c) for c, t in [
        ("store_id", "string"), ("product_id", "string"), ("unit_price", "double"), ("quantity", "int"), ("total_price", "double"), ("event_time", "string")
    ]), day.alias("event_ts"))
    lookup.write_searchable(orders, scratch_dir, row_group_bytes=1 << 20)
    wanted = [r[0] for r in spark.range(12).select(F.sha2((F.col("id") * 20_000).cast("string"), 256)).collect()]
    expected = orders.where(F.col("order_id").isin(wanted)).collect()
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        found = lookup.find_orders(spark, scratch_dir, [*wanted, wanted[0], None, wanted[1].upper(), wanted[2] + " "])
        same_rows(found.collect(), expected)
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        read = scan.metrics().apply("numOutputRows").value()
    assert len(expected) >= 12
    assert read < 330_000 / 5
    assert lookup.find_orders(spark, scratch_dir, [None]).count() == 0


def test_new_fields_from_a_restart_on(spark, scratch_dir):
    # Made-up orders; the new fields also come with the wrong type, in another case and as null.
    extra = [{"tip": 1.5, "note": " é\n"}, {"tip": "2", "channel": 7}, {"Tip": 3, "channel": True, "note": None}, {"tip": 2, "channel": "app", "note": ""}]
    expected = [(None, None, None)] * 4 + [(1.5, None, " é\n"), (None, "7", None), (None, None, None), (2.0, "app", "")]
    rows = [(b"s", json.dumps({"order_id": str(i), **extra[i % 4]}).encode(), "orders", 0, i, DAY, 0) for i in range(8)]
    landing, paths = os.path.join(scratch_dir, "landing"), IngestPaths.under(scratch_dir)
    for part, fields in ((rows[:4], {}), (rows[4:], {"extra": operations.NEW_FIELDS})):
        before = set(data_files(paths.bronze))
        spark.createDataFrame(part, MESSAGE_SCHEMA).write.mode("append").parquet(landing)
        run_ingest_until_caught_up(archive_stream(spark, landing), paths, silver=False, **fields)
        assert before <= set(data_files(paths.bronze))
    found = lake.bronze_scan(spark, paths.bronze, extra=operations.NEW_FIELDS).orderBy("order_id").collect()
    assert [tuple(r)[8:] for r in found] == expected
    same_rows(lake.bronze_scan(spark, paths.bronze).collect(), [ref.parse_message(r[1]) for r in rows])
