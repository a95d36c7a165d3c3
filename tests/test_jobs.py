"""Gold KPIs, the minute-source choice, the snapshot and the CSV reports."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from brewlake.operators import metrics
from brewlake.plans import jobs
from brewlake.schema import BRONZE_SCHEMA, MESSAGE_SCHEMA
from brewlake.sources import lake
from brewlake.sources.bus import archive_stream
from brewlake.streaming.ingest import IngestPaths, run_ingest_until_caught_up

from .conftest import norm


def _ts(text):
    return None if text is None else dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


@pytest.fixture()
def edge_orders(spark):
    # Made-up bronze rows on day boundaries: (order_id, event_ts, total_price).
    rows = [
        ("a", "2025-03-01T00:00:00", 2.5),
        ("a", "2025-03-01T00:00:00", 2.5),
        ("b", "2025-03-01T00:00:59.999999", 3.8),
        ("c", "2025-03-01T00:01:00", None),
        ("d", "2025-03-01T23:59:59.999999", 4.2),
        ("e", "2025-03-02T00:00:00", 3.0),
        ("f", None, 7.6),
    ]
    data = [(o, "s", "p", None, 1, price, t, _ts(t)) for o, t, price in rows]
    return spark.createDataFrame(data, BRONZE_SCHEMA)


def test_daily_kpis_on_day_boundaries(spark, edge_orders, scratch_dir):
    gold = os.path.join(scratch_dir, "gold")
    got = {d: tuple(jobs.daily_kpis(edge_orders, gold, d).first()) for d in ("2025-03-01", "2025-03-02", "2025-03-03")}
    assert got["2025-03-01"] == (dt.date(2025, 3, 1), 5, 13.0)
    assert got["2025-03-02"] == (dt.date(2025, 3, 2), 1, 3.0)
    assert got["2025-03-03"] == (dt.date(2025, 3, 3), 0, None)
    assert len(glob.glob(os.path.join(gold, "day=*", "*.csv"))) == 3
    assert open(glob.glob(os.path.join(gold, "day=2025-03-01", "*.csv"))[0]).read() == (
        "date,orders_count,revenue_usd\n2025-03-01,5,13.00\n"
    )


def test_minute_revenue_keeps_the_null_minute(edge_orders):
    rows = metrics.sort_minutes(metrics.minute_revenue(edge_orders)).collect()
    assert [(norm(r.minute_start), r.revenue) for r in rows] == [
        (dt.datetime(2025, 3, 1, 0, 0), 8.8),
        (dt.datetime(2025, 3, 1, 0, 1), None),
        (dt.datetime(2025, 3, 1, 23, 59), 4.2),
        (dt.datetime(2025, 3, 2, 0, 0), 3.0),
        (None, 7.6),
    ]


@pytest.mark.parametrize("bad", ["2026-3-15", "2026-02-30", " 2026-03-15", "2026/03/15", "today", ""])
def test_daily_kpis_rejects_bad_dates_before_reading(spark, edge_orders, scratch_dir, bad):
    with pytest.raises(ValueError):
        jobs.daily_kpis(edge_orders, os.path.join(scratch_dir, "gold"), bad)
    assert not os.path.exists(os.path.join(scratch_dir, "gold"))


def test_rerun_replaces_only_its_own_date(spark, edge_orders, scratch_dir):
    gold = os.path.join(scratch_dir, "gold")
    jobs.daily_kpis(edge_orders, gold, "2025-03-01")
    jobs.daily_kpis(edge_orders, gold, "2025-03-02")
    other = sorted(glob.glob(os.path.join(gold, "day=2025-03-02", "*")))
    jobs.daily_kpis(edge_orders.where(F.col("order_id") != "a"), gold, "2025-03-01")
    assert sorted(glob.glob(os.path.join(gold, "day=2025-03-02", "*"))) == other
    rows = {r.date: (r.orders_count, r.revenue_usd) for r in lake.gold_scan(spark, gold).collect()}
    assert rows == {dt.date(2025, 3, 1): (3, 8.0), dt.date(2025, 3, 2): (1, 3.0)}


def test_dates_job_matches_single_date_runs_and_reports_rejections(spark, edge_orders, scratch_dir):
    # Made-up run requests with valid, repeated and rejected date texts.
    requests = spark.createDataFrame(
        [(1, "2025-03-01"), (2, "2025-03-01"), (3, "2025-03-09"), (4, "2025-02-29"), (5, None), (6, "2025-3-2")],
        "run_id bigint, ds string",
    )
    gold, rejected = os.path.join(scratch_dir, "gold"), os.path.join(scratch_dir, "rejected")
    got = {tuple(r) for r in jobs.daily_kpis_for_dates(requests, edge_orders, gold, rejected).collect()}
    assert got == {(dt.date(2025, 3, 1), 5, 13.0), (dt.date(2025, 3, 9), 0, None)}
    assert sorted(r.run_id for r in spark.read.parquet(rejected).collect()) == [4, 5, 6]
    # Every revenue of this gold set is empty: it must still read as a double.
    only_empty = os.path.join(scratch_dir, "gold_empty")
    jobs.daily_kpis(edge_orders, only_empty, "2025-03-09")
    assert dict(lake.gold_scan(spark, only_empty).dtypes)["revenue_usd"] == "double"


def test_minute_source_choice(spark, sf0001, scratch_dir):
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(os.path.join(sf0001, "bronze_orders.parquet"))
    from_bronze = metrics.minute_revenue(bronze).count()
    missing = os.path.join(scratch_dir, "missing")
    assert jobs.minute_metrics(spark, missing, bronze).count() == from_bronze
    with pytest.raises(Exception):
        jobs.minute_metrics(spark, missing, bronze, "silver").count()
    # A silver folder that holds only zero-row files: one made-up event, so no minute closes.
    paths = IngestPaths.under(os.path.join(scratch_dir, "stream"))
    one = [(b"s", b'{"order_id":"x","total_price":1.0,"event_time":"2025-03-01T10:00:00Z"}', "orders", 0, 0,
            dt.datetime(2025, 3, 1, 10, tzinfo=dt.timezone.utc), 0)]
    landing = os.path.join(scratch_dir, "landing")
    spark.createDataFrame(one, MESSAGE_SCHEMA).write.parquet(landing)
    run_ingest_until_caught_up(archive_stream(spark, landing), paths, bronze=False)
    assert glob.glob(os.path.join(paths.silver, "*.parquet"))
    assert jobs.minute_metrics(spark, paths.silver, bronze).count() == from_bronze
    with pytest.raises(ValueError):
        jobs.minute_metrics(spark, paths.silver, bronze, "newest")


def test_empty_minute_report_is_header_only(spark, edge_orders, scratch_dir):
    path = os.path.join(scratch_dir, "minutes")
    minutes = metrics.minutes_on_date(metrics.minute_revenue(edge_orders), dt.date(2025, 3, 5))
    assert lake.export_minute_report(minutes, path).count() == 0
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1 and open(files[0]).read() == "minute_start,minute_end,revenue\n"


def test_minute_report_lines(spark, edge_orders, scratch_dir):
    path = os.path.join(scratch_dir, "minutes")
    minutes = metrics.minutes_on_date(metrics.minute_revenue(edge_orders), dt.date(2025, 3, 1))
    lake.export_minute_report(minutes, path)
    text = open(glob.glob(os.path.join(path, "*.csv"))[0]).read().splitlines()
    assert text == [
        "minute_start,minute_end,revenue",
        "2025-03-01 00:00:00,2025-03-01 00:01:00,8.80",
        "2025-03-01 00:01:00,2025-03-01 00:02:00,",
        "2025-03-01 23:59:00,2025-03-02 00:00:00,4.20",
    ]


def test_snapshot_fails_without_gold(spark, edge_orders, scratch_dir):
    with pytest.raises(Exception):
        jobs.snapshot_export(edge_orders, os.path.join(scratch_dir, "silver"), os.path.join(scratch_dir, "no_gold"),
                             scratch_dir, "2025-03-01", database="snap_missing_gold")


def test_snapshot_replaces_tables(spark, edge_orders, scratch_dir):
    gold = os.path.join(scratch_dir, "gold")
    jobs.daily_kpis(edge_orders, gold, "2025-03-01")
    for _ in range(2):
        daily = jobs.snapshot_export(edge_orders, os.path.join(scratch_dir, "silver"), gold, scratch_dir,
                                     "2025-03-01", database="snap_replace")
    assert spark.table("snap_replace.orders").count() == 7
    assert spark.table("snap_replace.minute_metrics").count() == 5
    assert [tuple(r) for r in daily.collect()] == [(dt.date(2025, 3, 1), 5, 13.0)]
    report = glob.glob(os.path.join(scratch_dir, "reports", "daily_kpis", "*.csv"))
    assert open(report[0]).read() == "date,orders_count,revenue_usd\n2025-03-01,5,13.00\n"


def test_report_date_defaults_to_today_utc():
    from brewlake.functions.times import check_report_date

    before = dt.datetime.now(dt.timezone.utc).date()
    got = check_report_date(None)
    assert before <= got <= dt.datetime.now(dt.timezone.utc).date()


def test_glob_scan_reads_plain_files_without_path_columns(spark, edge_orders, scratch_dir):
    edge_orders.write.partitionBy("order_id").parquet(os.path.join(scratch_dir, "plain"))
    df = lake.parquet_glob_scan(spark, os.path.join(scratch_dir, "plain", "order_id=*"))
    assert "order_id" not in df.columns and df.count() == 7


def test_duplicate_ids_without_candidate_broadcast_agree(spark, odd_dir):
    from brewlake.operators import quality

    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(os.path.join(odd_dir, "bronze_orders.parquet"))
    filtered = sorted(tuple(r) for r in quality.duplicate_order_ids(bronze).collect())
    everything = sorted(tuple(r) for r in quality.duplicate_order_ids(bronze, candidate_limit=0).collect())
    assert filtered == everything and filtered


def test_table_rebuild_when_catalog_forgot_the_table(spark, scratch_dir):
    """A second catalog entry over the same folder stands for a new session's in-memory catalog."""
    location = os.path.join(scratch_dir, "snap.db")
    lake.ensure_database(spark, "snap_first", location)
    assert lake.replace_table(spark.range(5), "snap_first", "t").count() == 5
    lake.ensure_database(spark, "snap_second", location)
    assert lake.replace_table(spark.range(7), "snap_second", "t").count() == 7
    assert spark.table("snap_second.t").count() == 7
    # The first catalog still shows the version it was given, whose files are kept.
    assert spark.table("snap_first.t").count() == 5


def test_minute_source_other_read_errors_fail(spark, edge_orders, scratch_dir):
    silver = os.path.join(scratch_dir, "silver")
    os.makedirs(silver)
    # A made-up corrupt data file: not Parquet at all.
    with open(os.path.join(silver, "part-00000.parquet"), "wb") as f:
        f.write(b"not a parquet file")
    with pytest.raises(Exception):
        jobs.minute_metrics(spark, silver, edge_orders).collect()
