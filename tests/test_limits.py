"""Large amounts, old archive files, file counts and scan pruning."""

from __future__ import annotations

import os
import time

import pytest

from brewlake.functions.money import cents_sum, line_total
from brewlake.functions.times import parse_event_time
from brewlake.plans import orders
from brewlake.session import checkpoint_root
from brewlake.sources.bus import archive_stream
from brewlake.streaming.ingest import IngestPaths, run_ingest_until_caught_up


def test_large_amounts_are_summed(spark):
    df = spark.createDataFrame([(1e16,), (2.5,), (1.2e16,), (None,)], "x double")
    assert df.agg(cents_sum("x")).first()[0] == 2.2e16 + 2.5


def test_line_total_rounds_once_and_takes_large_prices(spark):
    df = spark.createDataFrame([(0.004999999999, 1), (1e12, 3), (2.675, 1)], "p double, q int")
    assert [r[0] for r in df.select(line_total("p", "q")).collect()] == [0.0, 3e12, 2.68]


def test_line_total_is_null_only_without_a_number(spark):
    rows = [(2e13, 1), (2e13 + 0.25, 3), (1e30, -2), (1e300, 2), (None, 1), (1.0, None), (float("nan"), 1), (float("-inf"), 1)]
    df = spark.createDataFrame(rows, "p double, q int").coalesce(1)
    assert [r[0] for r in df.select(line_total("p", "q")).collect()] == [2e13, 6e13 + 0.75, -2e30, 2e300, None, None, None, None]


def test_offsets_have_at_most_59_minutes(spark):
    df = spark.createDataFrame([("2026-03-02T10:00:00+01:75",), ("2026-03-02T10:00:00-01:59",)], "t string").coalesce(1)
    assert [r[0] is None for r in df.select(parse_event_time("t")).collect()] == [True, False]


def test_event_time_with_a_newline_behind_is_not_read(spark):
    df = spark.createDataFrame([("2026-03-02T10:00:00Z\n",), ("2026-03-02T10:00:00Z",)], "t string")
    assert [r[0] is None for r in df.select(parse_event_time("t")).collect()] == [True, False]


def test_archive_files_of_any_age_are_read_and_files_stay_few(spark, sf0001, scratch_dir):
    source, paths = os.path.join(scratch_dir, "archive"), IngestPaths.under(os.path.join(scratch_dir, "out"))
    messages = spark.read.parquet(os.path.join(sf0001, "order_messages.parquet"))
    messages.where("offset % 2 = 0").coalesce(1).write.parquet(source)
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    run_ingest_until_caught_up(archive_stream(spark, source), paths, silver=False, parse_partitions=8)
    known = set(os.listdir(source))
    messages.where("offset % 2 = 1").coalesce(1).write.mode("append").parquet(source)
    old = time.time() - 10 * 86400
    for name in set(os.listdir(source)) - known:
        os.utime(os.path.join(source, name), (old, old))
    run_ingest_until_caught_up(archive_stream(spark, source), paths, silver=False, parse_partitions=8)
    assert spark.read.parquet(paths.bronze).count() == messages.count()
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffles
    for day in os.listdir(paths.bronze):
        assert len([f for f in os.listdir(os.path.join(paths.bronze, day)) if f.endswith(".parquet")]) <= 2


def test_one_days_minutes_push_the_day_into_the_scan(spark, sf0001):
    plan = orders.minute_metrics_for_date(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(event_ts" in plan and "LessThan(event_ts" in plan


def test_a_local_session_may_go_without_a_shared_folder_but_a_cluster_may_not():
    class Session:
        """Stands in for a session without a checkpoint folder on a cluster."""

        conf = type("Conf", (), {"get": staticmethod(lambda key, default=None: default)})
        sparkContext = type("Context", (), {"master": "spark://host:7077", "getCheckpointDir": staticmethod(lambda: None)})

    with pytest.raises(ValueError):
        checkpoint_root(Session())
