"""Physical plans: pushdown, pruning, broadcast and no Python in the hot path."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from brewlake.plans import events, messages, orders, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_reaches_the_scan(spark, sf001):
    plan = _plan(orders.daily_revenue(spark, sf001))
    assert "PushedFilters: [IsNotNull(event_ts), GreaterThanOrEqual(event_ts" in plan
    assert "ReadSchema: struct<total_price:double,event_ts:timestamp>" in plan


def test_catalog_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in _plan(orders.catalog_lookup(spark, sf001))
    assert "BroadcastHashJoin" in _plan(orders.unknown_product_orders(spark, sf001))


def test_messages_parse_once(spark, sf001):
    plan = spark_plan = _plan(messages.parse_messages(spark, sf001))
    assert spark_plan.count("from_json") == 1, plan


@pytest.mark.parametrize(
    "query",
    [orders.store_daily_kpis, orders.duplicate_orders, orders.sort_daily_kpis, orders.closed_minute_revenue,
     messages.late_event_drop, messages.redelivered_messages, events.events_minute_revenue,
     reports.daily_kpis_for_dates],
)
def test_no_python_in_plans(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_daily_job_on_streamed_bronze_prunes_date_folders(spark, sf0001, scratch_dir):
    import datetime as dt
    import os

    from brewlake.operators import metrics
    from brewlake.sources import lake
    from brewlake.sources.bus import archive_stream
    from brewlake.streaming.ingest import IngestPaths, run_ingest_until_caught_up

    paths = IngestPaths.under(scratch_dir)
    run_ingest_until_caught_up(archive_stream(spark, os.path.join(sf0001, "order_messages.parquet")), paths, silver=False)
    bronze = lake.bronze_scan(spark, paths.bronze, with_event_date=True)
    day = metrics.kpis_for_date(bronze, dt.date(2026, 3, 15))
    plan = _plan(day)
    assert "PartitionFilters: [isnotnull(event_date" in plan and "(event_date" in plan
    plain = metrics.kpis_for_date(lake.bronze_scan(spark, paths.bronze), dt.date(2026, 3, 15))
    assert [tuple(r) for r in day.collect()] == [tuple(r) for r in plain.collect()]
    import pyarrow.parquet as pq
    import glob

    one_file = glob.glob(os.path.join(paths.bronze, "event_date=*", "*.parquet"))[0]
    assert "TIMESTAMP" in str(pq.ParquetFile(one_file).schema_arrow.field("event_ts").type).upper()
    assert pq.ParquetFile(one_file).schema.column(7).physical_type == "INT64"


@pytest.mark.parametrize(
    "query",
    [orders.store_daily_kpis, orders.product_daily_kpis, orders.duplicate_orders, orders.dedup_bronze,
     messages.redelivered_messages, orders.unknown_product_orders],
)
def test_groups_are_combined_before_every_shuffle(spark, sf001, query):
    """A hot key (one store, one repeated row) sends one partial row per task, not its rows."""
    plan = _plan(query(spark, sf001))
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = "\n".join(lines[i + 1:i + 3])
            assert "Aggregate" in below and ("partial_" in below or "functions=[]" in below), plan


def test_broadcast_only_below_the_row_bound(spark):
    from brewlake.operators.common import broadcast_if_small

    big = spark.range(100).withColumnRenamed("id", "k")
    probe = spark.range(1000).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(probe.join(broadcast_if_small(big, max_rows=100), "k"))
        assert "BroadcastHashJoin" not in _plan(probe.join(broadcast_if_small(big, max_rows=99), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_spread_only_thin_inputs(spark):
    from brewlake.operators.common import spread_thin_input

    thin = spark.range(10).coalesce(1)
    wide = spark.range(1000).repartition(16)
    assert spread_thin_input(thin, target=8).rdd.getNumPartitions() == 8
    assert "RoundRobinPartitioning(8)" not in _plan(spread_thin_input(wide, target=8))
    assert spread_thin_input(wide, target=8).rdd.getNumPartitions() == 16


def test_one_row_group_is_spread_however_many_splits_it_has(spark, scratch_dir):
    from brewlake.operators.common import spread_thin_input
    from brewlake.session import settings

    path = f"{scratch_dir}/one_file"
    spark.range(50_000).coalesce(1).write.parquet(path)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        table = spark.read.parquet(path)
        assert table.rdd.getNumPartitions() > 8
        spread = spread_thin_input(table, target=8)
        assert spread.select(F.spark_partition_id()).distinct().count() >= 8
        assert spread.agg(F.sum("id")).first()[0] == sum(range(50_000))


def test_requested_dates_prune_bronze_folders_dynamically(spark, sf0001, scratch_dir):
    import os

    from brewlake.functions.times import is_report_date
    from brewlake.operators import metrics
    from brewlake.plans import jobs
    from brewlake.sources import lake
    from brewlake.sources.bus import archive_stream
    from brewlake.streaming.ingest import IngestPaths, run_ingest_until_caught_up

    paths = IngestPaths.under(scratch_dir)
    run_ingest_until_caught_up(archive_stream(spark, os.path.join(sf0001, "order_messages.parquet")), paths, silver=False)
    requests = spark.read.parquet(os.path.join(sf0001, "report_requests.parquet"))
    wanted = jobs.valid_report_dates(requests).where(is_report_date("ds")).select("date")
    pruned = metrics.kpis_for_dates(wanted, lake.bronze_scan(spark, paths.bronze, with_event_date=True))
    rows = sorted(tuple(r) for r in pruned.collect())
    assert "dynamicpruning" in _plan(pruned).lower()
    plain = metrics.kpis_for_dates(wanted, lake.bronze_scan(spark, paths.bronze))
    assert rows == sorted(tuple(r) for r in plain.collect())
