"""Producer reports and the gold refresh, against plain restatements over whole tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brewlake.plans import messages
from brewlake.sources import lake

from . import reference_parser as ref
from .conftest import norm, same_rows


def _rows(data_dir):
    return pq.read_table(os.path.join(data_dir, "order_messages.parquet")).to_pylist()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_store_silences(spark, request, which):
    data_dir = request.getfixturevalue(which)
    times, limit = defaultdict(set), dt.timedelta(hours=12)
    rows = _rows(data_dir)
    for m in rows:
        if m["key"] is not None:
            times[ref.decode(m["key"])].add(norm(m["timestamp"]))
    end = max(norm(m["timestamp"]) for m in rows)
    expected = []
    for store, seen in times.items():
        seen = sorted(seen)
        expected += [(store, a, b, (b - a).total_seconds()) for a, b in zip(seen, seen[1:]) if b - a > limit]
        if end - seen[-1] > limit:
            expected.append((store, seen[-1], None, (end - seen[-1]).total_seconds()))
    assert expected
    same_rows(messages.store_silence_report(spark, data_dir).collect(), expected)


def _json_type(value) -> str:
    if value is None:
        return "null"
    return {bool: "boolean", str: "string", dict: "object", list: "array"}.get(type(value), "number")


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_message_fields(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = defaultdict(lambda: [0, 0, [], []])
    for m in _rows(data_dir):
        try:
            record = json.loads(ref.decode(m["value"]) or "")
        except ValueError:
            continue
        if isinstance(record, dict):
            parsed = ref.parse_fields(m["value"])
            for name, value in record.items():
                entry = found[name, _json_type(value)]
                entry[0] += 1
                entry[1] += value is not None and parsed.get(name) is None
                entry[2].append(norm(m["timestamp"]))
    expected = [(*key, n, lost, min(at), max(at)) for key, (n, lost, at, _) in found.items()]
    same_rows(messages.message_field_report(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_refresh_touches_only_dates_of_new_messages(spark, request, which, scratch_dir, monkeypatch):
    data_dir = request.getfixturevalue(which)
    monkeypatch.setattr(messages, "work_dir", lambda _spark, name: os.path.join(scratch_dir, name))
    since = norm(messages.REFRESH_SINCE)
    changes = {r.date: tuple(r) for r in messages.refresh_daily_kpis(spark, data_dir).collect()}
    new = {t.date() for m in _rows(data_dir) if norm(m["timestamp"]) >= since and (t := ref.parse_message(m["value"])[7])}
    assert set(changes) == new
    whole = {r.date: tuple(r) for r in messages.daily_kpis_from_messages(spark, data_dir).collect()}
    assert {d: c[:3] for d, c in changes.items()} == {d: whole[d] for d in new}
    gold = lake.gold_scan(spark, os.path.join(scratch_dir, "refresh", "gold"))
    same_rows(gold.collect(), whole.values())
    old = messages.tables.order_messages(spark, data_dir).where(F.col("timestamp") < F.lit(messages.REFRESH_SINCE))
    before = {r.date: (r.orders_count, r.revenue_usd) for r in messages.metrics.daily_totals(messages.parse_all(old)).collect()}
    assert {d: c[3:] for d, c in changes.items()} == {d: before.get(d, (0, None)) for d in new}
