"""Property tests: generated inputs against plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brewlake.functions.money import cents_sum, line_total
from brewlake.functions.times import parse_event_time, utc_text

from . import reference_parser as ref
from .conftest import norm

# Made-up event-time texts: well-formed, malformed and arbitrary strings.
two = st.integers(0, 99).map(lambda n: f"{n:02d}")
year = st.integers(0, 9999).map(lambda n: f"{n:04d}")
fraction = st.one_of(st.just(""), st.integers(1, 8).flatmap(lambda k: st.text("0123456789", min_size=k, max_size=k).map(lambda d: "." + d)))
zone = st.sampled_from(["", "Z", "+03:00", "-05:00", "+00:00", "+14:00", "-11:30", "z", "+0300", " UTC"])
sep = st.sampled_from(["T", " ", "t", "  ", "_"])
clock = st.one_of(
    st.tuples(two, two).map(lambda p: f"{p[0]}:{p[1]}"),
    st.tuples(two, two, two, fraction).map(lambda p: f"{p[0]}:{p[1]}:{p[2]}{p[3]}"),
)
event_text = st.one_of(
    st.tuples(year, two, two, sep, clock, zone).map(lambda p: f"{p[0]}-{p[1]}-{p[2]}{p[3]}{p[4]}{p[5]}"),
    st.text(max_size=30),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event_text, min_size=50, max_size=200))
def test_event_time_parse_matches_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [norm(r[0]) for r in df.select(parse_event_time("t")).collect()]
    expected = []
    for t in texts:
        v = ref.parse_time(t)
        # Spark's timestamps start at year 1; offsets are limited to 18 hours.
        if v is not None and (v.year < 1 or v.year > 9999):
            v = None
        expected.append(v)
    assert got == expected


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(-(10**15), 10**15), min_size=1, max_size=100))
def test_iso_text_round_trips(spark, micros):
    df = spark.createDataFrame([(m,) for m in micros], "m long").select(F.timestamp_micros("m").alias("ts"))
    rows = df.select("ts", parse_event_time(utc_text("ts")).alias("back"), utc_text("ts").alias("text")).collect()
    for r, m in zip(rows, micros):
        assert r.ts == r.back
        expected = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=m)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        assert r.text == expected.rjust(len(r.text), "0")


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-10**9, 10**9).map(lambda c: c / 100),
                          st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=80))
def test_cent_sum_is_exact(spark, amounts):
    df = spark.createDataFrame([(a,) for a in amounts], "a double")
    got = df.agg(cents_sum("a")).first()[0]
    present = [Decimal(repr(a)).quantize(Decimal("0.01"), ROUND_HALF_UP) for a in amounts if a is not None]
    assert got == (float(sum(present)) if present else None)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 10**6).map(lambda c: c / 100), st.integers(-50, 50)), min_size=1, max_size=80))
def test_line_total_rounds_the_decimal_product(spark, pairs):
    df = spark.createDataFrame(pairs, "p double, q int")
    got = [r[0] for r in df.select(line_total("p", "q")).collect()]
    expected = [float((Decimal(repr(p)) * q).quantize(Decimal("0.01"), ROUND_HALF_UP)) for p, q in pairs]
    assert got == expected


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 40 * 86400 - 1)),
                          st.one_of(st.none(), st.integers(-500, 5000).map(lambda c: c / 100))), max_size=60))
def test_backfill_matches_a_direct_computation(spark, orders):
    from brewlake.operators.metrics import daily_backfill

    # Made-up orders: (seconds after 2026-03-01 or no time, total price or none).
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(None if s is None else base + dt.timedelta(seconds=s), p) for s, p in orders]
    df = spark.createDataFrame(rows, "event_ts timestamp, total_price double")
    got = [tuple(r) for r in daily_backfill(df).orderBy("date").collect()]
    days = {}
    for ts, price in rows:
        if ts is not None:
            count, cents = days.get(ts.date(), (0, None))
            if price is not None:
                cents = (cents or 0) + int(Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP) * 100)
            days[ts.date()] = (count + 1, cents)
    expected = []
    if days:
        day, last = min(days), max(days)
        while day <= last:
            count, cents = days.get(day, (0, None))
            expected.append((day, count, None if cents is None else cents / 100))
            day += dt.timedelta(days=1)
    assert got == expected


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3 * 3600 * 10**6)),
                          st.one_of(st.none(), st.integers(-500, 5000).map(lambda c: c / 100))), max_size=60))
def test_minute_revenue_and_closed_minutes(spark, orders):
    from brewlake.operators.metrics import closed_minute_revenue, minute_revenue

    # Made-up orders: (microseconds after 2026-03-01 or no time, total price or none).
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(None if m is None else base + dt.timedelta(microseconds=m), p) for m, p in orders]
    df = spark.createDataFrame(rows, "event_ts timestamp, total_price double")
    minutes = {}
    for ts, price in rows:
        start = None if ts is None else ts.replace(second=0, microsecond=0)
        cents = minutes.get(start, None)
        if price is not None:
            cents = (cents or 0) + int(Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP) * 100)
        minutes[start] = cents
    expected = {(norm(s), None if c is None else c / 100) for s, c in minutes.items()}
    got = {(norm(r.minute_start), r.revenue) for r in minute_revenue(df).collect()}
    assert got == expected
    times = [ts for ts, _ in rows if ts is not None]
    closed = set()
    if times:
        watermark = max(times) - dt.timedelta(minutes=5)
        closed = {(norm(s), None if c is None else c / 100) for s, c in minutes.items()
                  if s is not None and s + dt.timedelta(minutes=1) <= watermark}
    assert {(norm(r.minute_start), r.revenue) for r in closed_minute_revenue(df).collect()} == closed
