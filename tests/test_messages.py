"""Message decoding and parsing: brute force over whole tables, plus hand-made cases."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brewlake.functions.messages import decode_payload, encode_order_json, format_event_time, parse_order_json
from brewlake.functions.times import parse_event_time
from brewlake.operators.parsing import parse_messages as parse_all
from brewlake.plans import messages, orders
from brewlake.schema import BRONZE_SCHEMA

from . import reference_parser as ref
from .conftest import norm, same_rows


def _message_rows(data_dir):
    return pq.read_table(os.path.join(data_dir, "order_messages.parquet")).to_pylist()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_parse_messages_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = [(m["partition"], m["offset"]) + ref.parse_message(m["value"]) for m in _message_rows(data_dir)]
    actual = messages.parse_messages(spark, data_dir).collect()
    same_rows(actual, expected)


def test_decode_payload_matches_python_replacement(spark, odd_dir):
    expected = [(m["partition"], m["offset"], ref.decode(m["value"])) for m in _message_rows(odd_dir)]
    same_rows(messages.decode_payload_query(spark, odd_dir).collect(), expected)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_malformed_messages_brute_force(spark, request, which):
    sf001 = request.getfixturevalue(which)
    expected = []
    for m in _message_rows(sf001):
        parsed = ref.parse_message(m["value"])
        if all(v is None for v in parsed[:7]):
            expected.append((m["partition"], m["offset"], "unparsed", ref.decode(m["value"])))
        elif parsed[7] is None:
            expected.append((m["partition"], m["offset"], "bad_time", ref.decode(m["value"])))
    same_rows(messages.malformed_messages(spark, sf001).collect(), expected)


def test_key_store_mismatch_brute_force(spark, odd_dir):
    expected = []
    for m in _message_rows(odd_dir):
        if m["key"] is None:
            continue
        key = ref.decode(m["key"])
        store = ref.parse_fields(m["value"])["store_id"]
        if store is None or store != key:
            expected.append((m["partition"], m["offset"], key, store))
    same_rows(messages.key_store_mismatch(spark, odd_dir).collect(), expected)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_arrival_reports_brute_force(spark, request, which):
    sf001 = request.getfixturevalue(which)
    future, late = [], []
    for m in _message_rows(sf001):
        ts = ref.parse_message(m["value"])[7]
        if ts is None:
            continue
        arrival = norm(m["timestamp"])
        if ts > arrival + dt.timedelta(hours=1):
            future.append((m["partition"], m["offset"], arrival, ts))
        lag = arrival - ts
        if lag > dt.timedelta(minutes=5):
            late.append((m["partition"], m["offset"], arrival, ts, lag / dt.timedelta(seconds=1)))
    same_rows(messages.future_event_report(spark, sf001).collect(), future)
    same_rows(messages.late_arrival_report(spark, sf001).collect(), late)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_tumbling_window_brute_force(spark, request, which):
    sf001 = request.getfixturevalue(which)
    expected = []
    for m in _message_rows(sf001):
        ts = ref.parse_message(m["value"])[7]
        if ts is not None:
            start = ts.replace(second=0, microsecond=0)
            expected.append((m["partition"], m["offset"], ts, start, start + dt.timedelta(minutes=1)))
    same_rows(messages.tumbling_minute_window(spark, sf001).collect(), expected)


# Message values made up for the test, one per parsing rule.
CASES = [
    ('{"order_id":"a","quantity":2,"total_price":7.6,"event_time":"2025-03-01T10:00:10.123456Z"}',
     ("a", 2, 7.6, dt.datetime(2025, 3, 1, 10, 0, 10, 123456))),
    ('{"order_id":"b","event_time":"2025-03-01T10:00:10Z"}', ("b", None, None, dt.datetime(2025, 3, 1, 10, 0, 10))),
    ('{"order_id":"c","event_time":"2025-03-02T01:30:00+03:00"}', ("c", None, None, dt.datetime(2025, 3, 1, 22, 30))),
    ('{"order_id":"d","total_price":2.5,"event_time":"junk"}', ("d", None, 2.5, None)),
    ('{"order_id":"e","quantity":"2","total_price":5.0}', ("e", None, 5.0, None)),
    ('{"order_id":"f","quantity":2.0,"total_price":5.0}', ("f", None, 5.0, None)),
    ('{"order_id":"g","quantity":1,"total_price":"3.8"}', ("g", 1, None, None)),
    ('{"order_id":7,"total_price":3,"tip":1}', ("7", None, 3.0, None)),
    ('{"ORDER_ID":"h"}', (None, None, None, None)),
    ('{"order_id":"i"', (None, None, None, None)),
    ('[{"order_id":"j"}]', (None, None, None, None)),
    ("{}", (None, None, None, None)),
    ("", (None, None, None, None)),
    (None, (None, None, None, None)),
    ('{"order_id":"k","quantity":99999999999,"total_price":"NaN"}', ("k", None, None, None)),
    ('{"order_id":"l","event_time":"2025-03-01 10:00"}', ("l", None, None, dt.datetime(2025, 3, 1, 10, 0))),
    ('{"order_id":"m","event_time":"2025-02-30T10:00:00Z"}', ("m", None, None, None)),
    ('{"order_id":"n","event_time":"2025-03-01T10:00:00.1234567Z"}', ("n", None, None, None)),
    ('{"order_id":"o","event_time":"2025-03-01T23:30:00-05:00"}', ("o", None, None, dt.datetime(2025, 3, 2, 4, 30))),
    ('{"order_id":"p","event_time":" 2025-03-01T10:00:00Z"}', ("p", None, None, None)),
    ('{"order_id":"q","event_time":"2025-03-01"}', ("q", None, None, None)),
    ('{"order_id":true,"quantity":1,"total_price":2.5}', (None, 1, 2.5, None)),
    ('{"order_id":{"a":1},"quantity":1}', (None, 1, None, None)),
    ('{"order_id":["a"],"quantity":1}', (None, 1, None, None)),
    ('{"order_id":"true","quantity":1}', ("true", 1, None, None)),
    ('{"order_id":"[a]","quantity":1}', ("[a]", 1, None, None)),
    ('{"order_id":"r"} x', (None, None, None, None)),
    ('{"order_id":"r"}] x', (None, None, None, None)),
    ('{"order_id":"r"}{"order_id":"s"}', (None, None, None, None)),
    ('{"order_id":"r"},{"order_id":"s"}', (None, None, None, None)),
    ("{'order_id':'r'}", (None, None, None, None)),
    ('{"order_id":"r","total_price":NaN}', (None, None, None, None)),
    (' {"order_id":"t"}\n', ("t", None, None, None)),
    ('{"order_id":"u","event_time":"2025-03-01T10:00:00Z\\n"}', ("u", None, None, None)),
    ('{"order_id":"v","event_time":"2025-03-02T10:00:00+23:30"}', ("v", None, None, dt.datetime(2025, 3, 1, 10, 30))),
]


def test_parsing_rules(spark):
    values = [(None if v is None else bytearray(v.encode()),) for v, _ in CASES]
    df = spark.createDataFrame(values, "value binary").withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0))
    got = [(r.order_id, r.quantity, r.total_price, r.event_ts) for r in parse_all(df).collect()]
    assert [norm(x) for g in got for x in g] == [norm(x) for _, e in CASES for x in e]


def test_event_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2025-03-01T10:00:00",), ("2025-03-01T10:00:00+03:00",)], "t string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        micros = [r[0] for r in df.select(F.unix_micros(parse_event_time("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    base = int(dt.datetime(2025, 3, 1, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert micros == [base, base - 3 * 3600 * 1_000_000]


def test_encode_then_parse_returns_the_row(spark, odd_dir):
    """Law: parsing the encoded value gives back the seven fields and event_ts."""
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(os.path.join(odd_dir, "bronze_orders.parquet"))
    rows = bronze.select(
        "*",
        format_event_time("event_ts").alias("iso"),
        parse_order_json(decode_payload(encode_order_json())).alias("back"),
    ).select("*", parse_event_time("back.event_time").alias("back_ts"))
    bad = rows.where(
        ~(F.col("order_id").eqNullSafe(F.col("back.order_id")))
        | ~(F.col("store_id").eqNullSafe(F.col("back.store_id")))
        | ~(F.col("product_id").eqNullSafe(F.col("back.product_id")))
        | ~(F.col("unit_price").eqNullSafe(F.col("back.unit_price")))
        | ~(F.col("quantity").eqNullSafe(F.col("back.quantity")))
        | ~(F.col("total_price").eqNullSafe(F.col("back.total_price")))
        | ~(F.col("iso").eqNullSafe(F.col("back.event_time")))
        | ~(F.col("event_ts").eqNullSafe(F.col("back_ts")))
    )
    assert bad.count() == 0


def test_store_key_decodes_back(spark, odd_dir):
    keys = orders.store_keys(spark, odd_dir)
    assert keys.where(~F.col("store_id").eqNullSafe(F.col("key").cast("string"))).count() == 0


def test_encoded_json_is_compact_utf8_without_escapes(spark):
    # A made-up order with accented and non-Latin text.
    row = [("o-1", "Café Ünter", "東京_latte", 3.5, 2, 7.0, dt.datetime(2026, 3, 2, 7, 0, tzinfo=dt.timezone.utc))]
    df = spark.createDataFrame(row, "order_id string, store_id string, product_id string, unit_price double, "
                                    "quantity int, total_price double, event_ts timestamp")
    value = bytes(df.select(encode_order_json().alias("v")).first().v)
    assert value.decode("utf-8") == (
        '{"order_id":"o-1","store_id":"Café Ünter","product_id":"東京_latte","unit_price":3.5,'
        '"quantity":2,"total_price":7.0,"event_time":"2026-03-02T07:00:00.000000Z"}'
    )


def test_redeliveries_without_candidate_broadcast_agree(spark, odd_dir):
    from brewlake.operators import quality
    from brewlake.plans.tables import order_messages

    msgs = order_messages(spark, odd_dir)
    filtered = quality.redeliveries(msgs).collect()
    everything = quality.redeliveries(msgs, candidate_limit=0).collect()
    same_rows(filtered, everything)
    assert len(filtered) > 0


def test_flat_orders_are_the_parsed_rows_without_the_instant(spark, odd_dir):
    flat = messages.flat_orders(spark, odd_dir).collect()
    parsed = messages.parse_messages(spark, odd_dir).drop("event_ts").collect()
    same_rows(flat, parsed)
