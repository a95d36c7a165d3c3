"""A plain-Python statement of the message rules, for brute-force comparison in tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

FIELDS = ("order_id", "store_id", "product_id", "unit_price", "quantity", "total_price", "event_time")
TEXT_FIELDS = {"order_id", "store_id", "product_id", "event_time"}
PRICE_FIELDS = {"unit_price", "total_price"}

TIME_RE = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})"
    r"(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|[+-][0-9]{2}:[0-5][0-9])?"
)


class _Num(str):
    """Raw JSON number text."""


class _Int(_Num):
    pass


def decode(value: bytes | None) -> str | None:
    return None if value is None else bytes(value).decode("utf-8", "replace")


def parse_fields(value: bytes | None) -> dict:
    out = dict.fromkeys(FIELDS)
    text = decode(value)
    if text is None:
        return out
    try:
        obj = json.loads(text, parse_float=_Num, parse_int=_Int, parse_constant=lambda c: None)
    except ValueError:
        return out
    if not isinstance(obj, dict):
        return out
    for name in FIELDS:
        v = obj.get(name)
        if name in TEXT_FIELDS:
            out[name] = str(v) if isinstance(v, str) else None
        elif name in PRICE_FIELDS:
            out[name] = float(v) if isinstance(v, _Num) and math.isfinite(float(v)) else None
        else:
            out[name] = int(v) if isinstance(v, _Int) and -(2**31) <= int(v) < 2**31 else None
    return out


def parse_time(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    m = TIME_RE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t = t - sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def parse_message(value: bytes | None) -> tuple:
    f = parse_fields(value)
    return tuple(f[n] for n in FIELDS) + (parse_time(f["event_time"]),)
