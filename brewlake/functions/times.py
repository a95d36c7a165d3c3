"""UTC calendar and clock arithmetic on timestamps.

Spark's ``to_date``, ``date_trunc`` and ``date_format`` follow the session time
zone. Order days and minutes are UTC by definition, so these helpers work on
epoch microseconds instead and give the same answer in any session.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Accepted event-time text: date, 'T' or one space, HH:mm or HH:mm:ss with an
# optional 1-6 digit fraction, then optionally 'Z' or a +HH:MM / -HH:MM offset.
# Groups: 1 date, 2 hours and minutes, 3 seconds and fraction, 4 zone.
EVENT_TIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})"
    r"(:[0-9]{2}(?:\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-5][0-9])?\z"
)

# A report date is exactly yyyy-MM-dd in ASCII digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_to(micros: Column, unit: int) -> Column:
    return micros - F.pmod(micros, F.lit(unit))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp; null stays null."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date((_floor_to(micros, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int"))


def minute_start(ts: Column | str) -> Column:
    """Start of the epoch-aligned UTC minute holding ``ts``."""
    return F.timestamp_micros(_floor_to(F.unix_micros(_col(ts)), MICROS_PER_MINUTE))


def minute_end(start: Column | str) -> Column:
    """Exclusive end of the minute starting at ``start``."""
    return F.timestamp_micros(F.unix_micros(_col(start)) + F.lit(MICROS_PER_MINUTE))


def day_start(day: dt.date) -> dt.datetime:
    """First instant of a UTC date, as an aware datetime (a time-zone-free literal)."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def on_utc_date(ts: Column | str, day: dt.date) -> Column:
    """``ts`` lies in [day 00:00, day+1 00:00) UTC.

    Written as a range on the raw timestamp so that the filter reaches the
    Parquet scan and row groups outside the day are skipped.
    """
    start = day_start(day)
    end = start + dt.timedelta(days=1)
    c = _col(ts)
    return (c >= F.lit(start)) & (c < F.lit(end))


def _two(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def utc_text(ts: Column | str, sep: str = "T", fraction: bool = True, zone: str = "Z") -> Column:
    """Render a timestamp as UTC wall-clock text.

    ``yyyy-MM-dd{sep}HH:mm:ss`` followed, when ``fraction`` is set, by a dot and
    always six fraction digits, then ``zone``. Null stays null.
    """
    micros = F.unix_micros(_col(ts))
    day_micros = F.pmod(micros, F.lit(MICROS_PER_DAY))
    date_text = utc_date(ts).cast("string")
    seconds = (day_micros / F.lit(MICROS_PER_SECOND)).cast("long")
    parts = [
        date_text,
        F.lit(sep),
        _two((seconds / 3600).cast("long")),
        F.lit(":"),
        _two(((seconds / 60).cast("long")) % 60),
        F.lit(":"),
        _two(seconds % 60),
    ]
    if fraction:
        parts += [F.lit("."), F.lpad((day_micros % MICROS_PER_SECOND).cast("string"), 6, "0")]
    parts.append(F.lit(zone))
    return F.when(micros.isNotNull(), F.concat(*parts))


def parse_event_time(text: Column | str) -> Column:
    """ISO-8601 event-time text to an instant, or null; never fails.

    Only the forms in ``EVENT_TIME_PATTERN`` are read. The clock time is cast as
    UTC, whatever the session zone, and then shifted by the offset, of any number of hours;
    impossible calendar or clock values give null.
    """
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, EVENT_TIME_PATTERN, i)

    seconds, zone = part(3), part(4)
    clock = F.concat(
        part(1),
        F.lit("T"),
        part(2),
        F.when(seconds == "", F.lit(":00")).otherwise(seconds),
        F.lit("Z"),
    ).try_cast("timestamp")
    offset = F.substring(zone, 2, 2).try_cast("long") * 60 + F.substring(zone, 5, 2).try_cast("long")
    ahead = F.when(zone.startswith("-"), -offset).otherwise(offset)
    shifted = F.timestamp_micros(F.unix_micros(clock) - ahead * F.lit(MICROS_PER_MINUTE))
    return F.when(t.rlike(EVENT_TIME_PATTERN), F.when(zone.isin("", "Z"), clock).otherwise(shifted))


def parse_report_date(text: Column | str) -> Column:
    """Requested report date text to a date when it is an existing yyyy-MM-dd day, else null."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def is_report_date(text: Column | str) -> Column:
    """The text is an existing yyyy-MM-dd day (``parse_report_date`` is not null).

    Written as a plain conjunction with the pattern match on top, which the
    optimizer recognises as a selective filter: joining its result with a
    date-partitioned table lets dynamic partition pruning skip other dates.
    """
    t = _col(text)
    return t.rlike(ISO_DATE_PATTERN) & F.try_to_date(t, "yyyy-MM-dd").isNotNull()


def check_report_date(text: str | None) -> dt.date:
    """Validate one requested date on the driver before any data is read.

    ``None`` means today's UTC date. Anything other than an existing
    ``yyyy-MM-dd`` day raises ``ValueError``.
    """
    if text is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if not isinstance(text, str) or not re.fullmatch(ISO_DATE_PATTERN, text):
        raise ValueError(f"report date must be yyyy-MM-dd, got {text!r}")
    return dt.date.fromisoformat(text)


def ntz_as_utc(ts: Column | str) -> Column:
    """Read a TIMESTAMP_NTZ wall-clock value as a UTC instant, independent of the session zone."""
    c = _col(ts)
    return F.make_timestamp(
        F.year(c),
        F.month(c),
        F.dayofmonth(c),
        F.hour(c),
        F.minute(c),
        F.date_part(F.lit("SECOND"), c),
        F.lit("UTC"),
    )
