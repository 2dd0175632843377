"""Version encoding and UTC date/time arithmetic, independent of the session time zone."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Versions are encoded as commit_epoch_ms * N + offset % N, where N is this constant.
OFFSETS_PER_MILLISECOND = 100_000

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def since_epoch(dt: datetime) -> timedelta:
    """Return the time elapsed from the Unix epoch to `dt`. Naive datetimes are treated as UTC."""
    return (dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)) - _EPOCH


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    return F.timestamp_micros(F.lit(to_micros(since_epoch(dt))))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    value = F.col(value) if isinstance(value, str) else value
    divisor_col = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor_col), divisor_col)


def make_version(commit_ms: Column, offset: Column) -> Column:
    """Encode a commit time and offset as a version number, or return null on overflow."""
    scale = F.lit(OFFSETS_PER_MILLISECOND)
    return F.try_add(
        F.try_multiply(commit_ms, scale), F.greatest(offset, F.lit(0)) % scale
    )


def source_ms(version: Column | str) -> Column:
    """Extract the commit time from a version, in epoch milliseconds."""
    return floor_div(version, OFFSETS_PER_MILLISECOND)


def source_time(version: Column | str) -> Column:
    """Extract the commit time from a version, as a timestamp."""
    return F.timestamp_millis(source_ms(version))


def period_number(ts: Column | str, period: timedelta) -> Column:
    """Return the number of complete periods between the Unix epoch and a timestamp."""
    return floor_div(F.unix_micros(ts), to_micros(period))


def period_end(ts: Column | str, period: timedelta) -> Column:
    return F.timestamp_micros((period_number(ts, period) + 1) * to_micros(period))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds elapsed from `start` to `end`, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), 1000)


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format as '2025-01-31 08:05:09.120' in UTC. `date_format` would use the session time zone."""
    date = utc_date(ts).cast("string")
    ms = F.pmod(F.unix_millis(ts), F.lit(to_millis(DAY)))
    hms = [
        floor_div(ms, to_millis(HOUR)),
        floor_div(ms, 60_000) % 60,
        floor_div(ms, 1000) % 60,
    ]
    return F.concat(date, F.format_string(" %02d:%02d:%02d.%03d", *hms, ms % 1000))


def utc_month(ts: Column | str) -> Column:
    return F.date_format(utc_date(ts), "yyyyMM")


def in_month(ts: str, month: str) -> Column:
    """Build a filter for a UTC month like '202503', as a range predicate to allow data skipping."""
    if not re.fullmatch(r"\d{4}(0[1-9]|1[0-2])", month, re.ASCII):
        raise ValueError(f"A month is written like 202503, not {month!r}.")
    start = datetime(int(month[:4]), int(month[4:]), 1)
    return in_range(ts, start, (start + 31 * DAY).replace(day=1))


def in_range(ts: str, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp is between `start` (inclusive) and `end` (exclusive)."""
    return (F.col(ts) >= timestamp_literal(start)) & (
        F.col(ts) < timestamp_literal(end)
    )


def format_latest_event_time(ts: Column | str) -> Column:
    """Return an aggregate expression for the latest timestamp, formatted for the dashboard."""
    return F.coalesce(format_utc_timestamp(F.max(ts)), F.lit("no events"))
