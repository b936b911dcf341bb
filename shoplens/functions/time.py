"""Event-time arithmetic on integer epoch columns.

Sources stamp events in whole epoch seconds (or milliseconds for marketing
events).  Keeping the arithmetic on integers makes window bounds exact and
independent of the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND,
    "hour": 3_600 * MICROS_PER_SECOND,
    "day": SECONDS_PER_DAY * MICROS_PER_SECOND,
}


def duration_micros(duration: str | int) -> int:
    """Length of a duration such as ``'5 minutes'`` in microseconds.

    An integer is taken as whole seconds.
    """
    if isinstance(duration, int):
        return duration * MICROS_PER_SECOND
    match = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", duration.lower())
    if not match or match.group(2) not in _UNITS:
        raise ValueError(f"unrecognised duration: {duration!r}")
    return int(match.group(1)) * _UNITS[match.group(2)]


def duration_seconds(duration: str | int) -> int:
    """Length of a whole-second duration in seconds."""
    micros = duration_micros(duration)
    if micros % MICROS_PER_SECOND:
        raise ValueError(f"duration is not whole seconds: {duration!r}")
    return micros // MICROS_PER_SECOND


def floor_multiple(col: Column, step: int) -> Column:
    """Largest multiple of ``step`` not above ``col`` (also for negatives)."""
    return col - F.pmod(col, F.lit(step))


def floor_div(col: Column, step: int) -> Column:
    """Integer floor division ``col // step`` for a positive ``step``."""
    return (floor_multiple(col, step) / F.lit(step)).cast("long")


def seconds_to_ts(epoch_s: Column) -> Column:
    """Epoch seconds (UTC) to a timestamp."""
    return F.timestamp_seconds(epoch_s)


def millis_to_ts(epoch_ms: Column) -> Column:
    """Epoch milliseconds (UTC) to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(epoch_ms)


def hour_start(epoch_s: Column) -> Column:
    """Start of the epoch-aligned clock hour holding ``epoch_s``."""
    return F.timestamp_seconds(floor_multiple(epoch_s, 3_600))


def window_start_ts(epoch_s: Column, size_s: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_s`` seconds."""
    return F.timestamp_seconds(floor_multiple(epoch_s, size_s))


def local_day(epoch_s: Column, utc_offset_s: int = 0) -> Column:
    """Calendar date of ``epoch_s`` at a fixed UTC offset in seconds."""
    shifted = epoch_s + F.lit(utc_offset_s)
    return F.date_from_unix_date(floor_div(shifted, SECONDS_PER_DAY).cast("int"))


def utc_offset_seconds(offset: str | int) -> int:
    """Parse a fixed offset such as ``'+08:00'`` into seconds."""
    if isinstance(offset, int):
        return offset
    match = re.fullmatch(r"([+-])(\d{2}):?(\d{2})", offset.strip())
    if not match:
        raise ValueError(f"unrecognised UTC offset: {offset!r}")
    sign = 1 if match.group(1) == "+" else -1
    return sign * (int(match.group(2)) * 3_600 + int(match.group(3)) * 60)
