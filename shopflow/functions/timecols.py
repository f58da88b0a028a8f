"""Time buckets computed from epoch milliseconds.

Everything is integer arithmetic on UTC epoch values, so results do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_calendar(ms: Column, value: Column) -> Column:
    """``value`` for times from year 1 to 9999, else NULL: a client may send any number as its time."""
    return F.when(ms.between(-62_135_510_400_000, 253_402_214_400_000), value)


def floor_to(ms: Column | str, step_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``step_ms`` (also for negatives)."""
    ms = _c(ms)
    return ms - F.pmod(ms, F.lit(step_ms))


def day_of_ms(ms: Column | str, offset_ms: int = 0) -> Column:
    """Calendar date of epoch milliseconds at a fixed UTC offset (0 = UTC); NULL outside the calendar."""
    shifted = _c(ms) + F.lit(offset_ms)
    return _in_calendar(
        _c(ms), F.date_from_unix_date(((shifted - F.pmod(shifted, F.lit(MS_PER_DAY))) / MS_PER_DAY).cast("int")))


def ms_of_timestamp(ts: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP, truncated."""
    return F.unix_millis(_c(ts))


def timestamp_of_ms(ms: Column | str) -> Column:
    return _in_calendar(_c(ms), F.timestamp_millis(_c(ms)))


def utc_date_of_timestamp(ts: Column | str) -> Column:
    return day_of_ms(ms_of_timestamp(ts))


def window_end(ms: Column | str, size_ms: int) -> Column:
    """End of the tumbling window of ``size_ms`` that holds ``ms``."""
    return floor_to(ms, size_ms) + F.lit(size_ms)
