"""Wall-clock and instant arithmetic that does not depend on the session zone.

Plant clocks are naive wall-clock times (``TIMESTAMP_NTZ``); landing and
forecast times are instants (``TIMESTAMP``).  Every conversion here goes
through whole microseconds, so results are the same whatever
``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
HOUR_S = 3600
DAY_S = 86400



def epoch_ntz() -> Column:
    """1970-01-01 00:00 as a wall-clock literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def ntz_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), ts)


def ntz_from_micros(micros: Column) -> Column:
    """Wall-clock time that lies ``micros`` after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", micros, epoch_ntz())


def ntz_from_millis(millis: Column) -> Column:
    return ntz_from_micros(millis * 1000)


def ntz_millis(ts: Column) -> Column:
    """Epoch milliseconds of a wall-clock time read as if it were UTC."""
    return F.floor(ntz_micros(ts) / 1000).cast("bigint")


def instant_to_wall(instant: Column, offset_s: Column) -> Column:
    """An instant on a clock running ``offset_s`` seconds ahead of UTC."""
    return ntz_from_micros(F.unix_micros(instant) + offset_s * MICROS_PER_SECOND)


def wall_to_instant(ts: Column, offset_s: Column) -> Column:
    """The instant at which a clock ``offset_s`` ahead of UTC shows ``ts``."""
    return F.timestamp_micros(ntz_micros(ts) - offset_s * MICROS_PER_SECOND)


def utc_offset_seconds(tz: Column, at: str = "2025-01-01 00:00:00") -> Column:
    """Fixed UTC offset of an IANA zone in seconds, taken at one reference time.

    The fleet's zones keep no daylight saving, so one offset per plant holds
    all year.  An unknown zone name gives null.
    """
    local = F.try_to_timestamp(F.concat(F.lit(f"{at} "), tz), F.lit("yyyy-MM-dd HH:mm:ss VV"))
    utc = F.to_timestamp(F.lit(f"{at} UTC"), "yyyy-MM-dd HH:mm:ss VV")
    return F.timestamp_diff("SECOND", local, utc).cast("bigint")


def bucket_start(ts: Column, width_s: int, offset_s: Column | int = 0) -> Column:
    """Start of the ``width_s`` bucket holding ``ts``.

    Buckets start at times congruent to ``offset_s`` modulo the width, so a
    three-hour bucket with a two-hour offset starts at 02:00, 05:00, ...
    Pure integer arithmetic: no rounding error and no zone lookup.
    """
    width = width_s * MICROS_PER_SECOND
    off = F.pmod(F.lit(offset_s) if isinstance(offset_s, int) else offset_s, F.lit(width_s)) * MICROS_PER_SECOND
    shifted = ntz_micros(ts) - off
    return ntz_from_micros(shifted - F.pmod(shifted, F.lit(width)) + off)


def hours_between(start: Column, end: Column) -> Column:
    """Hours from one wall-clock time to another, as a double."""
    return F.timestamp_diff("MICROSECOND", start, end) / (HOUR_S * MICROS_PER_SECOND)


def instant_hours_between(start: Column, end: Column) -> Column:
    """Hours from one instant to another, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (HOUR_S * MICROS_PER_SECOND)


def wall_date(ts: Column) -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(ts)
