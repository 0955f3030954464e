"""Time expressions.

The feed mixes clocks: ``date``, ``time`` and ``download_date`` are US Central
wall time, while ``update_date`` and every ``TIMESTAMP`` column are UTC. Parsed
wall-clock values are ``TIMESTAMP_NTZ`` so no session zone can shift them.
Operators never read the system clock; callers pass ``as_of`` or ``run_date``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

CHANGE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DOWNLOAD_FORMAT = "yyyy-MM-dd HH:mm"
DAY_FORMAT = "yyyy-MM-dd"


def parse_ntz(text: Column, fmt: str) -> Column:
    """Parse text with a datetime pattern into ``TIMESTAMP_NTZ``; null if unreadable."""
    return F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")


def parse_instant(text: Column, fmt: str = CHANGE_TIME_FORMAT) -> Column:
    """Parse UTC text into a ``TIMESTAMP`` instant (session zone must be UTC)."""
    return F.try_to_timestamp(text, F.lit(fmt))


def incident_datetime(date: Column, time: Column, midnight_if_no_time: bool) -> Column:
    """Timestamp from the first ten characters of ``date``, a space and ``time``.

    With ``midnight_if_no_time`` a null ``time`` gives the day at midnight, as
    the staging job does; otherwise it gives null, as the duration report does.
    """
    day = F.substring(date, 1, 10)
    full = parse_ntz(F.concat(day, F.lit(" "), time), CHANGE_TIME_FORMAT)
    if not midnight_if_no_time:
        return full
    return F.when(time.isNull(), parse_ntz(day, DAY_FORMAT)).otherwise(full)


def utc_text(ts: Column, fmt: str = CHANGE_TIME_FORMAT) -> Column:
    """Format an instant as UTC text (session zone must be UTC)."""
    return F.date_format(ts, fmt)


def local_wall_clock(ts_utc_ntz: Column, zone: str) -> Column:
    """Convert a UTC wall-clock ``TIMESTAMP_NTZ`` to the wall clock of ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts_utc_ntz)


def shift_hours(ts: Column, hours: int) -> Column:
    return ts + F.expr(f"INTERVAL {int(hours)} HOURS")


def instant(value: str | dt.datetime) -> Column:
    """A ``TIMESTAMP`` literal for a UTC instant given as text or a naive datetime."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(value), CHANGE_TIME_FORMAT)


def epoch_of(value: str | dt.datetime) -> int:
    """Epoch seconds of a UTC instant given as ``yyyy-MM-dd HH:mm:ss`` text."""
    if isinstance(value, str):
        value = dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
    return int(value.replace(tzinfo=dt.timezone.utc).timestamp())


def ordering_micros(ts: Column) -> Column:
    """Microseconds of an instant for ordering, with null below every real time."""
    return F.coalesce(F.unix_micros(ts), F.lit(-(2**61)))


def max_with_flag(ts: Column, flag: Column) -> Column:
    """Aggregate: latest time, and whether any row at that time has ``flag``.

    Packs ``(time, flag)`` into one long so a plain ``max`` (a hash aggregate
    with map-side partial merging) answers both questions in one pass. Decode
    with :func:`flag_of` and :func:`micros_of`.
    """
    return F.max(ordering_micros(ts) * 2 + F.coalesce(flag, F.lit(False)).cast("long"))


def flag_of(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(1)) == 1


def micros_of(packed: Column) -> Column:
    """The time packed by :func:`max_with_flag`; null when no time was readable."""
    m = F.shiftright(packed, 1)
    return F.when(m > F.lit(-(2**61)), F.timestamp_micros(m))
