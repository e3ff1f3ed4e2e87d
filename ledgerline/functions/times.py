"""Time parsing and calendar bucketing.

Every bucket is computed from the instant's UTC epoch value, so results do not
depend on the session time zone and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def iso_instant(col: Column | str) -> Column:
    """ISO-8601 text with ``Z`` or an offset to its UTC instant; null or junk gives null."""
    return F.try_to_timestamp(F.col(col) if isinstance(col, str) else col)


def epoch_ms_instant(col: Column | str) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def week_end(ts: Column | str) -> Column:
    """The Sunday (UTC) ending the Monday-to-Sunday week that holds the instant."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    day = F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")
    # Day 0 (1970-01-01) was a Thursday, so (day + 3) mod 7 is 0 on Mondays.
    return F.date_from_unix_date(day + 6 - F.pmod(day + 3, F.lit(7)))


def month_end(ts: Column | str) -> Column:
    """Last day of the UTC calendar month that holds the instant."""
    return F.last_day(utc_date(ts))


def elapsed_seconds(later: Column | str, earlier: Column | str, wrap_day: bool = False) -> Column:
    """Whole seconds from ``earlier`` to ``later``, floored; null when either is null.

    With ``wrap_day`` the value is taken modulo one day into 0..86399, which is what a
    duration's seconds-of-day component gives.
    """
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    seconds = F.floor(micros / F.lit(1_000_000)).cast("long")
    if wrap_day:
        seconds = F.pmod(seconds, F.lit(SECONDS_PER_DAY).cast("long"))
    return seconds
