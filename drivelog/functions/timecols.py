"""Nanosecond stamp conversions in exact integer arithmetic, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NS_PER_S = 1_000_000_000


def ns_to_micros(ts_ns: Column) -> Column:
    """Microseconds since 1970, floored."""
    return F.when(ts_ns >= 0, F.call_function("div", ts_ns, F.lit(1000).cast("long"))).otherwise(
        F.call_function("div", ts_ns - F.lit(999), F.lit(1000).cast("long")))


def ns_to_timestamp(ts_ns: Column) -> Column:
    """The stamp as a timestamp (an instant), floored to the microsecond."""
    return F.timestamp_micros(ns_to_micros(ts_ns))


def ns_to_seconds(ts_ns: Column) -> Column:
    """Whole seconds, ``ts_ns div 1e9`` (floored)."""
    return F.when(ts_ns >= 0, F.call_function("div", ts_ns, F.lit(NS_PER_S).cast("long"))).otherwise(
        F.call_function("div", ts_ns - F.lit(NS_PER_S - 1), F.lit(NS_PER_S).cast("long")))


def ns_fraction(ts_ns: Column) -> Column:
    """``ts_ns mod 1e9`` as nine digits with leading zeros."""
    return F.lpad(F.pmod(ts_ns, F.lit(NS_PER_S).cast("long")).cast("string"), 9, "0")


def ns_to_text(ts_ns: Column, sep: str = "T") -> Column:
    """``YYYY-MM-DD<sep>HH:MM:SS.ffffff`` in UTC with microseconds floored."""
    us = ns_to_micros(ts_ns)
    secs = F.when(us >= 0, F.call_function("div", us, F.lit(1_000_000).cast("long"))).otherwise(
        F.call_function("div", us - F.lit(999_999), F.lit(1_000_000).cast("long")))
    micro = F.pmod(us, F.lit(1_000_000).cast("long"))
    days = F.when(secs >= 0, F.call_function("div", secs, F.lit(86_400).cast("long"))).otherwise(
        F.call_function("div", secs - F.lit(86_399), F.lit(86_400).cast("long")))
    sod = F.pmod(secs, F.lit(86_400).cast("long"))
    hh = F.call_function("div", sod, F.lit(3600).cast("long"))
    mm = F.call_function("div", F.pmod(sod, F.lit(3600).cast("long")), F.lit(60).cast("long"))
    ss = F.pmod(sod, F.lit(60).cast("long"))
    date = F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd")

    def two(c):
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(date, F.lit(sep), two(hh), F.lit(":"), two(mm), F.lit(":"), two(ss), F.lit("."),
                    F.lpad(micro.cast("string"), 6, "0"))
