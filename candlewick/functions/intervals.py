"""Candle intervals and UTC bucket arithmetic.

Buckets are half-open and in UTC. Fixed durations align to the Unix epoch, ``1w`` to Monday
00:00 and ``1M`` to the first of the month. All arithmetic is on epoch microseconds or
Unix days, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 15 case-sensitive interval codes, finest first.
INTERVALS = ["1m", "3m", "5m", "15m", "30m", "1h", "2h", "4h", "6h", "8h", "12h", "1d", "3d", "1w", "1M"]

# Length in seconds of every fixed-duration interval (all but the calendar month).
INTERVAL_SECONDS = {
    "1m": 60,
    "3m": 180,
    "5m": 300,
    "15m": 900,
    "30m": 1800,
    "1h": 3600,
    "2h": 7200,
    "4h": 14400,
    "6h": 21600,
    "8h": 28800,
    "12h": 43200,
    "1d": 86400,
    "3d": 259200,
    "1w": 604800,
}

MONTH = "1M"
_MICROS = 1_000_000
_DAY_US = 86400 * _MICROS
# 1970-01-05, the first Monday after the epoch, in microseconds: the origin of weekly buckets.
_WEEK_ORIGIN_US = 4 * _DAY_US


def check_interval(interval: str) -> str:
    if interval not in INTERVALS:
        raise ValueError(f"unknown interval {interval!r}; expected one of {' '.join(INTERVALS)}")
    return interval


def _origin_us(interval: str) -> int:
    return _WEEK_ORIGIN_US if interval == "1w" else 0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ts: Column | str, interval: str) -> Column:
    """Start of the ``interval`` bucket holding timestamp ``ts``."""
    check_interval(interval)
    us = F.unix_micros(_col(ts))
    if interval == MONTH:
        day = F.date_from_unix_date(F.floor(us / F.lit(_DAY_US)).cast("int"))
        return F.timestamp_micros(F.unix_date(F.trunc(day, "month")).cast("long") * F.lit(_DAY_US))
    size = INTERVAL_SECONDS[interval] * _MICROS
    origin = _origin_us(interval)
    return F.timestamp_micros(us - F.pmod(us - F.lit(origin), F.lit(size)))


def bucket_end(start: Column | str, interval: str) -> Column:
    """Exclusive end of the bucket that starts at ``start``."""
    check_interval(interval)
    start = _col(start)
    if interval == MONTH:
        day = F.date_from_unix_date(F.floor(F.unix_micros(start) / F.lit(_DAY_US)).cast("int"))
        return F.timestamp_micros(F.unix_date(F.add_months(day, 1)).cast("long") * F.lit(_DAY_US))
    return F.timestamp_micros(F.unix_micros(start) + F.lit(INTERVAL_SECONDS[interval] * _MICROS))


def close_time(start: Column | str, interval: str) -> Column:
    """Close time of a candle: one millisecond before its bucket ends."""
    return F.timestamp_micros(F.unix_micros(bucket_end(start, interval)) - F.lit(1000))


def nests(source: str, target: str) -> bool:
    """True when every ``target`` bucket is a whole number of aligned ``source`` buckets."""
    check_interval(source)
    check_interval(target)
    if source == target:
        return True
    if target == MONTH:
        # Months start on a day boundary, so whole days (and finer) tile them; 3d and 1w do not.
        return source in INTERVAL_SECONDS and 86400 % INTERVAL_SECONDS[source] == 0
    if source == MONTH:
        return False
    s, t = INTERVAL_SECONDS[source], INTERVAL_SECONDS[target]
    if t % s:
        return False
    # Aligned when the target origin is itself a source bucket boundary.
    return (_origin_us(target) - _origin_us(source)) % (s * _MICROS) == 0


def _param(interval_col: Column, values: dict) -> Column:
    table = F.create_map(*[x for k, v in values.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(table, interval_col)


def _size_us(interval_col: Column) -> Column:
    return _param(interval_col, {k: v * _MICROS for k, v in INTERVAL_SECONDS.items()})


def _origin_us_col(interval_col: Column) -> Column:
    return _param(interval_col, {k: _origin_us(k) for k in INTERVAL_SECONDS})


def _month_start_us(us: Column, months: int = 0) -> Column:
    day = F.date_from_unix_date(F.floor(us / F.lit(_DAY_US)).cast("int"))
    first = F.trunc(day, "month")
    if months:
        first = F.add_months(first, months)
    return F.unix_date(first).cast("long") * F.lit(_DAY_US)


def bucket_start_for(ts: Column | str, interval_col: Column) -> Column:
    """Bucket start when the interval is a per-row column; null for an unknown code.

    Fixed intervals use their size and origin looked up from a literal map, so the
    expression stays small whatever the number of codes.
    """
    us = F.unix_micros(_col(ts))
    size, origin = _size_us(interval_col), _origin_us_col(interval_col)
    fixed = F.timestamp_micros(us - F.pmod(us - origin, size))
    return F.when(interval_col == F.lit(MONTH), F.timestamp_micros(_month_start_us(us))).otherwise(fixed)


def bucket_end_for(start: Column | str, interval_col: Column) -> Column:
    """Exclusive end of the bucket starting at ``start``, for a per-row interval."""
    us = F.unix_micros(_col(start))
    fixed = F.timestamp_micros(us + _size_us(interval_col))
    return F.when(interval_col == F.lit(MONTH), F.timestamp_micros(_month_start_us(us, 1))).otherwise(fixed)


def previous_start_for(start: Column | str, interval_col: Column) -> Column:
    """Start of the bucket before the one starting at ``start``, for a per-row interval."""
    us = F.unix_micros(_col(start))
    fixed = F.timestamp_micros(us - _size_us(interval_col))
    return F.when(interval_col == F.lit(MONTH), F.timestamp_micros(_month_start_us(us, -1))).otherwise(fixed)


def bucket_index_for(start: Column | str, interval_col: Column) -> Column:
    """Ordinal of the bucket starting at ``start`` (consecutive buckets differ by one)."""
    start = _col(start)
    us = F.unix_micros(start)
    fixed = F.floor((us - _origin_us_col(interval_col)) / _size_us(interval_col)).cast("long")
    day = F.date_from_unix_date(F.floor(us / F.lit(_DAY_US)).cast("int"))
    month = (F.year(day) * 12 + F.month(day)).cast("long")
    return F.when(interval_col == F.lit(MONTH), month).otherwise(fixed)
