"""Timestamp text: strict ISO parsing and the naive ISO format used in stored records.

Both directions work on epoch microseconds with an explicit UTC offset, so neither depends
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-ddTHH:mm:ss' with an optional fraction and an optional 'Z'.
ISO_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"
# The same with '+00:00' also accepted as the UTC suffix.
ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)?$"

_DAY_US = 86_400_000_000


def parse_utc(text: Column, pattern: str = ISO_Z) -> Column:
    """Parse naive-or-UTC ISO text as a UTC instant; null when it does not match ``pattern``."""
    bare = F.regexp_replace(text, r"(Z|\+00:00)$", "")
    return F.when(text.rlike(pattern), F.concat(bare, F.lit("Z")).try_cast("timestamp"))


def day_of(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


def hour_of(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(3_600_000_000)))


def yyyymmdd(ts: Column) -> Column:
    """UTC day of a timestamp as 'yyyyMMdd' text."""
    return F.date_format(day_of(ts), "yyyyMMdd")


def naive_iso(ts: Column) -> Column:
    """UTC naive ISO text: 'yyyy-MM-ddTHH:mm:ss', plus '.ffffff' only when micros are not zero."""
    us = F.unix_micros(ts)
    tod = F.pmod(us, F.lit(_DAY_US))
    secs = F.floor(tod / F.lit(1_000_000))
    micros = F.pmod(tod, F.lit(1_000_000))
    base = F.concat(
        F.date_format(day_of(ts), "yyyy-MM-dd"),
        F.format_string("T%02d:%02d:%02d", F.floor(secs / 3600), F.floor(F.pmod(secs, F.lit(3600)) / 60), F.pmod(secs, F.lit(60))),
    )
    return F.when(micros == 0, base).otherwise(F.concat(base, F.format_string(".%06d", micros)))
