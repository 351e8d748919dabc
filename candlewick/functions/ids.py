"""Stream ids: ``{venue}-{lower(symbol)}-{interval}``; the interval is never lower-cased."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_VENUE = "kestrel"


def stream_id(symbol: Column, interval: Column, venue: str = DEFAULT_VENUE) -> Column:
    return F.concat(F.lit(venue + "-"), F.lower(symbol), F.lit("-"), interval)


def interval_of(stream: Column) -> Column:
    """The interval code of a stream id: the text after its last '-'."""
    return F.substring_index(stream, "-", -1)


def with_interval(stream: Column, interval: str) -> Column:
    """The same stream id with its interval replaced."""
    return F.concat(F.regexp_replace(stream, "-[^-]*$", ""), F.lit("-" + interval))
