"""One daily candle history from every source that has day candles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import ids
from candlewick.operators import candles, decode, klines

#: Best first. A day is taken whole from the first source that has it.
SOURCES = ["final", "topic", "page", "trades"]
_VALUES = [c for c in decode.CANDLE_FIELDS if c != "open_time"]


def _versions(rows: DataFrame, source: str, finished: Column, *newer: Column) -> DataFrame:
    """Day candles of one source; ``_rank`` is least for the version to take, null for one that doesn't count."""
    order = [*newer, *[F.lit(0)] * (2 - len(newer))]
    rank = F.struct(F.lit(SOURCES.index(source)).alias("source"), *[(-c).cast("long").alias(f"newer_{i}") for i, c in enumerate(order)])
    return rows.select("stream_id", "open_time", F.struct(*_VALUES).alias("_candle"), F.when(finished, rank).alias("_rank"))


def unify_days(final: DataFrame, records: DataFrame, pages: DataFrame, trades: DataFrame, venue: str = ids.DEFAULT_VENUE) -> DataFrame:
    """Each day of each stream from the best source that has it, with that ``source`` and how many ``sources`` have it.

    ``final`` holds finished day candles. Topic records, exchange pages and trades count only for days that
    were over when the record was appended, the page fetched or the newest trade of any symbol made. Of
    several versions in a source the newest counts. Values of two sources are never mixed, so a null stays.

    The versions of all sources meet in one aggregate, which each task begins before rows move. Versions
    that don't count take part without a rank, so that records are parsed once rather than for a filter too.
    """
    over = lambda at: F.coalesce(at >= F.col("open_time") + F.expr("INTERVAL 1 DAY"), F.lit(False))
    decoded = decode.decode_candles(records.where(F.col("topic").endswith("-1d")))
    read = klines.klines_with_status(pages.where(F.col("interval") == "1d"), venue)
    built = candles.build_candles(trades, "1d", venue)
    versions = [
        _versions(final, "final", F.lit(True)),
        _versions(decoded, "topic", F.col("valid") & over(F.col("timestamp")), F.col("offset")),
        _versions(read, "page", F.col("valid") & over(F.col("fetched_at")), F.col("ingest_seq"), F.col("position")),
        _versions(built, "trades", over(trades.agg(F.max("ts")).scalar())),
    ]
    every = versions[0]
    for more in versions[1:]:
        every = every.unionByName(more)
    best = every.groupBy("stream_id", "open_time").agg(
        F.min_by("_candle", "_rank").alias("_candle"), F.min("_rank").alias("_rank"), F.expr("bit_or(shiftleft(1, _rank.source))").alias("_in")
    )
    names = F.array(*map(F.lit, SOURCES))
    fields = [F.col("open_time") if c == "open_time" else F.col(f"_candle.{c}") for c in decode.CANDLE_FIELDS]
    return best.where("_rank is not null").select("stream_id", *fields, names[F.col("_rank.source")].alias("source"), F.bit_count("_in").alias("sources"))
