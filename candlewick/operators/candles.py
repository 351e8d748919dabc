"""Building, resampling and ranking candles.

``build_candles`` turns trades into OHLCV bars; ``resample_candles`` rolls finished candles
up to a coarser interval that nests them. Both are one grouped aggregate with partial
(map-side) aggregation, so a hot symbol collapses to one partial row per task and bucket
before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import ids
from candlewick.functions import intervals as iv
from candlewick.operators.decode import CANDLE_FIELDS

CANDLE_COLUMNS = ["open_time", "open", "high", "low", "close", "volume", "close_time", "quote_volume", "trades", "taker_buy_base", "taker_buy_quote"]


def distinct_trades(trades: DataFrame) -> DataFrame:
    """One row per trade id; repeated deliveries of a trade are identical rows.

    A shuffle on ``trade_id`` spreads evenly whatever the symbol skew.
    """
    return trades.dropDuplicates(["trade_id"])


def priced_trades(trades: DataFrame) -> DataFrame:
    """Distinct trades with a price: the input of every candle built from trades."""
    return distinct_trades(trades.select("trade_id", "symbol", "ts", "price", "qty", "taker_buy")).where(F.col("price").isNotNull())


def _trade_aggregates() -> list[Column]:
    order = F.struct(F.col("ts"), F.col("trade_id"))
    buy = F.coalesce(F.col("taker_buy"), F.lit(False))
    notional = F.col("price") * F.col("qty")
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("qty").alias("volume"),
        F.sum(notional).alias("quote_volume"),
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum(F.when(buy, F.col("qty"))), F.lit(0.0)).alias("taker_buy_base"),
        F.coalesce(F.sum(F.when(buy, notional)), F.lit(0.0)).alias("taker_buy_quote"),
    ]


def _finish(df: DataFrame, interval: str, venue: str) -> DataFrame:
    return df.select(
        ids.stream_id(F.col("symbol"), F.lit(interval), venue).alias("stream_id"),
        "symbol",
        "open_time",
        "open",
        "high",
        "low",
        "close",
        "volume",
        iv.close_time(F.col("open_time"), interval).alias("close_time"),
        "quote_volume",
        "trades",
        "taker_buy_base",
        "taker_buy_quote",
    )


def candles_from_priced(trades: DataFrame, interval: str, venue: str = ids.DEFAULT_VENUE) -> DataFrame:
    """Candles at ``interval`` from trades that are already distinct and priced."""
    iv.check_interval(interval)
    bucketed = trades.withColumn("open_time", iv.bucket_start(F.col("ts"), interval))
    return _finish(bucketed.groupBy("symbol", "open_time").agg(*_trade_aggregates()), interval, venue)


def build_candles(trades: DataFrame, interval: str, venue: str = ids.DEFAULT_VENUE) -> DataFrame:
    """OHLCV candles per symbol and UTC bucket from raw trades (repeats and null prices dropped).

    Open and close are the first and last trade by ``(ts, trade_id)``; the taker sums count
    trades whose ``taker_buy`` is true (null counts as false) and are 0 when there are none.
    """
    return candles_from_priced(priced_trades(trades), interval, venue)


def _rollup_aggregates() -> list[Column]:
    order = F.col("open_time")
    return [
        F.min_by("open", order).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("quote_volume").alias("quote_volume"),
        F.sum("trades").alias("trades"),
        F.sum("taker_buy_base").alias("taker_buy_base"),
        F.sum("taker_buy_quote").alias("taker_buy_quote"),
    ]


def build_candles_all_intervals(trades: DataFrame, intervals: list[str] | None = None, venue: str = ids.DEFAULT_VENUE) -> DataFrame:
    """Candles at every interval in one job.

    Trades are reduced once to 1m candles; every interval tiles into whole minutes, so the
    coarser candles roll up from those. The 1m candles are tagged with each coarser bucket
    in one ``explode``, giving a single shuffle for all intervals instead of one scan each.
    """
    wanted = intervals or iv.INTERVALS
    minute = candles_from_priced(priced_trades(trades), "1m", venue).drop("stream_id", "close_time")
    coarse = [c for c in wanted if c != "1m"]
    tags = F.array(*[F.struct(F.lit(c).alias("interval"), iv.bucket_start(F.col("open_time"), c).alias("bucket")) for c in coarse])
    tagged = minute.select("*", F.explode(tags).alias("t")).select(
        F.col("t.interval").alias("interval"), "symbol", F.col("t.bucket").alias("bucket"), *[c for c in CANDLE_COLUMNS if c != "close_time"]
    )
    rolled = tagged.groupBy("interval", "symbol", "bucket").agg(*_rollup_aggregates()).withColumnRenamed("bucket", "open_time")
    parts = [rolled]
    if "1m" in wanted:
        parts.append(minute.select(F.lit("1m").alias("interval"), "symbol", "open_time", *[c for c in CANDLE_COLUMNS if c not in ("open_time", "close_time")]))
    allc = reduce(DataFrame.unionByName, parts)
    return allc.select(
        "interval",
        "symbol",
        "open_time",
        "open",
        "high",
        "low",
        "close",
        "volume",
        F.timestamp_micros(F.unix_micros(iv.bucket_end_for(F.col("open_time"), F.col("interval"))) - F.lit(1000)).alias("close_time"),
        "quote_volume",
        "trades",
        "taker_buy_base",
        "taker_buy_quote",
    )


def resample_candles(candles: DataFrame, target: str) -> DataFrame:
    """Roll final candles of finer streams up to ``target``.

    Only streams whose interval nests in ``target`` take part (each target bucket is a
    whole number of aligned source buckets). One row per source stream and target bucket:
    open of its earliest candle, close of its latest, extremes and sums (nulls skipped).
    """
    iv.check_interval(target)
    sources = [c for c in iv.INTERVALS if iv.nests(c, target)]
    src = candles.withColumn("src_interval", ids.interval_of(F.col("stream_id"))).where(F.col("src_interval").isin(sources))
    bucketed = src.withColumn("bucket", iv.bucket_start(F.col("open_time"), target))
    rolled = bucketed.groupBy(F.col("stream_id").alias("source_stream_id"), "bucket").agg(*_rollup_aggregates())
    return rolled.select(
        ids.with_interval(F.col("source_stream_id"), target).alias("stream_id"),
        "source_stream_id",
        F.col("bucket").alias("open_time"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        iv.close_time(F.col("bucket"), target).alias("close_time"),
        "quote_volume",
        "trades",
        "taker_buy_base",
        "taker_buy_quote",
    )


def resample_from(candles: DataFrame, key: str, target: str) -> DataFrame:
    """Roll candles keyed by ``key`` (for example symbol) up to ``target``; input must nest."""
    bucketed = candles.withColumn("bucket", iv.bucket_start(F.col("open_time"), target))
    rolled = bucketed.groupBy(key, "bucket").agg(*_rollup_aggregates())
    return rolled.select(
        key,
        F.col("bucket").alias("open_time"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        iv.close_time(F.col("bucket"), target).alias("close_time"),
        "quote_volume",
        "trades",
        "taker_buy_base",
        "taker_buy_quote",
    )


def latest_candles(candles: DataFrame, limit: int = 100) -> DataFrame:
    """The newest ``limit`` candles of each stream, rank 1 the newest.

    ``row_number`` filtered by a literal bound plans as a per-partition group limit, so each
    task keeps at most ``limit`` rows per stream before the window's shuffle.
    """
    if not 1 <= int(limit) <= 1000:
        raise ValueError("limit must be between 1 and 1000")
    w = Window.partitionBy("stream_id").orderBy(F.col("open_time").desc())
    return candles.select("stream_id", "open_time", "close", F.row_number().over(w).alias("rank")).where(F.col("rank") <= int(limit)).select(
        "stream_id", "open_time", "rank", "close"
    )
