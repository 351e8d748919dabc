"""Trade-level reports: repeats, lateness, VWAP, taker share, top symbols, last price,
quantiles and heavy hitters. Every report is a grouped aggregate that Spark partially
aggregates per task, so a hot symbol is reduced before its shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import timetext
from candlewick.operators.candles import distinct_trades


def dedupe_trades(trades: DataFrame) -> DataFrame:
    """One row per trade id with its fields and ``copies``, the number of deliveries."""
    cols = ["symbol", "ts", "price", "qty", "taker_buy", "received_at"]
    agg = trades.groupBy("trade_id").agg(F.first(F.struct(*cols)).alias("t"), F.count(F.lit(1)).alias("copies"))
    return agg.select("trade_id", *[F.col("t")[c].alias(c) for c in cols], "copies")


def late_trades(trades: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Per symbol: distinct trades, those received more than the threshold after ``ts``, and the worst delay."""
    t = distinct_trades(trades.select("trade_id", "symbol", "ts", "received_at"))
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1e6)
    return t.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count(F.when(delay > F.lit(float(threshold_seconds)), 1)).alias("late"),
        F.max(delay).alias("max_delay_seconds"),
    )


def _priced(trades: DataFrame) -> DataFrame:
    t = distinct_trades(trades.select("trade_id", "symbol", "ts", "price", "qty", "taker_buy"))
    return t.where(F.col("price").isNotNull()).withColumn("day", timetext.day_of(F.col("ts")))


def vwap_candles(trades: DataFrame) -> DataFrame:
    """Daily volume-weighted average price, volume and trade count per symbol."""
    return (
        _priced(trades)
        .groupBy("symbol", "day")
        .agg(F.sum(F.col("price") * F.col("qty")).alias("_notional"), F.sum("qty").alias("volume"), F.count(F.lit(1)).alias("trades"))
        .select("symbol", "day", (F.col("_notional") / F.col("volume")).alias("vwap"), "volume", "trades")
    )


def taker_buy_share(trades: DataFrame) -> DataFrame:
    """Daily share of quantity bought by takers per symbol; null sides are counted apart."""
    t = distinct_trades(trades.select("trade_id", "symbol", "ts", "qty", "taker_buy")).withColumn("day", timetext.day_of(F.col("ts")))
    agg = t.groupBy("symbol", "day").agg(
        F.sum(F.when(F.col("taker_buy"), F.col("qty")).when(F.col("taker_buy").isNotNull(), F.lit(0.0))).alias("buy_qty"),
        F.sum(F.when(F.col("taker_buy").isNotNull(), F.col("qty"))).alias("total_qty"),
        F.count(F.when(F.col("taker_buy").isNull(), 1)).alias("null_side"),
    )
    return agg.select("symbol", "day", "buy_qty", "total_qty", (F.col("buy_qty") / F.col("total_qty")).alias("share"), "null_side")


def top_volume_symbols(trades: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` symbols with the largest quote volume per day; ties by symbol."""
    daily = _priced(trades).groupBy("day", "symbol").agg(F.sum(F.col("price") * F.col("qty")).alias("quote_volume"))
    w = Window.partitionBy("day").orderBy(F.col("quote_volume").desc(), F.col("symbol"))
    return daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(k)).select("day", "rank", "symbol", "quote_volume")


def last_trade_price(trades: DataFrame) -> DataFrame:
    """Per symbol, the priced trade with the greatest ``(ts, trade_id)``."""
    t = trades.where(F.col("price").isNotNull())
    last = F.max_by(F.struct("price", "ts", "trade_id"), F.struct("ts", "trade_id")).alias("t")
    return t.groupBy("symbol").agg(last).select("symbol", "t.price", "t.ts", "t.trade_id")


def approx_price_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily 5th, 50th and 95th percentile price per symbol from a mergeable quantile sketch.

    The sketch's rank error is 1/accuracy of the group size; each returned value is a price
    from the group.
    """
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy).alias("q")
    agg = _priced(trades).groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("trades"), q)
    return agg.select("symbol", "day", "trades", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


def heavy_hitter_symbols(trades: DataFrame, share: float = 0.1) -> DataFrame:
    """Per UTC day, every symbol with more than ``share`` of the day's rows, with its count.

    Counts are exact: a (day, symbol) count is a partial aggregate whose state is one
    number per group, so it costs no more than a sketch here.
    """
    counts = trades.select("symbol", timetext.day_of(F.col("ts")).alias("day")).groupBy("day", "symbol").agg(F.count(F.lit(1)).alias("est_count"))
    totals = counts.groupBy("day").agg(F.sum("est_count").alias("_n"))
    return counts.join(totals, "day").where(F.col("est_count") > F.col("_n") * F.lit(float(share))).select("day", "symbol", "est_count")
