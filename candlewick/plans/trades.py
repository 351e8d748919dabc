"""Jobs over the ``trades`` table: candles, indicators built from them, and trade reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import candles, indicators, market, trades
from candlewick.sources.tables import load


def _trades(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "trades")


def build_candles(spark: SparkSession, root: str, interval: str = "1h") -> DataFrame:
    """OHLCV candles per symbol at one interval, built from trades."""
    return candles.build_candles(_trades(spark, root), interval)


def build_candles_all_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Candles at all 15 intervals in one job, rolled up from 1m candles."""
    return candles.build_candles_all_intervals(_trades(spark, root))


def hourly_close_moving_average(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Five-candle moving average of each symbol's hourly close, built from trades."""
    hourly = candles.build_candles(_trades(spark, root), "1h")
    return indicators.moving_average(hourly, n, key="symbol")


def hourly_rsi_from_trades(spark: SparkSession, root: str, period: int = 14) -> DataFrame:
    """Fourteen-period Wilder RSI of each symbol's hourly close, built from trades."""
    hourly = candles.build_candles(_trades(spark, root), "1h")
    return indicators.rsi(hourly, period, key="symbol")


def resample_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Hourly candles built directly against 1m candles rolled up to hours, per symbol and hour."""
    priced = candles.priced_trades(_trades(spark, root))
    direct = candles.candles_from_priced(priced, "1h").drop("stream_id")
    minute = candles.candles_from_priced(priced, "1m").drop("stream_id")
    rolled = candles.resample_from(minute, "symbol", "1h")
    d = direct.alias("d")
    r = rolled.alias("r")
    j = d.join(r, ["symbol", "open_time"], "full_outer")

    def close(a: str, b: str) -> F.Column:
        x, y = F.col(f"d.{a}"), F.col(f"r.{b}")
        return F.coalesce(F.abs(x - y) <= F.lit(1e-9) * F.greatest(F.abs(x), F.abs(y)), F.lit(False))

    exact = F.lit(True)
    for c in ["open", "high", "low", "close", "trades"]:
        exact = exact & F.coalesce(F.col(f"d.{c}") == F.col(f"r.{c}"), F.lit(False))
    for c in ["volume", "quote_volume", "taker_buy_base", "taker_buy_quote"]:
        exact = exact & close(c, c)
    return j.select(
        "symbol",
        "open_time",
        F.col("d.close").alias("direct_close"),
        F.col("r.close").alias("resampled_close"),
        F.col("d.volume").alias("direct_volume"),
        F.col("r.volume").alias("resampled_volume"),
        exact.alias("match"),
    )


def dedupe_trades(spark: SparkSession, root: str) -> DataFrame:
    """One row per trade id with the number of times it was delivered."""
    return trades.dedupe_trades(_trades(spark, root))


def late_trades(spark: SparkSession, root: str, threshold_seconds: float = 60.0) -> DataFrame:
    """Per symbol: trades, trades that landed late, and the worst delay."""
    return trades.late_trades(_trades(spark, root), threshold_seconds)


def vwap_candles(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume-weighted average price per symbol."""
    return trades.vwap_candles(_trades(spark, root))


def taker_buy_share(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of traded quantity bought by takers, per symbol."""
    return trades.taker_buy_share(_trades(spark, root))


def top_volume_symbols(spark: SparkSession, root: str) -> DataFrame:
    """The five symbols with the largest quote volume each day."""
    return trades.top_volume_symbols(_trades(spark, root), 5)


def last_trade_price(spark: SparkSession, root: str) -> DataFrame:
    """Latest traded price per symbol."""
    return trades.last_trade_price(_trades(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily 5th, 50th and 95th percentile price per symbol."""
    return trades.approx_price_quantiles(_trades(spark, root))


def heavy_hitter_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols with more than a tenth of each day's trade rows."""
    return trades.heavy_hitter_symbols(_trades(spark, root), 0.1)


def rolling_24h_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Last price, change, extremes and volume of each symbol over the 24 hours before every whole hour."""
    return market.rolling_ticker(_trades(spark, root), 24)


def benchmark_beta(spark: SparkSession, root: str, benchmark: str = "ORVEXUSDT") -> DataFrame:
    """How strongly each symbol's hourly returns move with those of a benchmark symbol."""
    return market.benchmark_beta(_trades(spark, root), benchmark)
