"""The market at a glance: a rolling ticker, and how symbols move with a benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators import candles


def rolling_ticker(trades: DataFrame, hours: int = 24) -> DataFrame:
    """Per symbol and whole UTC hour: prices and volumes of the ``hours`` hours that end there.

    A symbol has a row as long as its window holds a trade, hours without trades included, up to the
    last whole hour by the newest trade of any symbol.

    Trades fold to one row an hour first. That row is a part of each window that covers it, so a window
    joins at most ``hours`` parts, and no hour's trades are read twice.
    """
    if int(hours) < 1:
        raise ValueError("a ticker covers at least one hour")
    parts = candles.build_candles(trades, "1h").select("symbol", "open_time", "open", "high", "low", "close", "volume", "quote_volume", "trades")
    newest = parts.agg(F.max("open_time")).scalar()
    ends = F.expr(f"sequence(open_time + INTERVAL 1 HOUR, open_time + INTERVAL {int(hours)} HOURS, INTERVAL 1 HOUR)")
    windows = parts.withColumn("as_of", F.explode(ends)).where(F.col("as_of") <= newest)
    ticker = windows.groupBy("symbol", "as_of").agg(
        F.min_by("open", "open_time").alias("open"),
        F.max_by("close", "open_time").alias("last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("quote_volume").alias("quote_volume"),
        F.sum("trades").alias("trades"),
    )
    change = 100 * (F.col("last") - F.col("open")) / F.col("open")
    return ticker.select("symbol", "as_of", "open", "last", change.alias("change_pct"), "high", "low", "volume", "quote_volume", "trades")


def hourly_returns(trades: DataFrame) -> DataFrame:
    """(symbol, open_time, log_return) of each hourly candle that directly follows another; others have no return."""
    closes = candles.build_candles(trades, "1h").select("symbol", "open_time", "close")
    by_hour = Window.partitionBy("symbol").orderBy("open_time")
    before = F.when(F.lag("open_time").over(by_hour) == F.col("open_time") - F.expr("INTERVAL 1 HOUR"), F.lag("close").over(by_hour))
    return closes.select("symbol", "open_time", F.log(F.col("close") / before).alias("log_return"))


def benchmark_beta(trades: DataFrame, benchmark: str) -> DataFrame:
    """Beta and correlation of each symbol's hourly returns with those of the symbol ``benchmark``.

    Only hours in which both have a return count. Beta is null for fewer than two such hours or if the
    benchmark's returns in them are all equal, correlation also if the symbol's are. Every other symbol with a
    candle has a row.
    """
    returns = hourly_returns(trades)
    base = returns.where((F.col("symbol") == benchmark) & F.col("log_return").isNotNull()).select("open_time", F.col("log_return").alias("_base"))
    pairs = returns.where(F.col("symbol") != benchmark).join(base, "open_time", "left")
    both = F.col("log_return").isNotNull() & F.col("_base").isNotNull()
    x, y = F.when(both, F.col("_base")), F.when(both, F.col("log_return"))
    moved = lambda c: (F.count(c) > 1) & (F.min(c) < F.max(c))
    return pairs.groupBy("symbol").agg(
        F.count(x).alias("n"),
        F.when(moved(x), F.covar_pop(y, x) / F.var_pop(x)).alias("beta"),
        F.when(moved(x) & moved(y), F.covar_pop(y, x) / (F.stddev_pop(x) * F.stddev_pop(y))).alias("correlation"),
    )
