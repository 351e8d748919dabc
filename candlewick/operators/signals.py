"""Trading signals that are posted to topics, and what became of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions import jsontext
from candlewick.operators.asof import as_of


def posted_signals(messages: DataFrame) -> DataFrame:
    """(message_id, symbol, side, score, published_at) of each message that is a signal to buy or sell a symbol.

    The content is a JSON object with the ``type`` 'signal'. ``score`` is null unless it is a JSON number.
    """
    content = messages.select("message_id", "published_at", jsontext.parsed(F.col("content")).alias("v")).where(jsontext.is_object(F.col("v")))
    said = lambda name: jsontext.text_at(F.col("v"), name)
    signals = content.select("message_id", said("symbol").alias("symbol"), said("side").alias("side"), jsontext.number_at(F.col("v"), "score").alias("score"), "published_at", said("type").alias("type"))
    return signals.where((F.col("type") == "signal") & F.col("symbol").isNotNull() & F.col("side").isin("buy", "sell")).drop("type")


def signal_outcomes(messages: DataFrame, trades: DataFrame, hours: int = 24) -> DataFrame:
    """Each posted signal with its symbol's price when it was posted and ``hours`` later, and the gain in percent.

    A price is that of the last priced trade up to then, however old, and null without one. The later price is
    null too while the newest trade of any symbol is older than its time. A fall is a gain for a signal to sell.
    """
    later = F.col("published_at") + F.expr(f"INTERVAL {int(hours)} HOURS")
    moments = posted_signals(messages).select("*", F.explode(F.array("published_at", later)).alias("ts"))
    priced = as_of(moments, trades.where("price is not null").select("symbol", "ts", "trade_id", "price"), "symbol", "ts", "price", ("trade_id",))
    newest = trades.agg(F.max("ts")).scalar()
    at = lambda moment: F.max(F.when(F.col("ts") == moment, F.col("price")))
    outcomes = priced.groupBy("message_id", "symbol", "side", "score", "published_at").agg(at(F.col("published_at")).alias("entry_price"), at(later).alias("_exit"))
    outcomes = outcomes.withColumn("exit_price", F.when(later <= newest, F.col("_exit"))).drop("_exit")
    gain = 100 * (F.col("exit_price") - F.col("entry_price")) / F.col("entry_price")
    return outcomes.withColumn("gain_pct", F.when(F.col("side") == "sell", -gain).otherwise(gain))
