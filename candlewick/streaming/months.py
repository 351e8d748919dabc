"""Candles of calendar months from a stream of day candles."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlewick.functions import ids
from candlewick.functions import intervals as iv
from candlewick.operators.decode import CANDLE_FIELDS

#: What a month keeps of each day.
DAY_FIELDS = ["open", "high", "low", "close", "volume", "quote_volume", "trades", "taker_buy_base", "taker_buy_quote"]
_OUT = (
    "stream_id STRING, open_time TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, close_time TIMESTAMP, quote_volume DOUBLE, "
    "trades BIGINT, taker_buy_base DOUBLE, taker_buy_quote DOUBLE, days BIGINT"
)


def _month(days: dict[str, list]) -> dict:
    """The month's candle from its days' fields by day: sums skip nulls and are null if all are."""
    columns = dict(zip(DAY_FIELDS, zip(*[days[d] for d in sorted(days, key=int)], strict=True), strict=True))
    out = {"open": columns["open"][0], "high": max(columns["high"]), "low": min(columns["low"]), "close": columns["close"][-1]}
    for name in DAY_FIELDS[4:]:
        known = [x for x in columns[name] if x is not None]
        out[name] = sum(known) if known else None
    # A column of whole numbers with a null comes from Arrow as one of floats.
    trades = None if out["trades"] is None else int(out["trades"])
    return out | {"trades": trades, "days": len(days)}


def _fold(name: str, month: pd.Timestamp, end: int, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    held = json.loads(state.get[0]) if state.exists else {}
    if state.hasTimedOut:
        state.remove()
        close = pd.Timestamp(int(end) - 1, unit="ms", tz="UTC")
        yield pd.DataFrame([{"stream_id": name, "open_time": pd.Timestamp(month), "close_time": close} | _month(held)])
        return
    for batch in batches:
        columns = [[None if pd.isna(x) else x for x in batch[c].tolist()] for c in DAY_FIELDS]
        for day, *fields in zip(batch["_day"].tolist(), *columns, strict=True):
            held.setdefault(str(day), fields)
    state.update((json.dumps(held),))
    state.setTimeoutTimestamp(int(end) - 1)


def fold_months(days: DataFrame) -> DataFrame:
    """One candle for each stream and UTC month with a day candle, once the watermark reaches the month's end.

    ``days`` has ``stream_id``, ``open_time``, DAY_FIELDS and ``event``, a column with a watermark. The state
    of a month is its days so far, 31 at most, so a repeated day counts once, and the result is the same
    however the stream is cut into batches. ``days`` in the result counts them.
    """
    start = iv.bucket_start(F.col("open_time"), iv.MONTH)
    end = F.unix_millis(iv.bucket_end(start, iv.MONTH))
    rows = days.select("stream_id", start.alias("_month"), end.alias("_end"), "event", F.unix_millis("open_time").alias("_day"), *DAY_FIELDS)
    months = rows.groupBy("stream_id", "_month", "_end").applyInPandasWithState(
        lambda key, batches, state: _fold(*key, batches, state), _OUT, "days STRING", "append", GroupStateTimeout.EventTimeTimeout
    )
    return months.withColumn("stream_id", ids.with_interval(F.col("stream_id"), iv.MONTH))


def resample_months(candles: DataFrame, lateness: str = "4 days") -> DataFrame:
    """Month candles of each stream of final day candles, each once its month has closed.

    A month closes when the newest open time of any stream, less ``lateness``, reaches its end. Days that
    are missing are not filled; a candle that comes again counts once.
    """
    return fold_months(candles.withWatermark("open_time", lateness).withColumn("event", F.col("open_time")))


def months_of_days(candles: DataFrame) -> DataFrame:
    """Month candles from the table of day candles that a windowed query appends to, in the order of days.

    ``symbol`` is kept. A month closes with the first day that ends at its end or later.
    """
    days = candles.withColumn("event", F.col("open_time") + F.expr("INTERVAL 1 DAY")).withWatermark("event", "0 seconds")
    # The symbol's own letters can't be had from the stream id, which is in lower case.
    named = fold_months(days.withColumn("stream_id", F.concat_ws("\n", "symbol", "stream_id")))
    symbol, stream = (F.substring_index("stream_id", "\n", n) for n in (1, -1))
    return named.select(stream.alias("stream_id"), symbol.alias("symbol"), *CANDLE_FIELDS)
