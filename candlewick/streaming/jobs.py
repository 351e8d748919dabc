"""Streaming jobs over topic records, trades, API calls, pages and logs.

Each ``start_*`` function wires a streaming DataFrame to its sink with a stable query name
and its own checkpoint, so a restart on the same checkpoint resumes where it stopped.
Sinks are exactly-once: Spark's file sink (commit log) or ``foreachBatch`` writes that
overwrite one folder per batch id, so a replayed batch replaces itself.
"""

from __future__ import annotations

import json
from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from candlewick.functions import intervals as iv
from candlewick.operators import admission, decode, feeds, klines, logs, routing
from candlewick.operators.decode import CANDLE_FIELDS
from candlewick.sources import logstore, topics
from candlewick.streaming import months
from candlewick.streaming.sources import read_table_stream

FINAL_COLUMNS = [*CANDLE_FIELDS, "offset"]


def _writer(df: DataFrame, name: str, checkpoint: str, mode: str, available_now: bool, processing_time: str | None):
    w = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(mode)
    if processing_time:
        return w.trigger(processingTime=processing_time)
    return w.trigger(availableNow=True) if available_now else w


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---- running mean over the raw topic stream ------------------------------------------------


def running_mean(records: DataFrame) -> DataFrame:
    """Mean close per stream over every valid record so far (repeats and revisions count)."""
    return decode.valid_candles(records).groupBy("stream_id").agg(F.avg("close").alias("average"), F.count("close").alias("n"))


def start_running_mean(records: DataFrame, sink: str, checkpoint: str, name: str = "running_mean", available_now: bool = True, processing_time=None):
    """Emit updated means after each batch. State lives in the checkpoint; the sink holds the
    latest complete result (one row per stream), replaced per batch."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    w = _writer(running_mean(records), name, checkpoint, "complete", available_now, processing_time)
    return w.foreachBatch(write).start()


# ---- finalize candles: streaming newest-version dedupe ------------------------------------


def finalize_delay(interval: str, delay_intervals: int) -> str:
    """Watermark delay of ``delay_intervals`` intervals, plus 1 ms so that a candle is final
    only once the watermark is strictly past it (months count 31 days)."""
    seconds = iv.INTERVAL_SECONDS.get(interval, 31 * 86400) * int(delay_intervals)
    return f"{seconds} seconds 1 millisecond"


def finalize_candles(records: DataFrame, interval: str = "1m", delay_intervals: int = 100) -> DataFrame:
    """Each candle of one interval's topics once, in its greatest-offset version, after the
    watermark (newest open time minus the delay) passes it; later versions are dropped."""
    iv.check_interval(interval)
    v = decode.valid_candles(records.where(F.col("topic").endswith("-" + interval)))
    v = v.withWatermark("open_time", finalize_delay(interval, delay_intervals))
    newest = F.max_by(F.struct(*[c for c in FINAL_COLUMNS if c != "open_time"]), F.col("offset")).alias("v")
    agg = v.groupBy("stream_id", "open_time").agg(newest)
    return agg.select("stream_id", "open_time", *[F.col("v")[c].alias(c) for c in FINAL_COLUMNS if c != "open_time"])


def start_finalize_candles(records, sink, checkpoint, interval="1m", delay_intervals=100, name=None, available_now=True, processing_time=None):
    """Append each final candle once to the candle table at ``sink`` (Parquet file sink).

    Rows are repartitioned by stream, so one stream's candles of a batch land in one file
    and a downstream stream reads every stream's candles in open-time order.
    """
    out = finalize_candles(records, interval, delay_intervals).repartition("stream_id")
    w = _writer(out, name or f"finalize_candles-{interval}", checkpoint, "append", available_now, processing_time)
    return w.format("parquet").option("path", sink).start()


CANDLE_SCHEMA = (
    "stream_id STRING, symbol STRING, open_time TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, "
    "close_time TIMESTAMP, quote_volume DOUBLE, trades BIGINT, taker_buy_base DOUBLE, taker_buy_quote DOUBLE"
)
FINAL_SCHEMA = (
    "stream_id STRING, open_time TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, "
    "close_time TIMESTAMP, quote_volume DOUBLE, trades BIGINT, taker_buy_base DOUBLE, taker_buy_quote DOUBLE, offset BIGINT"
)


# ---- candles from a trade stream, any interval including calendar months ------------------

def _window_spec(interval: str) -> tuple[str, str | None]:
    seconds = iv.INTERVAL_SECONDS[interval]
    # Weekly buckets start on Monday: the epoch fell on a Thursday, four days after one.
    return f"{seconds} seconds", ("4 days" if interval == "1w" else None)


def stream_candles(trades: DataFrame, interval: str, lateness: str = "4 days", venue: str = "kestrel") -> DataFrame:
    """Candles from a trade stream, each emitted once when the watermark (newest trade time
    minus ``lateness``) reaches its bucket end. Repeated trade ids are dropped within the
    lateness bound; trades without a price are skipped.

    Trades fold into Spark's event-time windows (JVM state, partial aggregation). Calendar months
    have no fixed length: see ``start_month_candles``.
    """
    iv.check_interval(interval)
    if interval == iv.MONTH:
        raise ValueError("a month is no fixed window; start_month_candles builds its candles from days")
    t = trades.where(F.col("price").isNotNull()).withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["trade_id"])
    duration, start_time = _window_spec(interval)
    win = F.window("ts", duration, startTime=start_time) if start_time else F.window("ts", duration)
    order = F.struct(F.col("ts"), F.col("trade_id"))
    buy = F.coalesce(F.col("taker_buy"), F.lit(False))
    notional = F.col("price") * F.col("qty")
    agg = t.groupBy("symbol", win.alias("w")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("qty").alias("volume"),
        F.sum(notional).alias("quote_volume"),
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum(F.when(buy, F.col("qty"))), F.lit(0.0)).alias("taker_buy_base"),
        F.coalesce(F.sum(F.when(buy, notional)), F.lit(0.0)).alias("taker_buy_quote"),
    )
    return agg.select(
        F.concat(F.lit(venue + "-"), F.lower("symbol"), F.lit("-" + interval)).alias("stream_id"),
        "symbol",
        F.col("w.start").alias("open_time"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        F.timestamp_micros(F.unix_micros("w.end") - F.lit(1000)).alias("close_time"),
        "quote_volume",
        "trades",
        "taker_buy_base",
        "taker_buy_quote",
    )


def start_stream_candles(trades, sink, checkpoint, interval="1h", lateness="4 days", name=None, available_now=True, processing_time=None):
    """Append closed candles to the candle table at ``sink``."""
    out = stream_candles(trades, interval, lateness)
    w = _writer(out, name or f"stream_candles-{interval}", checkpoint, "append", available_now, processing_time)
    return w.format("parquet").option("path", sink).start()


def start_month_candles(trades, days, sink, checkpoint, lateness="4 days", name="month_candles", available_now=True, processing_time=None):
    """Append calendar-month candles to the table at ``sink``, each once its month has closed.

    One query folds trades to day candles in the table at ``days``, a second one those to months, so only
    days, at most 31 a month, reach Python. A month closes with the first day candle of any symbol that
    ends at its end or later. With ``available_now`` the first query is done before the second starts;
    otherwise both go on side by side. Returns the second.
    """
    spark = trades.sparkSession
    first = start_stream_candles(trades, days, f"{checkpoint}/days", "1d", lateness, f"{name}-days", available_now, processing_time)
    if available_now:
        run_until_done(first)
    closed = months.months_of_days(read_table_stream(spark, days, CANDLE_SCHEMA))
    w = _writer(closed, name, f"{checkpoint}/months", "append", available_now, processing_time)
    return w.format("parquet").option("path", sink).start()


# ---- moving average and RSI carried across batches ----------------------------------------

_MA_OUT = "stream_id STRING, open_time TIMESTAMP, close DOUBLE, ma DOUBLE, count INT"
_RSI_OUT = "stream_id STRING, open_time TIMESTAMP, close DOUBLE, rsi DOUBLE"
_JSON_STATE = "state STRING"


def _ma_fold(n: int):
    def fold(key, batches, state):
        pdf = pd.concat(list(batches), ignore_index=True).sort_values("open_time", kind="stable")
        prev = json.loads(state.get[0]) if state.exists else []
        new = pdf["close"].astype("float64").to_numpy()
        series = pd.Series(np.concatenate([np.array(prev, dtype="float64"), new]))
        ma = series.rolling(n, min_periods=1).mean().to_numpy()[len(prev):]
        cnt = series.rolling(n, min_periods=0).count().to_numpy()[len(prev):]
        keep = series.to_numpy()[-(n - 1):] if n > 1 else np.array([])
        state.update((json.dumps([None if np.isnan(x) else float(x) for x in keep]),))
        yield pd.DataFrame({"stream_id": key[0], "open_time": pdf["open_time"].to_numpy(), "close": new, "ma": ma, "count": cnt.astype("int32")})

    return fold


def stream_moving_average(final: DataFrame, n: int = 5) -> DataFrame:
    """Moving average of final closes per stream; the last ``n - 1`` closes are the state.

    Final candles of a stream arrive in open-time order across batches (the watermark
    only moves forward), so each batch only extends the series.
    """
    if int(n) < 1:
        raise ValueError("moving average window must be at least 1")
    return final.select("stream_id", "open_time", "close").groupBy("stream_id").applyInPandasWithState(
        _ma_fold(int(n)), _MA_OUT, _JSON_STATE, "append", GroupStateTimeout.NoTimeout
    )


def _rsi_fold(period: int):
    def fold(key, batches, state):
        pdf = pd.concat(list(batches), ignore_index=True).sort_values("open_time", kind="stable")
        s = json.loads(state.get[0]) if state.exists else {"n": 0, "prev": None, "g": 0.0, "l": 0.0, "dead": False}
        out = []
        for c in pdf["close"].astype("float64").tolist():
            value = None
            if s["dead"] or c != c:
                s["dead"] = True
            elif s["n"] == 0:
                s["prev"], s["n"] = c, 1
            else:
                change = c - s["prev"]
                gain, loss = max(change, 0.0), max(-change, 0.0)
                s["prev"] = c
                s["n"] += 1
                k = s["n"] - 1
                if k < period:
                    s["g"] += gain
                    s["l"] += loss
                elif k == period:
                    s["g"] = (s["g"] + gain) / period
                    s["l"] = (s["l"] + loss) / period
                else:
                    s["g"] = (s["g"] * (period - 1) + gain) / period
                    s["l"] = (s["l"] * (period - 1) + loss) / period
                if k >= period:
                    total = s["g"] + s["l"]
                    value = 50.0 if total == 0 else 100.0 * s["g"] / total
            out.append(value)
        state.update((json.dumps(s),))
        yield pd.DataFrame({"stream_id": key[0], "open_time": pdf["open_time"].to_numpy(), "close": pdf["close"].to_numpy(), "rsi": pd.Series(out, dtype="float64")})

    return fold


def stream_rsi(final: DataFrame, period: int = 14) -> DataFrame:
    """Wilder's RSI per stream; the previous close and the running averages are the state."""
    return final.select("stream_id", "open_time", "close").groupBy("stream_id").applyInPandasWithState(
        _rsi_fold(int(period)), _RSI_OUT, _JSON_STATE, "append", GroupStateTimeout.NoTimeout
    )


def start_keyed(out: DataFrame, sink: str, checkpoint: str, name: str, available_now=True, processing_time=None):
    """Append a stateful job's rows to the Parquet table at ``sink``."""
    return _writer(out, name, checkpoint, "append", available_now, processing_time).format("parquet").option("path", sink).start()


# ---- sliding-window admission on a stream of calls ----------------------------------------

_ADMIT_OUT = "request_id LONG, client_id STRING, ts TIMESTAMP, admitted BOOLEAN"


def _admit_fold(limit: int, window_us: int):
    def fold(key, batches, state):
        wm_us = state.getCurrentWatermarkMs() * 1000
        s = json.loads(state.get[0]) if state.exists else {"pending": [], "admitted": []}
        s["pending"] = [tuple(p) for p in s["pending"]]
        if not state.hasTimedOut:
            for pdf in batches:
                s["pending"].extend(zip(pdf["_us"].astype("int64").tolist(), pdf["request_id"].astype("int64").tolist()))
        s["pending"].sort()
        kept = deque(s["admitted"])
        ready = [p for p in s["pending"] if p[0] < wm_us]
        s["pending"] = [p for p in s["pending"] if p[0] >= wm_us]
        rows = []
        for t, rid in ready:
            while kept and t - kept[0] >= window_us:
                kept.popleft()
            ok = len(kept) < limit
            if ok:
                kept.append(t)
            rows.append((rid, t, ok))
        while kept and wm_us - kept[0] >= window_us:
            kept.popleft()
        s["admitted"] = list(kept)
        if s["pending"] or s["admitted"]:
            state.update((json.dumps(s),))
            nxt = s["pending"][0][0] // 1000 if s["pending"] else (s["admitted"][-1] + window_us) // 1000
            state.setTimeoutTimestamp(max(nxt, state.getCurrentWatermarkMs()))
        else:
            state.remove()
        if rows:
            yield pd.DataFrame(
                {
                    "request_id": [r[0] for r in rows],
                    "client_id": key[0],
                    "ts": pd.to_datetime([r[1] for r in rows], unit="us", utc=True),
                    "admitted": [r[2] for r in rows],
                }
            )

    return fold


def stream_admit_requests(calls: DataFrame, limit: int = 100, window_seconds: int = 60) -> DataFrame:
    """Per-key sliding-window admission on a stream. Calls wait in state until the watermark
    (newest call time minus the window) passes them, then are decided in ``(ts, request_id)``
    order. State per key: pending calls plus at most ``limit`` admitted times."""
    w = calls.select("request_id", "client_id", "ts", F.unix_micros("ts").alias("_us")).withWatermark("ts", f"{int(window_seconds)} seconds")
    return w.groupBy("client_id").applyInPandasWithState(
        _admit_fold(int(limit), int(window_seconds) * 1_000_000), _ADMIT_OUT, _JSON_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


# ---- decode, filter, route, logs and page ingest -------------------------------------------


def start_decode_candles(records, candle_table, quarantine, checkpoint, name="decode_candles", available_now=True, processing_time=None):
    """Decode each batch; valid candles go to ``candle_table``, the rest to ``quarantine``.
    Each batch id writes its own folder with overwrite, so a replayed batch replaces itself."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        d = decode.decode_candles(batch).persist()
        d.where("valid").write.mode("overwrite").parquet(f"{candle_table}/batch={epoch_id}")
        d.where("not valid").write.mode("overwrite").parquet(f"{quarantine}/batch={epoch_id}")
        d.unpersist()

    return _writer(records, name, checkpoint, "append", available_now, processing_time).foreachBatch(write).start()


def filter_active_stream(records: DataFrame, registry_requests: DataFrame) -> DataFrame:
    """Valid candle records whose topic is an active registered feed (stream-static semi join)."""
    active = feeds.active_streams(registry_requests)
    return feeds.filter_active(decode.valid_candles(records), active).select("stream_id", "offset", "open_time", "close")


def route_stream(records: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each valid record once per distinct subscriber of its stream (stream-static join)."""
    recs = decode.valid_candles(records).select("stream_id", "offset", "open_time", "close")
    return routing.route_spread(recs, subscriptions).select("subscriber_id", "stream_id", "offset", "open_time", "close")


def start_write_logs(entries, store, checkpoint, name="write_logs", available_now=True, processing_time=None):
    """Append normalised entries to the log store through the file sink, whose commit log
    makes each batch visible exactly once."""
    norm = logs.normalize_logs(entries).select(*logstore.STORED, logstore.service_dir(F.col("service")).alias("service_dir"))
    w = _writer(norm, name, checkpoint, "append", available_now, processing_time)
    return w.format("json").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").partitionBy("service_dir", "log_date").option("path", store).start()


def start_kline_ingest(pages, registry_requests, candle_table, quarantine, topic_log, checkpoint, name="kline_ingest", available_now=True, processing_time=None):
    """Per batch of landed pages: quarantine unreadable pages and klines, keep candles of
    active feeds, publish each as UTF-8 JSON to its stream's topic, and record the candles.

    ``topics.read_topics`` reads the published records. A record's offset comes from its page and its
    place there, so offsets rise with gaps, and a page that lands twice publishes the same records."""
    active = feeds.active_streams(registry_requests)

    def write(batch: DataFrame, epoch_id: int) -> None:
        k = klines.klines_with_status(batch).persist()
        bad = k.where(F.col("reason").isNotNull())
        raw = F.when(F.col("page_problem").isNotNull(), F.col("body")).otherwise(F.to_json("element"))
        bad.select("ingest_seq", "symbol", "interval", "position", "reason", raw.alias("raw")).write.mode("overwrite").parquet(f"{quarantine}/batch={epoch_id}")
        good = feeds.filter_active(k.where("valid").select("stream_id", "ingest_seq", "position", "fetched_at", *CANDLE_FIELDS), active)
        good.drop("fetched_at").write.mode("overwrite").parquet(f"{candle_table}/batch={epoch_id}")
        published = decode.encode_candles(good, keep=("stream_id", "ingest_seq", "position", "fetched_at"))
        topics.as_records(published).write.mode("overwrite").parquet(f"{topic_log}/batch={epoch_id}")
        k.unpersist()

    return _writer(pages, name, checkpoint, "append", available_now, processing_time).foreachBatch(write).start()


def start_merge_candle_store(records, store_root, checkpoint, name="merge_candle_store", available_now=True, processing_time=None):
    """Upsert each batch of topic records into the candle store (one new version per batch id)."""
    from candlewick.sources import candle_store

    def write(batch: DataFrame, epoch_id: int) -> None:
        candle_store.merge_batch(batch.sparkSession, store_root, batch, int(epoch_id))

    return _writer(records, name, checkpoint, "append", available_now, processing_time).foreachBatch(write).start()
