"""Jobs over candle topic records: decoding, final candles, indicators and quality reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.config import new_work_dir
from candlewick.operators import candles, decode, indicators, quality
from candlewick.sources import candle_store, topics
from candlewick.sources.tables import load


def _records(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "topic_records")


def final_candles(spark: SparkSession, root: str) -> DataFrame:
    return decode.final_candles(_records(spark, root))


def read_topic(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    """Topic records with the envelope schema, for one topic or all."""
    return topics.read_topic(_records(spark, root), topic)


def tail_topic(spark: SparkSession, root: str, starts: dict | None = None, default_start: int | None = 1000) -> DataFrame:
    """Records at or after the starting offsets, as text with a JSON check."""
    return topics.tail_topic(_records(spark, root), starts, default_start)


def decode_candles(spark: SparkSession, root: str) -> DataFrame:
    """Every record decoded with the fixed candle schema, flagged corrupt or valid."""
    return decode.decode_candles(_records(spark, root))


def dedupe_candles(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of each candle."""
    return decode.dedupe_candles(_records(spark, root))


def keyed_mean(spark: SparkSession, root: str, key: str = "stream_id", value: str = "close") -> DataFrame:
    """Mean close per stream over final candles (the 'simple' analysis)."""
    return indicators.keyed_mean(final_candles(spark, root), key, value)


def coded_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Per-stream mean close over every valid record, repeats included, named moving_average."""
    return indicators.keyed_mean(decode.valid_candles(_records(spark, root)), alias="moving_average")


def daily_mean_close(spark: SparkSession, root: str) -> DataFrame:
    """Mean close per stream and UTC day over final candles."""
    return indicators.daily_mean_close(final_candles(spark, root))


def moving_average(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Mean close of each stream's last n final candles."""
    return indicators.moving_average(final_candles(spark, root), n)


def rsi(spark: SparkSession, root: str, period: int = 14) -> DataFrame:
    """Wilder's RSI of each stream's final closes."""
    return indicators.rsi(final_candles(spark, root), period)


def ema_analysis(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Exponential moving average of each stream's final closes."""
    return indicators.ema(final_candles(spark, root), n)


def latest_candles(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """Newest ``limit`` final candles of each stream, newest first."""
    return candles.latest_candles(final_candles(spark, root), limit)


def resample_candles(spark: SparkSession, root: str, target: str = "1d") -> DataFrame:
    """Final candles of nesting streams rolled up to ``target``."""
    return candles.resample_candles(final_candles(spark, root), target)


def candle_sanity_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.candle_sanity_report(final_candles(spark, root))


def candle_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.candle_gaps(final_candles(spark, root))


def candle_revisions(spark: SparkSession, root: str) -> DataFrame:
    return quality.candle_revisions(decode.valid_candles(_records(spark, root)))


def decode_error_rate(spark: SparkSession, root: str) -> DataFrame:
    return quality.decode_error_rate(_records(spark, root))


def stream_freshness(spark: SparkSession, root: str) -> DataFrame:
    return quality.stream_freshness(decode.valid_candles(_records(spark, root)))


def write_results(spark: SparkSession, root: str) -> DataFrame:
    """keyed_mean written to its named result table twice (as after a restart), read back."""
    result = keyed_mean(spark, root)
    path = f"{new_work_dir(spark, 'results')}/keyed_mean"
    topics.write_result(result, path)
    topics.write_result(keyed_mean(spark, root), path)
    return spark.read.parquet(path)


def candle_store_as_of(spark: SparkSession, root: str, moment: dt.datetime = dt.datetime(2026, 4, 18)) -> DataFrame:
    """The candle store as it stood at ``moment`` (UTC), and what later revisions made of its candles.

    The store is fed month by month. The version before ``moment`` and the records since give its content
    then; two versions are kept.
    """
    records, store = _records(spark, root), f"{new_work_dir(spark, 'candle_store')}/store"
    month = F.date_format("timestamp", "yyyy-MM")
    months = [r[0] for r in records.select(month).distinct().orderBy(month).collect()]
    for version, name in enumerate(months):
        candle_store.merge_batch(spark, store, records.where(month == name), version)
    past, latest = candle_store.read_as_of(spark, store, records, moment), candle_store.read_store(spark, store)
    candle_store.expire_versions(spark, store, keep=2)
    return candle_store.with_revisions(past, latest)
