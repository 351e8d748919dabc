"""Jobs over landed exchange pages: scanning, typing, quarantine, overlap and history load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.config import new_work_dir
from candlewick.operators import decode, klines
from candlewick.sources import topics
from candlewick.sources.klines import scan_kline_pages as scan
from candlewick.sources.tables import load


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "kline_pages")


def scan_kline_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per kline of every page, with its position and JSON text."""
    return scan(_pages(spark, root))


def normalize_klines(spark: SparkSession, root: str) -> DataFrame:
    """Every kline typed as a candle, with unreadable ones flagged."""
    return klines.normalize_klines(_pages(spark, root))


def bad_klines(spark: SparkSession, root: str) -> DataFrame:
    """Unusable pages and klines with a reason, written to the quarantine table and read back."""
    path = f"{new_work_dir(spark, 'quarantine')}/klines"
    klines.bad_klines(_pages(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def poll_overlap_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, how much of its landed pages repeats klines already fetched."""
    return klines.poll_overlap_stats(_pages(spark, root))


def backfill_history(spark: SparkSession, root: str) -> DataFrame:
    """All pages loaded in one batch into the candle store (newest version per kline), read back."""
    path = f"{new_work_dir(spark, 'candle_store')}/history"
    klines.backfill_history(_pages(spark, root)).repartition("stream_id").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def encode_candles(spark: SparkSession, root: str) -> DataFrame:
    """Valid klines serialised as UTF-8 JSON candle values."""
    return decode.encode_candles(klines.valid_klines(_pages(spark, root)), keep=("stream_id", "ingest_seq", "position"))


def write_candles(spark: SparkSession, root: str) -> DataFrame:
    """Valid klines published to their stream's topic (key = stream id), read back decoded.

    Offsets per topic follow ``(ingest_seq, position)``, so a later page's version of a
    candle gets the greater offset.
    """
    valid = klines.valid_klines(_pages(spark, root))
    enc = decode.encode_candles(valid, keep=("stream_id", "ingest_seq", "position"))
    rec = topics.number_in_topic(enc.withColumnRenamed("stream_id", "topic"), ["ingest_seq", "position"])
    rec = rec.select(
        "topic",
        F.lit(0).alias("partition"),
        "offset",
        F.encode(F.col("topic"), "UTF-8").alias("key"),
        "value",
        F.current_timestamp().alias("timestamp"),
    )
    path = f"{new_work_dir(spark, 'topics')}/candles"
    topics.write_topics(rec, path)
    back = topics.read_topics(spark, path)
    d = decode.decode_value(F.col("value"))
    return back.select("topic", "offset", F.col("key").cast("string").alias("key"), d["open_time"].alias("open_time"), d["close"].alias("close"))
