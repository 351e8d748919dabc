"""From landed exchange pages by way of the topic log to topics that hold an analysis' results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.config import new_work_dir
from candlewick.functions import timetext
from candlewick.operators import decode, feeds, indicators, klines
from candlewick.operators.decode import CANDLE_FIELDS
from candlewick.sources import topic_log
from candlewick.sources.tables import load

RSI_PREFIX = "analysis-rsi-"
DAY = 86_400


def publish_pages(pages: DataFrame, requests: DataFrame, log: str, quarantine: str, write: str) -> bool:
    """Append the readable klines of active feeds to their streams' topics, in the order of pages.

    Unreadable pages and klines go to ``quarantine``. ``write`` names this delivery: publishing it again
    changes nothing. A page that landed twice publishes its candles twice, which readers of final
    candles don't notice.
    """
    klines.bad_klines(pages).write.mode("overwrite").parquet(f"{quarantine}/{write}")
    good = klines.klines_with_status(pages).where("valid").select("stream_id", "ingest_seq", "position", "fetched_at", *CANDLE_FIELDS)
    encoded = decode.encode_candles(feeds.filter_active(good, feeds.active_streams(requests)), keep=("stream_id", "ingest_seq", "position", "fetched_at"))
    records = encoded.select(
        F.col("stream_id").alias("topic"), F.encode("stream_id", "UTF-8").alias("key"), "value", F.col("fetched_at").alias("timestamp"), "ingest_seq", "position"
    )
    return topic_log.append(records, log, write, ["ingest_seq", "position"])


def publish_rsi(spark: SparkSession, log: str, results: str, period: int = 14) -> bool:
    """Compute each stream's RSI over the whole topic log and publish it to ``analysis-rsi-<stream>``.

    A candle gives one record, in order of open time. New results take the place of earlier ones, and
    without new records in the log there is nothing to do.
    """
    state = len(topic_log.commits(spark, log))
    rsi = indicators.rsi(decode.final_candles(topic_log.read_log(spark, log)), period)
    value = F.to_json(F.struct(timetext.naive_iso(F.col("open_time")).alias("open_time"), "close", "rsi"), {"ignoreNullFields": "false"})
    records = rsi.select(
        F.concat(F.lit(RSI_PREFIX), "stream_id").alias("topic"),
        F.encode("stream_id", "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        F.current_timestamp().alias("timestamp"),
        "open_time",
    )
    return topic_log.append(records, results, f"rsi-{period}-{state}", ["open_time"], width=DAY, replaces=True)


def read_rsi(spark: SparkSession, results: str) -> DataFrame:
    """The records that ``publish_rsi`` wrote, one row each."""
    found = F.from_json(F.col("value").cast("string"), "open_time string, close double, rsi double")
    rows = topic_log.read_log(spark, results).select("topic", "offset", F.substring("topic", len(RSI_PREFIX) + 1, 1 << 20).alias("stream_id"), found.alias("r"))
    return rows.select("topic", "offset", "stream_id", timetext.parse_utc(F.col("r.open_time")).alias("open_time"), "r.close", "r.rsi")


def ingest_to_rsi_topics(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages of active feeds through the topic log into one RSI topic for each stream, read back."""
    work = new_work_dir(spark, "rsi_topics")
    publish_pages(load(spark, root, "kline_pages"), load(spark, root, "feed_requests"), f"{work}/log", f"{work}/quarantine", "pages")
    publish_rsi(spark, f"{work}/log", f"{work}/results")
    return read_rsi(spark, f"{work}/results")
