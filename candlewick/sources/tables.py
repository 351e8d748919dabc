"""Reading the market tables by name from a folder of Parquet files.

Each table is one ``{name}.parquet`` under the folder; Spark prunes columns and pushes
filters into the scan, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.config import ensure_utc

TABLES = [
    "trades",
    "topic_records",
    "kline_pages",
    "api_requests",
    "feed_requests",
    "subscriptions",
    "topic_messages",
    "log_entries",
    "analysis_jobs",
    "daily_candles",
]

# Column types of each market table, as DDL, for streaming reads that need a fixed schema.
SCHEMAS = {
    "trades": "trade_id BIGINT, symbol STRING, ts TIMESTAMP, price DOUBLE, qty DOUBLE, taker_buy BOOLEAN, received_at TIMESTAMP",
    "topic_records": "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP",
    "kline_pages": "ingest_seq BIGINT, symbol STRING, interval STRING, fetched_at TIMESTAMP, body STRING",
    "api_requests": "request_id BIGINT, client_id STRING, method STRING, path STRING, ts TIMESTAMP",
    "feed_requests": "request_id BIGINT, client_id STRING, symbol STRING, interval STRING, limit INT, status STRING, requested_at TIMESTAMP",
    "subscriptions": "subscriber_id BIGINT, stream_id STRING, connected_at TIMESTAMP, disconnected_at TIMESTAMP",
    "topic_messages": "message_id BIGINT, topic STRING, content STRING, published_at TIMESTAMP",
    "log_entries": "service STRING, level STRING, message STRING, timestamp STRING, metadata STRING, received_at TIMESTAMP",
    "analysis_jobs": "job_name STRING, kafka_topic STRING, analysis_type STRING, window_size INT, submitted_at TIMESTAMP",
    "daily_candles": (
        "stream_id STRING, open_time TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, close_time TIMESTAMP, "
        "quote_volume DOUBLE, trades BIGINT, taker_buy_base DOUBLE, taker_buy_quote DOUBLE, finalized_at TIMESTAMP"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root``."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(root, name))
