"""Jobs over posted messages and service logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.config import new_work_dir
from candlewick.operators import logs, messages, signals
from candlewick.sources import logstore, topics
from candlewick.sources.tables import load


def publish_messages(spark: SparkSession, root: str) -> DataFrame:
    """JSON-object messages published as topic records, written to the topic log and read back."""
    recs = messages.publishable(load(spark, root, "topic_messages"))
    path = f"{new_work_dir(spark, 'topics')}/messages"
    topics.with_retries(lambda: recs.write.mode("overwrite").partitionBy("topic").parquet(path))
    return spark.read.parquet(path).select("topic", "partition", "offset", "message_id", "value", "timestamp")


def invalid_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that are not JSON objects, written to the quarantine table and read back."""
    path = f"{new_work_dir(spark, 'quarantine')}/messages"
    messages.invalid_messages(load(spark, root, "topic_messages")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def message_topic_summary(spark: SparkSession, root: str) -> DataFrame:
    return messages.message_topic_summary(load(spark, root, "topic_messages"))


def normalize_logs(spark: SparkSession, root: str) -> DataFrame:
    return logs.normalize_logs(load(spark, root, "log_entries"))


def write_logs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Normalised entries appended to the partitioned log store, then the whole store read back."""
    store = store or f"{new_work_dir(spark, 'logs')}/store"
    logstore.write_logs(logs.normalize_logs(load(spark, root, "log_entries")), store)
    return logstore.read_all_logs(spark, store)


def read_logs(spark: SparkSession, root: str, service: str = "stream-ingest", day: str | None = "20260315") -> DataFrame:
    """One service's stored entries for one arrival day, from a store filled from ``root``."""
    store = f"{new_work_dir(spark, 'logs')}/store"
    logstore.write_logs(logs.normalize_logs(load(spark, root, "log_entries")), store)
    return logstore.read_logs(spark, store, service, day)


def log_level_counts(spark: SparkSession, root: str) -> DataFrame:
    return logs.log_level_counts(load(spark, root, "log_entries"))


def log_error_rate(spark: SparkSession, root: str) -> DataFrame:
    return logs.log_error_rate(load(spark, root, "log_entries"))


def late_log_entries(spark: SparkSession, root: str) -> DataFrame:
    return logs.late_log_entries(load(spark, root, "log_entries"))


def log_stream_mentions(spark: SparkSession, root: str) -> DataFrame:
    return logs.log_stream_mentions(load(spark, root, "log_entries"))


def log_error_groups(spark: SparkSession, root: str) -> DataFrame:
    """Errors of all services in recurring kinds, with those first seen in the last 24 hours marked."""
    return logs.log_error_groups(load(spark, root, "log_entries"))


def signal_outcomes(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Every posted trading signal with its symbol's price then and ``hours`` later."""
    return signals.signal_outcomes(load(spark, root, "topic_messages"), load(spark, root, "trades"), hours)
