"""Jobs over feed requests, API calls and subscriptions: validation, the registry, status,
admission, routing and subscription reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.config import new_work_dir
from candlewick.functions import timetext
from candlewick.operators import admission, decode, feeds, routing
from candlewick.sources.tables import load


def validate_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Each feed request with defaults, every failed check and its stream id."""
    v = feeds.validate_feeds(load(spark, root, "feed_requests"))
    return v.select("request_id", "symbol", "interval", "limit", "errors", "valid", "stream_id")


def distinct_feeds(spark: SparkSession, root: str) -> DataFrame:
    """First valid request per stream id accepted; later ones rejected as repeats."""
    return feeds.distinct_feeds(load(spark, root, "feed_requests"))


def feed_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return feeds.feed_status_summary(load(spark, root, "feed_requests"))


def invalid_feed_reasons(spark: SparkSession, root: str) -> DataFrame:
    return feeds.invalid_feed_reasons(load(spark, root, "feed_requests"))


def filter_active(spark: SparkSession, root: str) -> DataFrame:
    """Final candles of streams whose registered feed is active."""
    final = decode.final_candles(load(spark, root, "topic_records"))
    active = feeds.active_streams(load(spark, root, "feed_requests"))
    return feeds.filter_active(final, active).select("stream_id", "open_time", "close", "volume")


def admit_requests(spark: SparkSession, root: str, limit: int = 100, window_seconds: int = 60) -> DataFrame:
    """Every API call with its admission decision under the per-key sliding window."""
    return admission.admit_requests(load(spark, root, "api_requests"), limit, window_seconds)


def client_rejections(spark: SparkSession, root: str) -> DataFrame:
    return admission.client_rejections(admit_requests(spark, root))


def api_route_usage(spark: SparkSession, root: str) -> DataFrame:
    """Daily calls, distinct keys and rejected calls per route template."""
    calls = load(spark, root, "api_requests")
    decided = admission.admit_requests(calls).select("request_id", "admitted")
    j = calls.join(decided, "request_id")
    return j.groupBy(admission.route_of(F.col("method"), F.col("path")).alias("route"), timetext.day_of(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_distinct("client_id").alias("clients"), F.count(F.when(~F.col("admitted"), 1)).alias("rejected")
    )


def _admitted_requests(spark: SparkSession, root: str) -> DataFrame:
    decided = admission.admit_requests(load(spark, root, "api_requests")).where("admitted").select("request_id")
    return load(spark, root, "feed_requests").join(decided, "request_id", "left_semi")


def register_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The feed registry from admitted, valid start calls, written and read back."""
    reg = feeds.registry(_admitted_requests(spark, root))
    path = f"{new_work_dir(spark, 'registry')}/feeds"
    reg.select("stream_id", "symbol", "interval", "limit", "status", "request_id", "client_id", "requested_at", "requests").write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def _registered_and_calls(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(stream_id, requested_at) of the registered feeds, and the admitted API calls."""
    reg = feeds.registry(_admitted_requests(spark, root)).select("stream_id", "requested_at")
    decided = admission.admit_requests(load(spark, root, "api_requests")).where("admitted").select("request_id")
    return reg, load(spark, root, "api_requests").join(decided, "request_id", "left_semi")


def feed_state_replay(spark: SparkSession, root: str) -> DataFrame:
    """Current status of each registered feed after replaying admitted stop/pause/resume calls."""
    return feeds.replay_status(*_registered_and_calls(spark, root))


def feed_control_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether pausing and stopping worked: each topic's records by the status its feed had when they came."""
    return feeds.control_audit(load(spark, root, "topic_records"), *_registered_and_calls(spark, root))


def feed_stream_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Whether each active feed has final candles, and how far behind it is."""
    return feeds.stream_coverage(feeds.active_streams(load(spark, root, "feed_requests")), load(spark, root, "topic_records"))


def route_to_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Each final candle copied once per distinct subscriber of its stream."""
    final = decode.final_candles(load(spark, root, "topic_records")).select("stream_id", "open_time", "close")
    return routing.route_to_subscribers(final, load(spark, root, "subscriptions")).select("subscriber_id", "stream_id", "open_time", "close")


def broadcast_candles(spark: SparkSession, root: str) -> DataFrame:
    """Every published candle record delivered to subscribers connected when it was published."""
    recs = decode.valid_candles(load(spark, root, "topic_records")).select("stream_id", "offset", "open_time", "close", "timestamp")
    return routing.broadcast_records(recs, load(spark, root, "subscriptions"))


def subscriber_fanout(spark: SparkSession, root: str) -> DataFrame:
    return routing.subscriber_fanout(load(spark, root, "subscriptions"))


def approx_distinct_subscribers(spark: SparkSession, root: str) -> DataFrame:
    return routing.approx_distinct_subscribers(load(spark, root, "subscriptions"))


def approx_distinct_clients(spark: SparkSession, root: str) -> DataFrame:
    """Calls per UTC hour and an estimate of distinct API keys calling."""
    calls = load(spark, root, "api_requests")
    return calls.groupBy(timetext.hour_of(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("calls"), F.approx_count_distinct("client_id", 0.01).alias("est_clients")
    )


def orphan_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Subscribed stream ids matching no topic and no valid feed request."""
    topics = load(spark, root, "topic_records").select(F.col("topic").alias("stream_id"))
    valid = feeds.validate_feeds(load(spark, root, "feed_requests")).where("valid").select("stream_id")
    return routing.orphan_subscriptions(load(spark, root, "subscriptions"), topics.unionByName(valid))
