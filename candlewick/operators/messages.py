"""Free-form JSON messages posted to topics: accept objects, quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions import jsontext


def classify_messages(messages: DataFrame) -> DataFrame:
    """Adds ``kind``: 'object', 'null', 'bad_json' (invalid or empty text) or 'not_object'."""
    k = jsontext.kind(F.col("content"))
    return messages.withColumn("kind", F.when(k == "other", F.lit("not_object")).otherwise(k))


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Messages whose content is not a JSON object, with the reason."""
    return classify_messages(messages).where(F.col("kind") != "object").select("message_id", "topic", F.col("kind").alias("reason"))


def publishable(messages: DataFrame) -> DataFrame:
    """Messages whose content is a JSON object, as records: per topic, offsets from 0 in
    ``(published_at, message_id)`` order; partition 0, no key, value re-serialised JSON."""
    from candlewick.sources.topics import number_in_topic

    ok = classify_messages(messages).where(F.col("kind") == "object").select("topic", "message_id", "content", "published_at")
    numbered = number_in_topic(ok, ["published_at", "message_id"])
    return numbered.select(
        "topic",
        F.lit(0).alias("partition"),
        "offset",
        "message_id",
        F.to_json(jsontext.parsed(F.col("content"))).alias("value"),
        F.col("published_at").alias("timestamp"),
    )


def message_topic_summary(messages: DataFrame) -> DataFrame:
    """Per topic: messages, JSON objects, rejected, and the largest content in UTF-8 bytes."""
    c = classify_messages(messages)
    return c.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("kind") == "object", 1)).alias("objects"),
        F.max(F.coalesce(F.octet_length("content"), F.lit(0))).cast("long").alias("max_bytes"),
    ).select("topic", "messages", "objects", (F.col("messages") - F.col("objects")).alias("rejected"), "max_bytes")
