"""The appendable topic log, and the job that carries pages through it into result topics."""

import datetime as dt
import json

import numpy as np
from pyspark.sql import functions as F
from candlewick.sources import topic_log

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
RECORDS = "topic string, key binary, value binary, timestamp timestamp, seq long"


def records(spark, rows):
    return spark.createDataFrame([(t, None, v.encode(), START, i) for t, v, i in rows], RECORDS)


def held(spark, root, topic=None):
    return sorted((r.topic, r.offset, bytes(r.value).decode()) for r in topic_log.read_log(spark, root, topic).collect())


def test_offsets_go_on_and_a_repeated_write_adds_nothing(spark, tmp_path):
    root = f"file://{tmp_path}/log"
    assert held(spark, root) == [] and topic_log.topic_ends(spark, root).count() == 0
    first = records(spark, [("a", "x", 5), ("a", "y", 9000), ("1", "n", 1), (None, "lost", 1)])
    assert topic_log.append(first, root, "one", ["seq"])
    assert not topic_log.append(first, root, "one", ["seq"])
    assert topic_log.append(records(spark, [("a", "z", 1), ("b", "q", 2)]), root, "two", ["seq"])
    assert held(spark, root) == [("1", 0, "n"), ("a", 0, "x"), ("a", 1, "y"), ("a", 2, "z"), ("b", 0, "q")]
    assert held(spark, root, "a") == [("a", 0, "x"), ("a", 1, "y"), ("a", 2, "z")]
    assert topic_log.append(records(spark, [("b", "new", 0)]), root, "three", ["seq"], replaces=True)
    assert held(spark, root) == [("b", 0, "new")]
    assert topic_log.append(records(spark, [("b", "next", 0)]), root, "four", ["seq"])
    assert held(spark, root) == [("b", 0, "new"), ("b", 1, "next")]


def test_a_write_that_broke_off_is_not_seen_and_a_taken_number_is_refused(spark, tmp_path):
    root = f"file://{tmp_path}/log"
    topic_log.append(records(spark, [("a", "x", 0)]), root, "one", ["seq"])
    records(spark, [("a", "half", 0)]).withColumn("offset", F.lit(1).cast("long")).write.parquet(f"{root}/records/unfinished")
    assert held(spark, root) == [("a", 0, "x")]
    assert not topic_log._commit(spark, root, {"number": 0, "write": "late", "folder": "unfinished", "replaces": False})
    assert [c["write"] for c in topic_log.commits(spark, root)] == ["one"]


def page(seq, symbol, closes, first=0):
    """A made-up exchange response of minute klines with the given closes."""
    ms = lambda i: int(START.timestamp() * 1000) + 60_000 * i
    body = [[ms(first + i), "1", "9", "1", c, "5", ms(first + i + 1) - 1, "5", 3, "1", "1", "0"] for i, c in enumerate(closes)]
    return (seq, symbol, "1m", START, json.dumps(body))
