"""The candle store: parts that a merge leaves alone, replays, past moments and expired versions."""

import datetime as dt
import json
import os

from candlewick.sources import candle_store

UTC = dt.timezone.utc
ENVELOPE = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"


def records(spark, rows):
    """(topic, offset, open time, close, day of arrival in March)."""
    value = lambda t, c: json.dumps({"open_time": f"{t}:00", "close": c}).encode()
    return spark.createDataFrame([(s, 0, o, None, value(t, c), dt.datetime(2026, 3, d, tzinfo=UTC)) for s, o, t, c, d in rows], ENVELOPE)


def content(store):
    return sorted((r.stream_id, r.open_time.isoformat()[:16], r.close, r.offset, r.versions) for r in store.collect())


def files(root):
    return {f"{d}/{n}": os.stat(f"{d}/{n}").st_mtime_ns for d, _, names in os.walk(f"{root}/rows") for n in names if n.endswith(".parquet")}


FIRST = [("k-a-1m", 0, "2026-03-01T00:00", 1.0, 1), ("k-a-1m", 1, "2026-03-02T00:00", 2.0, 2), ("k-a-1M", 0, "2026-03-01T00:00", 5.0, 2), ("k-a-1h", 0, "2026-02-01T05:00", 6.0, 2)]
SECOND = [("k-a-1m", 2, "2026-03-02T00:00", 3.0, 4), ("k-a-1m", 3, "2026-03-02T00:01", 4.0, 6)]


def test_a_merge_rewrites_the_parts_it_changes(spark, tmp_path):
    root = f"{tmp_path}/store"
    assert candle_store.merge_batch(spark, root, records(spark, FIRST), 0) == ["2026", "2026-02", "2026-03-01", "2026-03-02"]
    before = files(root)
    assert candle_store.merge_batch(spark, root, records(spark, SECOND), 1) == ["2026-03-02"]
    after = files(root)
    assert before.items() <= after.items() and len(after) > len(before)
    now = content(candle_store.read_store(spark, root))
    assert now == [
        ("k-a-1M", "2026-03-01T00:00", 5.0, 0, 1),
        ("k-a-1h", "2026-02-01T05:00", 6.0, 0, 1),
        ("k-a-1m", "2026-03-01T00:00", 1.0, 0, 1),
        ("k-a-1m", "2026-03-02T00:00", 3.0, 2, 2),
        ("k-a-1m", "2026-03-02T00:01", 4.0, 3, 1),
    ]
    assert candle_store.merge_batch(spark, root, records(spark, FIRST + SECOND), 2) == []  # a replay
    assert files(root) == after and content(candle_store.read_store(spark, root)) == now


def test_past_moments_between_and_at_the_ends_of_batches(spark, tmp_path):
    root, log = f"{tmp_path}/store", records(spark, FIRST + SECOND)
    for version, rows in enumerate((FIRST, SECOND)):
        candle_store.merge_batch(spark, root, records(spark, rows), version)
    early, later = ("k-a-1m", "2026-03-01T00:00", 1.0, 0, 1), ("k-a-1m", "2026-03-02T00:00", 3.0, 2, 2)
    others = [("k-a-1M", "2026-03-01T00:00", 5.0, 0, 1), ("k-a-1h", "2026-02-01T05:00", 6.0, 0, 1)]
    for expired in (False, True):
        for day, expected in [(1, []), (2, [early]), (6, [*others, early, later])]:
            assert content(candle_store.read_as_of(spark, root, log, dt.datetime(2026, 3, day))) == expected
        past = candle_store.read_as_of(spark, root, log, dt.datetime(2026, 3, 3))
        told = candle_store.with_revisions(past, candle_store.read_store(spark, root)).where("revised").collect()
        assert [(r.stream_id, r.close, r.latest_close, r.latest_offset) for r in told] == [("k-a-1m", 2.0, 3.0, 2)]
        gone = candle_store.expire_versions(spark, root, keep=1)
        assert [g.rsplit("=")[-1] for g in gone] == ([] if expired else ["2026-03-02"])
        assert candle_store.versions(spark, root) == [1]
