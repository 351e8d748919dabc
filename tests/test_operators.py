"""Small exact cases built in the tests, including odd rows."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.functions import intervals as iv
from candlewick.operators import admission, decode, logs, messages

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_interval_nesting_rules():
    assert iv.nests("1m", "1M") and iv.nests("12h", "1w") and iv.nests("1d", "3d")
    assert not iv.nests("3m", "5m") and not iv.nests("1w", "1M") and not iv.nests("3d", "1M")


def test_buckets_week_month_and_close_time(spark):
    df = spark.createDataFrame([(ts(2026, 3, 4, 13, 5),)], "t timestamp")
    r = df.select(
        iv.bucket_start("t", "1w").alias("w"),
        iv.bucket_start("t", "1M").alias("m"),
        iv.close_time(iv.bucket_start("t", "1M"), "1M").alias("mc"),
        iv.bucket_start("t", "3d").alias("d3"),
    ).first()
    assert r.w.replace(tzinfo=None) == dt.datetime(2026, 3, 2)
    assert r.m.replace(tzinfo=None) == dt.datetime(2026, 3, 1)
    assert r.mc.replace(tzinfo=None) == dt.datetime(2026, 3, 31, 23, 59, 59, 999000)
    assert (r.d3.replace(tzinfo=UTC) - ts(1970, 1, 1)).total_seconds() % (3 * 86400) == 0


PAGE = (
    '[[1704067200000, "100.0", "110.0", "95.0", "105.0", "10.0", 1704067259999, "1030.0", 4, "6.0", "620.0", "extra"],'
    ' [1704067260000, "105.0", "108.0", "101.0", "102.0", "5.0", 1704067319999, "520.0", 2, "1.0", "104.0"]]'
)


def _pages(spark, bodies):
    rows = [(i + 1, "BTCUSDT", "1m", ts(2024, 1, 1), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "ingest_seq long, symbol string, interval string, fetched_at timestamp, body string")


def test_decode_edge_cases(spark):
    # Made-up topic values covering malformed, mistyped and unknown-field records.
    values = [
        '{"open_time": "2026-03-02T00:00:00", "close": 1.5, "trades": 3}',
        '{"open_time": "2026-03-02T00:00:00Z", "close": 1.5}',
        "{oops",
        '{"open_time": "2026-03-02T00:00:00", "open": "1.5"}',
        '{"foo": 1}',
        None,
    ]
    rows = [("kestrel-x-1m", 0, i, ts(2026, 3, 2), None if v is None else v.encode()) for i, v in enumerate(values)]
    rec = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    got = {r.offset: (r.corrupt, r.valid, r.open is None, r.open_time is None) for r in decode.decode_candles(rec).collect()}
    assert got[0] == (False, True, True, False)
    assert got[1] == (False, True, True, False)
    assert got[2] == (True, False, True, True)
    assert got[3] == (True, False, True, False)
    assert got[4] == (False, False, True, True)
    assert got[5] == (False, False, True, True)


def test_dedupe_keeps_newest_and_is_idempotent(spark):
    def rec(off, minute, close):
        v = json.dumps({"open_time": f"2026-03-02T00:{minute:02d}:00", "close": close})
        return ("s-1m", 0, off, ts(2026, 3, 2), v.encode())

    rows = [rec(0, 0, 1.0), rec(1, 0, 2.0), rec(2, 1, 5.0), rec(3, 10, 7.0), rec(4, 11, 8.0)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    out = decode.dedupe_candles(df)
    assert [r.close for r in out.orderBy("open_time").collect()] == [2.0, 5.0, 7.0, 8.0]
    again = decode.newest_versions(out)
    assert sorted(map(tuple, again.select("stream_id", "open_time", "close", "offset").collect())) == sorted(
        map(tuple, out.select("stream_id", "open_time", "close", "offset").collect())
    )


CLOSES = [10, 11, 13, 12, 14, 16]


def _closes(spark, values):
    rows = [("s", ts(2026, 3, 2, i), float(c) if c is not None else None) for i, c in enumerate(values)]
    return spark.createDataFrame(rows, "stream_id string, open_time timestamp, close double")


def test_admission_example_and_law(spark):
    seconds = [0, 10, 20, 60, 65, 70]
    rows = [(i, "k", ts(2026, 3, 1, 0, 0) + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)]
    rows += [(100 + i, "K", ts(2026, 3, 1, 0, 0) + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)]
    calls = spark.createDataFrame(rows, "request_id long, client_id string, ts timestamp")
    got = {r.request_id: r.admitted for r in admission.admit_requests(calls, limit=2, window_seconds=60).collect()}
    assert [got[i] for i in range(6)] == [True, True, False, True, False, True]
    assert [got[100 + i] for i in range(6)] == [True, True, False, True, False, True]


def test_admission_matches_plain_fold_on_bursts(spark):
    rng = np.random.default_rng(7)
    times = np.cumsum(rng.choice([0, 1, 2, 30, 200], size=600, p=[0.2, 0.4, 0.3, 0.08, 0.02]))
    rows = [(i, "k" if i % 3 else "j", ts(2026, 3, 1) + dt.timedelta(seconds=int(t))) for i, t in enumerate(times)]
    calls = spark.createDataFrame(rows, "request_id long, client_id string, ts timestamp")
    got = {r.request_id: r.admitted for r in admission.admit_requests(calls, limit=5, window_seconds=10).collect()}
    for key in ("k", "j"):
        mine = [(int(t) * 1_000_000, i) for i, t in enumerate(times) if ("k" if i % 3 else "j") == key]
        mine.sort()
        expect = admission.admit_sequence([t for t, _ in mine], 5, 10_000_000)
        assert [got[i] for _, i in mine] == expect


def test_log_levels_and_defaults(spark):
    levels = ["debug", "INFO", "warn", "warning", "Error", "fatal", "critical", "verbose", "Warning ", ""]
    rows = [("svc", lv, "m", None if i % 2 else "", None, ts(2024, 1, 2, 3, 4, 5, 600)) for i, lv in enumerate(levels)]
    df = spark.createDataFrame(rows, "service string, level string, message string, timestamp string, metadata string, received_at timestamp")
    out = logs.normalize_logs(df).collect()
    assert [r.severity for r in out] == [10, 20, 30, 30, 40, 50, 50, 20, 20, 20]
    assert {r.timestamp for r in out} == {"2024-01-02T03:04:05.000600"}
    assert {r.metadata for r in out} == {"{}"} and {r.log_date for r in out} == {"20240102"}
    assert out[0].display == "[svc] m" and out[0].level == "debug"


def test_late_log_entry_lands_on_arrival_day(spark):
    rows = [("svc", "INFO", "m", "2024-01-01T23:00:00+00:00", None, ts(2024, 1, 2, 1)), ("svc", "INFO", "m", "garbage", None, ts(2024, 1, 2, 1))]
    df = spark.createDataFrame(rows, "service string, level string, message string, timestamp string, metadata string, received_at timestamp")
    late = logs.late_log_entries(df).collect()
    assert len(late) == 1 and late[0].days_apart == 1


def test_message_classification(spark):
    # Made-up message bodies, valid and invalid.
    rows = [(1, "t", '{"a": {"b": [1, "é"]}}'), (2, "t", None), (3, "t", "{oops"), (4, "t", "[1]"), (5, "t", '"s"'), (6, "t", ""), (7, "t", "null")]
    df = spark.createDataFrame(rows, "message_id long, topic string, content string").withColumn("published_at", F.current_timestamp())
    got = {r.message_id: r.reason for r in messages.invalid_messages(df).collect()}
    assert got == {2: "null", 3: "bad_json", 4: "not_object", 5: "not_object", 6: "bad_json", 7: "not_object"}
    pub = messages.publishable(df).collect()
    assert len(pub) == 1 and json.loads(pub[0].value) == {"a": {"b": [1, "é"]}} and pub[0].offset == 0
