"""Streaming jobs over small files landed by the test, compared with their batch form."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from candlewick.config import new_work_dir
from candlewick.operators import decode
from candlewick.streaming import jobs
from candlewick.streaming.sources import read_landed

UTC = dt.timezone.utc


def _records(spark, batch):
    rows = []
    for off, minute, close in batch:
        v = json.dumps({"open_time": f"2026-03-02T00:{minute:02d}:00", "close": close, "open": close, "high": close, "low": close})
        rows.append(("kestrel-x-1m", 0, off, dt.datetime(2026, 3, 2, 1, tzinfo=UTC) + dt.timedelta(seconds=off), None, v.encode()))
    return spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")


def test_decode_stream_equals_batch_after_restart(spark):
    work = new_work_dir(spark, "test_decode_stream")
    rows = [(0, 0, 1.0), (1, 1, 2.0), (2, 2, 3.0), (3, 3, 4.0)]
    records = _records(spark, rows).unionByName(
        spark.createDataFrame([("kestrel-x-1m", 0, 9, dt.datetime(2026, 3, 2, 2, tzinfo=UTC), None, b"{oops")], "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    )
    records.where("offset < 2").coalesce(1).write.parquet(f"{work}/landing/a")
    for stage in ("a", "b"):
        if stage == "b":
            records.where("offset >= 2").coalesce(1).write.parquet(f"{work}/landing/b")
        src = read_landed(spark, f"{work}/landing/*", "topic_records")
        jobs.run_until_done(jobs.start_decode_candles(src, f"{work}/candles", f"{work}/quarantine", f"{work}/cp"))
    out = spark.read.parquet(f"{work}/candles").unionByName(spark.read.parquet(f"{work}/quarantine")).drop("batch")
    expect = decode.decode_candles(records)
    assert sorted(out.select("offset", "valid", "corrupt").collect()) == sorted(expect.select("offset", "valid", "corrupt").collect())
    assert out.where(F.col("offset") == 9).first().corrupt
