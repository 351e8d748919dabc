"""Analysis jobs: each a query with its own checkpoint, over records landed by the test."""

import datetime as dt
import json

import pytest
from candlewick.streaming import analysis_jobs

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 2, tzinfo=UTC)


def _land(spark, path, rows):
    """Records (topic, offset, minute, close) as one landed file."""
    records = []
    for topic, offset, minute, close in rows:
        value = json.dumps({"open_time": f"2026-03-02T00:{minute:02d}:00", "open": 1.0, "high": 1.0, "low": 1.0, "close": close})
        records.append((topic, 0, offset, None, value.encode(), START))
    schema = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"
    spark.createDataFrame(records, schema).coalesce(1).write.mode("append").parquet(path)


def _results(spark, root):
    rows = analysis_jobs.read_results(spark, root).collect()
    return sorted((r.query_name, r.open_time.minute if r.open_time else None, r.value, r.n) for r in rows)


def test_job_folders_differ_for_different_names():
    names = ["a/b", "a_b", "a_2f_b", "a b", "A b", "a.b", "a-b"]
    assert len({analysis_jobs.job_folder(n) for n in names}) == len(names)
    assert analysis_jobs.job_folder("a/b") == "a_2f_b"
