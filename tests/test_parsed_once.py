"""Long pages and large topics: texts are parsed once, and not repeated with every row read from them."""

import datetime as dt

from candlewick.operators import decode
from candlewick.sources import candle_store
from candlewick.sources.tables import SCHEMAS

AT = dt.datetime(2026, 1, 1)


def test_a_record_is_parsed_once_for_all_fields_and_filters(spark):
    records = spark.createDataFrame([("a-1m", 0, 1, None, b'{"open_time": "2026-01-01T00:00:00", "close": 2.0}', AT)], SCHEMAS["topic_records"])
    valid = decode.valid_candles(records)
    plan = valid._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert [(r.open_time, r.close) for r in valid.collect()] == [(AT, 2.0)]


def test_records_of_one_large_file_are_parsed_by_many_tasks(spark):
    value = b'{"open_time": "2026-01-01T00:00:00", "close": 2.0}'
    records = spark.createDataFrame([("a-1m", 0, i, None, value, AT) for i in range(50)], SCHEMAS["topic_records"]).coalesce(1)
    decoded = decode.decode_candles(records)
    plan = decoded._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(topic" in plan.split("from_json")[1]  # the records are dealt before they are parsed
    assert sorted(r.offset for r in decoded.where("valid").collect()) == list(range(50))


def test_a_merge_parses_its_records_once(spark):
    value = b'{"open_time": "2026-01-01T00:00:00", "close": 2.0}'
    merged = candle_store.merge_candles(None, spark.createDataFrame([("a-1m", 0, i, None, value, AT) for i in (1, 2)], SCHEMAS["topic_records"]))
    assert merged._jdf.queryExecution().executedPlan().toString().count("from_json") == 1
    assert [(r.offset, r.versions) for r in merged.collect()] == [(2, 2)]
