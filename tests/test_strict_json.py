"""Malformed JSON is refused alike by candles, messages, pages and the topic tail."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlewick.functions import jsontext
from candlewick.operators import decode
from candlewick.sources import candle_store

GOOD = '{"open_time":"2026-03-01T00:00:00","close":2.5,"trades":3}'


@pytest.mark.parametrize(
    "text, kind",
    [
        ('{"a":1}', "object"),
        ('{"a":1,"a":2}', "object"),
        ('{"a":1} junk', "bad_json"),
        ('{"a":1} {"b":2}', "bad_json"),
        ("1,2", "bad_json"),
        ("", "bad_json"),
        ("  ", "bad_json"),
        ("{'a':1}", "bad_json"),
        ("[1]", "other"),
        ("null", "other"),
        (None, "null"),
    ],
)
def test_kind_of_text(spark, text, kind):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = spark.createDataFrame([(text,)], "t string")
    assert rows.select(jsontext.kind(F.col("t"))).first()[0] == kind


@pytest.mark.parametrize(
    "text, corrupt, close",
    [
        (GOOD, False, 2.5),
        (GOOD + " junk", True, None),
        (GOOD + GOOD, True, None),
        (GOOD + ',"x":1', True, None),
        ('1,"candle":' + GOOD, True, None),
        (GOOD.replace("3}", '3,"note":{"text":"}"}}'), False, 2.5),
        ("", True, None),
        ("  ", True, None),
        (GOOD.replace('"', "'"), True, None),
        (GOOD.replace("2.5", "NaN"), True, None),
        (GOOD.replace("2.5", '"NaN"'), True, None),
        (GOOD.replace("2.5", '"2.5"'), True, None),
        ("[1]", True, None),
        (None, False, None),
    ],
)
def test_decoding_marks_what_is_not_one_candle(spark, text, corrupt, close):
    rows = spark.createDataFrame([(text,)], "t string").select(decode.decode_value(F.col("t").cast("binary")).alias("c"))
    got = rows.select("c.corrupt", "c.close").first()
    assert (got[0], got[1]) == (corrupt, close)


def test_store_versions_are_found_by_uri(spark, tmp_path):
    at = dt.datetime(2026, 3, 1)
    record = lambda offset, text: spark.createDataFrame(
        [("s", 0, offset, None, text.encode(), at)], "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"
    )
    root = f"file://{tmp_path}/store"
    assert candle_store.read_store(spark, root) is None
    candle_store.merge_batch(spark, root, record(1, GOOD), 0)
    candle_store.merge_batch(spark, root, record(2, GOOD.replace("03-01", "03-02")), 1)
    assert candle_store.read_store(spark, root).count() == 2
