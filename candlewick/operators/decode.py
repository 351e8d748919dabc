"""Candle records on topics: decode, encode, keep the newest version of each candle.

A topic record's ``value`` is UTF-8 JSON of one candle. Decoding uses a fixed schema with a
corrupt-record column, so a malformed document nulls every field while a mistyped field
(such as a quoted number) nulls only itself; both mark the record corrupt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions import jsontext, timetext

# The candle's 11 fields, in the order exchanges send them.
CANDLE_FIELDS = [
    "open_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_volume",
    "trades",
    "taker_buy_base",
    "taker_buy_quote",
]
PRICE_FIELDS = ["open", "high", "low", "close", "volume", "quote_volume", "taker_buy_base", "taker_buy_quote"]
VALUE_FIELDS = ["open", "high", "low", "close", "volume", "quote_volume", "trades", "taker_buy_base", "taker_buy_quote"]
TIME_FIELDS = ["open_time", "close_time"]
_CORRUPT = "_corrupt_record"
_FLAT_OBJECT = r"\A\s*\{[^{}]*\}\s*\z"


def _wire_schema() -> T.StructType:
    fields = []
    for name in CANDLE_FIELDS:
        if name in TIME_FIELDS:
            dtype = T.StringType()
        elif name == "trades":
            dtype = T.LongType()
        else:
            dtype = T.DoubleType()
        fields.append(T.StructField(name, dtype))
    candle = T.StructField("candle", T.StructType(fields))
    return T.StructType([candle, T.StructField("ended", T.BooleanType()), T.StructField(_CORRUPT, T.StringType())])


def _document(value: Column) -> Column:
    """The parsed JSON document of a value: its candle, and marks of a text that is corrupt."""
    text = value.cast("string")
    # An object without further braces ends at its own. Another text could go on after its object, so it is parsed alone first.
    text = F.when(text.rlike(_FLAT_OBJECT) | jsontext.parsed(text).isNotNull(), text)
    # The parser ignores what follows a document; as a field of an object, the text must end where it should.
    options = {"columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(F.concat(F.lit('{"candle":'), text, F.lit(',"ended":true}')), _wire_schema(), options)


def _times(document: Column) -> Column:
    """The document's two times, each null when it cannot be read."""
    return F.struct(*[timetext.parse_utc(document["candle"][n]).alias(n) for n in TIME_FIELDS])


def _candle(no_value: Column, document: Column, times: Column) -> Column:
    """Struct of the 11 candle fields plus ``corrupt``."""
    j = document["candle"]
    bad_time = F.lit(False)
    for n in TIME_FIELDS:
        bad_time = bad_time | (j[n].isNotNull() & times[n].isNull())
    corrupt = F.when(no_value, F.lit(False)).otherwise(document[_CORRUPT].isNotNull() | j.isNull() | F.coalesce(~document["ended"], F.lit(True)) | bad_time)
    fields = [(times[n] if n in TIME_FIELDS else j[n]).alias(n) for n in CANDLE_FIELDS]
    return F.struct(*fields, corrupt.alias("corrupt"))


def decode_value(value: Column) -> Column:
    """Struct of the 11 candle fields plus ``corrupt`` from a binary or text JSON value."""
    document = _document(value)
    return _candle(value.isNull(), document, _times(document))


def _once(value: Column) -> Column:
    """``value`` as the only row of a generator, so that it is computed once however many columns and filters read it."""
    return F.explode(F.array(value))


def _spread(records: DataFrame) -> DataFrame:
    """The records dealt evenly over tasks: parsing takes far longer than reading, and a large file may be read by one task.

    A stream keeps the tasks of its source.
    """
    needed = records.select("topic", "partition", "offset", "timestamp", "value")
    return needed if records.isStreaming else needed.repartition("topic", "partition", "offset")


def decode_candles(records: DataFrame) -> DataFrame:
    """One row per topic record with the typed candle fields, ``corrupt`` and ``valid``.

    ``stream_id`` is the topic. A null value decodes to all-null fields and is not corrupt;
    ``valid`` means not corrupt and an open time is present.
    """
    envelope = ["stream_id", "partition", "offset", "timestamp"]
    parsed = _spread(records).select(
        F.col("topic").alias("stream_id"), *envelope[1:], F.col("value").isNull().alias("_no_value"), _once(_document(F.col("value"))).alias("_document")
    )
    timed = parsed.select("*", _once(_times(F.col("_document"))).alias("_times"))
    d = timed.select(*envelope, _candle(F.col("_no_value"), F.col("_document"), F.col("_times")).alias("c"))
    return d.select(
        *envelope,
        *[F.col("c")[n].alias(n) for n in CANDLE_FIELDS],
        F.col("c.corrupt").alias("corrupt"),
        (~F.col("c.corrupt") & F.col("c.open_time").isNotNull()).alias("valid"),
    )


def valid_candles(records: DataFrame) -> DataFrame:
    """Decoded records that hold a valid candle."""
    return decode_candles(records).where("valid").drop("corrupt", "valid")


def newest_versions(candles: DataFrame, order: str = "offset", keys: tuple = ("stream_id", "open_time"), extra: tuple = ()) -> DataFrame:
    """Per key, the fields of the row with the greatest ``order`` value.

    ``max_by`` is a partial aggregate, so each task collapses its versions before the
    shuffle; keys are single candles, so no key can grow beyond its versions.
    """
    payload = [*CANDLE_FIELDS, order, *extra]
    payload = [c for c in dict.fromkeys(payload) if c not in keys]
    newest = F.max_by(F.struct(*payload), F.col(order)).alias("v")
    return candles.groupBy(*keys).agg(newest).select(*keys, *[F.col("v")[c].alias(c) for c in payload])


def dedupe_candles(records: DataFrame) -> DataFrame:
    """Newest version (greatest offset) of every candle on the topics.

    Invalid records take part with a null ordering, which ``max_by`` ignores, and groups
    left without a valid record are dropped after the aggregate.

    Idempotent: applied to its own output, keyed the same way, it changes nothing.
    """
    d = decode_candles(records).withColumn("_order", F.when(F.col("valid"), F.col("offset")))
    keys = ["stream_id", "open_time"]
    payload = [c for c in [*CANDLE_FIELDS, "offset"] if c not in keys]
    newest = d.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.col("_order")).alias("v"), F.max("_order").alias("_best"))
    return newest.where(F.col("_best").isNotNull()).select(*keys, *[F.col("v")[c].alias(c) for c in payload])


def final_candles(records: DataFrame) -> DataFrame:
    """The final candles of every stream: the deduplicated valid candles, with stream_id = topic."""
    return dedupe_candles(records)


def encode_value(candle_cols: dict[str, Column] | None = None) -> Column:
    """UTF-8 JSON of the 11 candle fields; times as naive ISO text in UTC."""
    cols = candle_cols or {n: F.col(n) for n in CANDLE_FIELDS}
    parts = []
    for n in CANDLE_FIELDS:
        c = cols[n]
        parts.append((timetext.naive_iso(c) if n in TIME_FIELDS else c).alias(n))
    return F.encode(F.to_json(F.struct(*parts)), "UTF-8")


def encode_candles(candles: DataFrame, keep: tuple = ("stream_id",)) -> DataFrame:
    """Serialise typed candles to UTF-8 JSON ``value`` bytes with the eleven field names."""
    return candles.select(*keep, encode_value().alias("value"))
