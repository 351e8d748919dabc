"""Data-quality reports over candle topics: rule breaks, gaps, revisions, decode errors
and stream freshness. A stream's interval is the text after the last '-' of its id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import ids
from candlewick.functions import intervals as iv
from candlewick.operators.decode import VALUE_FIELDS, decode_value


def _broken(cond: Column) -> Column:
    """A rule check where any comparison with a null counts as broken."""
    return F.coalesce(cond, F.lit(True))


def candle_sanity_report(candles: DataFrame) -> DataFrame:
    """Per stream: candles, and candles breaking the OHLC, taker, close-time and alignment rules."""
    interval = ids.interval_of(F.col("stream_id"))
    start = iv.bucket_start_for(F.col("open_time"), interval)
    end = iv.bucket_end_for(start, interval)
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    bad_ohlc = _broken((l > o) | (l > c) | (h < o) | (h < c) | (l > h))
    bad_taker = _broken((F.col("taker_buy_base") > F.col("volume")) | (F.col("taker_buy_quote") > F.col("quote_volume")))
    bad_close = _broken(F.unix_micros("close_time") != F.unix_micros(end) - F.lit(1000))
    misaligned = _broken(F.col("open_time") != start)
    return candles.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("candles"),
        F.count(F.when(bad_ohlc, 1)).alias("bad_ohlc"),
        F.count(F.when(bad_taker, 1)).alias("bad_taker"),
        F.count(F.when(bad_close, 1)).alias("bad_close_time"),
        F.count(F.when(misaligned, 1)).alias("misaligned"),
    )


def candle_gaps(candles: DataFrame) -> DataFrame:
    """One row per maximal run of missing bucket starts between a stream's first and last
    final candle: its first and last missing open time and how many buckets it spans.

    Only aligned candles occupy a bucket. Runs come from consecutive aligned candles (``lag``
    per stream) plus the stretches before the first and after the last of them.
    """
    interval = ids.interval_of(F.col("stream_id"))
    c = candles.select("stream_id", "open_time").withColumn("_iv", interval).where(F.col("_iv").isin(iv.INTERVALS))
    start = iv.bucket_start_for(F.col("open_time"), F.col("_iv"))
    c = c.withColumn("_aligned", F.col("open_time") == start)
    bounds = c.groupBy("stream_id", "_iv").agg(F.min("open_time").alias("_first"), F.max("open_time").alias("_last"))
    aligned = c.where("_aligned").select("stream_id", "open_time")

    def nxt(col: Column) -> Column:
        return iv.bucket_end_for(col, F.col("_iv"))

    def prev(col: Column) -> Column:
        return iv.previous_start_for(col, F.col("_iv"))

    def idx(col: Column) -> Column:
        return iv.bucket_index_for(col, F.col("_iv"))

    w = Window.partitionBy("stream_id").orderBy("open_time")
    pairs = aligned.withColumn("_next", F.lead("open_time").over(w)).where(F.col("_next").isNotNull()).join(bounds, "stream_id")
    inner = pairs.select("stream_id", "_iv", nxt(F.col("open_time")).alias("gap_start"), prev(F.col("_next")).alias("gap_end"))

    edges = aligned.groupBy("stream_id").agg(F.min("open_time").alias("_a_first"), F.max("open_time").alias("_a_last"))
    b = bounds.join(edges, "stream_id", "left")
    first_start = iv.bucket_start_for(F.col("_first"), F.col("_iv"))
    ceil_first = F.when(first_start == F.col("_first"), F.col("_first")).otherwise(nxt(first_start))
    floor_last = iv.bucket_start_for(F.col("_last"), F.col("_iv"))
    head = b.select("stream_id", "_iv", ceil_first.alias("gap_start"), F.coalesce(prev(F.col("_a_first")), floor_last).alias("gap_end"))
    tail = b.where(F.col("_a_last").isNotNull()).select("stream_id", "_iv", nxt(F.col("_a_last")).alias("gap_start"), floor_last.alias("gap_end"))
    runs = inner.unionByName(head).unionByName(tail).where(F.col("gap_start") <= F.col("gap_end"))
    missing = (idx(F.col("gap_end")) - idx(F.col("gap_start")) + 1).cast("long")
    return runs.select("stream_id", "gap_start", "gap_end", missing.alias("missing"))


def candle_revisions(valid: DataFrame) -> DataFrame:
    """Candles re-sent with changed values: versions, records, first and final close, volume added."""
    values = F.struct(*[F.col(c) for c in VALUE_FIELDS])
    agg = valid.groupBy("stream_id", "open_time").agg(
        F.count_distinct(values).alias("versions"),
        F.count(F.lit(1)).alias("records"),
        F.min_by("close", "offset").alias("first_close"),
        F.max_by("close", "offset").alias("final_close"),
        F.min_by("volume", "offset").alias("_v0"),
        F.max_by("volume", "offset").alias("_v1"),
    )
    return agg.where(F.col("versions") > 1).select(
        "stream_id", "open_time", "versions", "records", "first_close", "final_close", (F.col("_v1") - F.col("_v0")).alias("volume_added")
    )


def decode_error_rate(records: DataFrame) -> DataFrame:
    """Per topic: records, null values, corrupt values, values without an open time, valid."""
    d = records.select("topic", F.col("value").isNull().alias("_null"), decode_value(F.col("value")).alias("c"))
    corrupt = F.col("c.corrupt")
    no_time = F.col("c.open_time").isNull()
    return d.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_null"), 1)).alias("null_values"),
        F.count(F.when(corrupt, 1)).alias("corrupt"),
        F.count(F.when(~corrupt & ~F.col("_null") & no_time, 1)).alias("no_open_time"),
        F.count(F.when(~corrupt & ~no_time, 1)).alias("valid"),
    )


def stream_freshness(valid: DataFrame) -> DataFrame:
    """Per stream: newest candle, newest record, records, and seconds behind the freshest stream.

    The lag needs the global newest record: a window with no partition over the per-stream
    rows (one row per stream, not per record).
    """
    per = valid.groupBy("stream_id").agg(
        F.max("open_time").alias("last_open_time"), F.max("timestamp").alias("last_record_at"), F.count(F.lit(1)).alias("records")
    )
    newest = F.max(F.unix_micros("last_record_at")).over(Window.partitionBy())
    return per.withColumn("behind_seconds", (newest - F.unix_micros("last_record_at")) / F.lit(1e6))
