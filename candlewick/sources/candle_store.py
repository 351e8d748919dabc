"""The candle store: one row per (stream_id, open_time) holding the newest version.

Candles lie in parts by time: minute candles by day, hourly ones by month, longer ones by year, so a
part holds at most 1440 candles of a stream. A merge writes the parts that it changes to new folders,
and then a manifest, ``versions/<n>.json``, that names the folder of every part. So a small batch
rewrites little, a merge that broke off is not seen, and earlier versions stay readable.

A record replaces the stored row only when its offset is greater, so merging a replayed batch changes
nothing and writes no part, and ``versions`` counts the records that advanced a key.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.config import ensure_utc, file_system
from candlewick.functions import ids
from candlewick.operators.decode import CANDLE_FIELDS, valid_candles

KEYS = ["stream_id", "open_time"]
STORE_COLUMNS = [*KEYS, *[c for c in CANDLE_FIELDS if c != "open_time"], "offset", "versions"]
STORE_SCHEMA = (
    "stream_id STRING, open_time TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, close_time TIMESTAMP, "
    "quote_volume DOUBLE, trades BIGINT, taker_buy_base DOUBLE, taker_buy_quote DOUBLE, offset BIGINT, versions BIGINT"
)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _newer(store: DataFrame | None, valid: DataFrame) -> DataFrame:
    """The decoded records that the store doesn't hold yet."""
    if store is None:
        return valid
    stored = store.select(*KEYS, F.col("offset").alias("_stored"))
    return valid.join(stored, KEYS, "left").where(F.col("_stored").isNull() | (F.col("offset") > F.col("_stored"))).drop("_stored")


def _updates(newer: DataFrame) -> DataFrame:
    """The newest record of each candle, and how many records there are of it. Records without a stream are left out."""
    fields = [c for c in [*CANDLE_FIELDS, "offset"] if c not in KEYS]
    newest = F.max_by(F.struct(*fields), "offset").alias("_newest")
    found = newer.where(F.col("stream_id").isNotNull()).groupBy(*KEYS).agg(newest, F.count(F.lit(1)).alias("_added"))
    return found.select(*KEYS, *[F.col("_newest")[c].alias(c) for c in fields], "_added")


def merge_candles(store: DataFrame | None, records: DataFrame) -> DataFrame:
    """The store after upserting a batch of topic records (only valid candles take part)."""
    return _merged(store, _updates(_newer(store, valid_candles(records))))


def _merged(store: DataFrame | None, updates: DataFrame) -> DataFrame:
    if store is None:
        return updates.withColumnRenamed("_added", "versions").select(*STORE_COLUMNS)
    s, u = store.alias("s"), updates.alias("u")
    merged = s.join(u, KEYS, "full_outer")
    taken = F.col("u.offset").isNotNull()
    cols = [F.when(taken, F.col(f"u.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in STORE_COLUMNS if c not in KEYS and c != "versions"]
    versions = (F.coalesce(F.col("s.versions"), F.lit(0)) + F.coalesce(F.col("u._added"), F.lit(0))).alias("versions")
    return merged.select(*KEYS, *cols, versions)


def part_of(stream_id: Column, open_time: Column) -> Column:
    """The name of the part that a candle lies in."""
    interval = ids.interval_of(stream_id)
    day, month, year = (F.date_format(open_time, f) for f in ("yyyy-MM-dd", "yyyy-MM", "yyyy"))
    return F.when(interval.endswith("m"), day).when(interval.endswith("h"), month).otherwise(year)


def versions(spark: SparkSession, root: str) -> list[int]:
    """Readable versions under ``root``, oldest first; a root that exists and can't be listed raises an error."""
    storage, folder = file_system(spark, f"{root}/versions")
    if not storage.exists(folder):
        return []
    names = [x.getPath().getName() for x in storage.listStatus(folder)]
    oldest = max([int(n.split("-")[1]) for n in names if n.startswith("from-")], default=0)
    return sorted(int(n[:-5]) for n in names if n.endswith(".json") and int(n[:-5]) >= oldest)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    storage, file = file_system(spark, path)
    out = storage.create(file, True)
    out.write(bytearray(text.encode()))
    out.close()


def manifest(spark: SparkSession, root: str, version: int) -> dict:
    """``parts``: the folder of each part; ``newest``: the time of the newest record merged, in microseconds."""
    storage, file = file_system(spark, f"{root}/versions/{version}.json")
    stream = storage.open(file)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _read_parts(spark: SparkSession, root: str, parts: dict[str, str]) -> DataFrame | None:
    ensure_utc(spark)
    return spark.read.schema(STORE_SCHEMA).parquet(*[f"{root}/rows/{folder}/part={part}" for part, folder in sorted(parts.items())]) if parts else None


def read_store(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest version (below ``before`` when given); None for an empty store."""
    known = [v for v in versions(spark, root) if before is None or v < before]
    return _read_parts(spark, root, manifest(spark, root, known[-1])["parts"]) if known else None


def merge_batch(spark: SparkSession, root: str, records: DataFrame, version: int) -> list[str]:
    """Write version ``version`` of the store, the previous one merged with ``records``; returns the parts rewritten.

    Rewriting the same version (a replayed batch) starts again from the same previous
    version, so the result is identical.
    """
    known = [v for v in versions(spark, root) if v < version]
    held = manifest(spark, root, known[-1]) if known else {"parts": {}, "newest": None}
    part = part_of(F.col("stream_id"), F.col("open_time")).alias("part")

    def stored(touched: set[str]) -> DataFrame | None:
        return _read_parts(spark, root, {p: f for p, f in held["parts"].items() if p in touched})

    # A row for each part of the batch, and of what the store doesn't hold yet.
    valid = valid_candles(records).persist()
    batch = valid.groupBy(part).agg(F.max(F.unix_micros("timestamp")).alias("newest")).collect()
    updates = _updates(_newer(stored({r.part for r in batch}), valid)).persist()
    touched = {r.part for r in updates.select(part).distinct().collect()}
    parts = dict(held["parts"])
    if touched:
        folder = uuid.uuid4().hex
        merged = _merged(stored(touched), updates).select("*", part)
        merged.repartition("part", "stream_id").write.partitionBy("part").parquet(f"{root}/rows/{folder}")
        parts |= dict.fromkeys(touched, folder)
    updates.unpersist()
    valid.unpersist()
    newest = max([t for t in [held["newest"], *(r.newest for r in batch)] if t is not None], default=None)
    _write_text(spark, f"{root}/versions/{version}.json", json.dumps({"newest": newest, "parts": parts}))
    return sorted(touched)


def read_as_of(spark: SparkSession, root: str, records: DataFrame, moment: dt.datetime) -> DataFrame:
    """The store as it stood at ``moment``, when the records with an earlier timestamp had come.

    ``records`` is the topic log that feeds the store in order of time. The last version that had only
    such records is merged with the ones that came between it and ``moment``, so every moment can be
    read, not just the ends of batches. If that version has expired, all earlier records are merged anew.
    """
    at = (moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)) - EPOCH
    micros = at // dt.timedelta(microseconds=1)
    past = None
    for version in reversed(versions(spark, root)):
        past = manifest(spark, root, version)
        if past["newest"] is None or past["newest"] < micros:
            break
        past = None
    since = F.unix_micros("timestamp") >= past["newest"] if past and past["newest"] is not None else F.lit(True)
    tail = records.where(since & (F.unix_micros("timestamp") < micros))
    return merge_candles(_read_parts(spark, root, past["parts"]) if past else None, tail)


def with_revisions(past: DataFrame, latest: DataFrame) -> DataFrame:
    """``past`` with each candle's offset and close in ``latest``, and whether any of its fields differs there."""
    now = latest.select(*KEYS, F.struct(*[c for c in STORE_COLUMNS if c not in KEYS]).alias("_now"))
    fields = [c for c in CANDLE_FIELDS if c not in KEYS]
    same = F.lit(True)
    for c in fields:
        same = same & F.col(c).eqNullSafe(F.col(f"_now.{c}"))
    both = past.join(now, KEYS)
    return both.select(*KEYS, *fields, "offset", F.col("_now.offset").alias("latest_offset"), F.col("_now.close").alias("latest_close"), (~same).alias("revised"))


def expire_versions(spark: SparkSession, root: str, keep: int) -> list[str]:
    """Make all but the newest ``keep`` versions unreadable; returns the folders that no other version needs.

    The folders stay in place, for the storage's own clean-up to remove.
    """
    known = versions(spark, root)
    gone, left = known[: -int(keep)], known[-int(keep) :]
    if int(keep) < 1 or not gone:
        return []
    names = lambda some: {f"{root}/rows/{f}/part={p}" for v in some for p, f in manifest(spark, root, v)["parts"].items()}
    unneeded = names(gone) - names(left)
    _write_text(spark, f"{root}/versions/from-{left[0]}", "")
    return sorted(unneeded)
