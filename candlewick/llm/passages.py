"""Passages that repeat anywhere in a corpus, found by sorting suffixes, and texts without them.

All suffixes of a corpus are far more data than the corpus. So each round sorts only some of them, by two
tokens that stand for the start of a suffix:

1. Every window of ``length`` bytes has an anchor, the stretch of some bytes in it whose hash is least.
   Equal windows have equal anchors in the same place. The windows that share one lie side by side, and one
   suffix stands for them all: its first token is the anchor's hash, its second one that of all bytes of its
   windows.
2. Sampled splitters deal the suffixes to buckets by their tokens. A bucket is sorted by multikey quicksort,
   and neighbours are compared, across the borders of buckets too.
3. Neighbours that share both tokens repeat all their windows. One that shares no token with either
   neighbour repeats none. Where only the anchor is shared, some windows may repeat: the bytes of these few
   suffixes go to the next round, which has longer anchors and so fewer windows to a suffix.

In the last round an anchor is a window, which leaves nothing open. Two tokens have 128 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.config import new_work_dir
from candlewick.llm.bytepair import row_ranges

#: Bytes handled at once; longer texts are cut into pieces that overlap by a window.
PIECE = 1 << 19
#: Bytes of text whose suffixes make up a bucket, about.
BUCKET = 24 << 20
#: Up to so many suffixes are sorted by all tokens at once.
FEW = 4096
PLACE = np.uint64((1 << 21) - 1)
MARKS = "first bigint, second bigint, doc bigint, at bigint, windows int"


@cache
def _hashing() -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Two rolling hashes: the value of each byte, and the powers of a base and of its inverse."""
    pick, out = np.random.default_rng(5), []
    for _ in range(2):
        base = int(pick.integers(1 << 60)) * 8 + 5
        factors = [np.full(2 * PIECE + 1, b, np.uint64) for b in (base, pow(base, -1, 1 << 64))]
        for f in factors:
            f[0] = 1
        powers = [np.cumprod(f, dtype=np.uint64) for f in factors]
        out.append((pick.integers(1 << 63, size=256).astype(np.uint64) * np.uint64(2) + np.uint64(1), *powers))
    return out


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def mark_suffixes(texts: list[bytes], length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(text, start, windows, first token, second token) of the suffixes that stand for all windows of some short texts."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes) - sizes
    counts = np.maximum(sizes - length + 1, 0)
    windows = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
    if not len(windows):
        return (np.zeros(0, np.int64),) * 5
    sums = []
    for value, powers, _ in _hashing():
        sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(value[data] * powers[: len(data)])]))
    first = _mixed((sums[0][anchor:] - sums[0][:-anchor]) * _hashing()[0][2][: len(data) - anchor + 1])
    least, span, wanted = (first & ~PLACE) | np.arange(len(first), dtype=np.uint64), 1, length - anchor + 1
    while span < wanted:
        step = min(span, wanted - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    anchors = (least[windows] & PLACE).astype(np.int64)
    new = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(windows, prepend=-2) != 1))
    begin, n = windows[new], np.diff(new, append=len(windows))
    inverse = _hashing()[1][2]
    whole = (sums[1][begin + n + length - 1] - sums[1][begin]) * inverse[begin]
    # The place of the anchor counts too: suffixes are the same if they are so around it.
    second = _mixed(whole + _mixed((anchors[new] - begin).astype(np.uint64) * np.uint64(1 << 20) + n.astype(np.uint64)))
    of = np.searchsorted(starts, begin, side="right") - 1
    return of, begin - starts[of], n, first[anchors[new]].view(np.int64), second.view(np.int64)


def multikey_order(tokens: list[np.ndarray]) -> np.ndarray:
    """The order of rows by their tokens: quicksort in three parts, of which the equal one goes on with the next token."""
    order = np.arange(len(tokens[0]))
    open_ = [(0, len(order), 0)]
    while open_:
        a, b, k = open_.pop()
        rows = order[a:b]
        if b - a <= FEW or k == len(tokens) - 1:
            order[a:b] = rows[np.lexsort([t[rows] for t in reversed(tokens[k:])])]
            continue
        values = tokens[k][rows]
        sample = np.sort(values[:: len(values) // 31 + 1])
        pivot = sample[len(sample) // 2]
        less, more = values < pivot, values > pivot
        parts = [rows[less], rows[~less & ~more], rows[more]]
        order[a:b] = np.concatenate(parts)
        p, q = a + len(parts[0]), b - len(parts[2])
        open_ += [(a, p, k), (p, q, k + 1), (q, b, k)]
    return order


def _shared(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many leading tokens each row but the first shares with the one before it."""
    same = first[1:] == first[:-1]
    return same.astype(np.int8) + (same & (second[1:] == second[:-1]))


def compare_neighbours(marks: DataFrame, buckets: int, path: str) -> DataFrame:
    """The suffixes that share a token with a neighbour: (doc, at, windows, before, after), the numbers of tokens shared."""
    spark = marks.sparkSession

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, None) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        first, second = (table.column(c).to_numpy() for c in ("first", "second"))
        order = multikey_order([first, second])
        first, second = first[order], second[order]
        shared = np.concatenate([[0], _shared(first, second), [0]])
        # Rows at the borders keep their tokens until the next bucket's are known.
        border = np.zeros(len(order), bool)
        border[[0, -1]] = True
        keep = np.flatnonzero(border | (shared[:-1] > 0) | (shared[1:] > 0))
        table, border = table.take(pa.array(order[keep])), ~border[keep]
        columns = [*(table.column(c) for c in ("doc", "at", "windows")), pa.array(shared[:-1][keep], pa.int32()), pa.array(shared[1:][keep], pa.int32())]
        columns += [pa.array(t[keep], pa.int64(), mask=border) for t in (first, second)]
        yield from pa.table(columns, ["doc", "at", "windows", "before", "after", "first", "second"]).to_batches(1 << 16)

    # Suffixes with equal tokens are dealt out too, by their places.
    dealt = marks.repartitionByRange(buckets, "first", "second", "doc", "at")
    dealt.mapInArrow(sort_bucket, "doc bigint, at bigint, windows int, before int, after int, first bigint, second bigint").write.parquet(path)
    found = spark.read.parquet(path)
    # Two rows for each bucket.
    borders = found.where("first is not null").orderBy("first", "second").toPandas()
    if len(borders):
        shared = np.concatenate([[0], _shared(borders["first"].to_numpy(), borders["second"].to_numpy()), [0]])
        borders["before"], borders["after"] = np.maximum(borders["before"], shared[:-1]), np.maximum(borders["after"], shared[1:])
    settled = spark.createDataFrame(borders, found.schema)
    return found.where("first is null").union(settled).drop("first", "second").where("before > 0 or after > 0")


def repeated_stretches(texts: DataFrame, length: int) -> DataFrame:
    """(doc, begin, end) of stretches of ``texts`` (doc, data) whose windows of ``length`` bytes all occur elsewhere too.

    Together they hold every such window; they may overlap.
    """
    spark, folder = texts.sparkSession, new_work_dir(texts.sparkSession, "passages")
    level, parts = texts.select("doc", F.lit(0).cast("bigint").alias("begin"), "data"), []
    for turn, anchor in enumerate(sorted({max(1, length * 8 // 25), max(1, length * 23 // 25), length})):

        def mark(batches: Iterator[pa.RecordBatch], anchor: int = anchor) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                docs, begins, pieces = [], [], []
                for doc, begin, data in zip(*(batch.column(c).to_pylist() for c in ("doc", "begin", "data")), strict=True):
                    for at in range(0, max(1, len(data) - length + 1), PIECE):
                        docs.append(doc)
                        begins.append(begin + at)
                        pieces.append(data[at : at + PIECE + length - 1])
                docs, begins = np.array(docs, np.int64), np.array(begins, np.int64)
                for a, b in row_ranges(map(len, pieces), PIECE + length):
                    of, start, n, first, second = mark_suffixes(pieces[a:b], length, anchor)
                    yield pa.record_batch([*map(pa.array, (first, second, docs[a:b][of], begins[a:b][of] + start)), pa.array(n, pa.int32())], ["first", "second", "doc", "at", "windows"])

        size = level.agg(F.sum(F.octet_length("data"))).first()[0] or 0
        # Longer anchors stand for fewer windows each.
        buckets = 1 + size * min(length, 64 * max(1, anchor * 2 // length)) // (64 * BUCKET)
        found = compare_neighbours(level.mapInArrow(mark, MARKS), buckets, f"{folder}/{turn}")
        end = F.col("at") + F.col("windows") + (length - 1)
        parts.append(found.where("before = 2 or after = 2").select("doc", F.col("at").alias("begin"), end.alias("end")))
        if anchor < length:
            # Of suffixes that are the same, those beside another one stand for all.
            wanted = found.where("before = 1 or after = 1").select(F.col("doc").alias("of"), "at", end.alias("end"))
            inside = (F.col("of") == F.col("doc")) & (F.col("at") >= F.col("begin")) & (F.col("end") <= F.col("begin") + F.octet_length("data"))
            bytes_ = F.expr("substring(data, cast(at - begin + 1 as int), cast(end - at as int))")
            level.join(wanted, inside).select("doc", F.col("at").alias("begin"), bytes_.alias("data")).write.parquet(f"{folder}/open-{turn}")
            level = spark.read.parquet(f"{folder}/open-{turn}")
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def cut_repeats(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, spans, kept): each text, as UTF-8, without what repeats.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else, in the same text
    or another; all copies go, the first one too. ``spans`` has (start, end) of what was cut, in order and
    apart from one another; ``kept`` is the rest, which can begin or end within a character. Null texts are
    empty ones. A row that is repeated is a copy. Other columns are left out.
    """
    if length < 1:
        raise ValueError("a passage has at least one byte")
    data = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(key).alias("key"), data.alias("data"), F.xxhash64(key, text).alias("doc"))
    found = repeated_stretches(rows.select("doc", "data").where(F.octet_length("data") >= length), length)
    cuts = found.groupBy("doc").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for data, begins, ends in zip(*(batch.column(c).to_pylist() for c in ("data", "begins", "ends")), strict=True):
                merged: list[dict] = []
                for begin, end in sorted(zip(begins or (), ends or (), strict=True)):
                    if merged and begin <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": begin, "end": end})
                edges = [0, *(x for s in merged for x in (s["start"], s["end"])), len(data)]
                spans.append(merged)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            sizes = pa.array(map(len, batch.column("data").to_pylist()), pa.int64())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([batch.column("key"), sizes, pa.array(spans, kind), pa.array(kept, pa.binary())], ["key", "n_bytes", "spans", "kept"])

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    return rows.join(cuts, "doc", "left").select("key", "data", "begins", "ends").mapInArrow(cut, schema).withColumnRenamed("key", key)
