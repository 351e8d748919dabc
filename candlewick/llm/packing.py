"""Pack token sequences of many lengths into as few fixed-size training sequences as possible.

Only lengths matter for the plan, and there are at most ``capacity`` of them. The plan works on
their counts: it takes the longest piece left and looks for one, two or three lengths whose sum
fills the gap exactly, using an index of pair sums; where there are none, the longest piece that
fits goes in and the search goes on with the smaller gap. A combination is used as many times as
its counts allow. Pieces then find their place by their rank among those of equal length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.config import new_work_dir
from candlewick.llm.bytepair import library_encoder, text_chunks

#: Pieces ranked together, so that a common length is ranked by many tasks.
RANK_BLOCK = 200_000


def cut_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, piece, start, length, tokens): each text's ids and ``end_id``, cut where longer than ``capacity``.

    All pieces but a document's first are full. ``tokens`` holds little-endian unsigned 32-bit ids.
    A null or empty text is a single piece with the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_path)
        for rows, texts in text_chunks(batches):
            ids, counts = encoder.encode(texts)
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
            pieces = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = counts - (pieces - 1) * capacity
            start = np.where(number > 0, first[row] + (number - 1) * capacity, 0)
            length = np.where(number > 0, capacity, first[row])
            at = (np.cumsum(counts) - counts)[row] + start
            raw = ids.astype("<u4").tobytes()
            tokens = [raw[4 * a : 4 * b] for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
            yield pa.record_batch(
                [
                    rows.column(0).take(pa.array(row)),
                    pa.array(number, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(tokens, pa.binary()),
                ],
                ["key", "piece", "start", "length", "tokens"],
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    cut_rows = rows.mapInArrow(cut, f"key {kind}, piece int, start bigint, length bigint, tokens binary")
    return cut_rows.withColumnRenamed("key", key)


class _Lengths:
    """Counts of the lengths left, with an index of the sums of two available lengths."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.there = (counts > 0).astype(np.int64)
        self.pairs = np.convolve(self.there, self.there)[: len(counts)]

    def take(self, lengths: Counter, times: int) -> None:
        for x, n in lengths.items():
            self.counts[x] -= n * times
            if not self.counts[x]:
                self.there[x] = 0
                self.pairs[x:] -= 2 * self.there[: len(self.there) - x]
                if 2 * x < len(self.pairs):
                    self.pairs[2 * x] -= 1

    def fill(self, gap: int, used: Counter) -> list[int] | None:
        """One, two or three lengths that sum to ``gap``; longer ones are preferred."""
        left = lambda x, *also: self.counts[x] - used[x] - also.count(x) > 0
        if left(gap):
            return [gap]
        if self.pairs[gap] and (pair := self._pair(gap, left)):
            return pair
        third = np.flatnonzero(self.there[1:gap] * (self.pairs[gap - 1 : 0 : -1] > 0)) + 1
        for a in third[::-1].tolist():
            if left(a) and (pair := self._pair(gap - a, lambda x, *also, a=a: left(x, a, *also))):
                return [a, *pair]
        return None

    def _pair(self, gap: int, left) -> list[int] | None:
        both = np.flatnonzero(self.there[1:gap] * self.there[gap - 1 : 0 : -1]) + 1
        for a in both[len(both) // 2 :].tolist():
            if left(a) and left(gap - a, a):
                return [a, gap - a]
        return None


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """(lengths of a sequence, how many such sequences) for pieces counted by length."""
    held = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        held[length] = n
    rest, plan = _Lengths(held), []
    for head in range(capacity, 0, -1):
        while rest.counts[head]:
            lengths, used, gap = [head], Counter([head]), capacity - head
            while gap:
                found = rest.fill(gap, used)
                if not found:
                    fits = np.flatnonzero(rest.there[: gap + 1])[::-1].tolist()
                    found = next(([x] for x in fits if rest.counts[x] > used[x]), None)
                if not found:
                    break
                lengths += found
                used.update(found)
                gap -= sum(found)
            times = int(min(rest.counts[x] // n for x, n in used.items()))
            rest.take(used, times)
            plan.append((lengths, times))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows of (length, first rank, first sequence, offset), by length and rank."""
    ranks, sequence, rows = Counter(), 0, []
    for lengths, times in plan:
        offset = 0
        for x in lengths:
            rows.append((x, ranks[x], sequence, offset))
            ranks[x] += times
            offset += x
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = 1024, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; each sequence is filled from 0 without gaps.

    Pieces are told apart by ``length`` and the ``order`` columns; repeated rows get places of their
    own. A length that is null or outside 1 to ``capacity`` gets null places. Columns that are named like
    the two new ones are replaced. The rows are first written to the shared folder, so that every later step sees the same ones.
    """
    spark = pieces.sparkSession
    path = f"{new_work_dir(spark, 'packing')}/pieces"
    pieces.drop("sequence_id", "offset").write.parquet(path)
    stored = spark.read.parquet(path)
    fits = F.col("length").between(1, capacity)
    counts = {r[0]: r[1] for r in stored.where(fits).groupBy("length").count().collect()}  # at most `capacity` rows
    places = _places(plan_packing(counts, capacity))

    blocks = max(1, -(-sum(counts.values()) // RANK_BLOCK))
    dealt = stored.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    by_length = Window.partitionBy("length").orderBy("_block")
    before = (
        dealt.groupBy("length", "_block")
        .agg(F.count("*").alias("_n"))
        .select("length", "_block", (F.sum("_n").over(by_length) - F.col("_n")).alias("_before"))
    )
    in_block = Window.partitionBy("length", "_block").orderBy(*order)
    ranked = dealt.withColumn("_rank", F.row_number().over(in_block) - 1)
    if blocks > 1:
        ranked = ranked.join(before, ["length", "_block"], "left").withColumn("_rank", F.col("_rank") + F.col("_before"))
    ranked = ranked.select(*stored.columns, F.when(fits, F.col("_rank")).cast("long").alias("_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (places[:, 0] << 44) + places[:, 1]
        for batch in batches:
            rank = batch.column(batch.num_columns - 1)
            known = rank.is_valid().to_numpy(zero_copy_only=False)
            r = rank.fill_null(0).to_numpy()
            length = batch.column("length").fill_null(0).to_numpy().astype(np.int64)
            at = np.maximum(np.searchsorted(keys, (np.where(known, length, 0) << 44) + r, side="right") - 1, 0)
            found = places[at] if len(places) else np.zeros((len(r), 4), np.int64)
            yield pa.record_batch(
                [
                    *batch.columns[:-1],
                    pa.array(found[:, 2] + r - found[:, 1], pa.int64(), mask=~known),
                    pa.array(found[:, 3], pa.int64(), mask=~known),
                ],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")
