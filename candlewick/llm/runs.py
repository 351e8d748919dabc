"""Periodic runs: stretches of words that repeat with a period, and texts without the repeats.

A run is found by the square at its right end: a stretch of ``d`` words, the same words again, and then
another word than the one ``d`` before it. Such a square starts at ``i`` exactly if the suffixes from
``i`` and ``i + d`` share ``d`` words and no more, so the suffix array shows them all:

1. Ranks of 1, 2, 4, ... words order the suffixes; the same ranks give the words that neighbours share.
2. Every entry ``d`` of that array splits an interval of suffixes that share ``d`` words in two. For each
   suffix ``i`` of the smaller side, a look at the places of ``i + d`` and ``i - d`` tells whether the other
   side has them. No tree is built, and each suffix is looked at only log n times.
3. A square is moved to the left as long as its words repeat, which gives the whole run.

A document stays in one task; a run of ``times`` periods makes long stretches of words occur twice, so
documents without such a stretch are left out before their suffixes are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.bytepair import text_chunks

#: Suffixes looked at together.
BLOCK = 1 << 20
#: Bytes of text whose suffixes are sorted together, unless a single text is longer.
TEXTS = 1 << 18


def _ranked(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].reshape(-1)


def _doubled(ranks: np.ndarray, ends: np.ndarray, step: int) -> np.ndarray:
    """Ranks of ``2 * step`` words from those of ``step``; what lies beyond a text is less than any word."""
    at = np.arange(len(ranks)) + step
    after = np.where(at < ends, ranks[np.minimum(at, len(ranks) - 1)] + 1, 0)
    return _ranked(ranks * (len(ranks) + 1) + after)


def _with_repeats(words: np.ndarray, of: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which words belong to texts that hold some ``length`` words, a power of two at most, twice."""
    ranks, step = _ranked(of * (words.max() + 1) + words), 1
    while 2 * step <= length:
        ranks, step = _doubled(ranks, ends, step), 2 * step
    twice = np.bincount(ranks)[ranks] > 1
    return np.isin(of, of[twice])


def _splits(shared: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, where its interval begins and ends; of equal entries the first one is split first."""
    left, right, open_ = [0] * len(shared), [len(shared)] * len(shared), [0]
    for k in range(1, len(shared)):
        d = shared[k]
        while open_ and shared[open_[-1]] > d:
            right[open_.pop()] = k
        left[k] = open_[-1] if open_ else 0
        open_.append(k)
    return np.array(left), np.array(right)


def find_runs(words: np.ndarray, of: np.ndarray, min_length: int, times: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    ``words`` are the numbers of the words of some texts in a row, ``of`` the text of each. Runs have the
    smallest period of their words, at least ``min_length`` words and ``times`` periods.
    """
    none = np.zeros((0, 3), np.int64)
    if not len(words):
        return none
    ends = np.searchsorted(of, of, side="right")
    # A run of n words with period p holds n - p words twice.
    kept = np.flatnonzero(_with_repeats(words, of, ends, -(-min_length * (times - 1) // times)))
    if not len(kept):
        return none
    words, of = words[kept], of[kept]
    n, ends, begins = len(words), np.searchsorted(of, of, side="right"), np.searchsorted(of, of)
    levels = [_ranked(of * (words.max() + 1) + words)]
    while levels[-1].max() < n - 1:
        levels.append(_doubled(levels[-1], ends, 1 << (len(levels) - 1)))
    place = levels[-1]
    suffixes = np.argsort(place)
    a, b, shared = suffixes[:-1], suffixes[1:], np.zeros(n, np.int64)
    for j in range(len(levels) - 1, -1, -1):
        x, y = a + shared[1:], b + shared[1:]
        same = (x < ends[a]) & (y < ends[b]) & (levels[j][np.minimum(x, n - 1)] == levels[j][np.minimum(y, n - 1)])
        shared[1:] += same << j

    left, right = _splits(shared.tolist())
    at = np.flatnonzero(shared > 0)
    low_side = at - left[at] <= right[at] - at
    sizes = np.where(low_side, at - left[at], right[at] - at)
    squares = []
    cuts = np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum() + BLOCK, BLOCK), side="right")
    for p, q in zip(cuts[:-1], cuts[1:], strict=True):
        k, low, size = at[p:q], low_side[p:q], sizes[p:q]
        first = np.where(low, left[k], k)
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        i, d = suffixes[np.repeat(first, size) + inside], np.repeat(shared[k], size)
        other, stop = np.repeat(np.where(low, k, left[k]), size), np.repeat(np.where(low, right[k], k), size)
        for start, partner in ((i, i + d), (i - d, i - d)):
            there = (partner >= 0) & (partner < n)
            where = place[np.where(there, partner, 0)]
            found = there & (where >= other) & (where < stop)
            squares.append(np.stack([start[found], d[found]], 1))
    start, d = np.concatenate(squares).T
    end, moved = start + 2 * d, np.zeros(len(start), np.int64)
    for j in range(len(levels) - 1, -1, -1):
        x = start - moved - (1 << j)
        same = (x >= begins[start]) & (levels[j][np.maximum(x, 0)] == levels[j][np.maximum(x, 0) + d])
        moved += same << j
    start = start - moved
    long = (end - start >= min_length) & (end - start >= times * d)
    start, end, d = start[long], end[long], d[long]
    # Multiples of a period give the same stretch: the smallest comes first.
    order = np.lexsort((d, end, start))
    start, end, d = start[order], end[order], d[order]
    new = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    start, end, d = start[new], end[new], d[new]
    order = np.lexsort((d, start))
    return np.stack([kept[start], end - start, d], 1)[order]


def periodic_runs(docs: DataFrame, min_length: int = 24, times: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, runs, collapsed) of each document.

    ``runs`` has (start, length, period) in words from 0, by start and period. ``collapsed`` is the text's
    words, joined by one space, without those that a run holds after its first period. Words are what
    spaces, tabs and line ends separate. Null and empty texts have no runs and collapse to an empty text.
    Repeated rows are treated each; other columns are left out.
    """
    if min_length < 1 or times < 2:
        raise ValueError("a run has at least one word and two periods")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, TEXTS):
            known: dict[bytes, int] = {}
            split = [t.encode("utf-8", "surrogatepass").split() for t in texts]
            words = np.array([known.setdefault(w, len(known)) for s in split for w in s], np.int64)
            counts = np.fromiter(map(len, split), np.int64, len(split))
            first = np.cumsum(counts) - counts
            of = np.repeat(np.arange(len(split)), counts)
            runs = find_runs(words, of, min_length, times)
            dropped = np.zeros(len(words) + 1, np.int64)
            np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
            np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(dropped) == 0
            owner = of[runs[:, 0]]
            for i in np.unique(owner).tolist():
                mask = kept[first[i] : first[i] + counts[i]].tolist()
                split[i] = [w for w, keep in zip(split[i], mask, strict=True) if keep]
            offsets = np.searchsorted(owner, np.arange(len(split) + 1)).astype(np.int32)
            values = [runs[:, 0] - first[owner], runs[:, 1], runs[:, 2]]
            structs = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], ["start", "length", "period"])
            collapsed = pa.array([b" ".join(s) for s in split], pa.binary()).cast(pa.string())
            yield pa.record_batch([rows.column(0), pa.ListArray.from_arrays(pa.array(offsets), structs), collapsed], ["key", "runs", "collapsed"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(find, f"key {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    return found.withColumnRenamed("key", key)
