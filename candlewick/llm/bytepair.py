"""Byte-level byte-pair encoding and decoding of text columns.

Texts are cut into slices (``pretokenize``). Merging a slice depends on nothing around it, so
each worker merges a slice once and keeps its ids in a bounded cache. ``encode_documents``
returns the ids with the byte offset at which each token ends; ``decode_documents`` lays the
tokens' bytes out by these offsets.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.pretokenize import slice_bounds, slice_hashes

#: Bytes of slices and ids that a worker keeps, about; the cache starts anew beyond it, which changes no result.
CACHED_BYTES = 80 << 20
#: Bytes of text handled at once, unless a single text is longer.
CHUNK = 1 << 19
#: The same where a task holds ids, their ends and decoded bytes at once.
ROUND_TRIP = 1 << 18
#: Slices of more bytes are merged through a heap.
LONG_SLICE = 256
#: Slices of up to so many bytes are merged together; the cache holds no longer ones.
SHORT_SLICE = 64
#: Slices that the tokenizer library gets in one text.
TOGETHER = 1000
#: Bytes that an entry of the cache takes besides its slice and ids.
ENTRY_BYTES = 200
NO_PAIR = 1 << 60


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a rank file: a base64 token and its id on each line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a slice: the adjacent pair of lowest rank merges first, the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG_SLICE:
        return _merge_long(piece, ranks)
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pairs = [ranks.get(piece[i : i + 2], NO_PAIR) for i in range(len(piece) - 1)]
    while pairs and (best := min(pairs)) < NO_PAIR:
        i = pairs.index(best)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], NO_PAIR)
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], NO_PAIR)
    return [ranks[p] for p in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """``merge_pairs`` in n log n steps: parts are linked, and a heap offers the next pair."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def pair(i: int) -> int | None:
        return ranks.get(piece[i : end[end[i]]]) if end[i] < n else None

    heap = [(r, i, i + 2) for i in range(n - 1) if (r := pair(i)) is not None]
    heapify(heap)
    while heap:
        _, i, stop = heappop(heap)
        if not end[i] or end[i] >= n or end[end[i]] != stop or end[i] == stop:
            continue  # one of its parts has merged meanwhile
        gone = end[i]
        end[i], end[gone] = stop, 0
        if stop < n:
            before[stop] = i
        for j in (before[i], i):
            if j >= 0 and (r := pair(j)) is not None:
                heappush(heap, (r, j, end[end[j]]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class PairMerger:
    """``merge_pairs`` for many short slices at once: each turn merges the next pair of every slice."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.merged[at], NO_PAIR)

    def __call__(self, slices: list[str]) -> list[list[int]]:
        pieces = [s.encode("utf-8", "surrogatepass") for s in slices]
        found: list = [[self.ranks[p]] if p in self.ranks else merge_pairs(p, self.ranks) if len(p) > SHORT_SLICE else None for p in pieces]
        short = np.array([i for i, ids in enumerate(found) if ids is None], np.int64)
        if not len(short):
            return found
        ids = self.of_byte[np.frombuffer(b"".join(pieces[i] for i in short), np.uint8)]
        of = np.repeat(short, [len(pieces[i]) for i in short])
        ranks = np.full(len(ids), NO_PAIR)
        inside = np.flatnonzero(of[1:] == of[:-1])
        ranks[inside] = self._pair_ranks(ids[inside], ids[inside + 1])
        while len(ids):
            starts = np.flatnonzero(np.diff(of, prepend=-1))
            sizes = np.diff(starts, append=len(of))
            best = np.minimum.reduceat(ranks, starts)
            for a, n in zip(starts[best == NO_PAIR].tolist(), sizes[best == NO_PAIR].tolist(), strict=True):
                found[of[a]] = ids[a : a + n]
            going = np.repeat(best != NO_PAIR, sizes)
            ids, of, ranks, best = ids[going], of[going], ranks[going], np.repeat(best, sizes)[going]
            at = np.flatnonzero(ranks == best)
            at = at[np.diff(of[at], prepend=-1) != 0]  # the leftmost of each slice
            ids[at] = best[at]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            at -= np.arange(len(at))
            ids, of, ranks = ids[kept], of[kept], ranks[kept]
            near = np.concatenate([at, at[at > 0] - 1])
            ranks[near] = NO_PAIR
            near = near[near < len(ids) - 1]
            near = near[of[near] == of[near + 1]]
            ranks[near] = self._pair_ranks(ids[near], ids[near + 1])
        return found


class SliceEncoder:
    """Encodes texts slice by slice; ``encode_new`` gives the ids of slices not yet in the cache."""

    def __init__(self, encode_new: Callable[[list[str]], list[list[int]]]):
        self.encode_new = encode_new
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _keep(self, pieces: list[str], ids: list[bytes]) -> None:
        short = {piece: x for piece, x in zip(pieces, ids, strict=True) if len(piece) <= SHORT_SLICE}
        size = ENTRY_BYTES * len(short) + sum(map(len, short)) + sum(map(len, short.values()))
        if self.held + size > CACHED_BYTES:
            self.known.clear()
            self.held = 0
        if size <= CACHED_BYTES:
            self.known.update(short)
            self.held += size

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids of each text)."""
        joined, points, starts, ends, counts = slice_bounds(texts)
        # Slices of equal 64-bit hash are one: only the different ones become strings.
        _, first, which = np.unique(slice_hashes(points, starts, ends), return_index=True, return_inverse=True)
        slices = [joined[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        parts = list(map(self.known.get, slices))
        new = [i for i, part in enumerate(parts) if part is None]
        pieces = [slices[i] for i in new]
        merged = [array("I", ids).tobytes() for ids in self.encode_new(pieces)]
        for i, ids in zip(new, merged, strict=True):
            parts[i] = ids
        self._keep(pieces, merged)
        held = np.frombuffer(b"".join(parts), np.uintc)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        begins = (np.cumsum(sizes) - sizes)[which]
        sizes = sizes[which]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = held[np.arange(before[-1]) + np.repeat(begins - before[:-1], sizes)]
        return ids, np.diff(before[np.concatenate([[0], np.cumsum(counts)])])


@cache
def rank_encoder(path: str) -> SliceEncoder:
    """This process's encoder over a rank file."""
    return SliceEncoder(PairMerger(read_ranks(path)))


@cache
def library_encoder(path: str) -> SliceEncoder:
    """This process's encoder over a tokenizer file with byte-level BPE, merged by ``tokenizers``.

    Strings of special tokens in a text are ordinary text.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    ((line_end,),) = encode(["\n"])

    def merge(slices: list[str]) -> list[list[int]]:
        """The ids of each slice. Calls cost more than merging, so slices go in together, each on a line of its own.

        A line end is a slice for itself beside text, but not beside white space, which goes in alone.
        """
        white = [s[-1].isspace() for s in slices]
        alone = iter(encode([s for s, w in zip(slices, white, strict=True) if w]))
        words = [s for s, w in zip(slices, white, strict=True) if not w]
        lines = encode(["\n".join(words[i : i + TOGETHER]) + "\n" for i in range(0, len(words), TOGETHER)])
        together = iter([ids[a:b] for ids in lines for a, b in _between(ids, line_end)])
        return [next(alone if w else together) for w in white]

    return SliceEncoder(merge)


def _between(ids: list[int], line_end: int) -> Iterator[tuple[int, int]]:
    """Where the ids of each line start and end."""
    ends = np.flatnonzero(np.array(ids) == line_end)
    return zip([0, *(ends[:-1] + 1).tolist()], ends.tolist(), strict=True)


def row_ranges(sizes: Iterable[int], limit: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose sizes add up to ``limit`` at most; a single larger row has one of its own."""
    first = end = total = 0
    for end, size in enumerate(sizes, 1):
        if end > first + 1 and total + size > limit:
            yield first, end - 1
            first, total = end - 1, 0
        total += size
    if end > first:
        yield first, end


def text_chunks(batches: Iterator[pa.RecordBatch], limit: int = CHUNK, text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Row ranges of about ``limit`` bytes with their texts; a null text is an empty one."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0)
        for a, b in row_ranges(sizes.to_pylist(), limit):
            rows = batch.slice(a, b - a)
            yield rows, [t or "" for t in rows.column(text).to_pylist()]


def lists_of(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from its values in a row and the length of each list."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


@cache
def _vocabulary(path: str) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all tokens in a row, where each id's bytes start; one more start at the end)."""
    tokens = sorted(read_ranks(path).items(), key=lambda x: x[1])
    starts = np.zeros(tokens[-1][1] + 2, np.int64)
    for token, rank in tokens:
        starts[rank + 1] = len(token)
    return np.frombuffer(b"".join(t for t, _ in tokens), np.uint8), np.cumsum(starts)


def _encode(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    encoder, (_, starts) = rank_encoder(ranks_path), _vocabulary(ranks_path)
    for rows, texts in text_chunks(batches, ROUND_TRIP):
        ids, counts = encoder.encode(texts)
        ends = np.cumsum(starts[ids + 1] - starts[ids])
        first = np.concatenate([[0], np.cumsum(counts)])
        ends -= np.repeat(np.concatenate([[0], ends])[first[:-1]], counts)
        yield pa.record_batch(
            [rows.column(0), lists_of(ids, counts, pa.int32()), lists_of(ends, counts, pa.int32())],
            ["key", "ids", "ends"],
        )


def _decode(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    blob, starts = _vocabulary(ranks_path)
    for whole in batches:
        lengths = whole.column("ids").value_lengths().to_numpy()
        last_ends = np.concatenate([[0], whole.column("ends").flatten().to_numpy()])[np.cumsum(lengths)]
        decoded_sizes = np.where(lengths > 0, last_ends, 0)
        for a, b in row_ranges(decoded_sizes.tolist(), ROUND_TRIP):
            batch, counts, sizes = whole.slice(a, b - a), lengths[a:b], decoded_sizes[a:b]
            ids = batch.column("ids").flatten().to_numpy()
            ends = batch.column("ends").flatten().to_numpy().astype(np.int64)
            base = np.concatenate([[0], np.cumsum(sizes)])
            ends += np.repeat(base[:-1], counts)
            begins = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
            shift = np.repeat(starts[ids] - begins, ends - begins)
            out = blob[np.arange(base[-1]) + shift].tobytes()
            decoded = pa.array([out[a:b] for a, b in zip(base[:-1].tolist(), base[1:].tolist(), strict=True)], pa.binary())
            yield pa.record_batch([*batch.columns, decoded], [*batch.schema.names, "decoded"])


def _keyed(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, str]:
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows, f"key {rows.schema['key'].dataType.simpleString()}, ids array<int>, ends array<int>"


def encode_documents(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids, ends): the token ids of each text and the byte offset at which each token ends.

    Null and empty texts give empty lists. Repeated rows are encoded each; other columns are left out.
    """
    rows, schema = _keyed(docs, key, text)
    return rows.mapInArrow(lambda batches: _encode(batches, ranks_path), schema).withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The rows of ``encode_documents`` with ``decoded``, the bytes that the ids stand for."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(lambda batches: _decode(batches, ranks_path), f"{fields}, decoded binary")


def encode_and_decode(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``decode_documents`` of ``encode_documents``, by one worker for each task instead of two."""
    rows, schema = _keyed(docs, key, text)
    both = rows.mapInArrow(lambda batches: _decode(_encode(batches, ranks_path), ranks_path), f"{schema}, decoded binary")
    return both.withColumnRenamed("key", key)
