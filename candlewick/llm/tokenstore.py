"""A file format for tokenised documents, read one document at a time.

A file is a row of zstandard frames, one for each document in key order, and a seek table in a
skippable frame at its end, so that any zstandard tool reads the whole file too::

    frame, separator, frame, separator, ..., seek table, separator

The separator is an empty skippable frame. A frame holds little-endian unsigned 32-bit ids. The
seek table has an entry for each frame (``ENTRY``) and ends in ``FOOTER``; the checksum is the
CRC-32 of the compressed frame.

Spark's text writer writes the files, with the separator as its line separator: the files reach
any storage that Spark writes to, and a task that is lost or runs twice leaves no half a file.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.bytepair import library_encoder, text_chunks

#: An empty skippable frame: magic number 0x184D2A50 and length 0. All its bytes are ASCII.
SEPARATOR = "P*M\x18\0\0\0\0"
TABLE_MAGIC = 0x184D2A5E
#: keyed is 0 for a document without a key.
ENTRY = np.dtype([("key", "<i8"), ("keyed", "<u4"), ("size", "<u4"), ("tokens", "<u4"), ("crc32", "<u4")])
#: The table of files; Spark's readers pass over its name when they list the files.
INDEX = "_index"
#: Number of frames, version.
FOOTER = "<II"


def write_store(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text, append ``end_id`` and write the documents to ``path`` in ascending key order.

    Keys are integers. Documents without a key come first; repeated keys are kept. A null text is
    an empty one.
    """

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, entries = library_encoder(tokenizer_path), zstandard.ZstdCompressor(level=1), []
        for rows, texts in text_chunks(batches):
            ids, counts = encoder.encode(texts)
            raw = np.insert(ids, np.cumsum(counts), end_id).astype("<u4").tobytes()
            ends = (np.cumsum(counts + 1) * 4).tolist()
            packed = [packer.compress(raw[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
            table = np.zeros(len(packed), ENTRY)
            table["key"] = rows.column(0).fill_null(0).to_numpy()
            table["keyed"] = rows.column(0).is_valid().to_numpy(zero_copy_only=False)
            table["size"], table["tokens"] = list(map(len, packed)), counts + 1
            table["crc32"] = list(map(zlib.crc32, packed))
            entries.append(table)
            yield pa.record_batch([pa.array(packed, pa.binary())], ["frame"])
        body = np.concatenate([np.zeros(0, ENTRY), *entries])
        tail = body.tobytes() + struct.pack(FOOTER, len(body), 1)
        yield pa.record_batch([pa.array([struct.pack("<II", TABLE_MAGIC, len(tail)) + tail], pa.binary())], ["frame"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    packed = ordered.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string").alias("value"))
    packed.write.option("lineSep", SEPARATOR).text(path)
    _write_index(docs.sparkSession, path)


class StoreFile:
    """One file of a store, over any seekable binary file."""

    def __init__(self, file: BinaryIO):
        self.file = file
        tail = struct.calcsize(FOOTER) + len(SEPARATOR)
        file.seek(-tail, io.SEEK_END)
        n, version = struct.unpack(FOOTER, file.read(struct.calcsize(FOOTER)))
        if version != 1:
            raise ValueError(f"unknown version {version} of a token file")
        file.seek(-tail - n * ENTRY.itemsize, io.SEEK_END)
        self.table = np.frombuffer(file.read(n * ENTRY.itemsize), ENTRY)
        self.at = np.concatenate([[0], np.cumsum(self.table["size"].astype(np.int64) + len(SEPARATOR))])

    def tokens(self, i: int) -> bytes:
        """The ids of the file's i-th document; only its frame is read."""
        self.file.seek(int(self.at[i]))
        frame = self.file.read(int(self.table["size"][i]))
        if zlib.crc32(frame) != self.table["crc32"][i]:
            raise ValueError(f"document {self.table['key'][i]} is damaged")
        return zstandard.ZstdDecompressor().decompress(frame)

    def find(self, keys: Iterable[int]) -> list[int]:
        """Positions of the documents with these keys."""
        return np.flatnonzero(np.isin(self.table["key"], list(keys)) & (self.table["keyed"] > 0)).tolist()


def _files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(paths)
    return files.select(F.substring_index("path", "/", -1).alias("file"), "content")


def _write_index(spark: SparkSession, path: str) -> None:
    """Put a small table beside the files: each one's range of keys, and how many ids lie before it."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                table = StoreFile(io.BytesIO(content)).table
                keys, n = table["key"][table["keyed"] > 0].tolist(), int(table["tokens"].sum(dtype=np.int64))
                row = [name, min(keys, default=None), max(keys, default=None), len(keys) < len(table), n]
                yield pa.record_batch([pa.array([x], t) for x, t in zip(row, kinds, strict=True)], ["file", "first", "last", "unkeyed", "n"])

    kinds = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64()]
    files = _files(spark, path).mapInArrow(ranges, "file string, first bigint, last bigint, unkeyed boolean, n bigint")
    in_order = Window.orderBy(F.desc("unkeyed"), "first", "file")  # a row for each file
    before = (F.sum("n").over(in_order) - F.col("n")).alias("before")
    files.select("file", "first", "last", before).write.parquet(f"{path}/{INDEX}")


def read_store(spark: SparkSession, path: str, keys: list[int] | None = None, key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, tokens) of all documents, or of those in ``keys``, from the files in ``path``.

    ``start`` counts the ids of all documents before it in the store. With ``keys``, only files whose range
    holds one of them are read, and only their frames unpacked. Damaged frames raise an error.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                store = StoreFile(io.BytesIO(content))
                table = store.table
                start = np.cumsum(table["tokens"], dtype=np.int64) - table["tokens"]
                wanted = range(len(table)) if keys is None else store.find(keys)
                for a in range(0, len(wanted), 500):
                    rows = np.array(wanted[a : a + 500])
                    yield pa.record_batch(
                        [
                            pa.array([name] * len(rows)),
                            pa.array(table["key"][rows], mask=table["keyed"][rows] == 0),
                            pa.array(start[rows]),
                            pa.array(table["tokens"][rows].astype(np.int64)),
                            pa.array([store.tokens(i) for i in rows.tolist()], pa.binary()),
                        ],
                        ["file", "key", "start", "n_tokens", "tokens"],
                    )

    index = spark.read.parquet(f"{path}/{INDEX}")
    if keys is None:
        files = _files(spark, path)
    else:
        holds = F.exists(F.lit([int(k) for k in keys]).cast("array<bigint>"), lambda k: k.between(F.col("first"), F.col("last")))
        names = [r.file for r in index.where(holds).select("file").collect()]
        files = _files(spark, [f"{path}/{name}" for name in names]) if names else _files(spark, path).limit(0)
    found = files.mapInArrow(documents, "file string, key bigint, start bigint, n_tokens bigint, tokens binary")
    return found.join(index, "file").select(F.col("key").alias(key), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "tokens")
