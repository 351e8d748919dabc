"""Encoding, packing and the token store against the tokenizer libraries."""

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from candlewick.llm import bytepair, packing, tokenstore

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up for the test: pieces that contractions, white space and scripts meet in.
PARTS = ["'", "'s", "'re", "'ll", "'v", "e", "l", " ", "  ", "\n", "\t", "　", "\x1c", "5", "é", "x", "!", "日本", "😀", "\0", "²", "\xa0"]


def odd_texts():
    pick = random.Random(4)
    texts = ["".join(pick.choices(PARTS, k=pick.randint(0, 14))) for _ in range(3000)]
    return [*texts, "a" * 3000, " " * 1000, "".join(pick.choices("abcdefghij", k=5000)), "<|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, (len(rows), None, "x"), (0, rows[0][1], None)], "doc_id long, text string, ids string").repartition(3)


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([*odd_texts(), ""], add_special_tokens=False)]


def test_ids_are_those_of_the_library():
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bytepair.read_ranks(RANKS), special_tokens={})
    found, counts = bytepair.rank_encoder(RANKS).encode(odd_texts())
    ends = np.cumsum(counts)
    assert [found[b - n : b].tolist() for n, b in zip(counts, ends, strict=True)] == [own.encode_ordinary(t) for t in odd_texts()]


def test_decoding_gives_the_text_back(docs):
    rows = bytepair.decode_documents(bytepair.encode_documents(docs, RANKS), RANKS).collect()
    texts = [*odd_texts(), ""]
    assert len(rows) == len(texts) + 1
    assert sorted(rows, key=str) == sorted(bytepair.encode_and_decode(docs, RANKS).collect(), key=str)
    for r in rows:
        assert bytes(r.decoded).decode() == texts[r.doc_id]
        assert not r.ids or r.ends[-1] == len(r.decoded)


def test_cache_holds_short_slices_within_its_bytes(monkeypatch):
    encoder = bytepair.SliceEncoder(lambda new: [[len(s)] for s in new])
    ids, _ = encoder.encode(["a" * 5000, "short"])
    assert ids.tolist() == [5000, 5] and list(encoder.known) == ["short"]
    monkeypatch.setattr(bytepair, "CACHED_BYTES", 1000)
    for i in range(50):
        assert encoder.encode([f"a{'b' * i}"])[0].tolist() == [i + 1]
        assert encoder.held <= 1000 + bytepair.ENTRY_BYTES + 5 * bytepair.SHORT_SLICE and len(encoder.known) < 10


def test_slices_merged_together_get_the_ids_of_each(monkeypatch):
    slices = ["a", " word", "\n", "'s", " \n\n", "\x1c", "日本", "!", " 5", "\t", "\u2028", "x" * 100]
    each = [Tokenizer.from_file(TOKENIZER).encode(s, add_special_tokens=False).ids for s in slices]
    merge = bytepair.library_encoder(TOKENIZER).encode_new
    for together in (1, 2, 1000):
        monkeypatch.setattr(bytepair, "TOGETHER", together)
        assert merge(slices) == each
    assert merge([]) == [] and merge(["\n"]) == each[2:3]


def test_rows_are_cut_by_size():
    assert list(bytepair.row_ranges([], 10)) == []
    assert list(bytepair.row_ranges([4, 6, 1, 50, 0, 10], 10)) == [(0, 2), (2, 3), (3, 4), (4, 6)]


def test_empty_table(docs):
    none = docs.limit(0)
    assert bytepair.decode_documents(bytepair.encode_documents(none, RANKS), RANKS).count() == 0
    assert packing.pack(packing.cut_documents(none, TOKENIZER)).count() == 0


def test_packing_keeps_every_token_and_leaves_no_gap(docs, ids):
    rows = packing.pack(packing.cut_documents(docs, TOKENIZER, capacity=64), capacity=64).toPandas()
    for r in rows.itertuples():
        assert np.frombuffer(r.tokens, "<u4").tolist() == [*ids[r.doc_id], 2][r.start : r.start + r.length]
    assert rows.length.sum() == sum(len(x) + 1 for x in ids) + len(ids[0]) + 1
    for _, s in rows.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= 64
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 64) + 2


def test_packing_replaces_columns_of_its_own_names(spark):
    pieces = spark.createDataFrame([(1, 0, 5, "x", 7)], "doc_id long, piece int, length int, offset string, sequence_id int")
    assert [tuple(r) for r in packing.pack(pieces, 10).collect()] == [(1, 0, 5, 0, 0)]


def test_plan_fills_gaps_exactly():
    plan = packing.plan_packing({7: 2, 3: 3, 2: 2, 1: 2, 10: 4}, 10)
    assert sum(n for _, n in plan) == 7  # 69 tokens in sequences of 10
    assert [sorted(x) for x, _ in plan[:2]] == [[10], [3, 7]]


def test_store_reads_single_documents(spark, docs, ids, tmp_path):
    path = f"{tmp_path}/store"
    tokenstore.write_store(docs, path, TOKENIZER)
    every = tokenstore.read_store(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in every] == sorted([0, *range(len(ids))])
    start = 0
    for r in every:
        assert r.start == start and np.frombuffer(r.tokens, "<u4").tolist() == [*ids[r.doc_id], 2]
        start += r.n_tokens
    starts = {r.doc_id: r.start for r in every}
    assert {r.doc_id: r.start for r in tokenstore.read_store(spark, path, keys=[5, 7]).collect()} == {5: starts[5], 7: starts[7]}
    assert tokenstore.read_store(spark, path, keys=[-1]).count() == tokenstore.read_store(spark, path, keys=[]).count() == 0


def test_store_opens_only_files_with_the_wanted_keys(spark, docs, tmp_path):
    path = tmp_path / "store"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so small a table would be one file
    tokenstore.write_store(docs, str(path), TOKENIZER)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    last = docs.agg({"doc_id": "max"}).first()[0]
    held = {r.file: r.first <= last <= r.last for r in spark.read.parquet(f"{path}/{tokenstore.INDEX}").where("first is not null").collect()}
    assert sorted(held.values())[-2:] == [False, True], held
    for name in held:
        if not held[name]:
            (path / name).write_bytes(b"not a token file")
    assert [r.doc_id for r in tokenstore.read_store(spark, str(path), keys=[last]).collect()] == [last]


def test_store_of_an_empty_table(spark, docs, tmp_path):
    tokenstore.write_store(docs.limit(0), f"{tmp_path}/store", TOKENIZER)
    assert tokenstore.read_store(spark, f"{tmp_path}/store").count() == 0


def test_damaged_frame_is_refused(spark, docs, tmp_path):
    tokenstore.write_store(docs, f"{tmp_path}/store", TOKENIZER)
    name = next(p for p in (tmp_path / "store").glob("part-*") if p.stat().st_size > 1000)
    content = bytearray(name.read_bytes())
    content[12] ^= 1
    damaged = tmp_path / "damaged"
    damaged.write_bytes(content)
    with damaged.open("rb") as file, pytest.raises(ValueError):
        tokenstore.StoreFile(file).tokens(0)
