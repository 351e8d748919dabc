"""Repeated passages against a dictionary of all windows, on made-up texts."""

import random
from collections import Counter

import numpy as np

from candlewick.llm import passages


def by_counting(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        yield gone


def made_up_texts():
    pick = random.Random(8)
    prose = lambda n: "".join(pick.choices("abcdefgh é", k=n))
    shared = [prose(n) for n in (19, 20, 21, 60, 300)]
    texts = [prose(pick.randint(0, 90)) + pick.choice(shared) + prose(pick.randint(0, 90)) + pick.choice(shared) for _ in range(150)]
    texts += [texts[0]] * 40 + ["ab" * 50, "x" * 400, "x" * 21, "y" * 20, "", shared[4][5:250] + "!" + shared[4][251:]]
    return texts


def test_cuts_equal_counting_all_windows(spark, monkeypatch):
    monkeypatch.setattr(passages, "BUCKET", 1000)  # many borders
    texts = made_up_texts()
    rows = [(i, t, b"x") for i, t in enumerate(texts)] + [(None, "short", None), (5000, None, None), (7, texts[7], b"x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, data binary").repartition(5)
    data = [(t or "").encode() for _, t, _ in rows]
    for length in (20, 33):
        expected = {k: (t, gone) for (k, _, _), t, gone in zip(rows, data, by_counting(data, length), strict=True)}
        got = passages.cut_repeats(docs, length).collect()
        assert len(got) == len(rows)
        for r in got:
            t, gone = expected[r.doc_id]
            cut = bytearray(len(t))
            for s in r.spans:
                cut[s.start : s.end] = b"\1" * (s.end - s.start)
            assert (r.n_bytes, cut, bytes(r.kept)) == (len(t), gone, bytes(b for b, g in zip(t, gone, strict=True) if not g)), r.doc_id
            assert len(r.spans) == len(bytes(gone).replace(b"\0", b" ").split())
    assert passages.cut_repeats(docs.limit(0)).count() == 0


def test_long_texts_are_cut_into_pieces(spark, monkeypatch):
    pick = random.Random(1)
    long = "".join(pick.choices("abcdefghij", k=5000))
    docs = spark.createDataFrame([(1, long), (2, "?" + long[1500:3500] + "?"), (3, long[4700:])], "doc_id long, text string")

    def spans():
        return {r.doc_id: [tuple(s) for s in r.spans] for r in passages.cut_repeats(docs).collect()}

    expected = {1: [(1500, 3500), (4700, 5000)], 2: [(1, 2001)], 3: [(0, 300)]}
    assert spans() == expected
    monkeypatch.setattr(passages, "PIECE", 700)
    passages._hashing.cache_clear()
    assert spans() == expected
    passages._hashing.cache_clear()


def test_multikey_order(monkeypatch):
    monkeypatch.setattr(passages, "FEW", 3)
    tokens = [np.random.default_rng(i).integers(-9, 9, 2000) for i in range(3)]
    order = passages.multikey_order(tokens)
    assert sorted(order.tolist()) == list(range(2000))
    rows = np.stack(tokens, 1)[order].tolist()
    assert rows == sorted(rows)
