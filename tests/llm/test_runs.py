"""Periodic runs against a direct search on made-up texts."""

import random

import numpy as np

from candlewick.llm import queries, runs


def by_search(words, min_length, times):
    found, n = {}, len(words)
    for p in range(1, n // times + 1):
        i = 0
        while i + p < n:
            start = i
            while i + p < n and words[i] == words[i + p]:
                i += 1
            if i - start + p >= max(min_length, times * p):
                found.setdefault((start, i + p), p)
            i += 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def collapsed(words, found):
    gone = {i for s, n, p in found for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    pick = random.Random(6)
    for _ in range(300):
        words = []
        while len(words) < pick.choice([5, 60, 200]):
            part = pick.choices("abc", k=pick.randint(1, 9))
            words += part * pick.choice([1, 1, 3, 9]) + pick.choices("abcdefgh", k=pick.randint(0, 3))
        yield words
    yield ["x"] * 3000
    yield [f"w{i}" for i in range(500)] * 4 + ["end"]


def test_runs_equal_a_direct_search(spark):
    texts = list(made_up_texts())
    rows = [(i, " \n".join(w), "x") for i, w in enumerate(texts)] + [(900, None, "x"), (901, "", "x"), (902, " \t", "x"), (0, " ".join(texts[0]), "y"), (None, "é  ü", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    for min_length, times in [(24, 3), (6, 2), (1, 4)]:
        got = runs.periodic_runs(docs, min_length, times).collect()
        assert len(got) == len(rows)
        for r in got:
            words = texts[r.doc_id] if r.doc_id is not None and r.doc_id < 900 else ["é", "ü"] if r.doc_id is None else []
            expected = by_search(words, min_length, times)
            assert [tuple(x) for x in r.runs] == expected and r.collapsed == collapsed(words, expected), (r.doc_id, min_length)
    assert runs.periodic_runs(docs.limit(0)).count() == 0


def test_blocks_of_suffixes_change_nothing(monkeypatch):
    words = np.array([ord(w) for w in next(w for w in made_up_texts() if len(w) > 150)])
    of = np.zeros(len(words), np.int64)
    whole = runs.find_runs(words, of, 6, 2)
    monkeypatch.setattr(runs, "BLOCK", 7)
    assert runs.find_runs(words, of, 6, 2).tolist() == whole.tolist()


def test_digests_name_the_run_with_most_periods(spark):
    docs = spark.createDataFrame([(1, "z " + "a b " * 12 + "c " * 30), (2, "none")], "doc_id long, text string")
    one, two = queries.run_digests(docs).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 25, 30, 1, 30000)
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (0, None, None, None, None)
