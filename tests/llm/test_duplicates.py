"""Near-duplicate texts and vectors, and vector search, against brute force on small rows."""

import random

import numpy as np

from candlewick.llm import minhash, topk, vectors
from candlewick.llm.components import connected_components


def grouped(n, links):
    """The smallest member of each node's component."""
    of = list(range(n))
    for _ in range(n):
        for a, b in links:
            of[a] = of[b] = min(of[a], of[b])
    return of


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, **{i: 100 for i in range(101, 160)}}


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(12):
        base = pick.choices(words, k=pick.choice([8, 60, 200]))
        for _ in range(10):  # copies changed a little, some of them too much
            copy = list(base)
            for _ in range(pick.randint(0, max(1, len(copy) // 25))):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \t\n", "one two", "ONE  two", "one two three", "é É", "É é"]
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    rows = minhash.near_duplicates(docs, words=4).toPandas().sort_values("doc_id")
    assert rows.component_id.tolist() == grouped(len(sets), links)
    assert rows.n_shingles.tolist() == [len(s) for s in sets]
    assert rows.kept.tolist() == (rows.component_id == rows.doc_id).tolist()
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_rows_leave_one_document(spark):
    rows = [(1, "a b c d e f", "x"), (2, "A b c d e f", "x"), (3, "another text", "y"), (4, None, "z")]
    docs = spark.createDataFrame([*rows, *rows, (None, "a b c d e f", "x"), (None, "a b c d e f", "x")], "doc_id long, text string, source string")
    left = minhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([rows[0], rows[2], rows[3], *[(None, "a b c d e f", "x")] * 2], key=str)


def test_vectors_equal_brute_force(spark):
    make = np.random.default_rng(1)
    base = make.normal(size=(60, 16))
    x = np.concatenate([base, base[:30] + make.normal(size=(30, 16)) * 0.25, base[:5], base[:5] * 3]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    n = len(rows)
    rows += [(n, None, "x"), (n + 1, [0.0] * 16, "x"), (n + 2, [float("nan")] * 16, "x"), (n + 3, [None] * 16, "x"), (n + 4, [1.0], "x")]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, links string")
    got = vectors.near_duplicate_vectors(frame).toPandas().sort_values("vec_id")
    assert got.n_links.tolist() == [*near.sum(1), 0, 0, 0, 0, 0]
    assert got.component_id.tolist() == [*grouped(n, np.argwhere(near).tolist()), *range(n, n + 5)]
    assert vectors.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_vectors_of_two_lengths_and_large_ids(spark):
    make, large = np.random.default_rng(4), 7 * 10**18
    base = make.normal(size=(40, 5))
    chain = np.cumsum(make.normal(size=(30, 12)) * 0.15, axis=0) + 3  # neighbours are close, the ends are not
    rows = [(large + i, v.tolist()) for i, v in enumerate([*base, *base[::-1], *chain])]
    expected, unit = {}, lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    for first, x in ((0, np.concatenate([base, base[::-1]])), (80, chain)):
        near = unit(x) @ unit(x).T >= 0.95
        np.fill_diagonal(near, False)
        of = grouped(len(x), np.argwhere(near).tolist())
        expected |= {large + first + i: (int(near[i].sum()), large + first + of[i]) for i in range(len(x))}
    got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected


def test_blocks_of_a_list_meet_once(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 7)
    x = np.random.default_rng(2).normal(size=(90, 6)) * 0.02 + 1  # all linked with all
    got = vectors.near_duplicate_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"))
    assert {(r.n_links, r.component_id) for r in got.collect()} == {(89, 0)}


def test_top_products_equal_brute_force(spark):
    x = np.random.default_rng(5).integers(-4, 5, (300, 6))  # many ties
    whole = spark.createDataFrame([*[(i, v.tolist()) for i, v in enumerate(x)], (900, None), (901, [None] * 6)], "vec_id long, x array<long>")
    got = topk.top_inner_products(whole.where("vec_id % 50 = 0"), whole, 7).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(300) if i != q)[:7]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert [tuple(r) for r in got] == expected
