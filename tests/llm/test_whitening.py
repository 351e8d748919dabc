"""Whitening against numpy's dense solvers on small and awkward matrices."""

import numpy as np
import pytest

from candlewick.llm import whitening


def matrices():
    make = np.random.default_rng(3)
    yield make.normal(size=(40, 12))
    yield make.normal(size=(40, 12)) * np.logspace(0, -7, 12)
    yield np.diag([3.0, 3, 3, 2, 2, 1])
    yield np.eye(5)
    q, _ = np.linalg.qr(make.normal(size=(9, 9)))
    yield np.diag([5.0, 5, 5, 4, 4, 1, 1e-3, 0, 0]) @ q
    yield make.normal(size=(4, 9))  # fewer rows than entries
    yield np.zeros((4, 4))
    yield np.ones((7, 3))
    yield np.array([[2.0]])


@pytest.mark.parametrize("x", matrices(), ids=str)
def test_axes_are_those_of_a_dense_solver(x):
    r = np.linalg.qr(x, mode="r")
    r = np.concatenate([r, np.zeros((x.shape[1] - len(r), x.shape[1]))])
    values, axes = whitening.principal_axes(r, 99)
    expected = np.linalg.svd(x, compute_uv=False) ** 2
    expected = expected[expected > expected[0] * 1e-28]
    assert len(values) == len(expected) and np.allclose(values, expected, rtol=1e-9, atol=0)
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-8)
    assert not len(values) or np.abs(x.T @ (x @ axes) - axes * values).max() <= 1e-9 * values[0]


def test_whitened_rows(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    make = np.random.default_rng(1)
    x = (make.normal(size=(300, 8)) @ make.normal(size=(8, 8)) * 50).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)]
    odd = [(1000, None, "a"), (1001, [None] * 8, "a"), (1002, [], "a"), (1003, [5, 7], "a"), (1004, [9, 7], "a"), (1005, [1, 1, 1], None)]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, x array<long>, n string").repartition(7)
    got = whitening.whiten(frame, 5).toPandas().sort_values(["vec_id", "component"])
    pair = got[got.vec_id > 999]
    assert pair.vec_id.tolist() == [1003, 1004] and np.allclose(np.abs(pair.whitened), 1) and pair.deviation.tolist() == [16, 16]
    got = got[got.vec_id < 1000]
    assert len(got) == 1500 and set(got.n) == {300} and got.identity_error.max() < 1e-10
    apart = 300 * x - x.sum(0)
    assert got.deviation[got.component == 1].tolist() == (apart**2).sum(1).tolist()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    best = np.argsort(-values)[:5]
    expected = (x - x.mean(0)) @ vectors[:, best] / np.sqrt(values[best])
    ours = got.whitened.to_numpy().reshape(300, 5)
    assert np.allclose(np.abs(ours), np.abs(expected), atol=1e-8)
    assert np.allclose(got.explained.to_numpy()[:5], values[best] / values.sum())
    assert whitening.whiten(frame.limit(0)).count() == 0


def test_deviation_is_exact_beyond_64_bits_of_its_squares():
    model = whitening.Axes(10**9, np.array([0, 0]), np.ones(1), np.ones((2, 1)), 1.0)
    assert model.deviation(np.array([[3, 1]])).tolist() == [10 * 10**18]
