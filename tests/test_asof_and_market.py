"""As-of joins, the control audit, the ticker, betas and averages against written-out and brute-force answers."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from candlewick.operators import  market
from candlewick.operators.asof import as_of

START = dt.datetime(2026, 3, 2)
TRADES = "trade_id long, symbol string, ts timestamp, price double, qty double, taker_buy boolean"


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_as_of_equals_brute_force(spark):
    pick = random.Random(1)
    changes = [(pick.choice("ab"), at(pick.randrange(0, 40_000, 100)), i, pick.choice(["on", "off", None])) for i in range(80)]
    rows = [(pick.choice("abc"), at(pick.randrange(0, 60_000, 100)), i, "old") for i in range(400)] + [(None, at(5), 900, "old"), ("a", None, 901, "old")]
    got = as_of(
        spark.createDataFrame(rows, "k string, t timestamp, id long, state string"),
        spark.createDataFrame([*changes, (None, at(0), 999, "on"), ("a", None, 998, "on")], "k string, t timestamp, id long, state string"),
        "k", "t", "state", ("id",),
    )
    assert got.columns == ["k", "t", "id", "state"]
    expected = {}
    for k, t, i, _ in rows:
        before = [(c[1], c[2], c[3]) for c in changes if t is not None and c[0] == k and c[1] <= t]
        expected[i] = max(before, key=lambda c: c[:2])[2] if before else None
    assert {r.id: r.state for r in got.collect()} == expected


def trades(spark, rows):
    return spark.createDataFrame([(i, s, at(t), p, q, True) for i, (s, t, p, q) in enumerate(rows)], TRADES)


def test_ticker_equals_brute_force(spark):
    pick = random.Random(3)
    rows = [(s, pick.randrange(0, 90_000), float(pick.randint(1, 50)), float(pick.randint(1, 9))) for s in "AAB" for _ in range(25)]
    rows += [("A", 3600, 7.0, 1.0), ("A", 90_000, None, 1.0), ("C", 400_000, 2.0, 1.0)]
    frame = trades(spark, rows)
    got = {(r.symbol, r.as_of): r for r in market.rolling_ticker(frame.union(frame.limit(5)), 24).collect()}
    expected = {}
    for symbol in "ABC":
        for hour in range(1, 400_000 // 3600 + 1):
            inside = sorted((t, i, p, q) for i, (s, t, p, q) in enumerate(rows) if s == symbol and p and hour - 24 <= t / 3600 < hour)
            if inside:
                prices, volume = [x[2] for x in inside], sum(x[3] for x in inside)
                first, last = prices[0], prices[-1]
                turnover = sum(x[2] * x[3] for x in inside)
                expected[symbol, at(hour * 3600)] = (first, last, 100 * (last - first) / first, max(prices), min(prices), volume, turnover, len(inside))
    assert got.keys() == expected.keys() and len(got) > 60
    for key, values in expected.items():
        assert tuple(got[key])[2:] == pytest.approx(values)


def test_beta_counts_hours_that_follow_one_another(spark):
    closes = {
        "BASE": {0: 10, 1: 11, 2: 10, 3: 12, 5: 13, 6: 14},
        "TWICE": {0: 100, 1: 121, 2: 100, 3: 144, 4: 7, 5: 9, 6: 9 * (14 / 13) ** 2},
        "FLAT": {0: 3, 1: 3, 2: 3},
        "ONCE": {1: 5, 2: 6},
        "LATE": {9: 1, 10: 2},
    }
    rows = [(s, h * 3600, float(p), 1.0) for s, hours in closes.items() for h, p in hours.items()]
    got = {r.symbol: (r.n, r.beta, r.correlation) for r in market.benchmark_beta(trades(spark, rows), "BASE").collect()}
    assert got == {"TWICE": (4, pytest.approx(2), pytest.approx(1)), "FLAT": (2, 0, None), "ONCE": (1, None, None), "LATE": (0, None, None)}
    steady = trades(spark, [(s, h * 3600, 2.0 if s == "BASE" else float(h + 1), 1.0) for s in ("BASE", "X") for h in range(4)])
    assert [tuple(r) for r in market.benchmark_beta(steady, "BASE").collect()] == [("X", 3, None, None)]
