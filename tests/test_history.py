"""Backtests, unified histories, signals and error groups against written-out answers."""

import datetime as dt
import json

import pytest

from candlewick.operators import backtest, history, logs, signals

DAY = dt.datetime(2026, 3, 2)
FINAL = (
    "stream_id string, open_time timestamp, open double, high double, low double, close double, volume double, close_time timestamp, "
    "quote_volume double, trades long, taker_buy_base double, taker_buy_quote double"
)


def day(n, hours=0):
    return DAY + dt.timedelta(days=n, hours=hours)


def test_crossover_holds_while_the_fast_mean_is_above(spark):
    closes = {"s": [10.0, 10.0, 12.0, 9.0, 6.0, 12.0, 15.0], "flat": [5.0] * 4, "short": [1.0, 2.0]}
    rows = [(s, day(3 * i), c) for s, series in closes.items() for i, c in enumerate(series)]
    frame = spark.createDataFrame([*rows, rows[2]], "stream_id string, open_time timestamp, close double")
    got = {(r.stream_id, r.fast, r.slow): tuple(r)[3:] for r in backtest.crossover(frame, [1], [2, 3]).collect()}
    # Held from 12 to 9 and from 12 to 15: 0.75 * 1.25 of the start.
    assert got == {
        ("s", 1, 2): (5, 2, 2, pytest.approx(-0.0625), pytest.approx(0.25), pytest.approx(0.5)),
        ("s", 1, 3): (4, 2, 2, pytest.approx(-0.0625), pytest.approx(0.25), pytest.approx(0.25)),
        ("flat", 1, 2): (2, 0, 0, 0, 0, 0),
        ("flat", 1, 3): (1, 0, 0, 0, 0, 0),
    }
    with pytest.raises(ValueError):
        backtest.crossover(frame, [3], [3])


def test_days_come_whole_from_the_best_source(spark):
    stream = "kestrel-abc-1d"

    def final(n, close):
        return (stream, day(n), 1.0, 9.0, 1.0, close, 5.0, day(n, 23), 2.0, None, 1.0, 1.0)

    def record(offset, n, close, appended, topic=stream):
        value = json.dumps({"open_time": day(n).isoformat(), "close": close}).encode()
        return (topic, 0, offset, None, value, appended)

    def page(seq, n, closes, fetched, interval="1d"):
        start = lambda i: int((day(n + i) - dt.datetime(1970, 1, 1)).total_seconds()) * 1000
        body = [[start(i), "1", "9", "1", str(c), "5", start(i + 1) - 1, "2", 3, "1", "1"] for i, c in enumerate(closes)]
        return (seq, "ABC", interval, fetched, json.dumps(body))

    records = [
        record(1, 0, 21.0, day(5)), record(2, 1, 22.0, day(5)), record(3, 1, 23.0, day(6)), record(4, 2, 24.0, day(2, 23)),
        record(5, 1, 25.0, day(6), "kestrel-abc-1h"), ("kestrel-abc-1d", 0, 6, None, b"{broken", day(6)),
    ]
    pages = [page(1, 1, [31.0, 32.0], day(3)), page(2, 2, [33.0, 34.0], day(3, 5)), page(3, 2, [35.0], day(9), "1D")]
    trades = [(1, "ABC", day(2, 3), 41.0, 1.0, True), (2, "ABC", day(3, 3), 42.0, 1.0, None), (3, "ABC", day(4, 3), 43.0, 1.0, True), (4, "XYZ", day(4), None, 1.0, True)]
    got = history.unify_days(
        spark.createDataFrame([final(0, 11.0), final(0, 11.0)], FINAL),
        spark.createDataFrame(records, "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"),
        spark.createDataFrame(pages, "ingest_seq long, symbol string, interval string, fetched_at timestamp, body string"),
        spark.createDataFrame(trades, "trade_id long, symbol string, ts timestamp, price double, qty double, taker_buy boolean"),
    )
    assert got.columns == [f.split()[0] for f in FINAL.split(", ")] + ["source", "sources"]
    rows = {r.open_time: r for r in got.collect()}
    assert {t: (r.stream_id, r.close, r.source, r.sources) for t, r in rows.items()} == {
        day(0): (stream, 11.0, "final", 2),
        day(1): (stream, 23.0, "topic", 2),
        day(2): (stream, 33.0, "page", 2),
        day(3): (stream, 42.0, "trades", 1),
    }
    assert rows[day(0)].trades is None and rows[day(1)].open is None


def test_signals_are_judged_by_the_price_a_day_later(spark):
    # Messages made up for the test.
    said = lambda **more: json.dumps({"type": "signal", "symbol": "A", "side": "buy"} | more)
    posted = [
        (1, said(score=2), day(0, 1)), (2, said(side="sell", score="2"), day(0, 1)), (3, said(symbol="NEW"), day(0, 1)), (4, said(), day(1)),
        (5, said(), day(-1)), (6, said(side="BUY"), day(0)), (7, said(type="note"), day(0)), (8, said(symbol=5), day(0)), (9, "[1]", day(0)), (10, None, day(0)),
    ]
    trades = [(1, "A", day(0), 10.0), (3, "A", day(0, 1), 20.0), (2, "A", day(0, 1), 30.0), (4, "A", day(1), 25.0), (5, "A", day(1, 1), None), (6, "a", day(1, 1), 1.0)]
    got = signals.signal_outcomes(
        spark.createDataFrame(posted, "message_id long, content string, published_at timestamp"),
        spark.createDataFrame(trades, "trade_id long, symbol string, ts timestamp, price double"),
    )
    assert {r.message_id: (r.side, r.score, r.entry_price, r.exit_price, r.gain_pct) for r in got.collect()} == {
        1: ("buy", 2.0, 20.0, 25.0, 25.0),
        2: ("sell", None, 20.0, 25.0, -25.0),
        3: ("buy", None, None, None, None),
        4: ("buy", None, 25.0, None, None),
        5: ("buy", None, None, 10.0, None),
    }


def test_errors_group_by_their_last_line(spark):
    # Log lines made up for the test.
    entries = [
        ("api", "error", "Read  failed after 10.0s on node-7: retry", day(0)),
        ("db", "FATAL", "Traceback:\n  line 3\n\tRead failed after 9s on n1 retry \r\n \n", day(2)),
        ("db", "ERROR", " \t\n", day(1, 1)),
        ("db", "ERROR", None, day(3)),
        ("db", "info", "fine", day(2, 2)),
        ("db", "critical", "Überlauf ٣", day(2, 2)),
    ]
    got = logs.log_error_groups(spark.createDataFrame(entries, "service string, level string, message string, received_at timestamp"))
    assert {r.kind: tuple(r)[1:] for r in got.collect()} == {
        "Read failed after # on # retry": (2, 2, day(0), day(2), False),
        "": (2, 1, day(1, 1), day(3), False),
        "Überlauf ٣": (1, 1, day(2, 2), day(2, 2), True),
    }
