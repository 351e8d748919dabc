"""Months from day candles, a tail that restarts, and live delivery: the same result for any cut into batches."""

import datetime as dt
import json

import pytest

from candlewick.config import new_work_dir
from candlewick.sources.tables import SCHEMAS
from candlewick.streaming import jobs, months
from candlewick.streaming.sources import read_landed

DAY = dt.timedelta(days=1)
START = dt.datetime(2026, 1, 30)


def land(spark, path, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(path)


def day_candle(stream, day, price, volume=1.0, trades=2):
    opened = START + day * DAY
    return (stream, opened, price, price + 1, price - 1, price + 0.5, volume, opened, volume, trades, None, volume, opened)


DAYS = [day_candle("k-a-1d", 0, 5.0), day_candle("k-a-1d", 1, 9.0, trades=None), day_candle("k-b-1d", 1, 3.0), day_candle("k-a-1d", 1, 9.0, trades=None)]
LATER = [day_candle("k-a-1d", 2, 7.0), day_candle("k-b-1d", 6, 8.0)]  # the second is of 5 February: January closes


@pytest.mark.parametrize("cut", [[DAYS + LATER], [DAYS[:1], DAYS[1:3], DAYS[3:] + LATER[:1], LATER[1:]]])
def test_months_close_once_however_days_arrive(spark, cut):
    work = new_work_dir(spark, "test_months")
    for rows in cut:  # each part is a run of its own on the same checkpoint
        land(spark, f"{work}/days", "daily_candles", rows)
        closed = months.resample_months(read_landed(spark, f"{work}/days", "daily_candles"))
        jobs.run_until_done(jobs.start_keyed(closed, f"{work}/months", f"{work}/checkpoint", "months"))
    got = {r.stream_id: r for r in spark.read.parquet(f"{work}/months").collect()}
    a, b = got.pop("k-a-1M"), got.pop("k-b-1M")
    end = dt.datetime(2026, 2, 1) - dt.timedelta(milliseconds=1)
    assert tuple(a) == ("k-a-1M", dt.datetime(2026, 1, 1), 5.0, 10.0, 4.0, 9.5, 2.0, end, 2.0, 2, None, 2.0, 2)
    assert (b.open, b.days, b.trades) == (3.0, 1, 2) and not got


def test_trades_become_months_by_way_of_days(spark):
    work = new_work_dir(spark, "test_month_candles")
    trade = lambda i, day, price: (i, "AbC", START + day * DAY, price, 2.0, i % 2 == 0, START)
    rows = [trade(1, 0, 5.0), trade(2, 1, 8.0), trade(2, 1, 8.0), trade(3, 1.5, 4.0), trade(4, 1.2, None), trade(5, 2.5, 6.0)]
    for part in (rows, [trade(6, 7, 1.0)]):  # 6 February: the days up to 1 February are closed
        land(spark, f"{work}/trades", "trades", part)
        stream = read_landed(spark, f"{work}/trades", "trades")
        jobs.run_until_done(jobs.start_month_candles(stream, f"{work}/days", f"{work}/months", f"{work}/checkpoint"))
    (month,) = spark.read.parquet(f"{work}/months").collect()
    end = dt.datetime(2026, 2, 1) - dt.timedelta(milliseconds=1)
    assert tuple(month) == ("kestrel-abc-1M", "AbC", dt.datetime(2026, 1, 1), 5.0, 8.0, 4.0, 4.0, 6.0, end, 34.0, 3, 2.0, 16.0)
