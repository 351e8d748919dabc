"""Jobs over the long history of day candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.config import new_work_dir
from candlewick.operators import backtest, history
from candlewick.sources.tables import load


def backtest_crossover(spark: SparkSession, root: str, fast: tuple[int, ...] = (5, 10, 20), slow: tuple[int, ...] = (50, 100, 200)) -> DataFrame:
    """A moving-average crossover on every stream's day candles, for each pair of windows, against holding."""
    return backtest.crossover(load(spark, root, "daily_candles"), fast, slow)


def unify_daily_history(spark: SparkSession, root: str) -> DataFrame:
    """Day candles of the whole market from every source, written as a table that is sorted by stream and read back."""
    tables = [load(spark, root, name) for name in ("daily_candles", "topic_records", "kline_pages", "trades")]
    path = f"{new_work_dir(spark, 'candle_store')}/days"
    days = history.unify_days(*tables)
    days.repartitionByRange("stream_id", "open_time").sortWithinPartitions("stream_id", "open_time").write.parquet(path)
    return spark.read.parquet(path)
