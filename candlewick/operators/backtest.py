"""Trading on candle histories: a moving-average crossover against simply holding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Means that differ by less than this share of the greater one are equal: they are sums in floating point.
EQUAL_MEANS = 1e-9


def crossover(candles: DataFrame, fast: Sequence[int], slow: Sequence[int]) -> DataFrame:
    """What a crossover strategy earns on each stream, for every pair of a fast and a slow window.

    From the ``slow``-th close on, the asset is held until the next close if the mean of the last ``fast``
    closes exceeds that of the last ``slow``. Candles follow one another by open time, missing ones are not
    filled, and a candle that comes again counts once. Closes are positive. Per pair with more than ``slow``
    candles: ``steps`` from close to close, those ``held``, the number of ``entries``, the total return, the
    greatest fall from an earlier peak as a share of it, and the return of holding throughout.

    Rows move once, by stream; all windows and sums after that work within a stream.
    """
    if not fast or not slow or min(fast) < 1 or max(fast) >= min(slow):
        raise ValueError("windows hold at least one close, and each fast one is shorter than each slow one")
    closes = candles.select("stream_id", "open_time", "close").repartition("stream_id").dropDuplicates(["stream_id", "open_time"])
    by_time = Window.partitionBy("stream_id").orderBy("open_time")
    mean = lambda n: F.avg("close").over(by_time.rowsBetween(1 - n, 0))
    known = closes.select(
        "stream_id", "open_time", "close", F.lead("close").over(by_time).alias("next"), F.row_number().over(by_time).alias("nth"),
        *[mean(n).alias(f"mean_{n}") for n in sorted({*fast, *slow})],
    )

    above = lambda f, s: F.col(f"mean_{f}") - F.col(f"mean_{s}") > EQUAL_MEANS * F.greatest(f"mean_{f}", f"mean_{s}")
    pairs = [F.struct(F.lit(f).alias("fast"), F.lit(s).alias("slow"), above(f, s).alias("hold")) for f in fast for s in slow]
    steps = known.where("next is not null").select("stream_id", "open_time", "close", "next", "nth", F.inline(F.array(*pairs))).where("nth >= slow")

    # Equity as a logarithm, so that it is a running sum; it is 0 at the first close.
    pair = Window.partitionBy("stream_id", "fast", "slow").orderBy("open_time")
    so_far = pair.rowsBetween(Window.unboundedPreceding, 0)
    gain = F.when(F.col("hold"), F.log(F.col("next") / F.col("close"))).otherwise(0.0)
    entered = F.col("hold") & ~F.lag("hold", 1, False).over(pair)
    equity = steps.select("*", F.sum(gain).over(so_far).alias("equity"), entered.alias("entered"))
    peaks = equity.withColumn("peak", F.greatest(F.lit(0.0), F.max("equity").over(so_far)))
    return peaks.groupBy("stream_id", "fast", "slow").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if("hold").alias("held"),
        F.count_if("entered").alias("entries"),
        F.expm1(F.max_by("equity", "open_time")).alias("total_return"),
        F.max(-F.expm1(F.col("equity") - F.col("peak"))).alias("max_drawdown"),
        (F.max_by("next", "open_time") / F.min_by("close", "open_time") - 1).alias("hold_return"),
    )
