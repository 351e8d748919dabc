"""Sliding-window admission: per key, admit a call if fewer than ``limit`` admitted calls of
that key fall in the last ``window`` seconds. A call exactly one window old has expired, and
rejected calls use no quota, so the decision is a recurrence, not a window count.

Scale plan. Time is cut into buckets of one window. If a key makes at most ``limit`` calls in
a bucket and the one before it, every call of the bucket is admitted whatever came earlier:
the bucket is *calm* and stands alone. Only runs of busy buckets need the recurrence, and a
run starts from the calls of the calm bucket before it, replayed as a warm-up. The runs come
from per-(key, bucket) counts, a small partial-aggregate table. Calm buckets and busy runs are
hash-partitioned, sorted within partitions, and folded in order by ``mapInPandas`` with at
most ``limit`` timestamps of state, so a task never holds a whole run. A key's calls share
a task only while any two successive buckets hold more than ``limit`` of them.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_LIMIT = 100
DEFAULT_WINDOW_SECONDS = 60


def sessions(calls: DataFrame, limit: int, window_seconds: int, key: str = "client_id") -> DataFrame:
    """Tag each call with ``_us`` (epoch micros) and ``_session``, the first bucket of its busy run
    or its own calm bucket. Calls of the calm bucket before a run appear once more, in that run's
    session with ``_warm_up`` set."""
    c = calls.withColumn("_us", F.unix_micros("ts")).withColumn("_b", F.floor(F.col("_us") / F.lit(int(window_seconds) * 1_000_000)))
    in_order = Window.partitionBy(key).orderBy("_b")
    follows = F.coalesce(F.lag("_b").over(in_order) == F.col("_b") - 1, F.lit(False))
    buckets = c.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_n"))
    busy = buckets.select(key, "_b", (F.col("_n") + F.when(follows, F.lag("_n").over(in_order)).otherwise(0) > limit).alias("_busy"))
    starts = F.col("_busy") & ~(follows & F.lag("_busy", 1, False).over(in_order))
    marked = busy.withColumn("_start", starts)
    run = F.last(F.when(F.col("_start"), F.col("_b")), ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    leads_to = F.when((F.lead("_b").over(in_order) == F.col("_b") + 1) & F.lead("_start").over(in_order), F.col("_b") + 1)
    own = F.struct(F.when(F.col("_busy"), run).otherwise(F.col("_b")).alias("_session"), F.lit(False).alias("_warm_up"))
    warm_up = F.when(leads_to.isNotNull(), F.struct(leads_to.alias("_session"), F.lit(True).alias("_warm_up")))
    tags = marked.select(key, "_b", F.array_compact(F.array(own, warm_up)).alias("_tags"))
    return c.join(tags, [key, "_b"]).select(*c.columns, F.inline("_tags")).drop("_b")


def _fold(limit: int, w_us: int, key: str, out_cols: list[str]):
    def run(batches):
        current = None
        admitted_times: deque = deque()
        for pdf in batches:
            keys = pdf[key].tolist()
            sess = pdf["_session"].tolist()
            us = pdf["_us"].tolist()
            flags = np.empty(len(pdf), dtype=bool)
            for i, t in enumerate(us):
                group = (keys[i], sess[i])
                if group != current:
                    current = group
                    admitted_times.clear()
                while admitted_times and t - admitted_times[0] >= w_us:
                    admitted_times.popleft()
                if len(admitted_times) < limit:
                    admitted_times.append(t)
                    flags[i] = True
                else:
                    flags[i] = False
            yield pdf.assign(admitted=flags).loc[~pdf["_warm_up"].astype(bool), out_cols]

    return run


def admit_requests(
    calls: DataFrame,
    limit: int = DEFAULT_LIMIT,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    key: str = "client_id",
) -> DataFrame:
    """Every call with an ``admitted`` flag; calls are taken per key in ``(ts, request_id)`` order."""
    limit = int(limit)
    if limit < 1 or window_seconds <= 0:
        raise ValueError("limit and window must be positive")
    w_us = int(window_seconds) * 1_000_000
    base = calls.select("request_id", key, "ts")
    tagged = sessions(base, limit, window_seconds, key)
    ordered = tagged.repartition(key, "_session").sortWithinPartitions(key, "_session", "_us", "request_id")
    out_cols = ["request_id", key, "ts", "admitted"]
    schema = f"request_id bigint, {key} string, ts timestamp, admitted boolean"
    return ordered.mapInPandas(_fold(limit, w_us, key, out_cols), schema)


def admit_sequence(times_us: list[int], limit: int, window_us: int) -> list[bool]:
    """The admission rule over one key's call times, already in order (a plain reference)."""
    kept: deque = deque()
    out = []
    for t in times_us:
        while kept and t - kept[0] >= window_us:
            kept.popleft()
        ok = len(kept) < limit
        if ok:
            kept.append(t)
        out.append(ok)
    return out


def client_rejections(decided: DataFrame) -> DataFrame:
    """Per key: calls, admitted, rejected and the time of the first rejected call."""
    return decided.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("admitted"), 1)).alias("admitted"),
        F.count(F.when(~F.col("admitted"), 1)).alias("rejected"),
        F.min(F.when(~F.col("admitted"), F.col("ts"))).alias("first_rejected_at"),
    )


def route_of(method, path):
    """``method path`` with the stream id or topic segment replaced by '{id}'."""
    templ = F.regexp_replace(path, r"^/(streams|topics)/(?!start$)([^/]+)(/.*)?$", "/$1/{id}$3")
    return F.concat(method, F.lit(" "), templ)
