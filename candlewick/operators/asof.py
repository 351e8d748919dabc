"""As-of join: each row with the newest change of its key at or before its own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(rows: DataFrame, changes: DataFrame, by: str, at: str, value: str, order: tuple[str, ...] = (), span_seconds: int = 3600) -> DataFrame:
    """``rows`` with ``value`` of the last row of ``changes`` that has the same ``by`` and no later ``at``.

    Changes at the same time count in ``order``, the last wins; without an earlier change, or without a
    key or time, ``value`` is null. Both inputs have the columns ``by`` and ``at``; a column of ``rows``
    that is named like ``value`` is replaced.

    Time is cut into spans, and a task needs the rows of one key and span only, however busy the key.
    What held when a span began comes from the last change of each earlier span, a small table, and
    enters the span as a change before all others. So the rows are shuffled once and joined with nothing.
    """
    span = F.floor(F.unix_micros(at) / (span_seconds * 1_000_000)).alias("_span")
    ranks = [f"_o{i}" for i in range(len(order))]
    held = F.struct(F.col(value).alias("value"))
    set_ = changes.where(F.col(by).isNotNull() & F.col(at).isNotNull()).select(
        F.col(by), F.col(at), span, *[F.col(o).alias(r) for o, r in zip(order, ranks, strict=True)], held.alias("_held")
    )
    last = set_.groupBy(by, "_span").agg(F.max_by("_held", F.struct(at, *ranks)).alias("_held"))
    asked = rows.where(F.col(by).isNotNull()).select(by, span).distinct().withColumn("_held", F.lit(None).cast(last.schema["_held"].dataType))
    ends = asked.union(last.select(asked.columns)).groupBy(by, "_span").agg(F.first("_held", ignorenulls=True).alias("_held"))
    earlier = Window.partitionBy(by).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    begun = ends.select(by, "_span", F.last("_held", ignorenulls=True).over(earlier).alias("_held")).where("_held is not null")

    # Within a span: what held before it, then changes, each ahead of the rows of its own time.
    whole = F.struct(*[c for c in rows.columns if c != value]).alias("_row")
    events = rows.select(F.col(by), F.col(at), span, F.lit(2).alias("_kind"), whole)
    events = events.unionByName(set_.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
    events = events.unionByName(begun.withColumn("_kind", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy(by, "_span").orderBy(F.col("_kind") != 0, at, "_kind", *ranks).rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("_now", F.last("_held", ignorenulls=True).over(so_far)).where("_kind = 2")
    return found.select("_row.*", F.col("_now.value").alias(value))
