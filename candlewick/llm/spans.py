"""Where patterns match in a text, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_spans(rows: DataFrame, name: str, pattern: str, may_match: Column | None = None, text: str = "text") -> DataFrame:
    """``rows`` with ``name``: the leftmost matches that don't overlap, as (start, stop, match).

    Positions count code points from 0, and ``stop`` is exclusive. ``may_match`` is a cheap test that
    holds wherever the pattern matches. A null text has no matches.
    """
    found, gaps, starts = f"_{name}_found", f"_{name}_gaps", f"_{name}_starts"
    every = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
    rows = rows.withColumn(found, F.coalesce(every if may_match is None else F.when(may_match, every), F.array().cast("array<string>")))
    between = F.transform(F.split(F.col(text), pattern, -1), lambda x: F.length(x))
    rows = rows.withColumn(gaps, F.when(F.size(found) > 0, between))
    step = lambda acc, x: F.struct(
        (acc["at"] + x["gap"] + F.length(x["match"])).alias("at"), F.concat(acc["starts"], F.array(acc["at"] + x["gap"])).alias("starts")
    )
    pairs = F.arrays_zip(F.slice(F.col(gaps), F.lit(1), F.size(found)).alias("gap"), F.col(found).alias("match"))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    rows = rows.withColumn(starts, F.when(F.size(found) > 0, F.aggregate(pairs, zero, step, lambda acc: acc["starts"])))
    span = lambda m, i: F.struct(
        F.get(F.col(starts), i).alias("start"), (F.get(F.col(starts), i) + F.length(m)).alias("stop"), m.alias("match")
    )
    return rows.withColumn(name, F.transform(found, span)).drop(found, gaps, starts)


def labelled(column: str, kind: str, order: int) -> Column:
    """Spans with the name and place of their kind."""
    return F.transform(column, lambda x: F.struct(F.lit(order).alias("order"), x["start"].alias("start"), x["stop"].alias("stop"), F.lit(kind).alias("kind")))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")
