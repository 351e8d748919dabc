"""Exact search for the highest inner products, with a pivot table that rules candidates out.

The distance between a query and a candidate is at least the difference of their distances to any
pivot. The largest such difference over all pivots bounds the inner product from above. A block's
candidates are scored in the order of their bounds, until no bound reaches the worst score kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.config import new_work_dir

PIVOTS = 32
#: Vectors that pivots are chosen from.
SAMPLE = 2000
#: Candidates and queries of a block, about.
CANDIDATES, QUERIES = 8000, 500
#: Candidates scored between two looks at the bounds.
STEP = 256


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def choose_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Vectors far from one another: each next one is the farthest from those chosen."""
    chosen = [0]
    far = np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(n, len(sample)):
        chosen.append(int(far.argmax()))
        far = np.minimum(far, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def search_block(
    query: np.ndarray, own: int, to_pivots: np.ndarray, x: np.ndarray, ids: np.ndarray, table: np.ndarray, squares: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the block's ``k`` best candidates but ``own``; equal scores go by id."""
    apart = np.abs(table - to_pivots).max(axis=1)
    # One part in a billion covers the rounding of the distances.
    bound = ((query.astype(np.float64) ** 2).sum() + squares - apart**2) / 2 + 1e-9 * (squares + (query.astype(np.float64) ** 2).sum()) + 1
    order = np.argsort(-bound)
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for at in range(0, len(order), STEP):
        if len(best) == k and bound[order[at]] < best[-1]:
            break
        part = order[at : at + STEP]
        part = part[ids[part] != own]
        best_ids, best = np.concatenate([best_ids, ids[part]]), np.concatenate([best, x[part] @ query])
        keep = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[keep], best[keep]
    return best_ids, best


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` candidates of highest inner product for each query.

    Both frames have ``vec_id`` and ``x``, an array of whole numbers. A candidate with the query's own
    id is left out, and equal scores go to the smaller id. Null vectors or ids, and vectors that hold
    nulls, take no part; only vectors of one length are compared. Sums must fit 64 bits.
    """
    spark, folder = candidates.sparkSession, new_work_dir(candidates.sparkSession, "top-inner-products")
    whole = F.col("vec_id").isNotNull() & F.forall("x", lambda v: v.isNotNull()) & (F.size("x") > 0)

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        rows = rows.where(whole).select("vec_id", F.col("x").cast("array<bigint>").alias("x"))
        n = max(1, -(-rows.count() // size))
        block = F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(name)
        packed = rows.groupBy(F.size("x").alias("dims"), block).agg(F.collect_list(F.struct("vec_id", "x")).alias(f"{name}_rows"))
        packed.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    held, asked = blocks(candidates, CANDIDATES, "held"), blocks(queries, QUERIES, "asked")
    sample = candidates.where(whole).select("vec_id", F.col("x").cast("array<bigint>").alias("x")).orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()
    by_dims: dict[int, list] = {}
    for x in sample.column("x").to_pylist():
        by_dims.setdefault(len(x), []).append(x)
    pivots = {d: choose_pivots(np.array(x, np.float64), PIVOTS) for d, x in by_dims.items()}

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                mine, theirs = (batch.column(c)[i].values for c in ("asked_rows", "held_rows"))
                ids, x = theirs.field("vec_id").to_numpy(), _rows(theirs.field("x"))
                q_ids, q = mine.field("vec_id").to_numpy(), _rows(mine.field("x"))
                points = pivots.get(x.shape[1], np.zeros((1, x.shape[1])))
                far = lambda v, points=points: np.stack([np.linalg.norm(v - p, axis=1) for p in points], 1)
                table, to_pivots, squares = far(x), far(q), (x.astype(np.float64) ** 2).sum(1)
                found = [search_block(q[j], q_ids[j], to_pivots[j], x, ids, table, squares, k) for j in range(len(q))]
                yield pa.RecordBatch.from_pydict(
                    {
                        "query_id": np.repeat(q_ids, [len(f[0]) for f in found]),
                        "vec_id": np.concatenate([f[0] for f in found]),
                        "score": np.concatenate([f[1] for f in found]),
                    }
                )

    # Each block of the query set meets each block of candidates once.
    meetings = asked.select("dims", "asked").join(held.select("dims", "held"), "dims")
    pairs = meetings.join(held, ["dims", "held"]).join(asked, ["dims", "asked"]).select("asked_rows", "held_rows")
    found = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
