"""Connected components of links, as a Spark job that never gathers a component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.config import new_work_dir


def _saved(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every linked node but the components' smallest ones.

    ``component`` is the smallest node that the links reach. Links may repeat, run either way or
    join a node to itself; links with a null end are left out.

    Two steps alternate until nothing changes: every node's larger neighbours are linked to the
    smallest neighbour, then its smaller ones. Both need only a minimum for each node and a join,
    so a node with very many links is spread over tasks.
    """
    folder = new_work_dir(links.sparkSession, "components")
    ordered = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    pairs = _saved(ordered.where("node > component").distinct(), f"{folder}/0")
    state, turn = None, 0
    while state != (state := _digest(pairs)):
        turn += 1
        both = pairs.union(pairs.select("component", "node"))
        least = both.groupBy("node").agg(F.least(F.min("component"), F.first("node")).alias("least"))
        # Larger neighbours of each node go to its smallest one.
        large = (
            both.where("component > node").join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        ).distinct()
        # Smaller neighbours of each node, and the node itself, go to its smallest one.
        low = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(low, "node").select(F.explode(F.array("node", "component")).alias("node"), F.col("least").alias("component"))
        pairs = _saved(small.where("node > component").distinct(), f"{folder}/{turn}")
    return pairs


def _digest(pairs: DataFrame) -> tuple:
    row = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
    return tuple(row)
