"""Near-duplicate embeddings by product quantisation.

1. Equal vectors form a class that is searched once.
2. Each class goes to the inverted lists of its nearest coarse centroids. Two vectors meet if they have a
   list in common. How many lists a vector goes to is found by a trial on pairs whose cosine is just high
   enough, the hardest ones to find: see PROBED.
3. A list holds residuals as codes of one byte for each subspace, with the length of the rounding
   error. A vector looks its distances to all codewords up in tables; what lies beyond the greatest
   distance of a link plus the error is none.
4. The rest is decided by the exact cosine in double precision, in the first list that both have in common.

Lists are searched in cells of bounded size, and a cell returns for each vector its number of
links and its smallest neighbour by way of others, never the links themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.config import new_work_dir
from candlewick.llm.components import connected_components

#: Classes of each length that centroids and codewords are fitted to; every class is indexed.
FITTED = 20_000
#: Share of pairs at the least cosine of a link that have to meet; closer ones meet more often.
PROBED = 0.995
#: Lists for so many fitted classes, at most one for each root of the number of all classes.
PER_LIST = 4
SUBSPACES, CODEWORDS = 8, 256
#: Vectors of each side in a cell, about.
CELL = 1500


def _far(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances to centres, less the squared length of each vector."""
    return (centres**2).sum(1) - 2 * x @ centres.T


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([np.argmin(_far(x[i : i + 1000], centres), axis=1) for i in range(0, len(x), 1000)])


def _k_means(x: np.ndarray, k: int, turns: int = 8) -> np.ndarray:
    centres = x[np.random.default_rng(3).choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(turns):
        of = _nearest(x, centres)
        n = np.bincount(of, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, of, x)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


@dataclass
class Quantiser:
    """Coarse centroids, and codewords of the residuals in each subspace."""

    centres: np.ndarray
    dims: list[np.ndarray]
    words: list[np.ndarray]

    @staticmethod
    def fit(x: np.ndarray, lists: int) -> Quantiser:
        centres = _k_means(x, lists)
        rest = x - centres[_nearest(x, centres)]
        dims = np.array_split(np.arange(x.shape[1]), min(SUBSPACES, x.shape[1]))
        return Quantiser(centres, dims, [_k_means(rest[:, d], CODEWORDS) for d in dims])

    def probes(self, x: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` lists nearest to each vector, in the order of their numbers."""
        count = min(count, len(self.centres))
        return np.sort(np.argpartition(_far(x, self.centres), count - 1, axis=1)[:, :count], axis=1)

    def encode(self, x: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(code, length of the rounding error) of each vector in its list ``of``."""
        rest = x - self.centres[of]
        codes = np.stack([_nearest(rest[:, d], w) for d, w in zip(self.dims, self.words, strict=True)], 1)
        kept = np.concatenate([w[codes[:, i]] for i, w in enumerate(self.words)], axis=1)
        return codes.astype(np.uint8), np.linalg.norm(rest - kept, axis=1)

    def distances(self, queries: np.ndarray, of: int, codes: np.ndarray) -> np.ndarray:
        """Distances from each query to each coded vector of a list, from lookup tables."""
        rest = queries - self.centres[of]
        total = np.zeros((len(queries), len(codes)))
        for i, (d, w) in enumerate(zip(self.dims, self.words, strict=True)):
            table = (rest[:, d] ** 2).sum(1)[:, None] + (w**2).sum(1) - 2 * rest[:, d] @ w.T
            total += table[:, codes[:, i]]
        return np.sqrt(np.maximum(total, 0))

    def enough_probes(self, x: np.ndarray, cosine: float) -> int:
        """To how many lists vectors have to go so that PROBED of the pairs with this cosine meet."""
        x = x[:2000]
        aside = np.random.default_rng(9).normal(size=x.shape)
        aside -= (aside * x).sum(1, keepdims=True) * x
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
        y, count = cosine * x + math.sqrt(max(0.0, 1 - cosine**2)) * aside, 1
        while count < len(self.centres):
            a, b = self.probes(x, count), self.probes(y, count)
            if (a[:, :, None] == b[:, None]).any(axis=(1, 2)).mean() >= PROBED:
                break
            count += 1
        return count


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of doubles, scaled to length one."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _groups(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each of ``a`` and ``b`` reaches by the links (x, y) between their positions."""
    a, b = a.copy(), b.copy()
    while True:
        before = a.copy(), b.copy()
        np.minimum.at(a, x, b[y])
        np.minimum.at(b, y, a[x])
        if np.array_equal(before[0], a) and np.array_equal(before[1], b):
            return a, b


def _meet_here(p: np.ndarray, q: np.ndarray, here: int) -> np.ndarray:
    """Whether ``here`` is the first list that each pair of rows has in common."""
    common = (p[:, :, None] == q[:, None]).any(axis=2)
    return p[np.arange(len(p)), common.argmax(axis=1)] == here


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, n_links, component_id, kept) of each vector.

    Two vectors of the same length are linked from ``cosine`` on; ``component_id`` is the smallest key that
    links reach. Vectors that are null or zero, or hold a null or a component that is not finite, link
    with nothing, and so do vectors without a key. Repeated rows are linked.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "vectors")
    radius = math.sqrt(max(0.0, 2 - 2 * cosine))

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = rows.where(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)))
    classes = saved(usable.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")).withColumn("size", F.size("v")), "classes")
    sizes = {r["size"]: r["count"] for r in classes.groupBy("size").count().collect()}
    by_hash = Window.partitionBy("size").orderBy(F.xxhash64("id"))
    sample = classes.withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= FITTED).select("size", "v").toArrow()
    models = {}
    for size, n in sizes.items():
        x = _matrix(sample.filter(pc.equal(sample.column("size"), size)).column("v"))
        quantiser = Quantiser.fit(x, max(1, min(math.isqrt(n), len(x) // PER_LIST)))
        models[size] = quantiser, quantiser.enough_probes(x, cosine)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for size in np.unique(whole.column("size").to_numpy()).tolist():
                quantiser, count = models[size]
                same = whole.filter(pc.equal(whole.column("size"), size))
                for at in range(0, same.num_rows, 500):
                    batch = same.slice(at, 500)
                    x = _matrix(batch.column("v"))
                    probes = quantiser.probes(x, count)
                    for of in probes.T:
                        codes, error = quantiser.encode(x, of)
                        columns = {c: batch.column(c) for c in ("id", "copies", "size", "v")}
                        columns |= {"list": of.astype(np.int32), "code": [c.tobytes() for c in codes], "error": error}
                        columns["probes"] = [p.tobytes() for p in probes.astype(np.int32)]
                        yield pa.RecordBatch.from_pydict(columns)

    kind = classes.schema["v"].dataType.simpleString()
    placed = saved(classes.mapInArrow(place, f"id bigint, copies bigint, size int, v {kind}, list int, code binary, error double, probes binary"), "placed")
    # A list is cut into blocks, and every two of them meet in a cell: a row for each centroid.
    blocks = placed.groupBy("size", "list").agg(F.ceil(F.count("*") / CELL).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = placed.join(blocks, ["size", "list"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def search(cell: pa.Table) -> pa.Table:
        here, (quantiser, _) = cell.column("list")[0].as_py(), models[cell.column("size")[0].as_py()]
        alone = cell.column("low")[0].as_py() == cell.column("high")[0].as_py()
        lower = pc.equal(cell.column("own"), cell.column("low"))
        ours = cell.filter(lower)
        theirs = ours if alone else cell.filter(pc.invert(lower))
        if not len(ours) or not len(theirs):
            return pa.table({c: pa.array([], pa.int64()) for c in ("id", "links", "least")})
        side = lambda t, c: t.column(c).to_numpy()
        packed = lambda t, c, kind: np.frombuffer(b"".join(t.column(c).to_pylist()), kind).reshape(len(t), -1)
        x, y = _matrix(ours.column("v")), _matrix(theirs.column("v"))
        found = quantiser.distances(x, here, packed(theirs, "code", np.uint8)) <= radius + side(theirs, "error") + 1e-6
        a, b = side(ours, "id"), side(theirs, "id")
        found &= a[:, None] != b[None]
        i, j = np.nonzero(found)
        p, q = packed(ours, "probes", np.int32), packed(theirs, "probes", np.int32)
        for at in range(0, len(i), 100_000):
            m, n = i[at : at + 100_000], j[at : at + 100_000]
            found[m, n] = (np.einsum("ij,ij->i", x[m], y[n]) >= cosine) & _meet_here(p[m], q[n], here)
        i, j = np.nonzero(found)
        links = [found @ side(theirs, "copies"), np.zeros(len(b), np.int64) if alone else found.T @ side(ours, "copies")]
        return pa.table({"id": np.concatenate([a, b]), "links": np.concatenate(links), "least": np.concatenate(_groups(a, b, i, j))})

    found = cells.groupBy("size", "list", "low", "high").applyInArrow(search, "id bigint, links bigint, least bigint")
    found = saved(found.where("links > 0 or least < id"), "found")
    components = connected_components(found, "id", "least").toDF("id", "component")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.join(counts, "id", "left").join(components, "id", "left")
    known = known.select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    linked = F.col("id").isNotNull()
    return (
        rows.join(known, "v", "left")
        .select(
            F.col("id").alias(key),
            F.when(linked, F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
            F.when(linked, F.coalesce("component", "id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
    )
