"""Whitened vectors: no component correlates with another, and each has variance one.

The covariance is never formed, as that would square its condition:

1. Every task reduces its centred rows to a triangle by QR, block after block, and triangles are reduced
   in groups until one is left.
2. Householder reflections from both sides make the triangle bidiagonal.
3. The dqds iteration finds its singular values, small ones as accurately as large ones.
4. A twisted factorisation for each value gives its vector: eliminations from both ends meet where the
   remainder is smallest. Values that lie too close together for this get theirs by inverse iteration,
   each at right angles to the others.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.config import new_work_dir

EPS = np.finfo(float).eps
#: Triangles that one task joins to one.
FAN_IN = 32
#: Relative distance of two values below which their vectors are kept apart by force.
CLOSE = 1e-6


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, entries above it, w) with ``r = u b w.T`` for some orthogonal ``u``."""
    r, m = r.copy(), r.shape[1]
    w = np.eye(m)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        v = x.copy()
        v[0] += math.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size > 0 else None

    for i in range(m):
        if (v := reflector(r[i:, i])) is not None:
            r[i:, i:] -= 2 * np.outer(v, v @ r[i:, i:])
        if i < m - 2 and (v := reflector(r[i, i + 1 :])) is not None:
            r[i:, i + 1 :] -= 2 * np.outer(r[i:, i + 1 :] @ v, v)
            w[:, i + 1 :] -= 2 * np.outer(w[:, i + 1 :] @ v, v)
    return np.diag(r).copy(), np.diag(r, 1).copy(), w


def _dqds_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float]:
    """One transform; also the least remainder, which is negative if the shift was above a value."""
    q, e, d = q.copy(), e.copy(), q[0] - shift
    least = d
    for k in range(len(e)):
        following = q[k + 1]
        q[k] = d + e[k]
        t = following / q[k] if q[k] else 0.0
        e[k] *= t
        d = d * t - shift
        least = min(least, d)
        if least < 0:
            return q, e, least
    q[-1] = d
    return q, e, least


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of the bidiagonal matrix (``a``, ``b`` above it), in falling order."""
    parts, found = [(a**2, b**2, 0.0)], []
    while parts:
        q, e, moved = parts.pop()
        while len(q) > 1:
            small = np.flatnonzero(e <= EPS**2 * (moved + np.minimum(q[:-1], q[1:])))
            if len(small):
                at = small[-1] + 1
                parts.append((q[:at], e[: at - 1], moved))
                q, e = q[at:], e[at:]
                continue
            # The smaller value of the last two rows is close to the smallest of all once it has settled.
            x, y, z = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], math.sqrt(q[-2] * e[-1])
            shift = max(0.0, (x + y) / 2 - math.hypot((x - y) / 2, z)) * (1 - 4 * EPS)
            step = _dqds_step(q, e, shift)
            for share in (0.9, 0.5, 0.1, 0.0):
                if step[2] >= 0:
                    break
                # Beyond a value: what remained says how far, else go back towards no shift at all.
                shift = share * max(0.0, min(shift, shift + step[2] if share == 0.9 else shift))
                step = _dqds_step(q, e, shift)
            q, e, moved = step[0], step[1], moved + shift
        found.append(moved + q[0])
    return np.sort(np.array(found))[::-1]


def _twisted(t: np.ndarray, o: np.ndarray, value: float) -> np.ndarray:
    """The vector that the tridiagonal matrix (``t``, ``o`` beside it) scales by ``value``."""
    m, tiny = len(t), EPS * np.abs(t).max() * 1e-3
    held = lambda x: x if abs(x) > tiny else tiny
    down, up = t - value, t - value
    for i in range(1, m):
        down[i] -= o[i - 1] ** 2 / held(down[i - 1])
    for i in range(m - 2, -1, -1):
        up[i] -= o[i] ** 2 / held(up[i + 1])
    k = int(np.argmin(np.abs(down + up - (t - value))))
    z = np.zeros(m)
    z[k] = 1
    for i in range(k - 1, -1, -1):
        z[i] = -o[i] / held(down[i]) * z[i + 1]
    for i in range(k, m - 1):
        z[i + 1] = -o[i] / held(up[i + 1]) * z[i]
    return z / np.linalg.norm(z)


def principal_axes(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(values, vectors as columns) of ``r.T @ r`` by falling value: the first ``most`` that aren't zero."""
    a, b, w = bidiagonal(r)
    values = squared_singular_values(a, b)
    values = values[values > values[0] * (len(a) * EPS) ** 2 * 4][:most] if values[0] > 0 else values[:0]
    t, o = a**2, a[:-1] * b
    t[1:] += b**2
    vectors = np.zeros((len(a), len(values)))
    for i, value in enumerate(values):
        near = np.flatnonzero(np.abs(values[:i] - value) <= CLOSE * value)
        z = _twisted(t, o, value)
        if len(near):
            z = np.random.default_rng(i).normal(size=len(a))
            matrix = np.diag(t - value * (1 + 8 * EPS * len(near)) - EPS * t.max() * 1e-2) + np.diag(o, 1) + np.diag(o, -1)
            for _ in range(4):
                z -= vectors[:, near] @ (vectors[:, near].T @ z)
                z = np.linalg.solve(matrix, z / np.linalg.norm(z))
            for _ in range(2):
                z -= vectors[:, near] @ (vectors[:, near].T @ z)
                z /= np.linalg.norm(z)
        vectors[:, i] = z
    return values, w @ vectors


@dataclass
class Axes:
    """What whitens the vectors of one length: their number, sums, and the axes with their variances."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return centred(x, self.n, self.sums)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.axes / np.sqrt(self.variances))

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Sum of the squares of ``n * x - sums``, in whole numbers."""
        apart = x * self.n - self.sums
        if len(apart) and np.abs(apart).max() >= math.isqrt((1 << 63) // max(1, x.shape[1])):
            apart = apart.astype(object)
        return (apart**2).sum(axis=1)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n``; whole parts are taken off first, so that large means cost no digits."""
    whole = sums // n
    return (x - whole) - (sums - whole * n) / n


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """(length, keys, vectors as rows) of the vectors of each length in each batch."""
    for batch in batches:
        x, lengths = batch.column("x"), batch.column("x").value_lengths().to_numpy()
        for length in np.unique(lengths).tolist():
            at = pa.array(np.flatnonzero(lengths == length))
            yield length, batch.column("key").take(at), x.take(at).flatten().to_numpy().reshape(-1, length)


def _sums(rows: DataFrame, part: Callable[[int, np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """The sum over all vectors of what ``part`` gives for each block of them, by length."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for length, _, x in _by_length(batches):
            held[length] = held.get(length, 0) + part(length, x)
        for length, sums in held.items():
            yield pa.record_batch([pa.array([length]), pa.array([sums])], ["length", "parts"])

    parts = rows.mapInArrow(add, f"length bigint, parts array<{kind}>").select("length", F.posexplode("parts").alias("at", "part"))
    out: dict[int, list] = {}
    # As many rows as a vector has entries, or pairs of components.
    for r in parts.groupBy("length", "at").agg(F.sum("part").alias("sum")).orderBy("length", "at").collect():
        out.setdefault(r["length"], []).append(r["sum"])
    return {length: np.array(sums) for length, sums in out.items()}


def _triangles(spark: SparkSession, rows: DataFrame, moments: dict[int, np.ndarray], folder: str) -> dict[int, np.ndarray]:
    """The triangle that QR makes of all centred vectors of each length."""

    def joined(held: dict[int, np.ndarray], length: int, x: np.ndarray) -> None:
        held[length] = np.linalg.qr(np.concatenate([held[length], x]) if length in held else x, mode="r")

    def table(held: dict[int, np.ndarray]) -> dict[str, list]:
        return {"length": list(held), "r": [r.tobytes() for r in held.values()]}

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for length, _, x in _by_length(batches):
            joined(held, length, centred(x, int(moments[length][0]), moments[length][1:]))
        if held:
            yield pa.RecordBatch.from_pydict(table(held))

    def join_triangles(group: pa.Table) -> pa.Table:
        held: dict[int, np.ndarray] = {}
        for length, r in zip(group.column("length").to_pylist(), group.column("r").to_pylist(), strict=True):
            joined(held, length, np.frombuffer(r).reshape(-1, length))
        return pa.table(table(held))

    schema, turn = "length bigint, r binary", 0
    left = rows.mapInArrow(reduce_rows, schema)
    while True:
        left.withColumn("part", F.monotonically_increasing_id()).write.parquet(f"{folder}/triangles-{turn}")
        left = spark.read.parquet(f"{folder}/triangles-{turn}")
        largest = left.groupBy("length").count().agg(F.max("count")).first()[0] or 0
        if largest <= 1:
            return {r.length: np.frombuffer(r.r).reshape(-1, r.length) for r in left.collect()}
        groups = -(-largest // FAN_IN)
        left = left.groupBy("length", F.pmod(F.xxhash64("part"), F.lit(groups))).applyInArrow(join_triangles, schema)
        turn += 1


def whiten(vectors: DataFrame, components: int = 32, key: str = "vec_id", vector: str = "x") -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) of each vector and component.

    ``vector`` holds whole numbers (array<bigint>), so that sums and means are exact however the rows are
    dealt. Components are numbered from 1 by falling variance; ``explained`` is a component's share of the
    whole variance. ``n`` counts the vectors, ``deviation`` is the exact sum of ``(n * x - sums) ** 2``, and
    ``identity_error`` the largest entry by which the covariance of all whitened vectors differs from the
    identity. Directions without variance are no components, so equal vectors give no rows.

    Vectors that are null or hold a null are left out; empty ones have no components. Vectors of different
    lengths are whitened each length by itself. Repeated rows count as often as they occur.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "whitening")
    usable = F.coalesce(F.forall(vector, lambda x: x.isNotNull()), F.lit(False)) & (F.size(vector) > 0)
    vectors.where(usable).select(F.col(key).alias("key"), F.col(vector).cast("array<bigint>").alias("x")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    moments = _sums(rows, lambda _, x: np.concatenate([[len(x)], x.sum(axis=0)]), "bigint")
    models = {}
    for length, r in _triangles(spark, rows, moments, folder).items():
        n = int(moments[length][0])
        square = np.concatenate([r, np.zeros((max(0, length - len(r)), length))])
        values, axes = principal_axes(square, components)
        models[length] = Axes(n, moments[length][1:], values / n, axes, float((r**2).sum()) / n)
    grams = _sums(rows, lambda length, x: (lambda w: (w.T @ w).ravel())(models[length].whitened(x)), "double")
    errors = {k: float(np.abs(g.reshape(len(models[k].variances), -1) / models[k].n - np.eye(len(models[k].variances))).max()) for k, g in grams.items()}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, keys, x in _by_length(batches):
            model, count = models[length], len(models[length].variances)
            each = pa.array(np.repeat(np.arange(len(x)), count))
            columns = {
                "key": keys.take(each),
                "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)),
                "n": np.full(len(each), model.n),
                "deviation": pa.array(model.deviation(x), pa.int64()).take(each),
                "whitened": model.whitened(x).ravel(),
                "explained": np.tile(model.variances / model.total if count else model.variances, len(x)),
                "identity_error": np.full(len(each), errors.get(length, 0.0)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    return rows.mapInArrow(project, schema).withColumnRenamed("key", key)
