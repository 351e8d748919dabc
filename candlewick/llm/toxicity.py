"""Toxic passages by maximum-scoring segments of word log-odds.

1. Words are counted in labelled texts. A word's weight is its log-odds between toxic and other
   texts under a Dirichlet prior, less three standard errors, so that only words that are surely
   toxic weigh more than nothing; a constant makes all others negative.
2. One pass over a text finds every maximal segment: a run of words whose sum no longer or shorter
   run around it beats (Ruzzo and Tompa's algorithm).
3. The best segment of n innocent words follows an extreme-value law: its sum grows with log(n) over
   the law's rate. Segments above that are significant passages. Several weaker segments count too:
   their sums together, each less log(n), follow the law for sums of segments. A logistic curve
   fitted to the labelled texts turns these figures into a score.

Words, and their beginnings, are hashed to ``BUCKETS`` places, which bounds the model whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
#: Bytes of a word's beginnings that are weighed besides the whole word; the greatest weight counts.
STEMS = (4, 5, 6)
#: Words whose buckets a worker remembers, about; the table starts anew beyond it, which changes no result.
WORDS = 1 << 18
#: Labelled texts that the model is fitted to, at most.
LABELLED = 20_000
#: Occurrences that the prior gives each word in either kind of text, and the standard errors taken off.
PRIOR, ERRORS = 0.5, 3.0
#: What every word's weight is lowered by, and the lowest weight.
DRIFT, FLOOR = 0.25, -1.0

#: A-Z become a-z, and ASCII punctuation and control characters a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class _WordBuckets:
    """The buckets of each word of a text: of the word itself and of its beginnings.

    Beginnings catch a stem whatever its ending.
    """

    def __init__(self):
        self.rows: dict[bytes, int] = {}
        self.buckets = np.zeros((1 << 12, 1 + len(STEMS)), np.int32)

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()
        if len(self.rows) > WORDS:
            self.rows.clear()
        for w in set(words).difference(self.rows):
            row = self.rows[w] = len(self.rows)
            if row == len(self.buckets):
                self.buckets = np.concatenate([self.buckets, np.zeros_like(self.buckets)])
            parts = [w, *(b"%d " % n + w[:n] for n in STEMS)]
            self.buckets[row] = [xxhash.xxh3_64_intdigest(p) % BUCKETS for p in parts]
        return self.buckets[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]


def maximal_segments(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """(first, last, sum) of every maximal segment of positive sum, in linear time."""
    sums = np.concatenate([[0.0], np.cumsum(weights)])
    found: list[list] = []  # first, last, sum before, sum after, the nearest earlier one with a smaller sum before
    for i in np.flatnonzero(weights > 0).tolist():
        new = [i, i, float(sums[i]), float(sums[i + 1]), -1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j = found[j][4]
            if j < 0 or found[j][3] >= new[3]:
                new[4] = j
                found.append(new)
                break
            new = [found[j][0], new[1], found[j][2], new[3], -1]
            del found[j:]
    return [(a, b, after - before) for a, b, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Word weights by bucket, the rate of the extreme-value law, and the logistic curve."""

    weights: np.ndarray
    rate: float
    curve: np.ndarray

    def segments(self, buckets: np.ndarray) -> list[tuple[int, int, float]]:
        """All maximal segments, with their sums in units of the law."""
        return [(a, b, self.rate * s) for a, b, s in maximal_segments(self.weights[buckets].max(axis=1, initial=FLOOR))]

    def passages(self, segments: list[tuple[int, int, float]], words: int) -> list[tuple[int, int, float]]:
        """The segments that stand out of so many words, with their excess."""
        limit = np.log(words + 1.0)
        return [(a, b, s - limit) for a, b, s in segments if s > limit]

    def score(self, segments: list[tuple[int, int, float]], words: int) -> float:
        return float(1 / (1 + np.exp(-np.clip(_features(segments, words) @ self.curve, -30, 30))))


def _features(segments: list[tuple[int, int, float]], words: int) -> np.ndarray:
    """A constant, the best sum, the logarithms of total and number of segments, and their expected growth."""
    sums, size = [x[2] for x in segments], np.log(words + 1.0)
    return np.array([1.0, max(sums, default=0.0) / 10, np.log1p(sum(sums)), np.log1p(len(sums)), size / 10, size * np.log1p(len(sums)) / 10])


def _word_weights(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    a, b = toxic + PRIOR, clean + PRIOR
    odds = np.log(a / (a.sum() - a)) - np.log(b / (b.sum() - b))
    return np.maximum(odds - ERRORS * np.sqrt(1 / a + 1 / b) - DRIFT, FLOOR)


def _law_rate(weights: np.ndarray, clean: np.ndarray) -> float:
    """The positive rate r for which exp(r * weight) is 1 on average over innocent words."""
    share = (clean + 1e-9) / (clean + 1e-9).sum()
    low, high = 0.0, 20.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(np.minimum(middle * weights, 500))).sum() < 1 else (low, middle)
    return max(low, 0.05)


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    curve = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (y - p) - 0.01 * curve
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(curve)), slope)
    return curve


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """A model from the texts that ``labels`` marks 0 or 1; other labels, and null keys, count for nothing.

    Of more than ``LABELLED`` labels, those with the smallest hash of their key are used. Without
    texts of both kinds nothing is held toxic.
    """
    marks = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    marks = marks.dropDuplicates(["key"]).orderBy(F.xxhash64("key"), "key").limit(LABELLED)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(marks), "key").select("text", "label")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, seen = _WordBuckets(), np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for t, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                np.add.at(seen[y], hashed(t), 1)
        used = np.flatnonzero(seen.sum(0))
        yield pa.record_batch([pa.array(used), pa.array(seen[0, used]), pa.array(seen[1, used])], ["bucket", "clean", "toxic"])

    counted = rows.mapInArrow(count, "bucket bigint, clean bigint, toxic bigint")
    table = counted.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()  # BUCKETS rows at most
    clean, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    clean[table.column("bucket").to_numpy()] = table.column("clean").to_numpy()
    toxic[table.column("bucket").to_numpy()] = table.column("toxic").to_numpy()
    if not clean.any() or not toxic.any():
        return ToxicityModel(np.full(BUCKETS, FLOOR), 1.0, np.array([-30.0, 0, 0, 0, 0, 0]))
    weights = _word_weights(toxic, clean)
    model = ToxicityModel(weights, _law_rate(weights, clean), np.zeros(6))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = _WordBuckets()
        for batch in batches:
            words = [hashed(t) for t in batch.column(0).to_pylist()]
            found = [_features(model.segments(w), len(w)).tolist() for w in words]
            yield pa.record_batch([batch.column(1), pa.array(found, pa.list_(pa.float64()))], ["label", "features"])

    seen = rows.mapInArrow(measure, "label int, features array<double>").toArrow()  # LABELLED rows at most
    model.curve = _logistic(np.array(seen.column("features").to_pylist()), seen.column("label").to_numpy().astype(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score, passages) of each text, whole.

    ``score`` runs from 0 to 1. A passage has its first and last word, counted from 0, and the excess
    of its sum over what chance gives. Null and empty texts have no passages and a score all the same.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = _WordBuckets()
        for batch in batches:
            found = [(model.segments(w), len(w)) for t in batch.column(1).to_pylist() for w in [hashed(t)]]
            passages = [[{"first": a, "last": b, "excess": x} for a, b, x in model.passages(*f)] for f in found]
            scores = pa.array([model.score(*f) for f in found], pa.float64())
            kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("excess", pa.float64())]))
            yield pa.record_batch([batch.column(0), scores, pa.array(passages, kind)], ["key", "score", "passages"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"key {kind}, score double, passages array<struct<first:int,last:int,excess:double>>")
    return scored.withColumnRenamed("key", key)


def reject_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, unchanged."""
    at = docs.columns.index(text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = _WordBuckets()
        for batch in batches:
            words = (hashed(t) for t in batch.column(at).to_pylist())
            yield batch.filter(pa.array([model.score(model.segments(w), len(w)) < threshold for w in words], pa.bool_()))

    return docs.mapInArrow(judge, docs.schema)
