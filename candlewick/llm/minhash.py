"""Near-duplicate documents: MinHash signatures joined by a multi-index Hamming search.

1. A document's set holds a 64-bit hash for each of its distinct word shingles. Documents with
   equal sets form a class; its smallest id stands for it from here on.
2. A signature holds 16 bits of each of ``POSITIONS`` minima over the set. Two signatures agree in
   a position with a probability that is the similarity of the sets.
3. Signatures are cut into chunks. If two of them differ in fewer than ``2 * CHUNKS`` positions,
   some chunk has at most one difference (pigeonhole). So each chunk enters the index once for
   each of its positions, with that position left out.
4. First each class meets one other. The centre of an index entry is its class that shares most
   with others; each class meets the centre that it shares most entries with. The links found form
   groups, and then only classes of different groups meet. Copies that were each changed a little
   so find their common origin at once, and are not compared with one another.
5. A shingle that no other class of the second turn has cannot be shared. Where such shingles alone
   rule out the similarity, two classes do not meet. Nor do they if their parity maps differ too
   much: a map tells for each of ``PARITIES`` residues whether the set has an odd number of such
   shingles, and every place where two maps differ stands for a shingle that only one set has. Both
   tests are exact, and spare the many texts that differ from one origin, and so from one another,
   by a little too much.
6. Every pair that meets and whose sizes and signatures allow the similarity is confirmed or
   refused on the full sets.

All pairs within the distance of step 3 meet. Of pairs at a similarity of exactly 0.8, 99.7 % lie
within it, and those beyond it have many other chances to share an entry: about one in 300,000
never meets or is refused by its signature, and fewer the more alike they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.config import new_work_dir
from candlewick.llm.bytepair import lists_of
from candlewick.llm.components import connected_components

CHUNKS, WIDTH = 13, 6
POSITIONS = CHUNKS * WIDTH
#: Of the 128 bits that two sketches (two bits of each of 64 positions) are compared in, so many may
#: differ. At similarity 0.8 the mean is 12.8 and the standard deviation 4.1.
MOST_DIFFERENT = 36
PARITIES = 1024
#: Documents hashed at once.
ROWS = 200

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, (POSITIONS, 2), dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class WordHashes:
    """64-bit hashes of words, kept for the words seen before."""

    def __init__(self):
        self.known: dict[bytes, int] = {}

    def __call__(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > 1 << 20:
            self.known.clear()
        for w in set(words).difference(self.known):
            self.known[w] = xxhash.xxh3_64_intdigest(w)
        return np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``n`` words; fewer words form one run, none an empty set."""
    if not len(words):
        return words
    n = min(n, len(words))
    runs = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        runs = _mixed(runs + words[i : len(words) - n + 1 + i])
    return np.unique(runs)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 16-bit minima for each set; sets are not empty."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    starts, joined = np.cumsum(sizes) - sizes, np.concatenate(sets)
    least = np.empty((len(sets), POSITIONS), np.uint64)
    for k, (factor, shift) in enumerate(_FACTORS):
        least[:, k] = np.minimum.reduceat(joined * factor + shift, starts)
    return (_mixed(least) & np.uint64(0xFFFF)).astype("<u2")


def index_keys(signed: np.ndarray) -> np.ndarray:
    """A key for each chunk of each signature and each position left out of it."""
    place = np.arange(POSITIONS, dtype=np.uint64).reshape(1, CHUNKS, WIDTH)
    values = _mixed(signed.reshape(-1, CHUNKS, WIDTH).astype(np.uint64) + (place << np.uint64(20)))
    others = values.sum(axis=2, dtype=np.uint64, keepdims=True) - values
    return _mixed(others + place * np.uint64(0xD1B54A32D192ED03)).reshape(len(signed), POSITIONS).view(np.int64)


def _sketches(signed: np.ndarray) -> np.ndarray:
    """Two 64-bit numbers for each signature: two bits of each of its first 64 positions."""
    bits = np.concatenate([signed[:, :64] & 1, (signed[:, :64] >> 1) & 1], axis=1).astype(np.uint8)
    return np.packbits(bits, axis=1).view(np.int64)


def _word_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    hashed = WordHashes()
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS):
            batch = whole.slice(at, ROWS)
            # bytes.lower and bytes.split know A-Z and the ASCII white space only
            texts = ((t or "").encode().lower().split() for t in batch.column(1).to_pylist())
            yield batch.column(0), [shingle_set(hashed(words), n) for words in texts]


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """(id, n, same, low, high, signature): the set's size and digest, its sketch and signature."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _word_sets(batches, words):
            n = np.fromiter(map(len, sets), np.int64, len(sets))
            full = np.flatnonzero(n)
            signed = np.zeros((len(sets), POSITIONS), "<u2")
            if len(full):
                signed[full] = signatures([sets[i] for i in full])
            sketch, empty = _sketches(signed), n == 0
            yield pa.record_batch(
                [
                    ids,
                    pa.array(n),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array(sketch[:, 0], mask=empty),
                    pa.array(sketch[:, 1], mask=empty),
                    pa.array([s.tobytes() for s in signed], pa.binary()),
                ],
                ["id", "n", "same", "low", "high", "signature"],
            )

    return docs.mapInArrow(sign, "id bigint, n bigint, same binary, low bigint, high bigint, signature binary")


def _index(classes: DataFrame) -> DataFrame:
    """(entry, id): the index entries of every class."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                signed = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u2").reshape(-1, POSITIONS)
                ids = np.repeat(batch.column(0).to_numpy(), POSITIONS)
                yield pa.record_batch([pa.array(index_keys(signed).ravel()), pa.array(ids)], ["entry", "id"])

    return classes.select("id", "signature").mapInArrow(enter, "entry bigint, id bigint")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches of two classes allow the similarity."""
    col = lambda side, name: F.col(f"{side}.{name}")
    sizes = 100 * F.least(col(a, "n"), col(b, "n")) >= percent * F.greatest(col(a, "n"), col(b, "n"))
    differ = [F.bit_count(col(a, x).bitwiseXOR(col(b, x))) for x in ("low", "high")]
    return sizes & (differ[0] + differ[1] <= MOST_DIFFERENT)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id, kept) of each document.

    Two documents are linked if ``100 * shared shingles >= percent * all their shingles``;
    ``component_id`` is the smallest key that links reach, and ``kept`` marks the document that has
    it. ``percent`` is 80 or more, which the signatures are made for. Letters A-Z count as a-z, and
    only ASCII white space ends a word. A null or blank text links with nothing. A document without
    a key takes no part: it is kept and has no component. Repeated rows are copies of one another.
    """
    if percent < 80:
        raise ValueError("signatures find pairs from 80 percent on")
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "near-duplicates")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = saved(_signed(rows, words), "signed")
    whole = signed.where("id is not null and same is not null").groupBy("same")
    classes = saved(whole.agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("n", "low", "high", "signature")]), "classes")
    facts = classes.select("id", "n", "low", "high")

    index = _index(classes)
    common = index.groupBy("entry").agg(F.count("*").alias("members")).where("members > 1")
    shared = saved(index.join(common, "entry"), "shared")
    weights = shared.groupBy("id").agg(F.sum("members").alias("weight"))
    centres = shared.join(weights, "id").groupBy("entry").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("first"))

    def full_sets(ids: DataFrame, turn: str) -> DataFrame:
        """(id, shingles, parity) of the classes in ``ids``."""

        def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for key, sets in _word_sets(batches, words):
                n = np.fromiter(map(len, sets), np.int64, len(sets))
                odd = [np.packbits(np.bincount(s.view(np.int64) & (PARITIES - 1), minlength=PARITIES) & 1) for s in sets]
                parity = lists_of(np.concatenate(odd).view(np.int64), np.full(len(sets), PARITIES // 64), pa.int64())
                shingles = lists_of(np.concatenate(sets).view(np.int64), n, pa.int64())
                yield pa.record_batch([key, shingles, parity], ["id", "shingles", "parity"])

        texts = rows.join(saved(ids.distinct(), f"wanted-{turn}"), "id", "left_semi")
        return saved(texts.mapInArrow(full, "id bigint, shingles array<bigint>, parity array<bigint>"), f"sets-{turn}")

    def confirmed(pairs: DataFrame, sets: DataFrame, turn: str) -> DataFrame:
        """The pairs (a, b) that are linked, by their full sets."""
        sets = sets.select("id", "shingles")
        both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
        both = both.select("a", "b", F.size("of_a").alias("na"), F.size("of_b").alias("nb"), F.size(F.array_intersect("of_a", "of_b")).alias("both"))
        linked = both.where(100 * F.col("both").cast("long") >= percent * (F.col("na") + F.col("nb") - F.col("both")))
        return saved(linked.select("a", "b"), f"links-{turn}")

    met = shared.join(centres, "entry").where("id != first").groupBy("id", "first").agg(F.count("*").alias("times"))
    nearest = met.groupBy("id").agg(F.max_by("first", F.struct("times", -F.col("first"))).alias("first"))
    near = nearest.join(facts.alias("x"), "id").join(facts.toDF("first", "n", "low", "high").alias("y"), "first")
    pairs = saved(near.where(_may_link("x", "y", percent)).select(F.col("id").alias("a"), F.col("first").alias("b")), "pairs-first")
    links = confirmed(pairs, full_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")), "first"), "first")

    groups = connected_components(links)
    grouped = facts.join(groups.toDF("id", "group"), "id", "left").withColumn("group", F.coalesce("group", "id"))
    members = shared.select("entry", "id").join(grouped, "id")
    mixed = members.groupBy("entry").agg(F.min("group").alias("_a"), F.max("group").alias("_b")).where("_a < _b").select("entry")
    members = saved(members.join(mixed, "entry"), "members")
    met = (F.col("x.entry") == F.col("y.entry")) & (F.col("x.group") != F.col("y.group")) & _may_link("x", "y", percent)
    members = saved(members.alias("x").join(members.alias("y"), met, "left_semi"), "suspects")
    sets = full_sets(members.select("id"), "second")
    holders = sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("_n"), F.min("id").alias("id"))
    alone = holders.where("_n = 1").groupBy("id").agg(F.count("*").alias("alone"))
    maps = [F.get("parity", F.lit(i)).alias(f"parity_{i}") for i in range(PARITIES // 64)]
    members = members.join(alone, "id", "left").join(sets.select("id", *maps), "id")
    members = saved(members.withColumn("common", F.col("n") - F.coalesce("alone", F.lit(0))), "common")
    differ = sum(F.bit_count(F.col(f"x.parity_{i}").bitwiseXOR(F.col(f"y.parity_{i}"))) for i in range(PARITIES // 64))
    sizes = F.col("x.n") + F.col("y.n")
    enough = ((100 + percent) * F.least("x.common", "y.common") >= percent * sizes) & ((100 + percent) * differ <= (100 - percent) * sizes)
    pairs = members.alias("x").join(members.alias("y"), met & enough & (F.col("x.id") < F.col("y.id")))
    pairs = saved(pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), "pairs-second")
    links = links.union(confirmed(pairs, sets, "second"))

    found = connected_components(links).toDF("class", "component")
    of_sets = classes.select("same", F.col("id").alias("class")).join(found, "class", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "class", "id"))
    return (
        signed.select("id", "n", "same")
        .join(of_sets, "same", "left")
        .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest key.

    Of rows that repeat a key and its text one stays. Rows without a key all stay.
    """
    found = near_duplicates(docs, words, percent, key, text).where(F.col(key).isNotNull())
    path = f"{new_work_dir(docs.sparkSession, 'near-duplicates')}/marked"
    marked = found.groupBy(key).agg(F.min("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1")
    marked.write.parquet(path)
    marked = docs.sparkSession.read.parquet(path)
    single = docs.join(marked, key, "left_anti").select(docs.columns)
    repeated = docs.join(marked.where("kept"), key, "left_semi").select(docs.columns)
    return single.union(repeated.dropDuplicates([key, text]))
