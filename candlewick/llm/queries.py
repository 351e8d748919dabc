"""Ready-made jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.config import new_work_dir
from candlewick.llm import bytepair, dialogue, minhash, packing, passages, personal, runs, secrets, tokenstore, topk, toxicity, vectors, whitening
from candlewick.llm.spans import labelled, written


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again; digests of ids and bytes."""
    decoded = bytepair.encode_and_decode(_documents(spark, folder), _tokenizer("byte_bpe_50k.tiktoken"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into training sequences of 1024 tokens; where each piece lies."""
    pieces = packing.cut_documents(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"), 1024)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), 1024)


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids as a token store and read it back; digests of what was read."""
    path = f"{new_work_dir(spark, 'tokens')}/store"
    tokenstore.write_store(_documents(spark, folder), path, _tokenizer("byte_bpe_50k.json"))
    stored = tokenstore.read_store(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share four fifths of their four-word shingles; one of each group is kept."""
    return minhash.near_duplicates(_documents(spark, folder), words=4, percent=80)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every string of 200 bytes that occurs twice in the corpus; how much went, and a digest of what stays."""
    found = passages.cut_repeats(_documents(spark, folder), 200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.95 or more; one of each group is kept."""
    return vectors.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), 0.95)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding, in whole 1024ths."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    whole = rows.where(finite).select("vec_id", scaled.alias("x"))
    return topk.top_inner_products(whole.where("vec_id % 100 = 0"), whole, 10)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings, in whole 64ths, on their 32 strongest uncorrelated components."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")) + 1_000_000)
    return whitening.whiten(rows.where(finite).select("vec_id", whole.alias("x")), 32)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity by a model that a fifth of the labels is held out from."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~_held_out())
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the common kinds, and all spans."""
    base, kinds = personal.KINDS[:4], personal.KINDS
    found = personal.personal_spans(_documents(spark, folder))
    listed = lambda names: written(F.concat(*[labelled(k, k, i) for i, k in enumerate(names)]))
    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(kinds).alias("spans"),
    )


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda x: x["kind"] == kind


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, a digest of those that stand alone, and all spans."""
    found = secrets.find_secrets(_documents(spark, folder), keep=("doc_id",))
    base = F.filter("secrets", lambda x: x["kind"].isin(*secrets.ALONE))
    return found.select(
        F.col("doc.doc_id").alias("doc_id"),
        *[F.size(F.filter("secrets", _is(k))).cast("long").alias(f"n_{k}") for k in secrets.ALONE],
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def speaker_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training dialogue of each of its speakers, with what to train on."""
    return dialogue.rotate_perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of each document: their number, the one with most periods, and digests of all runs and of the text without repeats."""
    found = runs.periodic_runs(docs)
    # Runs come by start and period, so the first of equal ones stays.
    more = lambda r, best: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    most = F.aggregate("runs", none, lambda best, r: F.when(more(r, best), r).otherwise(best))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), "runs", "collapsed").select(
        "doc_id",
        "n_runs",
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
