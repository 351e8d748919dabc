"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, documents, folder of tables) and returns the
documents it keeps; the last returns the packed pieces. ``run`` writes what a stage returns and the
next stage reads that, so a lost executor or a later failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.config import new_work_dir
from candlewick.llm import minhash, packing, secrets, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that a model fitted to the labelled ones holds toxic."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.reject_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return minhash.drop_near_duplicates(docs, words=5, percent=80)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and place their pieces in sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.cut_documents(docs, tokenizer, 1024), 1024)


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_copies), ("secrets", redact), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    path, docs = new_work_dir(spark, "pipeline"), spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
