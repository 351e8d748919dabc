"""An appendable topic log: every write adds records after each topic's end and has a commit record.

A write puts its records in a folder of its own under ``records`` and the new end of every topic that
it touched under ``ends``; then a numbered file under ``commits`` names both. Readers only look at what
commits name, so a write that broke off leaves nothing to be seen. A write also has a name: repeating
one that is committed adds nothing, which makes jobs that append safe to run again.

Of two writers that race for a commit's number, one starts anew behind the other.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.config import ensure_utc, file_system
from candlewick.sources.topics import ENVELOPE, number_in_topic

RECORD_SCHEMA = "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP"
END_SCHEMA = "topic STRING, end BIGINT"
COMMIT_SCHEMA = "number BIGINT, write STRING, folder STRING, replaces BOOLEAN"


def commits(spark: SparkSession, root: str) -> list[dict]:
    """The log's commit records in order; a few short texts for each write."""
    storage, folder = file_system(spark, f"{root}/commits")
    if not storage.exists(folder) or not storage.listStatus(folder):
        return []
    lines = spark.read.schema(COMMIT_SCHEMA).json(f"{root}/commits").orderBy("number").collect()
    return [line.asDict() for line in lines]


def _current(done: list[dict]) -> list[dict]:
    """The commits that count: those from the last one on that replaced the log's content."""
    return done[max([i for i, c in enumerate(done) if c["replaces"]], default=0) :]


def _commit(spark: SparkSession, root: str, record: dict) -> bool:
    """Makes the commit file appear with its whole content; False if another writer has taken the number."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    storage, draft = file_system(spark, f"{root}/commits/.{record['folder']}")
    out = storage.create(draft)
    out.write(bytearray(json.dumps(record).encode()))
    out.close()
    target = hadoop.Path(f"{root}/commits/{record['number']:020d}.json")
    try:
        # This rename refuses to replace a file.
        hadoop.FileContext.getFileContext(storage.getUri(), conf).rename(draft, target, spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0))
    except Py4JJavaError:
        if storage.exists(target):
            storage.delete(draft, False)
            return False
        raise
    return True


def topic_ends(spark: SparkSession, root: str) -> DataFrame:
    """(topic, end): the offset that the next record of each topic gets."""
    folders = [f"{root}/ends/{c['folder']}" for c in _current(commits(spark, root))]
    if not folders:
        return spark.createDataFrame([], END_SCHEMA)
    return spark.read.schema(END_SCHEMA).parquet(*folders).groupBy("topic").agg(F.max("end").alias("end"))


def append(records: DataFrame, root: str, write: str, order: list[str] | None, width: int = 1000, replaces: bool = False) -> bool:
    """Add ``records`` (topic, key, value, timestamp and the ``order`` columns) to the log at ``root``.

    Offsets go on from each topic's end, in ``order``, whose first column is a number or a time (``width``:
    see ``number_in_topic``). With None instead, records bring their partition and offset. ``write`` names the write; False is returned, and nothing written, if it is
    committed. With ``replaces`` the records take the place of all that the log holds. Records without a
    topic are left out.
    """
    spark = records.sparkSession
    while True:
        done = commits(spark, root)
        if any(c["write"] == write for c in done):
            return False
        numbered = records.where("topic is not null") if order is None else number_in_topic(records, order, width=width)
        if order is not None and not replaces and done:
            ends = topic_ends(spark, root).withColumnRenamed("end", "_end")
            numbered = numbered.join(ends, "topic", "left").withColumn("offset", F.col("offset") + F.coalesce("_end", F.lit(0)))
        folder = uuid.uuid4().hex
        rows = numbered.select(*[F.lit(0).alias(c) if c == "partition" and order is not None else c for c in ENVELOPE])
        # A busy topic is spread over files, and a file holds few topics: reading one topic skips the others.
        rows.repartitionByRange("topic", "offset").sortWithinPartitions("topic", "offset").write.parquet(f"{root}/records/{folder}")
        written = spark.read.schema(RECORD_SCHEMA).parquet(f"{root}/records/{folder}")
        written.groupBy("topic").agg((F.max("offset") + 1).alias("end")).write.parquet(f"{root}/ends/{folder}")
        if _commit(spark, root, {"number": len(done), "write": write, "folder": folder, "replaces": replaces}):
            return True


def read_log(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    """All committed records with the envelope columns, or those of one topic (exact name)."""
    ensure_utc(spark)
    folders = [f"{root}/records/{c['folder']}" for c in _current(commits(spark, root))]
    rows = spark.read.schema(RECORD_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], RECORD_SCHEMA)
    return rows if topic is None else rows.where(F.col("topic") == topic)
