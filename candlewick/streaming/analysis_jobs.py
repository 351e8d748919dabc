"""Analysis jobs as streaming queries: one per job, each on its own topic and checkpoint.

A job keeps the newest version of every candle of its topic in its checkpoint, so a job that was
stopped goes on with the records that came since. Each batch replaces the job's result.
"""

from __future__ import annotations

import re

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators import analyses, decode
from candlewick.operators.analyses import Analysis
from candlewick.operators.decode import CANDLE_FIELDS
from candlewick.streaming.sources import read_landed

RESULT_SCHEMA = "job_name STRING, query_name STRING, stream_id STRING, open_time TIMESTAMP, value DOUBLE, n BIGINT"
# One topic has at most about 527,000 candles a year, so its state needs few partitions.
STATE_PARTITIONS = 2


def job_folder(query_name: str) -> str:
    """A folder name of its own for each query name; characters other than letters, digits, '.' and '-' are written as '_code_'."""
    return re.sub(r"[^A-Za-z0-9.-]", lambda m: f"_{ord(m[0]):x}_", query_name)


def final_candles(records: DataFrame) -> DataFrame:
    """The newest valid version of each candle so far (complete output mode)."""
    rest = [c for c in CANDLE_FIELDS if c != "open_time"]
    newest = F.max_by(F.struct(*rest), "offset").alias("v")
    return decode.valid_candles(records).groupBy("stream_id", "open_time").agg(newest).select("stream_id", "open_time", "v.*")


def start_job(spark: SparkSession, job: Row, records: str, root: str, available_now: bool = True, known: dict[str, Analysis] | None = None) -> StreamingQuery:
    """Start one job over the topic records landing in ``records``; ``known`` as in ``run_jobs``.

    ``job`` is a row of ``analyses.latest_jobs``. The result goes to ``{root}/results/<job>``, the state
    to ``{root}/checkpoints/<job>``; starting the job again with the same ``root`` resumes it.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
    folder = job_folder(job.query_name)

    def write(candles: DataFrame, batch_id: int) -> None:
        result = analyses.job_result(candles, job.analysis_type, job.window_size, known)
        named = result.select(F.lit(job.job_name).alias("job_name"), F.lit(job.query_name).alias("query_name"), *result.columns)
        named.write.mode("overwrite").parquet(f"{root}/results/{folder}")

    topic = read_landed(session, records, "topic_records").where(F.col("topic") == job.kafka_topic)
    query = final_candles(topic).writeStream.queryName(job.query_name).outputMode("complete").foreachBatch(write)
    query = query.option("checkpointLocation", f"{root}/checkpoints/{folder}")
    return (query.trigger(availableNow=True) if available_now else query).start()


def run_jobs(
    spark: SparkSession, specs: DataFrame, records: str, root: str, at_once: int = 8, known: dict[str, Analysis] | None = None
) -> dict[str, str]:
    """Run every runnable job over the records that have landed; returns the error of each job that failed.

    The jobs' analyses are looked up among ``known``, by default all registered ones.

    ``specs`` has one row per job, and each job is a query of its own, so the specs are read by the
    caller's process. ``at_once`` jobs run together; one that fails leaves the others running.
    """
    jobs, failed = analyses.runnable(specs, known).orderBy("query_name").collect(), {}
    for i in range(0, len(jobs), at_once):
        running = [(job.query_name, start_job(spark, job, records, root, known=known)) for job in jobs[i : i + at_once]]
        for name, query in running:
            try:
                query.awaitTermination()
            except StreamingQueryException as error:
                failed[name] = str(error)
    return failed


def read_results(spark: SparkSession, root: str) -> DataFrame:
    """The results of all jobs under ``root``."""
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{root}/results/*")
