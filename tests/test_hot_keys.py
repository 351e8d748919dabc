"""One dominant key: its work is shared by several tasks and the result does not change."""

import datetime as dt
import random

from pyspark.sql import functions as F

from candlewick.config import new_work_dir
from candlewick.operators import admission
from candlewick.sources import logstore

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 2, tzinfo=UTC)


def _at(seconds):
    return START + dt.timedelta(seconds=seconds)


def _calls(spark, times):
    return spark.createDataFrame([(i, "busy", _at(t)) for i, t in enumerate(times)], "request_id long, client_id string, ts timestamp")


def test_admission_splits_a_key_that_never_pauses(spark):
    calls = _calls(spark, [10 * i for i in range(600)])
    tagged = admission.sessions(calls, 12, 60)
    assert tagged.select("_session").distinct().count() == 100
    assert tagged.where("_warm_up").count() == 0
    assert admission.admit_requests(calls, 12, 60).where("admitted").count() == 600


def test_admission_is_unchanged_by_splits_around_bursts(spark):
    rng = random.Random(5)
    times = sorted(rng.choice([rng.uniform(0, 3000), rng.gauss(700, 40), rng.gauss(2000, 90)]) for _ in range(900))
    times = [max(0, round(t)) for t in times]
    calls = _calls(spark, times)
    assert admission.sessions(calls, 12, 60).where("_warm_up").count() > 0
    got = [r.admitted for r in admission.admit_requests(calls, 12, 60).orderBy("ts", "request_id").collect()]
    order = sorted((t, i) for i, t in enumerate(times))
    assert got == admission.admit_sequence([t * 1_000_000 for t, _ in order], 12, 60_000_000)


def test_log_writes_split_a_busy_day(spark):
    rows = spark.range(60_000).select(
        F.lit("gateway").alias("service"), F.lit("INFO").alias("level"), F.sha2(F.col("id").cast("string"), 512).alias("message"),
        F.lit("t").alias("timestamp"), F.lit("{}").alias("metadata"), F.lit(START).alias("received_at"), F.lit("20260302").alias("log_date"),
    )
    root = f"{new_work_dir(spark, 'test_hot_logs')}/store"
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1MB")
    try:
        logstore.write_logs(rows.repartition(8), root)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    stored = logstore.read_store(spark, root)
    assert stored.select(F.input_file_name()).distinct().count() > 1
    assert logstore.read_logs(spark, root, "gateway", "20260302").count() == 60_000
