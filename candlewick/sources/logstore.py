"""The log store: JSON lines partitioned by service and arrival day.

Directories are ``service_dir=<service>/log_date=<yyyyMMdd>``. Spark escapes path characters
in partition values, so a service such as '../../tmp' stays inside the store; the exact
service text is also kept in each line, so empty or unusual names read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from candlewick.functions import timetext

STORED = ["service", "level", "message", "timestamp", "metadata", "received_at", "log_date"]
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_EMPTY_DIR = "_empty"
_SCHEMA = (
    "service STRING, level STRING, message STRING, timestamp STRING, metadata STRING, "
    "received_at TIMESTAMP, service_dir STRING, log_date STRING"
)


def service_dir(service: Column) -> Column:
    """Directory value for a service: the service itself; empty text gets a marker."""
    return F.when(service == "", F.lit(_EMPTY_DIR)).otherwise(service)


def write_logs(normalized: DataFrame, root: str, mode: str = "append") -> None:
    """Append normalised entries under ``root`` partitioned by service and arrival day.

    Rebalancing gathers small days into few files and splits a busy service's day over several tasks.
    """
    out = normalized.select(*STORED, service_dir(F.col("service")).alias("service_dir"))
    (
        out.hint("rebalance", "service_dir", "log_date")
        .write.mode(mode)
        .option("timestampFormat", _TS_FORMAT)
        .partitionBy("service_dir", "log_date")
        .json(root)
    )


def read_store(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_SCHEMA).option("timestampFormat", _TS_FORMAT).option("basePath", root).json(root)
    except AnalysisException:
        return None


def read_all_logs(spark: SparkSession, root: str) -> DataFrame:
    """The whole store; empty when it does not exist."""
    df = read_store(spark, root)
    if df is None:
        return spark.createDataFrame([], ", ".join(f"{c} {'TIMESTAMP' if c == 'received_at' else 'STRING'}" for c in STORED))
    return df.select(*STORED)


def read_logs(spark: SparkSession, root: str, service: str, day: str | None = None) -> DataFrame:
    """One service's entries for one arrival day (default today, UTC), in arrival order.

    The service and day filters prune partitions before any file is opened; an unknown
    service or day, or a missing store, gives an empty result.
    """
    cols = [c for c in STORED if c != "log_date"]
    df = read_store(spark, root)
    if df is None:
        return spark.createDataFrame([], ", ".join(f"{c} {'TIMESTAMP' if c == 'received_at' else 'STRING'}" for c in cols))
    day_col = F.lit(day) if day is not None else timetext.yyyymmdd(F.current_timestamp())
    hit = df.where((F.col("service_dir") == service_dir(F.lit(service))) & (F.col("log_date") == day_col) & (F.col("service") == F.lit(service)))
    return hit.select(*cols).orderBy("received_at")
