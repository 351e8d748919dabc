"""Session settings and the shared work folder.

All candle arithmetic is in UTC. Functions that write tables (quarantine, candle store,
result sinks, streaming checkpoints) place them under the folder the cluster names in
``spark.checkpoint.dir``; a fresh sub-folder is taken per run so nothing is overwritten.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Run date and time expressions of this session in UTC, and take JSON objects that repeat a key."""
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys", "false") != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or a checkpoint dir set on the context). Only a
    local-mode session with neither setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="candlewick-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of ``name``."""
    path = f"{shared_root(spark)}/candlewick/{name}/{uuid.uuid4().hex}"
    storage, folder = file_system(spark, path)
    storage.mkdirs(folder)
    return path


def file_system(spark: SparkSession, path: str) -> tuple:
    """(Hadoop file system, Hadoop path) of ``path``: reaches any storage that Spark reads."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def local_session(app: str = "candlewick", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session with the settings this library expects (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
