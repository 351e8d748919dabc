"""Streaming reads of landed files with the market tables' fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.config import ensure_utc
from candlewick.sources.tables import SCHEMAS


def read_landed(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing under ``path``, typed as market table ``table``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each micro-batch.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a table written by another streaming job (its commit log lists the files)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)
