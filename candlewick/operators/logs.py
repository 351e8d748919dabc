"""Service logs: defaults, severities, and reports over log entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions import jsontext, timetext
from candlewick.functions.logs import ERROR_SEVERITY, display, severity


def normalize_logs(entries: DataFrame) -> DataFrame:
    """Default a null or empty timestamp to the arrival time (naive UTC ISO text) and null
    metadata to '{}'; add severity, the display line and ``log_date`` (arrival day, yyyyMMdd)."""
    ts = F.when(F.col("timestamp").isNull() | (F.col("timestamp") == ""), timetext.naive_iso(F.col("received_at"))).otherwise(F.col("timestamp"))
    return entries.select(
        "service",
        "level",
        severity(F.col("level")).alias("severity"),
        "message",
        ts.alias("timestamp"),
        F.coalesce(F.col("metadata"), F.lit("{}")).alias("metadata"),
        "received_at",
        timetext.yyyymmdd(F.col("received_at")).alias("log_date"),
        display(F.col("service"), F.col("message")).alias("display"),
    )


def log_level_counts(entries: DataFrame) -> DataFrame:
    """Entries per service, arrival day and severity."""
    return entries.groupBy("service", timetext.yyyymmdd(F.col("received_at")).alias("log_date"), severity(F.col("level")).alias("severity")).agg(
        F.count(F.lit(1)).alias("entries")
    )


def log_error_rate(entries: DataFrame) -> DataFrame:
    """Per service and UTC hour of arrival: entries, error-level entries and their share."""
    agg = entries.groupBy("service", timetext.hour_of(F.col("received_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("entries"), F.count(F.when(severity(F.col("level")) >= ERROR_SEVERITY, 1)).alias("errors")
    )
    return agg.withColumn("error_share", F.col("errors") / F.col("entries"))


def late_log_entries(entries: DataFrame) -> DataFrame:
    """Entries stamped on a different UTC day than they arrived, with the day difference."""
    stamped = timetext.parse_utc(F.col("timestamp"), timetext.ISO_UTC)
    e = entries.select("service", "received_at", stamped.alias("stamped_at")).where(F.col("stamped_at").isNotNull())
    days = F.datediff(timetext.day_of(F.col("received_at")), timetext.day_of(F.col("stamped_at")))
    return e.withColumn("days_apart", days.cast("int")).where(F.col("days_apart") != 0)


def log_stream_mentions(entries: DataFrame) -> DataFrame:
    """Per ``stream_id`` named at the top level of metadata: entries, errors and services."""
    v = jsontext.parsed(F.col("metadata"))
    sid = F.when(jsontext.is_object(v), F.try_variant_get(v, "$.stream_id", "string"))
    is_string = F.coalesce(F.schema_of_variant(F.variant_get(v, "$.stream_id", "variant")) == "STRING", F.lit(False))
    e = entries.select("service", "level", F.when(is_string, sid).alias("stream_id")).where(F.col("stream_id").isNotNull())
    return e.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(severity(F.col("level")) >= ERROR_SEVERITY, 1)).alias("errors"),
        F.count_distinct("service").alias("services"),
    )


def error_kind(message: Column) -> Column:
    """The last line of a message that holds a word, with '#' for each word that has a digit in it.

    Words are separated by spaces, tabs and carriage returns, and joined by single spaces. So a traceback
    counts by its final error; a null message is an empty one.
    """
    line = F.substring_index(F.rtrim(F.coalesce(message, F.lit("")), F.lit(" \t\r\n")), "\n", -1)
    words = F.filter(F.split(line, "[ \t\r]+"), lambda w: w != "")
    return F.array_join(F.transform(words, lambda w: F.when(w.rlike("[0-9]"), F.lit("#")).otherwise(w)), " ")


def log_error_groups(entries: DataFrame, new_hours: int = 24) -> DataFrame:
    """Errors of all services by kind: how many, in how many services, first and last arrival.

    A kind is new if it was first seen less than ``new_hours`` before the newest entry of any severity.
    """
    newest = entries.agg(F.max("received_at")).scalar()
    errors = entries.where(severity(F.col("level")) >= ERROR_SEVERITY)
    groups = errors.groupBy(error_kind(F.col("message")).alias("kind")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("service").alias("services"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    return groups.withColumn("is_new", F.col("first_seen") > newest - F.expr(f"INTERVAL {int(new_hours)} HOURS"))
