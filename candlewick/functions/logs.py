"""Log levels and display lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity of each level name (upper-cased, untrimmed); any other name counts as INFO (20).
SEVERITY = {
    "DEBUG": 10,
    "INFO": 20,
    "WARNING": 30,
    "WARN": 30,
    "ERROR": 40,
    "CRITICAL": 50,
    "FATAL": 50,
    "NOTSET": 0,
}
DEFAULT_SEVERITY = 20
ERROR_SEVERITY = 40


def severity(level: Column) -> Column:
    table = F.create_map(*[x for k, v in SEVERITY.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(table, F.upper(level)), F.lit(DEFAULT_SEVERITY)).cast("int")


def display(service: Column, message: Column) -> Column:
    return F.format_string("[%s] %s", service, message)
