"""Secrets in texts, with credentials of several parts linked where their parts stand together.

A password assignment, an access key or a long hexadecimal number is a secret by itself. A bare
run of 40 characters, a short assigned value, a login name or an address is not: it is reported only if the parts that
make it a credential stand within ``SCOPE`` characters. Everything is a column expression or join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.config import new_work_dir
from candlewick.llm.spans import with_spans

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}+"
#: ``=`` may stand before the characters and punctuation on both sides, but none that joins them to a longer name or path.
BARE = (
    r"(?<![A-Za-z0-9+/])(?<![A-Za-z0-9+/][_.-])(?=[a-z+/]*+[A-Z0-9])(?=[A-Z0-9+/]*+[a-z])"
    r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/]|[_.=-]++[A-Za-z0-9+/])"
)
LOGIN = r"""(?i:client_id|username|user|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]++"""
ENDPOINT = r"""(?:https?|jdbc:[a-z]++|postgres|mysql|mongodb)://[^\s"'<>]++"""

#: Kinds in the order in which spans of one start are listed, and the part each plays.
KINDS = {"assign": "secret", "access": "identifier", "hex": "secret", "bare": "secret", "login": "identifier", "endpoint": "endpoint", "short": "secret"}
ALONE = ("assign", "access", "hex")
#: The parts that must stand near a weak one: all of one of these sets.
NEEDED = {
    "bare": [("identifier",)],
    "login": [("secret",)],
    "endpoint": [("identifier", "secret")],
    "short": [("identifier",), ("endpoint",)],
}
#: Characters from which on an assigned value is a secret by itself.
LONG = 12
SCOPE = 200


def find_secrets(docs: DataFrame, text: str = "text", keep: tuple[str, ...] | None = None) -> DataFrame:
    """(doc, secrets) of each row: its columns in ``keep`` (default: all) as a struct, and its spans
    (start, order, stop, kind) in this order.

    A null text has none. Weak parts are linked by a join on (row, stretch of ``SCOPE`` characters),
    which holds few parts however long the text is.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "secrets")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("doc"), F.col(text).alias("text"))
    assigned = F.col("text").rlike("(?i:passw|secret|token|api_?key)")
    rows = with_spans(rows, "assign", ASSIGN, assigned)
    is_long = lambda x: F.length(F.regexp_extract(x["match"], ASSIGN, 1)) >= LONG
    rows = rows.withColumn("short", F.filter("assign", lambda x: ~is_long(x))).withColumn("assign", F.filter("assign", is_long))
    rows = with_spans(rows, "access", ACCESS, F.contains("text", F.lit("AKIA")))
    rows = with_spans(rows, "hex", HEX)
    rows = with_spans(rows, "bare", BARE, F.col("text").rlike("[A-Za-z0-9+/]{40}"))
    rows = with_spans(rows, "login", LOGIN, F.col("text").rlike("(?i:client_id|user|login)"))
    rows = with_spans(rows, "endpoint", ENDPOINT, F.contains("text", F.lit("://")))

    def named(kind: str) -> Column:
        order = F.lit(list(KINDS).index(kind)).alias("order")
        return F.transform(kind, lambda x: F.struct(x["start"].alias("start"), order, x["stop"].alias("stop"), F.lit(kind).alias("kind")))

    found = rows.select("doc", F.concat(*map(named, ALONE)).alias("sure"), F.concat(*map(named, NEEDED)).alias("weak"))
    # Few rows have weak parts. Only these are written, so that both sides of the join see the same ones.
    parts = found.where(F.size("weak") > 0).withColumn("row", F.monotonically_increasing_id())
    parts.write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")

    role = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])
    stretch = lambda at: F.floor(at / SCOPE)
    near = parts.select("row", F.explode(F.concat("sure", "weak")).alias("part"))
    near = near.select("row", "part", stretch(F.col("part.start")).alias("at"), role[F.col("part.kind")].alias("role"))
    weak = parts.select("row", F.explode("weak").alias("span"))
    weak = weak.withColumn("at", F.explode(F.sequence(stretch(F.col("span.start") - SCOPE), stretch(F.col("span.stop") + SCOPE))))
    within = F.col("part.start").between(F.col("span.start") - SCOPE, F.col("span.stop") + SCOPE)
    # A login name of 40 characters is not its own password.
    alike = F.col("span.kind").isin("bare", "login") & F.col("part.kind").isin("bare", "login")
    itself = alike & (F.col("part.start") < F.col("span.stop")) & (F.col("span.start") < F.col("part.stop"))
    roles = weak.join(near, ["row", "at"]).where(within & ~itself).groupBy("row", "span").agg(F.collect_set("role").alias("roles"))
    needed = F.create_map(*[x for kind, sets in NEEDED.items() for x in (F.lit(kind), F.array(*[F.array(*map(F.lit, s)) for s in sets]))])
    linked = roles.where(F.exists(needed[F.col("span.kind")], lambda all_of: F.size(F.array_except(all_of, "roles")) == 0))
    linked = linked.groupBy("row").agg(F.collect_list("span").alias("linked"))
    every = F.concat("sure", F.coalesce("linked", F.slice("weak", 1, 0)))
    tied = parts.join(linked, "row", "left").select("doc", every.alias("secrets"))
    untied = found.where(F.size("weak") == 0).select("doc", F.col("sure").alias("secrets"))
    return untied.union(tied).select("doc", F.array_sort("secrets").alias("secrets"))


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping secrets give one mark."""
    found = find_secrets(docs, text)
    whole = F.col("doc").getField(text)
    step = lambda acc, x: F.when(
        x["start"] >= acc["at"],
        F.struct(x["stop"].alias("at"), F.concat(acc["text"], F.substring(whole, acc["at"] + 1, x["start"] - acc["at"]), F.lit(mark)).alias("text")),
    ).otherwise(F.struct(F.greatest(acc["at"], x["stop"]).alias("at"), acc["text"].alias("text")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate("secrets", start, step, lambda acc: F.concat(acc["text"], F.substring(whole, acc["at"] + 1, F.length(whole))))
    clean = F.when(F.size("secrets") > 0, clean).otherwise(whole)
    return found.select(*[clean.alias(c) if c == text else F.col("doc").getField(c).alias(c) for c in docs.columns])
