"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh them.

Everything is a column expression. The patterns are written so that a long run of letters or
digits is read once: they begin only where such a run begins, and never give characters back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.spans import with_spans

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

#: Countries by the length of their account numbers.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban() -> str:
    """Account numbers as long as their country has them, so that a word after one is no part of it.

    Other countries' numbers may have any length.
    """
    sized = [
        f"(?:{names.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (f" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
        for n, names in IBAN_LENGTHS.items()
    ]
    known = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    other = f"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*sized, other])})(?![A-Za-z0-9])"


IBAN = _iban()

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
#: A kind's score without any context; what a checksum confirms starts higher.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "national_id": 0.3}
#: Words that raise a span's score by ``CONTEXT`` if they stand in the ``NEAR`` characters before it.
WORDS = {
    "email": "mail|contact|write to",
    "ip": "address|host|server|login",
    "card": "card|visa|credit|payment",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|account|bank",
    "national_id": "ssn|social security|national id",
}
CONTEXT, NEAR = 0.3, 40
#: Kinds that only context makes certain are reported from this score on.
REPORTED = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def iban_is_valid(match: Column) -> Column:
    """Whether the number, its first four characters last and letters as 10 to 35, is 1 modulo 97."""
    plain = F.replace(match, F.lit(" "))
    turned = F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4))
    digits = F.transform(F.split(turned, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    step = lambda acc, d: (acc * F.when(d > 9, 100).otherwise(10) + F.coalesce(d, F.lit(0))) % 97
    return F.aggregate(digits, F.lit(0), step) == 1


def _weighed(kind: str) -> Callable[[Column], Column]:
    """A span of this kind with its score."""

    def weigh(x: Column) -> Column:
        before = F.substring(F.col("text"), F.greatest(x["start"] - NEAR, F.lit(0)) + 1, F.least(x["start"], F.lit(NEAR)))
        score = F.lit(SCORES[kind]) + F.when(before.rlike(f"(?i){WORDS[kind]}"), CONTEXT).otherwise(0.0)
        return F.struct(x["start"].alias("start"), x["stop"].alias("stop"), x["match"].alias("match"), F.least(score, F.lit(1.0)).alias("score"))

    return weigh


def personal_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, email, ip, card, phone, iban, national_id): arrays of (start, stop, match, score) for each text.

    E-mail addresses, IP addresses with parts up to 255, card numbers of 13 to 19 digits that pass the
    Luhn check and phone numbers of 9 to 15 digits are reported whatever their context, account
    numbers if they pass the mod-97 check, and national ids only near a word that names them. A null
    text has no spans; repeated rows are searched each.
    """
    rows = docs.select(F.col(key).alias(key), F.col(text).alias("text"))
    digit = F.col("text").rlike("[0-9]{2}")
    rows = with_spans(rows, "email", EMAIL, F.contains("text", F.lit("@")))
    rows = with_spans(rows, "ip", IP, F.col("text").rlike(r"[0-9]\.[0-9]"))
    rows = with_spans(rows, "card", CARD, digit)
    rows = with_spans(rows, "phone", PHONE, F.contains("text", F.lit("+")))
    rows = with_spans(rows, "iban", IBAN, digit & F.col("text").rlike("[A-Z]{2}[0-9]{2}"))
    rows = with_spans(rows, "national_id", NATIONAL_ID, digit & F.contains("text", F.lit("-")))
    between = lambda x, a, b: F.length(_digits(x["match"])).between(a, b)
    small = lambda x: x["match"].rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$")
    valid = {
        "ip": small,
        "card": lambda x: between(x, 13, 19) & F.call_function("luhn_check", _digits(x["match"])),
        "phone": lambda x: between(x, 9, 15),
        "iban": lambda x: iban_is_valid(x["match"]),
    }
    for kind, test in valid.items():
        rows = rows.withColumn(kind, F.filter(kind, test))
    for kind in KINDS:
        rows = rows.withColumn(kind, F.transform(kind, _weighed(kind)))
    return rows.withColumn("national_id", F.filter("national_id", lambda x: x["score"] >= REPORTED)).drop("text")
