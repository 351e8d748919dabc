"""Classifying JSON text with Spark's variant parser (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_END = "end of text"


def parsed(text: Column) -> Column:
    """The text as an untyped JSON value (variant), null when it is not one valid JSON document.

    The parser stops at the end of a document and ignores what follows. So the text is parsed as the
    first of two array elements: the second is only found in its place if nothing else follows.
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    alone = (F.try_variant_get(both, "$[1]", "string") == _END) & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(both, "$[0]", "variant"))


def is_object(variant: Column) -> Column:
    """True when a parsed variant is a JSON object (false for null input)."""
    return F.coalesce(F.try_variant_get(variant, "$", "map<string,variant>").isNotNull(), F.lit(False))


def _type_at(variant: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{name}", "variant"))


def text_at(variant: Column, name: str) -> Column:
    """The object's field ``name`` if it is a JSON string, else null."""
    return F.when(_type_at(variant, name) == "STRING", F.try_variant_get(variant, f"$.{name}", "string"))


def number_at(variant: Column, name: str) -> Column:
    """The object's field ``name`` as a double if it is a JSON number, else null."""
    is_number = _type_at(variant, name).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$")
    return F.when(is_number, F.try_variant_get(variant, f"$.{name}", "double"))


def kind(text: Column) -> Column:
    """'null' for SQL null, 'bad_json' for invalid text, 'object', or 'other' JSON."""
    v = parsed(text)
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(v.isNull(), F.lit("bad_json"))
        .when(is_object(v), F.lit("object"))
        .otherwise(F.lit("other"))
    )
