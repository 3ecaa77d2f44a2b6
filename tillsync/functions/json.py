"""JSON member access that keeps the JSON type of each value.

Bodies are parsed once into a VARIANT, so a member can be told apart as a string,
a number or null: the service's ``STATE`` may arrive as ``"0"`` or as ``0``, and
the two must render differently (``0`` reads as ``0.0``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsync.functions.text import double_text

_INTEGER_JSON = r"^-?[0-9]+$"
_DECIMAL_JSON = r"^-?[0-9]+\.[0-9]+$"


def parse_object(body: Column) -> Column:
    """Parse a body into a VARIANT; NULL when empty, blank or not valid JSON."""
    return F.try_parse_json(body)


def looks_like_object(text: Column) -> Column:
    """True when JSON text starts with ``{`` (after white space): once the text
    parses, that makes it an object, without walking the parsed value."""
    return F.coalesce(text.rlike(r"^\s*\{"), F.lit(False))


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object (false for NULL)."""
    return looks_like_object(F.to_json(v))


def member(v: Column, path: str) -> Column:
    """Variant at ``path``; NULL when absent."""
    return F.try_variant_get(v, path, "variant")


def member_text(v: Column, path: str) -> Column:
    """Member as text: strings as they are, numbers as decimals with a fraction
    (``1`` gives ``1.0``), JSON null or absent as NULL, anything else as JSON.

    The member's JSON text tells its type by its first character, so each member
    is rendered once and never walked again."""
    m = member(v, path)
    raw = F.to_json(m)
    first = F.substring(raw, 1, 1)
    return (
        F.when(first == '"', F.try_variant_get(m, "$", "string"))
        .when(raw.isNull() | (raw == "null"), F.lit(None).cast("string"))
        .when(raw.rlike(_INTEGER_JSON), F.concat(raw, F.lit(".0")))
        .when(raw.rlike(_DECIMAL_JSON), F.regexp_replace(F.regexp_replace(raw, "0+$", ""), "\\.$", ".0"))
        .when(first.rlike("[-0-9]"), double_text(F.try_variant_get(m, "$", "double")))
        .otherwise(raw)
    )
