"""Checks for the structured answers a language model writes.

An answer is the first Markdown code block tagged ``json`` in the reply. It
is valid when the block is exactly one strict JSON value (double quotes, no
trailing text) holding an object where

* ``answer`` is a string;
* ``count`` is an integer, a number with zero fraction, or a string holding
  only an integer;
* ``tweets`` is absent, or a list of objects each with ``id``, ``content``
  and ``date`` strings and ``retweets`` and ``favorites`` integers under the
  same rule as ``count``.

NULL or wrongly typed required fields make the whole answer invalid; extra
keys are ignored. All checks run on Spark's variant type, so no Python runs
per reply.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FENCE = "```"
TAG = f"{FENCE}json"
EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def json_block(text: Column) -> Column:
    """The trimmed text of the first ``json`` code block; NULL when there is none."""
    start = F.locate(TAG, text)
    rest = F.substring(text, start + len(TAG), F.length(text))
    closed = (start > 0) & F.contains(rest, F.lit(FENCE))
    return F.when(closed, F.regexp_replace(F.substring_index(rest, FENCE, 1), EDGE_SPACE, ""))


def strict_json(block: Column) -> Column:
    """The block parsed as a variant when it is exactly one JSON value, else NULL.

    Spark's parser stops after the first value, so trailing text is caught by
    parsing the block inside two different array wrappers.
    """
    one = F.try_parse_json(F.concat(F.lit("["), block, F.lit("]")))
    tagged = F.try_parse_json(F.concat(F.lit("["), block, F.lit(',"end"]')))
    one_arr = F.try_variant_get(one, "$", "array<variant>")
    tagged_arr = F.try_variant_get(tagged, "$", "array<variant>")
    exact = (
        (F.size(one_arr) == 1)
        & (F.size(tagged_arr) == 2)
        & (F.try_variant_get(F.element_at(tagged_arr, 2), "$", "string") == F.lit("end"))
    )
    return F.when(F.coalesce(exact, F.lit(False)), F.element_at(one_arr, 1))


def _kind(v: Column) -> Column:
    """The variant's type name (``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``OBJECT<..>``, ``VOID``...)."""
    return F.schema_of_variant(v)


def field(v: Column, name: str) -> Column:
    """A member of a variant object as a variant; SQL NULL when absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def is_object(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(_kind(v) == "STRING", F.lit(False))


def integer_value(v: Column) -> Column:
    """The value as a 64-bit integer under the integer rule, else NULL."""
    kind = _kind(v)
    as_double = F.try_variant_get(v, "$", "double")
    text = F.try_variant_get(v, "$", "string")
    whole_number = (
        kind.isin(INTEGER_TYPES)
        | (kind.startswith("DECIMAL(") & kind.endswith(",0)"))
        | (kind.isin("DOUBLE", "FLOAT") & (as_double == F.floor(as_double)) & ~F.isnan(as_double))
    )
    return (
        F.when(whole_number, F.try_variant_get(v, "$", "bigint"))
        .when((kind == "STRING") & text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    )


def is_integer(v: Column) -> Column:
    return F.coalesce(integer_value(v).isNotNull(), F.lit(False))


def citation_is_valid(t: Column) -> Column:
    return (
        is_object(t)
        & is_string(field(t, "id"))
        & is_string(field(t, "content"))
        & is_string(field(t, "date"))
        & is_integer(field(t, "retweets"))
        & is_integer(field(t, "favorites"))
    )


def citations(v: Column) -> Column:
    """The ``tweets`` member as an array of variants; NULL when absent or not a list."""
    return F.try_variant_get(v, "$.tweets", "array<variant>")


def answer_is_valid(v: Column) -> Column:
    tweets_member = field(v, "tweets")
    tweets_ok = tweets_member.isNull() | F.coalesce(F.forall(citations(v), citation_is_valid), F.lit(False))
    return F.coalesce(
        v.isNotNull()
        & is_object(v)
        & is_string(field(v, "answer"))
        & is_integer(field(v, "count"))
        & tweets_ok,
        F.lit(False),
    )
