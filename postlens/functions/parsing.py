"""Typing rules for CSV export fields.

Each function takes and returns a :class:`~pyspark.sql.Column`, so the rules
run inside Spark's generated code with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates tag tokens: Unicode white space (Java's (?U)\s,
# which covers the no-break spaces) plus the separators 0x1C-0x1F, which
# Python's str.split() also treats as white space.
TAG_SEPARATOR = r"(?U)[\s\x1c-\x1f]+"

# A post date: four-digit year, then month and day, white space, then
# hour:minute:second; every field after the year has one or two digits.
DATE_SHAPE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?U)[\s\x1c-\x1f]+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"

# An optionally signed integer, nothing else.
INTEGER_SHAPE = r"^[+-]?[0-9]+\z"


def parse_tags(field: Column, marker: str) -> Column:
    """Split a tag field on white space and strip ``marker`` from both ends of each token.

    Empty tokens after stripping are kept (``"@"`` gives ``[""]``); a NULL field
    or one with no token gives NULL.
    """
    tokens = F.filter(F.split(field, TAG_SEPARATOR), lambda t: t != F.lit(""))
    stripped = F.transform(tokens, lambda t: F.regexp_replace(t, f"^[{marker}]+|[{marker}]+$", ""))
    return F.when(F.size(tokens) > 0, stripped)


def parse_mentions(field: Column) -> Column:
    """Handles mentioned in a post, without their ``@``."""
    return parse_tags(field, "@")


def parse_hashtags(field: Column) -> Column:
    """Hashtags of a post, without their ``#``."""
    return parse_tags(field, "#")


def parse_post_date(field: Column) -> Column:
    """The export date as a UTC timestamp, NULL if it is not a valid date-time.

    Unpadded fields (``2018-6-5 1:02:03``) are accepted.
    """
    well_formed = F.coalesce(field.rlike(DATE_SHAPE), F.lit(False)) & (F.substring(field, 1, 4) != "0000")
    return F.when(well_formed, F.concat(F.regexp_replace(field, TAG_SEPARATOR, " "), F.lit("Z")).try_cast("timestamp"))


def parse_count(field: Column) -> Column:
    """A count as a 32-bit integer; empty, NULL or malformed text gives NULL."""
    return F.when(F.coalesce(field.rlike(INTEGER_SHAPE), F.lit(False)), field.try_cast("int"))


def empty_to_null(field: Column) -> Column:
    """Empty text becomes NULL."""
    return F.nullif(field, F.lit(""))
