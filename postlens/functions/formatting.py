"""Output formatting: engagement, ISO dates, previews and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def engagement_shown(retweets: Column, favorites: Column) -> Column:
    """Engagement as shown in results: retweets + favorites, a missing count counting as 0."""
    return F.coalesce(retweets.cast("long"), F.lit(0)) + F.coalesce(favorites.cast("long"), F.lit(0))


def engagement_sort_key(retweets: Column, favorites: Column) -> Column:
    """Engagement as a sort key: NULL when either count is missing."""
    return retweets.cast("long") + favorites.cast("long")


def iso_date(ts: Column) -> Column:
    """ISO 8601 text with a ``+00:00`` offset; six fractional digits only when not all zero.

    Relies on the session time zone being UTC (see :func:`postlens.config.prepare_session`).
    """
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ssxxx")
    fractional = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    return F.when(F.unix_micros(ts) % 1_000_000 != 0, fractional).otherwise(whole)


def preview(text: Column, n: int = 80) -> Column:
    """Text longer than ``n`` characters becomes its first ``n - 3`` characters and ``...``."""
    return F.when(F.char_length(text) <= n, text).otherwise(F.concat(F.substring(text, 1, n - 3), F.lit("...")))


def round4(score: Column) -> Column:
    """A similarity rounded half away from zero to four places."""
    return F.round(score, 4)


def simple_lower(text: Column) -> Column:
    """Lower-case character by character (Unicode simple case mapping).

    Spark's ``lower`` applies the full mapping, which differs from the simple
    one only for capital I with dot above and for capital sigma at a word end,
    so those two are mapped first.
    """
    return F.lower(F.translate(text, "İΣ", "iσ"))
