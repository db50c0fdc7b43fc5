"""Metadata filters shared by lookups and search.

A filter is six optional fields: a half-open date range, any-of lists of
mentions and hashtags, and inclusive minimum counts. Unset fields keep every
row; set fields are ANDed. Lookups add a list of ids.

Two forms are offered:

* :class:`PostFilter` holds literal values and yields one ``Column`` for a
  single request, which Spark pushes into the Parquet scan where it can.
* :func:`request_filter_condition` expresses the same rules against the
  columns of a request table, for joining many requests to posts in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_shared(values: Column, wanted: Column) -> Column:
    """True when the two arrays share an element; a NULL array never matches."""
    return F.coalesce(F.arrays_overlap(values, wanted), F.lit(False))


@dataclass(frozen=True)
class PostFilter:
    """Literal filter values for one request. Empty lists and ``None`` disable a field."""

    date_from: str | None = None
    date_to: str | None = None
    mentions_contains: tuple[str, ...] = field(default_factory=tuple)
    hashtags_contains: tuple[str, ...] = field(default_factory=tuple)
    min_retweets: int | None = None
    min_favorites: int | None = None
    ids: tuple[str, ...] = field(default_factory=tuple)

    def predicates(self) -> list[Column]:
        preds: list[Column] = []
        if self.date_from:
            preds.append(F.col("date") >= F.lit(self.date_from).try_cast("timestamp"))
        if self.date_to:
            preds.append(F.col("date") < F.lit(self.date_to).try_cast("timestamp"))
        if self.mentions_contains:
            preds.append(any_shared(F.col("mentions"), F.array(*[F.lit(m) for m in self.mentions_contains])))
        if self.hashtags_contains:
            preds.append(any_shared(F.col("hashtags"), F.array(*[F.lit(h) for h in self.hashtags_contains])))
        if self.min_retweets is not None:
            preds.append(F.col("retweets") >= F.lit(self.min_retweets))
        if self.min_favorites is not None:
            preds.append(F.col("favorites") >= F.lit(self.min_favorites))
        if self.ids:
            preds.append(F.col("id").isin(list(self.ids)))
        return preds

    def condition(self) -> Column:
        """The ANDed predicates; ``lit(True)`` when nothing is set."""
        return reduce(lambda a, b: a & b, self.predicates(), F.lit(True))


def filter_date_range(date_from: str | None, date_to: str | None) -> Column:
    return PostFilter(date_from=date_from, date_to=date_to).condition()


def filter_mentions_any(names) -> Column:
    return PostFilter(mentions_contains=tuple(names)).condition()


def filter_hashtags_any(tags) -> Column:
    return PostFilter(hashtags_contains=tuple(tags)).condition()


def filter_min_retweets(n: int | None) -> Column:
    return PostFilter(min_retweets=n).condition()


def filter_min_favorites(n: int | None) -> Column:
    return PostFilter(min_favorites=n).condition()


def filter_ids(ids) -> Column:
    return PostFilter(ids=tuple(ids)).condition()


def request_filter_condition(req: str, post: str, with_ids: bool) -> Column:
    """The filter of each request row, as a join condition between requests and posts.

    ``req`` and ``post`` are the aliases of the request and post sides. Date
    bounds must already be parsed into ``<req>.ts_from`` and ``<req>.ts_to``
    (see :func:`with_parsed_bounds`).
    """

    def r(name: str) -> Column:
        return F.col(f"{req}.{name}")

    def p(name: str) -> Column:
        return F.col(f"{post}.{name}")

    conds = [
        r("ts_from").isNull() | (p("date") >= r("ts_from")),
        r("ts_to").isNull() | (p("date") < r("ts_to")),
        (F.coalesce(F.size(r("mentions_contains")), F.lit(0)) <= 0) | any_shared(p("mentions"), r("mentions_contains")),
        (F.coalesce(F.size(r("hashtags_contains")), F.lit(0)) <= 0) | any_shared(p("hashtags"), r("hashtags_contains")),
        r("min_retweets").isNull() | F.coalesce(p("retweets") >= r("min_retweets"), F.lit(False)),
        r("min_favorites").isNull() | F.coalesce(p("favorites") >= r("min_favorites"), F.lit(False)),
    ]
    if with_ids:
        conds.append((F.coalesce(F.size(r("ids")), F.lit(0)) <= 0) | F.coalesce(F.array_contains(r("ids"), p("id")), F.lit(False)))
    return reduce(lambda a, b: a & b, conds)


# Bounds that no post date can meet, standing in for a bound that does not parse.
NEVER_FROM = "9999-12-31 23:59:59"
NEVER_TO = "0001-01-01 00:00:00"


def with_parsed_bounds(requests):
    """Add ``ts_from`` and ``ts_to``, the parsed date bounds of each request row.

    A bound that is set but does not parse keeps no post, rather than
    dropping the bound.
    """

    def parsed(text, never):
        return F.when(
            F.coalesce(text, F.lit("")) != F.lit(""), F.coalesce(text.try_cast("timestamp"), F.lit(never).cast("timestamp"))
        )

    return requests.withColumn("ts_from", parsed(F.col("date_from"), NEVER_FROM)).withColumn(
        "ts_to", parsed(F.col("date_to"), NEVER_TO)
    )
