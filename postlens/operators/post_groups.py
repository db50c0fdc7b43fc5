"""Lookup requests answered from groups of posts instead of single posts.

The bounds that all requests set cut dates, retweets and favorites into intervals. No request
tells apart two posts that lie in the same intervals and pass the same tag filter, so these
form a group with one row of sums, or of first posts for each order that pages ask for. Groups
of neighbouring dates are merged in steps of two, so that any range of dates is made of
few of them. Requests then meet groups, and the matches themselves, which grow with requests
times posts, are never listed. For sums, posts with the same intervals and the same of the tags that
requests name are added up first, so that tag filters meet these sums and not single posts.
Requests that name ids meet the posts of these ids directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.filters import request_filter_condition, with_parsed_bounds

TAGS = {"mentions": "mentions_contains", "hashtags": "hashtags_contains"}
NO_TAGS = '{"mentions":[],"hashtags":[]}'
OWN = ["date_from", "retweets_from", "favorites_from"]
GROUP = ["tags", "level", "node", "retweets_from", "favorites_from"]
SUMS = ["n", "known_retweets", "known_favorites", "sum_retweets", "sum_favorites"]
#: Tags are told from those that requests name by so many places; one that shares a place with a named tag is kept too.
TAG_PLACES = 1 << 16


def _place(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, by binary search; 0 for NULL."""
    if not bounds:
        return F.lit(0)
    listed = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    # The value travels in the state: Spark 4.1.2 fails to plan a union above functions that refer to other columns.
    start = F.struct(F.lit(0).alias("at"), value.cast("long").alias("value"))

    def further(state: Column, step: Column) -> Column:
        reached = state["at"] + step
        at = F.when(F.get(listed, reached - 1) <= state["value"], reached).otherwise(state["at"])
        return F.struct(at.alias("at"), state["value"].alias("value"))

    return F.aggregate(steps, start, further, lambda state: state["at"])


class Intervals:
    """The intervals between all bounds that some requests set."""

    def __init__(self, requests: DataFrame):
        at = [F.unix_micros("ts_from"), F.unix_micros("ts_to"), F.col("min_retweets"), F.col("min_favorites")]
        start, end, retweets, favorites = requests.agg(*[F.collect_set(c.cast("long")) for c in at]).first()
        self.dates, self.retweets, self.favorites = sorted({*start, *end}), sorted(retweets), sorted(favorites)
        # Posts without a date have an interval of their own, after all others.
        self.undated = len(self.dates) + 1
        self.levels = self.undated.bit_length()

    def of_posts(self) -> dict[str, Column]:
        date = F.when(F.col("date").isNull(), self.undated).otherwise(_place(F.unix_micros("date"), self.dates))
        return {"date_from": date} | self._counts("retweets", "favorites")

    def of_requests(self) -> dict[str, Column]:
        """Where a request's minimums start, and the ``groups`` of dates that make up its range."""
        start = _place(F.unix_micros("ts_from"), self.dates)
        end = F.when(F.col("ts_to").isNotNull(), _place(F.unix_micros("ts_to"), self.dates)).when(
            F.col("ts_from").isNotNull(), self.undated
        ).otherwise(1 << self.levels)
        parts = []
        for level in range(self.levels + 1):
            first, last = F.shiftright(F.col("_start") + ((1 << level) - 1), level), F.shiftright("_end", level)
            for odd, node in ((first, first), (last, last - 1)):
                parts.append(F.when((first < last) & (odd % 2 == 1), F.struct(F.lit(level).alias("level"), node.alias("node"))))
        return {"_start": start, "_end": end, "groups": F.array_compact(F.array(*parts))} | self._counts("min_retweets", "min_favorites")

    def _counts(self, retweets: str, favorites: str) -> dict[str, Column]:
        return {
            "retweets_from": _place(F.col(retweets).cast("long"), self.retweets),
            "favorites_from": _place(F.col(favorites).cast("long"), self.favorites),
        }

    def merged_dates(self, rows: DataFrame) -> DataFrame:
        """Each row once per level, under the group of dates that holds it there."""
        nodes = [F.struct(F.lit(i).alias("level"), F.shiftright("date_from", i).alias("node")) for i in range(self.levels + 1)]
        return rows.withColumn("_at", F.explode(F.array(*nodes))).select("*", "_at.level", "_at.node").drop("_at", "date_from")


def _tag_filter() -> Column:
    """The tags a request names, written the same way for all requests that name the same."""
    none = F.array().cast("array<string>")
    return F.to_json(F.struct(*[F.array_sort(F.array_distinct(F.coalesce(c, none))).alias(name) for name, c in TAGS.items()]))


def _tag_keys(name: str, anyway: bool) -> Column:
    """Keys of the tags in a list, and ``*`` if it has none or ``anyway``."""
    keys = F.transform(F.array_distinct(F.col(name)), lambda v: F.concat(F.lit("@"), v))
    star = F.array(F.lit("*"))
    return F.concat(star, F.coalesce(keys, F.array().cast("array<string>"))) if anyway else F.when(F.size(name) > 0, keys).otherwise(star)


def _named_tags(filters: DataFrame) -> dict[str, Column]:
    """The tags of a post that some filter names, sorted, and rarely another one."""

    def place(tag: Column) -> Column:
        return F.pmod(F.xxhash64(tag), F.lit(TAG_PLACES)).cast("int")

    def kept(name: str, named: list[int]) -> Column:
        marks = bytearray(TAG_PLACES)
        for at in named:
            marks[at] = 1
        own = F.filter(name, lambda tag: F.substring(F.lit(bytes(marks)), place(tag) + 1, F.lit(1)) == F.lit(b"\1"))
        return F.array_sort(F.array_distinct(F.coalesce(own, F.array().cast("array<string>"))))

    places = [F.array_distinct(F.flatten(F.collect_set(F.transform(c, place)))) for c in TAGS.values()]
    return {name: kept(name, named) for name, named in zip(TAGS, filters.agg(*places).first(), strict=True)}


def _by_tags(filters: DataFrame, posts: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every post, or group of posts with the same tags, with each of the different tag ``filters`` it passes, and what these carry.

    A filter and a post meet under a mention and a hashtag that both have; of several, the smallest count.
    """
    carried = [c for c in filters.columns if c not in TAGS.values()]
    named = filters.where(F.col("tags") != NO_TAGS)
    wanted = named.withColumn("match_key", F.explode(_tag_keys("mentions_contains", False))).withColumn(
        "match_tag", F.explode(_tag_keys("hashtags_contains", False))
    )
    found = posts.withColumn("match_key", F.explode(_tag_keys("mentions", True))).withColumn(
        "match_tag", F.explode(_tag_keys("hashtags", True))
    ).where("match_key != '*' OR match_tag != '*'")

    def smallest(key: str, name: str) -> Column:
        return (F.col(key) == "*") | (F.col(key) == F.concat(F.lit("@"), F.array_min(F.array_intersect(name, TAGS[name]))))

    tagged = found.join(wanted, ["match_key", "match_tag"]).where(smallest("match_key", "mentions") & smallest("match_tag", "hashtags"))
    others = posts.crossJoin(F.broadcast(filters.where(F.col("tags") == NO_TAGS).select(*carried)))
    return tagged.select(*columns, *carried).unionByName(others.select(*columns, *carried))


def _prepared(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Requests with parsed bounds: those that name ids, and the others with their ``tags``."""
    parsed = with_parsed_bounds(requests)
    named = F.coalesce(F.size("ids"), F.lit(0)) > 0
    return parsed.where(named), parsed.where(~named).withColumn("tags", _tag_filter())


def _with_named_ids(requests: DataFrame, posts: DataFrame, keep: list[str]) -> DataFrame:
    """Every post that a request names and its filters keep, with the request's columns ``keep``."""
    asked = requests.withColumn("want_id", F.explode(F.array_distinct("ids"))).alias("r")
    met = (F.col("p.id") == F.col("r.want_id")) & request_filter_condition("r", "p", with_ids=False)
    return posts.alias("p").join(asked, met).select(*[F.col(f"r.{c}") for c in keep], "p.*")


def _asked(requests: DataFrame, intervals: Intervals, keep: list[str]) -> DataFrame:
    """One row per request and group of dates in its range."""
    placed = requests
    for name, column in intervals.of_requests().items():
        placed = placed.withColumn(name, column)
    placed = placed.withColumn("_at", F.explode("groups"))
    return placed.select(*keep, "tags", "_at.level", "_at.node", F.col("retweets_from").alias("_r"), F.col("favorites_from").alias("_f"))


def _meet(asked: DataFrame, groups: DataFrame) -> DataFrame:
    same = asked.join(groups, ["tags", "level", "node"])
    return same.where((F.col("retweets_from") >= F.col("_r")) & (F.col("favorites_from") >= F.col("_f")))


def match_totals(requests: DataFrame, posts: DataFrame, key_cols: list[str]) -> DataFrame:
    """Per request with matches: their number ``n``, and how many counts are known and their sums."""
    by_ids, others = _prepared(requests)
    intervals = Intervals(others)
    counts = [F.count(F.lit(1)).alias("n"), *[F.count(c).alias(f"known_{c}") for c in ("retweets", "favorites")]]
    counts += [F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).alias(f"sum_{c}") for c in ("retweets", "favorites")]
    added = [F.sum(c).alias(c) for c in SUMS]

    filters = others.select("tags", *TAGS.values()).dropDuplicates(["tags"])
    placed = posts.select("retweets", "favorites", *[c.alias(name) for name, c in (_named_tags(filters) | intervals.of_posts()).items()])
    alike = placed.groupBy(*TAGS, *OWN).agg(*counts)
    leaves = _by_tags(filters, alike, [*OWN, *SUMS]).groupBy("tags", *OWN).agg(*added)
    groups = intervals.merged_dates(leaves).groupBy(*GROUP).agg(*added)
    found = _meet(_asked(others, intervals, key_cols), groups).select(*key_cols, *SUMS)
    named = _with_named_ids(by_ids, posts, key_cols).groupBy(*key_cols).agg(*counts)
    return found.unionByName(named).groupBy(*key_cols).agg(*added)


def first_posts(requests: DataFrame, posts: DataFrame, key_cols: list[str], order: Column, sort_columns, most: int) -> DataFrame:
    """At least the first ``row_limit`` posts of each request: its key and ``row_limit``, ``id`` and sort columns.

    ``order`` gives what a request sorts by as a struct, ``sort_columns`` turns such a struct into the
    columns ``_n`` and ``_k`` that come before the id, and no ``row_limit`` is above ``most``.
    """
    by_ids, others = _prepared(requests.withColumn("order", order))
    keep, shown = [*key_cols, "row_limit"], ["id", "_n", "_k"]
    intervals = Intervals(others)
    ranked = sort_columns(F.col("order"))

    def leading(rows: DataFrame, group: list[str]) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*group, "order").orderBy("_n", "_k", "id"))
        return rows.withColumn("place", place).where(F.col("place") <= F.lit(most))

    filters = others.groupBy("tags").agg(*[F.first(c).alias(c) for c in TAGS.values()], F.collect_set("order").alias("orders"))
    passed = _by_tags(filters, posts.withColumns(intervals.of_posts()), ["id", "date", "retweets", "favorites", *OWN])
    passed = passed.withColumn("order", F.explode("orders"))
    leaves = leading(passed.select("tags", "order", *OWN, "id", *ranked), ["tags", *OWN]).drop("place")
    groups = leading(intervals.merged_dates(leaves), GROUP).withColumnRenamed("order", "_order")
    found = _meet(_asked(others, intervals, [*keep, "order"]), groups)
    found = found.where((F.col("order") == F.col("_order")) & (F.col("place") <= F.col("row_limit")))
    named = _with_named_ids(by_ids, posts, [*keep, "order"]).select(*keep, "id", *ranked)
    return found.select(*keep, *shown).unionByName(named)
