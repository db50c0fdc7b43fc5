"""Metadata lookups: count, aggregate, ranked pages and fetch by id.

A lookup request carries a filter (see :mod:`postlens.operators.filters`), an
``operation``, an optional ``ids`` list, a sort key and direction, and a page
size. Rules:

* ``ids`` filters every operation;
* ``count`` and ``aggregate`` ignore order and limit; aggregates average over
  known counts and give zeros when nothing matches;
* ``fetch_by_ids`` returns one row per requested id in list order, repeats
  included, unknown ids dropped, ignoring order and limit;
* any other operation is a ranked page: the sort key is ``date``,
  ``retweets``, ``favorites`` or ``engagement`` (NULL if either count is);
  descending when the direction is NULL, empty or ``desc`` in any case, else
  ascending; descending puts NULL keys first and ascending last; ties and
  unknown keys order by id.

Batch form: all requests of all batches are answered from groups of posts that no
request tells apart (:mod:`postlens.operators.post_groups`). Counts and sums of groups
are added up, and pages come from one windowed top-k over the first posts of groups,
so the matches of a request are never listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.formatting import engagement_shown, engagement_sort_key, iso_date
from postlens.operators.filters import PostFilter, request_filter_condition, with_parsed_bounds
from postlens.operators.post_groups import first_posts, match_totals

REQUEST_KEY = ["batch_id", "op_index"]
DEFAULT_LIMIT = 50
SORT_KEYS = ("date", "retweets", "favorites", "engagement")


def lookup_rows(posts: DataFrame) -> DataFrame:
    """Posts in the lookup output shape: ISO date text and shown engagement."""
    return posts.select(*lookup_row_columns())


def lookup_row_columns():
    return [
        F.col("id"),
        F.col("link"),
        F.col("content"),
        iso_date(F.col("date")).alias("date"),
        F.col("retweets"),
        F.col("favorites"),
        engagement_shown(F.col("retweets"), F.col("favorites")).alias("engagement"),
        F.col("mentions"),
        F.col("hashtags"),
        F.col("geo"),
    ]


def sort_key(order_by):
    """The request's sort key as a long; NULL for an unknown or NULL key name."""
    return (
        F.when(order_by == "date", F.unix_micros(F.col("date")))
        .when(order_by == "retweets", F.col("retweets").cast("long"))
        .when(order_by == "favorites", F.col("favorites").cast("long"))
        .when(order_by == "engagement", engagement_sort_key(F.col("retweets"), F.col("favorites")))
    )


def is_descending(direction):
    d = F.lower(F.coalesce(direction, F.lit("")))
    return (d == "") | (d == "desc")


def ordering_columns(order_by, direction):
    """Three ascending sort columns that realise the request's order: NULL-placement, key, id."""
    key = sort_key(order_by)
    desc = is_descending(direction)
    null_rank = F.when(key.isNull(), F.when(desc, F.lit(0)).otherwise(F.lit(1))).otherwise(
        F.when(desc, F.lit(1)).otherwise(F.lit(0))
    )
    signed = F.when(desc, -key).otherwise(key)
    return null_rank, signed, F.col("id")


# --- single requests --------------------------------------------------------


def count_posts(posts: DataFrame, flt: PostFilter | None = None) -> DataFrame:
    """One row, ``row_count``: posts passing the filter."""
    flt = flt or PostFilter()
    return posts.where(flt.condition()).agg(F.count(F.lit(1)).alias("row_count"))


def aggregate_engagement(posts: DataFrame, flt: PostFilter | None = None) -> DataFrame:
    """One row: count, averages over known counts (0.0 when none) and 64-bit sums (0 when none)."""
    flt = flt or PostFilter()
    return posts.where(flt.condition()).agg(*engagement_aggregates())


def engagement_aggregates():
    return [
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.avg("retweets"), F.lit(0.0)).alias("avg_retweets"),
        F.coalesce(F.avg("favorites"), F.lit(0.0)).alias("avg_favorites"),
        F.coalesce(F.sum(F.col("retweets").cast("long")), F.lit(0)).cast("long").alias("sum_retweets"),
        F.coalesce(F.sum(F.col("favorites").cast("long")), F.lit(0)).cast("long").alias("sum_favorites"),
    ]


def top_posts(
    posts: DataFrame,
    order_by: str | None,
    direction: str | None = "desc",
    limit: int = DEFAULT_LIMIT,
    flt: PostFilter | None = None,
) -> DataFrame:
    """A ranked page: ``rank`` from 1 plus every post column, at most ``limit`` rows.

    ``orderBy(...).limit(n)`` plans as a per-partition top-k followed by a
    merge of at most n rows per partition; no global sort happens.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    flt = flt or PostFilter()
    null_rank, signed, ident = ordering_columns(F.lit(order_by), F.lit(direction))
    page = (
        posts.where(flt.condition())
        .withColumn("_n", null_rank)
        .withColumn("_k", signed)
        .orderBy(F.col("_n"), F.col("_k"), ident)
        .limit(limit)
    )
    ranked = page.withColumn("rank", F.row_number().over(Window.orderBy("_n", "_k", "id")))
    return ranked.drop("_n", "_k")


def fetch_by_ids(posts: DataFrame, ids: list[str], flt: PostFilter | None = None) -> DataFrame:
    """Posts in the order of ``ids``, repeats included, unknown ids dropped; ``position`` from 1."""
    if not ids:
        return posts.limit(0).select(F.lit(0).alias("position"), *posts.columns)
    flt = PostFilter(**{**(flt or PostFilter()).__dict__, "ids": tuple(ids)})
    spark = posts.sparkSession
    # The caller's own id list, already held in memory, is the broadcast side.
    wanted = spark.createDataFrame([(i, v) for i, v in enumerate(ids)], "pos int, id string")
    hits = posts.where(flt.condition()).join(F.broadcast(wanted), "id")
    return hits.withColumn("position", F.row_number().over(Window.orderBy("pos"))).drop("pos")


# --- request tables ----------------------------------------------------------


def prepare_lookup_requests(requests: DataFrame) -> DataFrame:
    """Add ``kind``, the operation that runs (``count``, ``aggregate``, ``fetch_by_ids`` or
    ``select``), and ``operation_out``, the operation echoed in results."""
    op = F.col("operation")
    kind = (
        F.when(op == "count", F.lit("count"))
        .when(op == "aggregate", F.lit("aggregate"))
        .when(op == "fetch_by_ids", F.lit("fetch_by_ids"))
        .otherwise(F.lit("select"))
    )
    echo = F.when(F.coalesce(op, F.lit("")) == "", F.lit("select")).otherwise(op)
    return requests.withColumn("kind", kind).withColumn("operation_out", echo)


FILTER_POST_COLUMNS = ["id", "date", "mentions", "hashtags", "retweets", "favorites"]


def filter_matches(requests: DataFrame, posts: DataFrame) -> DataFrame:
    """Per request: ``matches``, the number of posts its combined filter keeps."""
    totals = match_totals(requests, posts.select(*FILTER_POST_COLUMNS), REQUEST_KEY)
    return (
        requests.select(*REQUEST_KEY)
        .join(totals, REQUEST_KEY, "left")
        .select(*REQUEST_KEY, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("matches"))
    )


def batch_pages(requests: DataFrame, posts: DataFrame) -> DataFrame:
    """The post rows each select or fetch request yields, with ``position`` from 1.

    Places are given out on ids and sort keys alone; text joins the final rows.
    """
    prepared = prepare_lookup_requests(requests)
    narrow = posts.select(*FILTER_POST_COLUMNS)
    place = [*REQUEST_KEY, "position", "id"]

    # Fetches: explode the requested ids with their list positions and join
    # posts on id; the request's other filters then apply to each hit.
    fetches = (
        prepared.where((F.col("kind") == "fetch_by_ids") & (F.coalesce(F.size("ids"), F.lit(0)) > 0))
        .select(*REQUEST_KEY, "date_from", "date_to", "mentions_contains", "hashtags_contains",
                "min_retweets", "min_favorites", F.posexplode("ids").alias("pos", "want_id"))
    )
    places = fetch_rows(fetches, narrow).select(*place)

    # Ranked pages: one windowed top-k over the first posts of all groups that a
    # request covers. The literal bound lets Spark cut each partition to that many
    # rows per request before the shuffle.
    selects = prepared.where((F.col("kind") == "select") & (F.col("row_limit") > 0))
    max_limit = selects.agg(F.max("row_limit")).first()[0]
    if max_limit:
        known = F.when(F.col("order_by").isin(*SORT_KEYS), F.col("order_by")).otherwise("")
        order = F.struct(known.alias("by"), F.when(is_descending(F.col("order_direction")), "desc").otherwise("asc").alias("direction"))

        def sort_columns(asked):
            null_rank, signed, _ = ordering_columns(asked["by"], asked["direction"])
            return null_rank.alias("_n"), signed.alias("_k")

        w = Window.partitionBy(*REQUEST_KEY).orderBy("_n", "_k", "id")
        ranked = (
            first_posts(selects, narrow, REQUEST_KEY, order, sort_columns, int(max_limit))
            .withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= F.lit(int(max_limit)))
            .where(F.col("position") <= F.col("row_limit"))
        )
        places = places.unionByName(ranked.select(*place))
    return places.join(posts, "id").select(*REQUEST_KEY, "position", *lookup_row_columns())


def fetch_rows(fetches: DataFrame, posts: DataFrame) -> DataFrame:
    """Hits of exploded fetch requests (one row per requested id) with ``position``."""
    prepared = with_parsed_bounds(fetches).withColumn("ids", F.array(F.col("want_id")))
    joined = posts.alias("p").join(prepared.alias("r"), F.col("p.id") == F.col("r.want_id"), "inner")
    kept = joined.where(request_filter_condition("r", "p", with_ids=False)).select(
        *[F.col(f"r.{c}") for c in [*REQUEST_KEY, "pos"]], *[F.col(f"p.{c}") for c in posts.columns]
    )
    w = Window.partitionBy(*REQUEST_KEY).orderBy("pos")
    return kept.withColumn("position", F.row_number().over(w)).drop("pos")


def batch_results(requests: DataFrame, posts: DataFrame) -> DataFrame:
    """Per request: the echoed operation, ``row_count`` and, for ``aggregate`` only,
    averages and sums of the counts."""
    prepared = prepare_lookup_requests(requests)
    stats_requests = prepared.where(F.col("kind") != "fetch_by_ids")
    totals = match_totals(stats_requests, posts.select(*FILTER_POST_COLUMNS), REQUEST_KEY)
    means = [(F.col(f"sum_{c}") / F.nullif(F.col(f"known_{c}"), F.lit(0))).alias(f"avg_{c}") for c in ("retweets", "favorites")]
    stats = totals.select(*REQUEST_KEY, F.col("n").alias("row_count"), *means, "sum_retweets", "sum_favorites")

    fetches = prepared.where((F.col("kind") == "fetch_by_ids") & (F.coalesce(F.size("ids"), F.lit(0)) > 0)).select(
        *REQUEST_KEY, "date_from", "date_to", "mentions_contains", "hashtags_contains",
        "min_retweets", "min_favorites", F.posexplode("ids").alias("pos", "want_id"),
    )
    fetch_counts = (
        fetch_rows(fetches, posts.select(*FILTER_POST_COLUMNS))
        .groupBy(*REQUEST_KEY)
        .agg(F.count(F.lit(1)).alias("fetched"))
    )
    is_agg = F.col("kind") == "aggregate"
    return (
        prepared.select(*REQUEST_KEY, "kind", "operation_out")
        .join(stats, REQUEST_KEY, "left")
        .join(fetch_counts, REQUEST_KEY, "left")
        .select(
            *REQUEST_KEY,
            F.col("operation_out").alias("operation"),
            F.when(F.col("kind") == "fetch_by_ids", F.coalesce(F.col("fetched"), F.lit(0)))
            .otherwise(F.coalesce(F.col("row_count"), F.lit(0)))
            .cast("long")
            .alias("row_count"),
            F.when(is_agg, F.coalesce(F.col("avg_retweets"), F.lit(0.0))).alias("avg_retweets"),
            F.when(is_agg, F.coalesce(F.col("avg_favorites"), F.lit(0.0))).alias("avg_favorites"),
            F.when(is_agg, F.coalesce(F.col("sum_retweets"), F.lit(0))).cast("long").alias("sum_retweets"),
            F.when(is_agg, F.coalesce(F.col("sum_favorites"), F.lit(0))).cast("long").alias("sum_favorites"),
        )
    )
