"""Lookup jobs: filters, counts, rankings and batches of lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.formatting import engagement_shown, preview
from postlens.operators import lookup
from postlens.operators.filters import PostFilter
from postlens.operators.lookup import lookup_rows
from postlens.plans import inputs
from postlens.plans.posts_sql import POSTS_CTE, iso_date_sql, request_filter_sql


def count_posts_in_year(spark: SparkSession, root: str, year: int = 2016) -> DataFrame:
    """Number of posts dated in one calendar year (UTC)."""
    flt = PostFilter(date_from=f"{year}-01-01", date_to=f"{year + 1}-01-01")
    return lookup.count_posts(inputs.posts(spark, root), flt).select(F.col("row_count").cast("long"))


def filter_date_range(spark: SparkSession, root: str, date_from="2016-01-01", date_to="2017-01-01") -> DataFrame:
    """Posts with ``date_from <= date < date_to``."""
    flt = PostFilter(date_from=date_from, date_to=date_to)
    return inputs.posts(spark, root).where(flt.condition()).select("id", "date")


def filter_mentions_any(spark: SparkSession, root: str, names=("civicdesk", "CivicDesk", "@civicdesk")) -> DataFrame:
    """Posts mentioning any of ``names`` exactly."""
    flt = PostFilter(mentions_contains=tuple(names))
    return inputs.posts(spark, root).where(flt.condition()).select("id", "mentions")


def filter_hashtags_any(spark: SparkSession, root: str, tags=("TownHall", "Jobs")) -> DataFrame:
    """Posts carrying any of ``tags`` exactly."""
    flt = PostFilter(hashtags_contains=tuple(tags))
    return inputs.posts(spark, root).where(flt.condition()).select("id", "hashtags")


def filter_min_retweets(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Posts with at least ``n`` retweets; unknown counts are left out."""
    return inputs.posts(spark, root).where(PostFilter(min_retweets=n).condition()).select("id", "retweets")


def filter_min_favorites(spark: SparkSession, root: str, n: int = 0) -> DataFrame:
    """Posts with at least ``n`` favorites; a bound of 0 still leaves out unknown counts."""
    return inputs.posts(spark, root).where(PostFilter(min_favorites=n).condition()).select("id", "favorites")


def filter_requested_ids(spark: SparkSession, root: str) -> DataFrame:
    """Posts whose id is named, exactly, in any lookup request."""
    wanted = inputs.lookup_requests(spark, root).select(F.explode("ids").alias("id")).distinct()
    return inputs.posts(spark, root).select("id").join(wanted, "id", "left_semi")


def project_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every post in the lookup output shape."""
    return lookup_rows(inputs.posts(spark, root))


def post_previews(spark: SparkSession, root: str, n: int = 80) -> DataFrame:
    """Each post's text cut to an ``n``-character preview."""
    return inputs.posts(spark, root).select("id", preview(F.col("content"), n).alias("preview"))


def ten_most_retweeted(spark: SparkSession, root: str) -> DataFrame:
    """The ten posts first by retweets descending, unknown counts first, ties by id."""
    page = lookup.top_posts(inputs.posts(spark, root), "retweets", "desc", 10)
    return page.select(F.col("rank").cast("int"), "id", "retweets", "favorites")


def hashtag_by_favorites(spark: SparkSession, root: str, tag: str = "TownHall", limit: int = 50) -> DataFrame:
    """Posts with one hashtag by favorites descending, with the total before the page limit."""
    posts = inputs.posts(spark, root)
    flt = PostFilter(hashtags_contains=(tag,))
    total = posts.where(flt.condition()).select(F.count(F.lit(1))).scalar()
    page = lookup.top_posts(posts, "favorites", "desc", limit, flt)
    return page.select(F.col("rank").cast("int"), "id", "favorites", "hashtags", total.cast("long").alias("total"))


def top_engagement_posts(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """The posts first by engagement (NULL when either count is), showing engagement with NULL as 0."""
    page = lookup.top_posts(inputs.posts(spark, root), "engagement", "desc", limit)
    return page.select(
        F.col("rank").cast("int"), "id", "retweets", "favorites",
        engagement_shown(F.col("retweets"), F.col("favorites")).alias("engagement"),
    )


def engagement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, averages and sums of retweets and favorites over all posts."""
    return lookup.aggregate_engagement(inputs.posts(spark, root))


def yearly_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Post counts per UTC calendar year from the first year to the last, empty years included."""
    posts = inputs.posts(spark, root).select(F.year("date").alias("year"))
    counts = posts.groupBy("year").agg(F.count(F.lit(1)).alias("row_count"))
    years = posts.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("year")
    )
    return years.join(counts, "year", "left").select(
        F.col("year").cast("int"), F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")
    )


def lookup_filter_matches(spark: SparkSession, root: str) -> DataFrame:
    """Per lookup request: the number of posts its combined filter keeps."""
    return lookup.filter_matches(inputs.lookup_requests(spark, root), inputs.posts(spark, root))


def lookup_batch_results(spark: SparkSession, root: str) -> DataFrame:
    """Per lookup request: echoed operation, match count and aggregates."""
    return lookup.batch_results(inputs.lookup_requests(spark, root), inputs.posts(spark, root))


def lookup_batch_pages(spark: SparkSession, root: str) -> DataFrame:
    """The rows each select or fetch request yields, in order."""
    return lookup.batch_pages(inputs.lookup_requests(spark, root), inputs.posts(spark, root))


# --- DuckDB statements of the same results, over views named after the input tables ---

COUNT_POSTS_IN_YEAR_SQL = POSTS_CTE + """
SELECT count(*)::BIGINT AS row_count FROM posts
WHERE date >= TIMESTAMP '2016-01-01' AND date < TIMESTAMP '2017-01-01'"""

FILTER_DATE_RANGE_SQL = POSTS_CTE + """
SELECT id, date FROM posts WHERE date >= TIMESTAMP '2016-01-01' AND date < TIMESTAMP '2017-01-01'"""

FILTER_MENTIONS_ANY_SQL = POSTS_CTE + """
SELECT id, mentions FROM posts WHERE coalesce(list_has_any(mentions, ['civicdesk', 'CivicDesk', '@civicdesk']), false)"""

FILTER_HASHTAGS_ANY_SQL = POSTS_CTE + """
SELECT id, hashtags FROM posts WHERE coalesce(list_has_any(hashtags, ['TownHall', 'Jobs']), false)"""

FILTER_MIN_RETWEETS_SQL = POSTS_CTE + "SELECT id, retweets FROM posts WHERE retweets >= 1000"

FILTER_MIN_FAVORITES_SQL = POSTS_CTE + "SELECT id, favorites FROM posts WHERE favorites >= 0"

FILTER_REQUESTED_IDS_SQL = POSTS_CTE + """
SELECT id FROM posts WHERE id IN (SELECT unnest(ids) FROM lookup_requests)"""

PROJECT_POSTS_SQL = POSTS_CTE + f"""
SELECT id, link, content, {iso_date_sql('date')} AS date, retweets, favorites,
       (coalesce(retweets, 0)::BIGINT + coalesce(favorites, 0)::BIGINT) AS engagement, mentions, hashtags, geo
FROM posts"""

POST_PREVIEWS_SQL = POSTS_CTE + """
SELECT id, CASE WHEN length(content) <= 80 THEN content ELSE substr(content, 1, 77) || '...' END AS preview FROM posts"""

TEN_MOST_RETWEETED_SQL = POSTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY retweets DESC NULLS FIRST, id) AS INT) AS rank, id, retweets, favorites
FROM posts ORDER BY retweets DESC NULLS FIRST, id LIMIT 10"""

HASHTAG_BY_FAVORITES_SQL = POSTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY favorites DESC NULLS FIRST, id) AS INT) AS rank, id, favorites, hashtags,
       (SELECT count(*) FROM posts WHERE list_contains(hashtags, 'TownHall'))::BIGINT AS total
FROM posts WHERE list_contains(hashtags, 'TownHall')
ORDER BY favorites DESC NULLS FIRST, id LIMIT 50"""

TOP_ENGAGEMENT_POSTS_SQL = POSTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY retweets::BIGINT + favorites DESC NULLS FIRST, id) AS INT) AS rank,
       id, retweets, favorites, (coalesce(retweets, 0)::BIGINT + coalesce(favorites, 0)) AS engagement
FROM posts ORDER BY retweets::BIGINT + favorites DESC NULLS FIRST, id LIMIT 50"""

ENGAGEMENT_SUMMARY_SQL = POSTS_CTE + """
SELECT count(*)::BIGINT AS row_count, coalesce(avg(retweets), 0.0) AS avg_retweets,
       coalesce(avg(favorites), 0.0) AS avg_favorites, coalesce(sum(retweets), 0)::BIGINT AS sum_retweets,
       coalesce(sum(favorites), 0)::BIGINT AS sum_favorites
FROM posts"""

YEARLY_POST_COUNTS_SQL = POSTS_CTE + """
SELECT y.year::INT AS year, count(p.id)::BIGINT AS row_count
FROM (SELECT unnest(range(min(year(date)), max(year(date)) + 1)) AS year FROM posts) y
LEFT JOIN posts p ON year(p.date) = y.year GROUP BY y.year"""

LOOKUP_FILTER_MATCHES_SQL = POSTS_CTE + f"""
SELECT r.batch_id, r.op_index, count(p.id)::BIGINT AS matches
FROM lookup_requests r LEFT JOIN posts p ON {request_filter_sql('r', 'p', True)}
GROUP BY r.batch_id, r.op_index"""

_FETCHED_SQL = f"""
fetch_req AS (
  SELECT batch_id, op_index, date_from, date_to, mentions_contains, hashtags_contains, min_retweets, min_favorites,
         unnest(ids) AS want, unnest(range(len(ids))) AS pos
  FROM lookup_requests WHERE operation = 'fetch_by_ids'
), fetched AS (
  SELECT r.batch_id, r.op_index, r.pos, p.*
  FROM fetch_req r JOIN posts p ON p.id = r.want AND {request_filter_sql('r', 'p', False)}
)"""

LOOKUP_BATCH_RESULTS_SQL = POSTS_CTE.rstrip().rstrip(")") + ")," + _FETCHED_SQL + f""", m AS (
  SELECT r.batch_id, r.op_index, count(p.id) AS n, avg(p.retweets) AS ar, avg(p.favorites) AS af,
         sum(p.retweets) AS sr, sum(p.favorites) AS sf
  FROM lookup_requests r LEFT JOIN posts p ON {request_filter_sql('r', 'p', True)}
  GROUP BY r.batch_id, r.op_index
), f AS (SELECT batch_id, op_index, count(*) AS n FROM fetched GROUP BY ALL)
SELECT r.batch_id, r.op_index, CASE WHEN r.operation = '' THEN 'select' ELSE r.operation END AS operation,
       (CASE WHEN r.operation = 'fetch_by_ids' THEN coalesce(f.n, 0) ELSE m.n END)::BIGINT AS row_count,
       CASE WHEN r.operation = 'aggregate' THEN coalesce(m.ar, 0.0) END AS avg_retweets,
       CASE WHEN r.operation = 'aggregate' THEN coalesce(m.af, 0.0) END AS avg_favorites,
       CASE WHEN r.operation = 'aggregate' THEN coalesce(m.sr, 0) END::BIGINT AS sum_retweets,
       CASE WHEN r.operation = 'aggregate' THEN coalesce(m.sf, 0) END::BIGINT AS sum_favorites
FROM lookup_requests r JOIN m USING (batch_id, op_index) LEFT JOIN f USING (batch_id, op_index)"""

_KEY_SQL = """CASE r.order_by WHEN 'date' THEN epoch_us(p.date) WHEN 'retweets' THEN p.retweets::BIGINT
  WHEN 'favorites' THEN p.favorites::BIGINT WHEN 'engagement' THEN p.retweets::BIGINT + p.favorites END"""
_DESC_SQL = "lower(coalesce(r.order_direction, '')) IN ('', 'desc')"

LOOKUP_BATCH_PAGES_SQL = POSTS_CTE.rstrip().rstrip(")") + ")," + _FETCHED_SQL + f""", sel AS (
  SELECT r.batch_id, r.op_index, r.row_limit, p.*,
         row_number() OVER (PARTITION BY r.batch_id, r.op_index ORDER BY
           CASE WHEN ({_KEY_SQL}) IS NULL THEN (CASE WHEN {_DESC_SQL} THEN 0 ELSE 1 END)
                ELSE (CASE WHEN {_DESC_SQL} THEN 1 ELSE 0 END) END,
           CASE WHEN {_DESC_SQL} THEN -({_KEY_SQL}) ELSE ({_KEY_SQL}) END, p.id) AS position
  FROM lookup_requests r JOIN posts p ON {request_filter_sql('r', 'p', True)}
  WHERE r.operation NOT IN ('count', 'aggregate', 'fetch_by_ids')
), pages AS (
  SELECT batch_id, op_index, position, id, link, content, date, retweets, favorites, mentions, hashtags, geo
  FROM sel WHERE position <= row_limit
  UNION ALL
  SELECT batch_id, op_index, row_number() OVER (PARTITION BY batch_id, op_index ORDER BY pos) AS position,
         id, link, content, date, retweets, favorites, mentions, hashtags, geo
  FROM fetched
)
SELECT batch_id, op_index, CAST(position AS INT) AS position, id, link, content, {iso_date_sql('date')} AS date,
       retweets, favorites, (coalesce(retweets, 0)::BIGINT + coalesce(favorites, 0)) AS engagement,
       mentions, hashtags, geo
FROM pages"""
