"""DuckDB statement of the posts table, used to check the Spark load.

It states the export typing rules independently of the Spark code, over views
named after the input tables. Other checks prepend :data:`POSTS_CTE` and
select from ``posts``.
"""

# White space as a regular-expression class (RE2): Unicode separators,
# the ASCII controls 0x09-0x0D, 0x1C-0x1F and NEXT LINE.
_WS = r"[\t\n\x0b\f\r\x1c-\x1f\x85\p{Z}]"

POSTS_CTE = rf"""
WITH rec AS (
  SELECT src_file, row_no, id, link, content, date, retweets, favorites,
         mentions, hashtags, geo,
         regexp_extract(date, '^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}}){_WS}+([0-9]{{1,2}}):([0-9]{{1,2}}):([0-9]{{1,2}})$',
                        ['y','mo','d','h','mi','s']) AS p
  FROM post_export
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(coalesce(date, ''), '([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}}){_WS}+([0-9]{{1,2}}):([0-9]{{1,2}}):([0-9]{{1,2}})')
              AND CAST(p.y AS INT) >= 1 AND CAST(p.h AS INT) <= 23 AND CAST(p.mi AS INT) <= 59 AND CAST(p.s AS INT) <= 59
         THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(p.y AS INT), CAST(p.mo AS INT), CAST(p.d AS INT),
                              CAST(p.h AS INT), CAST(p.mi AS INT), CAST(p.s AS INT)) AS TIMESTAMP)
    END AS ts,
    CASE WHEN regexp_full_match(retweets, '[+-]?[0-9]+') THEN TRY_CAST(retweets AS INTEGER) END AS rt,
    CASE WHEN regexp_full_match(favorites, '[+-]?[0-9]+') THEN TRY_CAST(favorites AS INTEGER) END AS fav
  FROM rec
), classified AS (
  SELECT *,
    CASE WHEN ts IS NULL THEN 'date'
         WHEN coalesce(retweets, '') <> '' AND rt IS NULL THEN 'retweets'
         WHEN coalesce(favorites, '') <> '' AND fav IS NULL THEN 'favorites'
    END AS reason
  FROM typed
), good AS (
  SELECT src_file, row_no, id, link, coalesce(content, '') AS content, ts AS date,
         rt AS retweets, fav AS favorites,
         CASE WHEN len(list_filter(string_split_regex(mentions, '{_WS}+'), lambda x: x <> '')) > 0
              THEN list_transform(list_filter(string_split_regex(mentions, '{_WS}+'), lambda x: x <> ''),
                                  lambda x: regexp_replace(x, '^@+|@+$', '', 'g')) END AS mentions,
         CASE WHEN len(list_filter(string_split_regex(hashtags, '{_WS}+'), lambda x: x <> '')) > 0
              THEN list_transform(list_filter(string_split_regex(hashtags, '{_WS}+'), lambda x: x <> ''),
                                  lambda x: regexp_replace(x, '^#+|#+$', '', 'g')) END AS hashtags,
         nullif(geo, '') AS geo
  FROM classified WHERE reason IS NULL
), accepted AS (
  SELECT * FROM good
  WHERE src_file NOT IN (SELECT src_file FROM classified WHERE reason IS NOT NULL)
), posts AS (
  SELECT id, link, content, date, retweets, favorites, mentions, hashtags, geo, '{{}}' AS raw_payload,
         src_file, row_no
  FROM accepted
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_file, row_no) = 1
)
"""

POSTS_SQL = POSTS_CTE + "SELECT id, link, content, date, retweets, favorites, mentions, hashtags, geo, raw_payload FROM posts"

POSTS_BY_YEAR_SQL = POSTS_CTE + (
    "SELECT id, link, content, date, retweets, favorites, mentions, hashtags, geo, raw_payload, "
    "year(date)::INT AS year FROM posts"
)

NORMALIZED_RECORDS_SQL = POSTS_CTE + (
    "SELECT src_file, row_no, id, link, content, date, retweets, favorites, mentions, hashtags, geo FROM good"
)

BAD_RECORDS_SQL = POSTS_CTE + "SELECT src_file, row_no, id, reason FROM classified WHERE reason IS NOT NULL"

LOAD_REPORT_SQL = POSTS_CTE + """
SELECT c.src_file, count(*)::BIGINT AS records,
       CASE WHEN min(CASE WHEN reason IS NOT NULL THEN row_no END) IS NULL THEN 'loaded' ELSE 'rejected' END AS status,
       min(CASE WHEN reason IS NOT NULL THEN row_no END)::BIGINT AS first_bad_row,
       coalesce(any_value(a.n), 0)::BIGINT AS rows_added
FROM classified c LEFT JOIN (SELECT src_file, count(*) AS n FROM posts GROUP BY src_file) a USING (src_file)
GROUP BY c.src_file
"""

# ISO 8601 text of a timestamp in UTC, with fractional digits only when non-zero.
ISO_DATE_SQL = (
    "strftime({c}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us({c}) % 1000000 <> 0 "
    "THEN '.' || lpad(CAST(epoch_us({c}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00'"
)


def iso_date_sql(column: str) -> str:
    return ISO_DATE_SQL.format(c=column)


def request_filter_sql(r: str, p: str, with_ids: bool) -> str:
    """A request row's filter over a post row, in DuckDB SQL."""
    conds = [
        f"(coalesce({r}.date_from, '') = '' OR {p}.date >= CAST({r}.date_from AS TIMESTAMP))",
        f"(coalesce({r}.date_to, '') = '' OR {p}.date < CAST({r}.date_to AS TIMESTAMP))",
        f"(len({r}.mentions_contains) = 0 OR coalesce(list_has_any({p}.mentions, {r}.mentions_contains), false))",
        f"(len({r}.hashtags_contains) = 0 OR coalesce(list_has_any({p}.hashtags, {r}.hashtags_contains), false))",
        f"({r}.min_retweets IS NULL OR coalesce({p}.retweets >= {r}.min_retweets, false))",
        f"({r}.min_favorites IS NULL OR coalesce({p}.favorites >= {r}.min_favorites, false))",
    ]
    if with_ids:
        conds.append(f"(len({r}.ids) = 0 OR list_contains({r}.ids, {p}.id))")
    return " AND ".join(conds)
