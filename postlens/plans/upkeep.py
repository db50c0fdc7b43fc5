"""Vector-table upkeep, side indexes and duplicate detection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import new_run_dir
from postlens.operators import duplicates, integrity, text_index, vector_index
from postlens.plans import inputs
from postlens.plans.posts_sql import POSTS_CTE, iso_date_sql, request_filter_sql
from postlens.plans.tables import read_back, write_table
from postlens.schema import ACTIVE_DIMENSION, ACTIVE_MODEL, POST_COLUMNS, VECTOR_COLUMNS


def pending_embeddings(spark: SparkSession, root: str, model: str = ACTIVE_MODEL) -> DataFrame:
    """Posts that still lack a vector of ``model``."""
    return integrity.pending_posts(inputs.posts(spark, root), inputs.post_vectors(spark, root), model)


def embedding_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding model: posts, embedded posts and pending posts."""
    return integrity.coverage(
        inputs.posts(spark, root), inputs.post_vectors(spark, root), inputs.embedding_models(spark, root)
    )


def orphan_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Stored vectors whose post is not in the posts table."""
    return integrity.orphan_vectors(inputs.posts(spark, root), inputs.post_vectors(spark, root)).select(
        "post_id", "embedding_model", "created_at"
    )


def stale_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Stored vectors whose embedded text no longer equals their post's text."""
    return integrity.stale_vectors(inputs.posts(spark, root), inputs.post_vectors(spark, root))


def check_store_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the store's key, null, reference and dimension rules."""
    return integrity.constraint_violations(
        inputs.posts(spark, root), inputs.post_vectors(spark, root), inputs.embedding_models(spark, root)
    )


def compact_post_vectors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rewrite the vector table with one valid vector per post and model, newest first."""
    out = out or new_run_dir(spark, "compact_post_vectors")
    compacted = integrity.compact_vectors(
        inputs.posts(spark, root), inputs.post_vectors(spark, root), inputs.embedding_models(spark, root)
    )
    write_table(compacted, out, partition_by=["embedding_model"], sort_by=["post_id"])
    return read_back(spark, out, VECTOR_COLUMNS)


def remove_posts_cascade(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete the requested posts and all their vectors; write both remaining tables."""
    out = out or new_run_dir(spark, "remove_posts_cascade")
    posts, vectors = integrity.remove_posts(
        inputs.posts(spark, root), inputs.post_vectors(spark, root), inputs.post_removals(spark, root)
    )
    write_table(posts, f"{out}/posts", sort_by=["id"])
    write_table(vectors, f"{out}/post_vectors", partition_by=["embedding_model"], sort_by=["post_id"])
    return read_back(spark, f"{out}/posts", POST_COLUMNS)


def exact_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of posts whose text is exactly the same."""
    return duplicates.exact_duplicate_texts(inputs.posts(spark, root))


def latest_active_vectors(spark: SparkSession, root: str, model: str = ACTIVE_MODEL, dim: int = ACTIVE_DIMENSION) -> DataFrame:
    """Each post's newest nonzero vector of ``model`` with ``dim`` values: ``id, embedding``."""
    vec = inputs.post_vectors(spark, root).where(
        (F.col("embedding_model") == model) & (F.size("embedding") == dim) & F.exists("embedding", lambda x: x != 0)
    )
    ids = inputs.posts(spark, root).select(F.col("id").alias("post_id"))
    latest = vec.join(ids, "post_id", "left_semi").groupBy("post_id").agg(
        F.max(F.struct("created_at", "embedding")).alias("v")
    )
    return latest.select(F.col("post_id").alias("id"), F.col("v.embedding").alias("embedding"))


def similar_post_pairs(spark: SparkSession, root: str, threshold: float = 0.95) -> DataFrame:
    """All pairs of posts whose active-model vectors have cosine at least ``threshold``."""
    out = new_run_dir(spark, "similar_post_pairs")
    write_table(latest_active_vectors(spark, root), out)
    return duplicates.similar_pairs(read_back(spark, out, ["id", "embedding"]), threshold)


def build_tag_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the (kind, tag) -> post id index, range-partitioned and sorted by tag, and read it back."""
    out = out or new_run_dir(spark, "build_tag_index")
    write_table(
        text_index.tag_index(inputs.posts(spark, root)), out, range_by=["kind", "tag", "id"], sort_by=["kind", "tag", "id"]
    )
    return read_back(spark, out, ["kind", "tag", "id"])


def build_trigram_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the trigram -> post id index, range-partitioned and sorted by trigram, and read it back."""
    out = out or new_run_dir(spark, "build_trigram_index")
    write_table(
        text_index.trigram_index(inputs.posts(spark, root)), out, range_by=["trigram", "id"], sort_by=["trigram", "id"]
    )
    return read_back(spark, out, ["trigram", "id"])


def substring_search(spark: SparkSession, root: str, needle: str = "Border Wall") -> DataFrame:
    """Posts whose text contains ``needle``, ignoring case."""
    return text_index.substring_matches(inputs.posts(spark, root), needle)


def assign_vector_cells(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Assign every stored vector to its nearest cell and store vectors partitioned by cell."""
    out = out or new_run_dir(spark, "assign_vector_cells")
    assigned = vector_index.assign_cells(inputs.post_vectors(spark, root), inputs.vector_cells(spark, root))
    write_table(assigned, out, partition_by=["embedding_model", "cell_id"], sort_by=["post_id"])
    return read_back(spark, out, ["post_id", "embedding_model", "created_at", F.col("cell_id").cast("long").alias("cell_id")])


def probed_cell_search(spark: SparkSession, root: str, probes: int = 8) -> DataFrame:
    """Search each request among the vectors of its ``probes`` nearest cells only."""
    cells = inputs.vector_cells(spark, root)
    matrices = vector_index.centroid_matrices(cells)
    indexed = vector_index.assign_cells(inputs.post_vectors(spark, root), cells, matrices)
    return vector_index.probed_search(
        inputs.search_requests(spark, root), inputs.posts(spark, root), indexed, cells, probes, matrices
    )


# --- DuckDB statements of the same results ----------------------------------

PENDING_EMBEDDINGS_SQL = POSTS_CTE + """
SELECT id, content FROM posts
WHERE id NOT IN (SELECT post_id FROM post_vectors WHERE embedding_model = 'all-MiniLM-L6-v2')"""

EMBEDDING_COVERAGE_SQL = POSTS_CTE + """
SELECT m.embedding_model, (SELECT count(*) FROM posts)::BIGINT AS posts,
       count(DISTINCT v.post_id)::BIGINT AS embedded,
       ((SELECT count(*) FROM posts) - count(DISTINCT v.post_id))::BIGINT AS pending
FROM (SELECT embedding_model FROM embedding_models UNION SELECT embedding_model FROM post_vectors) m
LEFT JOIN post_vectors v ON v.embedding_model = m.embedding_model AND v.post_id IN (SELECT id FROM posts)
GROUP BY m.embedding_model"""

ORPHAN_VECTORS_SQL = POSTS_CTE + """
SELECT post_id, embedding_model, created_at FROM post_vectors WHERE post_id NOT IN (SELECT id FROM posts)"""

STALE_EMBEDDINGS_SQL = POSTS_CTE + """
SELECT v.post_id, v.embedding_model, v.created_at, v.embedded_text, p.content
FROM post_vectors v JOIN posts p ON p.id = v.post_id WHERE v.embedded_text IS DISTINCT FROM p.content"""

CHECK_STORE_CONSTRAINTS_SQL = POSTS_CTE + """
SELECT 'duplicate_post_id' AS "check", (SELECT count(*) FROM (SELECT id FROM posts GROUP BY id HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'duplicate_vector_key', (SELECT count(*) FROM (SELECT 1 FROM post_vectors GROUP BY post_id, embedding_model HAVING count(*) > 1))
UNION ALL SELECT 'orphan_vector', (SELECT count(*) FROM post_vectors WHERE post_id NOT IN (SELECT id FROM posts))
UNION ALL SELECT 'wrong_dimension', (SELECT count(*) FROM post_vectors v LEFT JOIN embedding_models m USING (embedding_model)
                                     WHERE m.dimension IS NULL OR coalesce(len(v.embedding), -1) <> m.dimension)
UNION ALL SELECT 'null_required', (SELECT count(*) FROM post_vectors WHERE post_id IS NULL OR embedding_model IS NULL
                                   OR embedded_text IS NULL OR embedding IS NULL OR created_at IS NULL)"""

REMOVE_POSTS_CASCADE_SQL = POSTS_CTE + """
SELECT id, link, content, date, retweets, favorites, mentions, hashtags, geo, raw_payload FROM posts
WHERE id NOT IN (SELECT post_id FROM post_removals)"""

EXACT_DUPLICATE_TEXTS_SQL = POSTS_CTE + """
SELECT min(id) AS first_id, count(*)::BIGINT AS copies, list_sort(list(id)) AS ids
FROM posts WHERE content <> '' GROUP BY content HAVING count(*) >= 2"""

SIMILAR_POST_PAIRS_SQL = POSTS_CTE.rstrip().rstrip(")") + """), v AS (
  SELECT post_id AS id, arg_max(embedding, created_at) AS e FROM post_vectors
  WHERE embedding_model = 'all-MiniLM-L6-v2' AND len(embedding) = 384
    AND list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) > 0 AND post_id IN (SELECT id FROM posts)
  GROUP BY post_id
)
SELECT a.id AS id_a, b.id AS id_b, round(list_cosine_similarity(a.e::DOUBLE[], b.e::DOUBLE[]), 4) AS similarity
FROM v a JOIN v b ON a.id < b.id WHERE list_cosine_similarity(a.e::DOUBLE[], b.e::DOUBLE[]) >= 0.95"""

BUILD_TAG_INDEX_SQL = POSTS_CTE + """
SELECT DISTINCT 'mention' AS kind, unnest(mentions) AS tag, id FROM posts
UNION SELECT DISTINCT 'hashtag', unnest(hashtags), id FROM posts"""

SUBSTRING_SEARCH_SQL = POSTS_CTE + "SELECT id FROM posts WHERE contains(lower(content), 'border wall')"

COMPACT_POST_VECTORS_SQL = POSTS_CTE + """
SELECT post_id, embedding_model, arg_max(embedded_text, created_at) AS embedded_text,
       arg_max(embedding, created_at) AS embedding, max(created_at) AS created_at
FROM post_vectors v JOIN embedding_models m USING (embedding_model)
WHERE post_id IN (SELECT id FROM posts) AND len(embedding) = m.dimension
GROUP BY post_id, embedding_model"""

_ASSIGNED_SQL = """assigned AS (
  SELECT v.rid, any_value(v.post_id) AS post_id, any_value(v.embedding_model) AS embedding_model,
         any_value(v.created_at) AS created_at, any_value(v.embedding) AS embedding,
         CASE WHEN list_dot_product(any_value(v.embedding)::DOUBLE[], any_value(v.embedding)::DOUBLE[]) > 0
              THEN arg_max(c.cell_id, struct_pack(s := list_cosine_similarity(v.embedding::DOUBLE[], c.centroid::DOUBLE[]),
                                                  t := -c.cell_id)) END AS cell_id
  FROM (SELECT row_number() OVER () AS rid, * FROM post_vectors) v
  JOIN (SELECT DISTINCT embedding_model, cell_id, centroid FROM vector_cells) c
    ON c.embedding_model = v.embedding_model AND len(c.centroid) = len(v.embedding)
  GROUP BY v.rid
)"""

ASSIGN_VECTOR_CELLS_SQL = "WITH " + _ASSIGNED_SQL + " SELECT post_id, embedding_model, created_at, cell_id FROM assigned"

PROBED_CELL_SEARCH_SQL = POSTS_CTE.rstrip().rstrip(")") + "), " + _ASSIGNED_SQL + """,
req AS (SELECT * FROM search_requests WHERE query <> '' AND query_embedding IS NOT NULL),
probe AS (
  SELECT query_id, cell_id, embedding_model FROM (
    SELECT r.query_id, c.cell_id, c.embedding_model, row_number() OVER (PARTITION BY r.query_id ORDER BY
      CASE WHEN len(c.centroid) = len(r.query_embedding) THEN list_cosine_similarity(c.centroid::DOUBLE[], r.query_embedding::DOUBLE[]) END
      DESC NULLS LAST, c.cell_id) AS n
    FROM req r JOIN (SELECT DISTINCT embedding_model, cell_id, centroid FROM vector_cells) c USING (embedding_model))
  WHERE n <= 8
), cand AS (
  SELECT r.query_id, r.top_k, p.id,
         max(CASE WHEN len(a.embedding) = len(r.query_embedding)
                   AND list_dot_product(r.query_embedding::DOUBLE[], r.query_embedding::DOUBLE[]) > 0
                  THEN list_cosine_similarity(a.embedding::DOUBLE[], r.query_embedding::DOUBLE[]) END) AS score
  FROM req r JOIN probe pr USING (query_id)
  JOIN assigned a ON a.embedding_model = pr.embedding_model AND a.cell_id = pr.cell_id
  JOIN posts p ON p.id = a.post_id AND """ + request_filter_sql("r", "p", False) + """
  GROUP BY r.query_id, r.top_k, p.id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS rank FROM cand WHERE score IS NOT NULL
)
SELECT query_id, CAST(rank AS INT) AS rank, id, p.link, p.content, """ + iso_date_sql("p.date") + """ AS date,
       p.retweets, p.favorites, round(score, 4) AS similarity
FROM ranked JOIN posts p USING (id) WHERE rank <= top_k"""


def hashtags_via_tag_index(spark: SparkSession, root: str, tags=("TownHall", "Jobs"), index_path: str | None = None) -> DataFrame:
    """Ids of posts carrying any of ``tags``, looked up in the stored tag index.

    The index is read from ``index_path``, or built first if none is given.
    """
    index = spark.read.parquet(index_path) if index_path else build_tag_index(spark, root)
    return text_index.ids_with_any_tag(index, "hashtag", tags)


def substring_via_trigram_index(
    spark: SparkSession, root: str, needle: str = "Border Wall", index_path: str | None = None
) -> DataFrame:
    """Ids of posts containing ``needle`` (ignoring case), looked up in the stored trigram index and rechecked.

    The index is read from ``index_path``, or built first if none is given.
    """
    index = spark.read.parquet(index_path) if index_path else build_trigram_index(spark, root)
    return text_index.substring_via_index(index, inputs.posts(spark, root), needle)


HASHTAGS_VIA_TAG_INDEX_SQL = POSTS_CTE + """
SELECT id FROM posts WHERE coalesce(list_has_any(hashtags, ['TownHall', 'Jobs']), false)"""

SUBSTRING_VIA_TRIGRAM_INDEX_SQL = SUBSTRING_SEARCH_SQL
