"""Compare the embedding models by how well they find what a post repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import new_run_dir
from postlens.operators import evaluation
from postlens.plans import inputs
from postlens.plans.posts_sql import POSTS_CTE
from postlens.plans.tables import write_table


def evaluate_search_models(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per embedding model: how high a search with a repost's vector ranks the original."""
    out = out or new_run_dir(spark, "evaluate_search_models")
    posts, models = inputs.posts(spark, root).select("id", "content"), inputs.embedding_models(spark, root)
    vectors = evaluation.latest_vectors(inputs.post_vectors(spark, root), models).join(posts.select("id"), "id", "left_semi")
    write_table(vectors, f"{out}/vectors")
    vectors = spark.read.parquet(f"{out}/vectors")
    write_table(evaluation.repost_tests(posts, vectors).withColumn("test", F.monotonically_increasing_id()), f"{out}/tests")
    return evaluation.model_scores(evaluation.original_ranks(spark.read.parquet(f"{out}/tests"), vectors), models)


EVALUATE_SEARCH_MODELS_SQL = POSTS_CTE.rstrip().rstrip(")") + r"""), vec AS (
  SELECT embedding_model, post_id AS id, arg_max(embedding::DOUBLE[], created_at) AS e
  FROM post_vectors JOIN embedding_models USING (embedding_model)
  WHERE len(embedding) = dimension AND list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) > 0
    AND post_id IN (SELECT id FROM posts)
  GROUP BY ALL
), quotes AS (
  SELECT id, regexp_extract(content, '(?s)^RT @[^\s\x0b\x1c-\x1f\x85\p{Z}]+: (.+)$', 1) AS quote FROM posts
), links AS (
  SELECT q.id, p.id AS original FROM quotes q JOIN posts p ON q.quote = left(p.content, 200) AND p.id <> q.id WHERE quote <> ''
), tests AS (
  SELECT a.embedding_model, l.id, any_value(a.e) AS e, max(list_cosine_similarity(a.e, b.e)) AS nearest
  FROM links l JOIN vec a ON a.id = l.id JOIN vec b ON b.id = l.original AND b.embedding_model = a.embedding_model
  GROUP BY a.embedding_model, l.id
), ranks AS (
  SELECT t.embedding_model, t.id, 1 + count(v.id) AS rank
  FROM tests t LEFT JOIN vec v ON v.embedding_model = t.embedding_model AND v.id <> t.id
    AND (t.id, v.id) NOT IN (SELECT (id, original) FROM links)
    AND list_cosine_similarity(t.e, v.e) > t.nearest + 0.000001
  GROUP BY t.embedding_model, t.id
)
SELECT m.embedding_model, count(r.id) AS tests, avg(CASE WHEN rank <= 1 THEN 1.0 WHEN rank > 1 THEN 0.0 END) AS recall_at_1,
       avg(CASE WHEN rank <= 10 THEN 1.0 WHEN rank > 10 THEN 0.0 END) AS recall_at_10, avg(1 / rank) AS mean_reciprocal_rank
FROM embedding_models m LEFT JOIN ranks r USING (embedding_model) GROUP BY m.embedding_model"""
