"""Upkeep of the vector table: what is pending, orphaned, stale, duplicated or malformed.

A vector row belongs to a post through ``post_id`` (compared exactly) and to
a model through ``embedding_model``. All checks are joins and partial
aggregations; small dimension tables (the model list) are left to adaptive
execution to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.schema import VECTOR_COLUMNS


def pending_posts(posts: DataFrame, vectors: DataFrame, model: str) -> DataFrame:
    """``id, content`` of posts with no vector row of ``model``, whatever its value or text."""
    have = vectors.where(F.col("embedding_model") == model).select(F.col("post_id").alias("id"))
    return posts.select("id", "content").join(have, "id", "left_anti")


def orphan_vectors(posts: DataFrame, vectors: DataFrame) -> DataFrame:
    """Vector rows whose post id is not a post."""
    ids = posts.select(F.col("id").alias("post_id"))
    return vectors.join(ids, "post_id", "left_anti")


def stale_vectors(posts: DataFrame, vectors: DataFrame) -> DataFrame:
    """Vector rows of a post whose embedded text differs, exactly, from the post's content."""
    p = posts.select(F.col("id").alias("post_id"), "content")
    return (
        vectors.select("post_id", "embedding_model", "created_at", "embedded_text")
        .join(p, "post_id", "inner")
        .where(~F.col("embedded_text").eqNullSafe(F.col("content")))
    )


def coverage(posts: DataFrame, vectors: DataFrame, models: DataFrame) -> DataFrame:
    """Per model listed or stored: posts, posts with a vector of it, and posts pending."""
    total = posts.select(F.count(F.lit(1))).scalar()
    ids = posts.select(F.col("id").alias("post_id"))
    embedded = (
        vectors.select("post_id", "embedding_model")
        .join(ids, "post_id", "left_semi")
        .groupBy("embedding_model")
        .agg(F.countDistinct("post_id").alias("embedded"))
    )
    names = models.select("embedding_model").union(vectors.select("embedding_model")).distinct()
    return names.join(embedded, "embedding_model", "left").select(
        "embedding_model",
        total.cast("long").alias("posts"),
        F.coalesce(F.col("embedded"), F.lit(0)).cast("long").alias("embedded"),
        (total - F.coalesce(F.col("embedded"), F.lit(0))).cast("long").alias("pending"),
    )


def valid_vectors(posts: DataFrame, vectors: DataFrame, models: DataFrame) -> DataFrame:
    """Vector rows of a known post and a listed model, with that model's dimension."""
    ids = posts.select(F.col("id").alias("post_id"))
    dims = models.select("embedding_model", "dimension")
    return (
        vectors.join(ids, "post_id", "left_semi")
        .join(dims, "embedding_model", "inner")
        .where(F.size("embedding") == F.col("dimension"))
        .select(*VECTOR_COLUMNS)
    )


def compact_vectors(posts: DataFrame, vectors: DataFrame, models: DataFrame) -> DataFrame:
    """One valid vector per (post, model): the one written last.

    ``max_by`` is reduced on each map task first, so a post with many
    vectors costs one row per task in the shuffle.
    """
    valid = valid_vectors(posts, vectors, models)
    latest = valid.groupBy("post_id", "embedding_model").agg(
        F.max_by(F.struct("embedded_text", "embedding", "created_at"), F.col("created_at")).alias("v")
    )
    return latest.select("post_id", "embedding_model", "v.embedded_text", "v.embedding", "v.created_at")


def constraint_violations(posts: DataFrame, vectors: DataFrame, models: DataFrame) -> DataFrame:
    """Counts of key, null, reference and dimension violations, one row per check."""
    dup_posts = posts.groupBy("id").count().where(F.col("count") > 1).select(F.count(F.lit(1))).scalar()
    dup_keys = (
        vectors.groupBy("post_id", "embedding_model").count().where(F.col("count") > 1).select(F.count(F.lit(1))).scalar()
    )
    orphans = orphan_vectors(posts, vectors).select(F.count(F.lit(1))).scalar()
    dims = models.select("embedding_model", "dimension")
    wrong_dim = (
        vectors.join(dims, "embedding_model", "left")
        .where(F.col("dimension").isNull() | (F.coalesce(F.size("embedding"), F.lit(-1)) != F.col("dimension")))
        .select(F.count(F.lit(1)))
        .scalar()
    )
    any_null = F.lit(False)
    for c in VECTOR_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    nulls = vectors.where(any_null).select(F.count(F.lit(1))).scalar()
    checks = [
        ("duplicate_post_id", dup_posts),
        ("duplicate_vector_key", dup_keys),
        ("orphan_vector", orphans),
        ("wrong_dimension", wrong_dim),
        ("null_required", nulls),
    ]
    spark = posts.sparkSession
    names = spark.createDataFrame([(i, n) for i, (n, _) in enumerate(checks)], "ord int, check string")
    return names.select(
        "check",
        F.element_at(F.array(*[v.cast("long") for _, v in checks]), F.col("ord") + 1).alias("violations"),
    )


def remove_posts(posts: DataFrame, vectors: DataFrame, removals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Posts and vectors left after removing every requested post id and all its vectors."""
    gone = removals.select(F.col("post_id")).distinct()
    remaining_posts = posts.join(gone.withColumnRenamed("post_id", "id"), "id", "left_anti")
    remaining_vectors = vectors.join(gone, "post_id", "left_anti")
    return remaining_posts, remaining_vectors
