"""Bring the stored vectors of one model in line with the posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import new_run_dir
from postlens.plans import inputs
from postlens.plans.store import PostStore
from postlens.plans.storing import active_embedder
from postlens.schema import VECTOR_COLUMNS

KEPT = "kept"


def sound_vectors(posts: DataFrame, vectors: DataFrame, model: str, dimension: int) -> DataFrame:
    """For each post the latest vector of ``model`` that has the right length and was made from the post's present text."""
    own = vectors.where((F.col("embedding_model") == model) & (F.size("embedding") == dimension))
    texts = posts.select(F.col("id").alias("post_id"), F.col("content").alias("embedded_text"))
    latest = own.join(texts, ["post_id", "embedded_text"], "left_semi").groupBy("post_id", "embedded_text").agg(
        F.max(F.struct("created_at", "embedding")).alias("latest")
    )
    return latest.select("post_id", F.lit(model).alias("embedding_model"), "embedded_text", "latest.embedding", "latest.created_at")


def repair_vectors(store: PostStore, vectors: DataFrame, embedder) -> DataFrame:
    """Fill the vector table of a new ``store`` from ``vectors``; return the rows of the embedder's model with their ``outcome``.

    Sound rows stay, posts without one are embedded, and orphans and repeats go. Rows
    of other models are taken over as they are.
    """
    table = store.vectors_table
    others = vectors.where(F.col("embedding_model") != embedder.name).select(*VECTOR_COLUMNS)
    sound = sound_vectors(store.posts(), vectors, embedder.name, embedder.dimension)
    table.write_batch(KEPT, others.unionByName(sound), sort_by=["post_id"])
    table.commit(KEPT, [(KEPT, KEPT, table.rows_in(KEPT))])
    made = store.vectors_of(store.embed_pending(embedder))
    known = vectors.where(F.col("embedding_model") == embedder.name).select("post_id", F.lit("replaced").alias("outcome")).distinct()
    new = made.join(known, "post_id", "left").withColumn("outcome", F.coalesce("outcome", F.lit("added")))
    kept = table.read_batches([KEPT]).where(F.col("embedding_model") == embedder.name).withColumn("outcome", F.lit("kept"))
    return kept.unionByName(new)


def repair_vector_store(spark: SparkSession, root: str, out: str | None = None, embedder=None) -> DataFrame:
    """Write a vector table with one sound vector of the active model per post, and report what happened to each."""
    store = PostStore(spark, out or new_run_dir(spark, "repair_vector_store"), source_posts=inputs.posts(spark, root))
    store.create_missing()
    rows = repair_vectors(store, inputs.post_vectors(spark, root), embedder or active_embedder())
    return rows.select("post_id", "outcome", "embedded_text", "embedding", "created_at")
