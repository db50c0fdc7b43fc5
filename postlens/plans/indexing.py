"""Coarse vector index jobs: training cells, approximate search and its recall,
and folding near-identical hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import new_run_dir
from postlens.operators import cell_tree, collapse, search, vector_index
from postlens.operators.cells import seed_vectors, train_cells
from postlens.plans import inputs
from postlens.plans.search_store import SearchStore
from postlens.plans.tables import write_table
from postlens.schema import ACTIVE_DIMENSION, ACTIVE_MODEL

RECALL_PROBES = [1, 4, 8, 16, 64]


def ann_recall_at_10(spark: SparkSession, root: str) -> DataFrame:
    """Recall@10 of cell-probing search against exact search for several probe counts."""
    requests = inputs.search_requests(spark, root).where(
        (F.col("embedding_model") == ACTIVE_MODEL) & (F.col("query") != "") & F.col("query_embedding").isNotNull()
    )
    return vector_index.recall_by_probes(
        requests, inputs.posts(spark, root), inputs.post_vectors(spark, root), inputs.vector_cells(spark, root),
        RECALL_PROBES, 10,
    )


def approximate_search_hits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hits of every search request among the posts whose short codes score best, with exact similarities.

    The posts and vectors are stored and encoded first; later searches can use the store in ``out``.
    """
    store = SearchStore(spark, out or new_run_dir(spark, "approximate_search_hits"))
    store.write(inputs.posts(spark, root), inputs.post_vectors(spark, root))
    return store.approximate_hits(inputs.search_requests(spark, root))


def _active_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of the active model that have its length and are not all zero."""
    return inputs.post_vectors(spark, root).where(
        (F.col("embedding_model") == ACTIVE_MODEL)
        & (F.size("embedding") == ACTIVE_DIMENSION)
        & F.exists("embedding", lambda x: x != 0)
    )


def train_cell_tree(spark: SparkSession, root: str, vectors_per_cell: int = 16, out: str | None = None) -> DataFrame:
    """Learn a two-level tree of cells that grows with the active model's vectors, and count each cell's members."""
    out = out or new_run_dir(spark, "train_cell_tree")
    vectors = _active_vectors(spark, root)
    branches, cells = cell_tree.grow_tree(vectors, -(-vectors.count() // vectors_per_cell))
    write_table(cells, out)
    cells = spark.read.parquet(out)
    members = cell_tree.assign_to_tree(vectors, branches, cells).groupBy("cell_id").agg(F.count(F.lit(1)).alias("members"))
    return cells.join(members, "cell_id", "left").select("cell_id", "branch", "centroid", F.coalesce("members", F.lit(0).cast("long")).alias("members"))


def train_vector_cells(spark: SparkSession, root: str, cells: int = 64, iterations: int = 10) -> DataFrame:
    """Learn ``cells`` cosine cells over the active model's vectors, starting from the stored cells."""
    vectors = _active_vectors(spark, root).select("embedding")
    ids, seeds = vector_index.centroid_matrix(inputs.vector_cells(spark, root), ACTIVE_MODEL)
    if len(ids) != cells:
        seeds = seed_vectors(vectors, cells)
    return train_cells(vectors, seeds, iterations)


def collapse_similar_hits(spark: SparkSession, root: str, threshold: float = 0.95) -> DataFrame:
    """Fold each request's hits that share text or nearly share a vector into one row with a count."""
    requests, posts, vectors = inputs.search_requests(spark, root), inputs.posts(spark, root), inputs.post_vectors(spark, root)
    hits = search.with_scoring_vectors(search.ranked_hits(requests, posts, vectors), requests, vectors)
    return collapse.collapse_hits(hits.join(posts.select("id", "content"), "id"), threshold)
