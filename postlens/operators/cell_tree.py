"""Very many cells of a vector index, learned and assigned through a tree of two levels.

With one flat set of cells every vector meets every centroid, and all centroids must fit one
matrix. Here a vector meets the centroids of some branches first, and then only the cells of
its nearest branch. For ``n`` cells that is about twice the square root of ``n`` comparisons, and no
matrix holds more centroids than that root.

The tree is learned from a sample of :data:`SAMPLE_PER_CELL` different vectors per cell, taken by
their hash, and each branch learns its cells in one task from a sample of fixed size. All
vectors are assigned, in blocks of a fixed size, so a crowded branch spreads over many tasks.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.cells import seed_vectors, spherical_kmeans
from postlens.operators.vector_index import nearest_cell

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE_PER_CELL = 64
VECTORS_IN_BLOCK = 16_384
CELLS = "branch long, cell_id long, centroid array<float>"


def _place(embedding: Column) -> Column:
    """A number from 0 to 1 that depends on the vector alone."""
    return F.xxhash64(embedding) / F.lit(2.0**64) + 0.5


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float32)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _nearest(units: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = range(0, len(units), VECTORS_IN_BLOCK)
    return np.concatenate([np.argmax(units[i : i + VECTORS_IN_BLOCK] @ centroids.T, axis=1) for i in blocks])


def _cells_of_branch(count: int, iterations: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Learns up to ``count`` cells from the sampled vectors of a branch."""

    def learn(sample: pd.DataFrame) -> pd.DataFrame:
        branch, units = int(sample["branch"].iloc[0]), _units(sample.sort_values("place")["embedding"])
        centroids = units[:count].copy()
        for _ in range(iterations):
            sums = np.zeros_like(centroids)
            np.add.at(sums, _nearest(units, centroids), units)
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            # A cell that lost all its members stays where it was.
            centroids = np.where(length > 0, sums / np.maximum(length, 1e-30), centroids)
        return pd.DataFrame({"branch": branch, "cell_id": branch * count + np.arange(len(centroids)), "centroid": list(centroids)})

    return learn


def grow_tree(vectors: DataFrame, cells: int, iterations: int = 10) -> tuple[np.ndarray, DataFrame]:
    """Learn about ``cells`` cells from ``vectors.embedding`` (of one length, not all zero).

    Returns the branches' centroids and the table ``branch, cell_id, centroid``, which callers write before
    using it twice. There are fewer cells where a branch has fewer different vectors.
    """
    per_branch = math.isqrt(max(cells, 1) - 1) + 1
    known = vectors.select(F.approx_count_distinct(F.xxhash64("embedding"), 0.02)).first()[0]
    place = _place(F.col("embedding"))
    sample = vectors.where(place < cells * SAMPLE_PER_CELL / max(known, 1)).select("embedding").distinct()
    seeds = seed_vectors(sample, -(-cells // per_branch))
    if not len(seeds):
        return seeds, vectors.sparkSession.createDataFrame([], CELLS)
    branches = spherical_kmeans(sample, seeds, iterations)
    placed = sample.select("embedding", place.alias("place"), nearest_cell(F.col("embedding"), list(range(len(branches))), branches).alias("branch"))
    # Crowded branches learn from a part of their sample only.
    last = placed.groupBy("branch").agg(F.count(F.lit(1)).alias("size"), F.max("place").alias("last"))
    share = F.least(F.lit(1.0), 2 * per_branch * SAMPLE_PER_CELL / F.col("size"))
    bounded = placed.join(last, "branch").where(F.col("place") <= F.col("last") * share).select("branch", "place", "embedding")
    return branches, bounded.groupBy("branch").applyInPandas(_cells_of_branch(per_branch, iterations), CELLS)


def _assign_block(vectors: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
    if vectors.empty or cells.empty:
        return pd.DataFrame({"post_id": pd.Series(dtype=object), "cell_id": pd.Series(dtype="int64")})
    cells = cells.sort_values("cell_id")
    nearest = _nearest(_units(vectors["embedding"]), _units(cells["centroid"]))
    return pd.DataFrame({"post_id": vectors["post_id"], "cell_id": cells["cell_id"].to_numpy()[nearest]})


def assign_to_tree(vectors: DataFrame, branches: np.ndarray, cells: DataFrame) -> DataFrame:
    """``post_id, cell_id`` of every different vector of a post: the nearest cell of its nearest branch."""
    if not len(branches):
        return vectors.select("post_id", F.lit(None).cast("long").alias("cell_id")).limit(0)
    branch = nearest_cell(F.col("embedding"), list(range(len(branches))), branches)
    placed = vectors.select("post_id", "embedding").distinct().withColumn("branch", branch)
    blocks = placed.groupBy("branch").agg(F.ceil(F.count(F.lit(1)) / VECTORS_IN_BLOCK).alias("blocks"))
    left = placed.join(blocks, "branch").withColumn("block", F.pmod(F.xxhash64("post_id", "embedding"), F.col("blocks")))
    right = cells.join(blocks, "branch").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return (
        left.select("branch", "block", "post_id", "embedding").groupBy("branch", "block")
        .cogroup(right.select("branch", "block", "cell_id", "centroid").groupBy("branch", "block"))
        .applyInPandas(_assign_block, "post_id string, cell_id long")
    )
