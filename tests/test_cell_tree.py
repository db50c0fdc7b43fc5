"""A two-level tree of cells against plain comparisons of all vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.operators import cell_tree
from postlens.plans import indexing, inputs
from postlens.schema import ACTIVE_MODEL
from tests.conftest import scale


def test_every_vector_is_in_the_nearest_cell_of_its_nearest_branch(spark, monkeypatch, out_dir):
    monkeypatch.setattr(cell_tree, "VECTORS_IN_BLOCK", 100)
    vectors = inputs.post_vectors(spark, scale("sf0.01")).where(F.col("embedding_model") == ACTIVE_MODEL).where("size(embedding) = 384")
    vectors = vectors.where(F.exists("embedding", lambda x: x != 0)).select("post_id", "embedding").dropDuplicates(["post_id"])
    branches, cells = cell_tree.grow_tree(vectors, 50)
    cells.write.parquet(out_dir + "/cells")
    cells = spark.read.parquet(out_dir + "/cells")
    assigned = {r.post_id: r.cell_id for r in cell_tree.assign_to_tree(vectors, branches, cells).collect()}
    rows, leaves = vectors.collect(), cells.orderBy("cell_id").collect()
    assert assigned.keys() == {r.post_id for r in rows} and 40 <= len(leaves) <= 64
    centroids, owner = np.array([c.centroid for c in leaves]), np.array([c.branch for c in leaves])
    flat = tree = 0.0
    for r in rows:
        unit = np.array(r.embedding) / np.linalg.norm(r.embedding)
        near = centroids @ unit
        inside = np.where(owner == np.argmax(branches @ unit), near, -2)
        own = near[[c.cell_id for c in leaves].index(assigned[r.post_id])]
        assert own == pytest.approx(inside.max(), abs=1e-5)
        tree, flat = tree + own, flat + (branches @ unit).max()
    # Cells lie nearer their members than branches do.
    assert tree > flat


def test_many_cells_copies_and_no_vectors(spark, out_dir):
    made = spark.range(30_000).select(
        F.col("id").cast("string").alias("post_id"),
        # A third of the posts share one vector.
        F.when(F.col("id") % 3 == 0, F.array(F.lit(1.0), F.lit(0.0), F.lit(0.0)))
        .otherwise(F.array(*[F.xxhash64("id", F.lit(i)) / F.lit(2.0**63) for i in range(3)])).cast("array<float>").alias("embedding"),
    )
    branches, cells = cell_tree.grow_tree(made, 5_000, iterations=2)
    cells.write.parquet(out_dir + "/cells")
    cells = spark.read.parquet(out_dir + "/cells")
    assert len(branches) <= 71 and 3_500 < cells.count() <= 71 * 71 and cells.select("cell_id").distinct().count() == cells.count()
    assigned = cell_tree.assign_to_tree(made, branches, cells)
    assert assigned.agg(F.count("cell_id"), F.count_distinct("post_id")).first()[:] == (30_000, 30_000)
    branches, cells = cell_tree.grow_tree(made.limit(0), 10)
    assert cells.count() == 0 and cell_tree.assign_to_tree(made.limit(0), branches, cells).count() == 0


def test_members_add_up(spark):
    root = scale("sf0.001")
    tree = indexing.train_cell_tree(spark, root).collect()
    vectors = indexing._active_vectors(spark, root).select("post_id", "embedding").distinct().count()
    assert sum(c.members for c in tree) == vectors and len({c.cell_id for c in tree}) == len(tree)
