"""A coarse vector index: vectors grouped by their nearest cell centroid.

This is an inverted-file index (Jégou et al., 2011): each cell has a
centroid, every vector is assigned to the cell of highest cosine, and the
vectors are stored partitioned by cell. A probed search ranks cells by cosine
with the query, reads only the best ``probes`` cells, and scores exactly
inside them. Probing every cell equals exact search.

Cell scoring is an Arrow-batched kernel: each batch of vectors becomes one
matrix multiplied by the centroid matrix. The centroid matrix is small (cells
times dimension), collected once after a size check and shipped with the
task.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.operators import search
from postlens.operators.candidates import best_candidates, collected_requests
from postlens.operators.requests import request_chunks

# Kernels defined here are shipped to Python workers by value, so workers do
# not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest number of cells per model accepted into one centroid matrix.
MAX_CELLS = 65_536


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out


def centroid_matrices(cells: DataFrame) -> dict[str, tuple[list[int], np.ndarray]]:
    """Per model, ``(cell_ids, unit centroids)`` sorted by cell id, collected once after a size check."""
    distinct = cells.select("embedding_model", "cell_id", "centroid").distinct()
    n = distinct.count()
    if n > MAX_CELLS:
        raise ValueError(f"{n} cells; at most {MAX_CELLS} fit the centroid matrices")
    by_model: dict[str, list] = {}
    for r in distinct.collect():
        by_model.setdefault(r["embedding_model"], []).append(r)
    out = {}
    for model, rows in by_model.items():
        rows.sort(key=lambda r: r["cell_id"])
        mat = np.array([np.asarray(r["centroid"], dtype=np.float64) for r in rows])
        norms = np.linalg.norm(mat, axis=1, keepdims=True)
        norms[norms == 0] = 1.0
        out[model] = ([int(r["cell_id"]) for r in rows], mat / norms)
    return out


def centroid_matrix(cells: DataFrame, model: str) -> tuple[list[int], np.ndarray]:
    """``(cell_ids, unit centroids)`` of one model, sorted by cell id."""
    return centroid_matrices(cells.where(F.col("embedding_model") == model)).get(model, ([], np.zeros((0, 0))))


def _as_matrix(series: pd.Series, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Stack a series of vectors; rows of the wrong length or all zeros are marked invalid."""
    out = np.zeros((len(series), dim))
    valid = np.zeros(len(series), dtype=bool)
    for i, v in enumerate(series):
        if v is not None and len(v) == dim:
            arr = np.asarray(v, dtype=np.float64)
            n = np.linalg.norm(arr)
            if n > 0:
                out[i] = arr / n
                valid[i] = True
    return out, valid


def cell_cosines(vec: Column, unit_centroids: np.ndarray) -> Column:
    """Cosine of the vector with every centroid, in cell-id order; NULL for a zero or
    wrong-length vector."""
    dim = unit_centroids.shape[1]

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def kernel(vectors: pd.Series) -> pd.Series:
        mat, valid = _as_matrix(vectors, dim)
        sims = mat @ unit_centroids.T
        return pd.Series([list(row) if ok else None for row, ok in zip(sims, valid)])

    return kernel(vec)


def nearest_cell(vec: Column, cell_ids: list[int], unit_centroids: np.ndarray) -> Column:
    """The id of the cell of highest cosine, ties to the smallest id; NULL for a zero or
    wrong-length vector."""
    dim = unit_centroids.shape[1]
    ids = np.asarray(cell_ids, dtype=np.int64)

    @F.pandas_udf(T.LongType())
    def kernel(vectors: pd.Series) -> pd.Series:
        mat, valid = _as_matrix(vectors, dim)
        best = ids[np.argmax(mat @ unit_centroids.T, axis=1)] if len(ids) else np.zeros(len(mat), dtype=np.int64)
        return pd.Series(best, dtype="Int64").where(pd.Series(valid), pd.NA)

    return kernel(vec)


def assign_cells(vectors: DataFrame, cells: DataFrame, matrices: dict | None = None) -> DataFrame:
    """Vector rows of models that have cells and of those cells' length, with ``cell_id``."""
    matrices = matrices if matrices is not None else centroid_matrices(cells)
    parts = []
    for model in sorted(matrices):
        ids, mat = matrices[model]
        if not ids:
            continue
        of_model = vectors.where((F.col("embedding_model") == model) & (F.size("embedding") == mat.shape[1]))
        parts.append(of_model.withColumn("cell_id", nearest_cell(F.col("embedding"), ids, mat)))
    if not parts:
        return vectors.limit(0).withColumn("cell_id", F.lit(None).cast("long"))
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out


def probed_cells(requests: DataFrame, cells: DataFrame, probes: int, matrices: dict | None = None) -> DataFrame:
    """``query_id, cell_id`` of the ``probes`` cells nearest each request's query vector."""
    matrices = matrices if matrices is not None else centroid_matrices(cells)
    parts = []
    for model in sorted(matrices):
        ids, mat = matrices[model]
        if not ids:
            continue
        reqs = requests.where(F.col("embedding_model") == model).select(
            "query_id", cell_cosines(F.col("query_embedding"), mat).alias("cos")
        )
        ranked = reqs.select(
            "query_id",
            F.posexplode("cos").alias("i", "c"),
        ).select("query_id", F.element_at(F.array(*[F.lit(x) for x in ids]), F.col("i") + 1).alias("cell_id"), "c")
        w = Window.partitionBy("query_id").orderBy(F.col("c").desc_nulls_last(), F.col("cell_id"))
        parts.append(
            ranked.withColumn("cell_rank", F.row_number().over(w)).where(F.col("cell_rank") <= probes)
            .select("query_id", F.lit(model).alias("q_model"), "cell_id", "cell_rank")
        )
    if not parts:
        return requests.limit(0).select("query_id", F.lit("").alias("q_model"), F.lit(0).cast("long").alias("cell_id"), F.lit(0).alias("cell_rank"))
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out


def probed_search(
    requests: DataFrame, posts: DataFrame, indexed: DataFrame, cells: DataFrame, probes: int,
    matrices: dict | None = None,
) -> DataFrame:
    """Search each request only among vectors of its ``probes`` nearest cells.

    ``indexed`` is the output of :func:`assign_cells` (vectors with ``cell_id``).
    Hits with a NULL score are dropped; otherwise as exact search.
    """
    found = _best_in_cells(requests, posts, indexed, cells, [probes], matrices)
    ranked = search.rank_hits(found, search.max_top_k(requests))
    return search.with_post_fields(ranked.select("query_id", "rank", "id", "score"), posts).select(*search.HIT_OUTPUT)


def _best_in_cells(
    requests: DataFrame, posts: DataFrame, indexed: DataFrame, cells: DataFrame, levels: list[int], matrices: dict | None
) -> DataFrame:
    """``(query_id, probes, id, score, top_k)`` of at least the best posts of every request at each probe count.

    A request is searched once per count, each time among the vectors of that many nearest cells.
    """
    live = search.live_requests(requests)
    near = probed_cells(live, cells, max(levels), matrices).groupBy("query_id").agg(F.collect_set(F.struct("cell_rank", "cell_id")).alias("near"))
    asked = search.prepared_requests(live).join(near, "query_id").withColumn("probes", F.explode(F.array(*[F.lit(int(x)) for x in levels])))
    reached = F.transform(F.filter("near", lambda c: c["cell_rank"] <= F.col("probes")), lambda c: c["cell_id"])
    asked = asked.withColumn("cells", reached).withColumn("query_id", F.concat_ws(" ", "probes", "query_id")).drop("near", "probes")
    pairs = search.posts_with_vectors(posts, indexed)
    found = _union([best_candidates(pairs, collected_requests(chunk)) for chunk in request_chunks(asked, search.SEARCH_KEY)])
    name = F.split("query_id", " ", 2)
    return (
        found.where(F.col("score").isNotNull())
        .groupBy(name[1].alias("query_id"), name[0].cast("int").alias("probes"), "id")
        .agg(F.max("score").alias("score"), F.max("top_k").alias("top_k"))
    )


def probed_levels(
    requests: DataFrame, posts: DataFrame, indexed: DataFrame, cells: DataFrame, levels: list[int], top_k: int,
    matrices: dict | None = None,
) -> DataFrame:
    """Top ``top_k`` non-NULL hits per request for several probe counts in one pass.

    Returns ``query_id, probes, id, score, rank``.
    """
    requests = requests.withColumn("top_k", F.lit(int(top_k)))
    best = _best_in_cells(requests, posts, indexed, cells, levels, matrices).drop("top_k")
    w = Window.partitionBy("query_id", "probes").orderBy(F.col("score").desc(), F.col("id"))
    return best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(int(top_k)))


def recall_by_probes(requests: DataFrame, posts: DataFrame, vectors: DataFrame, cells: DataFrame,
                     levels: list[int], k: int = 10) -> DataFrame:
    """Mean recall@k of probed search against exact search, per probe count.

    ``requests`` should already carry their own filters; ``top_k`` is replaced
    by ``k``. Requests whose exact set is empty are not counted.
    """
    reqs = requests.withColumn("top_k", F.lit(int(k)).cast("int"))
    exact = search.ranked_hits(reqs, posts, vectors).where(F.col("score").isNotNull()).select("query_id", "id")
    sizes = exact.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"))
    matrices = centroid_matrices(cells)
    indexed = assign_cells(vectors, cells, matrices)
    approx = probed_levels(reqs, posts, indexed, cells, levels, k, matrices).select("query_id", "probes", "id")
    found = approx.join(exact, ["query_id", "id"], "inner").groupBy("query_id", "probes").agg(
        F.count(F.lit(1)).alias("hit")
    )
    level_arr = F.array(*[F.lit(int(x)) for x in levels])
    grid = sizes.select("query_id", "n", F.explode(level_arr).alias("probes"))
    per_request = grid.join(found, ["query_id", "probes"], "left").select(
        "probes", (F.coalesce(F.col("hit"), F.lit(0)) / F.col("n")).alias("recall")
    )
    summary = per_request.groupBy("probes").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("recall").alias("mean_recall")
    )
    level_rows = posts.sparkSession.createDataFrame([(int(x),) for x in levels], "probes int")
    return level_rows.join(summary, "probes", "left").select(
        F.col("probes").cast("int"),
        F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests"),
        F.col("mean_recall").cast("double"),
    )
