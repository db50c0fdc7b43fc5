"""Folding near-identical hits of a search request into one representative.

Two hits of one request are linked when their texts are equal or the cosine
between the vectors that gave their scores is at least a threshold; linked
hits form groups transitively. Each group is reported by its best-ranked hit
with the number of members.

The work is per request, over at most ``top_k`` hits, so it runs as a
grouped Pandas function: the group size is bounded by the request's own page
size, never by the data.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT = "query_id string, rank int, id string, members bigint"


def _groups(hits: pd.DataFrame, threshold: float) -> pd.DataFrame:
    hits = hits.sort_values("rank").reset_index(drop=True)
    n = len(hits)
    parent = list(range(n))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def union(i: int, j: int) -> None:
        a, b = find(i), find(j)
        if a != b:
            parent[max(a, b)] = min(a, b)

    for _, idx in hits.groupby("content", sort=False).groups.items():
        idx = list(idx)
        for j in idx[1:]:
            union(idx[0], j)
    scored = [i for i in range(n) if hits.at[i, "embedding"] is not None and not pd.isna(hits.at[i, "score"])]
    if len(scored) > 1:
        mat = np.array([np.asarray(hits.at[i, "embedding"], dtype=np.float64) for i in scored])
        norms = np.linalg.norm(mat, axis=1, keepdims=True)
        norms[norms == 0] = 1.0
        unit = mat / norms
        sims = unit @ unit.T
        a, b = np.nonzero(np.triu(sims >= threshold, k=1))
        for i, j in zip(a, b):
            union(scored[i], scored[j])
    roots = [find(i) for i in range(n)]
    counts = pd.Series(roots).value_counts()
    reps = sorted(set(roots))
    return pd.DataFrame(
        {
            "query_id": [hits.at[r, "query_id"] for r in reps],
            "rank": [int(hits.at[r, "rank"]) for r in reps],
            "id": [hits.at[r, "id"] for r in reps],
            "members": [int(counts[r]) for r in reps],
        }
    )


def collapse_hits(hits: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``hits`` has ``query_id, rank, id, content, score, embedding``; one row per group."""
    return hits.select("query_id", "rank", "id", "content", "score", "embedding").groupBy("query_id").applyInPandas(
        lambda pdf: _groups(pdf, threshold), OUTPUT
    )
