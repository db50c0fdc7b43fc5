"""Stored search tables: codes against exact search, and joins in place."""

from __future__ import annotations

import numpy as np
import pytest

from postlens.operators import product_codes
from postlens.plans import inputs
from postlens.plans.search_store import SearchStore
from tests.conftest import scale


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    found = SearchStore(spark, str(tmp_path_factory.mktemp("store") / "search"), buckets=4)
    found.write(inputs.posts(spark, scale("sf0.01")), inputs.post_vectors(spark, scale("sf0.01")))
    return found


def by_request(hits):
    found: dict[str, dict] = {}
    for r in hits.collect():
        found.setdefault(r.query_id, {})[r.id] = (r.rank, r.similarity)
    return found


def test_codes_find_what_exact_search_finds(spark, store):
    requests = inputs.search_requests(spark, scale("sf0.01"))
    exact, near = by_request(store.exact_hits(requests)), by_request(store.approximate_hits(requests))
    assert {q: len(h) for q, h in exact.items()} == {q: len(h) for q, h in near.items()}
    shares = [len(exact[q].keys() & near[q].keys()) / len(exact[q]) for q in exact]
    assert min(shares) >= 0.9 and np.mean(shares) >= 0.97
    assert all(near[q][i][1] == exact[q][i][1] for q in exact for i in exact[q].keys() & near[q].keys())
    assert all(sorted(rank for rank, _ in h.values()) == list(range(1, len(h) + 1)) for h in near.values())


def test_code_scores_are_close_to_cosines():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 20))
    vectors = centres[rng.integers(0, 40, 3000)] + 0.2 * rng.normal(size=(3000, 20))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    book = product_codes.learn_codebook(vectors)
    codes, tables = book.encode(vectors), book.tables(vectors[:5])
    scores = sum(table[:, part].T for table, part in zip(tables, codes.T, strict=True))
    assert np.abs(scores - vectors @ vectors[:5].T).mean() < 0.05
