"""Result documents, embedding jobs, bootstrap and citation checks against plain-Python versions."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from postlens.operators import embedding
from postlens.operators.embedding import HashingEmbedder, embed_column
from postlens.operators.posts import posts_from_records
from postlens.plans import answering, exporting, inputs, lookups, storing, upkeep
from tests.conftest import scale
from tests.helpers import duck


def clean(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.ndarray):
        return [clean(x) for x in v.tolist()]
    if isinstance(v, list):
        return [clean(x) for x in v]
    return v


LOOKUP_KEYS = ["id", "link", "content", "date", "retweets", "favorites", "engagement", "mentions", "hashtags", "geo"]
HIT_KEYS = ["id", "link", "content", "date", "retweets", "favorites", "similarity"]


def test_lookup_documents(spark, out_dir):
    root = scale("odd")
    docs = {r.batch_id: json.loads(r.json) for r in exporting.export_lookup_json(spark, root, out=out_dir).collect()}
    results = duck(root, lookups.LOOKUP_BATCH_RESULTS_SQL)
    pages = duck(root, lookups.LOOKUP_BATCH_PAGES_SQL)
    want = {}
    for batch, group in results.sort_values(["batch_id", "op_index"]).groupby("batch_id"):
        items = []
        for r in group.itertuples():
            if r.operation == "count":
                rows = []
            elif r.operation == "aggregate":
                rows = [{"row_count": int(r.row_count), "avg_retweets": r.avg_retweets, "avg_favorites": r.avg_favorites,
                         "sum_retweets": int(r.sum_retweets), "sum_favorites": int(r.sum_favorites)}]
            else:
                page = pages[(pages.batch_id == batch) & (pages.op_index == r.op_index)].sort_values("position")
                rows = [{k: clean(getattr(p, k)) for k in LOOKUP_KEYS} for p in page.itertuples()]
            items.append({"operation": r.operation, "rows": rows, "row_count": int(r.row_count)})
        want[batch] = {"results": items}
    assert docs == want


def test_hashing_embedder_is_deterministic_and_batch_free(spark):
    emb = HashingEmbedder("m", 16)
    # Made-up texts, one of them repeated and one empty.
    texts = ["Trade deal today", "", "trade DEAL today!", "border wall", "Trade deal today"]
    alone = np.vstack([emb.embed([t]) for t in texts])
    together = emb.embed(texts)
    assert np.allclose(alone, together)
    assert np.allclose(together[0], together[2]) and np.allclose(together[0], together[4])
    assert not together[1].any()
    df = spark.createDataFrame([(t,) for t in texts], "t string").repartition(3)
    via_spark = {r.t: np.asarray(r.v) for r in df.select("t", embed_column(F.col("t"), emb, batch_size=2).alias("v")).collect()}
    for t, v in zip(texts, together):
        assert np.allclose(via_spark[t], v, atol=1e-6)


def test_embed_pending_posts_adds_each_pending_post_once(spark, out_dir):
    root = scale("sf0.01")
    added = storing.embed_pending_posts(spark, root, out=out_dir).toPandas()
    pending = upkeep.pending_embeddings(spark, root).toPandas()
    assert sorted(added.post_id) == sorted(pending.id)
    merged = added.merge(pending, left_on="post_id", right_on="id")
    assert (merged.embedded_text == merged.content).all()
    assert (added.embedding_model == "all-MiniLM-L6-v2").all()
    assert (added.embedding.map(len) == 384).all()


def test_query_vectors_match_post_vectors_for_equal_text(spark):
    root = scale("sf0.01")
    got = storing.embed_search_queries(spark, root).toPandas()
    requests = inputs.search_requests(spark, root).toPandas()
    assert sorted(got.query_id) == sorted(requests[requests["query"] != ""].query_id)
    dims = {"all-MiniLM-L6-v2": 384, "hashing-v1-64": 64}
    for r in got.itertuples():
        assert len(r.query_embedding) == dims[r.embedding_model]
        text = requests.set_index("query_id").loc[r.query_id, "query"]
        assert np.allclose(r.query_embedding, HashingEmbedder(r.embedding_model, dims[r.embedding_model]).embed([text])[0])


def test_bootstrap_runs_twice(spark, out_dir):
    root = scale("sf0.001")
    got = sorted(tuple(r) for r in storing.bootstrap_post_store(spark, root, out=out_dir).collect())
    n = inputs.posts(spark, root).count()
    assert got == [(1, n, n), (2, 0, 0)]


def test_citation_checks(spark):
    root = scale("sf0.01")
    posts = {r.id: r for r in inputs.posts(spark, root).collect()}
    cites = answering.answer_citations(spark, root).collect()
    checks = {(r.reply_id, r.position): r for r in answering.verify_answer_citations(spark, root).collect()}
    assert len(checks) == len(cites)
    for c in cites:
        p = posts.get(c.id)
        want = (
            p is not None,
            p is not None and p.content == c.content,
            p is not None and p.retweets is not None and p.favorites is not None
            and p.retweets == c.retweets and p.favorites == c.favorites,
        )
        got = checks[(c.reply_id, c.position)]
        assert (got.found, got.content_matches, got.counts_match) == want


def test_embedding_commits_follow_the_pending_rows(spark, out_dir):
    from postlens.plans.store import PostStore

    posts = posts_from_records(inputs.export_records(spark, scale("sf0.001")))
    store = PostStore(spark, out_dir, source_posts=posts)
    store.create_missing()
    total = posts.count()
    embedder = HashingEmbedder("hashed", 16)
    first = store.embed_pending(embedder, rows_per_commit=total // 3, max_commits=1)
    rest = store.embed_pending(embedder, rows_per_commit=total)
    assert len(first) == len(rest) == 1
    ids = [r[0] for r in store.vectors().select("post_id").collect()]
    assert len(ids) == len(set(ids)) == total


def test_vectors_stay_compact_until_they_are_written():
    vectors = embedding.embedded(["one two", "", "three"], embedding.HashingEmbedder("m", 16), 2)
    assert len(vectors) == 3 and all(v.nbytes == 4 * 16 for v in vectors)
