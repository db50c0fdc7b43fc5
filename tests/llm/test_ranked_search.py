"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from postlens.llm import jobs, ranked_search
from tests.conftest import scale
from tests.llm.rows import no_documents, odd_documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def plain_ranking(docs, queries, k):
    counts = [(i, Counter(plain_terms(text))) for i, text in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    for item, text in queries:
        found = []
        for i, held in counts:
            m, score = 75 + 25 * held.total() * n_docs // max(total, 1), 0
            for t in plain_terms(text):
                if tf := held[t]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                    score += w * (1_000_000_000 * tf // (1000 * tf + 12 * m))
            if score > 0:
                found.append((-score, i is not None, i or 0, i))
        for rank, (score, *_, i) in enumerate(sorted(found)[:k], 1):
            yield item, rank, i, -score


@pytest.mark.parametrize("query_bytes", [1 << 20, 900])
def test_ranking_equals_a_full_scan(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    rng = random.Random(8)
    texts = [prose(i % 60, rng.choice([1, 3, 20, 90, 700])) + " Straße ÉTÉ été 漢字" * (i % 3) for i in range(150)]
    docs = odd_documents(spark).select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    asked = [(i, " ".join(texts[i].split()[:12])) for i in range(9)] + [(20, "the The THE river3, the"), (21, None), (22, ""), (23, "nowhere!"), (24, "été"), (24, "ÉTÉ"), (None, "the of"), (25, texts[6]), (25, texts[6])]
    queries = spark.createDataFrame(asked, "item_id long, text string")
    got = ranked_search.ranked_documents(docs.repartition(5), queries, k=7).collect()
    want = plain_ranking([tuple(r) for r in docs.collect()], list(dict.fromkeys(asked)), 7)
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_job_on_whole_tables(spark):
    rows = lambda name: [tuple(r) for r in jobs.table(spark, scale("sf0.001"), name).select(name.replace("documents", "doc").replace("benchmark", "item") + "_id", "text").collect()]
    got = jobs.documents_for_benchmark(spark, scale("sf0.001")).collect()
    assert sorted(map(tuple, got)) == sorted(plain_ranking(rows("documents"), rows("benchmark"), 20))


def test_no_documents_or_queries(spark):
    some = odd_documents(spark)
    queries = some.select("doc_id", "text")
    assert ranked_search.ranked_documents(no_documents(spark), queries, query_col="doc_id").count() == 0
    assert ranked_search.ranked_documents(some, queries.limit(0), query_col="doc_id").count() == 0
