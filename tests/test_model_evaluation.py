"""Ranks of reposted originals against a comparison of all vectors."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postlens.operators import evaluation
from postlens.plans import evaluating
from tests.conftest import scale
from tests.helpers import assert_same


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_scores_equal_a_comparison_of_all_vectors(spark, tables):
    root = scale(tables)
    assert_same(evaluating.evaluate_search_models(spark, root), root, evaluating.EVALUATE_SEARCH_MODELS_SQL)


def test_quoted_text(spark):
    texts = {"RT @a: b\nc": "b\nc", "RT @a: ": None, "RT @a b: c": None, "rt @a: b": None, "RT @a:: b: c": "b: c", "x RT @a: b": None, "RT @a b: c": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", evaluation.quoted_text(F.col("t")).alias("q")).collect()
    assert {r.t: r.q for r in rows} == texts


def test_ranks_in_many_blocks(spark, monkeypatch, out_dir):
    monkeypatch.setattr(evaluation, "REPOSTS_IN_BLOCK", 1)
    monkeypatch.setattr(evaluation, "POSTS_IN_BLOCK", 2)
    long, echo = "y" * 250, ("RT @a: " * 40)[:207]
    posts = {"o": ("sea", [1.0, 0.0]), "o2": ("sea", [0.0, 1.0]), "r": ("RT @a: sea", [4.0, 1.0]), "n": ("sand", [5.0, 1.5]), "r2": ("RT @a: sea", [4.0, 1.0]),
             "cut": (long, [0.0, -1.0]), "r3": ("RT @b: " + "y" * 200, [0.0, -3.0]), "gone": ("RT @a: lost", [1.0, 1.0]),
             "echo": (echo, [-1.0, -1.0])}
    day = dt.datetime(2020, 1, 1)
    vectors = [(i, "m", e, day) for i, (_, e) in posts.items()] + [("o", "m", [-1.0, 0.0], day - dt.timedelta(1)), ("o", "m", [9.0], day + dt.timedelta(1))]
    models = spark.createDataFrame([("m", 2), ("unused", 3)], "embedding_model string, dimension int")
    latest = evaluation.latest_vectors(
        spark.createDataFrame(vectors, "post_id string, embedding_model string, embedding array<float>, created_at timestamp"), models
    )
    texts = spark.createDataFrame([(i, t) for i, (t, _) in posts.items()], "id string, content string")
    latest.write.parquet(f"{out_dir}/vectors")
    latest = spark.read.parquet(f"{out_dir}/vectors")
    evaluation.repost_tests(texts, latest).withColumn("test", F.xxhash64("embedding")).write.parquet(f"{out_dir}/tests")
    tests = spark.read.parquet(f"{out_dir}/tests")
    scores = {r.embedding_model: r[1:] for r in evaluation.model_scores(evaluation.original_ranks(tests, latest), models).collect()}
    # Nearer than "sea" to its two reposts are "sand" and the other repost.
    assert scores["m"] == (3, pytest.approx(1 / 3), 1.0, pytest.approx((1 + 1 / 3 + 1 / 3) / 3))
    assert scores["unused"] == (0, None, None, None)


def test_a_post_is_sent_once_for_many_reposts(spark):
    # Made-up vectors of 5,000 reposts and 40,000 posts.
    tests = spark.range(5_000).selectExpr("'m' AS embedding_model", "id AS test", "array(1.0F) AS embedding", "0.5D AS nearest")
    vectors = spark.range(40_000).selectExpr("'m' AS embedding_model", "string(id) AS id", "array(1.0F) AS embedding")
    sent, compared = evaluation.in_blocks(tests, vectors)
    assert compared.count() == 40_000 and sent.count() == 2 * 5_000
