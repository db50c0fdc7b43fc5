"""Stored daily totals, posts laid out for range reads, and the repair of stored vectors."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from postlens.plans import inputs, range_layout, repair, summaries
from postlens.plans.store import PostStore
from postlens.plans.storing import active_embedder
from postlens.schema import POSTS
from tests.conftest import scale


def plain_totals(posts) -> dict:
    """Totals per day, kind and tag, post by post."""
    totals = {}
    for p in posts:
        labels = {("all", "")} | {("mention", t) for t in p.mentions or []} | {("hashtag", t) for t in p.hashtags or []}
        for label in labels:
            row = totals.setdefault((p.date.date(), *label), [0] * 5)
            for i, more in enumerate([1, p.retweets is not None, p.favorites is not None, p.retweets or 0, p.favorites or 0]):
                row[i] += more
    return {key: tuple(row) for key, row in totals.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def summary(request, spark, tmp_path_factory):
    root = scale(request.param)
    return summaries.summaries_after_delivery(spark, root, str(tmp_path_factory.mktemp("summaries"))), root


def test_summaries_follow_added_and_removed_posts(spark, summary):
    kept, root = summary
    gone = {r.post_id for r in inputs.post_removals(spark, root).collect()}
    posts = [p for p in kept.store.posts().collect() if p.id not in gone]
    want = plain_totals(posts)
    assert {tuple(r[:3]): tuple(r[3:]) for r in kept.read().collect()} == want
    # A second run finds nothing to do.
    kept.remove(inputs.post_removals(spark, root).select(F.col("post_id").alias("id")))
    assert not kept.update()


@pytest.mark.parametrize(
    "bounds",
    [("2014-05-01 00:00:00", "2016-05-01 00:00:00"), ("2014-05-01 13:30:00", "2016-05-02 07:00:01"),
     ("2015-01-02 03:00:00", "2015-01-02 22:00:00"), ("2016-01-01 00:00:00", "2015-01-01 00:00:00")],
)
def test_range_totals_equal_a_count_of_posts(summary, bounds):
    kept, _ = summary
    low, high = map(datetime.fromisoformat, bounds)
    posts = [p for p in kept.posts().collect() if low <= p.date < high]
    tags = Counter(t for p in posts for t in set(p.hashtags or []))
    tag = tags.most_common(1)[0][0] if tags else "none"
    assert kept.range_totals(low, high).first().posts == len(posts)
    assert kept.range_totals(low, high, "hashtag", tag).first().posts == tags[tag]


def test_days_covered_in_full_read_no_posts(summary):
    kept, _ = summary
    files = kept.range_totals(datetime(2014, 1, 1), datetime(2016, 1, 1)).inputFiles()
    assert files and not any("/posts/" in f for f in files)


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_range_reads_find_all_posts_and_open_few(spark, tables):
    root = scale(tables)
    posts = inputs.posts(spark, root)
    want = posts.agg(
        F.count_if((F.col("date") >= "2016-07-01") & (F.col("date") < "2016-08-01")).alias("date"),
        F.count_if(F.col("retweets") >= 20000).alias("retweets"),
        F.count_if(F.col("favorites") >= 100000).alias("favorites"),
    ).first()
    stored = posts.count()
    for r in range_layout.selective_range_reads(spark, root).collect():
        assert (r.matches, r.rows_stored) == (want[r.filter_column], stored)
        assert r.matches <= r.rows_read <= stored
        assert tables == "odd" or r.rows_read <= stored / 2


def test_rare_counts_among_equal_ones_are_read_alone(spark, out_dir):
    day = datetime(2020, 1, 1, tzinfo=timezone.utc)
    rows = [(str(i), "l", "c", day, 5 if i % 100 == 0 else 0, None, None, None, None, "{}") for i in range(5000)]
    layout = range_layout.RangeLayout(spark, out_dir)
    layout.write(spark.createDataFrame(rows, POSTS))
    assert layout.read("retweets", F.lit(1)).count() == 50
    assert layout.opened("retweets", F.lit(1)).count() < 500
    assert layout.read("favorites", F.lit(0)).count() == 0


def test_repaired_vectors_are_sound_and_stay(spark, out_dir):
    root = scale("sf0.01")
    posts, vectors, embedder = inputs.posts(spark, root), inputs.post_vectors(spark, root), active_embedder()
    first = PostStore(spark, f"{out_dir}/first", source_posts=posts)
    first.create_missing()
    rows = {r.post_id: r for r in repair.repair_vectors(first, vectors, embedder).collect()}
    texts = {p.id: p.content for p in posts.collect()}
    assert {i: r.embedded_text for i, r in rows.items()} == texts
    own = [v for v in vectors.collect() if v.embedding_model == embedder.name]
    sound = {}
    for v in own:
        if texts.get(v.post_id) == v.embedded_text and len(v.embedding) == embedder.dimension:
            sound[v.post_id] = max(v.created_at, sound.get(v.post_id, v.created_at))
    known = {v.post_id for v in own}
    want = {i: "kept" if i in sound else "replaced" if i in known else "added" for i in texts}
    assert {i: r.outcome for i, r in rows.items()} == want and set(want.values()) == {"kept", "replaced", "added"}
    assert all(rows[i].created_at == at for i, at in sound.items())

    other = F.col("embedding_model") != embedder.name
    assert first.vectors().where(other).count() == vectors.where(other).count()
    second = PostStore(spark, f"{out_dir}/second", source_posts=posts)
    second.create_missing()
    again = {r.post_id: r for r in repair.repair_vectors(second, first.vectors(), embedder).collect()}
    assert {r.outcome for r in again.values()} == {"kept"}
    assert all(again[i].embedding == r.embedding and again[i].created_at == r.created_at for i, r in rows.items())


def test_job_reports_every_post(spark):
    root = scale("odd")
    assert repair.repair_vector_store(spark, root).count() == inputs.posts(spark, root).count()
