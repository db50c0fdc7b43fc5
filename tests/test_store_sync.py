"""The synced store against one batch load, one removal and one embedding run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from postlens.operators import integrity
from postlens.plans import deliveries, inputs
from postlens.plans.storing import active_embedder
from postlens.schema import ACTIVE_MODEL
from postlens.sources.tables import stream_table
from postlens.streaming import sync
from tests.conftest import scale

FIELDS = ["id", "link", "content", "date", "retweets", "favorites"]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_result_equals_a_batch_run(spark, tables, out_dir):
    root = scale(tables)
    got = {r.id: r for r in sync.stream_store_sync(spark, root, out_dir).collect()}
    loaded = deliveries.load_csv_delivery(spark, root)
    vectors = inputs.post_vectors(spark, root)
    posts, vectors = integrity.remove_posts(loaded, vectors, inputs.post_removals(spark, root))
    held = {r.post_id: (r.n, r.own) for r in vectors.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("embedding_model") == ACTIVE_MODEL).alias("own")).collect()}
    want = posts.select(*FIELDS).collect()
    assert got.keys() == {p.id for p in want} and len(want) == len(got)
    for p in want:
        n, own = held.get(p.id, (0, 0))
        assert tuple(got[p.id]) == (*p, n + (own == 0))


def test_any_order_of_arrival_and_a_rerun(spark, out_dir):
    """A removed id stays away whether its file comes before or after the removal; a bad file adds nothing."""
    header = "id,link,content,date,retweets,favorites,mentions,hashtags,geo\n"
    date = "2020-01-02 03:04:05"
    arrivals = [
        ("export_files", [("f1.csv", f"{header}1,l,one,{date},1,2,,,\n2,l,two,{date},1,2,,,\n")]),
        ("post_removals", [("2",), ("3",), ("2",)]),
        ("export_files", [("f2.csv", f"{header}2,l,two again,{date},1,2,,,\n3,l,three,{date},1,2,,,\n4,l,four,{date},,,,,\n")]),
        ("export_files", [("f3.csv", f"{header}5,l,five,no date,1,2,,,\n"), ("f4.csv", f"{header}1,l,other,{date},1,2,,,\n")]),
        ("post_removals", [("4",)]),
    ]
    columns = {"export_files": "file_path string, body string", "post_removals": "post_id string"}
    for name in columns:
        os.makedirs(f"{out_dir}/in/{name}.parquet")
    store = sync.SyncedStore(spark, f"{out_dir}/store")
    store.create_missing()
    embedder = active_embedder()

    def run():
        streams = (stream_table(spark, f"{out_dir}/in", name, spark.createDataFrame([], kind).schema) for name, kind in columns.items())
        sync.sync_store(store, *streams, embedder, f"{out_dir}/checkpoints")
        return sorted(r.id for r in store.posts().collect()), sorted(r.post_id for r in store.vectors().collect())

    seen = []
    for name, rows in arrivals:
        spark.createDataFrame(rows, columns[name]).coalesce(1).write.mode("append").parquet(f"{out_dir}/in/{name}.parquet")
        seen.append(run())
    assert seen == [(ids, ids) for ids in (["1", "2"], ["1"], ["1", "4"], ["1", "4"], ["1"])]
    assert run() == (["1"], ["1"])
    assert {r.id for r in store.posts_table.read().collect()} == {"1", "2", "4"}
    assert {r.unit for r in store.posts_table.commits().where("status = 'rejected'").collect()} == {"f3.csv"}
    posts, vectors = store.publish(f"{out_dir}/current")
    assert [r.content for r in posts.collect()] == ["one"] and vectors.count() == 1
