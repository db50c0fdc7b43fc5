"""Streams fed file by file, stopped and restarted, end equal to their batch jobs."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from postlens.operators import answers, lookup
from postlens.operators.posts import posts_from_records
from postlens.plans import inputs
from postlens.plans.store import PostStore
from postlens.schema import EXPORT_RECORDS, POST_VECTORS
from postlens.streaming import jobs
from tests.conftest import scale


def split_into_files(source: str, key: str, folder: str, parts: int) -> list[str]:
    """Write the Parquet table ``source`` as ``parts`` files holding consecutive values of
    ``key``, keeping its schema; returns their paths in key order."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(source)
    keys = sorted(set(table.column(key).to_pylist()))
    size = -(-len(keys) // parts)
    chunks = [keys[i : i + size] for i in range(0, len(keys), size)]
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.filter(pc.is_in(table.column(key), value_set=pa.array(chunk))), path)
        paths.append(path)
    return paths


def stage(src: str, dst: str, files: list[str]) -> None:
    """Make ``files`` (already written under ``src``) visible in the stream folder ``dst``."""
    os.makedirs(dst, exist_ok=True)
    for f in files:
        os.link(f, os.path.join(dst, os.path.basename(f)))


def test_answers_stream_across_restarts(spark, out_dir):
    root = scale("sf0.01")
    files = split_into_files(f"{root}/agent_replies.parquet", "reply_id", f"{out_dir}/src", 5)
    schema = inputs.agent_replies(spark, root).schema
    live = f"{out_dir}/live"
    stage(f"{out_dir}/src", live, files[:2])
    jobs.stream_answers(spark, spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(live), f"{out_dir}/out")
    stage(f"{out_dir}/src", live, files[2:])
    got = jobs.stream_answers(
        spark, spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(live), f"{out_dir}/out"
    )
    want = answers.validate_answers(inputs.agent_replies(spark, root))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_lookup_stream_answers_each_request_once(spark, out_dir):
    root = scale("sf0.01")
    files = split_into_files(f"{root}/lookup_requests.parquet", "batch_id", f"{out_dir}/src", 3)
    schema = inputs.lookup_requests(spark, root).schema
    live = f"{out_dir}/live"
    posts = inputs.posts(spark, root).cache()
    stage(f"{out_dir}/src", live, files[:1])
    jobs.stream_lookups(spark, spark.readStream.schema(schema).parquet(live), posts, f"{out_dir}/out")
    stage(f"{out_dir}/src", live, files[1:])
    got = jobs.stream_lookups(spark, spark.readStream.schema(schema).parquet(live), posts, f"{out_dir}/out")
    want = lookup.batch_results(inputs.lookup_requests(spark, root), posts)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_export_stream_equals_batch_load(spark, out_dir):
    root = scale("odd")
    files = split_into_files(f"{root}/post_export.parquet", "src_file", f"{out_dir}/src", 6)
    live = f"{out_dir}/live"
    store = PostStore(spark, f"{out_dir}/store")
    store.create_missing()
    for start in range(0, len(files), 2):
        stage(f"{out_dir}/src", live, files[start : start + 2])
        stream = spark.readStream.schema(EXPORT_RECORDS).option("maxFilesPerTrigger", 1).parquet(live)
        got = jobs.stream_exports(spark, stream, store, f"{out_dir}/out")
    want = posts_from_records(inputs.export_records(spark, root))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_embed_stream_embeds_each_post_once(spark, out_dir):
    root = scale("sf0.001")
    got = jobs.stream_embed_new_posts(spark, root, out=out_dir, files_per_load=3).toPandas()
    from postlens.plans import upkeep

    pending = upkeep.pending_embeddings(spark, root).toPandas()
    assert sorted(got.post_id) == sorted(pending.id)
    assert got.post_id.is_unique
    assert (got.embedding.map(len) == 384).all()


def test_embed_stream_restarts_grow_slower_than_files(spark, out_dir):
    # Made-up records, one in each of 7 files, and no vectors yet.
    rec = [(f"f{f}.csv", 1, str(f), "u", f"t{f}", "2019-01-01 00:00:00", "1", "2", "", "", "") for f in range(7)]
    spark.createDataFrame(rec, EXPORT_RECORDS).write.parquet(f"{out_dir}/tables/post_export.parquet")
    spark.createDataFrame([], POST_VECTORS).write.parquet(f"{out_dir}/tables/post_vectors.parquet")
    got = jobs.stream_embed_new_posts(spark, f"{out_dir}/tables", out=f"{out_dir}/out", files_per_load=1)
    assert sorted(r["post_id"] for r in got.collect()) == [str(f) for f in range(7)]
    commits = PostStore(spark, f"{out_dir}/out/posts_store").posts_table.commits()
    assert [r["count"] for r in commits.groupBy("batch").count().orderBy("batch").collect()] == [1, 2, 4]
