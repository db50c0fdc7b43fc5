"""Streaming jobs. Each reads its input table as a stream of files, keeps a
checkpoint under its output folder and returns the output table read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.config import new_run_dir, prepare_session
from postlens.operators import answers, integrity, lookup, search
from postlens.operators.embedding import embed_column
from postlens.operators.posts import bad_records
from postlens.plans import inputs
from postlens.plans.ledger import COMMIT_SCHEMA, LedgerTable, path_exists
from postlens.plans.storing import active_embedder
from postlens.plans.store import PostStore
from postlens.plans.tables import write_table
from postlens.schema import POST_COLUMNS, VECTOR_COLUMNS
from postlens.sources.tables import stream_table
from postlens.streaming.runner import epoch_key, run_until_idle, write_once

ANSWERS = T.StructType(
    [
        T.StructField("reply_id", T.StringType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("answer", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("cited", T.IntegerType()),
        T.StructField("display", T.StringType()),
    ]
)

LOOKUP_RESULTS = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("op_index", T.IntegerType()),
        T.StructField("operation", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("avg_retweets", T.DoubleType()),
        T.StructField("avg_favorites", T.DoubleType()),
        T.StructField("sum_retweets", T.LongType()),
        T.StructField("sum_favorites", T.LongType()),
    ]
)

HITS = T.StructType(
    [
        T.StructField("query_id", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("retweets", T.IntegerType()),
        T.StructField("favorites", T.IntegerType()),
        T.StructField("similarity", T.DoubleType()),
    ]
)


def _fixed_table(spark: SparkSession, df: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Write a table that stays fixed while requests stream, and read it back, so micro-batches
    never recompute it."""
    write_table(df, path)
    return spark.read.parquet(path).select(*columns)


# --- answers ---------------------------------------------------------------


def stream_answers(spark: SparkSession, replies: DataFrame, out: str) -> DataFrame:
    """Validate replies as they arrive; valid answers and invalid replies go to separate tables."""
    valid = LedgerTable(spark, f"{out}/answers", ANSWERS)
    invalid = LedgerTable(spark, f"{out}/invalid_replies", ANSWERS)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        checked = answers.validate_answers(batch).persist()
        write_once(valid, epoch_id, checked.where(F.col("valid")))
        write_once(invalid, epoch_id, checked.where(~F.col("valid")))
        checked.unpersist()

    run_until_idle(replies, handle, f"{out}/_checkpoint")
    return valid.read().unionByName(invalid.read())


def stream_agent_answers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate model replies continuously; run, restart, and return everything written."""
    prepare_session(spark)
    out = out or new_run_dir(spark, "stream_agent_answers")
    schema = inputs.agent_replies(spark, root).schema
    stream_answers(spark, stream_table(spark, root, "agent_replies", schema), out)
    return stream_answers(spark, stream_table(spark, root, "agent_replies", schema), out)


# --- lookups and searches ------------------------------------------------------


def stream_lookups(spark: SparkSession, requests: DataFrame, posts: DataFrame, out: str) -> DataFrame:
    table = LedgerTable(spark, f"{out}/results", LOOKUP_RESULTS)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_once(table, epoch_id, lookup.batch_results(batch, posts))

    run_until_idle(requests, handle, f"{out}/_checkpoint")
    return table.read()


def stream_lookup_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Answer lookup requests as they arrive, against posts loaded once."""
    prepare_session(spark)
    out = out or new_run_dir(spark, "stream_lookup_requests")
    posts = _fixed_table(spark, inputs.posts(spark, root), f"{out}/posts", POST_COLUMNS)
    schema = inputs.lookup_requests(spark, root).schema
    stream_lookups(spark, stream_table(spark, root, "lookup_requests", schema), posts, out)
    return stream_lookups(spark, stream_table(spark, root, "lookup_requests", schema), posts, out)


def stream_searches(spark: SparkSession, requests: DataFrame, posts: DataFrame, vectors: DataFrame, out: str) -> DataFrame:
    """Answer search requests as they arrive.

    Posts and vectors are fixed while requests stream, so they are joined on
    id once and written; each micro-batch then only broadcasts its requests
    against that table and shuffles narrow (request, post, score) rows.
    """
    table = LedgerTable(spark, f"{out}/hits", HITS)
    joined_path = f"{out}/posts_with_vectors"
    if not path_exists(spark, f"{joined_path}/_SUCCESS"):
        write_table(search.posts_with_vectors(posts, vectors), joined_path, partition_by=["embedding_model"])
    joined = spark.read.parquet(joined_path)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_once(table, epoch_id, search.search_hits(batch, posts, vectors, joined=joined))

    run_until_idle(requests, handle, f"{out}/_checkpoint")
    return table.read()


def stream_search_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Answer search requests as they arrive, against posts and vectors that stay fixed."""
    prepare_session(spark)
    out = out or new_run_dir(spark, "stream_search_requests")
    posts = _fixed_table(spark, inputs.posts(spark, root), f"{out}/posts", POST_COLUMNS)
    vectors = inputs.post_vectors(spark, root)
    schema = inputs.search_requests(spark, root).schema
    stream_searches(spark, stream_table(spark, root, "search_requests", schema), posts, vectors, out)
    return stream_searches(spark, stream_table(spark, root, "search_requests", schema), posts, vectors, out)


# --- loading exports -------------------------------------------------------------


def stream_exports(spark: SparkSession, records: DataFrame, store: PostStore, out: str) -> DataFrame:
    """Load export files as they arrive with the batch rules; bad records go to a quarantine table."""
    quarantine = LedgerTable(
        spark, f"{out}/quarantine",
        T.StructType([T.StructField(n, t) for n, t in
                      [("src_file", T.StringType()), ("row_no", T.LongType()), ("id", T.StringType()), ("reason", T.StringType())]]),
    )

    def handle(batch: DataFrame, epoch_id: int) -> None:
        held = batch.persist()
        write_once(quarantine, epoch_id, bad_records(held))
        store.load_exports(held)
        held.unpersist()

    run_until_idle(records, handle, f"{out}/_checkpoint")
    return store.posts()


def stream_post_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load export records continuously; run, restart, and return the posts table."""
    prepare_session(spark)
    out = out or new_run_dir(spark, "stream_post_exports")
    store = PostStore(spark, f"{out}/store")
    store.create_missing()
    schema = inputs.export_records(spark, root).schema
    stream_exports(spark, stream_table(spark, root, "post_export", schema), store, out)
    return stream_exports(spark, stream_table(spark, root, "post_export", schema), store, out)


# --- embedding new posts ---------------------------------------------------------


def stream_embeddings(spark: SparkSession, posts_table: LedgerTable, store: PostStore, embedder, out: str) -> DataFrame:
    """Embed posts as their batches commit to ``posts_table``, once per post and model.

    The stream follows the posts table's commit log, so a batch of posts is
    seen exactly when it becomes visible; the vector table is checked for
    each post, so a replayed or repeated batch adds nothing.
    """
    commits = spark.readStream.schema(COMMIT_SCHEMA).parquet(posts_table.log_path)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        key = epoch_key(epoch_id)
        if store.vectors_table.is_committed(key):
            return
        keys = [r[0] for r in batch.select("batch").distinct().collect()]
        fresh = posts_table.read_batches(keys).select(*POST_COLUMNS)
        pending = integrity.pending_posts(fresh, store.vectors(), embedder.name)
        rows = pending.select(
            F.col("id").alias("post_id"),
            F.lit(embedder.name).alias("embedding_model"),
            F.col("content").alias("embedded_text"),
            embed_column(F.col("content"), embedder).alias("embedding"),
            F.current_timestamp().alias("created_at"),
        )
        store.vectors_table.write_batch(key, rows, sort_by=["post_id"])
        store.vectors_table.commit(key, [(key, "embedded", store.vectors_table.rows_in(key))])

    run_until_idle(commits, handle, f"{out}/_checkpoint")
    return store.vectors_table.read().select(*VECTOR_COLUMNS)


def stream_embed_new_posts(spark: SparkSession, root: str, out: str | None = None, embedder=None,
                           files_per_load: int = 4) -> DataFrame:
    """Fill a posts table from the exports in several loads, embedding after each load
    from where the stream stopped; return the vector rows added.

    The first load takes ``files_per_load`` files and each later one twice as many as the one before,
    since every load looks through all records and every restart through all vectors.
    """
    prepare_session(spark)
    embedder = embedder or active_embedder()
    out = out or new_run_dir(spark, "stream_embed_new_posts")
    posts_store = PostStore(spark, f"{out}/posts_store")
    posts_store.create_missing()
    vec_store = PostStore(spark, f"{out}/vector_store", base_vectors=inputs.post_vectors(spark, root))
    vec_store.create_missing()
    records = inputs.export_records(spark, root)
    result = stream_embeddings(spark, posts_store.posts_table, vec_store, embedder, out)
    while not posts_store.pending_files(records).isEmpty():
        posts_store.load_exports(records, files_per_batch=files_per_load, max_batches=1)
        result = stream_embeddings(spark, posts_store.posts_table, vec_store, embedder, out)
        files_per_load *= 2
    return result
