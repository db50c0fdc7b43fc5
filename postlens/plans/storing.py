"""Jobs that write: the export load and its restart, quarantine, year layout,
embedding and bootstrap. Each writes under a folder it is given, or a fresh
folder in the shared checkpoint location, and returns what it wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import new_run_dir
from postlens.operators.embedding import HashingEmbedder, default_embedders, embed_column
from postlens.operators.posts import bad_records
from postlens.plans import inputs
from postlens.plans.store import PostStore
from postlens.plans.tables import read_back, write_table
from postlens.schema import ACTIVE_DIMENSION, ACTIVE_MODEL, POST_COLUMNS, VECTOR_COLUMNS


def active_embedder() -> HashingEmbedder:
    """The embedder used for the active model when no model files are configured."""
    return HashingEmbedder(ACTIVE_MODEL, ACTIVE_DIMENSION)


def load_post_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load all export records into a posts table, then load again (adding nothing); return the table."""
    store = PostStore(spark, out or new_run_dir(spark, "load_post_exports"))
    store.create_missing()
    records = inputs.export_records(spark, root)
    store.load_exports(records)
    store.load_exports(records)
    return store.posts()


def resume_post_load(spark: SparkSession, root: str, out: str | None = None, files_per_batch: int = 3) -> DataFrame:
    """Load exports with a stop after each batch and one stop half way through a batch, restarting
    each time; the table read at the end equals one uninterrupted load.

    The first batch has ``files_per_batch`` files and each later one twice as many as the one before.
    A restart looks through all records and stored ids, so this keeps the work in step with the input.
    """
    store = PostStore(spark, out or new_run_dir(spark, "resume_post_load"))
    store.create_missing()
    records = inputs.export_records(spark, root)
    # A stop after writing a batch's data but before its commit.
    store.load_exports(records, files_per_batch=files_per_batch, max_batches=1, stop_before_commit=True)
    while not store.pending_files(records).isEmpty():
        store.load_exports(records, files_per_batch=files_per_batch, max_batches=1)
        files_per_batch *= 2
    return store.posts()


def quarantine_bad_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every export record that fails typing, with the failing field, to a quarantine table."""
    out = out or new_run_dir(spark, "quarantine_bad_records")
    write_table(bad_records(inputs.export_records(spark, root)), out, sort_by=["src_file", "row_no"])
    return read_back(spark, out, ["src_file", "row_no", "id", "reason"])


def partition_posts_by_year(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write posts partitioned by UTC year, sorted by date inside each year; return them read back."""
    out = out or new_run_dir(spark, "partition_posts_by_year")
    posts = inputs.posts(spark, root).withColumn("year", F.year("date"))
    # Range partitioning on (year, date) spreads a busy year over several tasks
    # and leaves each file sorted by date, so row-group statistics prune too.
    laid_out = posts.repartitionByRange("year", "date").sortWithinPartitions("year", "date")
    laid_out.write.mode("overwrite").partitionBy("year").parquet(out)
    return read_back(spark, out, [*POST_COLUMNS, F.col("year").cast("int").alias("year")])


def read_posts_in_range(spark: SparkSession, path: str, date_from: str | None, date_to: str | None) -> DataFrame:
    """Read a year-partitioned posts table for ``date_from <= date < date_to``, touching only
    the years the range overlaps."""
    cond = F.lit(True)
    if date_from:
        cond = cond & (F.col("date") >= F.lit(date_from).try_cast("timestamp"))
    if date_to:
        cond = cond & (F.col("date") < F.lit(date_to).try_cast("timestamp"))
    return read_overlapping_years(spark, path, date_from, date_to).where(cond)


def read_overlapping_years(spark: SparkSession, path: str, date_from: str | None, date_to: str | None) -> DataFrame:
    """All posts of the years that ``date_from <= date < date_to`` overlaps, by a partition filter."""
    cond = F.lit(True)
    if date_from:
        cond = cond & (F.col("year") >= F.year(F.lit(date_from).try_cast("timestamp")))
    if date_to:
        last = F.lit(date_to).try_cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND")
        cond = cond & (F.col("year") <= F.year(last))
    return spark.read.parquet(path).where(cond)


def year_range_read(
    spark: SparkSession, root: str, date_from: str = "2015-07-01", date_to: str = "2017-01-01", out: str | None = None
) -> DataFrame:
    """Posts of a date range read from the year layout, each with the years whose files the read opened."""
    out = out or new_run_dir(spark, "year_range_read")
    partition_posts_by_year(spark, root, out)
    opened = read_overlapping_years(spark, out, date_from, date_to)
    year = F.regexp_extract("_metadata.file_path", r"/year=([0-9]+)/[^/]*$", 1).cast("int")
    years = opened.select(F.array_sort(F.collect_set(year))).scalar()
    return read_posts_in_range(spark, out, date_from, date_to).select("id", "date", years.alias("years_read"))


def embed_pending_posts(spark: SparkSession, root: str, out: str | None = None, embedder=None) -> DataFrame:
    """Embed every post lacking an active-model vector, append the vectors in committed buckets,
    run again (adding nothing) and return the rows added."""
    embedder = embedder or active_embedder()
    store = PostStore(
        spark,
        out or new_run_dir(spark, "embed_pending_posts"),
        base_vectors=inputs.post_vectors(spark, root),
        source_posts=inputs.posts(spark, root),
    )
    store.create_missing()
    keys = store.embed_pending(embedder)
    keys += store.embed_pending(embedder)
    return store.vectors_of(keys).select(*VECTOR_COLUMNS)


def embed_search_queries(spark: SparkSession, root: str, embedders: dict | None = None) -> DataFrame:
    """Embed each non-empty search query with the model the request names."""
    models = inputs.embedding_models(spark, root)
    listed = [(r["embedding_model"], r["dimension"]) for r in models.select("embedding_model", "dimension").collect()]
    embedders = embedders or default_embedders(listed)
    requests = inputs.search_requests(spark, root).where(F.col("query") != "")
    parts = []
    for name, embedder in sorted(embedders.items()):
        rows = requests.where(F.col("embedding_model") == name)
        parts.append(rows.select(
            "query_id", "embedding_model", embed_column(F.col("query"), embedder).alias("query_embedding")
        ))
    if not parts:
        return requests.limit(0).select("query_id", "embedding_model", "query_embedding")
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out


def bootstrap_post_store(spark: SparkSession, root: str, out: str | None = None, embedder=None) -> DataFrame:
    """Create the store if missing, load exports when posts is empty, embed what lacks a vector;
    run twice and report what each run added."""
    embedder = embedder or active_embedder()
    store = PostStore(spark, out or new_run_dir(spark, "bootstrap_post_store"))
    records = inputs.export_records(spark, root)
    report = []
    for run in (1, 2):
        store.create_missing()
        posts_added = 0
        if store.posts().isEmpty():
            posts_added = store.load_exports(records)
        keys = store.embed_pending(embedder)
        vectors_added = store.vectors_of(keys).count()
        report.append((run, posts_added, vectors_added))
    return spark.createDataFrame(report, "run int, posts_added bigint, vectors_added bigint")
