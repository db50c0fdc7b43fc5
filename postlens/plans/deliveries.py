"""Jobs over deliveries of raw CSV files, and over the store they keep up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import new_run_dir
from postlens.operators import integrity, lookup, search, text_index
from postlens.plans import inputs
from postlens.plans.store import PostStore
from postlens.plans.tables import read_back, write_table
from postlens.schema import POST_COLUMNS, VECTOR_COLUMNS
from postlens.sources.csv_exports import parse_csv_files, read_records_csv, write_records_csv


def delivered_records(spark: SparkSession, root: str) -> DataFrame:
    """The records of all delivered CSV files, each file bound by its own header."""
    return parse_csv_files(inputs.export_files(spark, root), "file_path", "body")


def export_csv_round_trip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the delivered CSV files, write their records as CSV again and return what that reads back."""
    out = out or new_run_dir(spark, "export_csv_round_trip")
    write_records_csv(delivered_records(spark, root), out)
    return read_records_csv(spark, out)


def load_csv_delivery(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load all exports, then the delivered CSV files; return the posts table.

    The delivery adds ids that the table lacks and changes no stored post. Files
    with a bad record add nothing and are recorded as rejected. Loading the same
    files again adds nothing.
    """
    out = out or new_run_dir(spark, "load_csv_delivery")
    store = PostStore(spark, out)
    store.create_missing()
    store.load_exports(inputs.export_records(spark, root))
    # A load looks through its records several times; the files are taken apart only once.
    write_table(delivered_records(spark, root), f"{out}/delivered")
    records = spark.read.parquet(f"{out}/delivered")
    for _ in range(2):
        store.load_exports(records, required=("id", "link", "content"))
    return store.posts()


def serve_requests_from_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store posts and vectors after a delivery and removals, and answer all requests from these tables.

    One row per lookup and search request with the number of rows and the ids it
    returns, in order; ``ids`` is empty where no posts are returned.
    """
    out = out or new_run_dir(spark, "serve_requests_from_store")
    loaded = load_csv_delivery(spark, root, f"{out}/load")
    posts, vectors = integrity.remove_posts(loaded, inputs.post_vectors(spark, root), inputs.post_removals(spark, root))
    write_table(posts, f"{out}/posts", range_by=["date", "id"], sort_by=["date"])
    write_table(vectors, f"{out}/post_vectors", partition_by=["embedding_model"], sort_by=["post_id"])
    posts = read_back(spark, f"{out}/posts", POST_COLUMNS)
    vectors = read_back(spark, f"{out}/post_vectors", VECTOR_COLUMNS)

    def in_order(rows: DataFrame, keys: list[str], place: str) -> DataFrame:
        listed = F.array_sort(F.collect_list(F.struct(place, "id")))
        return rows.groupBy(*keys).agg(F.transform(listed, lambda r: r["id"]).alias("ids"))

    no_ids = F.array().cast("array<string>")
    lookups = inputs.lookup_requests(spark, root)
    pages = in_order(lookup.batch_pages(lookups, posts), ["batch_id", "op_index"], "position")
    looked_up = lookup.batch_results(lookups, posts).join(pages, ["batch_id", "op_index"], "left").select(
        F.lit("lookup").alias("tool"),
        F.col("batch_id").alias("request_id"),
        F.col("op_index").cast("int").alias("op_index"),
        "row_count",
        F.coalesce("ids", no_ids).alias("ids"),
    )
    searches = inputs.search_requests(spark, root)
    hits = in_order(search.search_hits(searches, posts, vectors), ["query_id"], "rank")
    found = searches.select("query_id").join(hits, "query_id", "left").select(
        F.lit("search").alias("tool"),
        F.col("query_id").alias("request_id"),
        F.lit(0).alias("op_index"),
        F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("ids", no_ids).alias("ids"),
    )
    return looked_up.unionByName(found)


def index_entries(posts: DataFrame) -> DataFrame:
    """``(kind, key, id)`` of the year layout, the tag index and the trigram index."""
    years = posts.select(F.lit("year").alias("kind"), F.date_format("date", "yyyy").alias("key"), "id")
    tags = text_index.tag_index(posts).select("kind", F.col("tag").alias("key"), "id")
    trigrams = text_index.trigram_index(posts).select(F.lit("trigram").alias("kind"), F.col("trigram").alias("key"), "id")
    return years.unionByName(tags).unionByName(trigrams)


def _write_index(entries: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write entries dealt out by key, sorted inside each file; a key with very many posts is spread over several files."""
    write_table(entries.hint("rebalance", "kind", "key"), path, partition_by=["kind"], sort_by=["kind", "key"], mode=mode)


def refresh_indexes(spark: SparkSession, index: str, posts: DataFrame, out: str) -> DataFrame:
    """Write the index at ``index`` anew to ``out``, in step with ``posts``.

    Entries of posts that are gone leave, and the others stay in the order they are
    stored in; only posts that the index does not know are taken apart. Every post has
    a year entry, which tells the known ones.
    """
    stored = spark.read.parquet(index)
    known = stored.where("kind = 'year'").select("id")
    # Both are small beside the index, and written so that Spark knows their size.
    write_table(known.join(posts.select("id"), "id", "left_anti"), f"{out}-gone")
    write_table(posts.join(known, "id", "left_anti"), f"{out}-new")
    kept = stored.join(spark.read.parquet(f"{out}-gone"), "id", "left_anti")
    write_table(kept, out, partition_by=["kind"], sort_by=["kind", "key"])
    _write_index(index_entries(spark.read.parquet(f"{out}-new")), out, mode="append")
    return spark.read.parquet(out)


def refresh_post_indexes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Index the exported posts, bring the index in step with a delivery and removals, and count posts per key."""
    out = out or new_run_dir(spark, "refresh_post_indexes")
    loaded = load_csv_delivery(spark, root, f"{out}/load")
    write_table(inputs.posts(spark, root), f"{out}/exported")
    _write_index(index_entries(spark.read.parquet(f"{out}/exported")), f"{out}/index-1")
    gone = inputs.post_removals(spark, root).select(F.col("post_id").alias("id"))
    entries = refresh_indexes(spark, f"{out}/index-1", loaded.join(gone, "id", "left_anti"), f"{out}/index-2")
    return entries.groupBy("kind", "key").agg(F.count("*").alias("posts"))
