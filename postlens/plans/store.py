"""The post store: a posts table and a vector table that jobs append to safely.

Posts are appended by export file. Files are taken in name order, in batches;
each batch adds only ids the table does not hold yet, and its commit records
every file it covered, loaded or rejected, and which of its rows were there. Rows
of a file that arrive later are loaded then. A stopped load restarts from the
first file not recorded, and a batch that stopped half way is overwritten by the
next one, so the table always equals one uninterrupted load.

Vectors are appended per model in hash buckets of post ids; each bucket is
one commit, so a failure keeps the buckets already written and a rerun embeds
only what is still pending.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.operators import integrity
from postlens.operators.embedding import embed_column
from postlens.operators.posts import file_summary, first_record_per_id, normalize_records
from postlens.plans.ledger import LedgerTable, delete_own_folder
from postlens.schema import POST_COLUMNS, POST_VECTORS, POSTS

# About so many rows are embedded per commit, read from so many staged files.
ROWS_PER_COMMIT = 500_000
FILES_PER_COMMIT = 32

STORED_POSTS = T.StructType(POSTS.fields + [T.StructField("src_file", T.StringType()), T.StructField("row_no", T.LongType())])


class PostStore:
    """Posts and post vectors under one root folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_vectors: DataFrame | None = None,
        source_posts: DataFrame | None = None,
    ):
        """``base_vectors`` is a read-only vector table the store's appends extend;
        ``source_posts``, when given, stands for the posts table (to embed posts
        held elsewhere without copying them)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.posts_table = LedgerTable(spark, f"{self.root}/posts", STORED_POSTS)
        self.vectors_table = LedgerTable(spark, f"{self.root}/post_vectors", POST_VECTORS, ["embedding_model"])
        self.base_vectors = base_vectors
        self.source_posts = source_posts

    # -- tables ------------------------------------------------------------

    def create_missing(self) -> list[str]:
        """Create the posts and vector tables if they are missing; returns the names created."""
        made = []
        if self.posts_table.create():
            made.append("posts")
        if self.vectors_table.create():
            made.append("post_vectors")
        return made

    def posts(self) -> DataFrame:
        if self.source_posts is not None:
            return self.source_posts.select(*POST_COLUMNS)
        return self.posts_table.read().select(*POST_COLUMNS)

    def vectors(self) -> DataFrame:
        """Stored vectors: any read-only base table plus the committed appends."""
        own = self.vectors_table.read()
        if self.base_vectors is None:
            return own
        return self.base_vectors.select(*own.columns).unionByName(own)

    # -- loading -------------------------------------------------------------

    def barred_ids(self, skip: str = "") -> DataFrame:
        """Ids that a load must not add: those stored, except by batch ``skip``."""
        return self.posts_table.read(skip=skip).select("id")

    def pending_files(self, records: DataFrame) -> DataFrame:
        """``src_file, part`` of export files with rows that no load has covered.

        ``part`` tells sets of row numbers apart, so a file that arrives in two
        parts is pending twice.
        """
        part = F.concat_ws("-", F.count(F.lit(1)), F.hex(F.bit_xor(F.xxhash64("row_no")))).alias("part")
        found = records.where(F.col("src_file").isNotNull()).groupBy("src_file").agg(part)
        done = self.posts_table.commits().select(F.col("unit").alias("src_file"), "part")
        return found.join(done, ["src_file", "part"], "left_anti")

    def load_exports(self, records: DataFrame, files_per_batch: int | None = None, max_batches: int | None = None,
                     stop_before_commit: bool = False, required: tuple[str, ...] = ()) -> int:
        """Append posts from export records; returns the number of posts added.

        A record that lacks a ``required`` field is bad, like one that fails typing.
        A bad record rejects all rows of its file at hand, and those that arrive later.

        Without ``files_per_batch`` all files form one batch. ``max_batches`` stops
        after that many batches, and ``stop_before_commit`` stops after writing a
        batch's data but before its commit; both exist to exercise restarts.
        """
        added = batches = 0
        while max_batches is None or batches < max_batches:
            rows = self._load_batch(records, files_per_batch, stop_before_commit, required)
            if rows is None:
                break
            added += rows
            batches += 1
            if files_per_batch is None:
                break
        return added

    def _load_batch(self, records: DataFrame, size: int | None, stop_before_commit: bool, required: tuple[str, ...]) -> int | None:
        """Load the first ``size`` pending files; returns the posts added, or None when nothing was committed."""
        files = self.pending_files(records)
        if size is not None:
            files = files.orderBy("src_file").limit(size)
        stage = f"{self.root}/_staging/load-{uuid.uuid4().hex[:12]}"
        files.write.parquet(stage)
        files = self.spark.read.schema("src_file string, part string").parquet(stage)
        try:
            if files.isEmpty():
                return None
            log = self.posts_table.commits()
            # One row per file of the batch: its verdict decides the whole file.
            scope = records.join(files, "src_file", "left_semi")
            refused = log.where("status = 'rejected'").select(F.col("unit").alias("src_file"), F.lit(True).alias("refused")).distinct()
            status = F.when(F.col("first_bad_row").isNull() & F.col("refused").isNull(), "loaded").otherwise("rejected")
            verdicts = file_summary(scope, required).join(files, "src_file").join(refused, "src_file", "left").select(
                "src_file", "part", status.alias("status")
            ).persist()
            # Batches are numbered, so one that was left half written is overwritten.
            done = log.where(F.col("batch").startswith("f")).select(F.count_distinct("batch")).first()[0]
            key = f"f{done:08d}"
            good = verdicts.where("status = 'loaded'")
            typed = normalize_records(scope.join(good, "src_file", "left_semi"))
            held = self.barred_ids(skip=key)
            fresh = first_record_per_id(typed).join(held, "id", "left_anti")
            stored = fresh.withColumn("raw_payload", F.lit("{}")).select(*[f.name for f in STORED_POSTS.fields])
            self.posts_table.write_batch(key, stored, sort_by=["date"])
            if stop_before_commit:
                return None
            counts = self.posts_table.read_batches([key]).groupBy("src_file").agg(F.count(F.lit(1)).alias("n"))
            units = verdicts.join(counts, "src_file", "left").select(
                F.col("src_file").alias("unit"), "status", F.coalesce("n", F.lit(0)).cast("long").alias("rows_added"), "part"
            )
            self.posts_table.commit_units(key, units)
            verdicts.unpersist()
            return self.posts_table.rows_in(key)
        finally:
            delete_own_folder(self.spark, stage)

    # -- embedding -----------------------------------------------------------

    def embed_pending(self, embedder, rows_per_commit: int = ROWS_PER_COMMIT, max_commits: int | None = None) -> list[str]:
        """Embed posts lacking a vector of ``embedder.name``; returns the committed batch keys.

        Pending posts are staged once in hash buckets of their id, as many as it
        takes for about ``rows_per_commit`` rows each. Every bucket is embedded and
        committed on its own, so a failure keeps the buckets already committed
        and a rerun embeds only what is pending.
        """
        run = uuid.uuid4().hex[:12]
        pending = integrity.pending_posts(self.posts(), self.vectors(), embedder.name)
        buckets = -(-pending.count() // rows_per_commit)
        if not buckets:
            return []
        stage = f"{self.root}/_staging/embed-{run}"
        spread = F.pmod(F.hash("id"), F.lit(FILES_PER_COMMIT))
        pending.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets))).repartition("bucket", spread).write.partitionBy(
            "bucket"
        ).parquet(stage)
        staged = self.spark.read.schema("id string, content string, bucket int").parquet(stage)
        keys = []
        for bucket in range(buckets if max_commits is None else min(buckets, max_commits)):
            vectors = staged.where(F.col("bucket") == bucket).select(
                F.col("id").alias("post_id"),
                F.lit(embedder.name).alias("embedding_model"),
                F.col("content").alias("embedded_text"),
                embed_column(F.col("content"), embedder).alias("embedding"),
                F.current_timestamp().alias("created_at"),
            )
            key = f"e{run}-{bucket}"
            self.vectors_table.write_batch(key, vectors, sort_by=["post_id"])
            self.vectors_table.commit(key, [(f"bucket-{bucket}", "embedded", self.vectors_table.rows_in(key))])
            keys.append(key)
        delete_own_folder(self.spark, stage)
        return keys

    def vectors_of(self, keys: list[str]) -> DataFrame:
        return self.vectors_table.read_batches(keys)
