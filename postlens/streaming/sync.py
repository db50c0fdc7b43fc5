"""Keeping the searchable archive current: new files, new vectors and removals as they arrive.

Two streams feed one store. One brings CSV files, whose posts are loaded and embedded; the
other brings ids to remove. A removed id is written to a list of its own first, and readers
and loads heed that list from then on: the post and its vectors are gone at once, and no later
file brings the post back. The order in which files and removals meet thus doesn't matter.
The commit log of the posts names the files that were rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.config import new_run_dir, prepare_session
from postlens.plans import inputs
from postlens.plans.ledger import LedgerTable
from postlens.plans.store import PostStore
from postlens.plans.storing import active_embedder
from postlens.plans.tables import write_table
from postlens.sources.csv_exports import parse_csv_files
from postlens.sources.tables import stream_table
from postlens.streaming.runner import run_until_idle, write_once

REMOVED = T.StructType([T.StructField("id", T.StringType())])


class SyncedStore(PostStore):
    """A post store that forgets removed posts for good."""

    def __init__(self, spark: SparkSession, root: str, base_vectors: DataFrame | None = None):
        super().__init__(spark, root, base_vectors=base_vectors)
        self.removed_table = LedgerTable(spark, f"{self.root}/removed", REMOVED)

    def posts(self) -> DataFrame:
        return super().posts().join(self.removed_table.read(), "id", "left_anti")

    def vectors(self) -> DataFrame:
        gone = self.removed_table.read().withColumnRenamed("id", "post_id")
        held = super().vectors()
        return held.join(gone, "post_id", "left_anti").select(*held.columns)

    def barred_ids(self, skip: str = "") -> DataFrame:
        return super().barred_ids(skip).union(self.removed_table.read())

    def publish(self, out: str) -> tuple[DataFrame, DataFrame]:
        """Write posts and vectors as tables that hold nothing of removed posts, and read them back."""
        write_table(self.posts(), f"{out}/posts", range_by=["date", "id"], sort_by=["date"])
        write_table(self.vectors(), f"{out}/post_vectors", partition_by=["embedding_model"], sort_by=["post_id"])
        return self.spark.read.parquet(f"{out}/posts"), self.spark.read.parquet(f"{out}/post_vectors")


def sync_store(store: SyncedStore, files: DataFrame, removals: DataFrame, embedder, checkpoints: str) -> None:
    """Take in all files and removals that have arrived since the last call, then embed what lacks a vector.

    ``files`` (``file_path, body``) and ``removals`` (``post_id``) are streams. A call that was stopped anywhere is
    made good by the next one.
    """

    def remove(batch: DataFrame, epoch_id: int) -> None:
        write_once(store.removed_table, epoch_id, batch.select(F.col("post_id").alias("id")).where("id IS NOT NULL").distinct())

    def load(batch: DataFrame, epoch_id: int) -> None:
        held = parse_csv_files(batch, "file_path", "body").persist()
        store.load_exports(held, required=("id", "link", "content"))
        held.unpersist()

    run_until_idle(removals, remove, f"{checkpoints}/removals")
    run_until_idle(files, load, f"{checkpoints}/files")
    store.embed_pending(embedder)


def stream_store_sync(spark: SparkSession, root: str, out: str | None = None, embedder=None) -> DataFrame:
    """Load the exports, follow delivered files and removals, and return the posts with their number of vectors."""
    prepare_session(spark)
    out = out or new_run_dir(spark, "stream_store_sync")
    store = SyncedStore(spark, f"{out}/store", base_vectors=inputs.post_vectors(spark, root))
    store.create_missing()
    store.load_exports(inputs.export_records(spark, root))
    tables = {"export_files": inputs.export_files(spark, root), "post_removals": inputs.post_removals(spark, root)}
    files, removals = (stream_table(spark, root, name, table.schema) for name, table in tables.items())
    sync_store(store, files, removals, embedder or active_embedder(), f"{out}/_checkpoints")
    posts, vectors = store.publish(f"{out}/current")
    counts = vectors.groupBy(F.col("post_id").alias("id")).agg(F.count(F.lit(1)).alias("vectors"))
    return posts.join(counts, "id", "left").select(
        "id", "link", "content", "date", "retweets", "favorites", F.coalesce("vectors", F.lit(0).cast("long")).alias("vectors")
    )
