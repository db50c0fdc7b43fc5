"""Daily counts and engagement sums, stored per day and tag and kept in step with the posts.

Every change to the posts adds one small batch to the stored summaries: posts that
a load added count up, posts that were removed count down. Counts of a date range
come from these rows, and posts are read only for days that the range covers in part.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.config import new_run_dir
from postlens.plans import inputs
from postlens.plans.deliveries import delivered_records
from postlens.plans.ledger import LedgerTable
from postlens.plans.store import PostStore
from postlens.schema import POSTS

KEYS = ["day", "kind", "tag"]
MEASURES = ["posts", "known_retweets", "known_favorites", "sum_retweets", "sum_favorites"]
SUMMARY = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("kind", T.StringType()), T.StructField("tag", T.StringType())]
    + [T.StructField(name, T.LongType()) for name in MEASURES]
)
COUNTED = ["id", "date", "retweets", "favorites", "mentions", "hashtags"]


def daily_totals(posts: DataFrame) -> DataFrame:
    """One row per UTC day, kind and tag: kind ``all`` with an empty tag, ``mention`` or ``hashtag``.

    A tag that a post repeats counts once.
    """

    def label(kind: str, tag: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), tag.alias("tag"))

    def tags(kind: str, column: str) -> Column:
        present = F.coalesce(F.array_distinct(column), F.array().cast("array<string>"))
        return F.transform(present, lambda tag: label(kind, tag))

    labels = F.concat(F.array(label("all", F.lit(""))), tags("mention", "mentions"), tags("hashtag", "hashtags"))
    rows = posts.select(F.to_date("date").alias("day"), "retweets", "favorites", F.explode(labels).alias("label"))
    return rows.groupBy("day", F.col("label.kind").alias("kind"), F.col("label.tag").alias("tag")).agg(
        F.count("*").alias("posts"),
        *[F.count(c).alias(f"known_{c}") for c in ("retweets", "favorites")],
        *[F.coalesce(F.sum(c), F.lit(0)).alias(f"sum_{c}") for c in ("retweets", "favorites")],
    )


class DailySummaries:
    """Stored daily totals of a post store, and the posts removed from it."""

    def __init__(self, store: PostStore, root: str):
        self.spark = store.spark
        self.store = store
        self.changes = LedgerTable(self.spark, f"{root}/changes", SUMMARY)
        self.removed = LedgerTable(self.spark, f"{root}/removed", T.StructType([POSTS[c] for c in COUNTED]))
        self.changes.create()
        self.removed.create()

    def posts(self) -> DataFrame:
        """The stored posts without the removed ones."""
        return self.store.posts().join(self.removed.read().select("id"), "id", "left_anti")

    def remove(self, ids: DataFrame) -> None:
        """Take out the posts named in column ``id``; unknown, repeated and already removed ids change nothing.

        A removed post stays removed when a later delivery brings it again.
        """
        gone = self.posts().select(*COUNTED).join(ids.select("id"), "id", "left_semi")
        key = self._next_key(self.removed, "removed")
        self.removed.write_batch(key, gone)
        rows = self.removed.rows_in(key)
        if rows:
            self.removed.commit(key, [(None, "removed", rows)])

    def update(self) -> bool:
        """Count every batch of added or removed posts not counted so far; False if there was none."""
        done = {r.unit for r in self.changes.commits().select("unit").collect()}
        parts, units = [], []
        for table, sign in ((self.store.posts_table, 1), (self.removed, -1)):
            keys = [r.batch for r in table.commits().select("batch").distinct().collect() if r.batch not in done]
            if keys:
                totals = daily_totals(table.read_batches(keys))
                parts.append(totals.select(*KEYS, *[(F.col(m) * sign).alias(m) for m in MEASURES]))
                units += [(key, "counted", 0) for key in keys]
        if not parts:
            return False
        key = self._next_key(self.changes, "change")
        change = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        self.changes.write_batch(key, change.repartitionByRange("day"), sort_by=KEYS)
        self.changes.commit(key, units)
        return True

    def read(self) -> DataFrame:
        """Current totals of every day, kind and tag that still has posts."""
        totals = self.changes.read().groupBy(*KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES])
        return totals.where(F.col("posts") > 0)

    def range_totals(self, date_from: datetime, date_to: datetime, kind: str = "all", tag: str = "") -> DataFrame:
        """One row of totals for ``date_from <= date < date_to`` (UTC), of all posts or of those with one tag."""
        first = datetime.combine(date_from.date(), time()) + timedelta(days=date_from.time() != time())
        last = datetime.combine(date_to.date(), time())
        parts = []
        if first < last:
            parts.append(self.changes.read().where((F.col("day") >= first.date()) & (F.col("day") < last.date())))
        edges = [(date_from, first), (last, date_to)] if first <= last else [(date_from, date_to)]
        for start, end in edges:
            if start < end:
                in_part = F.col("date").between(_utc(start), _utc(end - timedelta(microseconds=1)))
                parts.append(daily_totals(self.posts().where(in_part)))
        rows = self.spark.createDataFrame([], SUMMARY)
        for part in parts:
            rows = rows.unionByName(part)
        wanted = rows.where((F.col("kind") == kind) & (F.col("tag") == tag))
        return wanted.agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES])

    @staticmethod
    def _next_key(table: LedgerTable, name: str) -> str:
        """Batches are numbered, so that one left half written is overwritten."""
        return f"{name}-{table.commits().select('batch').distinct().count():08d}"


def _utc(moment: datetime) -> Column:
    return F.lit(f"{moment.isoformat(sep=' ')}+00:00").cast("timestamp")


def summaries_after_delivery(spark: SparkSession, root: str, out: str) -> DailySummaries:
    """Store the summaries of the exported posts, then bring them in step with a delivery and removals."""
    store = PostStore(spark, f"{out}/store")
    store.create_missing()
    summaries = DailySummaries(store, f"{out}/daily")
    store.load_exports(inputs.export_records(spark, root))
    summaries.update()
    store.load_exports(delivered_records(spark, root), required=("id", "link", "content"))
    summaries.remove(inputs.post_removals(spark, root).select(F.col("post_id").alias("id")))
    summaries.update()
    return summaries


def refresh_daily_summaries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily counts and engagement sums, in total and per tag, after a delivery and removals."""
    return summaries_after_delivery(spark, root, out or new_run_dir(spark, "refresh_daily_summaries")).read()


def range_totals_from_summaries(
    spark: SparkSession,
    root: str,
    date_from: datetime = datetime(2015, 3, 10, 18),
    date_to: datetime = datetime(2017, 6, 2, 7, 30),
    out: str | None = None,
) -> DataFrame:
    """Count and engagement sums of a date range, read from the stored summaries but for its partial days."""
    summaries = summaries_after_delivery(spark, root, out or new_run_dir(spark, "range_totals_from_summaries"))
    return summaries.range_totals(date_from, date_to)
