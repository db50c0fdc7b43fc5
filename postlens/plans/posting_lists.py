"""Tags and trigrams of posts as bitmaps of post numbers.

Posts get numbers that are dense within each stored file. For every tag and every
three-character sequence, a bitmap per 32,768 numbers says which posts hold it. Lookups
combine these bitmaps, by OR for any of several tags and by AND for the trigrams of a
phrase, and only then meet the posts. New posts add bitmaps of their own numbers, so a
delivery writes nothing but what it brings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.config import new_run_dir
from postlens.operators import text_index
from postlens.plans import inputs
from postlens.plans.ledger import LedgerTable, delete_own_folder
from postlens.schema import POSTS

NUMBERED = T.StructType([T.StructField("number", T.LongType()), POSTS["id"], POSTS["content"]])
LISTS = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("key", T.StringType()),
     T.StructField("bucket", T.LongType()), T.StructField("bits", T.BinaryType())]
)
#: ``monotonically_increasing_id`` numbers the rows of a partition from a multiple of this.
NUMBERS_PER_PARTITION = 1 << 33


def posting_lists(numbered: DataFrame) -> DataFrame:
    """``kind, key, bucket, bits`` of posts with a ``number``: kinds are ``mention``, ``hashtag`` and ``trigram``."""

    def keys(kind: str, found: Column) -> Column:
        present = F.coalesce(F.array_distinct(found), F.array().cast("array<string>"))
        return F.transform(present, lambda key: F.struct(F.lit(kind).alias("kind"), key.alias("key")))

    every = F.concat(
        keys("mention", F.col("mentions")), keys("hashtag", F.col("hashtags")), keys("trigram", text_index.trigrams(F.col("content")))
    )
    entries = numbered.select("number", F.explode(every).alias("entry"))
    return entries.groupBy("entry.kind", "entry.key", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")
    )


def _has_bit(bits: Column, place: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (place % 8).cast("int")) == 1


class PostingIndex:
    """Posting lists of posts, in batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.posts = LedgerTable(spark, f"{root}/posts", NUMBERED)
        self.lists = LedgerTable(spark, f"{root}/lists", LISTS, ["kind"])
        self.scratch = LedgerTable(spark, f"{root}/numbered", T.StructType([*NUMBERED.fields, POSTS["mentions"], POSTS["hashtags"]]))
        self.posts.create()
        self.lists.create()

    def add(self, posts: DataFrame) -> int:
        """Index the posts whose ids are new; returns their number.

        The lists become visible before their posts, so a stop in between leaves no post
        that lookups miss; the next run writes the same batch again.
        """
        known = self.posts.read()
        key = f"b{self.posts.commits().select('batch').distinct().count():08d}"
        top = known.agg(F.max("number")).first()[0]
        start = 0 if top is None else (top // NUMBERS_PER_PARTITION + 1) * NUMBERS_PER_PARTITION
        new = posts.select("id", "content", "mentions", "hashtags").join(known.select("id"), "id", "left_anti")
        # Numbers must stay as they are, so they are written before anything is made of them.
        self.scratch.write_batch(key, new.select((F.monotonically_increasing_id() + start).alias("number"), "*"))
        numbered = self.scratch.read_batches([key])
        rows = numbered.count()
        if rows:
            self.lists.write_batch(key, posting_lists(numbered), sort_by=["kind", "key", "bucket"], compression="zstd")
            self.posts.write_batch(key, numbered.select(*NUMBERED.fieldNames()), sort_by=["number"])
            self.lists.commit(key, [(None, "indexed", rows)])
            self.posts.commit(key, [(None, "indexed", rows)])
        delete_own_folder(self.spark, f"{self.scratch.data_path}/batch={key}")
        return rows

    def _posts_in(self, found: DataFrame) -> DataFrame:
        """Posts whose bit is set in the ``bits`` of their bucket."""
        posts = self.posts.read().withColumn("bucket", F.bitmap_bucket_number("number"))
        return posts.join(found, "bucket").where(_has_bit(F.col("bits"), F.bitmap_bit_position("number")))

    def with_any_tag(self, kind: str, tags: list[str]) -> DataFrame:
        """Ids of posts with any of ``tags``; ``kind`` is ``mention`` or ``hashtag``."""
        lists = self.lists.read().where((F.col("kind") == kind) & F.col("key").isin(tags))
        return self._posts_in(lists.groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits"))).select("id")

    def containing(self, phrase: str) -> DataFrame:
        """Ids of posts whose text contains ``phrase``, ignoring case. Under three characters, all posts are read."""
        grams = self.spark.range(1).select(text_index.trigrams(F.lit(phrase))).first()[0]
        if not grams:
            return text_index.substring_matches(self.posts.read(), phrase)
        lists = self.lists.read().where((F.col("kind") == "trigram") & F.col("key").isin(grams))
        both = lists.groupBy("bucket").agg(F.count("*").alias("held"), F.bitmap_and_agg("bits").alias("bits"))
        return text_index.substring_matches(self._posts_in(both.where(F.col("held") == len(grams))), phrase)


def _index(spark: SparkSession, root: str, path: str | None, job: str) -> PostingIndex:
    """The index at ``path``, with any exported posts it lacks."""
    index = PostingIndex(spark, path or new_run_dir(spark, job))
    index.add(inputs.posts(spark, root))
    return index


def hashtags_via_posting_lists(spark: SparkSession, root: str, tags=("TownHall", "Jobs"), index_path: str | None = None) -> DataFrame:
    """Ids of posts carrying any of ``tags``, from the bitmaps of these tags."""
    return _index(spark, root, index_path, "hashtags_via_posting_lists").with_any_tag("hashtag", list(tags))


def substring_via_posting_lists(spark: SparkSession, root: str, phrase: str = "Border Wall", index_path: str | None = None) -> DataFrame:
    """Ids of posts containing ``phrase`` (ignoring case), from the bitmaps of its trigrams, rechecked on their text."""
    return _index(spark, root, index_path, "substring_via_posting_lists").containing(phrase)
