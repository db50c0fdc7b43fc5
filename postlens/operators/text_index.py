"""Side indexes that answer tag filters and substring searches without scanning posts.

* The tag index maps each (kind, tag) to the ids of posts carrying it.
* The trigram index maps each three-character sequence of a post's
  lower-cased text to the post's id; a substring search looks up the needle's
  trigrams, keeps ids holding all of them and rechecks those posts.

Both are written partitioned by hash of the key and sorted by key inside each
file, so Parquet statistics skip row groups on a key lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.formatting import simple_lower


def tag_index(posts: DataFrame) -> DataFrame:
    """One row per distinct (kind, tag, id); kinds are ``mention`` and ``hashtag``."""
    mentions = posts.select(
        F.lit("mention").alias("kind"), F.explode(F.array_distinct("mentions")).alias("tag"), "id"
    )
    hashtags = posts.select(
        F.lit("hashtag").alias("kind"), F.explode(F.array_distinct("hashtags")).alias("tag"), "id"
    )
    return mentions.unionByName(hashtags)


def ids_with_any_tag(index: DataFrame, kind: str, tags) -> DataFrame:
    """Ids of posts carrying any of ``tags`` of one kind, answered from the tag index."""
    return index.where((F.col("kind") == kind) & F.col("tag").isin(list(tags))).select("id").distinct()


# Every window of three code points, found in one pass: a zero-width match at
# each position captures the next three characters. A window may not start on
# a lone surrogate, so characters outside the basic plane count once.
TRIGRAM_WINDOWS = r"(?s)(?=(\P{Cs}.{2}))"


def trigrams(text: Column) -> Column:
    """Distinct three-code-point sequences of the lower-cased text; empty below 3 characters."""
    return F.array_distinct(F.regexp_extract_all(simple_lower(text), F.lit(TRIGRAM_WINDOWS), 1))


def trigram_index(posts: DataFrame) -> DataFrame:
    """One row per distinct (trigram, id)."""
    return posts.select(F.explode(trigrams(F.col("content"))).alias("trigram"), "id")


def substring_matches(posts: DataFrame, needle: str) -> DataFrame:
    """Ids of posts whose lower-cased content contains the lower-cased needle (a full scan)."""
    lowered = simple_lower(F.lit(needle))
    return posts.where(F.contains(simple_lower(F.col("content")), lowered)).select("id")


def substring_via_index(index: DataFrame, posts: DataFrame, needle: str) -> DataFrame:
    """The same ids as :func:`substring_matches`, looked up in the trigram index.

    Needles under three characters have no trigram and fall back to the scan.
    """
    spark = posts.sparkSession
    grams = spark.range(1).select(trigrams(F.lit(needle))).first()[0]
    n = len(grams)
    if n == 0:
        return substring_matches(posts, needle)
    # A literal list reaches the scan, where row groups without any of the trigrams are skipped.
    candidates = (
        index.where(F.col("trigram").isin(grams))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == n)
        .select("id")
    )
    return substring_matches(posts.join(candidates, "id", "left_semi"), needle)
