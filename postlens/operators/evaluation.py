"""How well the vectors of each model find the original of a reposted text.

A repost quotes an earlier post, so the archive itself says which post a search with
the repost's vector should find first. The rank of the nearest original is one plus the
number of posts nearer than it.

Reposts and posts meet in blocks: each repost is copied to all blocks of posts and each
post to all blocks of reposts, and a task compares one block of each in matrix products
of a few rows. Blocks are large, so that few copies are sent, and their sizes are fixed, so
no task grows with the archive. Reposts with the same
vector and the same nearest original are compared once.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.vectors import cosine_with_norms, norm

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: "RT @", a name without white space, ": " and the quoted text up to the end.
REPOST = r"(?sU)^RT @[^\s\x1c-\x1f]+: (.+)\z"
#: A repost may quote a post cut off after so many characters.
QUOTED = 200
#: A post is nearer than the original if its cosine is higher by more than this.
MARGIN = 1e-6
REPOSTS_IN_BLOCK, POSTS_IN_BLOCK = 32_768, 32_768
#: Vectors of either side in one matrix product.
ROWS_AT_ONCE = 2_048


def quoted_text(content: Column) -> Column:
    """The text that a repost quotes; NULL for other posts."""
    quote = F.regexp_extract(content, REPOST, 1)
    return F.when(quote != "", quote)


def latest_vectors(vectors: DataFrame, models: DataFrame) -> DataFrame:
    """``embedding_model, id, embedding, length``: per post and model the latest vector of the model's dimension that is not all zero."""
    sized = vectors.join(models.select("embedding_model", "dimension").distinct(), "embedding_model")
    sound = sized.withColumn("length", norm(F.col("embedding"))).where((F.size("embedding") == F.col("dimension")) & (F.col("length") > 0))
    latest = sound.groupBy("embedding_model", F.col("post_id").alias("id")).agg(
        F.max(F.struct("created_at", "embedding", "length")).alias("v")
    )
    return latest.select("embedding_model", "id", "v.embedding", "v.length")


def repost_tests(posts: DataFrame, vectors: DataFrame) -> DataFrame:
    """``embedding_model, embedding, length, nearest, reposts``: vectors of reposts and the cosine of their nearest original.

    ``reposts`` is their number. Equal vectors, of reposts or of originals with the same text, are joined once.
    """
    known = vectors.join(posts.select("id", "content"), "id").withColumn("opening", F.substring("content", 1, QUOTED))
    vector = ["embedding_model", "embedding", "length"]
    # Text that repeats "RT @name: " all along can quote its own opening; a post is no original of itself.
    own = F.when(F.col("opening") == F.col("text"), F.col("id")).alias("own")
    quotes = known.withColumn("text", quoted_text(F.col("content"))).where("text IS NOT NULL").select("text", *vector, own)
    quotes = quotes.groupBy("text", "own", *vector).agg(F.count(F.lit(1)).alias("reposts"))
    originals = known.groupBy("embedding_model", F.col("opening").alias("text"), F.struct("embedding", "length").alias("o")).agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    cosine = cosine_with_norms(F.col("embedding"), F.col("length"), F.col("o.embedding"), F.col("o.length"))
    other = F.col("own").isNull() | (F.col("first") != F.col("own")) | (F.col("last") != F.col("own"))
    pairs = quotes.join(originals, ["embedding_model", "text"]).where(other)
    pairs = pairs.groupBy("text", "own", *vector, "reposts").agg(F.max(cosine).alias("nearest"))
    return pairs.groupBy(*vector, "nearest").agg(F.sum("reposts").alias("reposts"))


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _count_nearer(tests: pd.DataFrame, posts: pd.DataFrame) -> pd.DataFrame:
    """Per repost of a block the number of posts of the other block that are nearer than its original."""
    nearer = np.zeros(len(tests), np.int64)
    for first in range(0, len(tests), ROWS_AT_ONCE):
        some = slice(first, first + ROWS_AT_ONCE)
        asked, nearest = _units(tests["embedding"][some]).T, tests["nearest"][some].to_numpy() + MARGIN
        for at in range(0, len(posts), ROWS_AT_ONCE):
            nearer[some] += np.count_nonzero(_units(posts["embedding"][at : at + ROWS_AT_ONCE]) @ asked > nearest, axis=0)
    return pd.DataFrame({"test": tests["test"], "nearer": nearer})


def in_blocks(tests: DataFrame, vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``test_block`` and ``post_block``, each row once per block of the other table."""
    test_blocks = max(1, -(-tests.count() // REPOSTS_IN_BLOCK))
    post_blocks = max(1, -(-vectors.count() // POSTS_IN_BLOCK))

    def share(key: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(blocks))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    left = tests.select("embedding_model", share("test", test_blocks).alias("test_block"), every(post_blocks).alias("post_block"), "test", "embedding", "nearest")
    right = vectors.select("embedding_model", every(test_blocks).alias("test_block"), share("id", post_blocks).alias("post_block"), "embedding")
    return left, right


def original_ranks(tests: DataFrame, vectors: DataFrame) -> DataFrame:
    """``embedding_model, rank, reposts`` of all ``tests``; both tables are read several times, so give written ones.

    ``tests`` has a unique number ``test`` per row. Originals are never nearer than the nearest of them, and
    the repost itself is taken off.
    """
    block = ["embedding_model", "test_block", "post_block"]
    left, right = in_blocks(tests, vectors)
    counted = left.groupBy(*block).cogroup(right.groupBy(*block)).applyInPandas(_count_nearer, "test long, nearer long")
    itself = F.when(1.0 > F.col("nearest") + MARGIN, 1).otherwise(0)
    totals = counted.groupBy("test").agg(F.sum("nearer").alias("nearer"))
    return tests.join(totals, "test").select("embedding_model", (1 + F.col("nearer") - itself).alias("rank"), "reposts")


def model_scores(ranks: DataFrame, models: DataFrame) -> DataFrame:
    """Number of tests, recall at 1 and at 10, and mean reciprocal rank of each row of ``models``; NULL without tests."""
    tests = F.sum("reposts")

    def mean(value: Column) -> Column:
        return F.sum(value * F.col("reposts")) / tests

    scored = ranks.groupBy("embedding_model").agg(
        tests.alias("tests"),
        mean((F.col("rank") <= 1).cast("int")).alias("recall_at_1"),
        mean((F.col("rank") <= 10).cast("int")).alias("recall_at_10"),
        mean(1 / F.col("rank")).alias("mean_reciprocal_rank"),
    )
    return models.select("embedding_model").join(scored, "embedding_model", "left").withColumn("tests", F.coalesce("tests", F.lit(0).cast("long")))
