"""Jobs over a table of model replies: blocks, validated answers and their citations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import answers as A


def prepare(spark) -> None:
    """JSON with a repeated key keeps the last value, as common JSON readers do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def extract_blocks(replies: DataFrame) -> DataFrame:
    """``reply_id, block``: the first ``json`` code block of each reply, or NULL."""
    return replies.select("reply_id", A.json_block(F.col("reply_text")).alias("block"))


def parsed_answers(replies: DataFrame) -> DataFrame:
    """Each reply with its parsed block ``v`` (variant) and ``valid``."""
    prepare(replies.sparkSession)
    v = A.strict_json(A.json_block(F.col("reply_text")))
    return replies.select("reply_id", "reply_text", v.alias("v")).withColumn("valid", A.answer_is_valid(F.col("v")))


def validate_answers(replies: DataFrame) -> DataFrame:
    """``reply_id, valid, answer, count, cited, display``; display falls back to the raw reply."""
    p = parsed_answers(replies)
    valid = F.col("valid")
    answer = F.try_variant_get(F.col("v"), "$.answer", "string")
    cited = F.coalesce(F.size(A.citations(F.col("v"))), F.lit(0))
    return p.select(
        "reply_id",
        valid.alias("valid"),
        F.when(valid, answer).alias("answer"),
        F.when(valid, A.integer_value(A.field(F.col("v"), "count"))).alias("count"),
        F.when(valid, cited).cast("int").alias("cited"),
        F.when(valid, answer).otherwise(F.col("reply_text")).alias("display"),
    )


def explode_citations(replies: DataFrame) -> DataFrame:
    """One row per post cited by a valid answer, in citation order (``position`` from 1)."""
    p = parsed_answers(replies).where(F.col("valid"))
    exploded = p.select("reply_id", F.posexplode(A.citations(F.col("v"))).alias("pos", "t"))
    t = F.col("t")
    return exploded.select(
        "reply_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.try_variant_get(t, "$.id", "string").alias("id"),
        F.try_variant_get(t, "$.content", "string").alias("content"),
        F.try_variant_get(t, "$.date", "string").alias("date"),
        A.integer_value(A.field(t, "retweets")).alias("retweets"),
        A.integer_value(A.field(t, "favorites")).alias("favorites"),
    )


def verify_citations(citations: DataFrame, posts: DataFrame) -> DataFrame:
    """Per citation: is the id a post, and do its text and counts match the post?"""
    p = posts.select(
        F.col("id").alias("post_id"), F.col("content").alias("post_content"),
        F.col("retweets").alias("post_retweets"), F.col("favorites").alias("post_favorites"),
    )
    joined = citations.join(p, citations["id"] == p["post_id"], "left")
    found = F.col("post_id").isNotNull()
    return joined.select(
        "reply_id",
        "position",
        "id",
        found.alias("found"),
        (found & F.coalesce(F.col("content") == F.col("post_content"), F.lit(False))).alias("content_matches"),
        (
            found
            & F.coalesce(F.col("retweets") == F.col("post_retweets"), F.lit(False))
            & F.coalesce(F.col("favorites") == F.col("post_favorites"), F.lit(False))
        ).alias("counts_match"),
    )


def grade_answers(replies: DataFrame, posts: DataFrame) -> DataFrame:
    """Per reply: is its answer valid, and does it keep the rules for answers?

    The answer must repeat the text before its block, cite a post unless it counts
    none, cite only true evidence, and count at least the posts it cites. The four
    marks are NULL for invalid answers, which never pass.
    """
    parsed = parsed_answers(replies)
    checked = F.col("found") & F.col("content_matches") & F.col("counts_match")
    evidence = verify_citations(explode_citations(replies), posts).groupBy("reply_id").agg(F.every(checked).alias("holds"))
    v, text = F.col("v"), F.col("reply_text")
    before = F.regexp_replace(F.substring_index(text, A.TAG, 1), A.EDGE_SPACE, "")
    ids = F.transform(A.citations(v), lambda t: F.try_variant_get(t, "$.id", "string"))
    cited = F.coalesce(F.size(F.array_distinct(ids)), F.lit(0))
    count = A.integer_value(A.field(v, "count"))
    marks = {
        "repeats_text": F.contains(F.try_variant_get(v, "$.answer", "string"), before),
        "cites_posts": (cited > 0) | (count == 0),
        "evidence_holds": F.coalesce("holds", F.lit(True)),
        "count_fits": count >= cited,
    }
    graded = parsed.join(evidence, "reply_id", "left").select(
        "reply_id", "valid", *(F.when(F.col("valid"), mark).alias(name) for name, mark in marks.items())
    )
    passed = F.col("valid")
    for name in marks:
        passed = passed & F.col(name)
    return graded.withColumn("passed", F.coalesce(passed, F.lit(False)))
