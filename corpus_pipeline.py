"""Prepare a training corpus from a folder of tables.

Documents pass five stages: texts in no known language go, one document of each
group of near copies stays, documents that hold benchmark passages go, sources
are mixed to target weights, and the result is shuffled into shards. Every stage
writes its result, and the next one reads it back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import decontamination, language_id, mixing, sharding, simhash
from postlens.llm.jobs import table
from postlens.llm.shared import stored

#: Name of a helper column that no stage returns.
KEY = "__row_key"


def _hash_of_row() -> Column:
    return F.xxhash64("doc_id", "text")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without letters.

    Without labels there is no language to learn, and every text with a letter stays.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    classify = language_id.classifier(docs, model)
    judged = docs.withColumn(KEY, classify("text"))
    return judged.where(F.col(KEY)["lang_pred"] != language_id.UNKNOWN).drop(KEY)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows with a null id count as largest; of fully repeated rows one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"))
    keyed = docs.withColumn(KEY, key)
    groups = simhash.near_duplicates(keyed, shingle=3, max_bits=2, id_col=KEY)
    kept = groups.select(F.col("component_id").alias(KEY)).distinct()
    return keyed.join(kept, KEY, "left_semi").dropDuplicates([KEY]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    keyed = docs.withColumn(KEY, F.xxhash64("text"))
    leaks = decontamination.contaminated(keyed, table(spark, folder, "benchmark"), id_col=KEY)
    return keyed.join(leaks.select(F.col("doc_id").alias(KEY)).distinct(), KEY, "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that every source reaches its target number of words."""
    keyed = docs.withColumn(KEY, _hash_of_row())
    copies = mixing.mix(keyed, id_col=KEY).groupBy(F.col("doc_id").alias(KEY)).agg(F.sum("copies").cast("int").alias(f"{KEY}_n"))
    taken = keyed.dropDuplicates([KEY]).join(copies.where(F.col(f"{KEY}_n") > 0), KEY)
    return taken.withColumn(KEY, F.explode(F.sequence(F.lit(1), F.col(f"{KEY}_n")))).select(docs.columns)


def shuffled(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents in random order to 40 shards; adds ``shard`` and ``slot``."""
    return sharding.shuffled_shards(docs)


STAGES = [
    ("language identification", known_language),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed_sources),
    ("shards", shuffled),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the sharded corpus."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
