"""The archive's input tables and the posts table derived from export records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.posts import posts_from_records
from postlens.sources.tables import read_table


def export_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "post_export")


def export_files(spark: SparkSession, root: str) -> DataFrame:
    """Delivered CSV files, one row each: ``file_path`` and the whole text, ``body``."""
    return read_table(spark, root, "export_files")


def posts(spark: SparkSession, root: str) -> DataFrame:
    """The posts table as the export load defines it, computed from the records."""
    return posts_from_records(export_records(spark, root))


def post_vectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "post_vectors")


def search_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_requests")


def lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lookup_requests")


def agent_replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "agent_replies")


def post_removals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "post_removals")


def embedding_models(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "embedding_models")


def vector_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vector_cells")


def topic_vector_request(spark: SparkSession, root: str, model: str) -> DataFrame:
    """The request row whose vector serves as the topic: smallest query_id of ``model`` with a vector."""
    reqs = search_requests(spark, root).where(
        (F.col("embedding_model") == model) & F.col("query_embedding").isNotNull()
    )
    return reqs.orderBy("query_id").limit(1)
