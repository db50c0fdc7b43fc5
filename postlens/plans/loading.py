"""Export loading jobs that compute without writing: typed records, rejects and the load report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import posts as post_ops
from postlens.plans import inputs


def normalize_post_records(spark: SparkSession, root: str) -> DataFrame:
    """Every good export record typed, repeats and rejected files included."""
    return post_ops.normalize_records(inputs.export_records(spark, root))


def post_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: records, status, first bad row and posts added."""
    return post_ops.load_report(inputs.export_records(spark, root))
