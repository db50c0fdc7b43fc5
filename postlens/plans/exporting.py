"""Jobs that write result documents, one JSON document per batch or request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.config import new_run_dir
from postlens.operators import documents, lookup
from postlens.plans import inputs
from postlens.plans.searching import search_request_hits


def _write_and_read(spark: SparkSession, docs: DataFrame, key: str, out: str) -> DataFrame:
    """Write ``key, json`` rows as JSON lines, sorted by key, and read them back."""
    docs.sortWithinPartitions(key).write.mode("overwrite").json(out)
    return spark.read.schema(f"{key} string, json string").json(out)


def export_lookup_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each lookup batch's results as one JSON document."""
    out = out or new_run_dir(spark, "export_lookup_json")
    posts = inputs.posts(spark, root)
    requests = inputs.lookup_requests(spark, root)
    docs = documents.lookup_documents(lookup.batch_results(requests, posts), lookup.batch_pages(requests, posts))
    return _write_and_read(spark, docs, "batch_id", out)


def export_search_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each search request's result as one JSON document."""
    out = out or new_run_dir(spark, "export_search_json")
    docs = documents.search_documents(inputs.search_requests(spark, root), search_request_hits(spark, root))
    return _write_and_read(spark, docs, "query_id", out)
