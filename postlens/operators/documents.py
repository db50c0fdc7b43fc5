"""Result documents in the JSON shape the lookup and search tools return.

Lookup batch: ``{"results": [{"operation", "rows", "row_count"}, ...]}`` in
request order; ``rows`` holds post rows for pages, ``[]`` for counts, and one
object of count, averages and sums for aggregates. Search request:
``{"rows": [...], "row_count": n}`` with hits in rank order. NULL values
are written as ``null``.

Documents are assembled with ``collect_list`` per request and per batch, so
the one-document-per-batch shape is the only place rows meet; pages are
already bounded by their limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.schema import HIT_COLUMNS, LOOKUP_ROW_COLUMNS

KEEP_NULLS = {"ignoreNullFields": "false"}


def _ordered_rows(df: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """Per key: ``rows``, the row structs sorted by ``order``."""
    grouped = df.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), F.struct(*columns).alias("row")))).alias("r")
    )
    return grouped.select(*keys, F.transform("r", lambda x: x["row"]).alias("rows"))


def lookup_documents(results: DataFrame, pages: DataFrame) -> DataFrame:
    """``batch_id, json``: one lookup document per batch."""
    keys = ["batch_id", "op_index"]
    page_rows = _ordered_rows(pages, keys, "position", LOOKUP_ROW_COLUMNS).select(
        *keys, F.to_json("rows", KEEP_NULLS).alias("page_json")
    )
    agg_row = F.to_json(
        F.array(
            F.struct(
                F.col("row_count"), F.col("avg_retweets"), F.col("avg_favorites"),
                F.col("sum_retweets"), F.col("sum_favorites"),
            )
        ),
        KEEP_NULLS,
    )
    rows_json = (
        F.when(F.col("operation") == "count", F.lit("[]"))
        .when(F.col("operation") == "aggregate", agg_row)
        .otherwise(F.coalesce(F.col("page_json"), F.lit("[]")))
    )
    per_request = results.join(page_rows, keys, "left").select(
        "batch_id",
        F.struct(
            F.col("op_index").alias("_o"),
            F.col("operation").alias("operation"),
            rows_json.alias("rows_json"),
            F.col("row_count").alias("row_count"),
        ).alias("item"),
    )
    per_batch = per_request.groupBy("batch_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    results_array = F.transform(
        "items",
        lambda x: F.struct(
            x["operation"].alias("operation"), F.parse_json(x["rows_json"]).alias("rows"), x["row_count"].alias("row_count")
        ),
    )
    return per_batch.select(
        "batch_id", F.to_json(F.struct(results_array.alias("results")), KEEP_NULLS).alias("json")
    )


def search_documents(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """``query_id, json``: one search document per request; no hits gives empty rows."""
    rows = _ordered_rows(hits, ["query_id"], "rank", HIT_COLUMNS)
    empty = F.array().cast("array<struct<" + ",".join(f"{c}:{t}" for c, t in _hit_types(hits)) + ">>")
    joined = requests.select("query_id").join(rows, "query_id", "left").select(
        "query_id", F.coalesce(F.col("rows"), empty).alias("rows")
    )
    return joined.select(
        "query_id",
        F.to_json(F.struct(F.col("rows"), F.size("rows").cast("long").alias("row_count")), KEEP_NULLS).alias("json"),
    )


def _hit_types(hits: DataFrame):
    types = dict(hits.dtypes)
    return [(c, types[c]) for c in HIT_COLUMNS]
