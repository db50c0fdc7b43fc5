"""Writing and reading back the tables jobs produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    range_by: list[str] | None = None,
    sort_by: list[str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as Parquet at ``path``.

    ``range_by`` range-partitions rows on those columns first, so each file
    holds one key range and a key held by very many rows is spread over
    several files; ``sort_by`` sorts rows inside each file so that Parquet
    min/max statistics can skip row groups on lookups.
    """
    out = df
    if range_by:
        out = out.repartitionByRange(*[F.col(c) for c in range_by])
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a written table, with ``columns`` in that order (partition columns included)."""
    return spark.read.parquet(path).select(*columns)
