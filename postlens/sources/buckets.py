"""Tables stored in hash buckets of a key, so that joins and groupings on it need no shuffle.

Spark reads the buckets of a table only through its catalog. Both functions
register the folder under a fresh name, take the DataFrame, and remove the name
again; the files stay, and no entry is left behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_buckets(df: DataFrame, path: str, keys: list[str], buckets: int) -> DataFrame:
    """Write ``df`` to ``path`` with one sorted file per bucket of ``keys``, and read it back.

    Tables written with the same number of buckets join on ``keys`` in place.
    """
    spark, name = df.sparkSession, f"buckets_{uuid.uuid4().hex}"
    placed = df.repartition(buckets, *keys)
    placed.write.option("path", path).bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name, format="parquet")
    return _taken(spark, name)


def read_buckets(spark: SparkSession, path: str, keys: list[str], buckets: int) -> DataFrame:
    """A table that ``write_buckets`` has written, perhaps in another session."""
    name, columns = f"buckets_{uuid.uuid4().hex}", spark.read.parquet(path).schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
    listed = ", ".join(f"`{k}`" for k in keys)
    sorted_by = f"CLUSTERED BY ({listed}) SORTED BY ({listed}) INTO {buckets} BUCKETS"
    spark.sql(f"CREATE TABLE {name} ({fields}) USING parquet {sorted_by} LOCATION '{path}'")
    return _taken(spark, name)


def _taken(spark: SparkSession, name: str) -> DataFrame:
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table
