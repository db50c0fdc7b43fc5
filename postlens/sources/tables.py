"""Read the archive's Parquet tables from a folder that holds one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.config import prepare_session


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    prepare_session(spark)
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of files.

    The path may be a folder that files are added to, or a single Parquet file;
    a single file is matched through a glob because the file source needs a
    folder as its base.
    """
    prepare_session(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    root = root.rstrip("/")
    return reader.parquet(f"{root}/{name}[.]parquet")
