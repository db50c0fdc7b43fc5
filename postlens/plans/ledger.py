"""Tables appended in batches that each become visible in one step.

Parquet has no transactions, so an append that stops half way can leave some
files behind. Here every batch is written to its own folder
``<table>/data/batch=<key>``, and only then is one row per batch appended to
``<table>/_commits``. Readers take only folders named in that log, so a
batch is either wholly visible or not at all; rewriting a batch under the same
key replaces any half-written folder. The log also records, per batch, the
units of input it covered (export files, stream epochs), and which part of a
unit where it can arrive in several, so a restarted job skips what is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_added", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("part", T.StringType()),
    ]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created in this run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


class LedgerTable:
    """A Parquet table whose batches become visible through a commit log."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by or []

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def log_path(self) -> str:
        return f"{self.path}/_commits"

    def exists(self) -> bool:
        return path_exists(self.spark, self.log_path)

    def create(self) -> bool:
        """Create the empty table if it is missing; True when it was created."""
        if self.exists():
            return False
        self.spark.createDataFrame([], COMMIT_SCHEMA).write.mode("append").parquet(self.log_path)
        return True

    def commits(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_path)

    def read(self, skip: str = "") -> DataFrame:
        """Rows of committed batches only; files of batch ``skip``, about to be rewritten, are not opened."""
        cols = [f.name for f in self.schema.fields]
        if not path_exists(self.spark, self.data_path):
            return self.spark.createDataFrame([], self.schema)
        data = self._data().where(F.col("batch") != skip)
        done = self.commits().select("batch").distinct()
        return data.join(done, "batch", "left_semi").select(*cols)

    def read_batches(self, keys: list[str]) -> DataFrame:
        cols = [f.name for f in self.schema.fields]
        if not keys or not path_exists(self.spark, self.data_path):
            return self.spark.createDataFrame([], self.schema)
        return self._data().where(F.col("batch").isin(keys)).select(*cols)

    def _data(self) -> DataFrame:
        """All batch folders, committed or not, read with the declared schema plus ``batch``."""
        full = T.StructType(self.schema.fields + [T.StructField("batch", T.StringType())])
        return self.spark.read.schema(full).parquet(self.data_path)

    def is_committed(self, key: str) -> bool:
        return not self.commits().where(F.col("batch") == key).isEmpty()

    def write_batch(self, key: str, df: DataFrame, sort_by: list[str] | None = None, **options: str) -> None:
        """Write (or rewrite) the data folder of batch ``key``, with ``options`` of the Parquet writer; not yet visible."""
        out = df
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        writer = out.write.mode("overwrite").options(**options)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.data_path}/batch={key}")

    def rows_in(self, key: str) -> int:
        return self.read_batches([key]).count()

    def commit(self, key: str, units: list[tuple[str, str, int]]) -> None:
        """Make batch ``key`` visible, recording ``(unit, status, rows_added)`` for each input unit."""
        self.commit_units(key, self.spark.createDataFrame(units or [(None, "empty", 0)], "unit string, status string, rows_added long"))

    def commit_units(self, key: str, units: DataFrame) -> None:
        """As :meth:`commit`, for a table of units, which may also have ``part``.

        The log rows of a batch go to one file, so that they appear together.
        """
        part = F.col("part") if "part" in units.columns else F.lit(None).cast("string")
        row = units.select(
            F.lit(key).alias("batch"), "unit", "status", "rows_added", F.current_timestamp().alias("committed_at"), part.alias("part")
        )
        row.repartition(1).write.mode("append").parquet(self.log_path)
