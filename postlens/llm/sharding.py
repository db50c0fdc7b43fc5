"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass scatters records over buckets of bounded size by a seeded hash.
The second loads one bucket at a time, permutes it with a seeded Fisher-Yates
shuffle and writes it. Buckets laid end to end give one random order of all
records, which is cut into shards whose record counts differ by at most one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.config import new_run_dir

#: Text bytes that one bucket holds on average; a task keeps one bucket in memory.
BUCKET_BYTES = 32 << 20
#: Helper columns that the result does not have.
BUCKET, START, ROW_HASH = "__bucket", "__bucket_start", "__row_hash"


def shuffled_shards(
    docs: DataFrame, shards: int = 40, seed: int = 11, text_col: str = "text", bucket_bytes: int = BUCKET_BYTES, path: str | None = None
) -> DataFrame:
    """Write all rows of ``docs`` in random order, and read them back with ``shard`` and ``slot``.

    ``slot`` counts from 0 in each shard without gaps. Existing columns named
    ``shard`` or ``slot`` are replaced; all others stay. The order depends on the rows
    and the seed alone. Rows that are equal in every column share a bucket; null
    texts count as empty. An empty table gives an empty result.

    Files lie under ``path`` (by default a new folder in the shared working
    folder), one folder per shard, rows in slot order within each file. Rows meet the
    start of their bucket in a join, so the driver keeps nothing per bucket.
    """
    docs = docs.drop("shard", "slot")
    columns = docs.columns
    stats = docs.agg(F.sum(F.octet_length(text_col)).alias("size"), F.count("*").alias("n")).first()
    buckets, n = 1 + (stats["size"] or 0) // bucket_bytes, stats["n"]
    scattered = docs.withColumn(BUCKET, F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(buckets)).cast("long"))
    counts = scattered.groupBy(BUCKET).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy(BUCKET)) - F.col("rows")
    started = scattered.join(counts.select(BUCKET, before.alias(START)), BUCKET)

    def permute(bucket: pa.Table) -> pa.Table:
        at = bucket[BUCKET][0].as_py()
        order = np.lexsort([bucket[ROW_HASH].to_numpy()])
        np.random.default_rng([seed, at]).shuffle(order)
        place = np.arange(len(order)) + bucket[START][0].as_py()
        shard = place * shards // n
        bucket = bucket.select(columns).take(pa.array(order))
        return bucket.append_column("slot", pa.array(place - -(-shard * n // shards))).append_column("shard", pa.array(shard.astype(np.int32)))

    schema = docs.withColumns({"slot": F.lit(0).cast("long"), "shard": F.lit(0)}).schema
    hashed = started.withColumn(ROW_HASH, F.xxhash64(*columns))
    written = hashed.groupBy(BUCKET).applyInArrow(permute, schema)
    path = path or new_run_dir(docs.sparkSession, "shards")
    written.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)
