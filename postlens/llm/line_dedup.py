"""Drop lines that many documents share, with levelled sorted runs of line hashes.

Documents arrive in batches, newest first. What earlier batches held lies in runs:
tables of line hashes, sorted and stored in hash buckets. A batch's own hashes meet
every run in a merge join that moves no run; a line that no run holds is new and its
newest document keeps it. The batch then adds its hashes as a run of its own.
Two runs of one level are merged into a run of the next, so a batch meets a number of
runs that grows with the logarithm of the batches.

A line counts as common from a given number of documents on. A second copy seen
before that number is reached stays undecided until the last batch is in.

Only built-in column functions run here, no Python on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import new_run_dir
from postlens.llm.shared import let, stored
from postlens.sources.buckets import write_buckets

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A line's hash has two halves, 128 bits, so that different lines never meet.
HASH = ["high", "low"]


class LineRuns:
    """Hashes of all lines seen so far, with the number of documents that hold each."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: list[DataFrame | None] = []
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def with_seen(self, keys: DataFrame) -> DataFrame:
        """``keys`` with a column ``seen``, the documents that hold each line in all runs."""
        runs = [run for run in self.levels if run is not None]
        for i, run in enumerate(runs):
            keys = keys.join(run.withColumnRenamed("docs", f"run_{i}"), HASH, "left")
        counts = [F.coalesce(f"run_{i}", F.lit(0)) for i in range(len(runs))]
        return keys.withColumn("seen", reduce(Column.__add__, counts, F.lit(0).cast("long"))).drop(*(f"run_{i}" for i in range(len(runs))))

    def add(self, keys: DataFrame) -> None:
        """Store ``(high, low, docs)`` as a new run, merged with the runs of all levels that are taken."""
        run = self._written(keys.select(*HASH, "docs"))
        for level, other in enumerate(self.levels):
            if other is None:
                self.levels[level] = run
                return
            total = F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))
            both = run.join(other.withColumnRenamed("docs", "more"), HASH, "full")
            run, self.levels[level] = self._written(both.select(*HASH, total.alias("docs"))), None
        self.levels.append(run)

    def _written(self, run: DataFrame) -> DataFrame:
        return write_buckets(run, new_run_dir(self.spark, "line-run"), HASH, self.buckets)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _keys(text: Column, min_chars: int) -> Column:
    """Per line, what is compared: without outer white space, A-Z as a-z; null if too short."""
    trimmed = lambda line: F.btrim(line, F.lit(WHITE_SPACE))
    return F.transform(_lines(F.translate(text, UPPER, LOWER)), lambda x: let(trimmed(x), lambda k: F.when(F.length(k) >= min_chars, k)))


def _hash(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("high"), F.xxhash64(F.lit("low"), key).alias("low")]


def _batch_of(spark_docs: DataFrame, batches: int) -> Column:
    """Number of a document's batch, 0 for the largest ids; null ids come last."""
    shares = [1 - i / batches for i in range(1, batches)]
    bounds = spark_docs.agg(F.percentile_approx("doc_id", shares, 1000)).first()[0] or []
    later = [F.coalesce(F.col("doc_id") <= F.lit(b), F.lit(True)).cast("int") for b in bounds]
    return reduce(Column.__add__, later, F.lit(0))


def without_common_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)``: every document without the lines that many others hold.

    Lines are compared without outer white space and with A-Z as a-z. One of at least
    ``min_chars`` characters in at least ``min_docs`` documents stays only in the document
    with the largest id, there as often as it occurs. Ids must be numbers. A null or
    empty text is one empty line. Every row counts as a document: rows that share the
    largest id all keep the line, and null ids rank below all others.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    batch = _batch_of(named, batches)
    runs, verdicts = LineRuns(spark), []
    for number in range(batches):
        own = F.explode(F.array_compact(F.array_distinct(_keys(F.col("text"), min_chars)))).alias("key")
        keys = named.where(batch == number).select("doc_id", own).select("doc_id", *_hash(F.col("key")))
        counted = keys.groupBy(*HASH).agg(F.count("*").alias("docs"), F.max("doc_id").alias("newest"))
        met = stored(runs.with_seen(counted), "batch-lines")
        runs.add(met)
        repeated = met.where("seen > 0 or docs > 1")
        is_new = F.col("seen") == 0
        verdicts.append(repeated.select(*HASH, F.lit(number).alias("batch"), "newest", is_new.alias("is_new"), (F.col("seen") + F.col("docs")).alias("total")))

    judged = reduce(DataFrame.union, verdicts)
    open_ = judged.where(F.col("total") < min_docs)
    late = runs.with_seen(open_).where(F.col("seen") >= min_docs).select(judged.columns)
    common = stored(judged.where(F.col("total") >= min_docs).union(late), "common-lines")

    row = F.xxhash64("doc_id", "text").alias("row")
    places = named.select("doc_id", row, batch.alias("batch"), F.posexplode(_keys(F.col("text"), min_chars)).alias("line", "key")).where("key is not null")
    stays = F.col("is_new") & F.col("doc_id").eqNullSafe(F.col("newest"))
    dropped = places.select("doc_id", "row", "batch", "line", *_hash(F.col("key"))).join(common, [*HASH, "batch"]).where(~stays)
    dropped = dropped.groupBy(F.col("doc_id").alias("id"), F.col("row").alias("id_row")).agg(F.collect_set("line").alias("dropped"))
    joined = named.withColumn("row", row).join(dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("row") == F.col("id_row")), "left")

    def kept(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    return joined.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(let(_lines(F.col("text")), kept)).alias("text"),
        F.size(_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
    )
