"""Posts stored so that a range on date, retweets or favorites alone reads only part of them.

Each of the three columns is cut into levels that hold about as many posts each. The
bits of a post's three levels are interleaved into one number, and posts are stored in
its order, in parts of equal size: posts of one part are near each other in all three
columns. A small table holds the smallest and largest values of each part, and a read
opens only the parts that its range can meet.
"""

from __future__ import annotations

from functools import cached_property, reduce
from itertools import pairwise
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import new_run_dir
from postlens.plans import inputs
from postlens.schema import POST_COLUMNS

COLUMNS = ["date", "retweets", "favorites"]
BITS = 6
LEVELS = 2**BITS
ROWS_PER_PART = 1_000_000
#: Enough to cut the dates in eight and each count in four.
LEAST_PARTS = 128


def _cuts(quantiles: list[float]) -> list[float]:
    """Level bounds. A value so common that quantiles repeat it gets a level of its own."""
    common = {a for a, b in pairwise(quantiles) if a == b}
    return sorted({-inf, 0.0, inf, *quantiles, *(value + 1 for value in common)})


def _interleaved(levels: list[str]) -> Column:
    """One number from the bits of several levels, the highest bits of all first."""
    n = len(levels)
    bits = [
        F.shiftleft(F.shiftright(F.col(level), bit).bitwiseAND(1), bit * n + n - 1 - i)
        for bit in range(BITS)
        for i, level in enumerate(levels)
    ]
    return reduce(Column.bitwiseOR, bits)


def in_range_order(posts: DataFrame) -> DataFrame:
    """``posts`` with ``place``, their position in the interleaved order. Unknown counts have the highest level."""
    values, levels = [f"{c}_value" for c in COLUMNS], [f"{c}_level" for c in COLUMNS]
    numbers = [F.unix_seconds("date"), F.col("retweets"), F.col("favorites")]
    valued = posts.withColumns({v: n.cast("double") for v, n in zip(values, numbers, strict=True)})
    shares = [i / (LEVELS - 1) for i in range(1, LEVELS - 1)]
    cuts = [_cuts(q) for q in valued.approxQuantile(values, shares, 0.002)]
    placed = Bucketizer(splitsArray=cuts, inputCols=values, outputCols=levels, handleInvalid="keep").transform(valued)
    # Columns with few distinct values use the whole span of levels too.
    spread = {level: F.floor(F.col(level) * LEVELS / len(cut)).cast("int") for level, cut in zip(levels, cuts, strict=True)}
    return placed.withColumns(spread).withColumn("place", _interleaved(levels)).drop(*values, *levels)


class RangeLayout:
    """Posts in parts, with the bounds of each part."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.posts_path = f"{root}/posts"
        self.parts_path = f"{root}/parts"

    def write(self, posts: DataFrame) -> None:
        parts = max(LEAST_PARTS, -(-posts.count() // ROWS_PER_PART))
        ordered = in_range_order(posts).repartitionByRange(parts, "place", *COLUMNS, "id")
        numbered = ordered.withColumn("part", F.spark_partition_id()).sortWithinPartitions("part", "place")
        numbered.select(*POST_COLUMNS, "part").write.partitionBy("part").parquet(self.posts_path)
        bounds = [f(c).alias(f"{name}_{c}") for c in COLUMNS for name, f in (("least", F.min), ("most", F.max))]
        self.stored.groupBy("part").agg(F.count("*").alias("posts"), *bounds).coalesce(1).write.parquet(self.parts_path)

    def parts(self) -> DataFrame:
        return self.spark.read.parquet(self.parts_path)

    @cached_property
    def stored(self) -> DataFrame:
        return self.spark.read.parquet(self.posts_path)

    def opened(self, column: str, low: Column, high: Column | None = None) -> DataFrame:
        """All posts of the parts that may hold ``low <= column < high``; other parts are not read."""
        meets = F.col(f"most_{column}") >= low
        if high is not None:
            meets = meets & (F.col(f"least_{column}") < high)
        numbers = [r.part for r in self.parts().where(meets).select("part").collect()]
        return self.stored.where(F.col("part").isin(numbers))

    def read(self, column: str, low: Column, high: Column | None = None) -> DataFrame:
        """The posts with ``low <= column < high``. Unknown values never match."""
        return self.opened(column, low, high).where(_within(column, low, high)).select(*POST_COLUMNS)


def _within(column: str, low: Column, high: Column | None) -> Column:
    inside = F.col(column) >= low
    return inside if high is None else inside & (F.col(column) < high)


def selective_range_reads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the posts once, read a month, the most retweeted and the most liked, and report the rows each read opened."""
    layout = RangeLayout(spark, out or new_run_dir(spark, "selective_range_reads"))
    layout.write(inputs.posts(spark, root))
    month = [F.lit(f"{day} 00:00:00+00:00").cast("timestamp") for day in ("2016-07-01", "2016-08-01")]
    reads = {"date": month, "retweets": [F.lit(20_000), None], "favorites": [F.lit(100_000), None]}
    stored = layout.parts().agg(F.coalesce(F.sum("posts"), F.lit(0)))
    reports = [
        layout.opened(column, low, high).agg(
            F.lit(column).alias("filter_column"),
            F.count_if(_within(column, low, high)).alias("matches"),
            F.count("*").alias("rows_read"),
        )
        for column, (low, high) in reads.items()
    ]
    return reduce(DataFrame.unionByName, reports).withColumn("rows_stored", stored.scalar())
