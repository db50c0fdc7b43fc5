"""Very large CSV files as records, read by many tasks at once.

A field in quotes may hold line breaks, so a task that starts in the middle of a file
cannot tell which line breaks end a record. Whether a place lies inside quotes depends
only on the number of quote marks before it. So every byte range first reports how many
it holds; a running sum over the ranges of a file then tells each range, and so each of its
lines, whether it starts inside a field. Lines of one record are joined again, and all
records are taken apart in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.schema import EXPORT_FIELDS
from postlens.sources.csv_exports import REQUIRED_HEADERS, bound_fields, fields_of, records_of


def _quotes(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit('"')))).cast("long")


def _lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line with its file, the byte range it was read in and its order in that range."""
    read = spark.read.option("lineSep", "\n").text(paths)
    return read.select(
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )


def read_large_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """As ``csv_exports.read_export_csv``, for files of any size: only one record must fit into a task.

    Quote marks may stand only around fields, and doubled inside them. Text is moved
    twice: to put the lines of a range in order, and to number the records of a file.
    """
    lines = _lines(spark, paths)
    in_file, in_range = Window.partitionBy("src_file"), Window.partitionBy("src_file", "range")
    before = lambda w, order: w.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    upto = lambda w, order: w.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)

    # Ranges report their quote marks, and learn how many stand before them.
    marks = lines.groupBy("src_file", "range").agg(F.sum(_quotes(F.col("value"))).alias("marks"))
    inside = F.coalesce(F.sum("marks").over(before(in_file, "range")), F.lit(0)) % 2
    marks = marks.select("src_file", "range", inside.alias("inside"))
    opened = F.coalesce(F.sum(_quotes(F.col("value"))).over(before(in_range, "line")), F.lit(0))
    placed = lines.withColumn("opened", opened).join(marks, ["src_file", "range"])
    starts = placed.withColumn("starts", ((F.col("opened") + F.col("inside")) % 2 == 0).cast("long"))
    numbered = starts.withColumn("number", F.sum("starts").over(upto(in_range, "line")))

    # Lines before the first record of a range belong to the last record of an earlier one.
    counts = starts.groupBy("src_file", "range").agg(F.sum("starts").alias("records"))
    earlier = F.coalesce(F.sum("records").over(before(in_file, "range")), F.lit(0))
    counts = counts.select("src_file", "range", earlier.alias("earlier"))
    pieces = numbered.join(counts, ["src_file", "range"]).withColumn("number", F.col("number") + F.col("earlier"))
    ordered = F.array_sort(F.collect_list(F.struct("range", "line", "value")))
    text = F.array_join(F.transform(ordered, lambda x: x["value"]), "\n")
    whole = pieces.groupBy("src_file", "number").agg(text.alias("text"))

    # A line may still hold several records, parted by a lone carriage return.
    found = whole.select("src_file", "number", F.posexplode(records_of(F.col("text"))).alias("part", "record"))
    first = found.groupBy("src_file").agg(F.min_by("record", F.struct("number", "part")).alias("header"), F.min(F.struct("number", "part")).alias("at"))
    headers = first.withColumn("header", F.reverse(fields_of(F.col("header"))))
    for name in REQUIRED_HEADERS:
        missing = F.concat(F.col("src_file"), F.lit(f": missing required column {name}"))
        headers = headers.where(F.assert_true(F.array_contains("header", name), missing).isNull())
    return _with_row_numbers(found).join(headers, "src_file").where(F.struct("number", "part") > F.col("at")).select(
        "src_file", "row_no", *bound_fields(fields_of(F.col("record")), EXPORT_FIELDS)
    )


def _with_row_numbers(found: DataFrame, share: int = 1 << 16) -> DataFrame:
    """Records with ``row_no``, from 0 for the header, counted in shares of a file so that no task counts a whole one."""
    found = found.withColumn("share", F.floor(F.col("number") / share))
    sizes = found.groupBy("src_file", "share").agg(F.count("*").alias("size"))
    before = Window.partitionBy("src_file").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("src_file", "share", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier"))
    place = F.row_number().over(Window.partitionBy("src_file", "share").orderBy("number", "part")) - 1
    return found.withColumn("place", place).join(sizes, ["src_file", "share"]).withColumn("row_no", F.col("place") + F.col("earlier"))
