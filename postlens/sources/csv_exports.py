"""Raw CSV export files as records, and records as CSV files.

Every file is bound by its own header row: columns may come in any order, and
missing ones become NULL. Quoted fields may hold commas, doubled quotes and line
breaks, so a file is taken apart as a whole, first into records and then into
fields, both with built-in functions. Spark's own CSV reader is not used on
foreign files, because it cannot tell an empty field from a missing one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.schema import EXPORT_FIELDS, EXPORT_RECORDS

REQUIRED_HEADERS = ("id", "link", "content", "date")

# Quantifiers are possessive, so fields of any length take linear time and no stack.
_QUOTED = r'"(?:[^"]++|"")*+"'
_RECORD = rf'((?:{_QUOTED}|[^"\r\n]++|")*+)(?:\r\n|[\r\n]|\z)'
_FIELD = rf",({_QUOTED}|[^,]*+)"

# How this library writes CSV: quotes doubled, white space and line breaks kept.
WRITTEN_CSV = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def fields_of(record: Column) -> Column:
    """The fields of one record as read, without their quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1))
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(raw, lambda f: F.when(f.startswith('"'), inner(f)).otherwise(f))


def records_of(text: Column) -> Column:
    """The records of a CSV text, without empty lines."""
    body = F.regexp_replace(text, "^\ufeff", "")
    return F.filter(F.regexp_extract_all(body, F.lit(_RECORD), F.lit(1)), lambda r: r != "")


def bound_fields(fields: Column, names: tuple[str, ...] | list[str]) -> list[Column]:
    """The named fields of a record, found by the column ``header``, the names in reverse order."""

    def bound(name: str) -> Column:
        place = F.array_position("header", name)
        return F.when(place > 0, F.get(fields, (F.size("header") - place).cast("int"))).alias(name)

    return [bound(name) for name in names]


def parse_csv_files(files: DataFrame, path_col: str, body_col: str, required: tuple[str, ...] = ()) -> DataFrame:
    """Export records of a table with one CSV file per row.

    ``row_no`` counts from 1 after the header; empty lines do not count. A field is
    NULL if the header lacks its column or the record ends before it. Of repeated
    header names the last counts. A file whose header lacks a ``required`` column
    is an error; files without any record give no row.
    """
    split = files.select(F.col(path_col).alias("src_file"), records_of(F.col(body_col)).alias("records"))
    split = split.where(F.size("records") > 0).withColumn("header", F.reverse(fields_of(F.get("records", F.lit(0)))))
    for name in required:
        missing = F.concat(F.col("src_file"), F.lit(f": missing required column {name}"))
        split = split.where(F.assert_true(F.array_contains("header", name), missing).isNull())
    rows = split.select("src_file", "header", F.posexplode("records").alias("row_no", "record")).where("row_no > 0")
    rows = rows.select("src_file", "header", F.col("row_no").cast("long"), fields_of(F.col("record")).alias("fields"))

    return rows.select("src_file", "row_no", *bound_fields(F.col("fields"), EXPORT_FIELDS))


def read_export_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Export records (``src_file, row_no`` and the nine text fields) of the CSV files at ``paths``.

    A path that matches no file is an error. A file is one Spark string, so it must be under 2 GB;
    ``large_csv.read_large_csv`` reads larger ones.
    """
    files = spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("path"), "value")
    return parse_csv_files(files, "path", "value", REQUIRED_HEADERS)


def write_records_csv(records: DataFrame, path: str) -> None:
    """Write export records as CSV files under ``path``, with their file and position.

    CSV has no NULL, so a last column, ``missing``, names the fields without a value.
    """
    absent = F.concat_ws(" ", *(F.when(F.col(c).isNull(), F.lit(c)) for c in EXPORT_FIELDS))
    records.select(*EXPORT_RECORDS.fieldNames(), absent.alias("missing")).write.options(**WRITTEN_CSV).csv(path)


def read_records_csv(spark: SparkSession, path: str) -> DataFrame:
    """The records that :func:`write_records_csv` wrote, exactly."""
    written = f"src_file string, row_no long, {', '.join(f'{c} string' for c in [*EXPORT_FIELDS, 'missing'])}"
    read = spark.read.options(**WRITTEN_CSV, multiLine="true").schema(written).csv(path)
    absent = F.split(F.coalesce("missing", F.lit("")), " ")
    fields = (F.when(~F.array_contains(absent, c), F.coalesce(c, F.lit(""))).alias(c) for c in EXPORT_FIELDS)
    return read.select("src_file", "row_no", *fields)
