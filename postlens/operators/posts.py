"""From raw export records to the typed ``posts`` table.

Rules:

* a record is bad when its date is not a valid export date-time, or a
  non-empty count is not a 32-bit integer;
* a file with any bad record adds nothing;
* files are taken in ascending name order and records by number, and the
  first record of each id wins.

Everything here is lazy. Grouping by file and by id uses partial aggregation,
so a file or an id holding a large share of all records is combined on the map
side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.parsing import (
    empty_to_null,
    parse_count,
    parse_hashtags,
    parse_mentions,
    parse_post_date,
)
from postlens.schema import EXPORT_FIELDS, POST_COLUMNS

TYPED_COLUMNS = ["id", "link", "content", "date", "retweets", "favorites", "mentions", "hashtags", "geo"]


def with_all_fields(records: DataFrame) -> DataFrame:
    """Add any export field the records lack as NULL text, so files missing optional headers load."""
    for name in EXPORT_FIELDS:
        if name not in records.columns:
            records = records.withColumn(name, F.lit(None).cast("string"))
    return records


def failing_field(records: DataFrame, required: tuple[str, ...] = ()) -> Column:
    """The first field that fails typing, in the order date, retweets, favorites, or a ``required``
    field without a value; NULL if none."""
    date_ok = parse_post_date(F.col("date")).isNotNull()
    rt = F.col("retweets")
    fav = F.col("favorites")
    rt_ok = rt.isNull() | (rt == "") | parse_count(rt).isNotNull()
    fav_ok = fav.isNull() | (fav == "") | parse_count(fav).isNotNull()
    absent = [F.when(F.col(name).isNull(), F.lit(name)) for name in required]
    failed = F.when(~date_ok, F.lit("date")).when(~rt_ok, F.lit("retweets")).when(~fav_ok, F.lit("favorites"))
    return F.coalesce(failed, *absent) if absent else failed


def typed_fields() -> list[Column]:
    """The typed post columns computed from the text fields of one record."""
    return [
        F.col("id"),
        F.col("link"),
        F.coalesce(F.col("content"), F.lit("")).alias("content"),
        parse_post_date(F.col("date")).alias("date"),
        parse_count(F.col("retweets")).alias("retweets"),
        parse_count(F.col("favorites")).alias("favorites"),
        parse_mentions(F.col("mentions")).alias("mentions"),
        parse_hashtags(F.col("hashtags")).alias("hashtags"),
        empty_to_null(F.col("geo")).alias("geo"),
    ]


def classify_records(records: DataFrame, required: tuple[str, ...] = ()) -> DataFrame:
    """Every record with ``reason``: the failing field, or NULL for a good record."""
    records = with_all_fields(records)
    return records.select("src_file", "row_no", *EXPORT_FIELDS, failing_field(records, required).alias("reason"))


def bad_records(records: DataFrame) -> DataFrame:
    """``src_file, row_no, id, reason`` of every record that fails typing."""
    return classify_records(records).where(F.col("reason").isNotNull()).select("src_file", "row_no", "id", "reason")


def normalize_records(records: DataFrame) -> DataFrame:
    """Every good record typed, repeats and rejected files included, with its file and position."""
    return (
        classify_records(records)
        .where(F.col("reason").isNull())
        .select("src_file", "row_no", *typed_fields())
    )


def file_summary(records: DataFrame, required: tuple[str, ...] = ()) -> DataFrame:
    """Per export file: ``records`` and ``first_bad_row`` (NULL when every record is good)."""
    return (
        classify_records(records, required)
        .groupBy("src_file")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min(F.when(F.col("reason").isNotNull(), F.col("row_no"))).alias("first_bad_row"),
        )
    )


def accepted_records(records: DataFrame) -> DataFrame:
    """Typed records of the files that hold no bad record.

    The per-file verdict is one row per file; the join lets adaptive execution
    broadcast it when it is small and shuffle otherwise.
    """
    classified = classify_records(records)
    rejected = classified.where(F.col("reason").isNotNull()).select("src_file").distinct()
    return (
        classified.join(rejected, "src_file", "left_anti")
        .select("src_file", "row_no", *typed_fields())
    )


def first_record_per_id(typed: DataFrame) -> DataFrame:
    """Keep, for each id, the record first in (src_file, row_no) order.

    The winner of each id is chosen in a narrow aggregate (id and position
    only, reduced on each map task first), then records are semi-joined on
    (id, src_file, row_no). The join hashes on all three keys, so an id
    with a huge number of records is spread over many tasks, and columns a
    query never uses are not read from the scan.
    """
    winners = typed.groupBy("id").agg(F.min(F.struct("src_file", "row_no")).alias("w")).select(
        "id", F.col("w.src_file").alias("src_file"), F.col("w.row_no").alias("row_no")
    )
    return typed.join(winners, ["id", "src_file", "row_no"], "left_semi")


def posts_from_records(records: DataFrame, keep_origin: bool = False) -> DataFrame:
    """The posts table built from export records in one pass.

    With ``keep_origin`` the winning record's ``src_file`` and ``row_no`` are kept.
    """
    posts = first_record_per_id(accepted_records(records)).withColumn("raw_payload", F.lit("{}"))
    cols = (["src_file", "row_no"] if keep_origin else []) + POST_COLUMNS
    return posts.select(*cols)


def load_report(records: DataFrame) -> DataFrame:
    """Per export file: records, status, first bad row and the number of posts it added."""
    added = (
        posts_from_records(records, keep_origin=True)
        .groupBy("src_file")
        .agg(F.count(F.lit(1)).alias("rows_added"))
    )
    return (
        file_summary(records)
        .join(added, "src_file", "left")
        .select(
            "src_file",
            "records",
            F.when(F.col("first_bad_row").isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
            "first_bad_row",
            F.coalesce(F.col("rows_added"), F.lit(0)).cast("long").alias("rows_added"),
        )
    )
