"""Every version of a post that exports bring, with its original record for audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.config import new_run_dir
from postlens.operators.posts import file_summary, typed_fields
from postlens.plans import inputs
from postlens.plans.deliveries import delivered_records
from postlens.plans.tables import read_back, write_table
from postlens.schema import EXPORT_FIELDS

POSITION = ["delivery", "src_file", "row_no"]
COLUMNS = ["id", "link", "version", "src_file", "row_no", "content", "retweets", "favorites", "raw_payload"]


def records_of_good_files(records: DataFrame, delivery: int, required: tuple[str, ...] = ()) -> DataFrame:
    """Records of the files without a bad record, marked with the number of their ``delivery``."""
    good = file_summary(records, required).where("first_bad_row IS NULL").select("src_file")
    return records.join(good, "src_file", "left_semi").withColumn("delivery", F.lit(delivery))


def post_versions(records: DataFrame) -> DataFrame:
    """One row per version of each post, from records in order of delivery, file and row.

    A record is a new version if its text or counts differ from the record before it
    with the same id and link. Versions are found on digests of the text; only the
    records that made one are then read in full. Copies of a record change nothing.
    """
    payload = F.to_json(F.struct(*EXPORT_FIELDS), {"ignoreNullFields": "false"}).alias("raw_payload")
    typed = records.select(*POSITION, *typed_fields(), payload)
    state = F.struct(F.sha2("content", 256).alias("text"), "retweets", "favorites")
    by_post = Window.partitionBy("id", "link").orderBy(*POSITION)
    before = typed.select("id", "link", *POSITION, state.alias("state")).withColumn("before", F.lag("state").over(by_post))
    changed = before.where(~F.col("state").eqNullSafe(F.col("before"))).withColumn("version", F.row_number().over(by_post))
    full = typed.drop("id", "link").join(changed.select("id", "link", "version", *POSITION), POSITION)
    return full.dropDuplicates(["id", "link", "version"]).select(*COLUMNS)


def post_version_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the versions of all posts in the exports and in the delivered CSV files, and read them back."""
    out = out or new_run_dir(spark, "post_version_history")
    exported = records_of_good_files(inputs.export_records(spark, root), 0)
    delivered = records_of_good_files(delivered_records(spark, root), 1, ("id", "link", "content"))
    write_table(post_versions(exported.unionByName(delivered)), out, range_by=["id", "link"], sort_by=["id", "link", "version"])
    return read_back(spark, out, COLUMNS)
