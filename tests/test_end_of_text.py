"""Values end where their text ends: a trailing line break makes them malformed."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from postlens.functions import answers, parsing
from postlens.plans import storing
from tests.conftest import scale


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r", " "])
def test_line_break_after_a_value_is_refused(spark, end):
    row = spark.createDataFrame([("2019-01-01 00:00:00", "10")], "date string, count string")
    late = row.select(F.concat("date", F.lit(end)).alias("date"), F.concat("count", F.lit(end)).alias("count"))
    values = [parsing.parse_post_date(F.col("date")), parsing.parse_count(F.col("count"))]
    assert None not in row.select(*values).first()
    assert late.select(*values).first() == (None, None)


def test_count_text_in_an_answer_may_not_end_in_a_line_break(spark):
    replies = [(r'{"count": "3"}',), (r'{"count": "3\n"}',), (r'{"count": "3\r\n"}',)]
    value = answers.integer_value(answers.field(F.parse_json("reply"), "count"))
    assert [r[0] for r in spark.createDataFrame(replies, "reply string").select(value).collect()] == [3, None, None]


def test_range_that_ends_at_new_year_does_not_open_the_next_year(spark, out_dir):
    storing.partition_posts_by_year(spark, scale("sf0.01"), out=out_dir)
    posts = storing.read_posts_in_range(spark, out_dir, "2016-01-01", "2017-01-01")
    for file in Path(out_dir, "year=2017").glob("*.parquet"):
        file.write_text("made up for the test: any read of this file fails")
    for file in Path(out_dir, "year=2017").glob(".*.crc"):
        file.unlink()
    assert posts.count() > 0
