"""Physical plans: filters reach the Parquet scan, rankings avoid a global sort,
and lookups run without Python."""

from __future__ import annotations

from pyspark.sql import functions as F

from postlens.operators import lookup
from postlens.plans import lookups, storing
from tests.conftest import scale


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_is_pushed_into_the_scan(spark, out_dir):
    path = f"{out_dir}/by_year"
    storing.partition_posts_by_year(spark, scale("sf0.01"), out=path)
    df = storing.read_posts_in_range(spark, path, "2016-01-01", "2017-01-01")
    text = plan(df)
    assert "PartitionFilters: [isnotnull(year" in text
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date" in text
    years = {r[0] for r in df.select("year").distinct().collect()}
    assert years == {2016}


def test_ranked_page_has_no_global_sort(spark):
    page = lookups.ten_most_retweeted(spark, scale("sf0.01"))
    text = plan(page)
    assert "TakeOrderedAndProject" in text


def test_lookups_run_without_python(spark):
    for job in (lookups.lookup_batch_results, lookups.lookup_batch_pages, lookups.lookup_filter_matches):
        text = plan(job(spark, scale("sf0.01")))
        assert "Python" not in text and "ArrowEval" not in text


def test_scan_reads_only_needed_columns(spark):
    text = plan(lookups.count_posts_in_year(spark, scale("sf0.01")))
    assert "content" not in text.split("ReadSchema")[1].split("\n")[0]


def test_large_pages_keep_the_partial_top_k(spark):
    from postlens.plans import inputs

    root = scale("sf0.01")
    requests = inputs.lookup_requests(spark, root).withColumn("row_limit", F.lit(5000))
    pages = lookup.batch_pages(requests, inputs.posts(spark, root))
    assert "WindowGroupLimit" in plan(pages)


def test_pages_rank_without_text(spark):
    text = plan(lookups.lookup_batch_pages(spark, scale("sf0.01")))
    ranking = text[text.index("WindowGroupLimit") :]
    shuffled = ranking[: ranking.index("match_key")]
    assert "content" not in shuffled
