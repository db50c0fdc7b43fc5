"""Hand-written export records and the rules they pin: typing, rejection, first record wins,
filters, ordering, aggregates, pages and fetches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postlens.functions.parsing import parse_post_date
from postlens.operators import lookup, post_groups
from postlens.operators.filters import PostFilter
from postlens.operators.posts import bad_records, load_report, posts_from_records
from postlens.plans.store import PostStore
from postlens.schema import EXPORT_RECORDS

# Made-up export records for the tests.
RECORDS = [
    ("a.csv", 1, "1", "u1", "trade deal", "2019-01-01 00:00:00", "10", "5", "@ann @bob", "#Trade", ""),
    ("a.csv", 2, "2", "u2", 'say "hi",\nok', "2019-12-31 23:59:59", "0", "100", "", "#trade #Jobs", "NYC"),
    ("a.csv", 3, "3", "u3", "border", "2020-01-01 00:00:00", "", "7", "@ann,@bob", "", ""),
    ("a.csv", 4, "4", "u4", "", "2018-6-5 1:02:03", "30", "", "@", "##Jobs#", ""),
    ("a.csv", 5, "1.2E+18", "u5", "trade deal", "2019-07-04 12:00:00", "10", "20", "@bob", "", ""),
    ("a.csv", 6, "1", "u6", "late duplicate", "2017-01-01 00:00:00", "999", "999", "", "", ""),
]


@pytest.fixture()
def records(spark):
    return spark.createDataFrame(RECORDS, EXPORT_RECORDS)


@pytest.fixture()
def posts(records):
    return posts_from_records(records).cache()


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_first_record_wins_and_fields_are_typed(posts):
    rows = by_id(posts)
    assert sorted(rows) == ["1", "1.2E+18", "2", "3", "4"]
    assert rows["1"]["link"] == "u1"
    assert rows["3"]["retweets"] is None
    assert rows["3"]["mentions"] == ["ann,@bob"]
    assert rows["3"]["hashtags"] is None
    assert rows["4"]["content"] == ""
    assert rows["4"]["date"] == dt.datetime(2018, 6, 5, 1, 2, 3)
    assert rows["4"]["mentions"] == [""]
    assert rows["4"]["hashtags"] == ["Jobs"]
    assert rows["2"]["content"] == 'say "hi",\nok'
    assert rows["2"]["geo"] == "NYC" and rows["1"]["geo"] is None
    assert rows["1"]["raw_payload"] == "{}"


def test_tag_split_on_unicode_white_space(spark):
    # Made-up record with a no-break space, a doubled space and a 0x1F separator between tags.
    rec = [("b.csv", 1, "9", "u", "x", "2019-01-01 00:00:00", "1", "1", "@a @b  @c\x1f@d", "#x", "")]
    rows = by_id(posts_from_records(spark.createDataFrame(rec, EXPORT_RECORDS)))
    assert rows["9"]["mentions"] == ["a", "b", "c", "d"]


def test_bad_record_rejects_its_whole_file(spark):
    # Made-up files: the second holds a count with a fraction and a date without a time.
    rec = [
        ("a.csv", 1, "1", "u", "x", "2019-01-01 00:00:00", "1", "1", "", "", ""),
        ("b.csv", 1, "2", "u", "y", "2019-01-01 00:00:00", "12.0", "1", "", "", ""),
        ("b.csv", 2, "3", "u", "z", "2019-01-02", "1", "1", "", "", ""),
        ("b.csv", 3, "4", "u", "w", "2019-02-30 00:00:00", "1", "2147483648", "", "", ""),
        ("c.csv", 1, "5", "u", "v", "2019-01-01 00:00:60", "1", "1", "", "", ""),
    ]
    df = spark.createDataFrame(rec, EXPORT_RECORDS)
    assert sorted(by_id(posts_from_records(df))) == ["1"]
    reasons = {(r["src_file"], r["row_no"]): r["reason"] for r in bad_records(df).collect()}
    assert reasons == {("b.csv", 1): "retweets", ("b.csv", 2): "date", ("b.csv", 3): "date", ("c.csv", 1): "date"}
    report = {r["src_file"]: (r["status"], r["first_bad_row"], r["rows_added"]) for r in load_report(df).collect()}
    assert report == {"a.csv": ("loaded", None, 1), "b.csv": ("rejected", 1, 0), "c.csv": ("rejected", 1, 0)}


def test_filters(posts):
    def count(flt):
        return lookup.count_posts(posts, flt).first()[0]

    assert count(PostFilter(date_from="2019-01-01", date_to="2020-01-01")) == 3
    assert sorted(by_id(posts.where(PostFilter(mentions_contains=("bob",)).condition()))) == ["1", "1.2E+18"]
    assert sorted(by_id(posts.where(PostFilter(hashtags_contains=("Trade",)).condition()))) == ["1"]
    assert count(PostFilter(hashtags_contains=("#Trade",))) == 0
    assert sorted(by_id(posts.where(PostFilter(hashtags_contains=("Jobs",)).condition()))) == ["2", "4"]
    assert count(PostFilter(min_retweets=0)) == 4
    assert count(PostFilter()) == 5


def test_adjacent_ranges_add_up(posts):
    def count(lo, hi):
        return lookup.count_posts(posts, PostFilter(date_from=lo, date_to=hi)).first()[0]

    assert count("2017-01-01", "2019-07-01") + count("2019-07-01", "2021-01-01") == count("2017-01-01", "2021-01-01")


def test_aggregates(posts, spark):
    row = lookup.aggregate_engagement(posts).first()
    assert (row.row_count, row.avg_retweets, row.avg_favorites, row.sum_retweets, row.sum_favorites) == (5, 12.5, 33.0, 50, 132)
    empty = lookup.aggregate_engagement(posts, PostFilter(min_retweets=10**6)).first()
    assert (empty.row_count, empty.avg_retweets, empty.avg_favorites, empty.sum_retweets, empty.sum_favorites) == (0, 0.0, 0.0, 0, 0)


def test_orderings(posts):
    ids = [r["id"] for r in lookup.top_posts(posts, "retweets", "desc", 50).orderBy("rank").collect()]
    assert ids == ["3", "4", "1", "1.2E+18", "2"]
    page = lookup.top_posts(posts, "engagement", "desc", 50).orderBy("rank")
    shown = page.select("id", lookup.lookup_row_columns()[6]).collect()
    assert [r[0] for r in shown] == ["3", "4", "2", "1.2E+18", "1"]
    assert [r[1] for r in shown] == [7, 30, 100, 30, 15]
    assert lookup.top_posts(posts, "retweets", "desc", 2).count() == 2
    assert lookup.top_posts(posts, "retweets", "desc", 0).count() == 0
    asc = [r["id"] for r in lookup.top_posts(posts, "retweets", "ASC", 50).orderBy("rank").collect()]
    assert asc == ["2", "1", "1.2E+18", "4", "3"]


def test_fetch_keeps_request_order_and_repeats(posts):
    rows = lookup.fetch_by_ids(posts, ["2", "9", "1", "2"]).orderBy("position").collect()
    assert [r["id"] for r in rows] == ["2", "1", "2"]


def test_batch_requests(spark, posts):
    # Made-up batch of lookup requests.
    reqs = spark.createDataFrame(
        [
            ("b", 0, "count", [], None, None, [], [], None, None, None, "desc", 50),
            ("b", 1, "select", [], None, None, [], [], None, None, "retweets", "desc", 2),
            ("b", 2, "aggregate", [], None, None, [], [], None, None, None, "desc", 50),
            ("b", 3, "fetch_by_ids", ["2", "9", "1", "2"], None, None, [], [], None, None, None, "desc", 1),
            ("b", 4, "Count", [], "2019-01-01", "", [], [], 0, None, "likes", "", 0),
        ],
        "batch_id string, op_index int, operation string, ids array<string>, date_from string, date_to string, "
        "mentions_contains array<string>, hashtags_contains array<string>, min_retweets bigint, "
        "min_favorites bigint, order_by string, order_direction string, row_limit int",
    )
    results = {r["op_index"]: r for r in lookup.batch_results(reqs, posts).collect()}
    assert results[0]["row_count"] == 5 and results[0]["avg_retweets"] is None
    assert results[1]["row_count"] == 5
    assert results[2]["sum_favorites"] == 132
    assert results[3]["row_count"] == 3
    assert results[4]["operation"] == "Count" and results[4]["row_count"] == 3
    pages = lookup.batch_pages(reqs, posts).orderBy("op_index", "position").collect()
    assert [(r["op_index"], r["id"]) for r in pages] == [(1, "3"), (1, "4"), (3, "2"), (3, "1"), (3, "2")]


def test_reload_adds_nothing(spark, records, out_dir):
    store = PostStore(spark, out_dir)
    store.create_missing()
    assert store.load_exports(records) == 5
    assert store.load_exports(records) == 0
    assert store.posts().count() == 5
    assert by_id(store.posts())["1"]["link"] == "u1"


def test_restart_after_half_written_batch(spark, out_dir):
    # Made-up records spread over five files, the third rejected.
    rec = []
    for f in range(5):
        for n in range(1, 4):
            date = "2019-01-01 00:00:00" if not (f == 2 and n == 2) else "bad"
            rec.append((f"f{f}.csv", n, str(n + f), "u", f"t{f}{n}", date, "1", "2", "", "", ""))
    df = spark.createDataFrame(rec, EXPORT_RECORDS)
    once = sorted(tuple(r) for r in posts_from_records(df).collect())
    store = PostStore(spark, out_dir)
    store.create_missing()
    store.load_exports(df, files_per_batch=2, max_batches=1, stop_before_commit=True)
    assert store.posts().count() == 0
    store.load_exports(df, files_per_batch=2, max_batches=1)
    store.load_exports(df, files_per_batch=1, max_batches=1, stop_before_commit=True)
    store.load_exports(df)
    assert sorted(tuple(r) for r in store.posts().collect()) == once
    statuses = {r["unit"]: r["status"] for r in store.posts_table.commits().collect()}
    assert statuses["f2.csv"] == "rejected"


def test_restarts_grow_slower_than_files(spark, out_dir):
    from postlens.plans.storing import resume_post_load

    # Made-up records, one in each of 20 files; two files bring each id.
    rec = [(f"f{f:02d}.csv", 1, str(f // 2), "u", f"t{f}", "2019-01-01 00:00:00", "1", "2", "", "", "") for f in range(20)]
    df = spark.createDataFrame(rec, EXPORT_RECORDS)
    df.write.parquet(f"{out_dir}/tables/post_export.parquet")
    loaded = resume_post_load(spark, f"{out_dir}/tables", out=f"{out_dir}/store", files_per_batch=3)
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, posts_from_records(df).collect()))
    commits = PostStore(spark, f"{out_dir}/store").posts_table.commits()
    assert [r["count"] for r in commits.groupBy("batch").count().orderBy("batch").collect()] == [3, 6, 11]


def test_file_in_two_parts_loads_whole(spark, records, out_dir):
    store = PostStore(spark, out_dir)
    store.create_missing()
    assert store.load_exports(records.where("row_no <= 2")) == 2
    assert store.load_exports(records.where("row_no > 2")) == 3
    assert store.load_exports(records) == 0
    assert by_id(store.posts()) == by_id(posts_from_records(records))
    assert store.posts_table.commits().agg({"rows_added": "sum"}).first()[0] == 5


def test_rejected_file_stays_rejected(spark, records, out_dir):
    store = PostStore(spark, out_dir)
    store.create_missing()
    # Made-up malformed date in the first part.
    bad = records.where("row_no = 1").selectExpr("* EXCEPT (date)", "'soon' AS date")
    assert store.load_exports(bad) == 0
    assert store.load_exports(records.where("row_no > 1")) == 0
    assert store.posts().count() == 0


def test_unparseable_bound_keeps_nothing(spark, posts):
    # Made-up requests: one with a malformed date bound, one with none.
    reqs = spark.createDataFrame(
        [("b", 0, "count", [], "not a date", None, [], [], None, None, None, "desc", 50),
         ("b", 1, "count", [], "", None, [], [], None, None, None, "desc", 50)],
        "batch_id string, op_index int, operation string, ids array<string>, date_from string, date_to string, "
        "mentions_contains array<string>, hashtags_contains array<string>, min_retweets bigint, "
        "min_favorites bigint, order_by string, order_direction string, row_limit int",
    )
    got = {r["op_index"]: r["matches"] for r in lookup.filter_matches(reqs, posts).collect()}
    assert got == {0: 0, 1: 5}


def test_tag_requests_count_each_post_once(spark, posts):
    # Made-up requests whose tags a post can share more than once.
    reqs = spark.createDataFrame(
        [("b", 0, "count", [], None, None, ["ann", "bob", "bob"], [], None, None, None, "desc", 50),
         ("b", 1, "count", [], None, None, [], ["Trade", "trade", "Jobs"], None, None, None, "desc", 50),
         ("b", 2, "count", [], None, None, ["bob"], ["Jobs"], None, None, None, "desc", 50),
         ("b", 3, "count", ["1", "2", "1"], None, None, ["bob"], [], None, None, None, "desc", 50)],
        "batch_id string, op_index int, operation string, ids array<string>, date_from string, date_to string, "
        "mentions_contains array<string>, hashtags_contains array<string>, min_retweets bigint, "
        "min_favorites bigint, order_by string, order_direction string, row_limit int",
    )
    got = {r["op_index"]: r["matches"] for r in lookup.filter_matches(reqs, posts).collect()}
    assert got == {0: 2, 1: 3, 2: 0, 3: 1}


def test_lookups_do_not_list_matches(spark):
    """Requests that keep every post meet a few groups of posts, however many posts there are."""
    from postlens.operators.post_groups import Intervals, _asked, _prepared

    asked = [(f"b{n}", 0, [], "2019-01-01" if n % 2 else None, None, [], [], n % 3 or None, None) for n in range(30)]
    schema = ("batch_id string, op_index int, ids array<string>, date_from string, date_to string, mentions_contains array<string>, "
              "hashtags_contains array<string>, min_retweets bigint, min_favorites bigint")
    _, others = _prepared(spark.createDataFrame(asked, schema))
    assert _asked(others, Intervals(others), ["batch_id"]).count() <= 60


def test_tag_filters_meet_sums_of_posts(spark, monkeypatch):
    # Made-up posts: all carry one common tag, and each a tag of its own that no request names.
    posts = spark.range(2_000).selectExpr(
        "string(id) AS id", "timestamp'2019-01-01' AS date", "array('all', concat('own', id)) AS mentions",
        "CAST(NULL AS array<string>) AS hashtags", "int(id) AS retweets", "1 AS favorites",
    )
    schema = "batch_id string, op_index int, ids array<string>, date_from string, date_to string, mentions_contains array<string>, hashtags_contains array<string>, min_retweets long, min_favorites long"
    requests = spark.createDataFrame([("b", i, [], None, None, ["all", f"other{i}"], [], 1_000 if i else None, None) for i in range(3)], schema)
    met, by_tags = [], post_groups._by_tags
    monkeypatch.setattr(post_groups, "_by_tags", lambda filters, rows, columns: met.append(rows.count()) or by_tags(filters, rows, columns))
    totals = post_groups.match_totals(requests, posts, ["batch_id", "op_index"]).collect()
    assert {r.op_index: r.n for r in totals} == {0: 2_000, 1: 1_000, 2: 1_000}
    assert max(met) < 200


def test_dates_are_read_in_two_passes_over_their_text(spark):
    # Made-up dates, good ones first.
    texts = ["2018-6-5 1:02:03", "0001-01-01\u00a0\t00:00:00", "2020-02-29 23:59:59", "0000-01-01 00:00:00", "2019-02-29 00:00:00",
             "2019-01-01 24:00:00", "2019-01-01 00:00:60", "2019-13-01 00:00:00", "2019-01-01T00:00:00", "2019-01-01 00:00:00\n", "2019-01-01", "", None]
    dates = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_post_date(F.col("t")).cast("string").alias("date"))
    assert [r.date for r in dates.collect()] == ["2018-06-05 01:02:03", "0001-01-01 00:00:00", "2020-02-29 23:59:59", *[None] * 10]
    assert str(parse_post_date(F.col("t"))).lower().count("(?u)") <= 2
