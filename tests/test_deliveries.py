"""Deliveries of CSV files: exact reading, loading into the store, and a store kept in step."""

from __future__ import annotations

import csv
import io
import random
import re
from datetime import datetime

import pytest

from postlens.plans import answering, deliveries, inputs, lookups, storing
from postlens.schema import EXPORT_FIELDS, EXPORT_RECORDS
from postlens.sources.csv_exports import parse_csv_files, read_records_csv, write_records_csv
from tests.conftest import scale


def plain_records(files) -> list[tuple]:
    """The records of CSV files by Python's own reader."""
    csv.field_size_limit(10**9)
    rows = []
    for file in files:
        lines = [r for r in csv.reader(io.StringIO(file.body, newline="")) if r]
        for number, record in enumerate(lines[1:], start=1):
            named = dict(zip(lines[0], record, strict=False))
            rows.append((file.file_path, number, *(named.get(c) for c in EXPORT_FIELDS)))
    return sorted(rows, key=lambda r: r[:2])


@pytest.fixture(scope="module")
def root():
    return scale("sf0.01")


def test_delivered_files_read_and_written_exactly(spark, root):
    want = plain_records(inputs.export_files(spark, root).collect())
    assert sorted(map(tuple, deliveries.delivered_records(spark, root).collect())) == want
    assert sorted(map(tuple, deliveries.export_csv_round_trip(spark, root).collect())) == want


def test_odd_files(spark):
    long = "x" * 300_000
    bodies = {
        "a": 'id,content,id\r1,"a ""b"", \r\n",2\r\r3,,\r4',
        "b": f'content,id\n"{long}",1\n',
        "c": "id,content\n",
        "d": "",
        "e": None,
    }
    files = spark.createDataFrame(list(bodies.items()), "path string, body string")
    got = parse_csv_files(files, "path", "body").select("src_file", "row_no", "id", "content", "link").collect()
    assert sorted(map(tuple, got)) == [
        ("a", 1, "2", 'a "b", \r\n', None), ("a", 2, "", "", None), ("a", 3, None, None, None), ("b", 1, "1", long, None),
    ]


def test_any_text_survives_writing(spark, out_dir):
    pick = random.Random(1)
    signs = ["a", " ", '"', ",", "\n", "\r", "\r\n", "\\", "#", "\t", "é", "😀", "\x00", "'", "﻿"]
    text = lambda: None if pick.random() < 0.15 else "".join(pick.choices(signs, k=pick.randint(0, 5)))
    rows = [(f"f{i % 5}", i, *(text() for _ in EXPORT_FIELDS)) for i in range(3000)]
    write_records_csv(spark.createDataFrame(rows, EXPORT_RECORDS), f"{out_dir}/csv")
    assert sorted(map(tuple, read_records_csv(spark, f"{out_dir}/csv").collect()), key=lambda r: r[1]) == rows


def test_delivery_adds_only_new_posts_of_good_files(spark, root):
    before = {r.id: r for r in inputs.posts(spark, root).collect()}
    after = {r.id: r for r in deliveries.load_csv_delivery(spark, root).collect()}

    def good(record) -> bool:
        try:
            datetime.strptime(record[5], "%Y-%m-%d %H:%M:%S")
        except (TypeError, ValueError):
            return False
        counts = all(not c or re.fullmatch(r"\s*[+-]?[0-9]+\s*", c) for c in record[6:8])
        return counts and None not in record[2:5]

    records = plain_records(inputs.export_files(spark, root).collect())
    rejected = {r[0] for r in records if not good(r)}
    want = {}
    for record in records:
        if record[0] not in rejected and record[2] not in before:
            want.setdefault(record[2], record[4])
    assert rejected and want
    assert {i: r.content for i, r in after.items() if i not in before} == want
    assert all(after[i] == r for i, r in before.items())


def test_refreshed_indexes_equal_new_ones(spark, root):
    gone = {r.post_id for r in inputs.post_removals(spark, root).collect()}
    final = deliveries.load_csv_delivery(spark, root).where(~deliveries.F.col("id").isin(gone))
    want = {(r.kind, r.key): r["count"] for r in deliveries.index_entries(final).groupBy("kind", "key").count().collect()}
    assert {(r.kind, r.key): r.posts for r in deliveries.refresh_post_indexes(spark, root).collect()} == want


def test_store_answers_never_name_removed_posts(spark, root):
    gone = {r.post_id for r in inputs.post_removals(spark, root).collect()}
    answers = deliveries.serve_requests_from_store(spark, root).collect()
    assert len(answers) == inputs.lookup_requests(spark, root).count() + inputs.search_requests(spark, root).count()
    assert any(a.ids for a in answers) and not any(gone & set(a.ids) for a in answers)
    assert all(a.row_count == len(a.ids) for a in answers if a.tool == "search")


def test_range_read_opens_only_overlapping_years(spark, root):
    rows = storing.year_range_read(spark, root).collect()
    want = lookups.filter_date_range(spark, root, "2015-07-01", "2017-01-01").collect()
    assert sorted(r.id for r in rows) == sorted(r.id for r in want)
    assert {tuple(r.years_read) for r in rows} == {(2015, 2016)}


def test_grades_follow_from_answers_and_evidence(spark, root):
    grades = {r.reply_id: r for r in answering.grade_agent_answers(spark, root).collect()}
    valid = {r.reply_id: r for r in answering.extract_agent_answers(spark, root).collect()}
    false = {
        r.reply_id for r in answering.verify_answer_citations(spark, root).collect()
        if not (r.found and r.content_matches and r.counts_match)
    }
    replies = {r.reply_id: r.reply_text for r in inputs.agent_replies(spark, root).collect()}
    assert grades.keys() == replies.keys()
    for i, g in grades.items():
        marks = (g.repeats_text, g.cites_posts, g.evidence_holds, g.count_fits)
        assert g.valid == valid[i].valid and g.passed == (g.valid and all(marks))
        if g.valid:
            assert g.repeats_text == (replies[i].split("```json")[0].strip() in valid[i].answer)
            assert g.evidence_holds == (i not in false)
            assert g.cites_posts == (valid[i].cited > 0 or valid[i]["count"] == 0)
        else:
            assert marks == (None,) * 4


@pytest.fixture()
def small_archive(spark, tmp_path):
    """Made-up exports and one delivered file, with a removal."""
    post = ("a.csv", 1, "1", "u1", "trade deal", "2019-01-01 00:00:00", "10", "5", "@ann", "#Trade", "")
    spark.createDataFrame([post, (*post[:1], 2, "2", *post[3:])], EXPORT_RECORDS).write.parquet(f"{tmp_path}/post_export.parquet")
    body = "id,link,content,date\n3,u3,new post,2020-01-01 00:00:00\n"
    spark.createDataFrame([("b.csv", body)], "file_path string, body string").write.parquet(f"{tmp_path}/export_files.parquet")
    spark.createDataFrame([("2",)], "post_id string").write.parquet(f"{tmp_path}/post_removals.parquet")
    return str(tmp_path)


def test_delivered_files_are_taken_apart_once(spark, small_archive, monkeypatch):
    read, load = [], deliveries.PostStore.load_exports
    monkeypatch.setattr(deliveries.PostStore, "load_exports", lambda self, records, **how: (read.extend(records.inputFiles()), load(self, records, **how))[1])
    assert sorted(r.id for r in deliveries.load_csv_delivery(spark, small_archive).collect()) == ["1", "2", "3"]
    assert read and not any("export_files" in path for path in read)


def test_an_index_is_written_without_a_look_ahead(spark, small_archive, monkeypatch):
    ranged, write = [], deliveries.write_table
    monkeypatch.setattr(deliveries, "write_table", lambda df, path, **how: (ranged.append("range_by" in how), write(df, path, **how))[1])
    posts = {(r.kind, r.key): r.posts for r in deliveries.refresh_post_indexes(spark, small_archive).collect()}
    assert posts["year", "2019"] == posts["year", "2020"] == posts["mention", "ann"] == posts["trigram", "new"] == posts["trigram", "tra"] == 1
    assert ranged and not any(ranged)
