"""Lookups through bitmaps of post numbers, and the history of post versions."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from postlens.operators import text_index
from postlens.plans import deliveries, inputs, posting_lists, upkeep, versions
from postlens.schema import EXPORT_FIELDS, EXPORT_RECORDS
from tests.conftest import scale
from tests.helpers import assert_same


def ids(rows) -> list[str]:
    return sorted(r.id for r in rows.select("id").collect())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_lookups_equal_scans(spark, tables):
    root = scale(tables)
    assert_same(posting_lists.hashtags_via_posting_lists(spark, root), root, upkeep.HASHTAGS_VIA_TAG_INDEX_SQL)
    assert_same(posting_lists.substring_via_posting_lists(spark, root), root, upkeep.SUBSTRING_VIA_TRIGRAM_INDEX_SQL)


def test_later_posts_add_lists_of_their_own(spark, out_dir):
    posts = inputs.posts(spark, scale("sf0.01")).persist()
    early = posts.where("date < '2015-01-01'")
    index = posting_lists.PostingIndex(spark, out_dir)
    assert index.add(early) == early.count()
    before = set(index.lists.read().inputFiles())
    assert index.add(posts) == posts.count() - early.count()
    assert before < set(index.lists.read().inputFiles())
    assert index.add(posts) == 0
    numbers = index.posts.read().select("number").distinct().count()
    assert numbers == posts.count()
    for phrase in ("Border Wall", "the", "a", "", "é", "no such text"):
        assert ids(index.containing(phrase)) == ids(text_index.substring_matches(posts, phrase))
    tags = [r.tag for r in text_index.tag_index(posts).where("kind = 'mention'").select("tag").distinct().limit(5).collect()]
    assert ids(index.with_any_tag("mention", tags)) == ids(posts.where(F.arrays_overlap("mentions", F.array(*map(F.lit, tags)))))


def test_lists_take_less_room_than_pairs(spark, out_dir):
    root = scale("sf0.1")
    posts = inputs.posts(spark, root)
    index = posting_lists.PostingIndex(spark, f"{out_dir}/index")
    index.add(posts)
    upkeep.build_trigram_index(spark, root, f"{out_dir}/trigrams")
    upkeep.build_tag_index(spark, root, f"{out_dir}/tags")

    def size(folder: str) -> int:
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)

    assert size(f"{out_dir}/index/lists") < size(f"{out_dir}/trigrams") + size(f"{out_dir}/tags")


def plain_versions(records) -> list[tuple]:
    """Versions of ``(id, link)`` from records in order."""
    number = lambda text: int(text) if text else None
    last, found = {}, []
    for r in records:
        state = (r.content or "", number(r.retweets), number(r.favorites))
        version, before = last.get((r.id, r.link), (0, None))
        if state != before:
            last[r.id, r.link] = (version + 1, state)
            found.append((r.id, r.link, version + 1, r.src_file, r.row_no, *state, {c: r[c] for c in EXPORT_FIELDS}))
    return found


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_versions_follow_the_records_in_order(spark, tables):
    root = scale(tables)
    good = [
        versions.records_of_good_files(inputs.export_records(spark, root), 0),
        versions.records_of_good_files(deliveries.delivered_records(spark, root), 1, ("id", "link", "content")),
    ]
    records = [r for part in good for r in sorted(part.collect(), key=lambda r: (r.src_file, r.row_no))]
    want = plain_versions(records)
    got = [(*r[:-1], json.loads(r.raw_payload)) for r in versions.post_version_history(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(v[2] > 1 for v in want)


def test_only_changes_make_versions(spark):
    rows = [
        ("f", 1, "1", "a", "x", "2020-01-01 00:00:00", "1", "", None, None, None),
        ("f", 2, "1", "a", "x", "2021-01-01 00:00:00", "01", None, "@b", None, None),
        ("f", 3, "1", "b", "x", "2020-01-01 00:00:00", "1", "", None, None, None),
        ("f", 4, "1", "a", "X", "2020-01-01 00:00:00", "1", "", None, None, None),
        ("f", 4, "1", "a", "X", "2020-01-01 00:00:00", "1", "", None, None, None),
        ("f", 5, "1", "a", "x", "2020-01-01 00:00:00", "1", "", None, None, None),
    ]
    records = versions.records_of_good_files(spark.createDataFrame(rows, EXPORT_RECORDS), 0)
    got = sorted((r.link, r.version, r.row_no) for r in versions.post_versions(records).collect())
    assert got == [("a", 1, 1), ("a", 2, 4), ("a", 3, 5), ("b", 1, 3)]
