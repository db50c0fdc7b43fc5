"""Cut-off and foreign archives, uneven sources, ids beyond 2^53, and benchmark texts of every length."""

from __future__ import annotations

import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from postlens.llm import decontamination, mixing, pii, sharding, warc
from tests.llm.rows import prose


def own_record(payload: bytes = b"x" * 300_000, kind: str = "response") -> bytes:
    row = {"record_id": "7", "record_type": kind, "target_uri": "http://a", "refers_to": None, "payload_digest": None, "payload": payload}
    return warc.encode_record(row)


@pytest.mark.parametrize("share", [0.02, 0.5, 0.999])
def test_cut_off_archive_is_an_error(share):
    record = own_record(random.Random(1).randbytes(300_000))
    whole = own_record()
    file = io.BytesIO(whole + record[: int(len(record) * share)])
    with pytest.raises(ValueError, match=f"a.warc.gz.*{len(whole)}"):
        list(warc.read_records(file, lambda row: True, True, "a.warc.gz"))


def test_headers_without_end_are_an_error():
    with pytest.raises(ValueError, match="no end"):
        list(warc.read_records(io.BytesIO(gzip.compress(b"WARC/1.0\r\nWARC-Type: response")), lambda row: True, True))


@pytest.mark.parametrize("with_payload", [True, False])
def test_archives_by_other_writers(with_payload):
    def record(kind: str, number: int) -> bytes:  # made up in the style of other tools: lower-case names, uuid ids
        return gzip.compress(
            f"WARC/1.0\r\nwarc-type:{kind}\r\nwarc-record-id: <urn:uuid:12ab-{number}>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n".encode()
        )

    file = io.BytesIO(record("request", 1) + record("response", 2) + own_record() + record("response", 3))
    found = list(warc.read_records(file, lambda row: row["record_type"] == "response", with_payload))
    assert [row["record_id"] for row, _ in found] == ["urn:uuid:12ab-2", "7", "urn:uuid:12ab-3"]
    assert [payload for _, payload in found] == ([b"hello", b"x" * 300_000, b"hello"] if with_payload else [None] * 3)


def test_revisits_name_their_profile():
    assert b"WARC-Profile: http" in gzip.decompress(own_record(b"", "revisit"))
    assert b"WARC-Profile" not in gzip.decompress(own_record(b""))


def test_uneven_sources_meet_their_targets(spark):
    rng = random.Random(2)
    sizes = [int(min(4000, 1 + rng.paretovariate(0.8) * 20)) for _ in range(900)]
    docs = spark.createDataFrame([(i, "w " * n, f"s{i % 9}") for i, n in enumerate(sizes)], "doc_id long, text string, source string")
    rows = mixing.mix(docs).collect()
    for source in range(9):
        own = [r for r in rows if r.doc_id % 9 == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.01)


def test_large_ids_survive_next_to_null(spark):
    ids = [2**60 + 1, 2**60 + 3, None]
    docs = spark.createDataFrame([(i, prose(5, 40), "a") for i in ids], "doc_id long, text string, source string")
    tests = spark.createDataFrame([(2**61 + 1, prose(5, 40)), (None, prose(5, 40))], "item_id long, text string")
    assert {r.doc_id for r in mixing.mix(docs).collect()} == set(ids)
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, tests).collect()} == {(i, t) for i in ids for t in (2**61 + 1, None)}


@pytest.mark.parametrize("n_words", [5, 9, 17, 30, 49, 50, 51, 52, 75, 99, 101, 120])
def test_the_same_share_of_words_is_needed_at_every_length(n_words):
    """Runs copied from any place of the text, against counting equal words in every window."""
    words = prose(300 + n_words, n_words).split()
    block = decontamination.SeedBlock([("text", " ".join(words))], 0.8)
    size = min(n_words, 50)
    needed = -(-size * 8 // 10)
    for n_copied in {needed - 1, needed, min(needed + 3, n_words)}:
        for start in range(0, n_words - n_copied + 1, 3):
            copied = " ".join(words[start : start + n_copied])
            found = list(block.matches(f"{'before ' * 8} {copied} {'after ' * 8}"))
            assert bool(found) == (n_copied >= needed), (n_copied, start)


def test_texts_without_spaces_and_very_short_texts():
    # Made-up benchmark texts: one Chinese sentence without spaces, and one of two words.
    sentence = "今天的天气很好我们一起去公园散步然后回家吃晚饭"
    block = decontamination.SeedBlock([("long", sentence), ("short", "Blue whale.")], 0.8)
    found = lambda text: [m[0] for m in block.matches(text)]
    assert found(f"他说{sentence}真的") == ["long"] and found(sentence[:10]) == []
    assert found("Which animal?\n blue  WHALE\nend") == ["short"] and found("a blue whale swims") == []
    assert [m[1] for m in block.matches("Which animal?\nBlue whale")] == [2]


def test_shards_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, "x", i, -i, 7) for i in range(20)], "doc_id long, text string, bucket long, row_hash long, shard int")
    found = sharding.shuffled_shards(docs, shards=3)
    assert found.columns == ["doc_id", "text", "bucket", "row_hash", "slot", "shard"]
    assert sorted((r.doc_id, r.bucket, r.row_hash) for r in found.collect()) == [(i, i, -i) for i in range(20)]


def test_places_of_very_many_matches(spark):
    text = "é ab@c.de," * 2000
    found = pii.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s.start, s.end) for s in found.email] == [(10 * i + 2, 10 * i + 9) for i in range(2000)]


def test_key_prefixes_count_as_context(spark):
    spans = spark.createDataFrame([(t, t.index("Q")) for t in ("key ghp_Qa1b2c3d4e5f6", "key sk-Qa1b2c3d4e5f6", "task-Qa1b2c3d4e5f6")], "text string, at int")  # made-up keys
    span = F.struct(F.col("at").alias("start"), F.substring("text", F.col("at") + 1, F.lit(99)).alias("value"))
    assert [r[0] // 100 >> 1 & 1 for r in spans.select(pii.feature_code(F.col("text"), span)).collect()] == [1, 1, 0]
