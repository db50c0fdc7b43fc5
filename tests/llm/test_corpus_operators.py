"""Operators that compare, mix or reorder documents, against brute force and round trips."""

from __future__ import annotations

import gzip
import io
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import decontamination, mixing, sharding, simhash, suffix_dedup, warc
from postlens.llm.components import components
from tests.conftest import scale
from tests.llm.rows import no_documents, odd_documents, prose


def closure(prints: list[int], bits: int) -> list[int]:
    """Smallest index reachable over links of at most ``bits`` differing bits."""
    label = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            label[i] = min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= bits)
            label[i] = min(label[i], label[label[i]])
    return label


@pytest.mark.parametrize("node_size", [4096, 4])
def test_index_finds_every_link(spark, monkeypatch, node_size):
    monkeypatch.setattr(simhash, "NODE_SIZE", node_size)
    rng = np.random.default_rng(5)
    seeds = [0, 2**64 - 1, *(int(x) for x in rng.integers(0, 2**63, 4))]
    prints = sorted({s ^ sum(1 << int(b) for b in rng.choice(64, k, replace=False)) for s in seeds for k in (0, 1, 2, 3, 4) for _ in range(6)})
    signed = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in prints], "fingerprint long")
    found = {r.node % 2**64: r.component for r in components(simhash.near_links(signed)).collect()}
    groups: dict[int, set] = {}
    for p, root in zip(prints, closure(prints, 2), strict=True):
        groups.setdefault(root, set()).add(found.get(p, p))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_near_duplicates_of_odd_rows(spark):
    got = sorted(((r.doc_id or 0), r.component_id) for r in simhash.near_duplicates(odd_documents(spark)).collect())
    assert got == [(0, None), (1, 1), (2, 1), (2, 1), (3, 3), (4, 3), (5, 3), (6, 6), (6, 6), (7, 7)]
    assert simhash.near_duplicates(no_documents(spark)).count() == 0


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (101, 100), (7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_benchmark_passages_with_changed_words(spark):
    items = [prose(50 + i, n) for i, n in enumerate((6, 20, 45, 160))] + ["too short", None]
    changed = items[2].split()
    changed[7] = changed[19] = changed[33] = "other"
    half = items[1].split()[:9] + prose(99, 11).split()
    docs = [prose(1, 300), f"{prose(2, 50)} {items[1].upper()}, {prose(3, 9)}", " ".join(changed), " ".join(half), items[0], items[3][400:], None, ""]
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    rows = decontamination.contaminated(table, tests).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(1, 1), (2, 2), (4, 0), (5, 3)}
    assert next((r.first_word, r.n_equal) for r in rows if r.doc_id == 1) == (50, 20)
    assert decontamination.contaminated(table, tests.limit(0)).count() == 0


def test_passages_anywhere_in_a_long_benchmark_text():
    words = prose(60, 160).split()
    block = decontamination.SeedBlock([("long", " ".join(words))], 0.8)
    for start in range(len(words) - 39):
        copied = " ".join(words[start : start + 40])
        assert [m[0] for m in block.matches(f"{prose(61, 9)} {copied} {prose(62, 70)}")] == ["long"]
    assert not list(block.matches(" ".join(words[30:50] + prose(63, 40).split())))


@pytest.mark.parametrize("n_words", range(5, 21))
def test_every_allowed_set_of_changed_words_is_found(n_words):
    words = prose(70 + n_words, n_words).split()
    block = decontamination.SeedBlock([("short", " ".join(words))], 0.8)
    for n_changed in range(n_words // 5 + 2):
        for changed in itertools.combinations(range(n_words), n_changed):
            text = " ".join("other" if i in changed else w for i, w in enumerate(words))
            found = [m[3] for m in block.matches(f"{prose(71, 3)} {text} {prose(72, 3)}")]
            assert found == ([n_words - n_changed] if n_changed <= n_words // 5 else []), changed


def test_targets_stop_at_three_times_the_source():
    targets = mixing.source_targets([("a", 100), ("b", 100), ("c", 1), (None, 99)])
    assert targets["c"] == 3 and sum(targets.values()) == pytest.approx(300)
    assert targets["b"] == pytest.approx(2 * targets["a"]) and targets[None] == pytest.approx(targets["a"])


@pytest.mark.parametrize("group_rows", [4096, 5])
def test_mix_meets_its_targets(spark, monkeypatch, group_rows):
    monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)
    docs = spark.createDataFrame([(i, prose(i, 20 + i % 30), "abc"[i % 3]) for i in range(300)], "doc_id long, text string, source string")
    rows = mixing.mix(docs).collect()
    assert sorted(rows) == sorted(mixing.mix(docs.repartition(7)).collect())
    assert len(rows) == 300 and all(r.taken <= 3 * r.size for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 50


def test_mix_of_odd_rows(spark):
    rows = mixing.mix(odd_documents(spark)).collect()
    assert len(rows) == 10 and all(r.taken == 0 for r in rows if r.size == 0)
    assert mixing.mix(no_documents(spark)).count() == 0


def test_shards_hold_every_row_once(spark):
    docs = odd_documents(spark).union(spark.createDataFrame([(i, prose(i, 50), "en", "a", i) for i in range(10, 200)], no_documents(spark).schema))
    found = sharding.shuffled_shards(docs, shards=7, bucket_bytes=10_000)
    rows = found.collect()
    assert sorted(map(str, found.drop("slot", "shard").collect())) == sorted(map(str, docs.collect()))
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sharding.shuffled_shards(found, shards=7, bucket_bytes=10_000).columns == found.columns
    assert sharding.shuffled_shards(no_documents(spark)).count() == 0


def kept_bytes(docs: list[tuple]) -> list[tuple]:
    """Brute force: what stays of each text."""
    texts = [(i, (t or "").encode()) for i, t in docs]
    first: dict[bytes, int] = {}
    for i, b in texts:
        for k in range(len(b) - 49 if i is not None else 0):
            first[b[k : k + 50]] = min(first.get(b[k : k + 50], i), i)
    out = []
    for i, b in texts:
        gone = set()
        for k in range(len(b) - 49 if i is not None else 0):
            if first[b[k : k + 50]] < i:
                gone.update(range(k, k + 50))
        out.append((i or 0, bytes(c for k, c in enumerate(b) if k not in gone)))
    return sorted(out)


@pytest.mark.parametrize("crowd", [4096, 1])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    monkeypatch.setattr(suffix_dedup, "_SAMPLE", 1)
    passage = prose(7, 20)
    rows = [(i, f"{prose(i, 15)}{passage[i : 60 + 7 * i]}{prose(100 + i, 12)}") for i in range(12)]
    rows += [(20, "ab" * 90), (21, "ab" * 40 + "c" * 70), (22, "\x00" * 60), (23, "\x00" * 49), (24, "é" * 25), (25, "xé" + "é" * 24)]
    rows += [(r.doc_id, (r.text or "")[:2000] if r.text is not None else None) for r in odd_documents(spark).collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = suffix_dedup.without_repeats(docs).collect()
    assert sorted(((r.doc_id or 0), bytes(r.kept)) for r in found) == kept_bytes(rows)
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in found)
    assert suffix_dedup.without_repeats(no_documents(spark)).count() == 0


def test_a_common_line_does_not_gather_in_one_group(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWD", 64)
    monkeypatch.setattr(suffix_dedup, "_SAMPLE", 1)
    line = prose(8, 12)
    docs = spark.createDataFrame([(i, f"{prose(i, 20)}{line}{prose(1000 + i, 20)}") for i in range(400)], "doc_id long, text string")
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    pieces = suffix_dedup.cut_pieces(hashed, suffix_dedup._shared_anchors(hashed))
    groups = pieces.where("marks = 0").groupBy("anchor").count()
    assert groups.agg(F.max("count")).first()[0] < 64
    assert sum(r.n_removed for r in suffix_dedup.without_repeats(docs).collect()) >= 399 * len(line)


def test_pieces_are_compared_in_shares(spark, monkeypatch):
    sizes, cut = [], suffix_dedup.cut_pieces

    def counted(docs, shared):
        pieces = cut(docs, shared)
        sizes.append(pieces.count())
        return pieces

    monkeypatch.setattr(suffix_dedup, "cut_pieces", counted)
    common = prose(9, 300)
    docs = spark.createDataFrame([(i, f"{prose(i, 20)}{common}") for i in range(20)], "doc_id long, text string")
    assert sum(r.n_removed for r in suffix_dedup.without_repeats(docs).collect()) >= 19 * len(common)
    assert max(sizes) < 0.7 * sum(sizes)


def test_long_texts_repeat_across_chunks(spark):
    text = prose(4, 160_000)
    docs = spark.createDataFrame([(1, text), (2, "z" + text)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in suffix_dedup.without_repeats(docs).collect()} == {1: 0, 2: len(text)}


def test_archives_round_trip(spark, out_dir):
    body = "é" * 60
    pages = [(1, "http://a/\r\nX: y", body), (2, None, body), (3, "http://ü/%41", body), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (None, "u", body), (7, "u", prose(1, 90_000))]
    warc.register(spark)
    records = warc.capture_records(spark.createDataFrame(pages, "page_id long, url string, html string"))
    records.repartition(3).write.format("warc").mode("append").save(f"{out_dir}/w")
    read = spark.read.format("warc").load(f"{out_dir}/w")
    got = {r.record_id: r for r in read.collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items() if k in {"1", "2", "3"}} == {"1": ("response", None), "2": ("revisit", "1"), "3": ("revisit", "1")}
    assert got["1"].target_uri == pages[0][1] and got["3"].target_uri == pages[2][1] and got["2"].target_uri is None
    assert bytes(got["7"].payload).decode() == pages[7][2] and bytes(got["6"].payload) == b""
    headers = spark.read.format("warc").option("payload", "false").load(f"{out_dir}/w").where("record_type = 'revisit'")
    assert sorted(r.record_id for r in headers.collect()) == ["2", "3"]


def test_archives_of_other_writers():
    records = [f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Length: 5\r\n\r\n{text}\r\n\r\n".encode() for kind, text in (("warcinfo", "aaaaa"), ("response", "bbbbb"))]
    file = io.BytesIO(b"".join(map(gzip.compress, records)))
    found = list(warc.read_records(file, lambda row: row["record_type"] == "response", True))
    assert [(row["record_type"], payload) for row, payload in found] == [("response", b"bbbbb")]


def test_pipeline_stages_handle_odd_and_empty_tables(spark):
    import corpus_pipeline

    folder = scale("sf0.001")
    for docs in (odd_documents(spark), no_documents(spark)):
        sizes = []
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, folder)
            sizes.append(docs.count())
        assert docs.columns[:5] == no_documents(spark).columns
        assert sizes[:3] == ([6, 4, 4] if sizes[0] else [0, 0, 0])


def test_unlabelled_texts_with_letters_stay(spark):
    import corpus_pipeline

    docs = odd_documents(spark)
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept, expected = (corpus_pipeline.known_language(spark, d, "").drop("lang").collect() for d in (unlabelled, docs))
    assert len(kept) == 6 and sorted(map(str, kept)) == sorted(map(str, expected))
