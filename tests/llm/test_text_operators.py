"""Operators that judge each document by itself, against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from postlens.llm import language_id, pii, quality, url_filter
from postlens.llm.url_filter import UrlRule
from tests.conftest import scale
from tests.llm.rows import no_documents, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    times, covered, seen, repeated = Counter(windows), set(), set(), 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered |= {i, i + 1, i + 2}
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_quality_counts_equal_plain_python(spark):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    lines = spark.createDataFrame([(9, "a b c\na b c\n\n \na b c d\n|x| a b", "en", "s", 1)], odd_documents(spark).schema)
    docs = odd_documents(spark).union(lines)
    got = sorted(tuple(r) for r in quality.measured(docs).select(columns).collect())
    assert got == sorted(expected_counts(r.text) for r in docs.collect())


def test_quality_keeps_prose_and_drops_symbols_and_repeats(spark):
    good = "the cat sat on the mat and looked at a bird in the tree by the old house near water "
    rows = [(1, " ".join(f"{w}{i // 17}" if len(w) > 3 else w for i, w in enumerate((good * 5).split()))), (2, "buy### now$$$ " * 60), (3, good)]
    kept = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: True, 2: False, 3: False}
    assert quality.judge(no_documents(spark)).count() == 0


def test_held_out_languages_are_recognised(spark):
    docs = spark.read.parquet(scale("sf0.01") + "/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train(docs.where(~held_out), rows_per_language=100)
    found = language_id.identify(docs.where(held_out), model).join(docs, "doc_id").where("lang is not null")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()


def test_numerals_are_not_letters():
    assert not any(map(language_id.has_letter, ("", "½ ² Ⅷ 12_3!")))
    assert all(map(language_id.has_letter, ("½ a", "ß", "語")))


def test_language_of_odd_rows(spark):
    docs = odd_documents(spark)
    model = language_id.train(docs)
    found = {(r.doc_id, r.lang_pred) for r in language_id.identify(docs, model).collect()}
    assert {(3, "und"), (4, "und"), (5, "und"), (6, "und"), (1, "en"), (7, "de")} <= found
    empty = language_id.train(no_documents(spark))
    assert {r.lang_pred for r in language_id.identify(docs, empty).collect()} == {"und"}


def test_long_texts_have_the_same_ngrams_as_their_pieces():
    text = "äbc de" * 50_000
    buckets = [len(b) for b in language_id.ngram_buckets(text, 16)]
    assert sum(buckets) == 3 * len(text) - 3


def test_personal_data_has_exact_places(spark):
    # All addresses and numbers here are made up for the test.
    texts = [
        "é x_1@mail.example.com, y@b.c_d@e.f and @no",
        "1.2.3.4 300.1.1.1 1.2.3.4.5.6.7.8",
        "4111 1111 1111 1111 or 4111-1111-1111-1112, call +1 (555) 010-9999.",
        "9" * 50_000 + " " + "a." * 50_000,
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in pii.personal_data(docs).collect()}
    places = lambda row, kind: [texts[row][s.start : s.end] for s in got[row][kind]]
    assert places(0, "email") == ["x_1@mail.example.com", "y@b.c", "_d@e.f"]
    assert places(1, "ip") == ["1.2.3.4", "1.2.3.4", "5.6.7.8"]
    assert places(2, "card") == ["4111 1111 1111 1111"]
    assert places(2, "phone") == ["+1 (555) 010-9999"]
    assert not any(got[3][1:]) and not any(got[4][1:])


def test_labelers_agree_on_credentials(spark):
    # These credentials are made up for the test.
    secrets = [f'token = "{i:02}ab34cd56ef78ab90cd" end' for i in range(40)]
    plain = [f"the model name Wxyzabcdefg{i:02}hij was long" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(secrets + plain)), "doc_id long, text string")
    found = {r.doc_id for r in pii.personal_data(docs).where("size(secret) > 0").collect()}
    assert found == set(range(40))


def test_longest_site_rule_decides(spark):
    urls = {
        "http://a.example.net/en/1": ("example.net/en/", "allow"),
        "http://EXAMPLE.net/de/": ("net/", "block"),
        "http://example.net": (None, "allow"),
        "http://myexample.net/en/?q#f": ("net/", "block"),
        "http://x.ads-one.example.org/": (None, "block"),
        "http://roads.example.org/ads/": (None, "allow"),
        "no scheme net/": (None, "allow"),
        None: (None, "allow"),
    }
    rules = [UrlRule("net/", "block", True), UrlRule("example.net/en/", "allow", True)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))


def test_rules_are_filed_under_their_rarest_token():
    index = url_filter.RuleIndex([UrlRule("example.net/en/", "allow", True)], {"example": 9, "net": 5, "en": 2})
    assert list(index.by_token) == ["en"]
    assert UrlRule("org/fr", "block", True).tokens() == ["org"]
