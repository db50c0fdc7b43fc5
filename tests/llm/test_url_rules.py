"""Thousands of URL rules from a table, against every rule tried on every URL."""

from __future__ import annotations

import random
import re

import pytest

from postlens.llm.url_filter import TOKEN, RuleIndex, judge_urls, rules_of

RULE_TABLE = "text string, verdict string, site boolean"


def made_up_rules(count: int) -> list[tuple]:
    """Site rules and patterns over a few hundred invented words."""
    pick = random.Random(5)
    word = lambda: f"w{pick.randrange(300)}"
    rules = []
    for i in range(count):
        verdict = pick.choice(["allow", "block"])
        if i % 2:
            rules.append((f"{word()}.{pick.choice(['net', 'org'])}/{pick.choice(['', word()])}", verdict, True))
        else:
            rules.append((pick.choice(["^{}^", "/{}/", "^{}.*.org^", "^{}-*^"]).format(word()), verdict, None))
    return rules


def test_each_url_gets_the_verdict_of_all_rules(spark):
    pick = random.Random(6)
    word = lambda: f"w{pick.randrange(300)}"
    urls = [f"http://{word()}.{word()}.{pick.choice(['net', 'org'])}/{word()}/{word()}-{word()}" for _ in range(300)]
    urls += [None, "", "no address", "http://", urls[0]]
    rules = rules_of(spark.createDataFrame(made_up_rules(4000), RULE_TABLE))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(pages, rules, ()).collect()}
    tried = [(r, re.compile(r.regex(), re.S)) for r in rules]
    assert len(got) == len(urls)
    for page in got.values():
        fits = [r for r, regex in tried if regex.match(page.host + page.path)]
        best = max(fits, key=lambda r: (r.site, len(r.text), r.text), default=None)
        assert page.rule == (best.text if best and best.site else None)
        same = {r.verdict for r in fits if best and (r.site, r.text) == (best.site, best.text)} or {"allow"}
        assert page.verdict in same
    assert {r.verdict for r in got.values()} == {"allow", "block"} and any(r.rule for r in got.values())


def test_a_url_meets_few_of_many_rules(spark):
    rules = rules_of(spark.createDataFrame(made_up_rules(4000), RULE_TABLE))
    index = RuleIndex(rules, {"net": 300, "org": 300})
    tokens = TOKEN.findall("w1.w2.net/w3/w4-w5")
    assert sum(len(index.by_token.get(t, [])) for t in tokens) + len(index.always) < len(rules) / 10


def test_odd_rule_tables(spark):
    assert rules_of(spark.createDataFrame([], RULE_TABLE)) == []
    rows = [("net/", "block", True), ("net/", "block", True), ("", "block", None), (None, "allow", None)]
    assert [r.text for r in rules_of(spark.createDataFrame(rows, RULE_TABLE))] == ["net/"]
    with pytest.raises(ValueError, match="net/"):
        rules_of(spark.createDataFrame([("net/", "maybe", True)], RULE_TABLE))
