"""Answer extraction and validation against a plain-Python statement of the same rules."""

from __future__ import annotations

import json
import math
import re

import pandas as pd
import pytest

from postlens.operators import answers
from postlens.plans import answering
from tests.conftest import scale


def py_block(text):
    _, tag, rest = text.partition("```json")
    block, end, _ = rest.partition("```")
    return block.strip() if tag and end else None


def py_int(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x
    if isinstance(x, float):
        return int(x) if math.isfinite(x) and x.is_integer() else None
    if isinstance(x, str) and re.fullmatch(r"[+-]?[0-9]+", x):
        return int(x)
    return None


def py_validate(block):
    if block is None:
        return None
    try:
        d = json.loads(block, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(d, dict) or not isinstance(d.get("answer"), str) or py_int(d.get("count")) is None:
        return None
    tweets = d["tweets"] if "tweets" in d else []
    if not isinstance(tweets, list):
        return None
    for t in tweets:
        if not isinstance(t, dict) or not all(isinstance(t.get(k), str) for k in ("id", "content", "date")):
            return None
        if py_int(t.get("retweets")) is None or py_int(t.get("favorites")) is None:
            return None
    return d["answer"], py_int(d["count"]), len(tweets)


def fenced(body):
    return "Here you go:\n```json\n" + body + "\n```\nDone."


# Made-up model replies, one per rule.
CASES = [
    (fenced('{"answer":"a","count":0}'), ("a", 0, 0)),
    (fenced('{"answer":"a","count":"3","x":1}'), ("a", 3, 0)),
    (fenced('{"answer":5,"count":1}'), None),
    (fenced('{"answer":"a","count":3.5}'), None),
    (fenced('{"answer":"a","count":3.0}'), ("a", 3, 0)),
    (fenced('{"answer":"a"}'), None),
    (fenced('{"answer":"a","count":1,"tweets":null}'), None),
    (fenced('{"answer":"a","count":1,"tweets":[{"id":"1","content":"c","date":"d","retweets":null,"favorites":1}]}'), None),
    (fenced('{"answer":"a","count":1,"tweets":[{"id":1,"content":"c","date":"d","retweets":1,"favorites":1}]}'), None),
    (fenced('{"answer":"a","count":1,"tweets":[{"id":"1","content":"c","date":"d","retweets":"2","favorites":1}]}'), ("a", 1, 1)),
    (fenced("{'answer':'a','count':1}"), None),
    (fenced('{"answer":"a","count":1} x'), None),
    (fenced('{"answer":"a","count":true}'), None),
    ("no fence at all", None),
    ("```JSON\n{\"answer\":\"a\",\"count\":1}\n```", None),
    ('```json{"answer":"a","count":1}```', ("a", 1, 0)),
    (fenced('{"answer":"a",') + fenced('{"answer":"b","count":1}'), None),
    ("```json\n{\"answer\":\"a\",\"count\":1}", None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_rules(spark, text, expected):
    replies = spark.createDataFrame([("r", text)], "reply_id string, reply_text string")
    row = answers.validate_answers(replies).first()
    assert py_validate(py_block(text)) == expected
    if expected is None:
        assert (row.valid, row.answer, row["count"], row.cited, row.display) == (False, None, None, None, text)
    else:
        assert (row.valid, row.answer, row["count"], row.cited, row.display) == (True, *expected, expected[0])


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "sf0.1"])
def test_tables_match_plain_python(spark, tables):
    root = scale(tables)
    df = pd.read_parquet(f"{root}/agent_replies.parquet")
    blocks = {r["reply_id"]: r["block"] for r in answering.extract_json_blocks(spark, root).collect()}
    got = {r["reply_id"]: r for r in answering.extract_agent_answers(spark, root).collect()}
    cites = sorted(tuple(r) for r in answering.answer_citations(spark, root).collect())
    want_cites = []
    for reply_id, text in zip(df.reply_id, df.reply_text):
        assert blocks[reply_id] == py_block(text)
        v = py_validate(py_block(text))
        row = got[reply_id]
        if v is None:
            assert not row.valid and row.display == text
        else:
            assert row.valid and (row.answer, row["count"], row.cited) == v
            for i, t in enumerate(json.loads(py_block(text)).get("tweets", []), start=1):
                want_cites.append((reply_id, i, t["id"], t["content"], t["date"], py_int(t["retweets"]), py_int(t["favorites"])))
    assert cites == sorted(want_cites)
    verified = answering.verify_answer_citations(spark, root).count()
    assert verified == len(want_cites)
