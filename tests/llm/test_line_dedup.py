"""Common lines against a plain version over all documents."""

from __future__ import annotations

import hashlib
import random

import pytest

from postlens.llm import jobs, line_dedup
from tests.llm.rows import no_documents, odd_documents, prose

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def plain_result(rows, min_docs=3, min_chars=20):
    """``(doc_id, n_lines, n_dropped, kept text)`` per row, each row one document."""
    holders: dict[str, list] = {}
    for i, r in enumerate(rows):
        for key in {line_key(x) for x in (r.text or "").split("\n")}:
            holders.setdefault(key, []).append((r.doc_id is not None, r.doc_id or 0))
    for r in rows:
        lines = (r.text or "").split("\n")
        rank = (r.doc_id is not None, r.doc_id or 0)
        keep = [x for x in lines if len(k := line_key(x)) < min_chars or len(holders[k]) < min_docs or rank == max(holders[k])]
        yield r.doc_id, len(lines), len(lines) - len(keep), "\n".join(keep)


def documents_with_shared_lines(spark):
    rng = random.Random(4)
    lines = [prose(i, 4) for i in range(40)] + ["short", "", "  ", "exactly twenty chars", "nineteen characters", "Überall gleiche Zeile ÄÖ", "überall gleiche zeile äö"]
    change = [str, str.upper, lambda x: f"\t{x} ", lambda x: f"{x}\r", lambda x: f" {x}"]
    texts = ["\n".join(rng.choice(change)(rng.choice(lines)) for _ in range(rng.randrange(1, 30))) for _ in range(60)]
    texts += ["exactly twenty chars\n" * 3 + "x", texts[0], "a\n" + "one line over and over again\n" * 5000, "one line over and over again", "ONE line over and over again"]
    rows = [(1000 + 7 * i, t, "en", "a", 1) for i, t in enumerate(texts)] + [(None, texts[1], None, None, None), (None, texts[3], None, None, None)]
    return odd_documents(spark).union(spark.createDataFrame(rows, odd_documents(spark).schema))


@pytest.mark.parametrize("batches", [1, 2, 7])
def test_any_number_of_batches_gives_the_plain_result(spark, batches):
    docs = documents_with_shared_lines(spark).repartition(3)
    found = line_dedup.without_common_lines(docs, batches=batches).collect()
    got = sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in found), key=repr)
    assert got == sorted(plain_result(docs.collect()), key=repr)


def test_job_columns_and_no_documents(spark, tmp_path):
    docs = documents_with_shared_lines(spark)
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    no_documents(spark).write.parquet(f"{tmp_path}/none/documents.parquet")
    got = jobs.documents_without_common_lines(spark, f"{tmp_path}/some").select("doc_id", "n_lines", "n_dropped", "kept_sha256")
    want = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in plain_result(docs.collect())]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert jobs.documents_without_common_lines(spark, f"{tmp_path}/none").count() == 0


def test_runs_are_merged_by_levels(spark):
    runs = line_dedup.LineRuns(spark)
    for i in range(7):
        runs.add(spark.createDataFrame([(i, 0, 1), (99, 0, 2)], "high long, low long, docs long"))
    assert [run.count() for run in runs.levels] == [2, 3, 5]
    keys = spark.createDataFrame([(3, 0), (99, 0), (100, 0)], "high long, low long")
    met = runs.with_seen(keys)
    assert {(r.high, r.seen) for r in met.collect()} == {(3, 1), (99, 14), (100, 0)}
