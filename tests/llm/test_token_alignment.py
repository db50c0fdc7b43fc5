"""Token alignment against a plain walk over the bytes of each text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from postlens.llm import jobs, token_alignment
from tests.llm.rows import no_documents, odd_documents, prose

HOME = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not HOME, reason="TOKENIZER_DIR is not set")


def vocabularies():
    with open(f"{HOME}/byte_bpe_50k.json", "rb") as a, open(f"{HOME}/piece_bpe_32k.model", "rb") as b:
        return token_alignment.byte_level_vocabulary(a.read()), token_alignment.sentence_vocabulary(b.read())


def plain_alignment(texts):
    """Per text: ids of both sides, groups as written, and the overlapping id pairs, found byte by byte."""
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(f"{HOME}/byte_bpe_50k.json")
    reference.encode_special_tokens = True
    left, right = vocabularies()
    for text in texts:
        a = reference.encode(" " + text, add_special_tokens=False).ids if text else []
        b = right.encode([text])[0] if text else []
        if b"".join(right.pieces[i] for i in b) != (" " + (text or "")).encode():
            a, b = [], []
        owner_a = [n for n, i in enumerate(a) for _ in left.pieces[i]]
        owner_b = [n for n, i in enumerate(b) for _ in right.pieces[i]]
        pairs = sorted(set(zip(owner_a, owner_b, strict=True)))
        groups: list[tuple[set, set]] = []
        for n, (x, y) in enumerate(zip(owner_a, owner_b, strict=True)):
            if n == 0 or (owner_a[n - 1] != x and owner_b[n - 1] != y):
                groups.append((set(), set()))
            groups[-1][0].add(x)
            groups[-1][1].add(y)
        written = ";".join("|".join(",".join(str(ids[n]) for n in sorted(side)) for side, ids in zip(g, (a, b), strict=True)) for g in groups)
        yield a, b, len(groups), written, [(a[x], b[y]) for x, y in pairs]


def test_documents_against_a_walk_over_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", 300)
    docs = odd_documents(spark).union(
        spark.createDataFrame([(i, prose(i % 7, 9 + i % 3) + " <|endoftext|> <s>\r\n  x", "en", "a", 1) for i in range(50, 70)], odd_documents(spark).schema)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = docs.collect()
    plain = list(plain_alignment([r.text for r in rows]))
    held = Counter(pair for *_, pairs in plain for pair in set(pairs))
    most: dict[int, int] = {}
    for (a, _), n in held.items():
        most[a] = max(most.get(a, 0), n)
    want = [
        (r.doc_id, len(a), len(b), n_groups, len(pairs), hashlib.sha256(written.encode()).hexdigest() if written else "",
         sum(held[p] == most[p[0]] for p in pairs), sum(held[p] for p in pairs))
        for r, (a, b, n_groups, written, pairs) in zip(rows, plain, strict=True)
    ]
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    got = jobs.token_overlaps(spark, str(tmp_path)).select(columns).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_no_documents(spark, tmp_path):
    no_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.token_overlaps(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
def test_pieces_of_any_size_give_the_same_overlaps(size):
    rng = np.random.default_rng(size)
    ends = np.arange(1, 200)
    a, b = (np.append(np.sort(rng.choice(ends, 90, replace=False)), 200) for _ in range(2))
    found_a, found_b, common = token_alignment.overlaps(a, b, size)
    starts = {e: (int(np.searchsorted(a, e)), int(np.searchsorted(b, e))) for e in {*a.tolist(), *b.tolist()}}
    assert sorted(zip(found_a.tolist(), found_b.tolist(), strict=True)) == sorted(starts.values())
    assert a[common].tolist() == sorted({*a.tolist()} & {*b.tolist()})
