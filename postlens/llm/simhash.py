"""Near-duplicate groups by SimHash and a hierarchical index in Gray order.

A document's fingerprint takes, bit by bit, the majority of the hashes of its
word shingles. Two fingerprints link if they differ in few bits, and groups are
the connected components of these links.

Links are found through an index whose nodes hold fingerprints that agree on a
mask of bits. The 64 bits form four blocks; fingerprints that differ in at most
two bits agree on two blocks at least, so the six pairs of blocks give the top
nodes and no link is missed. A node with many members is divided the same way
on its free bits, down to nodes of at most 256 possible members. Inside a node
the fingerprints are sorted by Gray rank, which puts those with common bits side
by side; runs of them share a masked pattern, and whole runs are skipped when
their patterns already differ in too many bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.components import components
from postlens.llm.shared import stored

HASH_SEED = 42
#: Members from which a node of the index is divided further.
NODE_SIZE = 4096
#: Fingerprints that share one pattern inside a node.
RUN_LENGTH = 32


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of one text as an unsigned number; 0 if it has no word.

    A-Z count as a-z, words are split at ASCII white space, and a text shorter
    than a shingle is one shingle. A bit is set if over half the hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    ones, step, total = np.zeros(64, np.int64), 1 << 16, len(words) - shingle + 1
    for start in range(0, total, step):
        part = words[start : start + step + shingle - 1]
        windows = zip(*(part[d:] for d in range(shingle)), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(w), HASH_SEED) for w in windows], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` per document, the fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col)).alias("fingerprint"))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the Gray-code sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked_in_node(members: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning set of links among distinct fingerprints that differ in at most ``max_bits`` bits."""
    members = members[np.argsort(gray_rank(members))]
    starts = np.arange(0, len(members), RUN_LENGTH)
    ones = np.bitwise_and.reduceat(members, starts)
    shared = ones | ~np.bitwise_or.reduceat(members, starts)
    parent = np.arange(len(members))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for k, start in enumerate(starts):
        differ = np.bitwise_count((ones[k:] ^ ones[k]) & shared[k:] & shared[k])
        run = members[start : start + RUN_LENGTH]
        for other in starts[k:][differ <= max_bits]:
            near = np.bitwise_count(run[:, None] ^ members[None, other : other + RUN_LENGTH]) <= max_bits
            for i, j in np.argwhere(near):
                parent[root(other + j)] = root(start + i)
    roots = np.array([root(i) for i in range(len(members))])
    joined = roots != np.arange(len(members))
    return members[joined], members[roots[joined]]


def child_masks(mask: int) -> list[int]:
    """The masks that also fix two of four equal blocks of the bits free in ``mask``."""
    free = [b for b in range(64) if not mask >> b & 1]
    size = len(free) // 4
    blocks = [sum(1 << b for b in free[i * size : (i + 1) * size]) for i in range(4)]
    return [mask | a | b for a, b in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _masks(parents: list[int]) -> Column:
    """The child masks of the mask in column ``mask``."""
    pairs = [x for m in parents for x in (F.lit(_signed(m)), F.array(*(F.lit(_signed(c)) for c in child_masks(m))))]
    return F.create_map(*pairs)[F.col("mask")]


def near_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints differing in at most ``max_bits`` (0 to 2) bits.

    ``distinct`` has one column, ``fingerprint``, without repeats. The links span
    each node's groups instead of listing all their pairs.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the index finds fingerprints that differ in at most two bits")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            table = rest if batch is None else np.array([c.to_numpy() for c in batch.columns])
            if batch is not None and rest is not None:
                table = np.concatenate([rest, table], axis=1)
            if table is None or not table.shape[1]:
                continue
            edges = np.flatnonzero((table[:2, 1:] != table[:2, :-1]).any(axis=0)) + 1
            ends = [*edges.tolist(), table.shape[1]]
            rest = None if batch is None else table[:, ends[-2] if len(ends) > 1 else 0 :]
            found = [
                linked_in_node(table[2, s:e].view(np.uint64), max_bits)
                for s, e in zip([0, *ends[:-1]], ends if batch is None else ends[:-1], strict=False)
                if e - s > 1
            ]
            if found:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    links, parents = None, [0]
    members = distinct.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    for depth in range(3):
        node = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("pattern")
        members = members.select("fingerprint", F.explode(_masks(parents)).alias("mask")).select("mask", node, "fingerprint")
        parents = sorted({c for m in parents for c in child_masks(m)})
        sizes = members.groupBy("mask", "pattern").count()
        full = stored(sizes.where(F.col("count") > NODE_SIZE).drop("count"), "full-nodes")
        last = depth == 2 or full.isEmpty()
        small = members if last else members.join(full, ["mask", "pattern"], "left_anti")
        placed = small.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
        found = placed.mapInArrow(search, "a long, b long")
        links = found if links is None else links.union(found)
        if last:
            return links
        members = members.join(full, ["mask", "pattern"], "left_semi").select("fingerprint", "mask").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, its own included.
    Null and empty texts have fingerprint 0, which links like any other. Null ids
    are never the smallest; a component of null ids alone has a null id.
    Repeated rows stay, each with the same result.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = components(near_links(first.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    group = F.coalesce("component", "fingerprint").alias("component")
    named = stored(first.join(groups, "fingerprint", "left").select("fingerprint", group, "first_id"), "groups")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = stored(named.join(smallest, "component").select("fingerprint", "component_id"), "labels")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
