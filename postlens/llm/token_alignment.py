"""Align the tokens of two tokenizers over the same texts, and count which tokens meet.

Both tokenizers cut a text into tokens that together cover its bytes, so token ends
are two sorted lists of byte offsets. Merging them gives everything: where both
lists have the same end, a group of tokens closes, and every distinct end closes one
overlap between an A token and a B token.

Texts are worked through in blocks of bounded size, one after the other on a
common byte axis. The merge of a block is divided by its path: binary searches on
evenly spaced diagonals find where a piece starts in either list, so all pieces hold
equally many ends, however long a single text or token is. Pieces are merged
independently, and the groups left open at their borders are joined by a running count.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.shared import stored

#: How byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that are aligned together.
BLOCK_BYTES = 2 << 20
#: Token ends that one piece of a merge holds.
PIECE_ENDS = 1 << 16
#: Pairs of token ids in one broadcast, 17 bytes each.
PAIRS_AT_ONCE = 4_000_000
#: More than any tokenizer has ids: a pair of ids is one number, ``a * B_IDS + b``.
B_IDS = 1 << 20

_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_BLOCK = "block string, doc_id array<{id}>, groups array<string>, " + ", ".join(f"{c} array<bigint>" for c in _COUNTS)
_BLOCK += ", pair array<bigint>, pair_docs array<int>, member array<int>, times array<int>"


@dataclass
class Vocabulary:
    """A tokenizer: the bytes of each token id, and a function from texts to ids."""

    pieces: list[bytes]
    encode: Callable[[list[str]], list]


def byte_level_vocabulary(content: bytes) -> Vocabulary:
    """A byte-level BPE vocabulary from its JSON file; it encodes a space and the text.

    Special tokens are left out, so their names inside a text are ordinary text.
    """
    spec = json.loads(content)
    special = {t["content"] for t in spec.get("added_tokens", []) if t.get("special")}
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(pieces, lambda texts: [encoding.encode_to_numpy(" " + t) for t in texts])


def sentence_vocabulary(content: bytes) -> Vocabulary:
    """A SentencePiece vocabulary from its model file; the model itself puts a space before the text."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    size = model.get_piece_size()
    pieces = [
        bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(size)
    ]
    return Vocabulary(pieces, lambda texts: model.encode(texts, num_threads=1))


def merge_pieces(a: np.ndarray, b: np.ndarray, size: int = PIECE_ENDS) -> list[tuple[int, int, int, int]]:
    """Cut the merge of two sorted arrays into pieces ``a[i:k]``, ``b[j:l]`` of ``size`` values together.

    Of equal values, the one in ``a`` comes first.
    """
    total = len(a) + len(b)
    diagonal = np.append(np.arange(0, total, size), total)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        below = searching.copy()
        below[searching] = a[middle[searching]] <= b[(diagonal - middle - 1)[searching]]
        low, high = np.where(below, middle + 1, low), np.where(searching & ~below, middle, high)
    i, j = low.tolist(), (diagonal - low).tolist()
    return list(zip(i, j, i[1:], j[1:], strict=False))


def overlaps(a: np.ndarray, b: np.ndarray, size: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens that share bytes, given both lists of token ends, and the groups they form.

    Returns the numbers of the A and of the B tokens, one pair per overlap, and the A tokens
    whose end is also the end of a B token.
    """
    found_a, found_b, common = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, j, k, l in merge_pieces(a, b, size):
        own_a, own_b = np.arange(i, k), np.arange(j, l)
        met_b = j + np.searchsorted(b[j:l], a[i:k], "left")
        met_a = i + np.searchsorted(a[i:k], b[j:l], "right")
        # An end of both lists counts once, even if the border of two pieces parts it.
        single = (met_a == 0) | (a[met_a - 1] != b[j:l])
        found_a += [own_a, met_a[single]]
        found_b += [met_b, own_b[single]]
        common.append(own_a[b[met_b] == a[i:k]])
    return np.concatenate(found_a), np.concatenate(found_b), np.concatenate(common)


def _joined(pieces: pa.Array, ids: np.ndarray) -> tuple[pa.Buffer, np.ndarray]:
    """The pieces of ``ids`` written one after the other, and where each ends."""
    taken = pieces.take(pa.array(ids))
    ends = np.frombuffer(taken.buffers()[1], np.int64)[: len(ids) + 1]
    return taken.buffers()[2] or pa.py_buffer(b""), ends


class Aligner:
    """Both vocabularies as arrays, ready to align blocks of texts."""

    def __init__(self, left: Vocabulary, right: Vocabulary):
        self.sides = (left, right)
        self.pieces = [pa.array(v.pieces, pa.large_binary()) for v in self.sides]
        # Every id with each mark that can follow it in the written form of a group.
        self.width = max(len(v.pieces) for v in self.sides)
        self.written = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self.width)], pa.large_string())

    def tokens(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per side, all token ids and their number per text; texts that either side changes have none."""
        whole = [b" " + t.encode() if t else b"" for t in texts]
        asked = [i for i, t in enumerate(whole) if t]
        sides, sound = [], np.array([bool(t) for t in whole], bool)
        for vocabulary, pieces in zip(self.sides, self.pieces, strict=True):
            lists = vocabulary.encode([texts[i] for i in asked])
            count = np.zeros(len(texts), np.int64)
            count[asked] = [len(x) for x in lists]
            ids = np.concatenate([np.zeros(0, np.int32), *(np.array(x, np.int32) for x in lists)])
            data, ends = _joined(pieces, ids)
            data, last = memoryview(data).cast("B"), ends[np.cumsum(count)].tolist()
            for i, (start, end) in enumerate(zip([0, *last], last, strict=False)):
                sound[i] &= data[start:end] == whole[i]
            sides.append((ids, count))
        return [(ids[np.repeat(sound, count)], np.where(sound, count, 0)) for ids, count in sides]

    def align(self, texts: list[str | None]) -> dict[str, object]:
        """Groups and counts per text, and the pairs of ids that overlap with the texts that hold them.

        ``pair`` is ascending; ``pair_docs`` says how many entries of ``member`` (numbers
        of texts) and ``times`` (overlaps in that text) belong to each pair.
        """
        (a, n_a), (b, n_b) = self.tokens(texts)
        ends_a, ends_b = (np.cumsum(pc.binary_length(p).to_numpy()[i]) for p, i in zip(self.pieces, (a, b), strict=True))
        link_a, link_b, common = overlaps(ends_a, ends_b)
        text_of_a = np.repeat(np.arange(len(texts)), n_a)
        counts = {"n_a": n_a, "n_b": n_b}
        counts["n_groups"] = np.bincount(text_of_a[common], minlength=len(texts))
        counts["n_links"] = np.bincount(text_of_a[link_a], minlength=len(texts))

        pair = a[link_a].astype(np.int64) * B_IDS + b[link_b]
        held = np.sort(pair * len(texts) + text_of_a[link_a])
        starts = np.flatnonzero(np.diff(held, prepend=-1))
        pair, member = held[starts] // max(len(texts), 1), held[starts] % max(len(texts), 1)
        firsts = np.flatnonzero(np.diff(pair, prepend=-1))
        return counts | {
            "groups": self._groups(a, b, common, np.searchsorted(ends_b, ends_a[common]), n_a, n_b),
            "pair": pair[firsts],
            "pair_docs": np.diff(firsts, append=len(pair)),
            "member": member,
            "times": np.diff(starts, append=len(held)),
        }

    def _groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> pa.Array:
        """The groups of each text, written as ``a1,a2|b1;a3|b2,b3``."""
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        order = np.zeros(len(a) + len(b), np.int64)
        mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark_a[last_a], mark_b[last_b] = 1, 2
        mark_b[np.cumsum(n_b)[n_b > 0] - 1] = 3
        order[np.arange(len(a)) + np.repeat(last_b + 1 - size_b, size_a)] = mark_a * self.width + a
        order[np.arange(len(b)) + np.repeat(last_a + 1, size_b)] = mark_b * self.width + b
        data, ends = _joined(self.written, order)
        borders = np.ascontiguousarray(ends[np.append(0, np.cumsum(n_a + n_b))])
        return pa.LargeStringArray.from_buffers(len(n_a), pa.py_buffer(borders), data)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Ids and texts, up to ``BLOCK_BYTES`` or one text at a time."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        at = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(at)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if start < end:
                yield batch.column(0)[start:end], batch.column(1)[start:end].to_pylist()


def aligned(docs: DataFrame, byte_level: str, sentence: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align all texts; one row per block of texts, with an array element for each text or pair.

    ``byte_level`` (A) and ``sentence`` (B) are the paths of a byte-level BPE in JSON and of
    a SentencePiece model. Per text: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``
    and ``groups``, the ids of each group as ``a1,a2|b1;a3|b2,b3``. Per pair of overlapping
    ids: see ``Aligner.align``. Null and empty texts, and texts that a tokenizer does not give
    back byte by byte, have no tokens. Repeated rows are separate texts.
    """
    with open(byte_level, "rb") as first, open(sentence, "rb") as second:
        files = docs.sparkSession.sparkContext.broadcast((first.read(), second.read()))
    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = _BLOCK.format(id=chosen.schema["doc_id"].dataType.simpleString())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for ids, texts in _blocks(batches):
            aligner = aligner or Aligner(byte_level_vocabulary(files.value[0]), sentence_vocabulary(files.value[1]))
            found = aligner.align(texts) | {"doc_id": ids, "block": None}
            row = {c: pa.array([uuid.uuid4().hex]) if c == "block" else _one_list(found[c], kind) for c, kind in kinds.items()}
            yield pa.RecordBatch.from_pydict(row)

    kinds = {c.split()[0]: pa.int32() if c.endswith("<int>") else None for c in schema.split(", ")}
    return chosen.mapInArrow(align, schema)


def _one_list(values: np.ndarray | pa.Array, kind: pa.DataType | None) -> pa.Array:
    """A column with one row, the list of ``values``."""
    values = pa.array(values) if isinstance(values, np.ndarray) else values
    if pa.types.is_large_string(values.type):
        kind = pa.string()
    values = values.cast(kind) if kind else values
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``(pair, docs, best)``: how many texts hold each pair, and whether no pair with its A id is in more.

    ``blocks`` is a written result of ``aligned``.
    """
    entries = blocks.select(F.explode(F.arrays_zip("pair", "pair_docs")).alias("p"))
    counts = stored(entries.groupBy(F.col("p.pair").alias("pair")).agg(F.sum("p.pair_docs").alias("docs")), "pair-counts")
    a_id = F.floor(F.col("pair") / B_IDS)
    most = counts.groupBy(a_id.alias("a")).agg(F.max("docs").alias("most"))
    return counts.join(most, a_id == F.col("a")).select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def rated_texts(blocks: DataFrame) -> DataFrame:
    """One row per text: the columns of ``aligned``, and how common its overlaps are in all texts.

    An overlap's count is the number of texts that hold its pair of ids. ``count_sum`` adds
    it up over the text's overlaps; ``n_best`` are the overlaps whose count is the highest of
    their A id. The counts are broadcast, a bounded number of pairs at a time; the two
    vocabularies bound the number of pairs, so more texts do not mean more rounds.
    """
    spark, counts = blocks.sparkSession, stored(pair_counts(blocks), "rated-pairs")
    columns = ["doc_id", *_COUNTS, "groups"]
    kinds = {f.name: f.dataType.elementType.simpleString() for f in blocks.schema if f.name in columns}
    schema = ", ".join(["block string", "place long", *(f"{c} {kinds[c]}" for c in columns), "n_best long", "count_sum long"])
    rounds, parts = max(1, -(-counts.count() // PAIRS_AT_ONCE)), []
    for number in range(rounds):
        some = counts.where(F.pmod("pair", F.lit(rounds)) == number).orderBy("pair").toArrow()
        table = spark.sparkContext.broadcast([some[c].to_numpy() for c in ("pair", "docs", "best")])

        def rate(batches: Iterator[pa.RecordBatch], table=table) -> Iterator[pa.RecordBatch]:
            pairs, docs, best = table.value
            for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
                lists = {c: row.column(c).flatten() for c in row.schema.names if c != "block"}
                pair, size, member, times = (lists.pop(c).to_numpy() for c in ("pair", "pair_docs", "member", "times"))
                at = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1) if len(pairs) else pair[:0]
                known = pairs[at] == pair[: len(at)]
                n, texts = np.where(known, docs[at], 0), len(lists["doc_id"])
                add = lambda weight: np.bincount(member, np.repeat(weight, size) * times, texts).astype(np.int64)
                sums = {"n_best": pa.array(add(known & best[at])), "count_sum": pa.array(add(n))}
                where = {"block": pa.repeat(row.column("block")[0], texts), "place": pa.array(np.arange(texts))}
                yield pa.RecordBatch.from_pydict(where | {c: lists[c] for c in columns} | sums)

        parts.append(blocks.select("block", *columns, "pair", "pair_docs", "member", "times").mapInArrow(rate, schema))
    texts = parts[0]
    for part in parts[1:]:
        texts = texts.union(part)
    if rounds > 1:
        first = [F.first(c).alias(c) for c in columns]
        texts = texts.groupBy("block", "place").agg(*first, F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return texts.drop("block", "place")
