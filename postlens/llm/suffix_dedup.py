"""Remove long repeated strings by a column-wise multi-document suffix order.

Every 50-byte string of a text is filed under one anchor: of the 16-byte strings
inside it, the one with the smallest hash. Equal strings have equal anchors at the
same offset, so texts can be cut into short pieces around their anchors, and only
pieces with a common anchor need comparing. A first pass finds the anchors that
two documents or more hold; the rest of the text takes no further part, and
neither do whole copies of smaller documents.

The pieces of one anchor are then sorted all at once, column by column from the
right. Each round puts one more symbol in front of every piece, which updates the
order of their suffixes (the collection's Burrows-Wheeler transform is the next
column in that order) and the lengths of common prefixes of neighbours. Both are
plain arrays that every round reads and writes front to back. Neighbours with a
common prefix of 50 bytes or more hold the same string, and the smallest document
id among them keeps it.

An anchor in very many documents, such as one at the edge of a common line, has as
many different pieces. Those are cut further into their single strings, which are
filed under their own hash, so that only equal strings meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.shared import stored

#: Length of the strings that must not repeat, and of the anchors inside them.
MATCH, ANCHOR = 50, 16
#: An anchor can start at so many offsets of a string; a piece has so many columns.
OFFSETS = MATCH - ANCHOR + 1
COLUMNS = OFFSETS - 1 + MATCH
_PLACE_BITS = np.uint64(20)
_CHUNK = (1 << 20) - 2 * MATCH
#: Pieces that are sorted together in a task.
_BLOCK = 1 << 17
#: Pieces of an anchor from which on they are cut into single strings.
CROWD = 1 << 12
#: One document in so many is looked at to find such anchors.
_SAMPLE = 16
#: Anchors are compared in so many shares, one after the other: only one share's pieces are on disk at a time.
SHARES = 2


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``ANCHOR`` bytes that start at each place."""
    words = np.empty(len(data) - 7, np.uint64)
    for shift in range(8):
        words[shift::8] = np.frombuffer(data, "<u8", (len(data) - shift) // 8, shift)
    count = len(data) - ANCHOR + 1
    mixed = words[:count]
    for offset in (8, ANCHOR - 8):
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) + words[offset : offset + count]
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(29)


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(hash, place, first, count)`` per anchor: it serves ``count`` strings that start from ``first`` on."""
    found = [np.zeros((4, 0), np.int64)]
    for start in range(0, len(text) - MATCH + 1, _CHUNK):
        data = np.frombuffer(text[start : start + _CHUNK + MATCH - 1], np.uint8)
        hashes = anchor_hashes(data)
        low = hashes >> _PLACE_BITS << _PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span * 2 <= OFFSETS:
            low, span = np.minimum(low[:-span], low[span:]), span * 2
        low = np.minimum(low[: len(low) - (OFFSETS - span)], low[OFFSETS - span :])
        place = (low & np.uint64((1 << 20) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        count = np.diff(first, append=len(place))
        place = place[first]
        found.append(np.array([hashes[place].view(np.int64), place + start, first + start, count]))
    return tuple(np.concatenate(found, axis=1))


def repeated_strings(group: np.ndarray, doc: np.ndarray, pieces: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Per piece, a bit mask of its strings that a smaller document of its group holds too.

    ``pieces`` has one row of bytes per piece, sorted by ``group`` and aligned at
    the anchor; the piece's own strings start at columns ``first`` to
    ``first + count - 1``.
    """
    order, common = np.arange(len(group)), np.zeros(len(group) + 1, np.int64)
    marks = np.zeros(len(group), np.int64)
    for column in range(COLUMNS - 1, -1, -1):
        symbol = group[order] * 256 + pieces[order, column]
        moved = np.argsort(symbol, kind="stable")
        symbol = symbol[moved]
        pair = np.flatnonzero(symbol[1:] == symbol[:-1]) + 1
        between = np.column_stack([moved[pair - 1] + 1, moved[pair] + 1]).ravel()
        shortest = np.minimum.reduceat(common, between)[::2] if len(pair) else 0
        common = np.zeros(len(group) + 1, np.int64)
        common[pair] = shortest + 1
        order = order[moved]
        if column < OFFSETS:
            runs = np.flatnonzero(common[:-1] < MATCH)
            own = (first[order] <= column) & (column < first[order] + count[order])
            smallest = np.minimum.reduceat(np.where(own, doc[order], np.iinfo(np.int64).max), runs)
            later = own & (np.repeat(smallest, np.diff(runs, append=len(group))) < doc[order])
            marks[order[later]] |= 1 << column
    return marks


def _shared_anchors(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, anchors)``: each document's anchors that other documents hold too.

    Anchors that repeat inside one batch of rows are known at once. They are
    passed on under scattered keys, with one row per batch to tell the others, so
    an anchor in very many documents does not gather in one task.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text_hash"].to_numpy()
            found = [np.unique(anchors(t.as_py().encode())[0]) for t in batch["text"]]
            row = np.repeat(np.arange(len(found)), [len(f) for f in found])
            anchor = np.concatenate([np.zeros(0, np.int64), *found])
            order = np.lexsort([ids[row], anchor])
            anchor, row = anchor[order], row[order]
            start = np.flatnonzero(np.diff(anchor, prepend=anchor[:1] - 1))
            size = np.diff(start, append=len(anchor))
            many = ids[row[start]] != ids[row[start + size - 1]]
            known = np.repeat(many, size)
            key = np.where(known, anchor ^ (row + 1) * 0x5851F42D4C957F2D, anchor)
            tell = start[many]
            known, row = np.append(known, np.zeros(len(tell), bool)), np.append(row, row[tell])
            columns = [np.append(key, anchor[tell]), np.append(anchor, anchor[tell]), ids[row], texts[row], known]
            by_document = np.argsort(row, kind="stable")  # equal ids side by side compress well
            yield pa.RecordBatch.from_arrays([pa.array(c[by_document]) for c in columns], ["key", "anchor", "doc_id", "text_hash", "known"])

    rows = docs.mapInArrow(emit, "key long, anchor long, doc_id long, text_hash long, known boolean")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None:
            return
        anchor, ids, known = (table[c].to_numpy() for c in ("anchor", "doc_id", "known"))
        probe = np.flatnonzero(~known)
        order = probe[np.lexsort([ids[probe], anchor[probe]])]
        start = np.flatnonzero(np.diff(anchor[order], prepend=anchor[order][:1] - 1))
        size = np.diff(start, append=len(order))
        many = np.repeat(ids[order[start]] != ids[order[start + size - 1]], size)
        yield from table.take(pa.array(np.concatenate([np.flatnonzero(known), order[many]]))).select(["anchor", "doc_id", "text_hash"]).to_batches(1 << 16)

    held = rows.repartition("key").mapInArrow(pick, "anchor long, doc_id long, text_hash long")
    return held.groupBy("doc_id", "text_hash").agg(F.collect_set("anchor").alias("anchors"))


def _crowded_anchors(originals: DataFrame) -> np.ndarray:
    """The anchors of about ``CROWD`` documents or more, sorted: at most one for so many pieces."""
    sample = originals.where(F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(_SAMPLE)) == 0)
    counts = sample.select(F.explode("anchors").alias("anchor")).groupBy("anchor").count()
    return np.sort(counts.where(F.col("count") >= CROWD / _SAMPLE).select("anchor").toArrow()["anchor"].to_numpy())


def _single_strings(rows: list[tuple], smallest: dict[tuple[int, int, bytes], int], crowded: set[int]) -> Iterator[tuple]:
    """``rows``, with one row per string in place of each piece of a crowded anchor that must be compared.

    Strings in a row that need no comparing share one.
    """
    strings = []
    for number, (a, doc, text_hash, start, first, n, piece, same) in enumerate(rows):
        if a not in crowded or doc > smallest[same]:
            yield rows[number]
            continue
        for column in range(first, first + n):
            string = piece[column - first : column - first + MATCH]
            key = int.from_bytes(blake2b(string, digest_size=8).digest(), "little", signed=True)
            same = (key, column, string)
            smallest[same] = min(smallest.get(same, doc), doc)
            strings.append((number, (key, doc, text_hash, start, column, 1, string, same)))
    for (_, done), run in groupby(strings, lambda s: (s[0], s[1][1] > smallest[s[1][-1]])):
        run = [row for _, row in run]
        yield from [(*run[0][:5], len(run), *run[0][6:])] if done else run


def _cut(batches: Iterator[pa.RecordBatch], crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pieces around the shared anchors. Of equal pieces in a batch, only the smallest document's must be compared."""
    crowded = set(crowded.tolist())
    for batch in batches:
        rows: list[tuple] = []
        smallest: dict[tuple[int, int, bytes], int] = {}
        for row in range(batch.num_rows):
            doc, text_hash, wanted = (batch[c][row] for c in ("doc_id", "text_hash", "anchors"))
            text = batch["text"][row].as_py().encode()
            anchor, place, first, count = anchors(text)
            chosen = np.isin(anchor, wanted.values.to_numpy())
            for a, p, f, n in zip(*(x[chosen].tolist() for x in (anchor, place, first, count)), strict=True):
                piece = text[f : f + n - 1 + MATCH]
                same = (a, f - p, piece)
                smallest[same] = min(smallest.get(same, doc.as_py()), doc.as_py())
                rows.append((a, doc.as_py(), text_hash.as_py(), p - OFFSETS + 1, f - p + OFFSETS - 1, n, piece, same))
        out = []
        for a, doc, text_hash, start, first, n, piece, same in _single_strings(rows, smallest, crowded):
            done = doc > smallest[same]
            key = a if not done else a ^ (doc * 0x5851F42D4C957F2D & 0x7FFFFFFFFFFFFFFF)
            out.append((key, doc, text_hash, start, first, n, None if done else piece, ((1 << n) - 1) << first if done else 0))
        columns = list(zip(*out, strict=True)) or [()] * 8
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PIECE.types, strict=True)], schema=_PIECE)


_PIECE = pa.schema(
    [("anchor", pa.int64()), ("doc_id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int64()), ("first", pa.int32()), ("count", pa.int32()), ("piece", pa.binary()), ("marks", pa.int64())]
)
_PIECE_DDL = "anchor long, doc_id long, text_hash long, start long, first int, count int, piece binary, marks long"


def cut_pieces(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """The pieces of ``docs`` around their ``shared`` anchors, to be compared where ``anchor`` is equal and ``marks`` 0."""
    crowded = docs.sparkSession.sparkContext.broadcast(_crowded_anchors(shared))
    return docs.join(shared, ["doc_id", "text_hash"]).mapInArrow(lambda batches: _cut(batches, crowded.value), _PIECE_DDL)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks of all pieces, whose rows come sorted by anchor."""

    def judged(table: pa.Table) -> Iterator[pa.RecordBatch]:
        marks = table["marks"].to_numpy().copy()
        open_ = np.flatnonzero(marks == 0)
        anchor = table["anchor"].to_numpy()[open_]
        next_same = np.append(anchor[1:] == anchor[:-1], np.zeros(min(len(anchor), 1), bool))
        open_ = open_[next_same | np.roll(next_same, 1)]  # a piece alone repeats nothing
        if len(open_):
            part = table.take(pa.array(open_))
            first, count = part["first"].to_numpy().astype(np.int64), part["count"].to_numpy().astype(np.int64)
            pieces = np.zeros((len(open_), COLUMNS), np.uint8)
            sizes = count - 1 + MATCH
            column = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first, sizes)
            pieces[np.repeat(np.arange(len(open_)), sizes), column] = np.frombuffer(b"".join(part["piece"].to_pylist()), np.uint8)
            group = np.cumsum(np.diff(part["anchor"].to_numpy(), prepend=0) != 0)
            marks[open_] = repeated_strings(group, part["doc_id"].to_numpy(), pieces, first, count)
        hit = pa.array(np.flatnonzero(marks))
        columns = [*table.select(["doc_id", "text_hash", "start"]).take(hit).columns, pa.chunked_array([pa.array(marks).take(hit)])]
        yield from pa.Table.from_arrays(columns, ["doc_id", "text_hash", "start", "marks"]).to_batches()

    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        if len(rest) >= _BLOCK:
            anchor = rest["anchor"].to_numpy()
            end = int(np.searchsorted(anchor, anchor[-1]))
            if end:
                yield from judged(rest.slice(0, end))
                rest = rest.slice(end).combine_chunks()
    if rest is not None and len(rest):
        yield from judged(rest)


def _marked_share(docs: DataFrame, shared: DataFrame, share: int) -> DataFrame:
    """The repeated strings around one share of the ``shared`` anchors."""
    own = F.filter("anchors", lambda anchor: F.pmod(anchor, F.lit(SHARES)) == share)
    chosen = shared.withColumn("anchors", own).where(F.size("anchors") > 0)
    pieces = cut_pieces(docs, chosen).repartition("anchor").sortWithinPartitions("anchor")
    return pieces.mapInArrow(_compare, "doc_id long, text_hash long, start long, marks long")


def _copies(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash)`` of the documents whose whole text a smaller document holds."""
    texts = docs.select("doc_id", "text_hash", F.xxhash64(F.lit(1), "text").alias("second_hash"))
    same = ["text_hash", "second_hash"]
    first = texts.groupBy(same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    return texts.join(stored(first, "copied-texts"), same).where("doc_id > first_id").select("doc_id", "text_hash").distinct()


def removed_bytes(text: bytes, starts, marks) -> np.ndarray:
    """A mask of the bytes of ``text`` that marked strings cover."""
    covered = np.zeros(len(text) + 1, np.int32)
    if len(starts):
        bit = np.arange(OFFSETS)
        at = (np.asarray(starts)[:, None] + bit)[(np.asarray(marks)[:, None] >> bit & 1).astype(bool)]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + MATCH, -1)
    return np.cumsum(covered[:-1]) > 0


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` per row, ``kept`` being the bytes that stay.

    A byte goes if it lies in a 50-byte string that also starts in a document with
    a smaller id. Texts count as UTF-8 bytes, null as empty; strings never cross
    documents. Rows with a null id keep their text and take none from others, and
    rows with equal ids leave each other alone.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    long = rows.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= MATCH))
    shared = stored(_shared_anchors(long), "shared-anchors")
    copies = stored(_copies(long), "copies")
    shared = shared.join(copies, ["doc_id", "text_hash"], "left_anti")
    marked = reduce(DataFrame.union, [stored(_marked_share(long, shared, share), "marked-strings") for share in range(SHARES)])
    marks = stored(marked.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "marks")).alias("found")), "repeats")
    whole = copies.select("*", F.lit(None).cast(marks.schema["found"].dataType).alias("found"), F.lit(True).alias("is_copy"))
    judged = marks.withColumn("is_copy", F.lit(False)).union(whole)

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def remove(texts: pd.Series, copied: pd.Series, starts: pd.Series, marks: pd.Series) -> pd.DataFrame:
        out = []
        for text, copy, start, mark in zip(texts, copied, starts, marks, strict=True):
            data = text.encode()
            gone = np.full(len(data), copy) if copy or start is None else removed_bytes(data, start, mark)
            spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            out.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    result = rows.join(judged, ["doc_id", "text_hash"], "left")
    return result.select("doc_id", remove("text", F.coalesce("is_copy", F.lit(False)), "found.start", "found.marks").alias("r")).select("doc_id", "r.*")
