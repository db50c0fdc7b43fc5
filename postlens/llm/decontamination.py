"""Find benchmark passages inside training documents, tolerant of changed words.

A spaced seed is a window of words of which a fixed mask ignores some positions.
Test and training texts that share a passage agree on many seeds even when single
words were replaced. Seed hashes of the test texts are joined with those of the
documents; every match names a test text and an offset, and there the two texts
are compared word by word.

Test texts are worked through in blocks of bounded size. Each block is broadcast
and one pass over the documents answers it, so documents are never shuffled and a
passage that very many documents hold costs no more than any other.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from postlens.llm.shared import stored

#: Positions of a window that a seed looks at; the others may hold any word. If four fifths
#: of a text's words are equal, some five in a row have at most one changed, and one of these
#: masks skips it. The number is the longest text that needs the mask at that similarity:
#: from 16 words on, four equal words in a row always remain.
MASKS = {(0, 1, 2, 3): math.inf, (0, 1, 2, 4): 15, (0, 1, 3, 4): 6, (0, 2, 3, 4): 6}
#: Below this similarity all texts get all masks, and a text with scattered changes can be missed.
SURE_SIMILARITY = 0.8
#: Shorter test texts are everyday phrases; they count only where they fill a whole line.
MIN_WORDS = 5
#: Of a longer test text, a passage of this many words is enough.
PIECE_WORDS = 50
#: Words of test text in one broadcast block (about 70 bytes each).
BLOCK_WORDS = 1_000_000
#: Scripts written without spaces, in which every character counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
_FILTER_BITS = 24
#: Common seeds of a document and the test texts that are judged at once.
_SEEDS = 1 << 14
_OUTPUT = "doc_id {id}, item_id {item}, first_word int, n_words int, n_equal int"


def word_codes(text: str | None) -> np.ndarray:
    """One number per lower-cased word; equal words have equal numbers."""
    words = _WORD.findall((text or "").lower())
    return np.array([zlib.crc32(w.encode()) for w in words], np.uint64)


def seed_hashes(codes: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Hash of every window of ``codes``, by the positions in ``mask``."""
    n = len(codes) - mask[-1]
    if n <= 0:
        return np.zeros(0, np.uint64)
    hashes = np.zeros(n, np.uint64)
    for at in mask:
        hashes = (hashes ^ codes[at : at + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


class SeedBlock:
    """Test texts, one after the other in ``codes``, with their seeds sorted by hash."""

    def __init__(self, items: list[tuple[object, str]], similarity: float):
        self.similarity, self.owners, keys = similarity, [], []
        texts: dict[bytes, int] = {}
        self.short: dict[bytes, list] = {}
        for item_id, text in items:
            codes = word_codes(text)
            if len(codes) < MIN_WORDS:
                if len(codes):
                    self.short.setdefault(codes.tobytes(), []).append(item_id)
                continue
            number = texts.setdefault(codes.tobytes(), len(self.owners))
            if number == len(self.owners):
                self.owners.append([])
            self.owners[number].append(item_id)
        found = [np.frombuffer(t, np.uint64) for t in texts]
        self.codes = np.concatenate([np.zeros(0, np.uint64), *found])
        self.ends = np.cumsum([len(t) for t in found], dtype=np.int64)
        self.masks = []
        for mask, longest in MASKS.items():
            needed = [(t, e) for t, e in zip(found, self.ends.tolist(), strict=True) if len(t) <= longest or similarity < SURE_SIMILARITY]
            for text, end in needed:
                hashes = seed_hashes(text, mask) + np.uint64(len(self.masks))
                keys.append(np.array([hashes, np.arange(len(hashes)) + (end - len(text))], np.uint64))
            if needed:
                self.masks.append(mask)
        keys = np.concatenate(keys, axis=1) if keys else np.zeros((2, 0), np.uint64)
        order = np.argsort(keys[0], kind="stable")
        self.hashes, self.places = keys[0][order], keys[1][order].astype(np.int64)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def _common_seeds(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of equal seeds in ``codes`` and in the test texts, in bounded pieces."""
        for m, mask in enumerate(self.masks):
            hashes = seed_hashes(codes, mask) + np.uint64(m)
            at = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
            low, high = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
            at, low, size = at[low < high], low[low < high], (high - low)[low < high]
            total = np.cumsum(size)
            cuts = np.searchsorted(total, np.arange(_SEEDS, total[-1], _SEEDS)) if len(total) else []
            for a, n, first in zip(np.split(at, cuts), np.split(size, cuts), np.split(low, cuts), strict=True):
                here, there = np.repeat(a, n), self.places[_ranges(first, n)]
                for start in range(0, len(here), _SEEDS):
                    yield here[start : start + _SEEDS], there[start : start + _SEEDS]

    def matches(self, text: str | None) -> Iterator[tuple[object, int, int, int]]:
        """``(item_id, first_word, n_words, n_equal)`` of each test text found, at its best place."""
        codes = word_codes(text)
        best: dict[int, tuple[int, int]] = {}
        for at, place in self._common_seeds(codes):
            number = np.searchsorted(self.ends, place, "right")
            begin = np.where(number > 0, self.ends[number - 1], 0)
            # Seeds of one stretch of a text at one shift against the document are judged together.
            stretch = begin + (place - begin) // PIECE_WORDS * PIECE_WORDS
            _, one = np.unique((stretch << 32) + (at - place + len(self.codes)), return_index=True)
            number, begin, stretch, shift = number[one], begin[one], stretch[one], (at - place)[one]
            # Every passage around such a seed lies between these words, as far as the document reaches.
            low = np.maximum(np.maximum(stretch - PIECE_WORDS, begin), -shift)
            high = np.minimum(np.minimum(stretch + 2 * PIECE_WORDS, self.ends[number]), len(codes) - shift)
            words = _ranges(low, high - low)
            equal = self.codes[words] == codes[words + np.repeat(shift, high - low)]
            start = np.cumsum(high - low) - (high - low)
            n_words = self.ends[number] - begin
            least = self.similarity * np.minimum(n_words, PIECE_WORDS)
            for i in np.flatnonzero(np.add.reduceat(equal, start, dtype=np.int64) >= least).tolist():
                self._judge(best, int(number[i]), int(low[i] - begin[i]), int(low[i] + shift[i]), equal[start[i] : start[i] + high[i] - low[i]])
        for number, (n_equal, first) in best.items():
            n_words = min(int(self.ends[number] - (self.ends[number - 1] if number else 0)), PIECE_WORDS)
            for item_id in self.owners[number]:
                yield item_id, -first, n_words, n_equal
        if self.short:
            yield from self._whole_lines(text)

    def _whole_lines(self, text: str | None) -> Iterator[tuple[object, int, int, int]]:
        """The very short test texts that fill a line, each where it does so first."""
        seen, first = set(), 0
        for line in (text or "").split("\n"):
            codes = word_codes(line)
            if len(codes) < MIN_WORDS and (key := codes.tobytes()) in self.short and key not in seen:
                seen.add(key)
                for item_id in self.short[key]:
                    yield item_id, first, len(codes), len(codes)
            first += len(codes)

    def _judge(self, best: dict[int, tuple[int, int]], number: int, offset: int, first: int, equal: np.ndarray) -> None:
        """Note the best passage of a text whose words from ``offset`` on meet the document's from ``first`` on."""
        n_words = int(self.ends[number] - (self.ends[number - 1] if number else 0))
        size = min(n_words, PIECE_WORDS)
        # A passage may hang over either end of the document, but not of the text.
        before, after = min(offset, size), min(n_words - offset - len(equal), size)
        sums = np.cumsum(np.concatenate([np.zeros(before + 1, np.int64), equal, np.zeros(after, np.int64)]))
        counts = sums[size:] - sums[:-size]
        at = int(counts.argmax())
        if counts[at] >= self.similarity * size:
            found = (int(counts[at]), -max(first - before + at, 0))
            best[number] = max(best.get(number, found), found)


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from ``first`` on, ``size`` of them, for each pair in turn."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def _blocks(items: Iterator, similarity: float) -> Iterator[SeedBlock]:
    block, words = [], 0
    for item_id, text in items:
        block.append((item_id, text))
        words += len(text or "") // 5
        if words >= BLOCK_WORDS:
            yield SeedBlock(block, similarity)
            block, words = [], 0
    yield SeedBlock(block, similarity)


def contaminated(
    docs: DataFrame,
    tests: DataFrame,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Test texts found in documents: ``(doc_id, item_id, first_word, n_words, n_equal)``.

    A document holds a test text if ``similarity`` of its words stand in place
    somewhere in the document. Case and punctuation do not count, and characters of scripts
    without spaces are words. Of test texts of over 50 words, any passage of 50 words is
    enough; the row tells the best one. Texts under five words must fill a whole line. Documents without a match, and null or
    empty texts, give no row; repeated rows of either table give repeated rows.
    Nothing is missed at a ``similarity`` of 0.8 or more.
    """
    spark, found = docs.sparkSession, None
    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    types = dict(tests.dtypes)
    item_type = to_arrow_type(tests.schema[item_col].dataType)
    schema = _OUTPUT.format(id=dict(chosen.dtypes)["doc_id"], item=types[item_col])
    for block in _blocks(tests.select(item_col, item_text_col).toLocalIterator(), similarity):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(i, *m) for i, text in enumerate(batch.column(1)) for m in shared.value.matches(text.as_py())]
                place, item, *numbers = zip(*rows, strict=True) if rows else ((),) * 5
                columns = [batch.column(0).take(pa.array(place, pa.int64())), pa.array(item, item_type), *(pa.array(n, pa.int32()) for n in numbers)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

        part = stored(chosen.mapInArrow(search, schema), "contaminated")
        shared.unpersist()
        found = part if found is None else found.union(part)
    return found
