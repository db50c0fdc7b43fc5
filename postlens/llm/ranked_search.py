"""Rank documents for text queries, reading again only those that can reach the top.

An index keeps a signature per document: a Bloom filter of its terms and of how often
they occur. Documents of similar size share a block, in which the filters are stored
by bit: one bitmap over the block's documents for every bit position. A few bitmaps,
intersected, show which documents may hold a term. They never miss one, so adding up
the most that each term can be worth gives an upper bound of every document's score.

A search takes two passes over the index. The first finds the documents with the
highest bounds; their exact scores show what the last place in the ranking needs at
least. The second lists every document whose bound reaches that. Only these are read
and scored exactly, so the ranking is the same as that of a full scan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.shared import stored

#: Documents in one block, at most.
BLOCK_DOCS = 2048
#: Size of a filter per entry, and bitmaps per entry: about one false answer in 300.
BITS_PER_ENTRY, BITMAPS = 12, 4
#: Entries tell whether a term occurs at least once, twice, four times and so on.
MAX_LEVEL = 40
#: Text of the queries that one broadcast holds.
QUERY_BYTES = 1 << 20
#: Terms whose bitmaps are worked on at once.
TERMS_AT_ONCE = 512
_SPACES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text: runs of ASCII letters and digits and of all other non-ASCII characters, A-Z as a-z."""
    return (text or "").encode().translate(_SPACES).split()


def entry_hash(term: bytes, level: int) -> int:
    """One number for the fact that ``term`` occurs at least ``2 ** level`` times."""
    return xxhash.xxh64_intdigest(term, level)


def bit_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """The bits that entries set in filters of ``width`` bits, one row for each of ``BITMAPS``."""
    low, high = hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32) | np.uint64(1)
    steps = np.arange(BITMAPS, dtype=np.uint64)[:, None]
    return ((low + steps * high) % np.uint64(width)).astype(np.int64)


def signature_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index: ``(keys, lengths, width, bitmaps)`` per block of documents.

    ``keys`` identify rows by the hash of their id and text, ``lengths`` are their numbers
    of terms. Texts without terms are left out.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Documents wait in classes of similar size, so that a long one does not fill up the filters of short ones.
        waiting: dict[int, list] = {}
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                counts = Counter(terms_of(text.as_py()))
                entries = [entry_hash(t, level) for t, n in counts.items() for level in range(n.bit_length())]
                if entries:
                    size = len(entries).bit_length()
                    waiting.setdefault(size, []).append((key, counts.total(), np.array(entries, np.uint64)))
                    if len(waiting[size]) << size >= BLOCK_DOCS << 9 or len(waiting[size]) == BLOCK_DOCS:
                        yield block(size, waiting.pop(size))
        for size, some in waiting.items():
            yield block(size, some)

    def block(size: int, some: list) -> pa.RecordBatch:
        width = BITS_PER_ENTRY << size
        bits = np.zeros((width, -(-len(some) // 8)), np.uint8)
        for i, (_, _, entries) in enumerate(some):
            bits[np.unique(bit_positions(entries, width)), i >> 3] |= np.uint8(128 >> (i & 7))
        keys, lengths = [s[0] for s in some], [s[1] for s in some]
        columns = [pa.array([keys], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())), pa.array([width], pa.int64()), pa.array([bits.tobytes()])]
        return pa.RecordBatch.from_arrays(columns, ["keys", "lengths", "width", "bitmaps"])

    keyed = docs.select(F.xxhash64(id_col, text_col), F.col(text_col))
    return keyed.mapInArrow(index, "keys array<long>, lengths array<long>, width long, bitmaps binary")


def term_documents(docs: DataFrame, terms: DataFrame, text_col: str = "text") -> DataFrame:
    """``(term, df)``: how many documents hold each of the distinct ``terms``; those in no document are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(t for text in batch.column(0) for t in set(terms_of(text.as_py())))
            yield pa.RecordBatch.from_pydict({"term": pa.array(found, pa.binary()), "n": pa.array(found.values(), pa.int64())})

    counted = docs.select(text_col).mapInArrow(count, "term binary, n long")
    return counted.join(terms, "term").groupBy("term").agg(F.sum("n").alias("df"))


class QueryBlock:
    """Some queries, with the weight of every term and the lengths of all documents."""

    def __init__(self, queries: list[tuple[object, list[bytes]]], weights: dict[bytes, int], n_docs: int, n_terms: int):
        self.n_docs, self.n_terms = n_docs, n_terms
        self.ids = [i for i, _ in queries]
        self.terms = [{t: (weights[t], n) for t, n in Counter(terms).items() if weights.get(t)} for _, terms in queries]

    def length_part(self, lengths: np.ndarray) -> np.ndarray:
        """What a document's length adds to the divisor of its scores."""
        return 12 * (75 + 25 * lengths * self.n_docs // max(self.n_terms, 1))

    def score(self, numbers: list[int], text: str | None) -> list[int]:
        """Exact scores of one document for the queries ``numbers``."""
        terms = terms_of(text)
        counts, part = Counter(terms), int(self.length_part(np.int64(len(terms))))
        worth = lambda t: 1_000_000_000 * counts[t] // (1000 * counts[t] + part)
        return [sum(w * n * worth(t) for t, (w, n) in self.terms[q].items() if t in counts) for q in numbers]

    def bounds(self, width: int, lengths: np.ndarray, bitmaps: bytes) -> np.ndarray:
        """The most that each query (row) can score in each document (column) of a block."""
        bits = np.frombuffer(bitmaps, np.uint8).reshape(width, -1)
        part, bounds = self.length_part(lengths), np.zeros((len(self.ids), len(lengths)))
        users: dict[bytes, list] = {}
        for q, terms in enumerate(self.terms):
            for term, (weight, n) in terms.items():
                users.setdefault(term, []).append((q, weight * n))
        names = list(users)
        for start in range(0, len(names), TERMS_AT_ONCE):
            some = names[start : start + TERMS_AT_ONCE]
            most, open_ = np.zeros((len(some), len(lengths))), np.arange(len(some))
            held = np.full((len(some), bits.shape[1]), 255, np.uint8)
            for level in range(MAX_LEVEL):
                hashes = np.array([entry_hash(some[i], level) for i in open_], np.uint64)
                held = held & np.bitwise_and.reduce(bits[bit_positions(hashes, width)], axis=0)
                alive = held.any(axis=1)
                open_, held = open_[alive], held[alive]
                if not len(open_):
                    break
                times = (2 << level) - 1
                row, doc = np.nonzero(np.unpackbits(held, axis=1, count=len(lengths)))
                most[open_[row], doc] = (1e9 * times / (1000 * times + part))[doc]
            for i, term in enumerate(some):
                for q, weight in users[term]:
                    bounds[q] += weight * most[i]
        return bounds


def _highest(index: DataFrame, block: Broadcast, k: int) -> DataFrame:
    """``(key, query)`` of the documents with the highest bounds of each query in each task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[np.ndarray] = []
        for keys, bounds in _bounds(batches, block.value):
            place = np.argsort(-bounds, axis=1, kind="stable")[:, :k]
            query, number = np.repeat(np.arange(len(bounds)), place.shape[1]), place.ravel()
            best.append(np.rec.fromarrays([query, bounds[query, number], keys[number]], names="query,bound,key"))
            if len(best) > 1:
                both = np.concatenate(best)
                both = both[np.lexsort((-both["bound"], both["query"]))]
                first = np.searchsorted(both["query"], both["query"])
                best = [both[np.arange(len(both)) - first < k]]
        for found in best:
            found = found[found["bound"] > 0]
            yield pa.RecordBatch.from_pydict({c: np.ascontiguousarray(found[c]) for c in ("query", "bound", "key")})

    found = index.mapInArrow(search, "query long, bound double, key long")
    return _top(found, ["query"], [F.col("bound").desc(), F.col("key")], k).select("key", "query")


def _reaching(index: DataFrame, block: Broadcast, least: np.ndarray) -> DataFrame:
    """``(key, query)`` of all documents whose bound for a query reaches ``least``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, bounds in _bounds(batches, block.value):
            # Sums of floating-point numbers may fall short by a tiny share.
            query, number = np.nonzero((bounds > 0) & (bounds * (1 + 1e-9) >= least[:, None]))
            yield pa.RecordBatch.from_pydict({"key": keys[number], "query": query})

    return index.mapInArrow(search, "key long, query long")


def _bounds(batches: Iterator[pa.RecordBatch], block: QueryBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for i in range(len(batch)):
            keys, lengths = (batch.column(c)[i].values.to_numpy() for c in ("keys", "lengths"))
            yield keys, block.bounds(batch.column("width")[i].as_py(), lengths, batch.column("bitmaps")[i].as_buffer())


def _scored(docs: DataFrame, wanted: DataFrame, block: Broadcast, id_type: str, k: int) -> DataFrame:
    """``(query, doc_id, score)`` of the documents and queries in ``wanted``, above 0.

    A task passes on its ``k`` best documents of each query, however many copies tie.
    """
    queries = wanted.groupBy("key").agg(F.collect_set("query").alias("queries"))
    names = ["query", "doc_id", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            rows = [
                (q, i, s)
                for i, (numbers, text) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2), strict=True))
                for q, s in zip(numbers, block.value.score(numbers, text.as_py()), strict=True)
                if s > 0
            ]
            query, place, points = (pa.array(x, pa.int64()) for x in (zip(*rows, strict=True) if rows else ((), (), ())))
            found = pa.table([query, batch.column(0).take(place), points], names)
            found = found if best is None else pa.concat_tables([best, found])
            order = [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]
            found = found.take(pc.sort_indices(found, order, null_placement="at_start"))
            query = found["query"].to_numpy()
            best = found.filter(pa.array(np.arange(len(query)) - np.searchsorted(query, query) < k))
        if best is not None:
            yield from best.combine_chunks().to_batches()

    chosen = docs.join(queries, "key").select("doc_id", "queries", "text")
    return chosen.mapInArrow(score, f"query long, doc_id {id_type}, score long")


def _top(rows: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group with their ``rank``, first chosen within each partition."""
    part = Window.partitionBy(*group, "part").orderBy(*order)
    first = rows.withColumn("part", F.spark_partition_id() % 1024).withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    return first.drop("part").withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)


def ranked_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents of each query: ``(item_id, rank, doc_id, score)``.

    Rare terms weigh more, repeats in a document count less and less, and long documents
    are set back. Scores are whole numbers; only those above 0 count, and ties go to the
    smaller id (null first). Repeated documents are ranked one by one; queries that are
    equal in id and text count once. Null texts have no terms.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    index = stored(signature_blocks(named), "signatures")
    totals = index.select(F.sum(F.size("keys")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    n_docs, n_terms = (x or 0 for x in totals)

    asked = stored(queries.select(F.col(query_col).alias("item"), F.col(query_text_col).alias("query")).distinct(), "queries")
    size = asked.agg(F.sum(F.octet_length("query") + 64)).first()[0] or 0
    parts, id_type, item_type = max(1, -(-size // QUERY_BYTES)), dict(named.dtypes)["doc_id"], dict(asked.dtypes)["item"]
    results = []
    for part in range(parts):
        some = [(r.item, terms_of(r.query)) for r in asked.where(F.pmod(F.xxhash64("item", "query"), F.lit(parts)) == part).collect()]
        terms = spark.createDataFrame([(t,) for t in sorted({t for _, x in some for t in x})], "term binary")
        counted = stored(term_documents(named, terms), "term-documents")
        weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
        weights = {bytes(r.term): r.weight for r in counted.select("term", weight.alias("weight")).collect()}
        block = spark.sparkContext.broadcast(QueryBlock(some, weights, n_docs, n_terms))
        first = _scored(named, _highest(index, block, k), block, id_type, k)
        least = np.zeros(len(some))
        for r in first.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") >= k).collect():
            least[r.query] = r.least
        found = _scored(named, _reaching(index, block, least), block, id_type, k)
        best = stored(_top(found, ["query"], [F.col("score").desc(), F.col("doc_id")], k), "ranked")
        names = spark.createDataFrame([(n, item) for n, (item, _) in enumerate(some)], f"query long, item_id {item_type}")
        results.append(best.join(F.broadcast(names), "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
    ranked = results[0]
    for more in results[1:]:
        ranked = ranked.union(more)
    return ranked
