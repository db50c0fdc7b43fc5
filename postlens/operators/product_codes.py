"""Short codes for vectors, to rank very many of them without reading them.

Product quantisation (Jégou et al., 2011): a vector is cut into parts, and each part
is replaced by the number of the nearest of 256 typical parts, its codebook. A code has
one byte per part, about 3% of the vector's size. A query is compared once with every
typical part; the score of a code is then a sum of looked-up numbers. These scores are
approximate, so callers take a longer list by them and score that exactly.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.candidates import Scorer, unit_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Numbers of a vector that one byte stands for.
PART = 8
CODES = 256
#: Vectors that a codebook is learned from, at most. All vectors are encoded.
SAMPLE = 8192


@dataclass
class Codebook:
    """The typical parts of one model's vectors, ``(parts, CODES, PART)``; short last parts are filled with zeros."""

    dimension: int
    parts: np.ndarray

    def cut(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors as ``(parts, vectors, PART)``."""
        count = len(self.parts)
        padded = np.pad(vectors, ((0, 0), (0, count * PART - self.dimension)))
        return padded.reshape(len(vectors), count, PART).transpose(1, 0, 2)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes per vector: for each part, the number of the nearest typical part."""
        return np.stack([_nearest(v, c) for v, c in zip(self.cut(vectors), self.parts, strict=True)], axis=1).astype(np.uint8)

    def tables(self, queries: np.ndarray) -> np.ndarray:
        """What each typical part adds to the score of each query: ``(parts, queries, CODES)``."""
        return self.cut(queries) @ self.parts.transpose(0, 2, 1)


def stored_codebook(dimension: int, parts: list[float]) -> Codebook:
    """A codebook from its numbers in one list."""
    return Codebook(dimension, np.array(parts).reshape(-1, CODES, PART))


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)


def learn_codebook(vectors: np.ndarray, rounds: int = 6) -> Codebook:
    """K-means in every part, started from evenly spaced rows."""
    dimension = vectors.shape[1]
    book = Codebook(dimension, np.zeros((-(-dimension // PART), CODES, PART)))
    for number, part in enumerate(book.cut(vectors)):
        centres = part[np.linspace(0, len(part) - 1, CODES).astype(int)].copy()
        for _ in range(rounds):
            nearest = _nearest(part, centres)
            size = np.bincount(nearest, minlength=CODES)
            sums = np.stack([np.bincount(nearest, column, CODES) for column in part.T], axis=1)
            centres[size > 0] = sums[size > 0] / size[size > 0, None]
        book.parts[number] = centres
    return book


def learn_codebooks(vectors: DataFrame) -> dict[str, Codebook]:
    """A codebook for each model, learned from at most ``SAMPLE`` of its vectors.

    It serves vectors of the model's most common length; a model without any
    non-zero vector of that length has no codebook.
    """
    usable = vectors.where(F.exists("embedding", lambda x: x != 0))
    sizes = usable.groupBy("embedding_model", F.size("embedding").alias("n")).count().orderBy("count", "n").collect()
    books = {}
    for model, (dimension, count) in {r.embedding_model: (r.n, r["count"]) for r in sizes}.items():
        of_model = usable.where((F.col("embedding_model") == model) & (F.size("embedding") == dimension)).select("embedding")
        share = F.pmod(F.xxhash64("embedding"), F.lit(1_000_000)) < 1_200_000 * SAMPLE // count
        table = of_model.where(share).limit(SAMPLE).toArrow()
        sample = unit_rows(table["embedding"].combine_chunks(), dimension)[1]
        if len(sample):
            books[model] = learn_codebook(sample)
    return books


def code_column(vector: Column, model: Column, books: dict[str, Codebook]) -> Column:
    """The code of each vector as binary; NULL for zero vectors, other lengths and models without a codebook."""

    @F.pandas_udf("binary")
    def encode(vectors: pd.Series, models: pd.Series) -> pd.Series:
        codes = pd.Series([None] * len(vectors), dtype=object)
        for name, book in books.items():
            own = np.flatnonzero(models == name)
            rows, units = unit_rows(pa.array(vectors.iloc[own], pa.list_(pa.float32())), book.dimension)
            for row, code in zip(own[rows], book.encode(units), strict=True):
                codes[row] = code.tobytes()
        return codes

    return encode(vector, model)


def code_scorer(books: dict[str, Codebook]) -> Scorer:
    """Approximate cosines of codes, for requests whose model has a codebook."""

    def score(batch: pa.RecordBatch, requests: list[dict], known: dict) -> tuple[np.ndarray, Callable]:
        scores = np.full((len(requests), len(batch)), -np.inf)
        models, codes = batch.column("embedding_model"), batch.column("code")
        coded = codes.is_valid().to_numpy(zero_copy_only=False)
        for name, book in books.items():
            columns = [i for i, r in enumerate(requests) if r["q_model"] == name and r["q_norm"] > 0]
            rows = np.flatnonzero(coded & (np.array(models) == name))
            if columns and len(rows):
                own = np.frombuffer(b"".join(codes.take(pa.array(rows)).to_pylist()), np.uint8).reshape(len(rows), -1)
                tables = book.tables(np.array([requests[i]["query_embedding"] / requests[i]["q_norm"] for i in columns]))
                scores[np.ix_(columns, rows)] = sum(table[:, part] for table, part in zip(tables, own.T, strict=True))
        return scores, lambda of, row: scores[of, row]

    return score
