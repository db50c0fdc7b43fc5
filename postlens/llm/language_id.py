"""Language identification: multinomial naive Bayes over hashed character n-grams.

Learning counts n-grams per language on a bounded sample of labelled documents.
The result is one matrix of log-probabilities, ``2**bits`` rows by one column per
language, which is broadcast; its size depends on these two numbers alone. Texts
are scored whole, in numpy, by summing the matrix rows of their n-grams. The
matrix holds fixed-point integers, so a score does not depend on the order of
summation or on how Spark splits the data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
ORDERS = 3
FIXED_POINT = 1 << 16
#: Letters, and the few numerals such as "½" that count as word characters too.
WORD_SIGN = re.compile(r"[^\W\d_]")
_CHUNK = 1 << 17


def ngram_buckets(text: str, bits: int) -> Iterator[np.ndarray]:
    """Buckets of all character n-grams of one to three characters, in bounded pieces."""
    for start in range(0, len(text), _CHUNK):
        piece = text[max(0, start - ORDERS + 1) : start + _CHUNK].lower()
        codes = np.frombuffer(piece.encode("utf-32-le"), "<u4")
        rolling = np.zeros(len(codes), np.uint32)
        for order in range(1, ORDERS + 1):
            tail = len(codes) - order + 1
            rolling = rolling[: max(tail, 0)] * np.uint32(0x01000193) + codes[order - 1 :] + np.uint32(order)
            fresh = rolling[(ORDERS - order) if start else 0 :]
            yield (fresh * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)


def has_letter(text: str) -> bool:
    return any(sign[0].isalpha() for sign in WORD_SIGN.finditer(text))


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    bits: int
    log_probs: np.ndarray

    def classify(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability under equal priors."""
        if text is None or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        totals = np.zeros(len(self.languages), np.int64)
        for buckets in ngram_buckets(text, self.bits):
            totals += np.take(self.log_probs, buckets, axis=0).sum(axis=0, dtype=np.int64)
        best = int(totals.argmax())
        return self.languages[best], float(1 / np.exp((totals - totals[best]) / FIXED_POINT).sum())


def train(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", rows_per_language: int = 4000, bits: int = 16
) -> LanguageModel:
    """Learn from labelled rows; rows without text or label are ignored.

    At most about ``rows_per_language`` documents of each language are read in
    full, chosen by a hash of their text; smaller languages are used whole.
    No labelled rows give a model that answers ``und``.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), bits, np.zeros((1 << bits, 0), np.int32))
    number = {lang: i for i, lang in enumerate(languages)}
    shares = F.create_map(*(x for k, v in sizes.items() for x in (F.lit(k), F.lit(rows_per_language / v))))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(languages), 1 << bits), np.int64)
        for frame in frames:
            for lang, text in zip(frame.lang, frame.text, strict=True):
                for buckets in ngram_buckets(text, bits):
                    counts[number[lang]] += np.bincount(buckets, minlength=1 << bits)
        row, bucket = counts.nonzero()
        yield pd.DataFrame({"language": row, "bucket": bucket, "n": counts[row, bucket]})

    partial = labelled.where(place < shares[F.col("lang")]).mapInPandas(count, "language int, bucket int, n long")
    found = partial.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones((1 << bits, len(languages)))
    counts[found["bucket"].to_numpy(), found["language"].to_numpy()] += found["n"].to_numpy()
    log_probs = np.log(counts / counts.sum(axis=0))
    return LanguageModel(languages, bits, np.round(log_probs * FIXED_POINT).astype(np.int32))


def classifier(docs: DataFrame, model: LanguageModel):
    """A column function from text to ``struct<lang_pred: string, score: double>``.

    Texts that are null or hold no letter get ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.classify(t) for t in texts], columns=["lang_pred", "score"])

    return lambda text: predict(F.col(text) if isinstance(text, str) else text)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row; repeated rows and null ids stay."""
    found: Column = classifier(docs, model)(text_col).alias("found")
    return docs.select(F.col(id_col).alias("doc_id"), found).select("doc_id", "found.*")
