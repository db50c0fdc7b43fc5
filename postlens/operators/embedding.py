"""Text embedding as a Spark column.

An embedder maps a list of texts to a matrix of vectors. It runs inside an
iterator Pandas UDF: Arrow batches of rows reach a Python worker, are cut into
encode batches (500 texts by default), and the model is loaded once per
worker process and reused across batches and tasks.

Two embedders are provided:

* :class:`HashingEmbedder`, signed feature hashing of word tokens
  (Weinberger et al., 2009). It needs no model files, is deterministic, and
  equal texts get equal vectors in any batch. It matches words, not
  meaning.
* :class:`OnnxEmbedder`, a sentence encoder exported to ONNX with its
  ``tokenizer.json``, mean-pooled and normalised, for real semantic vectors.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Shipped to Python workers by value, so workers need no install of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENCODE_BATCH = 500
_WORD = re.compile(r"\w+", re.UNICODE)
_LOADED: dict = {}


@dataclass(frozen=True)
class HashingEmbedder:
    """Signed feature hashing of lower-cased word tokens into ``dimension`` buckets, L2-normalised.

    Empty text gives the zero vector.
    """

    name: str
    dimension: int

    def embed(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dimension), dtype=np.float64)
        for row, text in enumerate(texts):
            for token in _WORD.findall((text or "").lower()):
                h = int.from_bytes(hashlib.blake2b(token.encode("utf-8"), digest_size=8).digest(), "little")
                out[row, h % self.dimension] += 1.0 if (h >> 63) & 1 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        norms[norms == 0] = 1.0
        return (out / norms).astype(np.float32)


@dataclass(frozen=True)
class OnnxEmbedder:
    """A sentence encoder in ONNX form with a Hugging Face ``tokenizer.json``.

    Token embeddings are mean-pooled over the attention mask and normalised,
    as sentence-transformers models are used.
    """

    name: str
    dimension: int
    model_path: str
    tokenizer_path: str
    max_length: int = 256

    def _load(self):
        key = (self.model_path, self.tokenizer_path)
        if key not in _LOADED:
            import onnxruntime
            from tokenizers import Tokenizer

            tok = Tokenizer.from_file(self.tokenizer_path)
            tok.enable_truncation(self.max_length)
            tok.enable_padding()
            _LOADED[key] = (tok, onnxruntime.InferenceSession(self.model_path))
        return _LOADED[key]

    def embed(self, texts: list[str]) -> np.ndarray:
        tok, session = self._load()
        enc = tok.encode_batch([t or "" for t in texts])
        ids = np.array([e.ids for e in enc], dtype=np.int64)
        mask = np.array([e.attention_mask for e in enc], dtype=np.int64)
        feeds = {"input_ids": ids, "attention_mask": mask}
        names = {i.name for i in session.get_inputs()}
        if "token_type_ids" in names:
            feeds["token_type_ids"] = np.zeros_like(ids)
        hidden = session.run(None, {k: v for k, v in feeds.items() if k in names})[0]
        summed = (hidden * mask[..., None]).sum(axis=1)
        pooled = summed / np.maximum(mask.sum(axis=1, keepdims=True), 1)
        norms = np.linalg.norm(pooled, axis=1, keepdims=True)
        norms[norms == 0] = 1.0
        return (pooled / norms).astype(np.float32)


def embedded(texts: list[str], embedder, batch_size: int = ENCODE_BATCH) -> pd.Series:
    """The vector of each text, as arrays: lists of Python numbers take eight times the memory."""
    vectors: list = []
    for start in range(0, len(texts), batch_size):
        vectors.extend(embedder.embed(texts[start : start + batch_size]))
    return pd.Series(vectors, dtype=object)


def embed_column(text: Column, embedder, batch_size: int = ENCODE_BATCH) -> Column:
    """``array<float>`` vectors of ``text`` computed by ``embedder`` in encode batches."""

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def kernel(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield embedded(texts.tolist(), embedder, batch_size)

    return kernel(text)


def default_embedders(models: list[tuple[str, int]]) -> dict[str, HashingEmbedder]:
    """A hashing embedder for each ``(name, dimension)``, standing in where no model files are given."""
    return {name: HashingEmbedder(name, int(dim)) for name, dim in models}
