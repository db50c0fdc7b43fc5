"""Posts and vectors stored for searching: side by side by id, with a short code for every vector."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import new_run_dir
from postlens.operators import product_codes, search
from postlens.operators.candidates import best_candidates, collected_requests
from postlens.operators.requests import request_chunks
from postlens.sources.buckets import read_buckets, write_buckets

#: A shortlist of up to this many posts is looked up by id, which opens only the buckets that hold them.
LOOKUP_IDS = 1000
_CODED = [*search.FILTER_POST_COLUMNS, "embedding_model", "code"]


def shortlist_size(top_k: int | Column) -> int | Column:
    """Posts that are scored exactly for ``top_k`` hits."""
    return 4 * top_k + 50


class SearchStore:
    """A folder with posts and vectors in matching buckets of the post id, and the vectors' codes.

    Exact searches join posts and vectors in place. Approximate ones rank the codes and read
    only the vectors of the best posts. ``buckets`` must be the same in every session; a
    bucket should hold some hundred megabytes of vectors.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    def write(self, posts: DataFrame, vectors: DataFrame) -> None:
        """Store both tables and encode all vectors whose post is known. The folder must be new."""
        write_buckets(posts, f"{self.path}/posts", ["id"], self.buckets)
        narrow = vectors.select(F.col("post_id").alias("id"), "embedding_model", "embedding")
        write_buckets(narrow, f"{self.path}/vectors", ["id"], self.buckets)
        books = product_codes.learn_codebooks(self.vectors())
        rows = [(model, book.dimension, book.parts.ravel().tolist()) for model, book in books.items()]
        self.spark.createDataFrame(rows, "model string, dimension int, parts array<double>").write.parquet(f"{self.path}/codebooks")
        code = product_codes.code_column(F.col("embedding"), F.col("embedding_model"), books).alias("code")
        coded = self.vectors().select("id", "embedding_model", code)
        self.posts().select(search.FILTER_POST_COLUMNS).join(coded, "id").select(_CODED).write.parquet(f"{self.path}/codes")

    def posts(self) -> DataFrame:
        return read_buckets(self.spark, f"{self.path}/posts", ["id"], self.buckets)

    def vectors(self) -> DataFrame:
        return read_buckets(self.spark, f"{self.path}/vectors", ["id"], self.buckets)

    def codebooks(self) -> dict[str, product_codes.Codebook]:
        rows = self.spark.read.parquet(f"{self.path}/codebooks").collect()
        return {r.model: product_codes.stored_codebook(r.dimension, r.parts) for r in rows}

    def exact_hits(self, requests: DataFrame) -> DataFrame:
        """As ``search.search_hits``; posts and vectors are not moved before they are scored."""
        return search.search_hits(requests, self.posts(), self.vectors().withColumnRenamed("id", "post_id"))

    def approximate_hits(self, requests: DataFrame) -> DataFrame:
        """Hits ranked by exact similarity among the posts whose codes score best.

        Every request returns as many rows as its exact result. Requests whose vectors have
        no codes to compare with are answered exactly.
        """
        books = self.codebooks()
        live, k = search.live_requests(requests), search.max_top_k(requests)
        fits = [(F.col("embedding_model") == m) & (F.size("query_embedding") == b.dimension) for m, b in books.items()]
        coded = reduce(lambda a, b: a | b, fits, F.lit(False))
        codes, parts = self.spark.read.parquet(f"{self.path}/codes"), []
        for chunk in request_chunks(search.prepared_requests(live.where(coded)), search.SEARCH_KEY):
            asked = collected_requests(chunk)
            if asked:
                found = best_candidates(codes, asked, product_codes.code_scorer(books), "code", shortlist_size)
                parts.append(self._rescored(found, chunk, k, sum(shortlist_size(r["top_k"]) for r in asked)))
        if not parts or not live.where(~coded).isEmpty():
            parts.append(self.exact_hits(requests.where(~coded)))
        return reduce(DataFrame.union, parts)

    def _rescored(self, found: DataFrame, requests: DataFrame, k: int, size: int) -> DataFrame:
        """The hits among the candidates ``found``, by their exact scores; ``size`` bounds the shortlist."""
        best = found.groupBy("query_id", "id").agg(F.max("score").alias("score"), F.max("top_k").alias("wanted"))
        best = best.withColumn("top_k", shortlist_size(F.col("wanted")))
        path = new_run_dir(self.spark, "shortlist")
        search.rank_hits(best, shortlist_size(k)).select("query_id", "id").write.parquet(path)
        short = self.spark.read.parquet(path)
        vectors, posts = self.vectors(), self.posts()
        if size <= LOOKUP_IDS:
            ids = [r.id.replace("\\", "\\\\").replace("'", "\\'") for r in short.select("id").distinct().collect()]
            chosen = F.expr("id IN ('" + "', '".join(ids) + "')")  # far quicker to build than a column of literals
            vectors, posts = vectors.where(chosen), posts.where(chosen)
        asked = requests.select("query_id", "q_model", "query_embedding", "q_norm", "top_k")
        pairs = short.join(F.broadcast(asked), "query_id").join(vectors, "id").where(F.col("embedding_model") == F.col("q_model"))
        cosine = search.cosine_with_norms(F.col("embedding"), search.norm(F.col("embedding")), F.col("query_embedding"), F.col("q_norm"))
        scored = pairs.groupBy("query_id", "id").agg(F.max(cosine).alias("score"), F.max("top_k").alias("top_k"))
        hits = search.rank_hits(scored, k).select("query_id", "rank", "id", "score")
        return search.with_post_fields(hits, posts).select(*search.HIT_OUTPUT)
