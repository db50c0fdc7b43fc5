"""postlens: search and analyse an archive of short public posts with Spark.

The library turns raw CSV export records into a typed ``posts`` table, keeps
text embeddings of those posts in a ``post_vectors`` table, and answers two
kinds of requests over them:

* metadata lookups (filter, count, aggregate, rank, fetch by id), and
* vector similarity search under the same metadata filters.

It also validates structured answers written by a language model and checks
their citations against the posts. Every operator is a function from
DataFrames to DataFrames; only the writers in :mod:`postlens.plans` and
:mod:`postlens.streaming` run actions.
"""

__version__ = "0.1.0"
