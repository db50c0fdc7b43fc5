"""Corpus jobs over a folder of tables, each a function ``(spark, tables_folder)``.

The jobs read whole tables, run one operator of this package with production
settings and return one row per document or page.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.config import new_run_dir
from postlens.llm import (
    decontamination,
    language_id,
    line_dedup,
    mixing,
    pii,
    quality,
    ranked_search,
    sharding,
    simhash,
    suffix_dedup,
    token_alignment,
    url_filter,
    warc,
)
from postlens.llm.shared import stored

#: Sites with a fixed verdict; the longest fitting rule decides.
SITE_RULES = [
    url_filter.UrlRule("net/", "block", site=True),
    url_filter.UrlRule("example.net/en/", "allow", site=True),
    url_filter.UrlRule("example.com/de/", "block", site=True),
    url_filter.UrlRule("org/fr/", "allow", site=True),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, chosen by id, that language models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = table(spark, folder, "documents")
    model = language_id.train(docs.where(~is_held_out(F.col("doc_id"))))
    found = language_id.identify(docs, model)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes from every document."""
    mixed = mixing.mix(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may enter the corpus, and the site rule that says so."""
    return url_filter.judge_urls(table(spark, folder, "pages"), SITE_RULES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 40 shuffled shards with equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffled_shards(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality.judge(table(spark, folder, "documents")).select("doc_id", *columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near copies."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    print_ = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return found.select("doc_id", print_, "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages that documents hold, with the place and the number of equal words."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, read them back and report each record.

    Responses are read with their payload, whose digest is taken anew; revisits
    are read by their headers alone and get the size of the response they name.
    """
    warc.register(spark)
    path = new_run_dir(spark, "warc")
    warc.capture_records(table(spark, folder, "pages")).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc")
    number = lambda c: F.when(F.col(c) != "", F.col(c)).cast("long")
    full = records.load(path).where("record_type = 'response'")
    responses = stored(
        full.select(
            number("record_id").alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            F.lit(None).cast("long").alias("refers_to"),
        ),
        "responses",
    )
    headers = records.option("payload", "false").load(path).where("record_type = 'revisit'")
    revisits = headers.select(number("record_id").alias("page_id"), "payload_digest", "record_type", number("refers_to").alias("refers_to"))
    sizes = responses.select(F.col("page_id").alias("refers_to"), "payload_digest", "payload_bytes").distinct()
    return responses.unionByName(revisits.join(sizes, ["refers_to", "payload_digest"]).select(responses.columns))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    kinds = [k.name for k in pii.KINDS]

    def written(kind: str, span: Column) -> Column:
        return F.concat_ws(":", F.lit(kind), span["start"], span["end"])

    def listed(names: list[str]) -> Column:
        return F.array_join(F.concat(*(F.transform(k, partial(written, k)) for k in names)), ",")

    return pii.personal_data(table(spark, folder, "documents")).select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(listed(kinds), 256).alias("base_sha256"),
        listed([*kinds, pii.SECRET]).alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once strings of 50 bytes that earlier documents hold are cut."""
    found = suffix_dedup.without_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_overlaps(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut every document, and how common the overlaps are.

    ``tokenizers`` is the folder of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; by
    default the one that the environment variable TOKENIZER_DIR names.
    """
    home = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = table(spark, folder, "documents")
    blocks = token_alignment.aligned(docs, f"{home}/byte_bpe_50k.json", f"{home}/piece_bpe_32k.model")
    digest = F.transform("groups", lambda g: F.when(g != "", F.sha2(g, 256)).otherwise(""))
    rated = token_alignment.rated_texts(stored(blocks.withColumn("groups", digest), "aligned-tokens"))
    return rated.withColumnRenamed("groups", "groups_sha256")


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once lines of 20 characters or more that three documents hold are dropped."""
    found = line_dedup.without_common_lines(table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, by the weight of their common terms."""
    return ranked_search.ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
