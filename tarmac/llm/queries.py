"""The corpus operators applied to a folder of tables.

Each function takes a session and a folder holding ``documents``, ``labels``,
``pages`` and ``embeddings`` as parquet, works on a whole table, and returns
one row per document, page, piece or match.  Tokenizer files are read from
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    filter_audit,
    inner_product_search,
    near_duplicates,
    packing,
    quality_additive,
    quality_votes,
    repeated_passages,
    source_schedule,
    token_counts,
    toxicity,
    warc,
)
from tarmac.llm.line_index import LineIndex

TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def quality_rule_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, and the counts the rules look at."""
    return quality_votes.quality_votes(_table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC records, equal pages once, and list the records read back."""
    return warc.archived_pages(_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every vector whose id is divisible by 20."""
    return inner_product_search.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected toxic severity of every document, and whether to keep it."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels"))
    return (toxicity.severities(docs.select("doc_id", "text"), model)
            .select("doc_id", "severity", "toxic_probability", "kept"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 1024 tokens."""
    return token_counts.token_counts(_table(spark, folder, "documents"), tokenizer_path())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a quarter of the documents is never trained on."""
    docs = _table(spark, folder, "documents")
    held_out = quality_additive.hash_part(F.col("doc_id"), 4) == 2
    model = quality_additive.train(docs, _table(spark, folder, "labels").where(~held_out))
    return (quality_additive.quality_scores(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that gives every source its target share."""
    return (source_schedule.mixed_words(_table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "first_slot"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each group to keep."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    return (packing.packed(_table(spark, folder, "documents"), tokenizer_path())
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                    "offset"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a checksum of what is left."""
    return (repeated_passages.without_repeats(_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document occur in ten documents or more, and a checksum of the others."""
    docs = _table(spark, folder, "documents")
    return (LineIndex.empty(spark).add(docs).without_common_lines(docs)
            .select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes per source, at each step of each order of them."""
    return filter_audit.filter_interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
