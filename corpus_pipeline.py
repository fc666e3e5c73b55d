"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents its
predecessor kept and the folder of the other tables, and works on all of them;
all but the last return the columns of ``documents``.  ``run`` applies them and
stores every result in the cluster's shared folder, so a run that loses
executors only repeats the step it was in.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import near_duplicates, packing, repeated_passages, source_schedule, toxicity
from tarmac.llm.queries import tokenizer_path
from tarmac.llm.storage import limit_batches, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` in a session whose Python tasks take texts in small batches.

    The session keeps that setting, since a stage's result is computed after it has returned.
    """
    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        limit_batches(spark)
        return stage(spark, docs, folder)

    return limited


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a severity model, fitted to the labelled ones, finds toxic.

    Null and empty texts are not toxic and stay; repeated rows are judged alike.
    """
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.severities(docs, model).where("kept").select(docs.columns)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of several equal rows.

    Documents without an id all stay.
    """
    found = stored(near_duplicates.near_duplicates(docs).groupBy("doc_id")
                   .agg(F.max("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1"), "near-found")
    once = docs.join(found.where("kept"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(found, "doc_id", "left_anti").unionByName(once)


@in_small_batches
def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occurred before; a document with nothing left goes.

    Null and empty texts have nothing to cut and stay; repeated rows keep their text.
    """
    cut = (repeated_passages.without_repeats(docs, whole_characters=True)
           .where("n_removed = 0 or n_removed < n_bytes"))
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@in_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every source its target share, using documents again or leaving some out.

    Texts without words, null ones included, take no part.  Repeated rows are each a document of their own,
    and rows without a source form a source.
    """
    return source_schedule.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fill sequences of 2048 tokens with documents that are lexically close; repeated rows are each packed."""
    return packing.packed(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of all documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
