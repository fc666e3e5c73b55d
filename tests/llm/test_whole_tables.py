"""The corpus queries and the pipeline on a folder of made-up tables, also empty ones."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def made_up(n):
    """Made-up prose of three sources; every fifth text is junk, every sixth holds invented insults."""
    rng = random.Random(11)
    out = []
    for i in range(n):
        words = ["".join(rng.choices("abdeghiklmnorstu", k=rng.randint(2, 8))) for _ in range(rng.choice([30, 90, 300]))]
        if i % 5 == 0:
            words = [rng.choice(["#$%", "a|b", "<>", "&"]) if rng.random() < 0.4 else w for w in words]
        if i % 6 == 1:
            words[3:5] = ["grumblik", "snorvat"]
        if i % 7 == 0:
            words += words[:20] * 5
        out.append((i, " ".join(words), "en", "abc"[i % 3] if i % 11 else None, i, int(i % 5 != 0), int(i % 6 == 1)))
    return out


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = made_up(240)
    copies = [(900 + i, rows[i][1], "en", "a", 0) for i in (2, 3, 4)]
    docs = [r[:5] for r in rows] + copies + [(950, None, None, None, None), (951, "", "en", "a", 0)]
    spark.createDataFrame(docs, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(r[0], r[5], r[6]) for r in rows], LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_quality_votes_count_and_reject(spark, tables):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    got = {r["doc_id"]: r for r in queries.quality_rule_votes(spark, tables).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (got[i]["n_words"], got[i]["n_symbols"], got[i]["n_repeat_words"], got[i]["base_failed"]) == (
            len(words), len(re.findall(r"[#*$%&|<>]", text)), len(repeated), failed)
        assert not (failed and got[i]["kept"])
    assert any(r["kept"] for r in got.values())


def test_held_out_labels_are_never_learned_from(spark, tables, tmp_path):
    other = str(tmp_path)
    spark.read.parquet(f"{tables}/documents.parquet").write.parquet(f"{other}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    (spark.read.parquet(f"{tables}/labels.parquet")
     .withColumn("quality", F.when(held_out, 1 - F.col("quality")).otherwise(F.col("quality")))
     .write.parquet(f"{other}/labels.parquet"))
    first, second = ({r["doc_id"]: r for r in queries.document_quality(spark, f).collect()} for f in (tables, other))
    assert {i: r["score"] for i, r in first.items()} == pytest.approx({i: r["score"] for i, r in second.items()})
    assert {i for i, r in first.items() if r["held_out"]} == {
        r["doc_id"] for r in spark.read.parquet(f"{tables}/documents.parquet").where(held_out).collect()}


def test_pipeline_packs_what_its_stages_keep(spark, tables):
    packed = corpus_pipeline.run(spark, tables).toPandas()
    assert set(packed["doc_id"]) < set(range(240)) | {900, 901, 902, 903, 904}
    kept = set(packed["doc_id"])
    assert not kept & {902, 903, 904}  # copies of earlier documents
    clean = {i for i in range(240) if i % 6 != 1}
    # The mix takes only part of the sources with small weights, b and c; all others must come through.
    heavy = {i for i in clean if i % 3 == 0 or i % 11 == 0}
    assert len(kept & heavy) > 0.95 * len(heavy)
    assert len(kept - clean) < 0.2 * (240 - len(clean))
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own["length"].sum().item().bit_count() == 1


def test_pipeline_on_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
