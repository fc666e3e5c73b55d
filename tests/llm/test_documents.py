"""Document operators against brute force, on a few invented rows with nulls, empty and repeated texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tarmac.llm import (
    near_duplicates,
    packing,
    quality_additive,
    quality_votes,
    repeated_passages,
    source_schedule,
    token_counts,
    toxicity,
)
from tarmac.llm.suffix_array import Strings
from tarmac.llm.text_statistics import statistics, with_statistics
from tarmac.llm.words import texts_of

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abdeghiklmnorstu", k=rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made up: plain prose, near and exact copies, a shared passage, odd and empty texts."""
    base, passage = words(120, 1), " ".join(words(40, 2))
    near = [*base[:60], "changed", *base[61:]]
    out = {i: " ".join(words(80, 10 + i)) for i in range(12)}
    out |= {20: " ".join(base), 21: " ".join(near), 22: " ".join(base).upper(), 23: " ".join(base)}
    out |= {30 + i: f"{' '.join(words(30, 90 + i))} {passage} {' '.join(words(9, 70 + i))}" for i in range(5)}
    return out | {50: None, 51: "", 52: " \n\t", 53: "one two", 54: "One  two", 55: "aé" * 150, 56: "a\nb\na\n\na b c a b c",
                  57: "end<|endoftext|> of it 日本語 \U0001e6c0", 58: "z" * 99, 59: "z" * 99, 60: "x " * 3000}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 4}" if i % 5 else None, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string").repartition(3)


def test_statistics(docs, texts):
    for row in with_statistics(docs).collect():
        text = texts[row["doc_id"]] or ""
        found = WORD.findall(text)
        threes = Counter(zip(found, found[1:], found[2:], strict=False))
        covered = {i + k for i in range(len(found) - 2) if threes[tuple(found[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (
            len(found), sum(map(len, found)), len(covered), len(lines) - len(set(lines)))


def test_near_duplicates(docs, texts):
    def shingles(text):
        found = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicates(docs).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        (i, len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert group[21] == group[22] == 20


def signatures(spark, matrix):
    return spark.createDataFrame([(i, bytearray(row.tobytes())) for i, row in enumerate(matrix)], "id long, signature binary")


def test_different_documents_leave_a_crowded_band(spark):
    """Made-up signatures: 20,000 documents share one band, pairs of them all; 9,000 others are near copies that share all."""
    matrix = np.arange(9, 1_280_009, dtype=np.uint32).reshape(10_000, 128).repeat(2, axis=0)
    matrix[:, :4] = 7
    classes = signatures(spark, np.concatenate([matrix, np.full((9_000, 128), 8, np.uint32)]))
    bands = near_duplicates._bands(classes)
    left, sizes = near_duplicates._groups_with_sizes(bands, classes, 78)
    assert [r["members"] for r in sizes.where("members > 2").collect()] == [9_000] * 51
    assert sizes.where("members = 2").count() == (31 + 51) * 10_000  # each document still meets its neighbour
    assert left.count() == 31 * 20_000 + 51 * 29_000


def test_documents_that_share_only_a_crowded_band_still_meet(spark, monkeypatch):
    """Made-up signatures: all share one band, and pairs agree in most hashes but in no other whole band."""
    monkeypatch.setattr(near_duplicates, "CROWD", 20)
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(2)
    matrix = rng.integers(0, 1 << 32, (50, 128), np.uint32).repeat(2, axis=0)
    matrix[:, ::4] = rng.integers(0, 1 << 32, (100, 32), np.uint32)
    matrix[:, :4] = 7
    classes = signatures(spark, matrix)
    left, sizes = near_duplicates._groups_with_sizes(near_duplicates._bands(classes), classes, 78)
    groups = left.join(sizes, "group").groupBy("group").agg(F.collect_set("id").alias("ids")).collect()
    assert {tuple(sorted(g["ids"])) for g in groups} == {(i, i + 1) for i in range(0, 100, 2)}


def test_crowded_bands_lose_no_near_duplicates(spark, monkeypatch):
    """Made-up prose: half of every text is common to all, and each text has a near copy."""
    monkeypatch.setattr(near_duplicates, "CROWD", 20)
    common, rows = words(150, 3), []
    for i in range(150):
        own = words(150, 4000 + i)
        rows += [(i, " ".join(common + own)), (1000 + i, " ".join([*common, "changed", *own]))]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(table).collect()}
    assert got == {i: i % 1000 for i, _ in rows}


@pytest.mark.parametrize("most_together", [2, 50_000])
def test_repeated_passages(docs, texts, most_together):
    seen, expected = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        left = bytes(np.frombuffer(data, np.uint8)[~gone])
        expected[i] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
                       hashlib.sha256(left).hexdigest())
    got = repeated_passages.without_repeats(docs, most_together=most_together)
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest())
            for r in got.collect()} == expected


def test_no_task_compares_all_copies_of_a_common_passage(spark, monkeypatch):
    """Made-up prose: 400 documents share one passage, which is far more than may meet in one task."""
    passage = " ".join(words(40, 2))
    rows = [(i, f"{' '.join(words(20, 7000 + i))} {passage}") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    compared, spans = [], repeated_passages._spans
    monkeypatch.setattr(repeated_passages, "_spans", lambda s, n: (compared.append(s), spans(s, n))[1])
    got = {r["doc_id"]: r["n_removed"] for r in repeated_passages.without_repeats(table, most_together=50).collect()}
    assert got[0] == 0
    assert min(got[i] for i in range(1, 400)) >= len(passage)
    most = compared[0].groupBy("key").count().agg(F.max("count")).first()[0]
    assert (most or 0) <= 50


def test_repeated_rows_keep_their_text(spark):
    """Made-up prose: row 1 comes three times, and row 2 ends with a passage of it."""
    text, later = " ".join(words(60, 8001)), " ".join(words(60, 8002))
    rows = [(1, text, "en", "s", 0)] * 3 + [(2, f"{later} {text[-150:]}", "en", "s", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = repeated_passages.without_repeats(table).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in got) == [(1, 0)] * 3 + [(2, 150)]
    left = corpus_pipeline.cut_repeats(spark, corpus_pipeline.drop_near_duplicates(spark, table, ""), "").collect()
    assert sorted((r["doc_id"], r["text"]) for r in left) == [(1, text), (2, f"{later} ")]


def test_one_of_each_group_stays_when_bands_are_crowded(spark, monkeypatch):
    """Made-up prose: half of every text is common to all, and each text has a near copy."""
    monkeypatch.setattr(near_duplicates, "CROWD", 20)
    common, rows = words(150, 3), []
    for i in range(60):
        own = words(150, 9000 + i)
        rows += [(i, " ".join(common + own)), (1000 + i, " ".join([*common, "changed", *own]))]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    left = corpus_pipeline.drop_near_duplicates(spark, table, "").collect()
    assert sorted(r["doc_id"] for r in left) == list(range(60))


def test_documents_without_an_id_stay(spark):
    """Made-up prose: row 2 is a copy of row 1, and two rows have no id."""
    text, other = " ".join(words(60, 8003)), " ".join(words(60, 8004))
    table = spark.createDataFrame([(1, text), (2, text), (None, other), (None, text)], "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, table, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left) == sorted([(0, other), (0, text), (1, text)])


def test_cuts_remove_only_the_characters_they_split(spark):
    """Made up: the letters before the shared passage end in the same byte, so the cut splits the second one."""
    passage = " ".join(words(40, 2))
    rows = [(1, f"one é{passage}"), (2, f"a \ufffd b ĩ{passage}")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_chars long")
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeats(spark, table, "").collect()}
    assert left == {1: rows[0][1], 2: "a \ufffd b "}


def test_suffix_array_orders_random_strings():
    rng = np.random.default_rng(0)
    for _ in range(50):
        lengths = rng.integers(1, 30, rng.integers(1, 6))
        strings = Strings(rng.integers(0, rng.integers(2, 5), lengths.sum()).astype(np.uint8), lengths)
        wanted = rng.random(strings.size) < 0.7
        wanted[strings.starts + lengths] = False
        prefixes = [tuple(strings.symbols[p : p + 21]) for p in strings.suffix_array(wanted, 21)]
        assert prefixes == sorted(tuple(strings.symbols[p : p + 21]) for p in np.flatnonzero(wanted))


def test_tokens_are_counted_and_packed_once(docs, texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    counted = token_counts.token_counts(docs, TOKENIZER).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in counted} == {i: len(x) for i, x in ids.items()}

    pieces = packing.packed(docs, TOKENIZER, window=256, shard_tokens=3000).toPandas()
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        assert b"".join(own["ids"]) == np.array([*ids[i], 1], "<u4").tobytes()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
        assert own["length"].sum().item().bit_count() == 1
    assert set(pieces["doc_id"]) == set(texts)


def test_a_text_of_little_but_spaces_is_packed(spark):
    """Made up: two million spaces in a row, more than a recursive encoder has stack for."""
    text = f"a{' ' * 2_000_000}b\n"
    pieces = packing.packed(spark.createDataFrame([(1, text)], "doc_id long, text string"), TOKENIZER).toPandas()
    ids = Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
    assert b"".join(pieces.sort_values("start")["ids"]) == np.array([*ids, 1], "<u4").tobytes()


def test_close_documents_share_a_sequence_wherever_they_lie(spark):
    """Made-up prose: each text has one close copy, which comes 60 documents later."""
    rows = [(i, " ".join([*words(70, 5000 + i % 60), *words(3, 6000 + i)])) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(4, "doc_id")
    pieces = packing.packed(table, TOKENIZER, window=1024, shard_tokens=5000).toPandas()
    held = pieces.groupby("doc_id")["sequence_id"].agg(set)
    assert sum(bool(held[i] & held[i + 60]) for i in range(60)) >= 45


def test_mix_meets_targets(docs, texts):
    got = source_schedule.mixed_words(docs, most_repeats=3).toPandas()
    assert sorted(got["doc_id"]) == sorted(texts)
    assert (got["taken"] <= 3 * got["size"]).all()
    for _, own in got.groupby("source", dropna=False):
        assert own["size"].sum() == own["source_size"].iloc[0]
        assert own["taken"].sum() == int(own["target"].iloc[0])
    used = source_schedule.mixed_documents(docs)
    assert used.columns == docs.columns
    n = sum(len(WORD.findall(r["text"])) for r in used.collect())
    assert n == got["taken"].sum()


def test_every_stretch_of_the_mix_has_its_target_shares(spark):
    rows = [(i, "abc"[i % 3], i, 100 + i % 7) for i in range(900)]
    sizes = spark.createDataFrame(rows, "id long, source string, row long, size long")
    pieces, sources = source_schedule.mixed_pieces(sizes, block_words=8)
    words = pieces.toPandas().assign(stretch=lambda p: p["slot"] // 1000).pivot_table(
        index="stretch", columns="source", values="length", aggfunc="sum", fill_value=0)
    wanted = sources.toPandas().set_index("source")["target"]
    whole = words[words.sum(axis=1) > 7500]
    assert len(whole) >= 10
    assert (whole.div(whole.sum(axis=1), axis=0) - wanted / wanted.sum()).abs().to_numpy().max() < 0.02


def test_mix_takes_words_of_each_row_alone(spark):
    """Made-up prose: in one source an id comes twice with one text, and two rows have no id."""
    found = [" ".join(words(n, 9000 + n)) for n in (300, 200, 400, 100)]
    rows = [(1, found[0], "a"), (1, found[0], "a"), (None, found[1], "a"), (None, found[2], "a"), (2, found[3], "b")]
    table = spark.createDataFrame([(*r, r[1]) for r in rows], "doc_id long, text string, source string, whole string")
    used = source_schedule.mixed_documents(table.coalesce(1), weights=(1,), most_repeats=1).collect()
    assert sorted(r["text"] for r in used) == sorted(r["whole"] for r in used) == sorted(r[1] for r in rows)


def test_stages_hand_python_tasks_small_batches(spark):
    """Made-up prose, 12 MB in one partition."""
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    text = " ".join(words(1000, 7))
    table = spark.range(2000, numPartitions=1).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"), F.lit("a").alias("source"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)]), pa.array([batch.nbytes])], names=["rows", "bytes"])

    used = corpus_pipeline.mix_sources(spark, table, "")
    assert used.count() == 2000
    found = table.mapInArrow(sizes, "rows long, bytes long").toPandas()
    assert found["rows"].sum() == 2000
    assert found["bytes"].max() < 5 << 20


def test_one_letter_words_of_many_texts_are_told_apart():
    letters = "abcdefghijklmnopqrstuvwxyz"
    column = pa.array([" ".join(letters)] * 200 + ["\n".join(letters)] * 200)
    found = [statistics(texts) for texts in texts_of(column)]
    assert [n for s in found for n in s["n_distinct_words"]] == [26] * 400
    assert [n for s in found for n in s["n_top_word"]] == [1] * 400


def test_features_of_many_texts_take_little_memory():
    column = pa.array([" ".join(words(1000, n)) for n in range(20)] * 50)
    tracemalloc.start()
    for texts in texts_of(column):
        toxicity.slots(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 64 << 20


def test_targets_reshare_what_is_over():
    assert [float(t) for t in source_schedule.targets([10, 100, 90])] == [30.0, pytest.approx(340 / 3), pytest.approx(170 / 3)]


def test_votes_learn_which_rules_to_trust():
    patterns = np.array([[1, 1, 1], [-1, 1, 1], [1, 1, -1], [0, 1, 0]], float)
    model = quality_votes.estimate(patterns, np.array([900.0, 80.0, 5.0, 15.0]))
    odds = model.log_odds()
    assert odds[0][0] < -2 < 0 < odds[0][2]


def test_quality_and_toxicity_on_held_out_documents(spark):
    """Made-up prose; junk has symbols behind its words, toxic texts hold one of three invented insults."""
    rows = []
    for i in range(600):
        found, junk, toxic = words(60, 1000 + i), i % 5 == 0, i % 4 == 1
        if toxic:
            found[7], found[31] = random.Random(i).sample(["grumblik", "snorvat", "plimhund"], 2)
        rows.append((i, " ".join(w + "###" if junk else w for w in found), int(not junk), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    known, held = table.where("doc_id < 400"), table.where("doc_id >= 400")
    model = quality_additive.train(table, known)
    scored = quality_additive.quality_scores(held, model).join(held, "doc_id")
    assert scored.where("predicted = quality").count() >= 195
    severe = toxicity.severities(held, toxicity.train(table, known))
    assert severe.where("kept = (toxic = 0)").count() >= 190


def test_empty_tables(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        near_duplicates.near_duplicates(none), repeated_passages.without_repeats(none), quality_votes.quality_votes(none),
        token_counts.token_counts(none, TOKENIZER), packing.packed(none, TOKENIZER), source_schedule.mixed_words(none),
        quality_additive.quality_scores(none, quality_additive.train(none, labels)),
        toxicity.severities(none, toxicity.train(none, labels))]
    assert [r.count() for r in results] == [0] * len(results)
    assert docs.where(F.col("id") == "clash").count() == docs.count()
