"""Token counts of whole texts without producing token ids for them.

Byte-level tokenizers first split a text into pre-tokens and then break each
pre-token into pieces on its own.  Text repeats its pre-tokens, so the
number of pieces is worked out once per distinct pre-token of the corpus and
joined to how often each document uses it; a document's count is the sum.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

BLOCK_DOCUMENTS = 1 << 14
BLOCK_BYTES = 32 << 20
FLUSH_ENTRIES = 4 << 20
SPREAD = 64

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Outside these blocks, Unicode versions may differ on what a letter is; the tokenizer splits such texts.
UNUSUAL = regex.compile(
    r"[^\u0000-\u052f\u0590-\u06ff\u0900-\u0b7f\u1e00-\u206f\u20a0-\u22ff\u3000-\u30ff"
    r"\u3400-\u4dbf\u4e00-\u9fff\uac00-\ud7a3]")


@lru_cache(maxsize=2)
def _load(description: str) -> tuple[Tokenizer, Callable[[str], list[str]]]:
    """The tokenizer, and a function that splits a text into its pre-tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    tokenizer = Tokenizer.from_str(description)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    facts = json.loads(description)
    before = facts["pre_tokenizer"] or {}
    if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or facts["normalizer"]:
        raise ValueError("needs a byte-level tokenizer without normalisation or prefix space")
    added = [t["content"] for t in facts["added_tokens"]]
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in facts["added_tokens"]):
        raise ValueError("added tokens that take in their surroundings are not supported")
    special = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")")

    def split(text: str) -> list[str]:
        if UNUSUAL.search(text):
            return [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return SPLIT.findall(text)

    def pieces(text: str) -> list[str]:
        if not added or not any(a in text for a in added):
            return split(text)
        parts = special.split(text)
        return [p for k, part in enumerate(parts) for p in ([part] if k % 2 else split(part))]

    return tokenizer, pieces


class _Numbers(dict):
    """Numbers strings in the order first seen."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def _frequencies(description: str, schema: pa.Schema) -> Callable:
    """Turns documents into blocks: one row listing a block's documents, one row per pre-token in it."""

    def block(number: int, ids: list[pa.Array], sizes: list[int], texts: list[np.ndarray],
              names: _Numbers) -> pa.RecordBatch:
        of = np.repeat(np.arange(len(texts), dtype=np.int64), [len(t) for t in texts])
        pairs, times = np.unique((np.concatenate(texts).astype(np.int64) << 14) | of, return_counts=True)
        begin = np.searchsorted(pairs, np.arange(len(names) + 1, dtype=np.int64) << 14)
        doc = (pairs & (BLOCK_DOCUMENTS - 1)).astype("<u2")
        times = times.astype("<u4")
        # A pre-token of a large share of the documents is dealt to several tasks.
        common = np.diff(begin) * 20 > len(texts)
        salts = np.append(np.where(common, number % SPREAD, 0), number % SPREAD).astype(np.int32)
        documents = pa.StructArray.from_arrays(
            [pa.concat_arrays(ids), pa.array(sizes, pa.int64())], fields=list(schema.field("documents").type.value_type))
        lists = pa.ListArray.from_arrays(
            pa.array([0] * (len(names) + 1) + [len(ids)], pa.int32()), documents)
        none = pa.array([None], pa.binary())
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(names) + 1, number)), pa.array([*names, None], pa.string()), pa.array(salts),
            pa.concat_arrays([_binaries(doc, begin), none]), pa.concat_arrays([_binaries(times, begin), none]),
            lists], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, pieces = _load(description)
        number = TaskContext.get().partitionId() << 32
        ids, sizes, texts, names, held = [], [], [], _Numbers(), 0
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                ids.append(batch.column(0).slice(i, 1))
                sizes.append(len(text.encode()))
                texts.append(np.array(list(map(names.__getitem__, pieces(text))), np.int32))
                held += sizes[-1]
                if held >= BLOCK_BYTES or len(ids) == BLOCK_DOCUMENTS:
                    yield block(number, ids, sizes, texts, names)
                    ids, sizes, texts, names, held = [], [], [], _Numbers(), 0
                    number += 1
        if ids:
            yield block(number, ids, sizes, texts, names)

    return run


def _binaries(values: np.ndarray, begin: np.ndarray) -> pa.Array:
    """The bytes of ``values`` cut at ``begin``, as a binary column."""
    offsets = (begin * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(begin) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _values(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column, and how many each row has."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    size = np.dtype(kind).itemsize
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return np.frombuffer(data.tobytes(), kind), np.diff(offsets) // size


def _weigh(description: str, schema: pa.Schema) -> Callable:
    """Counts pieces once per distinct pre-token and sums them per block and document.

    Rows arrive sorted, so equal pre-tokens are neighbours.  A block's list of documents passes through.
    """

    def summed(keys: list[np.ndarray], sums: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(inverse, np.concatenate(sums), len(found)).astype("<i8")
        blocks, begin = np.unique(found >> 14, return_index=True)
        begin = np.append(begin, len(found))
        doc = (found & (BLOCK_DOCUMENTS - 1)).astype("<u2")
        yield pa.RecordBatch.from_arrays([
            pa.array(blocks), _binaries(doc, begin), _binaries(total, begin),
            pa.nulls(len(blocks), schema.field("documents").type)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, _ = _load(description)
        last, pieces = None, 0
        keys, sums, held = [], [], 0
        for batch in batches:
            names = batch.column(1)
            lists = names.is_null()
            if lists.true_count:
                whole = batch.filter(lists)
                empty = pa.nulls(len(whole), pa.binary())
                yield pa.RecordBatch.from_arrays([whole.column(0), empty, empty, whole.column(5)], schema=schema)
                batch = batch.filter(names.is_valid())
                names = batch.column(1)
            if not len(batch):
                continue
            encoded = names.dictionary_encode()
            distinct = encoded.dictionary.to_pylist()
            new = distinct[1:] if distinct[0] == last else distinct
            counts = [len(e) for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            if len(new) < len(distinct):
                counts.insert(0, pieces)
            last, pieces = names[-1].as_py(), counts[encoded.indices[-1].as_py()]
            per_row = np.array(counts)[encoded.indices.to_numpy()]
            doc, size = _values(batch.column(3), "<u2")
            times, _ = _values(batch.column(4), "<u4")
            keys.append((np.repeat(batch.column(0).to_numpy(), size) << 14) | doc)
            sums.append(np.repeat(per_row, size) * times.astype(np.int64))
            held += len(doc)
            if held >= FLUSH_ENTRIES:
                yield from summed(keys, sums)
                keys, sums, held = [], [], 0
        if keys:
            yield from summed(keys, sums)

    return run


def _finish(schema: pa.Schema) -> Callable:
    """Adds up each block's sums and lists its documents.  A block's rows are neighbours, its list first."""

    def listed(documents: pa.Array, total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [documents.field(0), documents.field(1), pa.array(total)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, total = None, None
        for batch in batches:
            for i in range(len(batch)):
                found = batch.column(3)[i]
                if found.is_valid:
                    if documents is not None:
                        yield listed(documents, total)
                    documents, total = found.values, np.zeros(len(found.values), np.int64)
                else:
                    doc = np.frombuffer(batch.column(1)[i].as_py(), "<u2")
                    total[doc] += np.frombuffer(batch.column(2)[i].as_py(), "<i8")
        if documents is not None:
            yield listed(documents, total)

    return run


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` of UTF-8, ``n_tokens``, and ``over_limit``.

    Counts equal those of the byte-level tokenizer in the JSON file ``tokenizer_path`` on the whole
    text, without added special tokens; a special string inside a text is one token.  Null and
    empty texts have no tokens.  Repeated rows are each counted.  ``docs`` should give its rows in
    the same order when read again, as tables read from files do, so a lost task can be repeated.

    Documents are taken in blocks.  Per block, each distinct pre-token crosses the network once,
    with the positions of the documents using it; token ids are never made for texts.  Only the few
    pre-tokens that a large share of a block's documents use are dealt to several tasks, and worked
    out once in each.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        description = file.read()
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    listed = f"documents array<struct<id: {kind}, n_bytes: bigint>>"
    frequencies = f"block bigint, pretoken string, salt int, docs binary, times binary, {listed}"
    sums = f"block bigint, docs binary, tokens binary, {listed}"
    counts = f"id {kind}, n_bytes bigint, n_tokens bigint"
    shared = source.sparkSession.sparkContext.broadcast(description)

    arrow = [to_arrow_schema(StructType.fromDDL(s)) for s in (frequencies, sums, counts)]
    return (source
            .mapInArrow(lambda b: _frequencies(shared.value, arrow[0])(b), frequencies)
            .repartition("pretoken", "salt").sortWithinPartitions("pretoken")
            .mapInArrow(lambda b: _weigh(shared.value, arrow[1])(b), sums)
            .repartition("block").sortWithinPartitions("block", F.col("documents").isNull())
            .mapInArrow(lambda b: _finish(arrow[2])(b), counts)
            .withColumn("over_limit", F.col("n_tokens") > limit)
            .withColumnRenamed("id", id_column))
