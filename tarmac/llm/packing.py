"""Packing documents into training sequences, each filled with lexically close neighbours.

Documents of the whole corpus are put in order of their heaviest BM25 terms, so
that those with the same rare words lie together wherever they were read, and
are then taken in shards.  A shard has an inverted index from token ids to
documents, weighted by BM25 with document frequencies of the whole corpus.
A sequence starts with a seed document; the index then returns the seed's best
neighbours that are still unused, and they follow one after another until the
window is full.  The document that meets the end of the window is cut there and
seeds the next one, so windows have no gaps.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.storage import stored

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_BLANK = re.compile(r"(?<!\s)\s{50000}")
SHARD_TOKENS = 1 << 19
HEAVY_TERMS = 4
SATURATION, BY_LENGTH = 1.2, 0.75


@lru_cache(maxsize=2)
def encoding(description: str) -> tiktoken.Encoding:
    """A fast encoder that gives the ids of a byte-level tokenizer described in JSON."""
    facts = json.loads(description)
    before = facts["pre_tokenizer"] or {}
    if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or facts["normalizer"]:
        raise ValueError("needs a byte-level tokenizer without normalisation or prefix space")
    vocabulary, special = facts["model"]["vocab"], {t["content"]: t["id"] for t in facts["added_tokens"]}
    # Such vocabularies write each byte as one printable character: itself, or the next one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    merges = [m.split(" ") if isinstance(m, str) else m for m in facts["model"]["merges"]]
    if np.any(np.diff([vocabulary[a + b] for a, b in merges]) <= 0):
        raise ValueError("token ids don't follow the order of merges")
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def thorough_encoder(description: str) -> Tokenizer:
    """A slower encoder with the same ids, which takes texts that overflow the fast one's stack."""
    return Tokenizer.from_str(description)


def with_tokens(docs: DataFrame, tokenizer_path: str, end_id: int = 1, width: str = "<u4") -> DataFrame:
    """(id, tokens): the ids of each text and then ``end_id``, as the bytes of numbers of type ``width``.

    ``docs`` has ``id`` and ``text``; a null text is empty.  Special strings inside texts are read as such.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(shared.value)

        def ids(text: str) -> list[int]:
            # The fast encoder goes back over a run of white space character by character, one call deeper each time.
            if len(text) >= 50_000 and LONG_BLANK.search(text):
                return [*thorough_encoder(shared.value).encode(text, add_special_tokens=False).ids, end_id]
            special = any(string in text for string in coder.special_tokens_set)
            found = coder.encode(text, allowed_special="all") if special else coder.encode_ordinary(text)
            found.append(end_id)
            return found

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                tokens = [np.array(ids(text.as_py() or ""), width).tobytes() for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(tokens, pa.binary())],
                                                 names=["id", "tokens"])

    return docs.select("id", "text").mapInArrow(
        encode, f"id {docs.schema['id'].dataType.simpleString()}, tokens binary")


def _rarity(tokens: DataFrame, width: str) -> tuple[np.ndarray, float, np.ndarray]:
    """The BM25 weight of each token id, the mean document length, and which ids several documents have.

    Each task sends one row per token id it met, so the driver receives at most the vocabulary.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, documents, length = np.zeros(0, np.int64), 0, 0
        for batch in batches:
            texts = [np.frombuffer(value, width) for value in batch.column(0).to_pylist()]
            if texts:
                found = np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=len(seen))
                found[: len(seen)] += seen
                seen, documents, length = found, documents + len(texts), length + sum(map(len, texts))
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([used, [-1, -2]])), pa.array(np.concatenate([seen[used], [documents, length]]))],
            names=["token", "n"])

    rows = (tokens.select("tokens").mapInArrow(count, "token long, n long")
            .groupBy("token").agg(F.sum("n").alias("n")).toArrow())
    token, n = rows["token"].to_numpy(), rows["n"].to_numpy()
    totals = {int(t): int(x) for t, x in zip(token[token < 0], n[token < 0], strict=True)}
    documents = max(1, totals.get(-1, 0))
    seen = np.zeros(int(token.max(initial=0)) + 1)
    seen[token[token >= 0]] = n[token >= 0]
    rarity = np.log1p((documents - seen + 0.5) / (seen + 0.5)).astype(np.float32)
    return rarity, totals.get(-2, 0) / documents, seen > 1


def heaviest(documents: list[np.ndarray], rarity: np.ndarray, mean_length: float, shared: np.ndarray) -> np.ndarray:
    """The ``HEAVY_TERMS`` tokens of each document with the highest BM25 weights, the heaviest first.

    Tokens that no other document has are passed over; 0 stands for each one missing, else the id plus 1.
    """
    lengths = np.array([len(d) for d in documents])
    pairs = np.concatenate(documents).astype(np.int64)
    pairs += np.repeat(np.arange(len(documents)) * len(rarity), lengths)
    pairs, times = np.unique(pairs, return_counts=True)
    document, token = np.divmod(pairs, len(rarity))
    pressure = SATURATION * (1 - BY_LENGTH + BY_LENGTH * lengths / mean_length)
    weight = (rarity[token] * times / (times + pressure[document])).astype(np.float32)
    # Positive floats keep their order when their bits are read as whole numbers.
    ranked = np.where(shared[token], weight.view(np.int32).astype(np.int64) << 32 | token + 1, 0)
    begin = np.searchsorted(document, np.arange(len(documents)))
    out = np.zeros((len(documents), HEAVY_TERMS), np.int64)
    for k in range(HEAVY_TERMS):
        best = np.maximum.reduceat(ranked, begin)
        out[:, k] = best & 0xFFFFFFFF
        ranked[ranked == best[document]] = 0
    return out


def _close_together(tokens: DataFrame, rarity: Broadcast, width: str) -> DataFrame:
    """``tokens`` in order of their documents' heaviest terms, over all tasks.

    Documents with equal terms are ordered by a number of their own, so that even a term or a text that
    very many have is shared out among tasks.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                terms = heaviest([np.frombuffer(v, width) for v in part.column(1).to_pylist()], *rarity.value)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([t.tobytes() for t in terms.astype(">u4")], pa.binary()),
                     pa.array(np.arange(row, row + len(part)))], names=["id", "tokens", "terms", "row"])
                row += len(part)

    kind = tokens.schema["id"].dataType.simpleString()
    # Finding the bounds of the ranges computes the terms once more: less than a second copy of all tokens costs.
    placed = tokens.mapInArrow(place, f"id {kind}, tokens binary, terms binary, row long")
    return placed.repartitionByRange("terms", "row").sortWithinPartitions("terms", "row").select("id", "tokens")


class Index:
    """An inverted BM25 index over the documents of one shard."""

    def __init__(self, documents: list[np.ndarray], rarity: np.ndarray, mean_length: float,
                 saturation: float = SATURATION, by_length: float = BY_LENGTH) -> None:
        lengths = np.array([len(d) for d in documents])
        # Token and document share one number; 32 bits sort faster where they are enough.
        kind = np.uint32 if len(rarity) * len(documents) < 1 << 32 else np.int64
        of = np.repeat(np.arange(len(documents), dtype=kind), lengths)
        pairs, times = np.unique(np.concatenate(documents).astype(kind) * kind(len(documents)) + of, return_counts=True)
        token, self.document = (x.astype(np.int64) for x in np.divmod(pairs, kind(len(documents))))
        pressure = saturation * (1 - by_length + by_length * lengths / mean_length)
        self.weight = rarity[token] * times * (saturation + 1) / (times + pressure[self.document])
        new = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
        self.begin = np.append(new, len(token))
        term = np.repeat(np.arange(len(new)), np.diff(self.begin))
        order = np.argsort(self.document, kind="stable")
        self.terms = term[order]
        self.terms_begin = np.searchsorted(self.document[order], np.arange(len(documents) + 1))

    def scores(self, document: int) -> np.ndarray:
        """How well each document of the shard answers a query of all the given one's tokens."""
        terms = self.terms[self.terms_begin[document] : self.terms_begin[document + 1]]
        begin, size = self.begin[terms], self.begin[terms + 1] - self.begin[terms]
        at = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        return np.bincount(self.document[at], self.weight[at], len(self.terms_begin) - 1)


def pack(documents: list[np.ndarray], index: Index, window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token of a shard once.

    All sequences are full but those at the end, whose lengths are powers of two.
    """
    sequences: list[list[tuple[int, int, int]]] = []
    unused, following = np.ones(len(documents), bool), 0
    document, start, room = -1, 0, window
    scores: np.ndarray | None = None
    while True:
        if document < 0:
            if scores is not None and unused.any():
                document = int(np.argmax(np.where(unused, scores, -1)))
            else:
                while following < len(documents) and not unused[following]:
                    following += 1
                if following == len(documents):
                    break
                document = following
            unused[document], start = False, 0
        if room == window:
            sequences.append([])
            scores = None
            seed = document
        taken = min(room, len(documents[document]) - start)
        sequences[-1].append((document, start, taken))
        room, start = room - taken, start + taken
        if start == len(documents[document]):
            document = -1
        if not room:
            room, scores = window, None
        elif document < 0 and scores is None:
            scores = index.scores(seed)
    if room < window:
        rest, length, open_ = sequences.pop(), window - room, 0
        for document, start, left in rest:
            while left:
                if not open_:
                    open_ = 1 << (length.bit_length() - 1)
                    sequences.append([])
                taken = min(open_, left)
                sequences[-1].append((document, start, taken))
                start, left, open_, length = start + taken, left - taken, open_ - taken, length - taken
    out = []
    for number, pieces in enumerate(sequences):
        offset = 0
        for document, start, taken in pieces:
            out.append((document, start, taken, number, offset))
            offset += taken
    return out


def packed(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1,
           shard_tokens: int = SHARD_TOKENS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence of at most ``window`` tokens.

    ``start`` counts the document's tokens before the piece and ``doc_tokens`` all of them, with the
    closing ``end_id``; the piece lies at ``offset`` in the sequence ``sequence_id``, and ``ids`` holds
    its token ids as unsigned 32-bit little-endian numbers.  Every token lies in exactly one piece.
    Only the last sequences of a task are shorter than the window; their lengths are powers of two, for
    which no padding is needed.  Null and empty texts consist of ``end_id`` alone.  Repeated rows are
    each packed.  An empty table gives an empty result.

    Neighbours are looked for among the about ``shard_tokens`` tokens of documents whose heaviest terms
    are nearest in order, out of all ``docs``.  A close document with other heaviest terms can be missed.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    with open(tokenizer_path, encoding="utf-8") as file:
        largest = max(end_id, *json.load(file)["model"]["vocab"].values())
    width = "<u2" if largest < 1 << 16 else "<u4"
    tokens = stored(with_tokens(source, tokenizer_path, end_id, width), "packing-tokens")
    shared = docs.sparkSession.sparkContext.broadcast(_rarity(tokens, width))

    def arrange(ids: list[pa.Array], documents: list[np.ndarray], sequence: int) -> tuple[pa.RecordBatch, int]:
        pieces = pack(documents, Index(documents, *shared.value[:2]), window)
        document, start, length, number, offset = (np.array(c, np.int64) for c in zip(*pieces, strict=True))
        parts = [documents[d][s : s + n].astype("<u4").tobytes() for d, s, n, _, _ in pieces]
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(ids).take(pa.array(document)), pa.array(start), pa.array(length),
             pa.array(np.array([len(d) for d in documents])[document]), pa.array(number + sequence), pa.array(offset),
             pa.array(parts, pa.binary())],
            names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]), int(number[-1]) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        ids, documents, held = [], [], 0
        for batch in batches:
            for i, value in enumerate(batch.column(1)):
                ids.append(batch.column(0).slice(i, 1))
                documents.append(np.frombuffer(value.as_py(), width))
                held += len(documents[-1])
                if held >= shard_tokens:
                    out, used = arrange(ids, documents, sequence)
                    yield out
                    ids, documents, held, sequence = [], [], 0, sequence + used
        if documents:
            yield arrange(ids, documents, sequence)[0]

    return _close_together(tokens, shared, width).mapInArrow(
        run, f"id {kind}, start long, length long, doc_tokens long, sequence_id long, "
             "offset long, ids binary").withColumnRenamed("id", id_column)
