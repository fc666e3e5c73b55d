"""Counts that describe the form of a text, one row per document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import Texts, per_document, texts_of

COUNTS = [
    "n_chars", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_top_word", "n_upper", "n_digits", "n_exclaim", "n_stops", "n_long_words",
]


def _class(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_SYMBOLS, _DIGITS, _EXCLAIM = _class(b"#*$%&|<>"), _class(b"0123456789"), _class(b"!")
_STOPS, _UPPER = _class(b".,;:?"), _class(bytes(range(65, 91)))


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts ``keys``, and where each run of equal keys begins in it."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def statistics(texts: Texts) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each document of ``texts``."""
    data, offsets, words = texts.data, texts.offsets, texts.word_offsets
    starts, ends = texts.word_spans
    n, doc = len(texts), texts.document_of_word
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum(texts.code_points(), out=points[1:])
    lengths = points[ends] - points[starts]
    out = {
        "n_chars": points[offsets[1:]] - points[offsets[:-1]],
        "n_words": np.diff(words),
        "word_chars": per_document(lengths, words),
        "n_long_words": per_document(lengths > 20, words),
    }
    for name, kind in [("n_symbols", _SYMBOLS), ("n_digits", _DIGITS), ("n_exclaim", _EXCLAIM),
                       ("n_stops", _STOPS)]:
        out[name] = per_document(kind[data], offsets)
    # Capitals of the Latin-1 letters are the bytes C3 80 to C3 9E.
    upper = _UPPER[data]
    upper[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    out["n_upper"] = per_document(upper, offsets)

    salt = texts.salts
    distinct, top = np.zeros(n, np.int64), np.zeros(n, np.int64)
    if len(doc):
        order, begin = _runs(texts.word_hashes + salt[doc])
        of = doc[order[begin]]
        distinct = np.bincount(of, minlength=n)
        np.maximum.at(top, of, np.diff(np.append(begin, len(order))))
    out["n_distinct_words"], out["n_top_word"] = distinct, top

    covered = np.zeros(len(doc) + 3, np.int64)
    hashes, at = texts.windows(3)
    if len(at):
        order, begin = _runs(hashes + salt[doc[at]])
        size = np.diff(np.append(begin, len(order)))
        again = at[order[np.repeat(size > 1, size)]]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + 3, -1)
    out["n_repeat_words"] = per_document(np.cumsum(covered)[: len(doc)] > 0, words)

    breaks = np.flatnonzero(data == 10)
    from_ = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    to = np.sort(np.concatenate([offsets[1:], breaks]))
    line_doc = np.repeat(
        np.arange(n), np.searchsorted(breaks, offsets[1:]) - np.searchsorted(breaks, offsets[:-1]) + 1)
    written = np.searchsorted(starts, to) > np.searchsorted(starts, from_)
    from_, to, line_doc = from_[written], to[written], line_doc[written]
    out["n_lines"] = np.bincount(line_doc, minlength=n)
    repeated = np.zeros(n, np.int64)
    if len(from_):
        order, begin = _runs(texts.span_hashes(from_, to) + salt[line_doc])
        repeated = out["n_lines"] - np.bincount(line_doc[order[begin]], minlength=n)
    out["n_dup_lines"] = repeated
    return out


def with_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its id and the counts of ``COUNTS``; a null text counts as empty.

    ``n_repeat_words`` counts the words inside three-word windows found twice or more in the
    text, ``n_dup_lines`` the lines holding a word that equal an earlier line, ``n_top_word`` how
    often the commonest word occurs.  Other columns of ``docs`` are left out, so none can clash.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                counted = statistics(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)),
                     *(pa.array(counted[name].astype(np.int64)) for name in COUNTS)],
                    names=["id", *COUNTS])

    schema = ", ".join(["id " + kind, *(f"{name} long" for name in COUNTS)])
    return source.mapInArrow(count, schema).withColumnRenamed("id", id_column)


RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "top_word": ("n_top_word", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_upper", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "exclamations": ("n_exclaim", "n_words"),
    "stops": ("n_stops", "n_words"),
    "long_words": ("n_long_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
}
