"""What each quality filter removes, in every order in which the filters can run.

Five filters judge a text, so a document falls under one of 32 masks of filters
that it fails.  A mask decides in advance at which step each of the 120 orders
removes the document.  These 600 outcomes are the fields of one big integer, and
adding up the integers of all documents counts every step of every order at once.
Fields are 64 bits wide, more than any count of rows needs, so none overflows
into the next.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored
from tarmac.llm.words import Texts, per_document, texts_of

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
COPY = 1 << FILTERS.index("E")
WIDTH = 64
_FIELDS = len(ORDERS) * len(FILTERS)
_SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
_CAPITALS = np.isin(np.arange(256), range(65, 91))


def _outcomes(mask: int) -> int:
    """One document as an integer: a 1 at the step of each order that removes it, and one in the last field."""
    packed = 1 << WIDTH * _FIELDS
    for number, order in enumerate(ORDERS):
        step = next((i for i, name in enumerate(order) if mask >> FILTERS.index(name) & 1), None)
        if step is not None:
            packed += 1 << WIDTH * (number * len(FILTERS) + step)
    return packed


OUTCOMES = [_outcomes(mask) for mask in range(1 << len(FILTERS))]


def unpacked(packed: int) -> tuple[np.ndarray, int]:
    """Documents removed per order and step, and the number of all documents."""
    fields = np.frombuffer(packed.to_bytes((_FIELDS + 1) * WIDTH // 8, "little"), "<i8")
    return fields[:-1].reshape(len(ORDERS), len(FILTERS)), int(fields[-1])


def failed_alone(texts: Texts) -> np.ndarray:
    """The mask of the filters A to D that each text fails; these look at nothing but the text."""
    words = np.diff(texts.word_offsets)
    _, first = np.unique(texts.word_hashes + texts.salts[texts.document_of_word], return_index=True)
    distinct = np.bincount(texts.document_of_word[first], minlength=len(texts))
    capitals, points = (per_document(x, texts.offsets) for x in (_CAPITALS[texts.data], texts.code_points()))
    failed = [words < 200, 100 * distinct < 50 * words, 100 * capitals > 2 * points,
              per_document(_SYMBOLS[texts.data], texts.offsets) > 0]
    return sum(f.astype(np.int64) << i for i, f in enumerate(failed))


def _judged(docs: DataFrame) -> DataFrame:
    """(id, part, mask, text_hash) per document, where ``mask`` leaves the filter for copies open."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(2)):
                data, ends = texts.data.tobytes(), texts.offsets.tolist()
                hashes = [hashlib.blake2b(data[a:b], digest_size=16).digest()
                          for a, b in zip(ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(texts.first, len(texts)) for c in batch.columns[:2]), pa.array(failed_alone(texts)),
                     pa.array(hashes, pa.binary())], names=["id", "part", "mask", "text_hash"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "part", "text").mapInArrow(
        judge, f"id {kind}, part string, mask long, text_hash binary")


def _summed(rows: DataFrame) -> DataFrame:
    """The packed integers of all, good and toxic rows, added up per task and part.

    A row with ``first`` takes back that its document was counted as a copy.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for row in table.group_by(table.column_names).aggregate([([], "count_all")]).to_pylist():
                packed = OUTCOMES[row["mask"] | COPY]
                if row["first"]:
                    packed = OUTCOMES[row["mask"]] - packed
                packed *= row["count_all"]
                for i, counts in enumerate((True, row["good"], row["toxic"])):
                    if counts:
                        sums[row["part"]][i] += packed
        if sums:
            size = (_FIELDS + 2) * WIDTH // 8  # one more field, for the sign
            columns = [[s[i].to_bytes(size, "little", signed=True) for s in sums.values()] for i in range(3)]
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), *(pa.array(c, pa.binary()) for c in columns)],
                                             names=["part", "all", "good", "toxic"])

    return rows.mapInArrow(add, "part string, all binary, good binary, toxic binary")


def _report(part: str, sums: list[int]) -> pa.RecordBatch:
    (removed, documents), (good, _), (toxic, _) = map(unpacked, sums)
    letter = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])
    # A filter that runs first removes all that fail it; one that runs last only what no other filter removes.
    fails, alone, over_orders = (np.zeros(len(FILTERS), np.int64) for _ in range(3))
    fails[letter[:, 0]], alone[letter[:, -1]] = removed[:, 0], removed[:, -1]
    np.add.at(over_orders, letter, removed)
    columns = [documents - np.cumsum(removed, axis=1), removed, fails[letter] - removed, alone[letter], good, toxic,
               over_orders[letter]]
    return pa.RecordBatch.from_arrays(
        [pa.array([part] * _FIELDS), pa.array(np.repeat(ORDERS, len(FILTERS)).tolist()),
         pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS))),
         *(pa.array(c.ravel()) for c in columns)],
        names=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
               "toxic_lost", "shapley"])


def filter_interactions(docs: DataFrame, labels: DataFrame, part_column: str = "source", id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """600 rows per part of ``docs``: what each step of each order of the filters does there.

    A document fails A with under 200 words, B if under half of its words are distinct, C if over 2% of its
    characters are A to Z, D if it holds one of ``#$%&*|``, and E if a document with a smaller id has the same text.

    ``kept`` counts the documents left after the step, ``removed`` those that it removes, ``redundant`` those
    that fail its filter but were gone before, ``unique_fails`` those that fail no other filter; ``good_lost``
    and ``toxic_lost`` are the removed ones that ``labels`` gives quality 1 or toxic 1, and ``shapley`` sums up
    what the filter removes over all orders.

    A null text is empty, a null part is the part ''.  Of repeated rows with one id and text, one passes E.
    A row without an id is a copy if any row with an id has its text.  A document is good or toxic if any of
    its rows in ``labels`` says so.  An empty table gives an empty result.
    """
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(part_column), F.lit("")).alias("part"),
                         F.col(text_column).alias("text"))
    marks = (labels.groupBy(F.col(id_column).alias("labelled"))
             .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    no = F.lit(False)
    judged = stored(_judged(source).join(marks, F.col("id") == F.col("labelled"), "left")
                    .select("id", "part", "mask", "text_hash", F.coalesce("good", no).alias("good"),
                            F.coalesce("toxic", no).alias("toxic")), "filter-masks")
    fields = ["part", "mask", "good", "toxic"]
    first = judged.groupBy("text_hash").agg(F.min(F.struct(F.col("id").isNull(), "id", *fields)).alias("first"))
    rows = (judged.select(*fields, no.alias("first"))
            .unionByName(first.select("first.*").select(*fields, F.lit(True).alias("first"))))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, sums = None, [0, 0, 0]
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[0] != part:
                    if part is not None:
                        yield _report(part, sums)
                    part, sums = row[0], [0, 0, 0]
                sums = [s + int.from_bytes(x, "little", signed=True) for s, x in zip(sums, row[1:], strict=True)]
        if part is not None:
            yield _report(part, sums)

    # One row per part and task is left, so even a part that holds most documents is a small group.
    return _summed(rows).repartition("part").sortWithinPartitions("part").mapInArrow(
        merge, "part string, filter_order string, step int, kept long, removed long, redundant long, "
               "unique_fails long, good_lost long, toxic_lost long, shapley long")
