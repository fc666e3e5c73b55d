"""Removal of passages that already occurred earlier in the corpus, byte for byte.

A byte goes when a string of ``length`` bytes covering it also starts earlier:
in a document with a smaller id, or before in the same one.  Suffix arrays
decide.  Since no machine can sort the suffixes of a whole corpus, the work is
cut so that equal strings always meet:

1. Of the 32-byte grams inside a string, the one with the smallest hash is its
   *anchor*.  Equal strings have equal anchors.  Anchors found only once in the
   corpus rule out a repeat for all strings they stand for.
2. The stretches of text around each remaining anchor go to the task that
   handles the anchor's hash.
3. There, a suffix array over the distinct stretches puts equal strings next
   to each other, and adjacent common prefixes of ``length`` bytes or more show
   the repeats.  All but the earliest are removed.

Around an anchor that very many documents have, steps 2 and 3 would give one
task too much.  There, the earliest place of each string comes from an
aggregate that combines within tasks first, and is joined back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tarmac.llm.storage import stored
from tarmac.llm.suffix_array import Strings
from tarmac.llm.words import Texts, mix, texts_of

GRAM = 32
SLICE = 1 << 22
CHUNK_BYTES = 1 << 20
TEXT_BYTES = 1 << 19
MOST_TOGETHER = 50_000


def anchors(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all ``length``-byte strings inside documents.

    Returns each anchor's hash, its document's number, and the first and last start (in ``data``)
    of the strings it stands for.
    """
    reach = length - GRAM + 1
    keys, docs, firsts, lasts = [], [], [], []
    size = len(texts.data)
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    for begin in range(0, max(0, size - length + 1), SLICE):
        end = min(size - GRAM + 1, begin + SLICE + reach - 1)
        at = np.arange(begin, end)
        hashes = texts.span_hashes(at, at + GRAM)
        # The low bits hold the place, so that the first of equal grams wins.
        least = (hashes & np.uint64(0xFFFFFFFFFF000000)) | (at - begin).astype(np.uint64)
        span = 1
        while 2 * span <= reach:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[: len(at) - reach + 1], least[reach - span :][: len(at) - reach + 1])
        start = at[: len(least)]
        doc = owner[start]
        inside = start + length <= texts.offsets[doc + 1]
        start, doc = start[inside], doc[inside]
        place = (least[inside] & np.uint64(0xFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (doc[1:] != doc[:-1])])
                             if len(place) else np.zeros(0, bool))
        keys.append(hashes[place[new]])
        docs.append(doc[new])
        firsts.append(start[new])
        lasts.append(start[np.append(new[1:], len(start)) - 1] if len(new) else start[:0])
    if not keys:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none
    return tuple(np.concatenate(x) for x in (keys, docs, firsts, lasts))


def _anchor_keys(docs: DataFrame, length: int) -> DataFrame:
    """(key, id, again) for each distinct anchor of a document; ``again`` if the document repeats it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1), TEXT_BYTES):
                keys, doc, _, _ = anchors(texts, length)
                order = np.lexsort((keys, doc))
                keys, doc = keys[order], doc[order]
                new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])])
                                     if len(keys) else np.zeros(0, bool))
                again = np.diff(np.append(new, len(keys))) > 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[new].view(np.int64)), batch.column(0).take(pa.array(texts.first + doc[new])),
                     pa.array(again)], names=["key", "id", "again"])

    return docs.mapInArrow(find, f"key long, id {docs.schema['id'].dataType.simpleString()}, again boolean")


def _repeated(keys: DataFrame, most_together: int) -> DataFrame:
    """Anchors found more than once: (id, key, crowded).

    ``crowded`` marks those that more than ``most_together`` documents have.  Rows pass in order of
    key, and never more than ``most_together`` and a batch are held.
    """
    kind = keys.schema["id"].dataType.simpleString()

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "id", "again"]
        held, crowded = None, None  # rows of the last key so far; a key known to be crowded

        def settle(table: pa.Table) -> Iterator[pa.RecordBatch]:
            key = table["key"].to_numpy()
            if not len(key):
                return
            new = np.concatenate([[True], key[1:] != key[:-1]])
            number = np.cumsum(new) - 1
            size = np.bincount(number)
            many = (size > most_together) | (key[new] == crowded if crowded is not None else False)
            keep = (size[number] > 1) | many[number] | table["again"].to_numpy()
            out = pa.table({"id": table["id"], "key": table["key"], "crowded": pa.array(many[number])})
            yield from out.filter(pa.array(keep)).combine_chunks().to_batches()

        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch]).rename_columns(names)
            if held is not None:
                table = pa.concat_tables([held, table])
            key = table["key"].to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            yield from settle(table.slice(0, cut))
            held = table.slice(cut)
            if len(held) > most_together:
                yield from settle(held)
                crowded, held = key[-1], None
        if held is not None:
            yield from settle(held)

    return (keys.repartition("key").sortWithinPartitions("key")
            .mapInArrow(pick, f"id {kind}, key long, crowded boolean"))


def _stretches(docs: DataFrame, length: int) -> DataFrame:
    """The text around repeated anchors: (key, id, start, end, stretch, alone).

    ``docs`` has the id, text, and the repeated and crowded anchor keys of each document.  Around a
    crowded anchor, every string stands ``alone`` under its own hash, for ``_crowded_spans``.  A
    stretch found earlier in its own document is removed for certain: it comes without key or text,
    as a ``start`` and an ``end``.
    """
    kind = docs.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1), TEXT_BYTES):
                keys, doc, first, last = anchors(texts, length)
                begin = np.searchsorted(doc, np.arange(len(texts) + 1))
                rows: list[tuple] = []
                for i in range(len(texts)):
                    part = slice(begin[i], begin[i + 1])
                    own, a, b = keys[part].view(np.int64), first[part], last[part]
                    repeated, crowded = (np.asarray(batch.column(k)[texts.first + i].values, np.int64) for k in (2, 3))
                    together = np.isin(own, repeated)
                    alone = np.flatnonzero(np.isin(own, crowded))
                    single = np.concatenate([np.arange(a[j], b[j] + 1) for j in alone]) if len(alone) else a[:0]
                    hashes = texts.span_hashes(single, single + length).view(np.int64)
                    seen: set[tuple[int, bytes]] = set()
                    base = texts.offsets[i]
                    grouped = int(together.sum())
                    for n, (key, x, y) in enumerate(zip(np.concatenate([own[together], hashes]).tolist(),
                                                        np.concatenate([a[together], single]).tolist(),
                                                        np.concatenate([b[together], single]).tolist(), strict=True)):
                        stretch = texts.data[x : y + length].tobytes()
                        again = (key, stretch) in seen
                        seen.add((key, stretch))
                        rows.append((None if again else key, texts.first + i, x - base, y + length - base,
                                     None if again else stretch, n >= grouped))
                if rows:
                    key, row, start, end, stretch, alone = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key, pa.int64()), batch.column(0).take(pa.array(row)), pa.array(start, pa.int64()),
                         pa.array(end, pa.int64()), pa.array(stretch, pa.binary()),
                         pa.array(alone)],
                        names=["key", "id", "start", "end", "stretch", "alone"])

    return docs.mapInArrow(cut, f"key long, id {kind}, start long, end long, stretch binary, alone boolean")


def repeats(table: pa.Table, length: int) -> pa.Table:
    """The removed spans (id, start, end) among the stretches of some anchors."""
    order = pc.sort_indices(table, [("id", "ascending"), ("start", "ascending")])
    table = table.take(order)  # from here on, a smaller row number means an earlier text
    coded = table["stretch"].combine_chunks().dictionary_encode()
    code = coded.indices.to_numpy()
    texts = coded.dictionary.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    lengths = np.diff(offsets)
    earliest = np.unique(code, return_index=True)[1]

    strings = Strings(np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], lengths)
    wanted = np.zeros(strings.size + 1, np.int64)
    np.add.at(wanted, strings.starts, 1)
    np.add.at(wanted, strings.starts + lengths - length + 1, -1)
    wanted = np.cumsum(wanted)[: strings.size] > 0
    array = strings.suffix_array(wanted, length)
    run = np.cumsum(~strings.common_prefix_reaches(array, length)) - 1
    text_at = np.repeat(np.arange(len(lengths)), lengths + 1)
    owner = text_at[array]
    first = np.full(run[-1] + 1 if len(run) else 0, len(table))
    np.minimum.at(first, run, earliest[owner])
    late = np.sort(array[earliest[owner] > first[run]])
    owner = text_at[late]

    start = table["start"].to_numpy()
    new = np.flatnonzero(np.concatenate([[True], np.diff(late) > 1])) if len(late) else late
    ends = np.append(new[1:], len(late)) - 1 if len(late) else late
    row, base = earliest[owner[new]], strings.starts[owner[new]]
    # Any later text equal to an earlier stretch goes as a whole.
    copies = np.setdiff1d(np.arange(len(table)), earliest)
    rows = np.concatenate([row, copies])
    from_ = np.concatenate([start[row] + late[new] - base, start[copies]])
    to = np.concatenate([start[row] + late[ends] - base + length, start[copies] + lengths[code[copies]]])
    return pa.table({"id": table["id"].take(pa.array(rows)), "start": from_.astype(np.int64),
                     "end": to.astype(np.int64)})


def _spans(stretches: DataFrame, length: int) -> DataFrame:
    """The removed spans (id, start, end) among all stretches, in chunks of whole keys."""
    kind = stretches.schema["id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def settle(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
            table = pa.concat_tables(tables)
            if len(table):
                yield from repeats(table, length).combine_chunks().to_batches()

        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch])
            key = table["key"].to_numpy()
            if size > CHUNK_BYTES and held:
                last = held[-1]["key"][-1].as_py()
                cut = int(np.searchsorted(key, last, side="right"))
                if cut < len(table):
                    yield from settle([*held, table.slice(0, cut)])
                    held, size, table = [], 0, table.slice(cut)
            held.append(table)
            size += table.nbytes
        if held:
            yield from settle(held)

    return (stretches.repartition("key").sortWithinPartitions("key")
            .mapInArrow(find, f"id {kind}, start long, end long"))


def _crowded_spans(strings: DataFrame) -> DataFrame:
    """The removed spans (id, start, end) among strings that stand alone: all but the earliest of equal ones.

    Tasks send on one row per distinct string, and the stored sides let the join split a string that
    very many documents have.
    """
    first = stored(strings.groupBy("key", "stretch")
                   .agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n"))
                   .where("n > 1").select("key", "stretch", "first"), "passage-first-strings")
    return (strings.join(first, ["key", "stretch"]).where(F.struct("id", "start") != F.col("first"))
            .select("id", "start", "end"))


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of some spans as separate spans in order."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]])) if len(starts) else starts
    return starts[new], ends[np.append(new[1:], len(starts)) - 1] if len(starts) else ends


def whole(data: bytes, start: int, end: int) -> bytes:
    """The characters of a UTF-8 text that lie wholly between two places."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return data[start:end]


def _one_row_each(source: DataFrame, facts: DataFrame) -> DataFrame:
    """``source`` with one row per id, as a repeated row would count as an earlier copy of itself.

    Only the texts of repeated rows are moved between tasks.
    """
    repeated = stored(facts.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id"),
                      "passage-repeated-rows")
    if repeated.isEmpty():
        return source
    once = source.join(repeated, "id", "left_semi").groupBy("id").agg(F.min("text").alias("text"))
    return stored(source.join(repeated, "id", "left_anti").unionByName(once), "passage-documents")


def passage_spans(docs: DataFrame, length: int = 100, most_together: int = MOST_TOGETHER,
                  id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """What to remove from each document.

    The first table lists every document: ``id``, ``n_bytes``, ``sha256`` of its text, and ``copy``
    (its whole text is that of a document with a smaller id, and long enough to go).  The second
    lists the documents that lose only a part: ``id`` and ``spans``, the start and end bytes of
    removed passages, which may overlap.
    """
    source = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    facts = stored(source.select("id", F.octet_length("text").cast("long").alias("n_bytes"),
                                 F.sha2("text", 256).alias("sha256")), "passage-facts")
    source = _one_row_each(source, facts)
    firsts = stored(facts.where(F.col("n_bytes") >= length).groupBy("sha256")
                    .agg(F.min("id").alias("first"), F.max("id").alias("last"))
                    .where("first <> last").drop("last"), "passage-copies")
    copies = stored(facts.join(firsts, "sha256").where("id <> first").select("id").distinct(), "passage-copy-ids")
    facts = facts.join(copies.withColumn("copy", F.lit(True)), "id", "left").fillna(False, ["copy"])

    keys = stored(_repeated(_anchor_keys(source, length), most_together), "passage-anchors")
    keys = keys.join(copies, "id", "left_anti")
    per_document = keys.groupBy("id").agg(F.collect_list(F.when(~F.col("crowded"), F.col("key"))).alias("together"),
                                          F.collect_list(F.when(F.col("crowded"), F.col("key"))).alias("alone"))
    stretches = stored(_stretches(source.join(per_document, "id"), length), "passage-stretches")
    compared = stretches.where("key is not null")
    spans = (_spans(compared.where("not alone").select("key", "id", "start", "stretch"), length)
             .unionByName(_crowded_spans(compared.where("alone")))
             .unionByName(stretches.where("key is null").select("id", "start", "end")))
    return facts, stored(spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")),
                         "passage-spans")


def without_repeats(docs: DataFrame, length: int = 100, id_column: str = "doc_id",
                    text_column: str = "text", most_together: int = MOST_TOGETHER,
                    whole_characters: bool = False) -> DataFrame:
    """``docs`` with four more columns: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left).

    Texts count as UTF-8 bytes; null is empty.  Strings are judged on the input, not on what is left,
    and never cross documents.  Rows with a null id lose nothing.  Rows of one id must hold one text
    and are each returned.  An empty table gives an empty result.  Columns of ``docs`` with one of the
    four names are replaced.  A cut may split a character; with ``whole_characters``, what is left of it
    goes too.
    """
    new = ["n_bytes", "n_removed", "n_spans", "kept"]
    docs = docs.drop(*new)
    facts, spans = passage_spans(docs, length, most_together, id_column, text_column)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"),
                       F.encode(F.coalesce(text_column, F.lit("")), "utf-8").alias("data"))
    removed = facts.where("copy").select("id", F.lit(True).alias("copy")).distinct().join(spans, "id", "full")
    rows = rows.join(removed, "id", "left").select("row", "data", "copy", "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept, number = [], [], []
            for data, copy, spans in zip(*(batch.column(k) for k in (1, 2, 3)), strict=True):
                data = data.as_py()
                starts, ends = np.zeros(0, np.int64), np.zeros(0, np.int64)
                if copy.as_py():
                    starts, ends = np.array([0]), np.array([len(data)])
                elif spans.is_valid:
                    starts, ends = merged(*(spans.values.field(k).to_numpy() for k in (0, 1)))
                sizes.append(len(data))
                number.append(len(starts))
                left = zip([0, *ends], [*starts, len(data)], strict=True)
                kept.append(b"".join(whole(data, a, b) if whole_characters else data[a:b] for a, b in left))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array([n - len(k) for n, k in zip(sizes, kept, strict=True)], pa.int64()),
                 pa.array(number, pa.int64()), pa.array(kept, pa.binary())], names=["row", *new])

    schema = StructType([rows.schema["row"], *(StructField(c, LongType()) for c in new[:3]),
                         StructField("kept", BinaryType())])
    return rows.mapInArrow(remove, schema).select("row.*", *new)
