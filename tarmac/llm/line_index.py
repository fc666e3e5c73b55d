"""Incremental removal of lines that many documents share, with a way back.

The index counts exactly in how many documents each line occurs.  Lines are
spread over shards by their hash, and every shard keeps a cuckoo filter of its
common lines.  Documents can be added and deleted at any time: counts go up or
down, and only lines that become common, or stop being so, enter or leave the
filters.  After a deletion the index is as if the document had never been there.

Removing lines asks the filters, which are small enough to send to every task, and
so reads the documents once and moves none of them.  A filter can take a rare line
for a common one; these few lines are looked up in the exact counts beforehand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

SPACES = b" \t\n\x0b\x0c\r"
SLOTS, FULL, KICKS = 4, 0.9, 500
MOST_BROADCAST = 256 << 20


def line_keys(text: bytes) -> list[bytes]:
    """A 16-byte hash of each line, without the white space around it and with A-Z in lower case; b'' if empty."""
    lines = [line.strip(SPACES) for line in text.lower().split(b"\n")]
    return [hashlib.blake2b(line, digest_size=16).digest() if line else b"" for line in lines]


class CuckooFilter:
    """A set of 16-byte hashes that answers "surely not" or "probably", and can forget.

    Each hash has a 32-bit fingerprint and two buckets of ``SLOTS`` places; either bucket follows from the
    other one and the fingerprint, so fingerprints can move without their hashes.
    """

    def __init__(self, table: np.ndarray) -> None:
        self.table = table

    @classmethod
    def sized(cls, items: int) -> CuckooFilter:
        """An empty filter that holds ``items`` hashes with room to spare."""
        buckets = 1 << max(1, int(items / SLOTS / FULL)).bit_length()
        return cls(np.zeros((buckets, SLOTS), np.uint32))

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint, first and second bucket of hashes given as rows of two 64-bit numbers."""
        prints = (hashes[:, 0] >> np.uint64(32)).astype(np.uint32)
        prints[prints == 0] = 1  # 0 marks a free place
        first = hashes[:, 1] & np.uint64(len(self.table) - 1)
        return prints, first.astype(np.int64), self.other(first.astype(np.int64), prints)

    def other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        spread = prints.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)
        return bucket ^ (spread & np.uint64(len(self.table) - 1)).astype(np.int64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        prints, first, second = self.places(hashes)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Add hashes; False if one found no place, after which the filter must be built anew and larger."""
        rng = np.random.default_rng(0)
        for mark, *buckets in zip(*self.places(hashes), strict=True):
            for bucket in buckets:
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = mark
                    break
            else:
                for _ in range(KICKS):
                    slot = rng.integers(SLOTS)
                    mark, self.table[bucket, slot] = self.table[bucket, slot], mark
                    bucket = self.other(np.array([bucket]), np.array([mark]))[0]
                    free = np.flatnonzero(self.table[bucket] == 0)
                    if len(free):
                        self.table[bucket, free[0]] = mark
                        break
                else:
                    return False
        return True

    def delete(self, hashes: np.ndarray) -> None:
        """Remove hashes that were inserted before."""
        for mark, *buckets in zip(*self.places(hashes), strict=True):
            for bucket in buckets:
                own = np.flatnonzero(self.table[bucket] == mark)
                if len(own):
                    self.table[bucket, own[0]] = 0
                    break


def _numbers(hashes: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), "<u8").reshape(-1, 2)


class Filters:
    """The filters of all shards."""

    def __init__(self, tables: dict[int, bytes], shards: int) -> None:
        self.shards = shards
        self.filters = {s: CuckooFilter(np.frombuffer(t, np.uint32).reshape(-1, SLOTS)) for s, t in tables.items()}

    def holds(self, lines: list[bytes]) -> np.ndarray:
        """Which lines are probably common; empty ones never are."""
        out = np.zeros(len(lines), bool)
        filled = np.flatnonzero([len(line) > 0 for line in lines])
        hashes = _numbers(lines)
        shard = hashes.view(">u2").reshape(-1, 8)[:, 0] % self.shards
        order = np.argsort(shard, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
            if len(part) and int(shard[part[0]]) in self.filters:
                out[filled[part]] = self.filters[int(shard[part[0]])].holds(hashes[part])
        return out


def _cut(ids: pa.Array, texts: list[bytes], lines: list[list[bytes]], common: np.ndarray) -> pa.RecordBatch:
    """The texts without their common lines; ``common`` has a flag for each line of all texts."""
    kept, dropped, at = [], [], 0
    for text, own in zip(texts, lines, strict=True):
        gone = common[at : at + len(own)]
        at += len(own)
        if gone.any():
            text = b"\n".join(line for line, g in zip(text.split(b"\n"), gone, strict=True) if not g)
        kept.append(text)
        dropped.append(int(gone.sum()))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(kept, pa.binary()).cast(pa.string()), pa.array([len(own) for own in lines]), pa.array(dropped)],
        names=["id", "kept", "n_lines", "n_dropped"])


def _parts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Small parts of the batches with the UTF-8 texts of a column; a null text is empty."""
    for batch in batches:
        for at in range(0, len(batch), 512):
            part = batch.slice(at, 512)
            yield part, part.column(column).fill_null("").cast(pa.binary()).to_pylist()


def _documents_per_line(docs: DataFrame) -> DataFrame:
    """(line, documents): in how many rows of ``docs`` (text) each line occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _parts(batches, 0):
            lines = [line for text in texts for line in set(line_keys(text)) if line]
            found = pa.array(lines, pa.binary()).value_counts()
            yield pa.RecordBatch.from_arrays(found.flatten(), names=["line", "documents"])

    return (docs.select("text").mapInArrow(count, "line binary, documents long")
            .groupBy("line").agg(F.sum("documents").alias("documents")))


@dataclass(frozen=True)
class LineIndex:
    """Exact counts of documents per line, and a cuckoo filter of the common lines of each shard.

    ``counts`` has the columns shard, line and documents, ``filters`` shard and table.  An index never
    changes: ``add`` and ``delete`` store a new one in the cluster's shared folder and return it.
    A line is common if at least ``least`` documents hold it.
    """

    counts: DataFrame
    filters: DataFrame
    least: int
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, least: int = 10, shards: int = 64) -> LineIndex:
        return cls(spark.createDataFrame([], "shard int, line binary, documents long"),
                   spark.createDataFrame([], "shard int, table binary"), least, shards)

    def add(self, docs: DataFrame, text_column: str = "text") -> LineIndex:
        """The index after the rows of ``docs`` came in.  Equal rows count one by one, null texts have no lines."""
        return self._changed(docs, text_column, 1)

    def delete(self, docs: DataFrame, text_column: str = "text") -> LineIndex:
        """The index after the rows of ``docs``, which were added before, left."""
        return self._changed(docs, text_column, -1)

    def _shard(self) -> Column:
        first_bytes = F.conv(F.hex(F.substring("line", 1, 2)), 16, 10).cast("int")
        return (first_bytes % self.shards).alias("shard")

    def _changed(self, docs: DataFrame, text_column: str, sign: int) -> LineIndex:
        change = _documents_per_line(docs.select(F.col(text_column).alias("text")))
        none = F.lit(0).cast("long")
        merged = stored(
            self.counts.select("line", F.col("documents").alias("before"), none.alias("change"))
            .unionByName(change.select("line", none.alias("before"), (sign * F.col("documents")).alias("change")))
            .groupBy("line").agg(F.sum("before").alias("before"), F.sum(F.col("before") + F.col("change")).alias("documents"))
            .select(self._shard(), "line", "before", "documents").where("documents != 0 or before != 0"), "line-counts")
        least = self.least

        def refilter(key: tuple, old: pa.Table, lines: pa.Table) -> pa.Table:
            before, after = (lines[c].to_numpy() >= least for c in ("before", "documents"))
            hashes = _numbers(lines["line"].to_pylist())
            held = old["table"][0].as_py() if len(old) else b""
            table = CuckooFilter(np.frombuffer(held, np.uint32).reshape(-1, SLOTS).copy())
            total, fits = int(after.sum()), False
            if held and total <= FULL * table.table.size:
                table.delete(hashes[before & ~after])
                fits = table.insert(hashes[after & ~before])
            size = total
            while not fits:
                table, size = CuckooFilter.sized(size), 2 * size + 1
                fits = table.insert(hashes[after])
            return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "table": [table.table.tobytes()]})

        common = merged.where(f"before >= {least} or documents >= {least}")
        filters = stored(self.filters.groupBy("shard").cogroup(common.groupBy("shard"))
                         .applyInArrow(refilter, "shard int, table binary"), "line-filters")
        return LineIndex(merged.where("documents != 0").select("shard", "line", "documents"), filters, least, self.shards)

    def without_common_lines(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             most_broadcast: int = MOST_BROADCAST) -> DataFrame:
        """One row per document with its id, the text ``kept``, and ``n_lines`` and ``n_dropped``.

        Every line that is common loses its place in every document; lines of nothing but white space stay.
        A null or empty text is one empty line.  Repeated rows are each treated alike.  An empty table gives
        an empty result.  Filters of more than ``most_broadcast`` bytes are not sent to the tasks: the common
        lines are then found by a join.
        """
        source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        size = self.filters.agg(F.sum(F.octet_length("table"))).first()[0] or 0
        cut = self._by_filters(source) if size <= most_broadcast else self._by_join(source)
        return cut.withColumnRenamed("id", id_column)

    def _by_filters(self, docs: DataFrame) -> DataFrame:
        context, shards = docs.sparkSession.sparkContext, self.shards
        tables = context.broadcast({r["shard"]: bytes(r["table"]) for r in self.filters.collect()})

        def mistaken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = Filters(tables.value, shards)
            for batch in batches:
                yield batch.filter(pa.array(filters.holds(batch.column(0).to_pylist())))

        # A rare line passes a filter with a chance of about two in a billion, so these are few in any corpus.
        rare = self.counts.where(F.col("documents") < self.least).select("line").mapInArrow(mistaken, "line binary")
        never = context.broadcast({bytes(r["line"]) for r in rare.collect()})

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = Filters(tables.value, shards)
            for part, texts in _parts(batches, 1):
                lines = [line_keys(text) for text in texts]
                every = [line for own in lines for line in own]
                common = filters.holds(every)
                for i in np.flatnonzero(common):
                    common[i] = every[i] not in never.value
                yield _cut(part.column(0), texts, lines, common)

        return docs.mapInArrow(cut, _cut_schema(docs))

    def _by_join(self, docs: DataFrame) -> DataFrame:
        hashed = docs.withColumn("text_hash", F.sha2("text", 256))

        def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, texts in _parts(batches, 1):
                lines = [list(set(line_keys(text)) - {b""}) for text in texts]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lines, pa.list_(pa.binary()))],
                                                 names=["text_hash", "lines"])

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, texts in _parts(batches, 1):
                lines = [line_keys(text) for text in texts]
                found = [set(common or ()) for common in part.column(2).to_pylist()]
                yield _cut(part.column(0), texts, lines, np.array(
                    [line in common for own, common in zip(lines, found, strict=True) for line in own], bool))

        lines = (hashed.select("text_hash", "text").mapInArrow(spread, "text_hash string, lines array<binary>")
                 .select("text_hash", F.explode("lines").alias("line")))
        common = self.counts.where(F.col("documents") >= self.least).select("line")
        found = lines.join(common, "line").groupBy("text_hash").agg(F.collect_set("line").alias("common"))
        return (hashed.join(found, "text_hash", "left").select("id", "text", "common")
                .mapInArrow(cut, _cut_schema(docs)))


def _cut_schema(docs: DataFrame) -> str:
    return f"id {docs.schema['id'].dataType.simpleString()}, kept string, n_lines long, n_dropped long"
