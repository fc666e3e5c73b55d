"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots.  Slot i lies at the fractional part of i times the
golden ratio; cumulative target shares turn that point into a source.  Such
points fill the unit interval evenly at every length, so every stretch of the
mix holds its sources in nearly their target shares.  Each source's documents
are shuffled into one stream, cut into blocks of equal size, and the k-th slot
of a source takes its k-th block, starting over when the stream ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarmac.llm.storage import stored
from tarmac.llm.words import texts_of

WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 512
GOLDEN = (5**0.5 - 1) / 2
CHUNK_SLOTS = 1 << 20
SHUFFLE_PARTS = 4096


def with_sizes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               source_column: str = "source", row: Column | None = None) -> DataFrame:
    """The id, source and number of words (``size``) of each document; a null text has none.

    A number, ``row``, tells rows with equal or null ids apart.  It is made up here unless given.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                         F.col(text_column).alias("text"),
                         (F.monotonically_increasing_id() if row is None else row).alias("row"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(2)):
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(texts.first, len(texts)) for k in (0, 1, 3)),
                     pa.array(np.diff(texts.word_offsets).astype(np.int64))], names=["id", "source", "row", "size"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(count, f"id {kind}, source string, row long, size long")


def targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, most_repeats: int = 3) -> list[Fraction]:
    """Words each source gives to a mix as large as all sources together.

    Source i weighs ``weights[i % len(weights)]``.  No target passes ``most_repeats`` times its
    source's size; what is over goes to the other sources by weight.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    out = [Fraction(0)] * len(sizes)
    open_, left = set(range(len(sizes))), Fraction(sum(sizes))
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if weight[i] * unit > most_repeats * sizes[i]}
        for i in full or open_:
            out[i] = Fraction(most_repeats * sizes[i]) if full else weight[i] * unit
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def _ranked_slots(shares: np.ndarray, slots: int, spark) -> DataFrame:
    """(slot, source number, rank among the source's slots) for each slot of the mix.

    Slots are made in chunks.  A first pass counts each chunk's slots per source, and running
    sums of these small counts tell where each chunk's ranks begin.
    """
    edges = np.cumsum(shares)[:-1]

    def sources_of(chunk: int) -> tuple[np.ndarray, np.ndarray]:
        slot = np.arange(chunk * CHUNK_SLOTS, min(slots, (chunk + 1) * CHUNK_SLOTS))
        return slot, np.searchsorted(edges, (slot + 1) * GOLDEN % 1.0, side="right")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.column(0).to_pylist():
                number = np.bincount(sources_of(chunk)[1], minlength=len(shares))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(shares), chunk)), pa.array(np.arange(len(shares))),
                     pa.array(number)], names=["chunk", "number", "slots"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, before in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                slot, number = sources_of(chunk)
                begin = np.zeros(len(shares), np.int64)
                for row in before:
                    begin[row["number"]] = row["before"]
                order = np.argsort(number, kind="stable")
                first = np.searchsorted(number[order], np.arange(len(shares)))
                ranks = np.empty(len(slot), np.int64)
                ranks[order] = np.arange(len(slot)) - first[number[order]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slot), pa.array(number), pa.array(ranks + begin[number])],
                    names=["slot", "number", "rank"])

    chunks = spark.range(-(-slots // CHUNK_SLOTS))
    earlier = Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return (chunks.mapInArrow(count, "chunk long, number long, slots long")
            .withColumn("before", F.coalesce(F.sum("slots").over(earlier), F.lit(0)))
            .groupBy("chunk").agg(F.collect_list(F.struct("number", "before")))
            .mapInArrow(rank, "slot long, number long, rank long"))


def mixed_pieces(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = 3,
                 block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The schedule of a mix of the documents in ``sizes`` (see ``with_sizes``), and its sources.

    The first table has a row per slot and document in it: ``slot``, ``source``, ``id``, ``row``, ``lap``
    (how often the source had been used up before), and the words taken, ``start`` and ``length``
    in the document.  The second has ``source``, ``source_size`` and ``target``.  Sources are
    ordered by code point, null last.  Each source gives its target rounded down, in whole words.
    Each row is a document of its own, also where ids are equal or null.

    The driver receives one row per source.  The stream positions of a source's documents come from
    sums over parts of its shuffled order, so a source that holds most rows is worked on by many tasks.
    """
    spark = sizes.sparkSession
    found = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    total = [int(r["size"]) for r in found]
    wanted = targets(total, weights, most_repeats)
    blocks = [max(1, round(n / block_words)) for n in total]
    sources = spark.createDataFrame(
        [(i, r["source"], n, float(t), int(t), b, n // b, n % b)
         for i, (r, n, t, b) in enumerate(zip(found, total, wanted, blocks, strict=True))],
        "number long, source string, source_size long, target double, words long, blocks long, "
        "block_size long, longer long")

    position = F.when(F.col("id").isNull(), F.xxhash64("row", F.lit(17))).otherwise(F.xxhash64("id", F.lit(17)))
    part = F.pmod(position, F.lit(SHUFFLE_PARTS))
    streamed = (sizes.where("size > 0").join(sources, sizes["source"].eqNullSafe(sources["source"]))
                .select("id", "row", "number", "size", "source_size", "block_size", "longer",
                        position.alias("position"), part.alias("part")))
    inside = Window.partitionBy("number", "part").orderBy("position", "id", "row")
    before = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (streamed.groupBy("number", "part").agg(F.sum("size").alias("n"))
             .select("number", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    placed = (streamed.withColumn("end", F.sum("size").over(inside)).join(parts, ["number", "part"])
              .withColumn("end", F.col("end") + F.col("base")).withColumn("begin", F.col("end") - F.col("size")))

    # The first ``longer`` blocks of a stream hold one word more than the others.
    def edge(block: str) -> Column:
        return F.expr(f"({block}) * block_size + least({block}, longer)")

    def block_of(word: str) -> str:
        return (f"if({word} < longer * (block_size + 1), ({word}) div (block_size + 1), "
                f"({word} - longer) div greatest(block_size, 1))")

    cut = placed.withColumn("block", F.explode(F.expr(f"sequence({block_of('begin')}, {block_of('end - 1')})")))

    slots = sum(wanted) // block_words + 1 if sum(total) else 0
    shares = np.array([float(t / sum(wanted)) for t in wanted]) if slots else np.zeros(0)
    schedule = (_ranked_slots(shares, int(slots), spark) if slots else
                spark.createDataFrame([], "slot long, number long, rank long"))
    # Sources whose slots end short of their target get the missing ones at the end of the mix.
    given = schedule.groupBy("number").agg(F.count("*").alias("given"))
    closing = (sources.join(given, "number", "left")
               .select("number", F.explode(F.expr(
                   "sequence(coalesce(given, 0), greatest(coalesce(given, 0), "
                   "if(source_size = 0, 0, words div block_size + 1)))")).alias("rank"))
               .select((F.lit(int(slots)) + F.col("rank")).alias("slot"), "number", "rank"))
    ranked = (schedule.unionByName(closing)
              .join(sources.select("number", "source", "words", F.col("blocks").alias("n")), "number")
              .select("slot", "number", "source", "words", F.expr("rank div n").alias("lap"),
                      F.expr("rank % n").alias("block")))
    first, last = F.greatest("begin", edge("block")), F.least("end", edge("block + 1"))
    last = F.least(last, F.expr("words - lap * source_size"))
    pieces = (cut.join(ranked, ["number", "block"])
              .select("slot", "source", "id", "row", "lap", (first - F.col("begin")).alias("start"),
                      (last - first).alias("length")).where("length > 0"))
    return pieces, sources.select("source", "source_size", "target")


def mixed_words(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = 3,
                id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """Per document: its ``size``, ``source_size``, the source's ``target``, ``taken`` and ``first_slot``.

    ``taken`` counts the words that the mix takes from the document, repeats included: 0 for
    documents left out, at most ``most_repeats`` times its size.  Null and empty texts have size 0.
    ``first_slot`` tells where in the mix the document first comes, null if nowhere: read in this order, the
    documents hold the sources in nearly their target shares all along.
    Rows with the same id and source are listed as one document.  Reruns agree.  An empty table gives
    an empty result.
    """
    sizes = stored(with_sizes(docs, id_column, text_column, source_column), "mix-sizes")
    pieces, sources = mixed_pieces(sizes, weights, most_repeats)
    none = F.lit(0).cast("long")
    both = (sizes.select("id", "source", "size", none.alias("taken"), F.lit(None).cast("long").alias("slot"))
            .unionByName(pieces.select("id", "source", none.alias("size"), F.col("length").alias("taken"), "slot")))
    summed = both.groupBy("id", "source").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"),
                                              F.min("slot").alias("first_slot"))
    return (summed.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
            .select(F.col("id").alias(id_column), F.col("source").alias(source_column), "size",
                    "source_size", "target", "taken", "first_slot"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = 3,
                    id_column: str = "doc_id", text_column: str = "text",
                    source_column: str = "source") -> DataFrame:
    """The documents of a mix, with the columns of ``docs``: one row for each time a document is used.

    Where the mix takes only some words of a document, its text is cut to these.  Documents without
    words, or that the mix leaves out, don't appear.  Ids may repeat or be null.  Documents are dealt to
    partitions by chance and follow the schedule within each, so every partition is a mix of its own.
    """
    # Stored, so that a row has the same number each time it is read.
    rows = stored(docs.select(F.struct("*").alias("own"), F.monotonically_increasing_id().alias("row")), "mix-rows")
    sizes = stored(with_sizes(rows, *(f"own.{c}" for c in (id_column, text_column, source_column)), F.col("row")),
                   "mix-sizes")
    pieces, _ = mixed_pieces(sizes, weights, most_repeats)
    uses = (pieces.groupBy("row", "lap")
            .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("end"),
                 F.min("slot").alias("slot")))
    used = rows.join(uses, "row").sortWithinPartitions("slot").select(
        F.col("own").dropFields(f"`{text_column}`").alias("row"), F.col(f"own.{text_column}").alias("text"),
        "start", "end")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, last = (batch.column(k).to_numpy() for k in (2, 3))
            for texts in texts_of(batch.column(1)):
                (starts, ends), words = texts.word_spans, texts.word_offsets
                out = []
                for i in range(len(texts)):
                    a, b = words[i] + first[texts.first + i], words[i] + last[texts.first + i]
                    begin = texts.offsets[i] if a == words[i] else starts[a]
                    end = texts.offsets[i + 1] if b == words[i + 1] else ends[b - 1]
                    out.append(texts.data[begin:end].tobytes().decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(out, pa.string())], names=["row", "text"])

    schema = StructType([used.schema["row"], StructField("text", StringType())])
    return used.mapInArrow(cut, schema).select(
        *(F.col("text").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in docs.columns))
