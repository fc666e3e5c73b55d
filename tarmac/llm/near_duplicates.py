"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Two documents are linked when their sets of five-word shingles overlap by at
least 75% of their union.  Bands of each document's MinHash signature propose
candidates.  A candidate pair's signatures are compared batch by batch; after
each batch, the posterior distribution of the pair's similarity tells whether
it can still reach the threshold, and pairs for which that is less likely than
a chosen miss probability are dropped.  Survivors are verified on full sets.

Groups of copies never turn into all their pairs.  Documents with equal sets
are one class from the start.  Inside a group, links are followed from document
to document, and whatever has been reached is not compared again: a group gives
at most one link per member, which is all that its components need.

Different documents can share a band by the million, when they have a common
passage.  Such a crowded band gives way to groups of documents that agree on one
of their rarest hashes.  Each document is in so many of these groups that any two
with enough equal hashes for the threshold still meet.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.components import components
from tarmac.llm.storage import stored
from tarmac.llm.words import mix, texts_of

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 4
BATCH_HASHES = 16
BLOCK_ROWS = 1024
BROADCAST_ROWS = 1_000_000
CROWD = 8 * BLOCK_ROWS


@lru_cache(maxsize=1)
def _permutations(n: int) -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * n + 1, dtype=np.uint64))
    return (seeds[:n] >> np.uint64(32)).astype(np.uint32) | np.uint32(1), seeds[n:].astype(np.uint32)


def signature(shingles: np.ndarray, hashes: int = BANDS * ROWS) -> np.ndarray:
    """The least value of each of ``hashes`` random orders of 32 bits over a set of shingle hashes."""
    factor, shift = _permutations(hashes)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(hashes, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 512):
        np.minimum(out, (values[at : at + 512, None] * factor + shift).min(axis=0), out=out)
    return out


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z in lower case.

    A text of fewer than ``size`` words has one shingle, its whole sequence of words.
    """
    for texts in texts_of(column):
        texts = texts.lower()
        hashes, at = texts.windows(size)
        cuts = np.searchsorted(at, texts.word_offsets)
        for i, (a, b) in enumerate(zip(texts.word_offsets[:-1], texts.word_offsets[1:], strict=True)):
            if 0 < b - a < size:
                whole = np.uint64(b - a)
                for word in texts.word_hashes[a:b]:
                    whole = mix(np.array([whole ^ word]))[0]
                yield np.array([whole])
            else:
                yield np.unique(hashes[cuts[i] : cuts[i + 1]])


def _least_matches(threshold: float, miss: float, hashes: int, chance: float) -> list[tuple[int, int]]:
    """After how many hashes a pair needs how many equal ones to stay a candidate.

    With m equal hashes out of n and no prior preference, the similarity follows a Beta distribution
    with parameters m + 1 and n - m + 1.  A pair is dropped once the probability that it reaches
    ``threshold`` is under ``miss``.  ``chance`` is how often shortened hashes agree by accident.
    """
    level = threshold + (1 - threshold) * chance
    out = []
    for n in range(BATCH_HASHES, hashes + 1, BATCH_HASHES):
        # P(Beta(m + 1, n - m + 1) >= level) = P(Binomial(n + 1, level) <= m)
        below, m = 0.0, -1
        while below < miss and m < n:
            m += 1
            below += math.comb(n + 1, m) * level**m * (1 - level) ** (n + 1 - m)
        out.append((n, m))
    return out


def forest(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join what is connected among ``size`` members, without a cycle.

    ``near(i, rest)`` gives the members of ``rest`` that are linked with member i.
    """
    rest, reached, links = np.arange(size), [], []
    while len(rest):
        if reached:
            i = reached.pop()
            found = near(i, rest)
            if len(found):
                links += [(i, j) for j in found.tolist()]
                reached += found.tolist()
                rest = np.setdiff1d(rest, found, assume_unique=True)
        else:
            reached.append(int(rest[0]))
            rest = rest[1:]
    return links


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per document: id, shingle count, a 128-bit fingerprint of the set, and its signature."""
    kind = docs.schema["id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for found in shingle_sets(batch.column(1), size):
                print_ = mix(found).sum(), mix(found * np.uint64(3) + np.uint64(1)).sum()
                rows.append((len(found), np.array(print_, np.uint64).tobytes(), signature(found).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c) for c in zip(*rows, strict=True))] if rows else
                [batch.column(0), pa.array([], pa.int64()), pa.array([], pa.binary()), pa.array([], pa.binary())],
                names=["id", "n", "print", "signature"])

    return docs.mapInArrow(sketch, f"id {kind}, n long, print binary, signature binary")


def _bands(sketches: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(group, id) for every band of every signature; documents that agree on a band share its group."""
    kind = sketches.schema["id"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            matrix = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).astype(np.uint64)
            matrix = matrix.reshape(len(batch), bands, rows)
            buckets = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(batch), bands)).copy()
            for row in range(rows):
                buckets = mix(buckets ^ (matrix[:, :, row] << np.uint64(8)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets.ravel().view(np.int64)),
                 batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), bands)))],
                names=["group", "id"])

    return sketches.select("id", "signature").mapInArrow(split, f"group long, id {kind}")


def _rarest(signatures: DataFrame, least: int) -> DataFrame:
    """(group, id) for the rarest hashes of each signature; any two with ``least`` equal hashes share a group.

    All hashes have one order, those of few documents first.  Of ``least`` hashes that two signatures have in
    common, the first has at least ``least - 1`` others behind it in both, so only the hashes up to there count.
    """
    hashes = stored(_bands(signatures, BANDS * ROWS, 1), "near-hashes")
    common = stored(hashes.groupBy("group").agg(F.count("*").alias("members")).where(F.col("members") > BLOCK_ROWS),
                    "near-common-hashes")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.coalesce("members", F.lit(0)), "group"))
    return (hashes.join(common, "group", "left").withColumn("place", place)
            .where(F.col("place") <= BANDS * ROWS - least + 1).select("group", "id"))


def _groups_with_sizes(bands: DataFrame, signatures: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """The groups' rows that are to be compared, and the number of ``members`` of each group of two or more.

    Bands of over ``CROWD`` members are crowded.  Their documents meet in groups by their rarest hashes instead,
    where two with ``least`` equal hashes never miss each other.
    """
    def sizes(rows: DataFrame) -> DataFrame:
        return stored(rows.groupBy("group").agg(F.count("*").alias("members")).where("members > 1"), "near-buckets")

    buckets = sizes(bands)
    crowded = buckets.where(F.col("members") > CROWD).select("group")
    if crowded.isEmpty():
        return bands, buckets
    inside = stored(bands.join(crowded, "group").select("id").distinct(), "near-crowds")
    regrouped = stored(_rarest(signatures.join(inside, "id"), least), "near-regrouped")
    return (bands.join(crowded, "group", "left_anti").unionByName(regrouped),
            buckets.where(F.col("members") <= CROWD).unionByName(sizes(regrouped)))


def _short(signatures: DataFrame) -> DataFrame:
    """One byte of each hash of a signature is enough to compare batches."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = [np.frombuffer(s, np.uint8)[::4].tobytes() for s in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(short, pa.binary())],
                                             names=["id", "value"])

    kind = signatures.schema["id"].dataType.simpleString()
    return signatures.select("id", "signature").mapInArrow(shorten, f"id {kind}, value binary")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Ids and values of each group, from sorted rows (group, x, y, id, value)."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch.column(k).to_numpy() for k in range(3)])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            key = tuple(keys[:, a].tolist())
            if held and key != last:
                yield _joined(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> tuple[pa.Array, list[bytes]]:
    ids = parts[0].column(3) if len(parts) == 1 else pa.concat_arrays([p.column(3) for p in parts])
    return ids, [v for p in parts for v in p.column(4).to_pylist()]


def _linked(members: DataFrame, sizes: DataFrame, near: Callable[[list[bytes]], Callable]) -> DataFrame:
    """Links (a, b) that connect what ``near`` links inside each group.

    ``members`` has ``group``, ``id`` and ``value``, ``sizes`` the number of ``members`` of each group.
    A large group is cut into blocks and every two of them are compared in a task of their own.
    """
    spark, kind = members.sparkSession, members.schema["id"].dataType.simpleString()
    blocks = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (members.join(sizes.select("group", blocks.alias("blocks")), "group").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("group", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "id", "value"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right, held = [], [], 0
        for ids, values in _groups(batches):
            links = forest(len(values), near(values))
            if links:
                a, b = zip(*links, strict=True)
                left.append(ids.take(pa.array(a)))
                right.append(ids.take(pa.array(b)))
                held += len(links)
            if held > 50_000:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(left), pa.concat_arrays(right)], names=["a", "b"])
                left, right, held = [], [], 0
        if left:
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(left), pa.concat_arrays(right)], names=["a", "b"])

    # A fixed number of partitions: the work grows with the groups, not with the bytes that Spark sees.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (dealt.repartition(tasks, "group", "x", "y").sortWithinPartitions("group", "x", "y")
            .mapInArrow(link, f"a {kind}, b {kind}"))


def plausible(steps: list[tuple[int, int]]) -> Callable[[list[bytes]], Callable]:
    """Links members whose signatures don't rule out the threshold, compared batch by batch."""

    def prepare(values: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
        matrix = np.frombuffer(b"".join(values), np.uint8).reshape(len(values), -1)
        parts = [np.ascontiguousarray(matrix[:, n - BATCH_HASHES : n]) for n, _ in steps]

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            equal = np.zeros(len(rest), np.int64)
            for part, (_, least) in zip(parts, steps, strict=True):
                equal = equal + (part[rest] == part[i]).sum(axis=1)
                alive = equal >= least
                rest, equal = rest[alive], equal[alive]
                if not len(rest):
                    break
            return rest

        return near

    return prepare


def overlapping(percent: int) -> Callable[[list[bytes]], Callable]:
    """Links members whose full shingle sets overlap enough."""

    def prepare(values: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = np.array([len(v) // 8 for v in values])
        found, number = np.unique(np.frombuffer(b"".join(values), np.uint64), return_inverse=True)
        begin = np.cumsum(sizes) - sizes
        mine = np.zeros(len(found) + 1, np.int64)

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            own = number[begin[i] : begin[i] + sizes[i]]
            mine[own] = 1
            if 2 * len(rest) > len(sizes):
                common = np.add.reduceat(mine[number], begin)[rest]
            else:
                common = np.array([mine[number[begin[j] : begin[j] + sizes[j]]].sum() for j in rest.tolist()])
            mine[own] = 0
            return rest[100 * common >= percent * (sizes[i] + sizes[rest] - common)]

        return near

    return prepare


def _sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(id, group, value) with the full shingle set of each document in ``wanted`` (``id``, ``group``).

    Up to ``BROADCAST_ROWS`` wanted ids are sent to where the texts are; more are joined by a shuffle.
    """
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    chosen = docs.join(wanted, "id").select("id", "group", "text")
    kind, group = (chosen.schema[c].dataType.simpleString() for c in ("id", "group"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for s in shingle_sets(batch.column(2), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                                             names=["id", "group", "value"])

    return chosen.mapInArrow(collect, f"id {kind}, group {group}, value binary")


def near_duplicates(docs: DataFrame, percent: int = 75, shingle_words: int = SHINGLE_WORDS,
                    miss: float = 1e-4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id``, and ``kept`` for one of each component.

    Documents are linked when 100 times the size of their shingle sets' intersection is at least
    ``percent`` times that of their union.  ``component_id`` is the smallest id reachable over links.
    Null and empty texts have no shingles and are linked with nothing.  Rows with a null id are left
    out.  Rows of one id must hold one text and are each returned.  An empty table gives an empty result.

    At a similarity of 75%, 32 bands of 4 hashes miss a pair about 5 times in a million, and ``miss`` bounds
    what pruning may add.
    """
    docs = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"),
                                                           F.col(text_column).alias("text"))
    steps = _least_matches(percent / 100, miss, BANDS * ROWS, 1 / 256)
    sketches = stored(_sketches(docs, shingle_words), "near-sketches")
    # One class per distinct set, led by its smallest id.
    classes = stored(sketches.where("n > 0").groupBy("print", "n")
                     .agg(F.min(F.struct("id", "signature")).alias("first"))
                     .select("print", "n", "first.id", "first.signature"), "near-classes")
    bands = stored(_bands(classes), "near-bands")
    # Whole hashes hardly ever agree by accident.
    least = _least_matches(percent / 100, miss, BANDS * ROWS, 0)[-1][1]
    bands, buckets = _groups_with_sizes(bands, classes, least)
    members = bands.join(buckets.select("group"), "group").join(_short(classes), "id")
    candidates = components(_linked(members, buckets, plausible(steps)))

    # Each cluster of candidates is verified on full sets, under a number that any type of id has.
    clusters = stored(candidates.select(F.col("node").alias("id"), F.xxhash64("component").alias("group")),
                      "near-clusters")
    sizes = stored(clusters.groupBy("group").agg(F.count("*").alias("members")), "near-cluster-sizes")
    labels = components(_linked(_sets(docs, clusters, shingle_words), sizes, overlapping(percent)))

    labelled = stored(classes.select("print", "n", F.col("id").alias("class"))
                      .join(labels, F.col("class") == F.col("node"), "left")
                      .select("print", "n", F.coalesce("component", "class").alias("component")), "near-labels")
    return (sketches.select("id", "n", "print").join(labelled, ["print", "n"], "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))
