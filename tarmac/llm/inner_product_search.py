"""Exact top-k search by inner product with the threshold algorithm over sorted lists.

Vectors are dealt into shards.  A shard keeps, for every dimension, its
vectors sorted by that component.  A block of queries walks all lists at once,
from both ends, and scores the vectors met on the way in full.  The components
at the current depth bound the score of any vector not met yet.  A query is
done once that bound is under its k-th best score; the others walk on.  The
best of all shards are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_ROWS = 512
EXACT = 1 << 53


class SortedLists:
    """A shard's integer vectors with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.scored = 0

    def _scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Inner products as whole numbers; floats multiply faster and are exact while sums stay below 2**53."""
        own = self.vectors[rows]
        largest = float(np.abs(own).max(initial=0)) * float(np.abs(queries).max(initial=0)) * own.shape[1]
        kind = np.float64 if largest < EXACT else np.int64
        return (queries.astype(kind) @ own.T.astype(kind)).astype(np.int64)

    def search(self, queries: np.ndarray, k: int, left_out: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the ``k`` best vectors for each query, ties to smaller ids.

        Vectors whose id is that of the query in ``left_out`` take no part.
        """
        n, every = len(self.ids), np.arange(self.vectors.shape[1])
        empty = np.zeros(0, np.int64)
        best = [(empty, empty)] * len(queries)
        met, depth, open_ = np.zeros(n, bool), 0, np.arange(len(queries))
        while depth < n and len(open_):
            further = min(n, max(2 * depth, 4 * k, n // 64 + 1))
            if 2 * further >= n:
                further = n
            new = np.zeros(n, bool)
            new[self.order[depth:further]] = True
            new[self.order[n - further : n - depth]] = True
            new = np.flatnonzero(new & ~met)
            met[new], depth = True, further
            self.scored += len(new) * len(open_)
            scores = self._scores(queries[open_], new)
            least = np.full(len(open_), np.iinfo(np.int64).min)
            for i, query in enumerate(open_):
                own = scores[i]
                # The query's own row may be among the best; one more than k leaves room for it.
                spare = k + np.count_nonzero(self.ids == left_out[query])
                near = np.arange(len(own)) if len(own) <= spare else np.flatnonzero(
                    own >= np.partition(own, len(own) - spare)[len(own) - spare])
                near = near[self.ids[new[near]] != left_out[query]]
                rows = np.concatenate([best[query][0], new[near]])
                found = np.concatenate([best[query][1], own[near]])
                order = np.lexsort((rows, -found))[:k]
                best[query] = rows[order], found[order]
                if len(order) == k:
                    least[i] = found[order[-1]]
            if depth < n:
                low, high = self.vectors[self.order[depth], every], self.vectors[self.order[n - depth - 1], every]
                edge = np.maximum(queries[open_] * low, queries[open_] * high).sum(axis=1)
                # A vector not met yet may still tie with the k-th best and have a smaller id.
                open_ = open_[least <= edge]
        return [(self.ids[rows], scores) for rows, scores in best]


def top_k(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64, id_column: str = "vec_id",
          vector_column: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each row where ``queries`` holds.

    Components x count as ``floor(scale * x)``.  Returns ``query_id``, ``rank`` from 1, the id and
    the ``score``; ties go to smaller ids, and a query never finds rows of its own id.  Vectors that
    are null, hold a null or non-finite component, or have a null id take no part.  Vectors must
    share one length.  Rows of one id and vector count once.  An empty table gives an empty result.

    Every vector goes to one shard.  The queries then stream past each shard in blocks, so no task holds
    more than a shard and a block of queries.
    """
    value = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    rows = (vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & finite)
            .select(F.col(id_column).alias("id"), value.alias("vector"), queries.alias("asks")).distinct())
    shards = -(-rows.count() // shard_rows) or 1
    held = rows.select("id", "vector", F.lit(False).alias("asks"), F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"))
    asked = rows.where("asks").select("id", "vector", F.lit(True).alias("asks"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, lists = None, [], None
        for batch in batches:
            at, asks = batch.column(3).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(at) != 0) | np.diff(asks)) + 1
            for begin, end in zip([0, *edges], [*edges, len(batch)], strict=True):
                if begin == end:
                    continue
                if at[begin] != shard:
                    shard, parts, lists = at[begin], [], None
                own = batch.slice(begin, end - begin)
                ids = own.column(0).to_numpy()
                matrix = own.column(1).flatten().to_numpy().reshape(len(ids), -1)
                if not asks[begin]:
                    parts.append((ids, matrix))
                    continue
                if parts and lists is None:
                    lists = SortedLists(*(np.concatenate(c) for c in zip(*parts, strict=True)))
                for i in range(0, len(ids) if parts else 0, QUERY_ROWS):
                    block = ids[i : i + QUERY_ROWS]
                    found = lists.search(matrix[i : i + QUERY_ROWS], k, block)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(block, [len(f) for f, _ in found])),
                         *(pa.array(np.concatenate(c)) for c in zip(*found, strict=True))],
                        names=["query_id", "id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    best = (held.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks")
            .mapInArrow(search, f"query_id {kind}, id {kind}, score long"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
