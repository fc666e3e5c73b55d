"""A quality classifier that adds up lookup tables: a generalised additive model with pairs.

Boosting visits the features in turn, round after round.  Each visit fits a
tree of a few leaves to one feature's bins and adds a small step to that
feature's table, so the finished model is one table per feature, plus one
for each chosen pair of features.  Scoring a text finds its bins and adds
the table entries: every point of a score can be read off a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text_statistics import COUNTS, RATIOS, statistics, with_statistics
from tarmac.llm.words import texts_of


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row per document: the ratios of its counts, and its length in words on a log scale."""
    columns = [counts[a] / np.maximum(counts[b], 1) for a, b in RATIOS.values()]
    return np.stack([*columns, np.log1p(counts["n_words"])], axis=1)


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``log_odds`` adds one entry per feature and per pair."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    coarse: int = 8

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)], 1)

    def coarse_bins(self, bins: np.ndarray) -> np.ndarray:
        return bins * self.coarse // np.array([len(t) for t in self.tables])

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        bins = self.bins(x)
        out = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            out += table[bins[:, j]]
        wide = self.coarse_bins(bins)
        for (a, b), table in self.pairs.items():
            out += table[wide[:, a], wide[:, b]]
        return out

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x), -500, 500)))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _stump(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """The best cut of a row of bins in two, by the gradients and curvatures summed in each."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if not len(left_g):
        return 0.0, 0
    gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
    cut = int(np.argmax(gains))
    return float(gains[cut]), cut + 1


def _tree(g: np.ndarray, h: np.ndarray, leaves: int) -> np.ndarray:
    """Leaf values for each bin, from a tree of at most ``leaves`` leaves grown best cut first."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        cuts = [(*_stump(g[a:b], h[a:b]), a, b) for a, b in parts]
        gain, cut, a, b = max(cuts)
        if gain <= 1e-9:
            break
        parts.remove((a, b))
        parts += [(a, a + cut), (a + cut, b)]
    out = np.zeros(len(g))
    for a, b in parts:
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + 1.0)
    return out


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cross-shaped cut of a pair's bins in four, its gain, and the value of each bin."""
    sums = [np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (g, h)]
    best, out = 0.0, np.zeros_like(g)
    for i in range(1, len(g)):
        for j in range(1, g.shape[1]):
            parts = [(slice(None, i), slice(None, j)), (slice(None, i), slice(j, None)),
                     (slice(i, None), slice(None, j)), (slice(i, None), slice(j, None))]
            corner = [(s[i, j], s[i, -1] - s[i, j], s[-1, j] - s[i, j],
                       s[-1, -1] - s[i, -1] - s[-1, j] + s[i, j]) for s in sums]
            gain = sum(_gain(a, b) for a, b in zip(*corner, strict=True))
            if gain > best:
                best = gain
                for part, a, b in zip(parts, *corner, strict=True):
                    out[part] = a / (b + 1.0)
    return best, out


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, step: float = 0.1, leaves: int = 3,
        most_bins: int = 32, most_pairs: int = 6) -> AdditiveModel:
    """Boost feature tables in turn, then tables for the ``most_pairs`` pairs that explain most of the rest."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, most_bins + 1)[1:-1])) if len(c) else np.zeros(0)
             for c in x.T]
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(y)) < 2:
        return model
    bins = model.bins(x)
    wide = model.coarse_bins(bins)
    odds = np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            g, h = slopes()
            change = step * _tree(np.bincount(bins[:, j], g, len(table)),
                                  np.bincount(bins[:, j], h, len(table)), leaves)
            table += change
            odds += change[bins[:, j]]

    n = model.coarse
    cell = {(a, b): wide[:, a] * n + wide[:, b] for a, b in combinations(range(x.shape[1]), 2)}

    def quadrants(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        g, h = slopes()
        return _quadrants(*(np.bincount(cell[pair], v, n * n).reshape(n, n) for v in (g, h)))

    chosen = sorted(cell, key=lambda pair: -quadrants(pair)[0])[:most_pairs]
    model.pairs = {pair: np.zeros((n, n)) for pair in chosen}
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            change = step * quadrants(pair)[1]
            table += change
            odds += change.ravel()[cell[pair]]
    return model


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "quality") -> AdditiveModel:
    """Fit a model to at most ``most_rows`` labelled documents, chosen by a hash of their ids.

    Labels other than 0 and 1 are left out; a document labelled twice takes its larger label.
    The bound keeps both the broadcast of the chosen ids and what the driver receives (one row
    of counts per document) small at any size of corpus.
    """
    chosen = (labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
              .groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most_rows))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    picked = texts.join(F.broadcast(chosen.select("id")), "id", "left_semi")
    rows = with_statistics(picked, "id").join(F.broadcast(chosen), "id").orderBy("id", *COUNTS).toPandas()
    return fit(features({c: rows[c].to_numpy() for c in COUNTS}), rows["label"].to_numpy(float))


def quality_scores(docs: DataFrame, model: AdditiveModel, threshold: float = 0.7,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` from 0 to 1, and ``predicted`` (1 from ``threshold`` up).

    Whole texts are scored.  Null and empty texts get the score of a text without words.
    Repeated rows score alike, and an empty table gives an empty result.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)),
                     pa.array(model.score(features(statistics(texts))))], names=["id", "score"])

    kind = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(score, f"id {kind}, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
            .withColumnRenamed("id", id_column))


def hash_part(id_column: Column, parts: int) -> Column:
    """The part from 0 to ``parts - 1`` that an id falls in, by the CRC-32 of its text."""
    return F.crc32(id_column.cast("string")) % parts
