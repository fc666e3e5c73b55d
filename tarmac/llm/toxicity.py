"""Toxicity as an ordered severity, by a cumulative-link regression on sparse text features.

A document has one linear score, shared by all grades; ordered thresholds
cut it into grades, so P(grade > k) = sigmoid(score - threshold k).  The
result is the expected grade.  Features are the lower-cased words of a text
and their beginnings, hashed into a fixed number of slots, each counted once
per text.  A penalty on absolute weights leaves most slots at exactly zero,
so long clean texts do not gather a score from many harmless words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tarmac.llm.words import Texts, texts_of

SLOTS = 1 << 20
PREFIXES = (4, 5, 6, 7, 8)
_EDGE = np.zeros(256, bool)
_EDGE[list(b""".,;:!?"'()[]{}<>|*#$%&-_/""")] = True


def slots(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct feature slots of each document, and where each document's begin."""
    texts = texts.lower()
    starts, ends = (x.copy() for x in texts.word_spans)
    for _ in range(4):  # marks around a word
        starts += (ends - starts > 1) & _EDGE[texts.data[starts]]
        ends -= (ends - starts > 1) & _EDGE[texts.data[ends - 1]]
    doc = texts.document_of_word.astype(np.uint64) << np.uint64(32)
    parts = [doc | (texts.span_hashes(starts, ends) % np.uint64(SLOTS))]
    for n in PREFIXES:
        long = ends - starts > n
        hashes = texts.span_hashes(starts[long], starts[long] + n) + np.uint64(n)
        parts.append(doc[long] | (hashes % np.uint64(SLOTS)))
    found = np.unique(np.concatenate(parts))
    begin = np.searchsorted(found, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    return (found & np.uint64(0xFFFFFFFF)).astype(np.int32), begin


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _parts(begin: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Documents and their slots, a thousand documents at a time, so that sums need little memory."""
    for a in range(0, len(begin) - 1, 1000):
        b = min(len(begin) - 1, a + 1000)
        yield slice(a, b), slice(int(begin[a]), int(begin[b]))


def _by_slot(found: np.ndarray, begin: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each slot, the sum of ``values`` over the documents that have it."""
    out = np.zeros(SLOTS)
    for docs, part in _parts(begin):
        sizes = np.diff(begin[docs.start : docs.stop + 1])
        out += np.bincount(found[part], np.repeat(values[docs], sizes), SLOTS)
    return out


def _by_document(found: np.ndarray, begin: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each document, the sum of ``values`` over its slots."""
    out = np.zeros(len(begin) - 1)
    for docs, part in _parts(begin):
        total = np.concatenate([[0.0], np.cumsum(values[found[part]], dtype=float)])
        edges = begin[docs.start : docs.stop + 1] - begin[docs.start]
        out[docs] = total[edges[1:]] - total[edges[:-1]]
    return out


@dataclass
class SeverityModel:
    """One weight per slot and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, found: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """P(grade > k) for each document (row) and threshold k (column)."""
        return _sigmoid(_by_document(found, begin, self.weights)[:, None] - self.thresholds)


def fit(found: np.ndarray, begin: np.ndarray, grades: np.ndarray, rounds: int = 150,
        penalty: float = 5e-4) -> SeverityModel:
    """Fit by accelerated proximal gradient steps on the mean log-loss plus ``penalty`` times all |weights|.

    Slots whose pull on the loss is under the penalty while all weights are zero keep weight zero.
    """
    top = max(1, int(grades.max(initial=0)))
    reached = np.array([((grades > k).sum() + 0.5) / (len(grades) + 1) for k in range(top)])
    thresholds = -np.log(reached / (1 - reached))
    model = SeverityModel(np.zeros(SLOTS, np.float32), thresholds)
    if not len(grades) or grades.max() == 0:
        return model
    pull = (grades > 0) - (grades > 0).mean()
    strong = np.abs(_by_slot(found, begin, pull)) > penalty * len(grades)
    sizes = _by_document(found, begin, strong).astype(int)
    used, column = np.unique(found[strong[found]], return_inverse=True)
    doc, column = np.repeat(np.arange(len(grades), dtype=np.int32), sizes), column.astype(np.int32)
    spread = np.bincount(column, minlength=len(used)) / len(grades)
    scale = 1 / np.sqrt(spread + 1e-3)  # rare slots move as readily as common ones
    weights, ahead, momentum = np.zeros(len(used)), np.zeros(len(used)), 1.0
    rate = 0.5
    at = np.arange(len(grades))
    padded_grades = grades.astype(int)

    def loss_and_slope(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        score = np.bincount(doc, (w * scale)[column], len(grades))
        above = _sigmoid(score[:, None] - thresholds)
        edges = np.concatenate([np.ones((len(grades), 1)), above, np.zeros((len(grades), 1))], 1)
        chance = np.maximum(edges[at, padded_grades] - edges[at, padded_grades + 1], 1e-12)
        slopes = edges * (1 - edges)
        pull = (slopes[at, padded_grades] - slopes[at, padded_grades + 1]) / chance
        cut = np.zeros((len(grades), top + 2))
        cut[at, padded_grades] = slopes[at, padded_grades] / chance
        cut[at, padded_grades + 1] -= slopes[at, padded_grades + 1] / chance
        return (-np.log(chance).mean(), -np.bincount(column, pull[doc], len(used)) * scale / len(grades),
                cut[:, 1:-1].mean(0))

    for _ in range(rounds):
        loss, slope, cut = loss_and_slope(ahead)
        while True:
            step = ahead - rate * slope
            new = np.sign(step) * np.maximum(np.abs(step) - rate * penalty * scale, 0)
            move = new - ahead
            if loss_and_slope(new)[0] <= loss + slope @ move + (move @ move) / (2 * rate) + 1e-12:
                break
            rate /= 2
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / following * (new - weights)
        settled = np.abs(new - weights).max(initial=0) < 1e-4
        weights, momentum = new, following
        thresholds = np.maximum.accumulate(thresholds - cut + np.arange(top) * 1e-9)
        if settled:
            break
    model.thresholds = thresholds
    model.weights[used] = weights * scale
    return model


def graded(found: np.ndarray, begin: np.ndarray, toxic: np.ndarray, steps: tuple[int, ...] = (3, 6),
           least_documents: int = 5) -> np.ndarray:
    """Severity grades from yes-or-no labels: 0 for clean, then by how many telling features a text has.

    A feature tells when at least 90% of the labelled documents having it, and ``least_documents``
    or more, are toxic.  A toxic document gets grade 1, and one more for each of ``steps`` that its
    number of telling features reaches, counted per distinct word or beginning.
    """
    seen, bad = _by_slot(found, begin, np.ones(len(toxic))), _by_slot(found, begin, toxic)
    tells = (bad >= least_documents) & (bad >= 0.9 * seen)
    number = _by_document(found, begin, tells) / 3  # a word counts with its beginnings
    return np.where(toxic > 0, 1 + sum((number >= s).astype(int) for s in steps), 0)


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "toxic") -> SeverityModel:
    """Fit a model to at most ``most_rows`` labelled documents, chosen by a hash of their ids.

    Labels other than 0 and 1 are left out; a document labelled twice takes its larger label.
    The driver receives the distinct slots of those documents only, whatever the corpus size.
    """
    chosen = (labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
              .groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most_rows))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(0)):
                found, begin = slots(texts)
                lists = pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(texts.first, len(texts)), lists], names=["label", "slots"])

    rows = (texts.join(F.broadcast(chosen), "id").select("text", "label")
            .mapInArrow(encode, "label int, slots array<int>").toArrow())
    toxic = rows["label"].to_numpy().astype(float)
    if not len(toxic):
        return SeverityModel(np.zeros(SLOTS, np.float32), np.array([5.0]))
    begin = np.concatenate([[0], np.cumsum(pc.list_value_length(rows["slots"]).to_numpy())])
    found = np.concatenate([chunk.flatten().to_numpy() for chunk in rows["slots"].chunks])
    del rows
    return fit(found, begin, graded(found, begin, toxic))


def severities(docs: DataFrame, model: SeverityModel, threshold: float = 0.35,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with three more columns: expected ``severity``, ``toxic_probability`` and ``kept``.

    ``toxic_probability`` is the chance of any grade above 0; a document is kept while it is
    under ``threshold``.  Null and empty texts have no features and are scored by the thresholds
    alone, as clean.  Repeated rows score alike.  Columns of ``docs`` with one of the three names
    are replaced.
    """
    docs = docs.drop("severity", "toxic_probability", "kept")
    names = docs.columns
    at = names.index(text_column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(at)):
                above = shared.value.above(*slots(texts))
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(texts.first, len(texts)) for c in batch.columns),
                     pa.array(above.sum(1)), pa.array(above[:, 0])],
                    names=[*names, "severity", "toxic_probability"])

    schema = StructType([*docs.schema.fields, StructField("severity", DoubleType()),
                         StructField("toxic_probability", DoubleType())])
    return docs.mapInArrow(score, schema).withColumn("kept", F.col("toxic_probability") < threshold)
