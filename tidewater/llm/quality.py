"""Classify documents by quality with naive Bayes support vectors.

Features are n-gram indicators: the words of a text and the shapes of one,
two and three consecutive words.  Each indicator is scaled by its log-count
ratio between good and bad labelled documents, counted over all of them.  A
linear hinge-loss model is then fitted by dual coordinate descent on a bounded
sample, and its margins are calibrated to probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrow_text import SMALL_BLOCK_BYTES, Block, binaries, blocks, byte_codes, mix, segment_hashes
from tidewater.operators.joins import broadcast_if_small

FEATURES_LOG2 = 18
# Ranges of features whose counts are added up apart.
_RANGES = 32
# Labelled documents that the linear model is fitted on, at most; log-count
# ratios come from all of them.
FIT_DOCUMENTS = 6000
# Margin probabilities at or above this accept a document.
ACCEPT = 0.7
_SMOOTHING = 1.0
_COST = 10.0
_EPOCHS = 12

# Classes of bytes whose runs a word's shape keeps once: lower, upper, digit; others stand for themselves.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[0x61:0x7B] = _SHAPE[0x80:] = 0x61
_SHAPE[0x41:0x5B] = 0x41
_SHAPE[0x30:0x3A] = 0x30


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each document: their ids, and the bounds of each document."""
    words = block.words()
    hashes, documents = words.hashes(), words.documents()
    shape = _SHAPE[block.data]
    kept = np.ones(len(shape), bool)
    kept[1:] = shape[1:] != shape[:-1]
    kept[words.starts] = True
    at = np.concatenate(([0], np.cumsum(kept)))
    shapes = segment_hashes(byte_codes(shape[kept]), at[words.starts], at[words.ends])
    # A word that repeats the one before has a shape of its own.
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (documents[1:] == documents[:-1])) + 1
    shapes[again] = mix(shapes[again] + np.uint64(1))
    found = [(documents, hashes)]
    gram, last = shapes, documents
    for n in (1, 2, 3):
        if n > 1:
            gram = mix(gram[:-1] * np.uint64(31) + shapes[n - 1:])
            last = documents[n - 1:]
        inside = last == documents[:len(last)]
        found.append((last[inside], gram[inside] + np.uint64(n)))
    keys = np.concatenate([d.astype(np.int64) << FEATURES_LOG2 | (h >> np.uint64(64 - FEATURES_LOG2)).astype(np.int64)
                           for d, h in found])
    keys.sort()
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)]]
    return (keys & ((1 << FEATURES_LOG2) - 1)).astype(np.int32), np.searchsorted(
        keys, np.arange(len(block) + 1, dtype=np.int64) << FEATURES_LOG2)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(values)))
    return total[bounds[1:]] - total[bounds[:-1]]


@dataclass
class QualityModel:
    """Log-count ratios, weights and the calibration of margins."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        scaled = self.ratios[ids]
        lengths = np.sqrt(np.maximum(_sums(scaled * scaled, bounds), 1e-12))
        return _sums(scaled * self.weights[ids], bounds) / lengths + self.bias

    def probabilities(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(ids, bounds) + self.offset, -30, 30)))


def _class_counts(batches):
    """Documents of each class, and how many of them hold each feature, by range of features."""
    counts, documents = np.zeros((2, 1 << FEATURES_LOG2), np.int64), [0, 0]
    for block in blocks(batches, size=SMALL_BLOCK_BYTES):
        ids, bounds = features(block)
        labels = block.column("label")
        for label in (0, 1):
            of_class = np.repeat(labels == label, np.diff(bounds))
            counts[label] += np.bincount(ids[of_class], minlength=1 << FEATURES_LOG2)
            documents[label] += int(np.count_nonzero(labels == label))
    for label in (0, 1):
        if documents[label]:
            yield _count_rows([(label, i, documents[label], part) for i, part in enumerate(np.split(counts[label], _RANGES))])


def _count_rows(rows: list[tuple]) -> pa.RecordBatch:
    labels, ranges, documents, counts = zip(*rows)
    return pa.record_batch([pa.array(labels, pa.int32()), pa.array(ranges, pa.int32()), pa.array(documents, pa.int64()),
                            binaries(list(counts))], ["label", "range", "documents", "counts"])


def _add_counts(batches):
    total: dict[tuple[int, int], tuple[int, np.ndarray]] = {}
    for batch in batches:
        for label, part, documents, counts in zip(*(batch.column(i).to_pylist() for i in range(3)), batch.column(3)):
            known, added = total.get((label, part), (0, 0))
            total[label, part] = known + documents, added + np.frombuffer(counts.as_buffer(), np.int64)
    if total:
        yield _count_rows([(*key, *sums) for key, sums in total.items()])


def _sample_features(batches):
    for block in blocks(batches, size=SMALL_BLOCK_BYTES):
        ids, bounds = features(block)
        yield pa.record_batch([block.rows.column("label"), binaries(np.split(ids, bounds[1:-1]))], ["label", "ids"])


def fit_hinge(rows: list[np.ndarray], ratios: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Dual coordinate descent for the squared hinge loss; classes weigh the same."""
    signs = np.where(labels > 0, 1.0, -1.0)
    values = [ratios[ids] / max(np.linalg.norm(ratios[ids]), 1e-6) for ids in rows]
    share = np.where(signs > 0, np.mean(signs > 0), np.mean(signs < 0))
    damping = share / _COST
    alphas, weights, bias = np.zeros(len(rows)), np.zeros(len(ratios)), 0.0
    squares = np.array([v @ v for v in values]) + 1.0 + damping
    random = np.random.default_rng(7)
    for _ in range(_EPOCHS):
        for i in random.permutation(len(rows)):
            ids, x, y = rows[i], values[i], signs[i]
            gradient = y * (weights[ids] @ x + bias) - 1 + damping[i] * alphas[i]
            alpha = max(0.0, alphas[i] - gradient / squares[i])
            if alpha != alphas[i]:
                step = (alpha - alphas[i]) * y
                weights[ids] += step * x
                bias += step
                alphas[i] = alpha
    return QualityModel(ratios, weights, bias)


def calibrate(model: QualityModel, margins: np.ndarray, labels: np.ndarray) -> None:
    """Fit probability = sigmoid(slope * margin + offset) by Newton's method, with smoothed targets."""
    n_good = np.count_nonzero(labels)
    target = np.where(labels > 0, (n_good + 1) / (n_good + 2), 1 / (len(labels) - n_good + 2))
    design = np.stack([margins, np.ones(len(margins))], axis=1)
    at = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        at -= np.linalg.solve(curve, design.T @ (p - target) + 1e-3 * at)
    model.slope, model.offset = float(at[0]), float(at[1])


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the labelled documents: ``labels`` has doc_id and quality (1 good, 0 bad).

    Null labels and documents labelled both ways are left out.  With no label
    of one class there is nothing to tell apart, and every document scores as
    the class that is there, or one half without any label.
    """
    labels = (labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
              .agg(F.min("quality").cast("int").alias("label"), F.max("quality").alias("most"))
              .where("label = most").select("doc_id", "label"))
    labelled = docs.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id")
    schema = "label int, range int, documents long, counts binary"
    counted = (labelled.select("label", "text").mapInArrow(_class_counts, schema)
               .repartition("label", "range").mapInArrow(_add_counts, schema).collect())
    counts, totals = np.zeros((2, _RANGES, (1 << FEATURES_LOG2) // _RANGES)), np.zeros(2)
    for row in counted:
        counts[row.label, row.range] = np.frombuffer(row.counts, np.int64)
        totals[row.label] = row.documents
    if not totals.all():
        known = 0.0 if not totals.any() else 30.0 if totals[1] else -30.0
        zeros = np.zeros(1 << FEATURES_LOG2)
        return QualityModel(zeros, zeros, 0.0, offset=known)
    smoothed = counts.reshape(2, -1) + _SMOOTHING
    ratios = np.log(smoothed[1] / (totals[1] + 2 * _SMOOTHING)) - np.log(smoothed[0] / (totals[0] + 2 * _SMOOTHING))
    sampled = []
    for label in (0, 1):  # half of the sample for each class, as far as there are documents
        some = min(1.0, FIT_DOCUMENTS / 2 / totals[label])
        draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000))
        sampled.append(labelled.where((F.col("label") == label) & (draw < int(some * 1_000_000)))
                       .select("label", "text").mapInArrow(_sample_features, "label int, ids binary")
                       .limit(FIT_DOCUMENTS // 2))
    sample = sampled[0].union(sampled[1]).collect()
    rows, found = [np.frombuffer(r.ids, np.int32) for r in sample], np.array([r.label for r in sample])
    order = np.random.default_rng(5).permutation(len(rows))
    model = fit_hinge(rows, ratios, found)
    # Margins of documents that a second model hasn't seen set the calibration.
    half = order[:len(order) * 3 // 4]
    rest = order[len(half):] if len(order) >= 40 else order
    trial = fit_hinge([rows[i] for i in half], ratios, found[half]) if len(order) >= 40 else model
    margins = np.array([trial.margins(rows[i], np.array([0, len(rows[i])]))[0] for i in rest])
    calibrate(model, margins, found[rest])
    return model


def quality_score(model: QualityModel, spark) -> Column:
    """A column with the probability, 0 to 1, that ``text`` is of good quality.

    A null or empty text has no features and gets the score of the bias alone.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [shared.value.probabilities(*features(block))
                  for block in blocks([pa.record_batch([texts], ["text"])], size=SMALL_BLOCK_BYTES)]
        return pa.array(np.concatenate([np.zeros(0), *scores]))
    return score("text")


def keep_good(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """The documents whose score reaches ``accept``, with all their columns."""
    return docs.where(quality_score(train_quality(docs, labels), docs.sparkSession) >= accept)
