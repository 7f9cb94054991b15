"""Score the quality of texts with Naive Bayes support vectors.

Features say which words a text has, and which sequences of one to three word
shapes; a shape tells capitals, digits, symbols, length and whether the word
repeats the one before. Each is scaled by the log ratio of its frequency in
good and in bad texts. A linear model with hinge loss is fitted to the scaled
features by dual coordinate descent, and its margins are turned into
probabilities on rows that the fit did not see.

The model is fitted on the driver to a sample of at most about ``TRAIN_ROWS``
labelled rows, which is its only limit; scoring reads every whole text.

Null texts are empty and get a score like all texts without features. Each row
gets a row. Labels that are null or name no document are ignored, and a
document with several labels counts with each. If only one label occurs, all
scores are the share of ones. No rows give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import Hashes, mix, text_slices, words
from tidewater.session import ship_package

TRAIN_ROWS = 12_000
FEATURES = 1 << 17
PASSES = 15
#: Upper bound of a row's weight in the fit.
COST = 1.0

_KINDS = np.zeros(256, np.uint8)  # 1 capital, 2 small, 3 digit, 4 symbol, 5 other letters
_KINDS[33:127] = 4
_KINDS[ord("A") : ord("Z") + 1] = 1
_KINDS[ord("a") : ord("z") + 1] = 2
_KINDS[ord("0") : ord("9") + 1] = 3
_KINDS[128:] = 5


class Model(NamedTuple):
    weights: np.ndarray
    scales: np.ndarray
    slope: float
    shift: float

    def margin(self, features: np.ndarray) -> float:
        length = np.sqrt(np.square(self.scales[features]).sum())
        return float(self.weights[features].sum() / length) if length else 0.0

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.shift, -30, 30))))


def text_features(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The distinct feature numbers of each text."""
    starts, ends, of = words(data, offsets)
    if not len(starts):
        return [np.zeros(0, np.int64)] * (len(offsets) - 1)
    kinds = _KINDS[data]
    shape = np.zeros(len(starts), np.uint64)
    for kind in (1, 2, 3, 4):
        sums = np.append(0, np.cumsum(kinds == kind, dtype=np.int32))
        shape = shape * np.uint64(3) + np.minimum(sums[ends] - sums[starts], 2).astype(np.uint64)
    codes = Hashes(data).spans(starts, ends)
    same = np.append(False, (codes[1:] == codes[:-1]) & (of[1:] == of[:-1]))
    last = data[ends - 1]
    shape = (shape * np.uint64(256) + np.where(kinds[ends - 1] == 4, last, 0)) * np.uint64(4) + np.minimum((ends - starts) // 4, 3).astype(np.uint64)
    shape = mix(shape * np.uint64(2) + same)
    two = mix(np.append(np.uint64(0), shape[:-1]) * np.uint64(3) + shape)
    three = mix(np.append(np.uint64(0), two[:-1]) * np.uint64(5) + shape)
    bounds = np.searchsorted(of, np.arange(len(offsets)))
    first = np.zeros(len(of), np.int64)
    first[bounds[:-1][np.diff(bounds) > 0]] = 1
    place = np.arange(len(of)) - np.maximum.accumulate(np.where(first, np.arange(len(of)), 0))
    half = np.uint64(FEATURES // 2 - 1)
    columns = np.stack([codes & half, *((x & half) + half + np.uint64(1) for x in (shape, two, three))], axis=1).astype(np.int64)
    columns[place < 1, 2] = columns[place < 1, 1]
    columns[place < 2, 3] = columns[place < 2, 1]
    seen = np.zeros(FEATURES, bool)
    found = []
    for a, b in zip(bounds, bounds[1:]):
        mine = columns[a:b].ravel()
        seen[mine] = True
        kept = np.unique(mine) if len(mine) < 4096 else np.flatnonzero(seen)
        seen[mine] = False
        found.append(kept)
    return found


def fit(rows: list[np.ndarray], labels: np.ndarray) -> Model:
    """Fit to feature lists and labels 0 and 1."""
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    flat = Model(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return flat
    counts = [np.ones(FEATURES), np.ones(FEATURES)]
    for features, label in zip(rows, labels):
        counts[label][features] += 1
    scales = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    held = np.arange(len(rows)) % 5 == 0
    weights, duals = np.zeros(FEATURES), np.zeros(len(rows))
    values = [scales[r] / max(1e-12, np.sqrt(np.square(scales[r]).sum())) for r in rows]
    signs = 2.0 * labels - 1
    draw = np.random.default_rng(3)
    for _ in range(PASSES):
        for i in draw.permutation(np.flatnonzero(~held)):
            slack = 1 - signs[i] * (weights[rows[i]] @ values[i])  # rows have length 1, so this is the best step
            new = min(max(duals[i] + slack, 0.0), COST)
            if new != duals[i]:
                weights[rows[i]] += (new - duals[i]) * signs[i] * values[i]
                duals[i] = new
    model = Model(weights * scales, scales, 1.0, 0.0)
    margins = np.array([model.margin(rows[i]) for i in np.flatnonzero(held)])
    slope, shift = _calibrate(margins, labels[held])
    return model._replace(slope=slope, shift=shift)


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through margins and smoothed labels, by Newton's steps."""
    good, bad = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x, at = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * at)
        at = at - step
        if np.abs(step).max() < 1e-8:
            break
    return float(at[0]), float(at[1])


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, data, offsets in text_slices(batches, "text"):
        found = [f.astype(np.int32).tobytes() for f in text_features(data, offsets)]
        yield pa.RecordBatch.from_pydict({"label": part.column("label"), "features": found})


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> Model:
    """Fit to columns ``doc_id`` and ``text`` of ``docs``, and ``doc_id`` and ``label`` (0 or 1) of ``labels``."""
    ship_package(docs.sparkSession)
    labels = labels.select("doc_id", F.col("label").cast("int")).filter("doc_id is not null and label in (0, 1)")
    share = min(1.0, rows / max(1, labels.count()))
    point = F.shiftrightunsigned(F.xxhash64(F.lit(5), "doc_id"), 11) * F.lit(2.0**-53)
    sample = labels.filter(point < share)  # about ``rows`` rows, so it can go to every task
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text", "doc_id")
    found = texts.mapInArrow(_featurize, "label int, features binary").toArrow()
    features = [np.frombuffer(f, np.int32).astype(np.int64) for f in found.column("features").to_pylist()]
    order = sorted(range(len(features)), key=lambda i: features[i].tobytes())  # not the order in which tasks end
    order = np.random.default_rng(1).permutation(np.array(order, np.int64))
    return fit([features[i] for i in order], found.column("label").to_numpy().astype(np.int64)[order])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) for each row of columns ``doc_id`` and ``text``."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "text"):
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": [sent.value.score(f) for f in text_features(data, offsets)]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, "doc_id long, score double")


def keep_good(docs: DataFrame, model: Model, least: float) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores ``least`` or more, with all their columns."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "text"):
            yield part.filter(pa.array([sent.value.score(f) >= least for f in text_features(data, offsets)]))

    return docs.mapInArrow(choose, docs.schema)
