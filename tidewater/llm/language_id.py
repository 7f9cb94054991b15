"""Label the languages of texts, word by word, with a penalty for each switch.

A word's script leaves only languages that are written in it. Its score in each
of them adds up log chances of its letters after the two before. The best
sequence of languages for a whole text is found with the Viterbi method, where
a change of language costs ``SWITCH``. So single odd words don't count, but a
passage in another language becomes a span of its own. The language with most
letters is the text's.

Letter counts are taken from a sample of about ``TRAIN_ROWS`` labelled rows,
which is the only limit; prediction reads every whole text.

A null text or one without letters is ``und`` with a score of 0 and no spans.
Each row gets a row. Letters of a script that no language was seen in don't
favour any. No rows give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import text_slices
from tidewater.session import ship_package

TRAIN_ROWS = 20_000
CELLS = 1 << 16
SWITCH = 12.0
#: A language is written in a script that has at least this share of its letters.
SCRIPT_SHARE = 0.01

#: First code points of scripts; each range ends where the next one starts. Latin is 0.
SCRIPTS = (
    (0x0000, 0), (0x0370, 1), (0x0400, 2), (0x0530, 3), (0x0590, 4), (0x0600, 5), (0x0900, 6), (0x0980, 7), (0x0B80, 8),
    (0x0C00, 9), (0x0E00, 10), (0x0F00, 11), (0x10A0, 12), (0x1100, 13), (0x1200, 14), (0x1E00, 0), (0x1F00, 1), (0x2C00, 0),
    (0x3040, 15), (0x3100, 16), (0xAC00, 13), (0xF900, 16), (0xFB00, 0), (0xFB1D, 4), (0xFB50, 5), (0xFF00, 0), (0x20000, 16),
)
N_SCRIPTS = 17
_TABLES: list[np.ndarray] = []


class Model(NamedTuple):
    languages: list[str]
    chances: np.ndarray  # log chance of each cell in each language
    written: np.ndarray  # whether a script is used, for each script and language


def _letters() -> np.ndarray:
    if not _TABLES:
        _TABLES.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _TABLES[0]


def letter_cells(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each letter of all texts: its cell, its script, and its word's first letter and text number."""
    lower = [t.lower() if len(t.lower()) == len(t) else t for t in texts]
    points = np.frombuffer(" ".join([*lower, ""]).encode("utf-32-le", "replace"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in lower])
    is_letter = _letters()[points]
    at = np.flatnonzero(is_letter)
    starts = ~is_letter[at - 1] | (at == 0)
    one = np.where(starts, 0, points[at - 1]).astype(np.uint64)
    two = np.where(starts | np.append(True, starts[:-1])[: len(at)], 0, points[np.maximum(at - 2, 0)]).astype(np.uint64)
    cells = ((two * np.uint64(1 << 21) + one) * np.uint64(0x9E3779B97F4A7C15) ^ points[at].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) * np.uint64(0xD6E8FEB86659FD93)
    firsts, scripts = (np.array(x) for x in zip(*SCRIPTS))
    script = scripts[np.searchsorted(firsts, points[at], "right") - 1]
    return (cells >> np.uint64(48)).astype(np.int64), script, np.flatnonzero(starts), np.stack([np.searchsorted(ends, at, "right"), at])


def best_path(scores: np.ndarray, bounds: np.ndarray, switch: float) -> np.ndarray:
    """The best language of each word, where ``bounds`` divides the words into texts; all texts advance together."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    firsts, active = bounds[:-1][order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    n = scores.shape[1]
    total, back, own = np.zeros((len(order), n)), np.empty(scores.shape, np.int16), np.arange(n, dtype=np.int16)
    for t, k in enumerate(active):
        v = total[:k]
        best = v.argmax(axis=1)
        other = v[np.arange(k), best] - switch
        change = v < other[:, None]
        rows = firsts[:k] + t
        back[rows] = np.where(change, best[:, None], own)
        total[:k] = np.where(change, other[:, None], v) + scores[rows]
    path, now = np.zeros(len(scores), np.int64), total.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        rows = firsts[: active[t]] + t
        path[rows] = now[: active[t]]
        now[: active[t]] = back[rows, now[: active[t]]]
    return path


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for part, _, _ in text_slices(batches, "text"):
        cells, script, _, (of, _) = letter_cells([t or "" for t in part.column("text").to_pylist()])
        names = np.array(part.column("lang").to_pylist(), object)
        for name in set(names):
            mine = (names == name)[of]
            found = np.append(np.bincount(cells[mine], minlength=CELLS), np.bincount(script[mine], minlength=N_SCRIPTS))
            counts[name] = counts.get(name, 0) + found
    for name, found in counts.items():
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(seen), pa.string()), "cell": seen.astype(np.int32), "n": found[seen].astype(np.int64)})


def train(docs: DataFrame, rows: int = TRAIN_ROWS) -> Model:
    """Learn from columns ``text`` and ``lang``; rows without either are ignored."""
    ship_package(docs.sparkSession)
    known = docs.select(F.xxhash64("doc_id").alias("point"), "text", F.col("lang").cast("string")).filter("text is not null and lang is not null")
    share = min(1.0, rows / max(1, known.count()))
    sample = known.filter(F.shiftrightunsigned("point", 11) * F.lit(2.0**-53) < share).select("text", "lang")
    found = sample.mapInArrow(_count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((CELLS + N_SCRIPTS, len(languages)))
    counts[found["cell"], np.searchsorted(languages, found["lang"].to_numpy(str)) if len(found) else []] = found["n"]
    scripts = counts[CELLS:]
    smooth = counts[:CELLS] + 0.1
    return Model(languages, np.log(smooth / smooth.sum(axis=0)), scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1))


def label_texts(texts: list[str], model: Model, switch: float = SWITCH) -> list[tuple[str, float, list[dict]]]:
    """Language, score and spans of each text."""
    cells, script, words, (of, at) = letter_cells(texts)
    out: list[tuple[str, float, list[dict]]] = [("und", 0.0, [])] * len(texts)
    if not len(cells) or not model.languages:
        return out
    scores = np.add.reduceat(model.chances[cells], words, axis=0)
    fits = model.written[script[words]]
    scores = np.where(fits.any(axis=1, keepdims=True), np.where(fits, scores, scores.min(axis=1, keepdims=True) - 100.0), 0.0)
    text = of[words]
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    path = best_path(scores, bounds, switch)
    letters = np.diff(np.append(words, len(cells)))
    first = np.cumsum([0, *(len(t) + 1 for t in texts)])
    told = letters * fits.any(axis=1)  # letters of a script that no language uses count for none
    share = np.bincount(text * len(model.languages) + path, told, len(texts) * len(model.languages)).reshape(len(texts), -1)
    total = np.bincount(text, letters, len(texts))
    new = np.flatnonzero(np.append(True, (path[1:] != path[:-1]) | (text[1:] != text[:-1])))
    begins, ends = at[words[new]], at[np.append(words, len(cells))[np.append(new[1:], len(words))] - 1] + 1
    cuts = np.searchsorted(text[new], np.arange(len(texts) + 1))
    for k in np.flatnonzero(np.diff(bounds)):
        best = int(share[k].argmax())
        spans = [{"begin": int(begins[i] - first[k]), "end": int(ends[i] - first[k]), "lang": model.languages[path[new[i]]]} for i in range(cuts[k], cuts[k + 1])]
        out[k] = (model.languages[best], float(share[k, best] / total[k]), spans)
    return out


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (share of letters in that language) and ``spans`` for each row of columns ``doc_id`` and ``text``.

    A text in a script that no learned language uses has score 0.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, _ in text_slices(batches, "text", 2 << 20):
            found = list(zip(*label_texts([t or "" for t in part.column("text").to_pylist()], sent.value)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found[0], pa.string()), pa.array(found[1], pa.float64()), pa.array(found[2], spans)], ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(label, "doc_id long, lang_pred string, score double, spans array<struct<begin:int,end:int,lang:string>>")
