"""Find near-duplicate documents with MinHash tables whose keys are pairs, and confirm them on full shingle sets.

A document gets two small collections of keys, each made of a few minhashes.
Every pair of one key from either collection is the key of one table, so 16
and 16 keys stand for 256 tables, at the cost of 128 minhashes instead of
2048. Two documents are compared if they meet in any table.

1. Documents with equal shingle sets are one class, for which its smallest id
   stands. Classes are found by aggregation, so copies cost nothing further.
2. Classes that meet in a table are tied to the first one there, never to each
   other in pairs; the ties give candidate groups.
3. Within a group, all shingle sets are compared exactly, in blocks of bounded
   size. Blocks send on the links that hold their documents together, not all
   links, so the result is that of comparing every pair in the group.

A pair with a similarity of 0.8 is missed by all tables with a chance of about
0.0004. Words are compared without regard to the case of A-Z.

Each row gets a row. Rows with equal ids are linked if any of their texts are,
and equal texts under one id change nothing. Rows with a null id are left out.
Null texts and texts without words have an empty set and are linked with
nothing. No rows give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import LOWER, Hashes, mix, text_slices, words
from tidewater.llm.groups import block_pairs, components, group_bounds, materialize, spanning_links, whole_groups
from tidewater.session import ship_package

KEYS = 16
ROWS = 4
#: Documents in a block. A task compares two blocks at a time.
BLOCK = 512

_RNG = np.random.default_rng(7)
_FACTORS = _RNG.integers(0, 2**31, 2 * KEYS * ROWS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RNG.integers(0, 2**32, 2 * KEYS * ROWS).astype(np.uint32)
_PLACES = _RNG.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n_words: int) -> list[np.ndarray]:
    """The sorted, distinct shingle hashes of each text.

    A text with fewer than ``n_words`` words has its whole word sequence as one shingle.
    """
    data = LOWER[data]
    starts, ends, of = words(data, offsets)
    hashes = Hashes(data).spans(starts, ends)
    bounds = np.searchsorted(of, np.arange(len(offsets)))
    n = max(0, len(hashes) - n_words + 1)
    sums = np.zeros(n, np.uint64)
    for k in range(n_words):
        sums += hashes[k : k + n] * _PLACES[k]
    sums = mix(sums)
    sets = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= n_words:
            sets.append(np.unique(sums[a : b - n_words + 1]))
        elif b > a:
            sets.append(mix(np.array([(hashes[a:b] * _PLACES[: b - a]).sum() + np.uint64(b - a)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The two key collections of each non-empty set: arrays of (set, key)."""
    flat = np.concatenate(sets)
    low, at = (flat >> np.uint64(32)).astype(np.uint32), np.cumsum([0, *map(len, sets[:-1])])
    mins = np.stack([np.minimum.reduceat(low * a + b, at) for a, b in zip(_FACTORS, _SHIFTS)], axis=1).astype(np.uint64)
    keys = mix((mins.reshape(len(sets), 2 * KEYS, ROWS) * _PLACES[:ROWS]).sum(axis=2))
    return keys[:, :KEYS], keys[:, KEYS:]


def _sign(n_words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "text"):
            sets = shingle_sets(data, offsets, n_words)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            first, second = np.zeros((len(sets), KEYS), np.uint64), np.zeros((len(sets), KEYS), np.uint16)
            whole = np.zeros((len(sets), 2), np.uint64)
            if len(full):
                a, b = signatures([sets[k] for k in full])
                first[full], second[full] = a, (b >> np.uint64(48)).astype(np.uint16)
                whole[full] = [(s.sum(), mix(s).sum()) for s in (sets[k] for k in full)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_shingles": sizes, "set_1": whole[:, 0].view(np.int64), "set_2": whole[:, 1].view(np.int64),
                "first": pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * KEYS, pa.int32()), pa.array(first.view(np.int64).ravel())),
                "second": pa.array([r.tobytes() for r in second], pa.binary()),
            })

    return sign


def _ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie each document to the first one with which it shares a table; rows come sorted by the first half of the tables' keys."""
    for table in whole_groups(batches, ["key"]):
        bounds = group_bounds(table, ["key"])
        ids = table.column("doc_id").to_numpy()
        group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        again = np.flatnonzero(np.diff(bounds)[group] > 1)
        if not len(again):
            continue
        second = np.frombuffer(b"".join(table.column("second").take(pa.array(again)).to_pylist()), np.uint16).reshape(-1, KEYS)
        cells = (group[again, None].astype(np.uint64) << np.uint64(24)) + (np.arange(KEYS, dtype=np.uint64) << np.uint64(16)) + second
        _, first, which = np.unique(cells, return_index=True, return_inverse=True)
        heads = ids[again][first // KEYS][which.ravel()]
        pairs = np.unique(np.stack([np.repeat(ids[again], KEYS), heads], axis=1), axis=0)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        yield pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})


def shared_counts(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    codes, counts = np.unique(np.concatenate(sets), return_counts=True)
    codes = codes[counts > 1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    places = [np.flatnonzero(np.isin(codes, s, assume_unique=True)) for s in sets]
    for low in range(0, len(codes), width):
        has = np.zeros((len(sets), min(width, len(codes) - low)), np.float32)
        for k, found in enumerate(places):
            has[k, found[np.searchsorted(found, low) : np.searchsorted(found, low + width)] - low] = 1
        shared += has @ has.T
    return shared


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["component", "low", "high"]
        for table in whole_groups(batches, keys):
            bounds = group_bounds(table, keys)
            ids, sets = table.column("doc_id").to_numpy(), [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
            found = []
            for a, b in zip(bounds, bounds[1:]):
                shared = shared_counts(sets[a:b])
                sizes = np.array([len(s) for s in sets[a:b]])
                union = sizes[:, None] + sizes - shared.astype(np.int64)
                to = spanning_links(100 * shared.astype(np.int64) >= percent * union)
                found.append(np.stack([ids[a:b], ids[a:b][to]], axis=1)[to != np.arange(b - a)])
            pairs = np.concatenate(found)
            yield pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})

    return confirm


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents are linked if their sets of ``n_words``-word shingles share at
    least ``percent`` hundredths of their union. ``component_id`` is the
    smallest id that a document reaches by links; the document with that id is kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    signed = materialize(docs.mapInArrow(_sign(n_words), "doc_id long, n_shingles long, set_1 long, set_2 long, first array<long>, second binary"))
    same = ["n_shingles", "set_1", "set_2"]
    classes = signed.filter("n_shingles > 0").groupBy(*same).agg(F.min_by(F.struct("first", "second"), "doc_id").alias("keys"), F.min("doc_id").alias("doc_id"))
    halves = classes.select("doc_id", "keys.second", F.posexplode("keys.first").alias("place", "half"))
    halves = halves.select("doc_id", "second", F.xxhash64("place", "half").alias("key"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ties = halves.repartition(n, "key").sortWithinPartitions("key").mapInArrow(_ties, "a long, b long")
    groups = components(ties, "a", "b")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "text"):
            sets = shingle_sets(data, offsets, n_words)
            columns = {c: part.column(c) for c in ("component", "doc_id")}
            yield pa.RecordBatch.from_pydict(columns | {"shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    members = docs.join(groups.withColumnRenamed("id", "doc_id"), "doc_id").mapInArrow(shingles, "component long, doc_id long, shingles binary")
    dealt = block_pairs(groups.withColumnRenamed("id", "doc_id"), "component", "doc_id", BLOCK).select("doc_id", "low", "high")
    keys = ["component", "low", "high"]
    ranged = members.join(dealt, "doc_id").repartition(n, *keys).sortWithinPartitions(*keys)
    linked = components(ranged.mapInArrow(_confirm(percent), "a long, b long"), "a", "b")

    heads = classes.select(*same, F.col("doc_id").alias("head"))
    found = signed.select("doc_id", *same).join(heads, same, "left").join(linked, F.col("head") == F.col("id"), "left")
    component = F.coalesce("component", "head", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those of which another document of their group is kept.

    Rows with equal ids stay or go together, and rows with a null id stay.
    """
    found = near_duplicates(docs, n_words, percent)
    gone = found.groupBy("doc_id").agg(F.max("kept").alias("kept")).filter("not kept").select(F.col("doc_id").alias("gone"))
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")
