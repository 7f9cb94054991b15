"""Pack documents into as few token sequences as possible, by exchanging documents between sequences.

Documents longer than a sequence are cut into full pieces and a rest; all
others stay whole. The pieces are dealt into groups of bounded size, which
tasks pack each by itself, so the work is spread and a group leaves at most
about one sequence that isn't full.

In a group, each piece starts in a bin of its own. A local search takes the
bins from the fullest down and fills each from the others. It moves a piece
over, or exchanges one piece for a larger one, two for one or one for two,
whichever fills the gap best. As the fullest bin gains each time, the sum of
the squared fills grows until no exchange helps, and the other bins run empty.

A null text is empty and is packed as its end id. Repeated rows and null ids are packed
as they come. No rows give no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import text_slices
from tidewater.llm.groups import materialize
from tidewater.llm.tokens import encoder
from tidewater.session import ship_package

LENGTH = 4096
#: Pieces that one task packs together.
GROUP = 1 << 14


class _Open:
    """Pieces in bins that may still give some away, found by size.

    Bit s of ``sizes`` is set if a piece of size s is there, and bit
    ``length - s`` of ``mirrored``, so that two sizes with a given sum show up
    as a common bit once ``mirrored`` is shifted.
    """

    def __init__(self, length: int):
        self.length = length
        self._pieces: list[dict[int, None]] = [{} for _ in range(length + 1)]
        self.sizes = self._mirrored = 0

    def put(self, piece: int, size: int) -> None:
        if not self._pieces[size]:
            self.sizes |= 1 << size
            self._mirrored |= 1 << self.length - size
        self._pieces[size][piece] = None

    def take(self, size: int) -> int:
        piece = next(reversed(self._pieces[size]))
        self.drop(piece, size)
        return piece

    def drop(self, piece: int, size: int) -> None:
        del self._pieces[size][piece]
        if not self._pieces[size]:
            self.sizes ^= 1 << size
            self._mirrored ^= 1 << self.length - size

    def largest(self, limit: int) -> int:
        """The largest size up to ``limit``, or 0."""
        return max(0, (self.sizes & (2 << limit) - 1).bit_length() - 1)

    def two(self, total: int) -> tuple[int, int] | None:
        """Two sizes that add up to ``total``."""
        shift = total - self.length
        common = self.sizes & (self._mirrored << shift if shift >= 0 else self._mirrored >> -shift)
        while common:
            size = common.bit_length() - 1
            if 2 * size != total:
                return (size, total - size) if 0 < size < total else None
            if len(self._pieces[size]) > 1:
                return size, size
            common ^= 1 << size
        return None


def pack_bins(sizes: list[int], length: int) -> list[list[int]]:
    """Bins of piece numbers with at most ``length`` in each."""
    bins, fill, where = [[piece] for piece in range(len(sizes))], list(sizes), list(range(len(sizes)))
    for take_two in (False, True):  # taking two small pieces leaves fewer for other gaps, so it comes last
        others = _Open(length)
        waiting = [(-fill[k], k) for k in range(len(bins)) if 0 < fill[k] < length]
        for _, k in waiting:
            for piece in bins[k]:
                others.put(piece, sizes[piece])
        heapify(waiting)
        closed = set()
        while waiting:
            before, target = heappop(waiting)
            if target in closed or fill[target] != -before or not before:
                continue  # its fill has changed since
            closed.add(target)
            for piece in bins[target]:
                others.drop(piece, sizes[piece])
            while fill[target] < length and (change := _best_change(bins[target], sizes, length - fill[target], others, take_two)):
                given, wanted = change
                taken = [others.take(size) for size in wanted]
                sources = {where[piece] for piece in taken}
                left = {k: fill[k] - sum(sizes[piece] for piece in taken if where[piece] == k) for k in sources}
                back = min(left, key=left.__getitem__)  # where what is given has most room
                left[back] += sum(sizes[piece] for piece in given)
                if left[back] > length:
                    for piece in taken:
                        others.put(piece, sizes[piece])
                    break
                for piece in taken:
                    _move(piece, target, bins, where)
                for piece in given:
                    _move(piece, back, bins, where)
                    others.put(piece, sizes[piece])
                fill[target] += sum(wanted) - sum(sizes[piece] for piece in given)
                for source in sources:
                    fill[source] = left[source]
                    heappush(waiting, (-fill[source], source))
    return [pieces for pieces in bins if pieces]


def _move(piece: int, to: int, bins: list[list[int]], where: list[int]) -> None:
    bins[where[piece]].remove(piece)
    bins[to].append(piece)
    where[piece] = to


def _best_change(pieces: list[int], sizes: list[int], gap: int, others: _Open, take_two: bool) -> tuple[list[int], list[int]] | None:
    """The pieces to give away and the sizes to take for them, so that the gap shrinks most; None if nothing helps."""
    best, gain = None, 0
    if size := others.largest(gap):
        best, gain = ([], [size]), size
        if size == gap or size == others.largest(others.length):
            return best  # an exchange brings less than the largest piece there is
    own = {sizes[piece]: piece for piece in pieces}
    for given in [*((s,) for s in own), *combinations(own, 2)]:
        total = sum(given)
        if (size := others.largest(total + gap)) - total > gain:
            best, gain = ([own[s] for s in given], [size]), size - total
            if gain == gap:
                return best
    for given, piece in own.items() if take_two else ():
        if pair := others.two(given + gap):
            return [piece], list(pair)
    return best


_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(model, end_id: int, length: int, with_ids: bool):
    """A row for each piece of a document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(model.value).encode
        for part, _, _ in text_slices(batches, "text"):
            ids, offsets = encode([t or "" for t in part.column("text").to_pylist()], end_id)
            count = -(-np.diff(offsets) // length)
            of = np.repeat(np.arange(len(count)), count)
            piece = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
            first = offsets[of] + piece * length
            last = np.minimum(first + length, offsets[of + 1])
            raw = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(first.tolist(), last.tolist())]
            columns = [part.column("doc_id").take(pa.array(of)), *map(pa.array, (piece.astype(np.int32), piece * length, last - first, sums))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(first, offsets[-1]), pa.int32()), pa.array(ids.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return cut


def _pack(length: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        sizes = table.column("length").to_pylist()
        bins = pack_bins(sizes, length)
        order = np.array([piece for pieces in bins for piece in pieces])
        counts = np.array([len(pieces) for pieces in bins])
        sequence = np.repeat(np.arange(len(bins)), counts)
        ends = np.cumsum(np.array(sizes)[order])
        offset = ends - np.array(sizes)[order]
        offset -= np.repeat(offset[np.cumsum(counts) - counts], counts)
        first = TaskContext.get().partitionId() << 32
        packed = table.take(pa.array(order)).append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))
        yield from packed.to_batches(max_chunksize=5000)

    return pack


def pack_whole_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = LENGTH, group: int = GROUP, with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document in a sequence, from columns ``doc_id`` and ``text``.

    ``tokenizer`` is the text of a tokenizer file; ``end_id`` ends each document.
    ``piece`` counts a document's pieces from 0, ``start`` and ``length`` say
    which of its ids the piece has, and ``ids_crc32`` is their checksum.
    ``sequence_id`` and ``offset`` say where it stands. Other columns of
    ``docs`` are left out; ``with_ids`` adds the ids.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(tokenizer)
    schema = _PIECE + ", ids array<int>" * with_ids
    pieces = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_cut(model, end_id, length, with_ids), schema))
    groups = max(1, -(-pieces.count() // group))
    return pieces.repartition(groups).mapInArrow(_pack(length), schema + ", sequence_id long, offset long")
