"""Pack documents into token sequences of several lengths with almost no padding.

Each document gives as many full windows of the longest length as it fills.
What is left goes to the shortest tier that holds it whole. Tiers are packed
from the longest down: a sequence starts with a piece of its own tier, its gap
is filled with pieces of shorter tiers, and the last of them is cut to fit. So
sequences end full, and a short document mostly stays in one piece. Sequences
of a tier are dealt into step groups of equal token numbers.

Tasks pack what they read, without a shuffle. A task ends with less than one
window of tokens left over, which become sequences of smaller powers of two.

Repeated rows are packed as often as they occur, and a null text is empty.
Null ids are kept. No rows give no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import text_slices
from tidewater.llm.tokens import encoder
from tidewater.session import ship_package

TIERS = (4096, 2048, 1024, 512)

_FIELDS = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(), "offset": pa.int64(), "sequence_length": pa.int32(), "step_group": pa.int64(),
}
_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, sequence_length int, step_group long"


class Packer:
    """Packs the pieces of one task. A piece is (document, start, ids, tokens of the document)."""

    def __init__(self, tiers: tuple[int, ...], step_tokens: int, task: int, with_ids: bool):
        self._tiers, self._step, self._first, self._with_ids = tiers, step_tokens, task << 40, with_ids
        self._waiting: dict[int, list] = {t: [] for t in tiers}
        self._made: dict[int, int] = {}
        self._sequences = 0
        self._rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        longest, total = self._tiers[0], len(ids)
        full = total - total % longest
        for start in range(0, full, longest):
            self._emit([(doc_id, start, ids[start : start + longest], total)], longest)
        if full < total:
            self._route((doc_id, full, ids[full:], total))

    def _route(self, piece: tuple) -> None:
        self._waiting[min(t for t in self._tiers if t >= len(piece[2]))].append(piece)

    def pack(self) -> None:
        """Make all sequences that can be filled."""
        for tier in self._tiers:
            while self._waiting[tier]:
                chosen, gap = self._fill(tier)
                if gap:  # nothing is left that could fill it
                    for piece in chosen:
                        self._route((*piece[:2], piece[2].copy(), piece[3]))
                    return
                self._emit(chosen, tier)

    def _fill(self, tier: int) -> tuple[list[tuple], int]:
        chosen = [self._waiting[tier].pop()]
        gap = tier - len(chosen[0][2])
        shorter = [t for t in self._tiers if t < tier]
        for t in shorter:
            while (pool := self._waiting[t]) and len(pool[-1][2]) <= gap:
                chosen.append(pool.pop())
                gap -= len(chosen[-1][2])
        while gap:
            pool = next((self._waiting[t] for t in (*reversed(shorter), tier) if self._waiting[t]), None)
            if pool is None:
                break
            doc_id, start, ids, total = pool.pop()
            chosen.append((doc_id, start, ids[:gap], total))
            if len(ids) > gap:
                self._route((doc_id, start + gap, ids[gap:], total))
            gap -= len(chosen[-1][2])
        return chosen, gap

    def finish(self) -> None:
        """Put what is left into sequences of smaller powers of two."""
        self.pack()
        left = [p for t in self._tiers for p in self._waiting[t]]
        while left:
            total = sum(len(p[2]) for p in left)
            size = 1 << (total.bit_length() - 1)
            chosen, room = [], size
            while room:
                doc_id, start, ids, of = left.pop(0)
                chosen.append((doc_id, start, ids[:room], of))
                if len(ids) > room:
                    left.insert(0, (doc_id, start + room, ids[room:], of))
                room -= len(chosen[-1][2])
            self._emit(chosen, size)

    def _emit(self, pieces: list[tuple], length: int) -> None:
        made = self._made[length] = self._made.get(length, 0) + 1
        group = self._first + length * (1 << 24) + (made - 1) // max(1, self._step // length)
        offset = 0
        for doc_id, start, ids, total in pieces:
            row = (doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, self._first + self._sequences, offset, length, group)
            self._rows.append((*row, ids.copy()) if self._with_ids else row)
            offset += len(ids)
        self._sequences += 1

    def take(self) -> Iterator[pa.RecordBatch]:
        rows, self._rows = self._rows, []
        for i in range(0, len(rows), 5000):
            columns = list(zip(*rows[i : i + 5000]))
            arrays = [pa.array(c, kind) for c, kind in zip(columns, _FIELDS.values())]
            names = list(_FIELDS)
            if self._with_ids:
                bounds = np.cumsum([0, *map(len, columns[-1])])
                arrays.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(columns[-1]).astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names=names)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, tiers: tuple[int, ...] = TIERS, step_tokens: int = 1 << 16, with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document in a sequence, from columns ``doc_id`` and ``text``.

    ``tokenizer`` is the text of a tokenizer file; ``end_id`` ends each document.
    ``tiers`` are powers of two in falling order. ``start`` and ``length`` say
    which of the document's ids the piece has, ``sequence_id`` and ``offset``
    where it stands, ``sequence_length`` how long the sequence is with padding.
    Training steps may take the sequences of one ``step_group`` together: they
    are equally long and come to ``step_tokens`` tokens. ``with_ids`` adds the ids.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(tiers, step_tokens, TaskContext.get().partitionId(), with_ids)
        encode = encoder(model.value).encode
        for part, _, _ in text_slices(batches, "text"):
            ids, offsets = encode([t or "" for t in part.column("text").to_pylist()], end_id)
            for k, doc_id in enumerate(part.column("doc_id").to_pylist()):
                packer.add(doc_id, ids[offsets[k] : offsets[k + 1]])
            packer.pack()
            yield from packer.take()
        packer.finish()
        yield from packer.take()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, _SCHEMA + ", ids array<int>" * with_ids)
