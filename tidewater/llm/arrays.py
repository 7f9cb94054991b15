"""Texts of an Arrow batch as one byte array, with hashes and words computed on the whole array at once.

Everything here works on UTF-8 bytes. A batch is cut into slices of whole
documents so that the arrays derived from it stay small however many rows
Spark puts in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RNG = np.random.default_rng(20240229)
_BYTE_CODES = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

_CODEC = pa.Codec("zstd", 5)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with at most ``limit`` bytes of text, or one longer text each.

    Yields the slice, the bytes of its texts joined together, and the offsets
    of the texts in them. A null text is empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column), "")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, where, data = texts.buffers()
        kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        offsets = np.frombuffer(where, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
            cut = offsets[first : last + 1]
            yield batch.slice(first, last - first), raw[cut[0] : cut[-1]], cut - cut[0]
            first = last


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on as compressed byte planes: their lowest bytes come first, and high bytes that seldom change take little room."""
    values = values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)
    width = values.dtype.itemsize
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, width).T)
    return bytes([width]) + _CODEC.compress(planes, asbytes=True)


def unpack(packed: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers that ``pack`` was given."""
    width = packed[0]
    planes = np.frombuffer(_CODEC.decompress(packed[1:], size * width), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(f"u{width}").ravel()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


class Hashes:
    """Hash of any stretch of bytes from two entries of a running sum."""

    def __init__(self, data: np.ndarray):
        up, self._down = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[:-1], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from each position on."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n]) if n else np.zeros(0, np.uint64)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each run of bytes other than 0x20 and 0x09-0x0D; no run crosses texts."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    gap = SPACE[data]
    after, before = np.empty_like(gap), np.empty_like(gap)
    after[0], after[1:] = True, gap[:-1]
    before[-1], before[:-1] = True, gap[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    after[inner] = True
    before[inner - 1] = True
    starts = np.flatnonzero(~gap & after)
    return starts, np.flatnonzero(~gap & before) + 1, np.searchsorted(offsets, starts, "right") - 1
