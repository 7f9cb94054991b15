"""Align the tokens of two tokenizers over the same texts, and say which tokens belong together.

Tokenizer A is a byte-level tokenizer file, tokenizer B a sentencepiece model.
Both read a text after one space. Where a token of A and a token of B end at
the same byte, the text is cut; the tokens between two cuts are a group, and
the two tokens that end at a cut are linked.

A task merges all documents of a slice in lockstep. One vector holds, for each
document, the place in A's tokens and the place in B's; a step compares where
the tokens there end, moves each place whose token ends first, or both, and
drops the documents that are done. So that one long document doesn't keep the
steps going alone, long ones take several entries of the vector, which meet
where a word begins: both tokenizers always cut there.

How often two ids are linked is counted over all documents. Linked tokens end
together, so one is the end of the other, and the number of different pairs is
bounded by the tokens' lengths summed over both vocabularies, whatever the
corpus. This table of a few MB goes to every task.

A text that is null or empty, or that a tokenizer doesn't give back byte by
byte, has no tokens: all its numbers are zero and its groups are ''. Each row
gets a row, also with a null or repeated id, and no rows give no rows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidewater.llm.arrays import pack, text_slices, unpack
from tidewater.llm.groups import materialize
from tidewater.llm.tokens import Codes, byte_of_letter
from tidewater.session import ship_package

#: Words that one entry of the lockstep vector covers at most.
LANE_WORDS = 64

_WORDS = re.compile(r"\s+\S*")
_ODD_SPACE = re.compile(r"[^\S \n]")
_ALIGNERS: dict = {}


class _Tokens:
    """Ids of the tokens of known words, for one tokenizer whose token ``i`` stands for the bytes ``spelling[i]``."""

    def __init__(self, spelling: list[bytes]):
        self._spelling = spelling
        self._sizes = np.fromiter(map(len, spelling), np.int64, len(spelling))
        self.clear()

    def clear(self) -> None:
        self._ids, self._used = np.zeros(1 << 16, np.int32), 0
        self._first, self._count = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, lists: list[list[int]], words: list[bytes]) -> np.ndarray:
        """Keep the ids of more words. Returns which words their tokens spell exactly."""
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        ids = np.fromiter(chain.from_iterable(lists), np.int32, int(counts.sum()))
        while self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._used : self._used + len(ids)] = ids
        ends = np.cumsum(counts)
        self._first = np.concatenate([self._first, self._used + ends - counts])
        self._count = np.concatenate([self._count, counts])
        self._used += len(ids)
        sizes = np.append(0, np.cumsum(self._sizes[ids]))
        right = sizes[ends] - sizes[ends - counts] == np.fromiter(map(len, words), np.int64, len(words))
        if not right.all() or b"".join(map(self._spelling.__getitem__, ids.tolist())) != b"".join(words):
            right = np.array([b"".join(map(self._spelling.__getitem__, x)) == w for x, w in zip(lists, words)])
        return right

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the words' tokens, the byte after each, and each word's first token."""
        counts = self._count[words]
        starts = np.append(0, np.cumsum(counts))
        ids = self._ids[np.repeat(self._first[words] - starts[:-1], counts) + np.arange(int(starts[-1]))]
        return ids, np.cumsum(self._sizes[ids]), starts


class WordTokens:
    """Tokens of both tokenizers, kept word by word.

    A word starts with the white space before it. Neither tokenizer joins what
    stands on both sides of such a start, so the tokens of a text are those of
    its words. At most about ``keep`` words stay in memory.
    """

    def __init__(self, model_a: str, model_b: bytes, keep: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_str(model_a)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=model_b)
        letters = byte_of_letter()
        names = [self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size())]
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self.tokens_a = _Tokens([bytes(letters.get(c, 0) for c in name) for name in names])
        self.tokens_b = _Tokens([bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        # a piece that goes on after a blank would join words
        self._whole = any(re.search(r"\S[ \n]", p.replace("▁", " ")) for p in pieces)
        self._lead = len(self._b.encode("\n"))
        self._keep = keep
        self._known, self.same = Codes(), np.zeros(0, bool)

    def _cut(self, text: str) -> list[str]:
        if not text:
            return []
        if self._whole:
            return [" " + text]
        words = _WORDS.findall(" " + text)
        if _ODD_SPACE.search(text) is None:
            return words
        joined: list[str] = []  # pieces may go on after a carriage return and the like
        for word in words:
            if joined and word[0] not in " \n":
                joined[-1] += word
            else:
                joined.append(word)
        return joined

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the texts' words, and where each text starts in them."""
        if len(self._known) > self._keep:
            self._known, self.same = Codes(), np.zeros(0, bool)
            self.tokens_a.clear()
            self.tokens_b.clear()
        cut = [self._cut(t) for t in texts]
        starts = np.cumsum([0, *map(len, cut)])
        codes = np.fromiter(map(self._known.__getitem__, chain.from_iterable(cut)), np.int64, int(starts[-1]))
        new = list(islice(self._known, len(self.same), None))
        for low in range(0, len(new), 20_000):
            self._learn(new[low : low + 20_000])
        return codes, starts

    def _learn(self, words: list[str]) -> None:
        spelt = [w.encode() for w in words]
        ids_a = [e.ids for e in self._a.encode_batch_fast(words, add_special_tokens=False)]
        # the line feed keeps the model from putting its own space before the word
        ids_b = [ids[self._lead :] for ids in self._b.encode(["\n" + w for w in words], num_threads=1)]
        self.same = np.concatenate([self.same, self.tokens_a.add(ids_a, spelt) & self.tokens_b.add(ids_b, spelt)])


def merge_tokens(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray, last_a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the tokens of A and of B that end together.

    ``ends_a`` and ``ends_b`` say where each token ends. Entry k of the others
    stands for a text whose tokens begin at ``first_a[k]`` and ``first_b[k]``
    and, in A, stop before ``last_a[k]``; its last tokens end together.
    """
    busy = first_a < last_a
    a, b, last = first_a[busy], first_b[busy], last_a[busy]
    found_a, found_b = [], []
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        found_a.append(a[cut])
        found_b.append(b[cut])
        a = a + (end_a <= end_b)
        b = b + (end_b <= end_a)
        busy = a < last
        if not busy.all():
            a, b, last = a[busy], b[busy], last[busy]
    if not found_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))  # both rise along the texts, so they stay in step


def _aligner(key: int, model_a: str, model_b: bytes) -> WordTokens:
    if key not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[key] = WordTokens(model_a, model_b)
    return _ALIGNERS[key]


_HELD = pa.schema({
    "docs": pa.list_(pa.int64()), "tokens_a": pa.list_(pa.int32()), "tokens_b": pa.list_(pa.int32()), "links": pa.int32(),
    "a": pa.binary(), "b": pa.binary(), "links_a": pa.binary(), "links_b": pa.binary(), "pairs": pa.list_(pa.int64()), "linked": pa.list_(pa.int64()),
})


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for two ids."""
    return a.astype(np.int64) << 32 | b


def _id_b(pairs: np.ndarray) -> np.ndarray:
    return pairs & 0xFFFFFFFF


def _sum_pairs(pairs: list[np.ndarray], linked: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(np.concatenate(pairs), return_inverse=True)
    return found, np.bincount(at, np.concatenate(linked), len(found)).astype(np.int64)


def _align(models):
    """A row for each slice with its ids and links packed, and last a row with the pairs that the task has counted."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model_a, model_b = models.value
        held = _aligner(hash((model_a, model_b)), model_a, model_b)
        pairs, linked = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for part, _, _ in text_slices(batches, "text"):
            words, starts = held.words([t or "" for t in part.column("text").to_pylist()])
            wrong = np.append(0, np.cumsum(~held.same[words]))[starts]
            left_out = np.repeat(wrong[1:] > wrong[:-1], np.diff(starts))
            if left_out.any():
                words, starts = words[~left_out], np.append(0, np.cumsum(~left_out))[starts]
            ids_a, ends_a, first_a = held.tokens_a.of(words)
            ids_b, ends_b, first_b = held.tokens_b.of(words)
            lanes = np.unique(np.concatenate([starts, *[s + np.arange(0, n, LANE_WORDS) for s, n in zip(starts, np.diff(starts)) if n > LANE_WORDS]]))
            link_a, link_b = merge_tokens(ends_a, ends_b, first_a[lanes[:-1]], first_b[lanes[:-1]], first_a[lanes[1:]])
            found, counts = np.unique(_pair(ids_a[link_a], ids_b[link_b]), return_counts=True)
            pairs.append(found)
            linked.append(counts)
            if len(pairs) > 16:
                pairs, linked = ([x] for x in _sum_pairs(pairs, linked))
            yield pa.RecordBatch.from_pylist([{
                "docs": part.column("doc_id").to_pylist(), "tokens_a": np.diff(first_a[starts]), "tokens_b": np.diff(first_b[starts]), "links": len(link_a),
                "a": pack(ids_a), "b": pack(ids_b), "links_a": pack(np.diff(link_a, prepend=0)), "links_b": pack(np.diff(link_b, prepend=0)),
            }], _HELD)
        found, counts = _sum_pairs(pairs, linked)
        yield pa.RecordBatch.from_pylist([{"pairs": found, "linked": counts}], _HELD)

    return align


_NUMBERS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _digits(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal numbers below ``n`` as rows of bytes with room for a sign after them, and their lengths."""
    text = np.arange(n).astype("S")
    table = np.zeros((n, text.dtype.itemsize + 1), np.uint8)
    table[:, :-1] = text.view(np.uint8).reshape(n, -1)
    return table, np.char.str_len(text)


def _spell(a: np.ndarray, b: np.ndarray, link_a: np.ndarray, link_b: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as text, `a1,a2|b1;a3|b2,b3`, and the byte after each group. ``ends`` marks the last groups of documents."""
    sizes_a, sizes_b = np.diff(link_a, prepend=-1), np.diff(link_b, prepend=-1)
    before_a, before_b = np.cumsum(sizes_a), np.cumsum(sizes_b) - sizes_b
    at_a = np.arange(len(a)) + np.repeat(before_b, sizes_a)
    at_b = np.arange(len(b)) + np.repeat(before_a, sizes_b)
    ids, signs = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[at_a], ids[at_b] = a, b
    signs[at_a[link_a]], signs[at_b[link_b]] = ord("|"), ord(";")
    signs[at_b[link_b[ends]]] = 0
    table, widths = _digits(int(ids.max(initial=0)) + 1)
    cells = table[ids]
    cells[np.arange(len(ids)), widths[ids]] = signs
    written = np.cumsum(widths[ids] + (signs > 0))
    return cells[cells > 0].tobytes(), written[at_b[link_b]]


def _report(counts):
    """A row for each document, with the counts of its links."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, linked, best = counts.value
        for row in (r for batch in batches for r in batch.to_pylist()):
            n_a, n_b = (np.array(row[c], np.int64) for c in ("tokens_a", "tokens_b"))
            a, b = unpack(row["a"], int(n_a.sum())), unpack(row["b"], int(n_b.sum()))
            link_a, link_b = (np.cumsum(unpack(row[c], row["links"]), dtype=np.int64) for c in ("links_a", "links_b"))
            at = np.searchsorted(pairs, _pair(a[link_a], b[link_b]))
            bounds = np.searchsorted(link_a, np.append(0, np.cumsum(n_a)))
            sums, bests = (np.append(0, np.cumsum(x[at], dtype=np.int64)) for x in (linked, best))
            text, stops = _spell(a, b, link_a, link_b, bounds[1:][bounds[1:] > bounds[:-1]] - 1)
            stops = np.append(0, stops)[bounds]
            links = np.diff(bounds)  # each group ends with one
            groups = pa.LargeStringArray.from_buffers(len(n_a), pa.py_buffer(stops.astype(np.int64)), pa.py_buffer(text)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(row["docs"], pa.int64()), *map(pa.array, (n_a, n_b, links, links, np.diff(bests[bounds]), np.diff(sums[bounds]))), groups], names=[*_NUMBERS, "groups"])

    return report


def align_tokenizers(docs: DataFrame, model_a: str, model_b: bytes) -> DataFrame:
    """How the tokens of two tokenizers fit together in each text, from columns ``doc_id`` and ``text``.

    ``model_a`` is the text of a byte-level tokenizer file, ``model_b`` the
    bytes of a sentencepiece model. Returns ``doc_id``, the numbers of tokens
    ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose two
    ids are linked as often in the corpus as B's id is with any other),
    ``count_sum`` (the corpus-wide counts of the links, added up) and
    ``groups``: the ids of each group, as in ``a1,a2|b1;a3|b2,b3``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sc = spark.sparkContext
    held = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_align(sc.broadcast((model_a, model_b))), from_arrow_schema(_HELD)))
    counted = held.filter("pairs is not null").select(F.explode(F.arrays_zip("pairs", "linked")).alias("p")).groupBy("p.pairs").agg(F.sum("p.linked").alias("linked"))
    table = counted.toArrow().sort_by("pairs")
    pairs, linked = (table.column(c).to_numpy() for c in ("pairs", "linked"))
    most = np.zeros(int(_id_b(pairs).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, _id_b(pairs), linked)
    known = sc.broadcast((pairs, linked, linked == most[_id_b(pairs)]))
    return held.filter("docs is not null").mapInArrow(_report(known), ", ".join(f"{c} long" for c in _NUMBERS) + ", groups string")
