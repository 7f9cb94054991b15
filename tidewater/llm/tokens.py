"""Token ids of whole texts, with each distinct stretch between blanks encoded once."""

from __future__ import annotations

import re
from itertools import chain, islice

import numpy as np

_ENCODERS: dict = {}

#: What is not ASCII text or a Latin-1 letter, and how a lower-casing word tokenizer splits the rest.
_OTHER = re.compile(r"[^\n -~À-ÖØ-öø-ÿ]|<\|")
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")
_PROBE = "It's THE Élan,%%% of 1234 x'll**ÀÖß--ÿ7's !!' a.b'dé #'T"


def _byte_letters() -> dict[int, str]:
    """Byte-level tokenizers write each byte as one letter: itself where it is visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


_LETTERS = _byte_letters()


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level token stands for."""
    return {_LETTERS.get(b, chr(b)): b for b in range(256)}


def read_model(path: str) -> str:
    """The text of a tokenizer file; operators send it to the tasks, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class Codes(dict):
    """Numbers for pieces, the next number for one not seen before."""

    def __missing__(self, piece: str) -> int:
        self[piece] = code = len(self)
        return code


class Encoder:
    """Encodes texts with a tokenizer that never joins characters across a space or a line feed.

    Ids of a stretch between such blanks then don't depend on what stands
    around it, so they are kept and looked up. If the tokenizer also splits
    plain text into lower-case words, single digits and runs of other signs,
    which a probe shows, these smaller pieces are looked up instead. At most
    about ``keep`` pieces stay in memory.
    """

    def __init__(self, model: str, keep: int = 800_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(model)
        self._model = self._tokenizer.model
        self._keep = keep
        self._splits = True
        self._clear()
        ids, _ = self.encode([_PROBE], 0)
        if ids[:-1].tolist() != self._tokenizer.encode(_PROBE, add_special_tokens=False).ids:
            self._splits = False
            self._clear()

    def _clear(self) -> None:
        self._known = Codes()
        self._ids = np.zeros(1 << 16, np.uint32)
        self._starts, self._counts = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self._learnt = self._used = 0

    def _cut(self, text: str) -> list[str]:
        """The text's pieces, and with a zero before them the stretches that only the tokenizer can split."""
        if self._splits and _OTHER.search(text) is None:
            return _PIECES.findall(text.lower())
        pieces: list[str] = []
        for stretch in text.replace("\n", " ").split(" "):
            if self._splits and _OTHER.search(stretch) is None:
                pieces += _PIECES.findall(stretch.lower())
            elif stretch:
                pieces.append("\0" + stretch)
        return pieces

    def _learn(self, pieces: list[str]) -> None:
        tokenize = self._model.tokenize
        for i in range(0, len(pieces), 20_000):
            part = pieces[i : i + 20_000]
            whole = [p[1:] for p in part if p[0] == "\0"]
            split: list[list[int]] = [[] for _ in whole]
            if whole:
                found = self._tokenizer.encode(whole, is_pretokenized=True, add_special_tokens=False)
                for word, token in zip(found.word_ids, found.ids):
                    split[word].append(token)
            rest = iter(split)
            self._add([
                next(rest) if p[0] == "\0" else [t.id for t in tokenize(p if p.isascii() else p.encode().decode("latin-1").translate(_LETTERS))]
                for p in part
            ])

    def _add(self, lists: list[list[int]]) -> None:
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        total, first = int(counts.sum()), self._learnt
        self._learnt += len(lists)
        while self._learnt > len(self._starts):
            self._starts, self._counts = (np.concatenate([x, np.zeros_like(x)]) for x in (self._starts, self._counts))
        while self._used + total > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._used : self._used + total] = np.fromiter(chain.from_iterable(lists), np.uint32, total)
        self._starts[first : self._learnt] = self._used + np.cumsum(counts) - counts
        self._counts[first : self._learnt] = counts
        self._used += total

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and the offsets of the texts in them."""
        if len(self._known) > self._keep:
            self._clear()
        parts = [self._cut(t) for t in texts]
        bounds = np.cumsum([0, *map(len, parts)])
        codes = np.fromiter(map(self._known.__getitem__, chain.from_iterable(parts)), np.int64, int(bounds[-1]))
        self._learn(list(islice(self._known, self._learnt, None)))
        counts = self._counts[codes]
        ends = np.append(0, np.cumsum(counts))
        offsets = ends[bounds] + np.arange(len(bounds))
        ids = np.full(int(offsets[-1]), end_id, np.uint32)
        inner = np.ones(len(ids), bool)
        inner[offsets[1:] - 1] = False
        ids[inner] = self._ids[np.repeat(self._starts[codes] - ends[:-1], counts) + np.arange(int(ends[-1]))]
        return ids, offsets


def encoder(model: str) -> Encoder:
    """The worker's encoder for this tokenizer; it stays from task to task."""
    key = hash(model)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(model)
    return _ENCODERS[key]
