"""Conversation tries, aligned tokenizers and whole-document packing against plain versions, on small and odd rows.

All turns and texts here are made up for the tests.
"""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import swap_packing, tokenizer_alignment
from tidewater.llm.conversation_trie import conversation_paths, prefix_trie
from tidewater.llm.tokens import read_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TURNS = "conv_id long, turn long, role string, text string, key string, path string"
DOCS = "doc_id long, text string, ids string, length string"
TEXTS = [
    None, "", " ", "word", "two  blanks ", " lead", "a\r\nb;\r x", "\n\n tabs\t\tand\x0b lines\n", "<|endoftext|> <s> </s> <0x41>", "it's  we'll   12 345",
    "漢字 かな 🙂 é", "\x1c a　b c", "under ▁ score", "same text, twice", "same text, twice", "long words " * 3000, "x" * 20_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if k == 5 else k // 2 * 2, t, "x", "y") for k, t in enumerate(TEXTS)]  # ids repeat
    return spark.createDataFrame(rows, DOCS)


def trie_by_hand(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, m in members.items():
        own = (len(m) - 1) * len(WORD.findall(k[-1][1])) if k else 0
        for depth in range(len(k) + 1):
            leaves[k[:depth]] += not children[k]
            saved[k[:depth]] += own
    return {
        (min(m), len(k)): (
            min(members[k[:-1]]) if k else None, len(m), children[k], leaves[k], saved[k],
            hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(k)).encode()).hexdigest(),
        )
        for k, m in members.items()
    }


@pytest.mark.parametrize("tasks", [1, 3, 40])
def test_trie_equals_plain_version(spark, tasks):
    draw = np.random.default_rng(3)
    made = {c: tuple((str(draw.choice(["user", ""])), str(draw.choice(["", "a", "a b", "c\nd e"]))) for _ in range(draw.integers(1, 7))) for c in range(-5, 150)}
    common = tuple(("user", f"turn {k}") for k in range(37))
    made |= {1000 + c: common[: 37 - c % 3] for c in range(60)}  # a large group, with more turns than columns
    rows = [(c, None if k == 0 else k, r or None, t or None, "x", "y") for c, turns in made.items() for k, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "no conversation", "x", "y")]
    paths = conversation_paths(spark.createDataFrame(rows[::-1], TURNS))
    made |= {2000: (), 2001: ()}
    empty = spark.createDataFrame([(2000,), (2001,)], "conv_id long").withColumn("path", F.lit(None).cast(paths.schema["path"].dataType))
    paths = paths.union(empty.select("conv_id", F.coalesce("path", F.array().cast(paths.schema["path"].dataType))))
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_trie(paths, tasks).collect()}
    assert got == trie_by_hand(made)


def test_no_rows_give_no_rows(spark, docs, tokenizers):
    assert prefix_trie(conversation_paths(spark.createDataFrame([], TURNS))).collect() == []
    assert tokenizer_alignment.align_tokenizers(docs.limit(0), *tokenizers[:2]).collect() == []
    assert swap_packing.pack_whole_documents(docs.limit(0), tokenizers[2], 1).collect() == []


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    return read_model(os.path.join(folder, "byte_bpe_50k.json")), pieces, read_model(os.path.join(folder, "word_bpe_49k.json"))


def align_by_hand(text, a, b, pieces):
    """Groups of ids whose tokens spell the same bytes."""
    found = a.encode(" " + text, add_special_tokens=False)
    ends_a = [len((" " + text)[:end].encode()) for _, end in found.offsets]
    for k in range(len(ends_a) - 1):  # tokens inside a character share its offsets
        if found.offsets[k + 1][0] < found.offsets[k][1]:
            return None
    ids_b, ends_b, at = b.encode(text), [], 0
    for i in ids_b:
        at += 1 if b.is_byte(i) else len(pieces[i].replace("▁", " ").encode())
        ends_b.append(at)
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        stop_i, stop_j = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((found.ids[i:stop_i], ids_b[j:stop_j]))
        i, j = stop_i, stop_j
    return groups


def test_alignment_equals_plain_version(docs, tokenizers):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_str(tokenizers[0]), SentencePieceProcessor(model_proto=tokenizers[1])
    a.encode_special_tokens = True
    pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    rows = tokenizer_alignment.align_tokenizers(docs, *tokenizers[:2]).collect()
    assert len(rows) == len(TEXTS)
    links = Counter()
    for r in rows:
        for group in r.groups.split(";") if r.groups else []:
            left, right = group.split("|")
            links[int(left.split(",")[-1]), int(right.split(",")[-1])] += 1
    best = Counter()
    for (_, right), n in links.items():
        best[right] = max(best[right], n)
    expected = Counter()
    for text in TEXTS:
        groups = [] if not text or "▁" in text else align_by_hand(text, a, b, pieces)
        if groups is not None:
            expected[";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)] += 1
    got = Counter(r.groups for r in rows)
    assert not expected - got and sum(expected.values()) > 13
    for r in rows:
        groups = [g.split("|") for g in r.groups.split(";")] if r.groups else []
        counts = [(links[int(x.split(",")[-1]), int(y.split(",")[-1])], best[int(y.split(",")[-1])]) for x, y in groups]
        sizes = [sum(len(g[side].split(",")) for g in groups) for side in (0, 1)]
        assert [r.n_a, r.n_b] == sizes and r.n_groups == r.n_links == len(groups)
        assert (r.n_best, r.count_sum) == (sum(n == top for n, top in counts), sum(n for n, _ in counts))


def test_packed_documents_are_whole(docs, tokenizers):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizers[2])
    rows = swap_packing.pack_whole_documents(docs, tokenizers[2], 1, with_ids=True).collect()
    wanted = Counter()
    for k, text in enumerate(TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            wanted[None if k == 5 else k // 2 * 2, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()), tuple(part)] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32, tuple(r.ids)) for r in rows) == wanted
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(sequences) == -(-sum(r.length for r in rows) // 4096)


@pytest.mark.parametrize("low, high, slack", [(1, 4097, 1.01), (700, 2500, 1.015), (1, 20, 1.0), (1500, 1501, 1.366)])
def test_exchanges_leave_few_bins(low, high, slack):
    sizes = np.random.default_rng(low).integers(low, high, 3000).tolist()
    bins = swap_packing.pack_bins(sizes, 4096)
    assert sorted(p for pieces in bins for p in pieces) == list(range(len(sizes)))
    assert max(sum(sizes[p] for p in pieces) for pieces in bins) <= 4096
    assert len(bins) <= slack * -(-sum(sizes) // 4096)
