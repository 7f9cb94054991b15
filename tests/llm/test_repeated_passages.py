"""Removal of repeated passages on the rows that are hardest for it. All texts here are made up for the tests."""

import numpy as np
import pytest

from tests.llm.test_corpus import cut_by_hand
from tidewater.llm import substring_dedup


def words(seed, n):
    draw = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in draw.integers(0, 26, draw.integers(2, 9))) for _ in range(n))


def test_a_very_long_text_is_cut_like_any_other(spark):
    # 17 MB: an earlier passage lies across the border between two stretches that are looked at apart, and at the very end
    passage, border = words(1, 40), substring_dedup._STRETCH_BYTES
    filler = np.random.default_rng(2).integers(97, 123, 17 << 20, dtype=np.uint8).tobytes().decode()
    long = filler[: border - 100] + passage + filler[border - 100 :] + passage
    rows = spark.createDataFrame([(1, passage), (2, long), (3, filler[-5000:])], "doc_id long, text string")
    got = {r.doc_id: r for r in substring_dedup.cut_repeats(rows).collect()}
    assert (got[2].n_bytes, got[2].n_removed, got[2].n_spans) == (len(long), 2 * len(passage), 2)
    assert got[2].rest.decode() == filler
    assert (got[1].n_removed, got[3].n_removed, got[3].n_bytes) == (0, 5000, 5000)


@pytest.mark.parametrize("batches", [1, 4])
def test_rows_with_equal_ids_stay_apart(spark, batches):
    first, own, other = words(3, 60), words(4, 80), words(5, 30)
    texts = [(1, first), (2, own + first), (2, other), (2, other), (2, "short"), (3, own), (None, first), (None, None), (4, None)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in substring_dedup.cut_repeats(rows, batches=batches).collect())
    kept = [(0, 0, 0), (0, len(first), 0), (1, len(first), 0), (2, 5, 0), (2, len(other), 0), (2, len(other), 0), (4, 0, 0)]
    assert got == sorted([*kept, (2, len(own) + len(first), len(first)), (3, len(own), len(own))])


def test_characters_that_a_cut_splits_go_whole(spark):
    # the last byte of é and ĩ is the same, so the shared bytes begin inside a character; a genuine replacement character stays
    passage = "".join("éèàùôîç"[k] for k in np.random.default_rng(6).integers(0, 7, 60))
    texts = {1: "aé" + passage, 2: "b � ĩ" + passage + " end", 3: None}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r["left"], r.carried.doc_id) for r in substring_dedup.cut_repeats(rows, carry=["doc_id"]).collect()}
    assert got == {1: (texts[1], 1), 2: ("b �  end", 2), 3: (None, 3)}


def test_strings_with_equal_hashes_are_told_apart():
    strings = [b"a" * 50, b"b" * 50, b"a" * 50, b"c" * 50, b"b" * 50]
    data = np.frombuffer(b"".join(strings), np.uint8)
    again = substring_dedup.repeats(data, np.arange(0, 250, 50), np.array([5, 1, 7, 9, 1]), 50, codes=np.full(5, 3, np.uint64))
    assert again.tolist() == [False, False, True, False, False]


def test_no_rows_give_no_rows(spark):
    assert substring_dedup.cut_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_many_copies_of_one_passage(spark):
    shared = words(7, 30)
    texts = {k: words(100 + k, 20) + shared + words(900 + k, 20) for k in range(300)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(20)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in substring_dedup.cut_repeats(rows).collect()}
    assert got == {k: v[:3] for k, v in cut_by_hand(texts).items()}
