"""Corpus operators against brute-force versions, round trips and held-out accuracy, on small and odd rows.

All texts and vectors here are made up for the tests.
"""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import embedding_dedup, groups, language_id, minhash_dedup, mixing, packing, quality_classifier, quality_rules, queries, substring_dedup, token_files
from tidewater.llm.tokens import Encoder
from tidewater.llm.url_filter import Rule, judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, key string"


@pytest.fixture(scope="module")
def texts():
    draw = np.random.default_rng(0)
    made = ["".join(draw.choice(list("abcdeé"), draw.integers(1, 6))) for _ in range(300)]
    base = [" ".join(draw.choice(made, n)) for n in (3, 12, 40, 200, 900)]
    near = base[3].split(" ")
    near[50] = "Changed"
    rows = [None, "", " \n\t", "one", "one", "One two", "漢字 かな 🙂", "!!! *** $$$", *base, *base[2:4], " ".join(near), base[2] + "\n" + base[4], base[4] * 30]
    return dict(enumerate(rows, start=3))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 5 == 0 else "en", None if k % 7 == 0 else f"s{k % 3}", None, "x", "y") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def roots(n, links):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return [find(k) for k in range(n)]


def test_near_duplicates_equal_brute_force(docs, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    ids, sets = list(texts), []
    for t in texts.values():
        w = WORD.findall((t or "").translate(lower))
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    links = [(a, b) for a in range(len(ids)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = {ids[k]: (len(sets[k]), ids[r], k == r) for k, r in enumerate(roots(len(ids), links))}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash_dedup.near_duplicates(docs, 4).collect()}
    assert got == expected and len(links) > 2


def cut_by_hand(texts):
    first, out = {}, {}
    for k, t in sorted(texts.items()):
        raw = (t or "").encode()
        gone = np.zeros(len(raw) + 1, int)
        for i in range(len(raw) - 49):
            if first.setdefault(raw[i : i + 50], k) < k:
                gone[i : i + 50] = 1
        rest = bytes(b for b, g in zip(raw, gone) if not g)
        out[k] = (len(raw), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), hashlib.sha256(rest).hexdigest())
    return out


@pytest.mark.parametrize("batches", [1, 3, 6])
def test_repeated_passages_equal_brute_force(docs, texts, batches):
    cut = substring_dedup.cut_repeats(docs, batches=batches).withColumn("sha", F.sha2("rest", 256))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.sha) for r in cut.collect()} == cut_by_hand(texts)


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.standard_normal((30, 16))
    rows = [v + s * draw.standard_normal(16) for v in base for s in (0, 0, 0.1, 0.2)]
    rows = [[float(x) for x in v] for v in rows] + [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    frame = spark.createDataFrame([(k, v) for k, v in enumerate(rows)], "vec_id long, embedding array<double>")
    links = []
    for a, v in enumerate(rows):
        for b, w in enumerate(rows[:a]):
            if v and w and len(v) == len(w) and None not in v + w and np.isfinite(v + w).all() and any(v) and any(w):
                if np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.9:
                    links.append((a, b))
    counts = Counter(x for link in links for x in link)
    expected = {k: (counts[k], r, r == k) for k, r in enumerate(roots(len(rows), links))}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_duplicate_vectors(frame).collect()} == expected


def test_large_groups_are_split_and_every_pair_meets_once(spark):
    members = spark.range(50).withColumn("g", F.when(F.col("id") < 40, 1).otherwise(F.col("id")))
    dealt = groups.block_pairs(members, "g", "id", 7).collect()
    met = Counter()
    for a in dealt:
        for b in dealt:
            if a.id < b.id and (a.g, a.low, a.high) == (b.g, b.low, b.high) and (a.low == a.high or a.part != b.part):
                met[a.id, b.id] += 1
    assert set(met.values()) == {1} and len(met) == 40 * 39 // 2


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = groups.components(chain.union(spark.sql("select 100L, 105L")), "a", "b").collect()
    assert {r.id: r.component for r in found} == {**{k: 0 for k in range(61)}, 100: 100, 105: 100}


def test_token_files_and_packing_keep_all_ids(spark, docs, texts, tmp_path):
    model = queries.word_tokenizer()
    tokenizer = Encoder(model)._tokenizer
    ids = {k: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for k, t in texts.items()}
    token_files.write_token_files(docs, model, 1, str(tmp_path / "files"))
    start = 0
    for r in token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect():
        assert (r.start, r.n_tokens, bytes(r.ids)) == (start, len(ids[r.doc_id]), ids[r.doc_id].tobytes())
        start += r.n_tokens
    assert start == sum(map(len, ids.values()))

    pieces, rooms = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, model, 1, with_ids=True).collect():
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.ids))
        rooms[r.sequence_id].append((r.offset, r.length, r.sequence_length))
    assert {k: [x for _, p in sorted(v) for x in p] for k, v in pieces.items()} == {k: v.tolist() for k, v in ids.items()}
    for room in rooms.values():
        room.sort()
        assert [o for o, _, _ in room] == [sum(n for _, n, _ in room[:k]) for k in range(len(room))]
        total = sum(n for _, n, _ in room)
        assert total == room[0][2] <= 4096 and total & (total - 1) == 0


def test_id_streams_of_all_lengths():
    ids = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(ids) + 1):
        assert (token_files.unpack_ids(*token_files.pack_ids(ids[:n]), n) == ids[:n]).all()


def test_text_measures_equal_brute_force(docs, texts):
    found = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    for k, t in texts.items():
        t = t or ""
        w, lines = WORD.findall(t), [x for x in t.split("\n") if WORD.search(x)]
        count = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        covered = {i + j for i in range(len(w) - 4) if count[tuple(w[i : i + 5])] > 1 for j in range(5)}
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered))
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w)) and not (r.base_failed and r.kept)


def test_mix_follows_weights_and_keeps_columns(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 4000, "a").when(F.col("id") < 5500, "b").alias("source"), F.lit("z").alias("steps"))
    mixed = mixing.mix_sources(rows, {"a": 1, "b": 2, None: 1}, seed=4)
    assert mixed.columns == ["doc_id", "source", "steps", "copy"]
    shares = {r.source: r["count"] / 6000 for r in mixed.groupBy("source").count().collect()}
    assert shares == pytest.approx({"a": 0.25, "b": 0.5, None: 0.25}, abs=0.03)
    again = mixing.mix_sources(rows.repartition(3), {"a": 1, "b": 2, None: 1}, seed=4)
    assert mixed.exceptAll(again).count() == 0 and again.count() == mixed.count()


def test_address_rules_and_list(spark):
    urls = [None, "", "no scheme", "HTTP://WWW.Bad.net/x/?q=1", "http://bad.net/x.html#a", "http://bad.net/y", "http://a.bad.net/x", "http://good.net/ok/1", "http://xgood.net/ok", "http://sub.good.net/no"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("https://bad.net/x",), ("http://good.net/ok/1",), (None,)], "url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, listed, [Rule("allow", "good.net", "/ok"), Rule("block", "net", "/no")]).collect()}
    assert [found[k][3] for k in range(10)] == ["allow"] * 3 + ["block"] * 2 + ["allow"] * 4 + ["block"]
    assert found[3][:3] == ("www.bad.net", "/x/", None) and found[7][2] == "good.net/ok" and found[0][:2] == ("", "")


def test_languages_and_spans(spark):
    known = {"en": "the house that she had there with this thing", "de": "ich sehe das große haus und auch nicht mehr schön", "ru": "это большой дом где мы жили"}
    rows = spark.createDataFrame([(k, t, lang) for k, (lang, t) in enumerate(known.items())], "doc_id long, text string, lang string")
    model = language_id.train(rows)
    both = f"{known['en']}. {known['de']}"
    found = language_id.label_texts(["", "123 !", known["ru"], both], model)
    assert [f[0] for f in found[:3]] == ["und", "und", "ru"] and found[0][1:] == (0.0, [])
    assert [s["lang"] for s in found[3][2]] == ["en", "de"] and both[found[3][2][1]["begin"] :] == known["de"]
    assert language_id.identify_languages(rows.withColumn("text", F.lit(None).cast("string")), model).filter("lang_pred <> 'und'").count() == 0


def test_held_out_accuracy(spark, sf001):
    told = queries.document_languages(spark, sf001).join(spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang"), "doc_id")
    right = told.filter("held_out and lang is not null").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    scored = queries.quality_scores(spark, sf001).join(spark.read.parquet(os.path.join(sf001, "labels.parquet")), "doc_id").filter("held_out").toPandas()
    good, bad = scored.score[scored.quality == 1].to_numpy(), scored.score[scored.quality == 0].to_numpy()
    assert (good[:, None] > bad).mean() > 0.95


def test_classifier_with_one_label_or_none():
    assert quality_classifier.fit([np.array([1, 2])], np.array([1])).score(np.array([5])) > 0.9
    assert quality_classifier.fit([], np.zeros(0, int)).score(np.zeros(0, int)) == pytest.approx(0.5)


def test_all_stages_take_odd_and_empty_tables(spark, odd, docs, tmp_path):
    for name, table in {"odd": docs, "empty": docs.limit(0)}.items():
        for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
            path = str(tmp_path / f"{name}{k}")
            stage(spark, table, odd).write.parquet(path)
            columns, table = table.columns, spark.read.parquet(path)
            assert k == 4 or table.columns == columns
