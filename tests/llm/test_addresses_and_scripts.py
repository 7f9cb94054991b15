"""Judged addresses against a plain version, and languages in unknown scripts. All addresses and texts are made up for the tests."""

import re
import zlib

import numpy as np
import pytest

from tidewater.llm import language_id, url_filter
from tidewater.llm.url_filter import Rule, judge_urls

RULES = [Rule("allow", "org", "/"), Rule("block", "b.org", "/x/"), Rule("block", "com", "/a"), Rule("allow", "b.com", "/a/")]


def judge_by_hand(url, listed):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = host.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fits:
        rule = max(fits, key=lambda r: len(r.host + r.path))
        return host, path, rule.host + rule.path, rule.verdict
    return host, path, None, "block" if host and (host, path) in listed else "allow"


@pytest.mark.parametrize("most", [1, 1 << 20])
def test_verdicts_equal_plain_version(spark, monkeypatch, most):
    monkeypatch.setattr(url_filter, "MOST_BLOCKS", most)  # with one block, the filter lets nearly everything through
    draw = np.random.default_rng(0)
    hosts = [f"{a}{b}.{c}" for a in ("", "www2.", "B.") for b in "abcdef" for c in ("org", "com", "net", "de")]
    made = [f"http://{draw.choice(hosts)}/{draw.choice(['a', 'a/', 'x/1', '', 'k'])}{k % 40}{draw.choice(['', '?q', '#f'])}" for k in range(3000)]
    urls = [None, "", "no scheme", "http://", "://", "http://c.net", *made]
    listed = [u for u in made if zlib.crc32(u.lower()[:22].encode()) % 3 == 0][:900]
    known = {judge_by_hand(u, set())[:2] for u in listed}
    pages = spark.createDataFrame([(k // 2, u, "x") for k, u in enumerate(urls)], "page_id long, url string, address string")
    rows = judge_urls(pages, spark.createDataFrame([(u,) for u in listed], "url string"), RULES).collect()
    expected = [(k // 2, *judge_by_hand(u, known)) for k, u in enumerate(urls)]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert {r.verdict for r in rows if r.rule is None} == {"allow", "block"}


def test_no_pages_give_no_rows(spark):
    empty = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(empty, empty.select("url"), RULES).collect() == []


def test_unknown_scripts_score_low(spark):
    known = [(1, "the house that she had there with this thing", "en"), (2, "ich sehe das große haus und auch nicht mehr schön", "de")]
    model = language_id.train(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    russian, mixed = "это большой дом где мы жили", "the house that she had это большой дом где мы"
    found = language_id.label_texts([russian, mixed, known[0][1]], model)
    assert found[0][1] == 0 and found[1][0] == "en" and 0.3 < found[1][1] < 0.7 and found[2][:2] == ("en", 1.0)
