"""Judge page addresses by host and path rules and by a list of known addresses.

The longest rule that fits decides. Where none fits, a page is blocked if its
canonical address is listed. A blocked Bloom filter of the list, one 256-bit
block for each address, lets few other pages through to an exact join with the
list, which removes the false ones. No other page is shuffled. The filter is
built by aggregation and grows with the list up to a largest size; a list that
outgrows that only sends more pages to the join, so the verdicts stay right.

A null address, or one without ``://``, has an empty host and path and is
allowed. Rows with equal ids are judged each by itself, and no rows give none.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Addresses for each block of the filter; at 16, about one page in 300 passes by mistake.
PER_BLOCK = 16
#: At most so many rows of four longs go to every task, about 40 MB.
MOST_BLOCKS = 1 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A rule for a host and all its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER), F.regexp_extract(url, pattern, 2)


def canonical(host: Column, path: Column) -> Column:
    """An address without scheme, query, fragment, ``www.``, port, final slashes and ``.html``; null without a host."""
    return F.when(host != "", F.concat(F.regexp_replace(host, r"^www\.|:[0-9]*$", ""), F.regexp_replace(path, r"(/|\.html?)*$", "")))


def _cell(address: Column, blocks: int) -> tuple[Column, list[Column]]:
    """The block of an address, and its bits there: two in each of four longs."""
    block = F.pmod(F.xxhash64(F.lit(1), address), F.lit(blocks)).cast("int")
    bits = F.xxhash64(F.lit(2), address)
    one = F.lit(1).cast("long")
    places = [F.shiftrightunsigned(bits, 6 * k).bitwiseAND(F.lit(63)).cast("int") for k in range(8)]
    return block, [F.call_function("shiftleft", one, places[2 * k]).bitwiseOR(F.call_function("shiftleft", one, places[2 * k + 1])) for k in range(4)]


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """Blocks of the filter for column ``address``: ``block`` and the longs ``w0`` to ``w3``."""
    block, bits = _cell(F.col("address"), blocks)
    return listed.filter("address is not null").groupBy(block.alias("block")).agg(*[F.bit_or(b).alias(f"w{k}") for k, b in enumerate(bits)])


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of columns ``page_id`` and ``url``.

    ``listed`` has the blocked addresses in column ``url``. ``rules`` is a
    short list; of two fitting rules of equal length, the first counts.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path) for r in ordered]
    rule = F.coalesce(*[F.when(f, F.lit(r.host + r.path)) for f, r in zip(fits, ordered)], F.lit(None).cast("string"))
    by_rule = F.coalesce(*[F.when(f, F.lit(r.verdict)) for f, r in zip(fits, ordered)], F.lit(None).cast("string"))
    parts = parts.withColumns({"rule": rule, "by_rule": by_rule, "address": canonical(F.col("host"), F.col("path"))})

    host, path = host_and_path(F.col("url"))
    known = listed.select(canonical(host, path).alias("address")).filter("address is not null").distinct()
    blocks = min(MOST_BLOCKS, 1 + known.count() // PER_BLOCK)
    block, bits = _cell(F.col("address"), blocks)
    tested = parts.withColumn("block", F.when(F.col("by_rule").isNull(), block)).join(F.broadcast(bloom_filter(known, blocks)), "block", "left")
    possible = F.coalesce(*[F.when(F.col(f"w{k}").bitwiseAND(b) != b, F.lit(False)) for k, b in enumerate(bits)], F.col("w0").isNotNull())
    hits = tested.filter(possible).join(known.withColumn("hit", F.lit(True)), "address", "left")
    judged = tested.filter(~possible).withColumn("hit", F.lit(None).cast("boolean")).unionByName(hits)
    verdict = F.coalesce("by_rule", F.when(F.col("hit"), F.lit("block")), F.lit("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
