"""Work on groups of rows of any size: split large groups, stream whole groups through a task, join groups by links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder, where a lost executor cannot take them along."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def block_pairs(members: DataFrame, group: str, member: str, block: int) -> DataFrame:
    """Deal the members of each group into pairs of blocks, so that any two members meet in exactly one block pair.

    A group of n rows gets ceil(n / block) blocks, and a task that compares
    one pair of blocks sees about 2 * ``block`` rows at most, whatever the
    group's size. Adds ``part`` (the member's own block) and ``low`` and
    ``high`` (the pair). Groups of one row are left out, as they hold no pair.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    blocks = F.ceil(F.col("_n") / F.lit(block)).cast("int")
    dealt = members.join(sizes, group).withColumn("_blocks", blocks)
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(F.lit(7), member), F.col("_blocks")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return dealt.withColumns({"low": F.least("part", "_other"), "high": F.greatest("part", "_other")}).drop("_n", "_blocks", "_other")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], limit: int = 16 << 20) -> Iterator[pa.Table]:
    """Tables of whole groups, from batches sorted by ``keys``.

    A table holds as many groups as come to ``limit`` bytes, or one larger group.
    """
    held: list[pa.RecordBatch] = []
    size, enough = 0, limit
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.nbytes
        if size < enough:
            continue
        table = pa.Table.from_batches(held)
        last = table.num_rows - 1
        end = [table.column(k)[last].as_py() for k in keys]
        low, high = 0, last  # the first row of the last group, which may go on in the next batch
        while low < high:
            middle = (low + high) // 2
            if [table.column(k)[middle].as_py() for k in keys] == end:
                high = middle
            else:
                low = middle + 1
        if low:
            yield table.slice(0, low).combine_chunks()
            held = table.take(pa.array(range(low, last + 1))).to_batches()
            size = sum(b.nbytes for b in held)
        enough = max(limit, 2 * size)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def group_bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which groups of equal ``keys`` start, and the number of rows."""
    change = np.zeros(table.num_rows, bool)
    change[:1] = True
    for k in keys:
        values = table.column(k).to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(change), table.num_rows)


def spanning_links(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest row that it reaches."""
    labels = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        least = np.where(linked, labels, len(linked)).min(axis=1)
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Smallest id that each linked id reaches: columns ``id`` and ``component``.

    Each pass ties every id to the smallest one around it, first among larger
    and then among smaller neighbours, until the links are stars around the
    smallest ids. Passes grow with the logarithm of the longest chain. Links
    and results stay in Spark. Ids that only link to themselves are left out.
    """
    edges = links.select(F.col(a).alias("u"), F.col(b).alias("v")).filter("u <> v")
    edges = materialize(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        outer = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = outer.groupBy("u").agg(F.min("v").alias("m"))
        inner = outer.join(least, "u").select(F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = materialize(inner.select("e.*").filter("u <> v").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )
