"""Mix sources to target weights by repeating each document a Poisson-distributed number of times.

A source's mean repetition rate is its target share over its actual share. A
document's number of copies inverts the Poisson distribution with that mean at
a point that a hash of its id and a seed gives. So the choice needs no state,
the same seed gives the same mix, and a higher rate never gives a document
fewer copies. Copies are then dealt out and ordered by another hash. No rows give
no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to so many sources, their table of rates goes to every task.
BROADCAST_SOURCES = 10_000


def poisson_steps(rate: float) -> np.ndarray:
    """Chances of at most 0, 1, 2, ... copies, as far as they differ from 1."""
    if rate <= 0:
        return np.ones(1)
    k = np.arange(int(rate + 12 * math.sqrt(rate) + 24))
    logs = k * math.log(rate) - rate - np.array([math.lgamma(x + 1) for x in k])
    return np.minimum(np.cumsum(np.exp(logs)), 1.0)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        steps = [poisson_steps(r) for r in batch.column("rate").to_pylist()]
        yield pa.RecordBatch.from_pydict({"source": batch.column("source"), "steps": pa.array(steps, pa.list_(pa.float64()))})


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 0.5, size: float = 1.0, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as drawn, in random order, with their number ``copy`` from 1 on.

    ``weights`` gives the target share of each ``source`` in relation to the
    others; a source that it doesn't name gets none. Without it, shares follow
    row counts to the power ``temperature``, which favours small sources. The
    mix has about ``size`` times as many rows as ``docs``. Rows without a
    source are a source of their own, with the weight of ``None``. Rows with
    equal ids get equal numbers of copies. All columns stay; only a column
    named ``copy`` is replaced.
    """
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weighted = counts.withColumn("weight", F.pow("n", F.lit(float(temperature))))
    else:
        given = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "name string, weight double")
        weighted = counts.join(given, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    totals = weighted.agg(F.sum("weight").alias("all")).crossJoin(counts.agg(F.sum("n").alias("rows")))  # one row
    rates = weighted.crossJoin(totals).select(F.col("source").cast("string"), (F.lit(float(size)) * F.col("rows") * F.col("weight") / F.col("all") / F.col("n")).alias("rate"))
    steps = rates.mapInArrow(_steps, "source string, steps array<double>")
    if counts.count() <= BROADCAST_SOURCES:
        steps = F.broadcast(steps)

    rows = docs.select(F.struct("*").alias("row"))
    point = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id"), 11) * F.lit(2.0**-53)
    drawn = rows.join(steps, F.col("row.source").eqNullSafe(F.col("source"))).select("row", F.size(F.filter("steps", lambda s: s <= point)).alias("copies"))
    copies = drawn.filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    order = F.xxhash64(F.lit(seed), F.lit("order"), "row.doc_id", "copy")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = copies.withColumn("place", order).repartition(n, "place").sortWithinPartitions("place")
    return dealt.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "copy"], "copy")
