"""Find near-duplicate vectors by Euclidean hashing, and confirm every link by its exact cosine.

Vectors are scaled to length 1, where a cosine of 0.9 is a distance of 0.447.
Each of several tables rounds eight random projections of a vector to steps of
2; vectors that agree in all eight share a bucket. All pairs in a bucket are
compared in double precision, in blocks of bounded size, and a pair that meets
in several tables counts in the first. With 24 tables, a pair at a cosine of
0.9 is missed with a chance of 0.004, and closer pairs more rarely.

Equal vectors are compared once for all. Blocks send on sums and the links that
hold their vectors together, never pairs.

Each row gets a row. Vectors that are null, empty or zero, or hold null or
non-finite components, have no links, and vectors of different lengths none
with each other. Rows with equal ids share their links, as one vector's would be.
Rows with a null id are left out, and no rows give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.groups import block_pairs, components, group_bounds, materialize, spanning_links, whole_groups
from tidewater.session import ship_package

TABLES = 24
PROJECTIONS = 8
STEP = 2.0
#: Vectors in a block. A task compares two blocks at a time.
BLOCK = 1024


def unit_vectors(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and scaled vectors, for each length of vector."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    starts = np.cumsum(lengths) - lengths
    found = []
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        vectors = flat[starts[rows, None] + np.arange(n)]
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of what is left can't overflow
        found.append((rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)))
    return found


def bucket_codes(vectors: np.ndarray, tables: int) -> np.ndarray:
    """A 32-bit code of each vector's bucket in each table."""
    draw = np.random.default_rng([11, vectors.shape[1]])
    codes = np.zeros((len(vectors), tables), np.uint64)
    for t in range(tables):
        places = vectors @ draw.standard_normal((vectors.shape[1], PROJECTIONS)) + draw.uniform(0, STEP, PROJECTIONS)
        for k in np.floor(places / STEP).astype(np.int64).view(np.uint64).T:
            codes[:, t] = (codes[:, t] ^ k) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(vectors.shape[1])
    return (codes >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _compare(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["bucket", "low", "high"]
        for table in whole_groups(batches, keys):
            bounds = group_bounds(table, keys)
            ids, copies, parts, places = (table.column(c).to_numpy() for c in ("vec_id", "copies", "part", "place"))
            codes = table.column("codes").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            out = []
            for a, b in zip(bounds, bounds[1:]):
                linked = np.zeros((b - a, b - a), bool)
                for rows, vectors in unit_vectors(table.column("embedding").slice(a, b - a).combine_chunks()):
                    linked[np.ix_(rows, rows)] = vectors @ vectors.T >= threshold
                np.fill_diagonal(linked, False)
                if len(np.unique(parts[a:b])) > 1:  # two blocks: the pairs within either have their own task
                    linked &= parts[a:b, None] != parts[a:b]
                for code in codes[a:b, : places[a]].T if linked.any() else ():
                    linked &= code[:, None] != code
                if linked.any():
                    out.append(np.stack([ids[a:b], linked @ copies[a:b], ids[a:b][spanning_links(linked)]], axis=1)[linked.any(axis=1)])
            if out:
                found = np.concatenate(out)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T], ["vec_id", "n", "to"])

    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, tables: int = TABLES) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of columns ``vec_id`` and ``embedding``.

    ``n_links`` counts the other vectors with a cosine of ``threshold`` or
    more, ``component_id`` is the smallest id that a vector reaches by links,
    and the vector with that id is kept.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding").filter("vec_id is not null")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    sound = finite & F.exists("embedding", lambda x: x != 0)
    first, second = (F.when(sound, F.xxhash64(F.lit(k), "embedding")) for k in (1, 2))
    marked = vectors.select("vec_id", "embedding", first.alias("same_1"), F.coalesce(second, F.xxhash64("vec_id")).alias("same_2"))
    distinct = marked.filter("same_1 is not null").groupBy("same_1", "same_2").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros((batch.num_rows, tables), np.int32)
            for rows, units in unit_vectors(batch.column("embedding")) if batch.num_rows else ():
                codes[rows] = bucket_codes(units, tables)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * tables, pa.int32()), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "codes"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    schema = f"same_1 long, same_2 long, vec_id long, copies long, embedding {kind}, codes array<int>"
    distinct = materialize(distinct.mapInArrow(encode, schema))
    places = distinct.select("vec_id", F.posexplode("codes").alias("place", "code")).withColumn("bucket", F.xxhash64("place", "code"))
    dealt = block_pairs(places.drop("code"), "bucket", "vec_id", BLOCK)
    keys = ["bucket", "low", "high"]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = dealt.join(distinct.drop("same_1", "same_2"), "vec_id").repartition(n, *keys).sortWithinPartitions(*keys)
    links = materialize(groups.mapInArrow(_compare(threshold), "vec_id long, n long, to long"))
    joined = components(links, "vec_id", "to")
    heads = distinct.select("same_1", "same_2", "copies", F.col("vec_id").alias("head"))
    heads = heads.join(links.groupBy(F.col("vec_id").alias("head")).agg(F.sum("n").alias("n")), "head", "left")
    heads = heads.join(joined.withColumnRenamed("id", "head"), "head", "left")
    component = F.coalesce("component", "head", "vec_id")
    return marked.drop("embedding").join(heads, ["same_1", "same_2"], "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("n", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"),
    )
