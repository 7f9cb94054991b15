"""Write the token ids of a corpus to compact files in document order, and read them back.

Ids are replaced by their rank in the corpus, most frequent first, so that the
most frequent 256 take one byte. Blocks of ids keep two streams: control bytes
with the byte lengths of four ids each, and the bytes of the ids. A reader
looks up a control byte's four lengths in a table and picks all ids at once.

The files are Parquet tables, so any store that Spark reads can hold them:
``ranks`` (rank, id) and ``blocks``, one row for each run of documents, whose
files and rows follow the document order. No documents give
empty tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.arrays import text_slices
from tidewater.llm.tokens import encoder
from tidewater.session import scratch_path, ship_package

#: Ids in a block, or those of one longer document.
BLOCK_IDS = 1 << 18
#: Byte lengths of the four ids that a control byte describes.
LENGTHS = np.array([[(c >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for c in range(256)], np.uint8)


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of 32-bit ids."""
    lengths = 1 + (ids > 0xFF).astype(np.uint8) + (ids > 0xFFFF) + (ids > 0xFFFFFF)
    data = np.ascontiguousarray(ids.astype("<u4")).view(np.uint8).reshape(-1, 4)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[: len(ids)] = lengths - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    return control.astype(np.uint8).tobytes(), data[np.arange(4) < lengths[:, None]].tobytes()


def unpack_ids(control: bytes, data: bytes, n: int) -> np.ndarray:
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    stream = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(4, np.uint8)])
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    ids = stream[starts].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        ids[longer] |= stream[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ids


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode columns ``doc_id`` and ``text`` and write them to the folder ``path``.

    ``tokenizer`` is the text of a tokenizer file; ``end_id`` ends each
    document. A null text is empty. Rows with equal ids are kept, in any order
    among them; null ids come first. Each text is encoded once; the ids wait in
    a table in the shared checkpoint folder until their ranks are known.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, squeeze = encoder(model.value).encode, zstandard.ZstdCompressor(1).compress
        for part, _, _ in text_slices(batches, "text"):
            ids, offsets = to_ids([t or "" for t in part.column("text").to_pylist()], end_id)
            # the low bytes of all ids, then their high ones, which compresses better
            small = ids.astype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4")
            planes = small.view(np.uint8).reshape(len(small), -1)
            packed = [squeeze(planes[a:b].T.tobytes()) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "n": np.diff(offsets), "packed": packed})

    waiting = scratch_path(spark, "token-ids")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, n long, packed binary").write.option("compression", "none").parquet(waiting)
    encoded = spark.read.parquet(waiting)
    ranked = [r.id for r in _counts(encoded).orderBy(F.desc("count"), "id").select("id").collect()]  # one row for an id at most
    ranks = np.zeros(max(ranked, default=0) + 1, np.uint32)
    ranks[ranked] = np.arange(len(ranked))
    spark.createDataFrame(list(enumerate(ranked)), "rank int, id int").coalesce(1).write.parquet(f"{path}/ranks")
    to_rank = spark.sparkContext.broadcast(ranks)

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, held, size = TaskContext.get().partitionId(), 0, [], 0

        def row() -> pa.RecordBatch:
            control, data = pack_ids(to_rank.value[np.concatenate([ids for _, ids in held])])
            return pa.RecordBatch.from_pylist([{
                "part": part, "start": start, "n": size, "doc_ids": [d for d, _ in held], "lengths": [len(ids) for _, ids in held],
                "control": control, "data": data,
            }], _BLOCK)

        for doc_id, ids in _unpacked(batches):
            if held and size + len(ids) > BLOCK_IDS:
                yield row()
                start, held, size = start + size, [], 0
            held.append((doc_id, ids))
            size += len(ids)
        if held:
            yield row()

    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = encoded.repartitionByRange(n, F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    ordered.mapInArrow(block, "part int, start long, n long, doc_ids array<long>, lengths array<long>, control binary, data binary").write.option("compression", "zstd").parquet(f"{path}/blocks")


_BLOCK = pa.schema({
    "part": pa.int32(), "start": pa.int64(), "n": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()),
    "control": pa.binary(), "data": pa.binary(),
})


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, np.ndarray]]:
    expand = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for doc_id, n, packed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n", "packed"))):
            planes = np.frombuffer(expand(packed), np.uint8).reshape(-1, n)
            yield doc_id, np.ascontiguousarray(planes.T).view(f"<u{len(planes)}")[:, 0]


def _counts(encoded: DataFrame) -> DataFrame:
    """How often each id occurs; a task sends one row for an id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, size = np.zeros(1, np.int64), [], 0
        for _, ids in chain(_unpacked(batches), [(None, None)]):
            if ids is not None:
                held.append(ids)
                size += len(ids)
            if held and (ids is None or size > 1 << 20):
                found = np.bincount(np.concatenate(held), minlength=len(total))
                found[: len(total)] += total
                total, held, size = found, [], 0
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": seen.astype(np.int32), "count": total[seen]})

    return encoded.mapInArrow(count, "id int, count long").groupBy("id").agg(F.sum("count").alias("count"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``, 4 little-endian bytes each."""
    ship_package(spark)
    table = spark.read.parquet(f"{path}/ranks").orderBy("rank").toPandas()["id"].to_numpy(np.uint32)  # the tokenizer's ids at most
    to_id = spark.sparkContext.broadcast(table)
    blocks = spark.read.parquet(f"{path}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n").alias("_n")).select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k] for c in batch.schema.names}
                n = row["n"].as_py()
                ids = to_id.value[unpack_ids(row["control"].as_py(), row["data"].as_py(), n)].astype("<u4")
                lengths = row["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                raw = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_pydict({"doc_id": row["doc_ids"].values, "start": row["start"].as_py() + row["_before"].as_py() + ends - lengths, "n_tokens": lengths, "ids": raw})

    # one row for each of the files' partitions
    return blocks.join(F.broadcast(parts), "part").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
