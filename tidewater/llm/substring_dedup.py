"""Remove long passages that an earlier document already has, with an index of suffix arrays in levels.

Documents come in batches. A batch's suffixes are sorted into suffix arrays,
which are scanned together with those of the levels that earlier batches left,
so that equal suffixes meet. The batch then becomes a level; two levels of
equal size merge into one of twice the size, and so on, so that an index of n
batches has about log2(n) levels, and each suffix is rewritten as often.

Not every suffix is kept. In any 50 bytes, the 20 bytes with the least hash are
an anchor, and equal passages have equal anchors, so suffixes that start at
anchors are enough: about one in 16. They are sorted by a hash of the anchor,
which brings equal ones together as the alphabet would.

Meetings only say where to look. There, all 50-byte strings around the shared
anchors are compared, and each is removed unless its document is the first
that has it. Within a task's slice of documents this happens at once, and only
first occurrences go on, so a passage that a third of all documents share
costs one row for each slice.

Texts are UTF-8 bytes of any length, and matches never cross texts. Null texts
are empty. Each row gets a row. Rows with equal ids don't remove passages from
each other, and rows without an id stay whole. No rows give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import Hashes, pack, text_slices, unpack
from tidewater.llm.groups import group_bounds, materialize, whole_groups
from tidewater.session import ship_package

LENGTH = 50
ANCHOR = 20
#: Batches that one table is taken in as.
BATCHES = 4
#: Numbers that tell texts with equal ids apart.
TWINS = 1 << 26

_PLACE = np.uint64((1 << 24) - 1)
#: Bytes that are looked at together; longer texts are cut.
_STRETCH_BYTES = 3 << 20


def anchors(hashes: Hashes, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings of ``length`` bytes with the same anchor: text number, first and last start, hash of the anchor."""
    codes = hashes.windows(ANCHOR)
    reach = length - ANCHOR + 1  # anchors in a string
    least = (codes & ~_PLACE) | np.arange(len(codes), dtype=np.uint64)  # the first of equal ones; slices are shorter than 2^24
    width = 1
    while width < reach:
        step = min(width, reach - width)
        if len(least) <= step:
            return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
        least = np.minimum(least[:-step], least[step:])
        width += step
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    of = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.arange(len(of)) + np.repeat(offsets[:-1] - (np.cumsum(sizes) - sizes), sizes)
    at = (least[starts] & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (of[1:] != of[:-1]))) if len(at) else np.zeros(0, np.int64)
    last = np.append(new[1:], len(at)) - 1 if len(new) else new
    return of[new], starts[new], starts[last], codes[at[new]]


class _Slice(NamedTuple):
    """Texts, or one stretch of a long text, as one byte array. Text k lies at ``offsets[k]`` and begins ``skipped[k]`` bytes into its document."""

    rows: pa.RecordBatch
    docs: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    skipped: np.ndarray


def _slices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[_Slice]:
    """Slices of the texts. Long texts are cut into stretches that overlap, so that each string of ``length`` bytes lies whole in one."""
    for part, data, offsets in text_slices(batches, "text", _STRETCH_BYTES):
        docs = part.column("doc_id").to_numpy()
        if len(data) <= _STRETCH_BYTES:
            yield _Slice(part, docs, data, offsets, np.zeros(len(docs), np.int64))
            continue
        for low in range(0, len(data), _STRETCH_BYTES):
            cut = data[low : low + _STRETCH_BYTES + length - 1]
            yield _Slice(part, docs, cut, np.array([0, len(cut)]), np.array([low]))


def _suffix_arrays(buckets: int, length: int):
    """For each slice and bucket, the sorted suffixes: 32 bits of the anchor's hash, and the document."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, length):
            of, _, _, codes = anchors(Hashes(part.data), part.offsets, length)
            if not len(of):
                continue
            bucket, key = (codes >> np.uint64(32)) % np.uint64(buckets), codes & np.uint64(0xFFFFFFFF)
            order = np.argsort((bucket << np.uint64(32)) | key, kind="stable")
            bounds = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            key, docs = key[order].astype(np.int64), part.docs[of[order]]
            yield _arrays([(b, key[low:high], docs[low:high]) for b, (low, high) in enumerate(zip(bounds, bounds[1:])) if low < high])

    return build


_ARRAYS = "bucket int, size int, base long, keys binary, docs binary"


def _arrays(rows: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """A row for each bucket with its sorted keys, kept as steps from one to the next, and their documents."""
    bases = [int(docs.min()) for _, _, docs in rows]
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array([b for b, _, _ in rows], pa.int32()), "size": pa.array([len(keys) for _, keys, _ in rows], pa.int32()), "base": pa.array(bases, pa.int64()),
        "keys": pa.array([pack(np.diff(keys, prepend=0)) for _, keys, _ in rows], pa.binary()),
        "docs": pa.array([pack(docs - base) for (_, _, docs), base in zip(rows, bases)], pa.binary()),
    })


def _read_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys with their bucket in the high half, documents, and the number of suffixes in each row."""
    rows = list(zip(*(table.column(c).to_pylist() for c in ("bucket", "size", "base", "keys", "docs"))))
    keys = [np.cumsum(unpack(k, n), dtype=np.int64) | b << 32 for b, n, _, k, _ in rows]
    docs = [unpack(d, n).astype(np.int64) + base for _, n, base, _, d in rows]
    return np.concatenate(keys), np.concatenate(docs), np.array([n for _, n, _, _, _ in rows])


def _scan(merge: bool):
    """Documents and anchors that meet one of another document, where either is new; with ``merge``, as arrays beside the merged ones.

    Of the rows that come in, ``level`` is null for new suffixes and tells
    otherwise whether their level is to be merged.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket"]):
            keys, docs, rows = _read_arrays(table)
            new = np.repeat(table.column("level").is_null().to_numpy(), rows)
            taken = np.repeat(pc.fill_null(table.column("level"), True).to_numpy(), rows)
            order = np.argsort(keys, kind="stable")
            keys, docs, new, taken = keys[order], docs[order], new[order], taken[order]
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            sizes = np.diff(np.append(starts, len(keys)))
            several = np.minimum.reduceat(docs, starts) != np.maximum.reduceat(docs, starts)
            # old documents that share an anchor with each other were reported when the later one came
            oldest = np.minimum.reduceat(np.where(new, np.iinfo(np.int64).max, docs), starts)
            known = oldest < np.maximum.reduceat(np.where(new, np.iinfo(np.int64).min, docs), starts)
            fresh = several & np.logical_or.reduceat(new, starts)
            shared = np.repeat(fresh, sizes) & (new | ~np.repeat(known, sizes))
            if not merge:
                yield pa.RecordBatch.from_pydict({"doc_id": docs[shared], "key": keys[shared]})
                continue
            for found, chosen in ((True, shared), (False, taken)):
                at = np.flatnonzero(chosen)
                cuts = np.flatnonzero(np.diff(keys[at] >> 32, prepend=-1, append=-1))
                if len(at):
                    made = _arrays([(int(keys[at[a]] >> 32), keys[at[a:b]] & 0xFFFFFFFF, docs[at[a:b]]) for a, b in zip(cuts, cuts[1:])])
                    yield made.append_column("found", pa.array(np.full(made.num_rows, found)))

    return scan


def _list_found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            keys, docs, _ = _read_arrays(batch.slice(k, 1))
            yield pa.RecordBatch.from_pydict({"doc_id": docs, "key": keys})


def _by_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """One partition for each bucket."""
    return rows.repartitionById(buckets, F.col("bucket"))


class SuffixIndex:
    """Levels of suffix arrays over the batches so far, as tables in the shared checkpoint folder."""

    def __init__(self, buckets: int, length: int = LENGTH):
        self._buckets, self._length = buckets, length
        self._levels: list[tuple[int, DataFrame]] = []  # batches in the level, its arrays

    def add(self, docs: DataFrame, last: bool = False) -> DataFrame:
        """Take in a batch. Returns ``doc_id`` and ``key`` of all shared anchors that it brings to light, of old documents too.

        One pass scans the batch together with all levels, and merges it with
        those of its size. After the ``last`` batch, no level is kept.
        """
        size, merged = 1, 0
        while merged < len(self._levels) and self._levels[-1 - merged][0] == size:
            merged, size = merged + 1, 2 * size
        scanned = docs.mapInArrow(_suffix_arrays(self._buckets, self._length), _ARRAYS).withColumn("level", F.lit(None).cast("boolean"))
        for k, (_, level) in enumerate(reversed(self._levels)):
            scanned = scanned.union(level.withColumn("level", F.lit(k < merged)))
        scanned = _by_bucket(scanned, self._buckets)
        if last:
            return scanned.mapInArrow(_scan(False), "doc_id long, key long")
        made = materialize(scanned.mapInArrow(_scan(True), _ARRAYS + ", found boolean"))
        del self._levels[len(self._levels) - merged :]
        self._levels.append((size, made.filter("not found").drop("found")))
        return made.filter("found").drop("found").mapInArrow(_list_found, "doc_id long, key long")


def repeats(data: np.ndarray, starts: np.ndarray, docs: np.ndarray, length: int, codes: np.ndarray | None = None) -> np.ndarray:
    """Whether each string of ``length`` bytes also occurs in a document with a smaller id. ``codes`` are hashes of the strings."""
    codes = Hashes(data).windows(length)[starts] if codes is None else codes
    order = np.lexsort((docs, codes))
    new = np.append(True, codes[order][1:] != codes[order][:-1])
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    again = np.zeros(len(starts), bool)
    again[order] = docs[order] > docs[first]
    inverse = np.empty(len(order), np.int64)
    inverse[order] = first
    wrong = []
    for part in np.array_split(np.flatnonzero(again), 1 + (len(starts) >> 14)):
        a, b = starts[part, None] + np.arange(length), starts[inverse[part], None] + np.arange(length)
        wrong.append(codes[part[(data[a] != data[b]).any(axis=1)]])
    for code in np.unique(np.concatenate(wrong)):  # different strings with the same hash
        least: dict[bytes, int] = {}
        alike = [(k, data[starts[k] : starts[k] + length].tobytes()) for k in np.flatnonzero(codes == code)]
        for k, string in alike:
            least[string] = min(int(docs[k]), least.get(string, int(docs[k])))
        for k, string in alike:
            again[k] = docs[k] > least[string]
    return again


def _runs(starts: np.ndarray, chosen: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last byte after runs of chosen strings with consecutive starts, and the position of each run's first string."""
    picked = np.flatnonzero(chosen)
    if not len(picked):
        return (picked,) * 3
    cut = np.flatnonzero(np.append(True, np.diff(starts[picked]) != 1))
    ends = np.append(cut[1:], len(picked)) - 1
    return starts[picked[cut]], starts[picked[ends]] + length, picked[cut]


#: Strings around shared anchors of one slice and bucket, or removed stretches, which have no ``pieces``.
_FOUND = "bucket int, size int, base long, keys binary, docs binary, begins binary, lengths binary, pieces binary"
_TWIN = 36  # bits for the first byte of a stretch, below those that tell texts with equal ids apart
_LENGTH = 24  # bits for the length of a stretch, below those for its first byte


def _look(buckets: int, length: int):
    """Compare the strings around shared anchors within a slice; send on removed stretches, and the first occurrences with their bytes."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, length):
            data, offsets = part.data, part.offsets
            of, first, last, codes = anchors(Hashes(data), offsets, length)
            keys = (((codes >> np.uint64(32)) % np.uint64(buckets)) << np.uint64(32) | codes & np.uint64(0xFFFFFFFF)).astype(np.int64)
            sought = np.unique(part.rows.column("keys").flatten().to_numpy(zero_copy_only=False).astype(np.int64))
            chosen = np.flatnonzero(np.isin(keys, sought))
            if not len(chosen):
                continue
            of, first, last, keys = of[chosen], first[chosen], last[chosen], keys[chosen]
            sizes = last - first + 1
            which, starts = _spread(first, sizes)
            ids, twins = part.docs, part.rows.column("twin").to_numpy() << _TWIN
            again = repeats(data, starts, ids[of[which]], length)
            begin, stop, at = _runs(starts, again, length)
            text = of[which[at]]
            place = part.skipped + twins - offsets[:-1]
            if len(at):
                yield _found(int(ids[0]) % buckets, None, ids[text], begin + place[text], stop - begin, None)
            fresh = np.flatnonzero(np.add.reduceat(~again, np.cumsum(sizes) - sizes))
            fresh = fresh[np.argsort(keys[fresh], kind="stable")]
            raw, begin, stop = data.tobytes(), first[fresh], last[fresh] + length
            cuts = np.flatnonzero(np.diff(keys[fresh] >> 32, prepend=-1, append=-1)) if len(fresh) else []
            for a, b in zip(cuts, cuts[1:]):
                low, high, doc = begin[a:b], stop[a:b], of[fresh[a:b]]
                pieces = b"".join([raw[i:j] for i, j in zip(low.tolist(), high.tolist())])
                key = keys[fresh[a:b]]
                yield _found(int(key[0] >> 32), key & 0xFFFFFFFF, ids[doc], low + place[doc], high - low, pieces)

    return look


def _spread(firsts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of positions, given by their first and their size: the run of each position, and the positions."""
    which = np.repeat(np.arange(len(firsts)), sizes)
    return which, np.arange(len(which)) + np.repeat(firsts - (np.cumsum(sizes) - sizes), sizes)


def _found(bucket: int, keys: np.ndarray | None, docs: np.ndarray, begins: np.ndarray, lengths: np.ndarray, pieces: bytes | None) -> pa.RecordBatch:
    base = int(docs.min())
    packed = {
        "keys": None if keys is None else pack(np.diff(keys, prepend=0)), "docs": pack(docs - base), "begins": pack(begins), "lengths": pack(lengths),
        "pieces": None if pieces is None else pack(np.frombuffer(pieces, np.uint8)),
    }
    numbers = {"bucket": pa.array([bucket], pa.int32()), "size": pa.array([len(docs)], pa.int32()), "base": pa.array([base], pa.int64())}
    return pa.RecordBatch.from_pydict(numbers | {name: pa.array([value], pa.binary()) for name, value in packed.items()})


def _stretches(docs: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
    begins = begins.astype(np.int64)
    return pa.RecordBatch.from_pydict({
        "doc_id": docs.astype(np.int64), "twin": begins >> _TWIN, "stretch": (begins & (1 << _TWIN) - 1) << _LENGTH | lengths.astype(np.int64),
    })


def _settle(length: int):
    """Compare the first occurrences from all slices, some whole groups of equal anchors at a time; only removed stretches are left."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for row in (r for batch in batches for r in batch.to_pylist()):
            docs, begins, lengths = (unpack(row[c], row["size"]).astype(np.int64) for c in ("docs", "begins", "lengths"))
            if row["pieces"] is None:
                yield _stretches(docs + row["base"], begins, lengths)
            else:
                keys = np.cumsum(unpack(row["keys"], row["size"]), dtype=np.int64)
                held.append((keys, docs + row["base"], begins, lengths, unpack(row["pieces"], int(lengths.sum()))))
        if not held:
            return
        keys, docs, begins, lengths, data = (np.concatenate(c) for c in zip(*held))
        held.clear()
        at = np.cumsum(lengths) - lengths
        order = np.argsort(keys, kind="stable")
        ends = np.cumsum(lengths[order])
        groups = np.flatnonzero(np.diff(keys[order], append=-1)) + 1  # where groups of equal keys end
        cuts = groups[np.flatnonzero(np.diff(ends[groups - 1] >> 21, append=-1))]  # about 2 MB each
        for low, high in zip(np.append(0, cuts), cuts):
            some = order[low:high]
            place = np.cumsum(lengths[some]) - lengths[some]
            near = data[_spread(at[some], lengths[some])[1]]
            which, starts = _spread(place, lengths[some] - length + 1)
            first, last, of = _runs(starts, repeats(near, starts, docs[some][which], length), length)
            of = which[of]
            yield _stretches(docs[some][of], first - place[of] + begins[some][of], last - first)

    return settle


def cut_repeats(docs: DataFrame, length: int = LENGTH, batches: int = BATCHES, carry: list[str] | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``rest`` (the remaining bytes) for each document.

    Each byte is removed that lies in a string of ``length`` bytes that also
    occurs in a document with a smaller id, judged on the texts as they come.
    Columns named in ``carry`` come along as the fields of ``carried``. Then
    ``left`` takes the place of ``rest``: the text without any character that
    lost a byte, null for a null text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    carried = F.struct(*carry) if carry else F.lit(0)
    all_docs = docs.select(F.col("doc_id").cast("long"), "text", carried.alias("carried"))
    docs = all_docs.filter("doc_id is not null")
    repeated = docs.groupBy("doc_id").count().filter("count > 1").limit(1).count()
    twin = F.pmod(F.xxhash64("text"), F.lit(TWINS)) if repeated else F.lit(0).cast("long")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / batches for k in range(1, batches)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 1000)).first()[0] if shares else None
    index, shared = SuffixIndex(buckets, length), None
    edges = [None, *sorted(set(bounds or [])), None]
    for low, high in zip(edges, edges[1:]):
        batch = docs if low is None else docs.filter(F.col("doc_id") >= low)
        found = index.add(batch if high is None else batch.filter(F.col("doc_id") < high), last=high is None)
        shared = found if shared is None else shared.union(found)
    # plain rows are smaller in a shuffle than partial sets, which hardly ever hold two values
    keys = shared.repartition("doc_id").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    kind = docs.schema["carried"].dataType.simpleString()
    looked = docs.join(keys, "doc_id").withColumn("twin", twin).mapInArrow(_look(buckets, length), _FOUND)
    settled = _by_bucket(looked, buckets).mapInArrow(_settle(length), "doc_id long, twin long, stretch long")
    stretches = settled.repartition("doc_id").groupBy("doc_id").agg(F.collect_set(F.struct("twin", "stretch")).alias("stretches"))
    # the same shuffle of the texts serves this join and the one above
    cut = docs.join(stretches, "doc_id", "left").withColumn("twin", twin)
    whole = all_docs.filter("doc_id is null").withColumns({"stretches": F.lit(None).cast(cut.schema["stretches"].dataType), "twin": F.lit(0).cast("long")})
    schema = f"doc_id long, carried {kind}, n_bytes long, n_removed long, n_spans long, " + ("left string" if carry else "rest binary")
    found = cut.mapInArrow(_cut(bool(carry)), schema).union(whole.mapInArrow(_cut(bool(carry)), schema))
    return found if carry else found.drop("carried")


def _cut(as_text: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "text"):
            rows = []
            there, twins = part.column("text").is_valid().to_pylist(), part.column("twin").to_numpy()
            for k, stretches in enumerate(part.column("stretches")):
                text = data[offsets[k] : offsets[k + 1]]
                gone = np.zeros(len(text), bool)
                if stretches.is_valid:
                    change = np.zeros(len(text) + 1, np.int32)
                    own = stretches.values.field("stretch").to_numpy()[stretches.values.field("twin").to_numpy() == twins[k]]
                    begin = own >> _LENGTH
                    np.add.at(change, begin, 1)
                    np.add.at(change, begin + (own & (1 << _LENGTH) - 1), -1)
                    gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
                n_removed = int(gone.sum())
                if as_text and n_removed:  # a character goes if any of its bytes does
                    first = np.flatnonzero(text & 0xC0 != 0x80)
                    gone = np.repeat(np.logical_or.reduceat(gone, first), np.diff(np.append(first, len(text))))
                rest = text[~gone].tobytes() if n_removed else text.tobytes()
                rows.append((len(text), n_removed, spans, rest if there[k] or not as_text else None))
            *numbers, rest = zip(*rows)
            rest = pa.array(rest, pa.large_binary()).cast(pa.large_string() if as_text else pa.large_binary()).cast(pa.string() if as_text else pa.binary())
            names = ["doc_id", "carried", "n_bytes", "n_removed", "n_spans", "left" if as_text else "rest"]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("carried"), *(pa.array(c, pa.int64()) for c in numbers), rest], names)

    return cut
