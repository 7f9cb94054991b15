"""The trie of conversations that start alike: which turns they share, and how many tokens sharing saves.

A node of depth d stands for one sequence of d turns, and its members are the
conversations that start with it. A trainer that works through a node's turns
once for all members saves their tokens for all members but one.

Conversations are dealt to tasks in the order of their turns, so a subtree
mostly lies in one task. A task writes turns as numbers into a matrix with a
row for each conversation, filled up with zeros, and sorts its rows. A node
starts where a row differs from the one before in this column or an earlier
one; sums over the stretches between such places give each depth at once. Long
conversations are taken some columns at a time, with only the rows that go on.

Only nodes that hold a task's first or last row can go on in another task. Their
parts are put together afterwards; they are few, at most two for each task and
depth. A conversation that makes up a third of all rows is spread over tasks
like any other.

Null roles and texts are empty. Rows without ``conv_id`` are left out. Turns
come by number, null first; equal numbers by role and text. Other columns are
ignored, and no conversations give no nodes. All turns of one conversation, as
numbers, must fit in a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidewater.llm.groups import materialize
from tidewater.session import ship_package

WORD = r"[^\x20\x09-\x0D]+"
#: Columns of the matrix at a time.
COLUMNS = 16
#: Parts of boundary nodes up to this number go to every task, about 50 MB; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Ids in one part of a boundary node's list.
LISTED = 1000

_NO_ENDS = hashlib.sha256().hexdigest()
_NODE = pa.schema({
    "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(),
    "saved_tokens": pa.int64(), "ends_sha256": pa.string(), "n_words": pa.int64(), "parent_key": pa.binary(), "key": pa.binary(), "above": pa.list_(pa.binary()),
    "task": pa.int64(), "part": pa.int64(), "ends": pa.string(),
})
_HASHES = pa.schema({"key": pa.binary(), "ends_sha256": pa.string()})
_RESULT = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``path`` for each conversation, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``path`` is the array of its turns in order. Each has an ``id``, equal for
    turns of equal role and text, and ``n_words``.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    turn = F.struct(
        place.alias("place"),
        F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"))).alias("id"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
    )
    ordered = rows.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["n_words"].alias("n_words"))).alias("path"))


class _Level:
    """The nodes of one depth in a task, one entry for each in every array.

    ``edges`` names the nodes that hold the task's first (0) or last (1) row.
    """

    def __init__(self, starts: np.ndarray, convs: np.ndarray, parent: np.ndarray, words: np.ndarray, ended: np.ndarray, real: np.ndarray, edges: list[int]):
        at = np.cumsum(real) - 1
        self.n_convs = np.diff(np.append(starts, len(convs)))[real]
        self.conv_id = np.minimum.reduceat(convs, starts)[real]
        self.parent, self.words = parent[real], words[real]
        n_ended = np.where(real, np.add.reduceat(ended.astype(np.int64), starts), 0)
        self.ends = {int(at[k]): convs[starts[k] : starts[k] + n_ended[k]].tolist() for k in np.flatnonzero(n_ended)}
        self.edges = {int(at[k]): side for side, k in reversed([*enumerate(edges)]) if k >= 0 and real[k]}


def trie_levels(convs: np.ndarray, sizes: np.ndarray, turns: np.ndarray, words: np.ndarray, columns: int = COLUMNS) -> tuple[list[_Level], tuple[int, int]]:
    """Nodes by depth, and the first and the last conversation in the order of turns.

    Conversation k has ``sizes[k]`` of the ``turns``, after those of the ones
    before. Turns are numbers from 1 on that are equal for equal turns.
    """
    first = np.cumsum(sizes) - sizes
    rows = np.lexsort((convs, sizes > 0))
    group = np.zeros(len(rows), np.int64)  # each row's node at the depth reached
    sides = [rows[0], rows[-1]]
    nodes = [0, 0]  # of the first and the last row
    none = np.zeros(1, np.int64)
    levels = [_Level(none, convs[rows], none, none, sizes[rows] == 0, np.array([True]), nodes)]
    for done in range(0, int(sizes.max()), columns):
        going = sizes[rows] > done
        rows, group = rows[going], group[going]
        matrix = np.zeros((len(rows), columns), np.int64)
        for k in range(columns):
            here = sizes[rows] > done + k
            matrix[here, k] = turns[first[rows[here]] + done + k]
        order = np.lexsort((convs[rows], sizes[rows] > done + columns, *matrix.T[::-1], group))
        rows, group, matrix = rows[order], group[order], matrix[order]
        places = [np.searchsorted(group, nodes[0]), np.searchsorted(group, nodes[1], "right") - 1]
        places = [p if sizes[r] > done else -1 for p, r in zip(places, sides)]
        sides = [rows[p] if p >= 0 else r for p, r in zip(places, sides)]
        change = np.ones((len(rows), columns + 1), bool)
        change[1:, 0] = group[1:] != group[:-1]
        change[1:, 1:] = matrix[1:] != matrix[:-1]
        change = np.logical_or.accumulate(change, axis=1)[:, 1:]
        for k in range(columns):
            starts = np.flatnonzero(change[:, k])
            real = matrix[starts, k] > 0  # the others ended before this depth
            if not real.any():
                break
            node = np.cumsum(change[:, k]) - 1
            last_words = words[np.where(real, first[rows[starts]] + done + k, 0)]
            levels.append(_Level(starts, convs[rows], group[starts], last_words, sizes[rows] == done + k + 1, real, [node[p] if p >= 0 else -1 for p in places]))
            group = (np.cumsum(real) - 1)[node]
        nodes = [group[p] if p >= 0 else -1 for p in places]
    return levels, (int(sides[0]), int(sides[1]))


def _path_keys(turns: list[bytes]) -> list[bytes]:
    """A key for each start of a conversation, from no turn to all."""
    keys = [b"root"]
    for turn in turns:
        keys.append(hashlib.blake2b(keys[-1] + turn, digest_size=16).digest())
    return keys


def _sums(levels: list[_Level]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Children, leaves and saved tokens under each node, without what boundary nodes add themselves."""
    found = []
    below = None
    for level in reversed(levels):
        whole = np.ones(len(level.conv_id), bool)
        whole[list(level.edges)] = False
        children, leaves, saved = (np.zeros(len(whole), np.int64) for _ in range(3))
        if below is not None:
            under, counted, (_, under_leaves, under_saved) = below
            np.add.at(children, under.parent, counted)
            np.add.at(leaves, under.parent, under_leaves)
            np.add.at(saved, under.parent, under_saved)
        leaves += whole & (children == 0)
        saved += whole * (level.n_convs - 1) * level.words
        found.append((children, leaves, saved))
        below = level, whole, found[-1]
    return found[::-1]


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes, parts of nodes that may go on in another task, and lists of the conversations that end at those."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    sizes = np.array(pc.list_value_length(table.column("path")), np.int64)
    flat = pc.list_flatten(table.column("path")).combine_chunks()
    ids = np.array(flat.field("id").to_pylist(), "S16")
    levels, sides = trie_levels(table.column("conv_id").to_numpy(), sizes, np.unique(ids, return_inverse=True)[1] + 1, flat.field("n_words").to_numpy(zero_copy_only=False))
    starts = np.cumsum(sizes) - sizes
    keys = [_path_keys([x.ljust(16, b"\0") for x in ids[starts[r] : starts[r] + sizes[r]].tolist()]) for r in sides]
    task = TaskContext.get().partitionId()
    for depth, (level, (children, leaves, saved)) in enumerate(zip(levels, _sums(levels))):
        n = len(level.conv_id)
        parent_conv, parent_key = np.zeros(n, np.int64), [None] * n
        if depth:
            above = levels[depth - 1]
            parent_conv = above.conv_id[level.parent]
            for k in np.flatnonzero(np.isin(level.parent, list(above.edges))).tolist():
                parent_key[k] = keys[above.edges[int(level.parent[k])]][depth - 1]
        own = {k: keys[side] for k, side in level.edges.items()}
        hashes = [_NO_ENDS] * n
        for k, ended in level.ends.items():
            if k not in own:
                hashes[k] = hashlib.sha256(",".join(map(str, ended)).encode()).hexdigest()
        columns = {
            "conv_id": level.conv_id, "depth": np.full(n, depth), "parent_conv_id": pa.array(parent_conv, mask=np.array([k is not None or not depth for k in parent_key])),
            "n_convs": level.n_convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": hashes, "n_words": level.words, "parent_key": parent_key,
            "key": [own[k][depth] if k in own else None for k in range(n)], "above": [own[k][: depth + 1] if k in own else None for k in range(n)],
        }
        yield pa.RecordBatch.from_pydict(columns | {c: pa.nulls(n, _NODE.field(c).type) for c in _NODE.names if c not in columns}, _NODE)
        for k, path in own.items():
            ended = level.ends.get(k, [])
            for part in range(0, len(ended), LISTED):
                yield pa.RecordBatch.from_pylist([{"key": path[depth], "task": task, "part": part, "ends": ",".join(map(str, ended[part : part + LISTED]))}], _NODE)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each key, over the parts of its list in the order that they come."""
    key, state = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["key"] == key:
                state.update(b"," + row["ends"].encode())
                continue
            if state:
                done.append({"key": key, "ends_sha256": state.hexdigest()})
            key, state = row["key"], hashlib.sha256(row["ends"].encode())
        yield pa.RecordBatch.from_pylist(done, _HASHES)
    if state:
        yield pa.RecordBatch.from_pylist([{"key": key, "ends_sha256": state.hexdigest()}], _HASHES)


def _join_parts(parts: DataFrame, lists: DataFrame) -> DataFrame:
    """Whole boundary nodes from their parts in several tasks."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.first(c).alias(c) for c in ("depth", "n_words", "parent_key", "above")]
    nodes = materialize(parts.groupBy("key").agg(F.min("conv_id").alias("conv_id"), *sums, *same))
    children = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("more"))
    nodes = nodes.join(children, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    # a boundary node's own part counts for itself and for all nodes above it, which are boundary nodes too
    adds = nodes.select(
        F.explode("above").alias("key"), (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved")
    ).groupBy("key").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    ends = lists.select("key", "task", "part", "ends").repartition("key").sortWithinPartitions("key", "task", "part").mapInArrow(_hash_lists, from_arrow_schema(_HASHES))
    above = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(adds, "key").join(ends, "key", "left").join(above, "parent_key", "left")
    return whole.withColumns({
        "n_leaves": F.col("n_leaves") + F.col("leaf"), "saved_tokens": F.col("saved_tokens") + F.col("saved"), "ends_sha256": F.coalesce("ends_sha256", F.lit(_NO_ENDS)),
    })


def prefix_trie(paths: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row for each node, from ``conv_id`` and ``path`` as :func:`conversation_paths` gives them.

    ``conv_id`` is the smallest member, which together with ``depth`` names the
    node; ``parent_conv_id`` is that of the node above (null at depth 0).
    ``n_convs`` counts members, ``n_children`` the nodes right below and
    ``n_leaves`` the nodes without children from here down. ``saved_tokens``
    adds up, from here down, the words of each node's last turn times its
    members but one. ``ends_sha256`` is the hash of the ids of the conversations
    that end here, in rising order with commas between them.

    ``tasks`` says how many tasks share the conversations; by default, as many
    as a shuffle has partitions.
    """
    spark = paths.sparkSession
    ship_package(spark)
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = paths.select("conv_id", "path").repartitionByRange(tasks, "path", "conv_id")
    made = materialize(dealt.mapInArrow(_build, from_arrow_schema(_NODE)))
    joined = materialize(_join_parts(made.filter("above is not null"), made.filter("ends is not null")))
    found = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    if joined.count() <= BROADCAST_ROWS:
        found = F.broadcast(found)
    whole = made.filter("key is null").join(found, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "found"))
    return whole.select(*_RESULT).union(joined.select(*_RESULT))
