"""The tree of conversation beginnings: what many conversations share, and how much storing it once would save.

A conversation is a path of turns, and a turn is known by a digest of its role and text. Equal conversations
are joined first. The rest are sorted by their paths and cut into shards of bounded size. Each shard numbers its
turns in order and inserts its paths into a ternary search tree, the median first, which keeps the tree
balanced; one pass from the last node to the first then adds up every subtree.

Only nodes on the first and the last path of a shard can continue in another shard. These are sent on as parts,
two paths for every ``SHARD_TURNS`` turns, and are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketscope.llm.tables import written

SHARD_TURNS = 200_000
RUN_BYTES = 4 << 20
MARK = 16  # bytes of a turn's digest
_RUN = "path binary, lengths binary, first_id long, n_convs long, members binary"
_NODE = (
    "key binary, parent_key binary, parent_conv_id long, length long, conv_id long, depth long, n_convs long,"
    " n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def conversation_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes, bytes]]:
    """Each conversation's id, turn digests and text lengths, from batches sorted by conversation and turn."""
    last, marks, lengths = None, [], []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, sizes = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("conv_id", "length"))
        turns = batch.column("mark").is_valid().to_numpy(zero_copy_only=False)
        joined, places = b"".join(batch.column("mark").drop_null().to_pylist()), np.append(0, np.cumsum(turns)).tolist()
        sizes = sizes[turns].astype(np.int64).tobytes()
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
        for start, stop in zip(cuts, cuts[1:]):
            if last is not None and ids[start] != last:
                yield last, b"".join(marks), b"".join(lengths)
                marks, lengths = [], []
            last = int(ids[start])
            marks.append(joined[places[start] * MARK : places[stop] * MARK])
            lengths.append(sizes[places[start] * 8 : places[stop] * 8])
    if last is not None:
        yield last, b"".join(marks), b"".join(lengths)


def join_equal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for equal conversations that lie near each other, with their ids as text."""

    def batch(runs: dict) -> pa.RecordBatch:
        rows = [(path, sizes, ids[0], len(ids), ",".join(map(str, ids)).encode()) for path, (sizes, ids) in runs.items()]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["path", "lengths", "first_id", "n_convs", "members"])

    runs, held = {}, 0
    for conv_id, path, sizes in conversation_rows(batches):
        if path not in runs:
            runs[path] = sizes, []
            held += len(path) + len(sizes)
        runs[path][1].append(conv_id)
        held += 16
        if held > RUN_BYTES:
            yield batch(runs)
            runs, held = {}, 0
    if runs:
        yield batch(runs)


@dataclass
class Totals:
    """What is known of each node of a tree, parents before their children."""

    parent: list[int] = field(default_factory=list)
    length: list[int] = field(default_factory=list)
    conv_id: list[int | None] = field(default_factory=list)
    n_convs: list[int] = field(default_factory=list)
    n_children: list[int] = field(default_factory=list)
    n_leaves: list[int] = field(default_factory=list)
    saved: list[int] = field(default_factory=list)

    def add(self, parent: int, length: int) -> int:
        """Append a node without members; returns its number."""
        self.parent.append(parent)
        self.length.append(length)
        self.conv_id.append(None)
        for column in (self.n_convs, self.n_children, self.n_leaves, self.saved):
            column.append(0)
        return len(self.parent) - 1

    def add_up(self, parts: set[int]) -> None:
        """Complete every node but ``parts`` and add it to its parent, from the last node to the first."""
        for node in reversed(range(len(self.parent))):
            if node in parts:
                continue
            self.n_leaves[node] += not self.n_children[node]
            self.saved[node] += (self.n_convs[node] - 1) * self.length[node]
            up = self.parent[node]
            if up < 0:
                continue
            self.n_children[up] += 1
            self.n_convs[up] += self.n_convs[node]
            self.n_leaves[up] += self.n_leaves[node]
            self.saved[up] += self.saved[node]
            if self.conv_id[up] is None or self.conv_id[node] < self.conv_id[up]:
                self.conv_id[up] = self.conv_id[node]


class SearchTree:
    """A ternary search tree: each node holds a turn, links to smaller and larger turns beside it, and to the next turns."""

    def __init__(self) -> None:
        self.turn, self.smaller, self.larger, self.following, self.depth = [-1], [0], [0], [0], [0]
        self.totals = Totals()
        self.totals.add(-1, 0)

    def insert(self, path: list[int], lengths: list[int]) -> int:
        """Add a path below the root, node 0; returns the node at its end."""
        node = 0
        for turn, length in zip(path, lengths):
            links, above, place = self.following, node, self.following[node]
            while place and self.turn[place] != turn:
                links, above = (self.smaller if turn < self.turn[place] else self.larger), place
                place = links[place]
            if not place:
                place = links[above] = self.totals.add(node, length)
                self.turn.append(turn)
                self.depth.append(self.depth[node] + 1)
                for column in (self.smaller, self.larger, self.following):
                    column.append(0)
            node = place
        return node


def median_first(count: int) -> Iterator[int]:
    """The numbers below ``count``: the middle one, then the middles of both halves, and so on."""
    ranges = [(0, count)]
    for start, stop in ranges:
        if start < stop:
            middle = (start + stop) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, stop)]


def shard_nodes(paths: list[tuple[bytes, bytes, int, int, str]]) -> pa.RecordBatch:
    """All nodes of a shard's sorted paths; those on its first and last path carry a key and are incomplete."""
    marks = [[path[at : at + MARK] for at in range(0, len(path), MARK)] for path, *_ in paths]
    numbers = {mark: number for number, mark in enumerate(sorted({mark for path in marks for mark in path}))}
    tree, ends, digests = SearchTree(), {}, {}
    for at in median_first(len(paths)):
        _, lengths, conv_id, n_convs, digest = paths[at]
        ends[at] = node = tree.insert([numbers[mark] for mark in marks[at]], np.frombuffer(lengths, dtype=np.int64).tolist())
        tree.totals.conv_id[node], tree.totals.n_convs[node], digests[node] = conv_id, n_convs, digest
    totals, keys = tree.totals, {0: b"root"}
    for at in {0, len(paths) - 1}:
        nodes = [ends[at]]
        while nodes[-1]:
            nodes.append(totals.parent[nodes[-1]])
        for node, mark in zip(reversed(nodes[:-1]), marks[at]):
            keys[node] = hashlib.blake2b(keys[totals.parent[node]] + mark, digest_size=MARK).digest()
    totals.add_up(set(keys))
    count = range(len(totals.parent))
    return pa.RecordBatch.from_pydict(
        {
            "key": pa.array([keys.get(node) for node in count], pa.binary()),
            "parent_key": pa.array([keys.get(up) for up in totals.parent], pa.binary()),
            "parent_conv_id": pa.array([None if up in keys or up < 0 else totals.conv_id[up] for up in totals.parent], pa.int64()),
            "length": totals.length,
            "conv_id": pa.array(totals.conv_id, pa.int64()),
            "depth": tree.depth,
            "n_convs": totals.n_convs,
            "n_children": totals.n_children,
            "n_leaves": totals.n_leaves,
            "saved_tokens": totals.saved,
            "ends_sha256": pa.array([digests.get(node) for node in count], pa.string()),
        }
    )


def grow_trees(batches: Iterable[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted paths into shards and give the nodes of each; the ids of equal paths are hashed in order."""
    shard, turns, last = [], 0, None
    for batch in batches:
        for path, lengths, first_id, n_convs, members in zip(*(column.to_pylist() for column in batch.columns)):
            if last and last[0] == path:
                last[3] += n_convs
                last[4].update(b"," + members)
                continue
            if last:
                shard.append((*last[:4], last[4].hexdigest()))
                turns += 1 + len(last[0]) // MARK
            if turns >= shard_turns:
                yield shard_nodes(shard)
                shard, turns = [], 0
            last = [path, lengths, first_id, n_convs, hashlib.sha256(members)]
    if last:
        yield shard_nodes([*shard, (*last[:4], last[4].hexdigest())])


def complete_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up merged parts, given by depth."""
    rows = pa.Table.from_batches(batches)
    if not rows.num_rows:
        return
    keys = {key: number for number, key in enumerate(rows["key"].to_pylist())}
    totals = Totals([keys.get(key, -1) for key in rows["parent_key"].to_pylist()], *(rows[name].to_pylist() for name in rows.column_names[2:]))
    totals.add_up(set())
    counts = {"conv_id": totals.conv_id, "n_convs": totals.n_convs, "n_children": totals.n_children, "n_leaves": totals.n_leaves}
    yield from pa.table({"key": rows["key"]} | counts | {"saved_tokens": totals.saved}).to_batches()


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is the first ``depth`` turns of its ``n_convs`` members; the root has none. It is named by the
    smallest ``conv_id`` among its members, with its ``depth``. ``n_children`` are the beginnings one turn
    longer, ``n_leaves`` the nodes in its subtree that nothing continues, and ``saved_tokens`` the code points saved in its
    subtree if each shared text is stored once. ``ends_sha256`` is the digest of the comma-joined ids of members
    that have no further turn. ``parent_conv_id`` is null for the root.

    Turns are taken in order of ``turn`` (nulls first), then role and text digest, so equal rows are turns of their own. Null
    roles and texts are empty. Rows without ``conv_id`` are left out. ``conversations`` (``conv_id``) adds
    conversations without turns, which end at the root. No conversations give no rows. Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    mark = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), mark.alias("mark"), F.length(text).alias("length"))
    if conversations is not None:
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in rows.dtypes[1:]]
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), *nothing))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "mark"]
    # Ranges of ids, so that the ids of equal conversations in different tasks follow each other.
    by_id = rows.where("conv_id is not null").repartitionByRange("conv_id").sortWithinPartitions(*order)
    runs = written(by_id.select("conv_id", "mark", "length").mapInArrow(join_equal, _RUN), "conversation-runs")
    shards = runs.repartitionByRange("path").sortWithinPartitions("path", "first_id")
    nodes = written(shards.mapInArrow(partial(grow_trees, shard_turns=shard_turns), _NODE), "conversation-nodes")

    totals = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.first(name).alias(name) for name in ("parent_key", "length", "depth")]
    parts = nodes.where("key is not null").groupBy("key").agg(*same, F.min("conv_id").alias("conv_id"), *totals, F.max("ends_sha256").alias("ends_sha256"))
    parts = written(parts, "conversation-parts")
    columns = ["key", "parent_key", "length", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    in_order = parts.repartition(1).sortWithinPartitions("depth").select(columns)
    done = in_order.mapInArrow(complete_parts, "key binary, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
    done = written(done, "conversation-merged")

    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where("key is null")
    merged = done.join(parts.select("key", "parent_key", "depth", "ends_sha256"), "key").select(*[c for c in result if c != "parent_conv_id"], "parent_key")
    beside = inner.where("parent_key is not null").select(merged.columns).union(merged)
    names = done.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    tree = inner.where("parent_key is null").select(result).union(beside.join(names, "parent_key", "left").select(result))
    return tree.fillna(hashlib.sha256().hexdigest(), "ends_sha256")
