"""The prefix tree of a set of conversations, and what sharing its prefixes saves.

Conversations that start with the same turns share a path from the root. The tree tells how
many tokens a cache of prefixes saves, and where conversations branch.

1. Conversations are dealt to shards by ranges of their turns, so a shard holds whole subtrees,
   apart from the nodes on its first and last path: those may go on in the next shard, and a
   conversation that fills half the corpus does.
2. Subtree totals are found by time-forward processing. Spark sorts a shard's nodes by level,
   the deepest first. Each node takes the messages of its children from a priority queue, adds
   itself and leaves a message for its parent, which comes later. The queue spills to disk.
3. The shards' unfinished nodes, two paths a shard, are joined and go through the same
   procedure once more.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import pickle
import tempfile
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerlens.llm.corpus import stored
from ledgerlens.operators.joins import lookup
from ledgerlens.operators.tiling import default_buckets

QUEUED_IN_MEMORY = 200_000  # messages; more are sorted and written to disk
IDS_IN_A_PIECE = 10_000
_ROWS_OUT = 5_000

_NODE = ("key binary, parent_key binary, depth bigint, size bigint, open boolean, conv_id bigint, n_convs bigint, "
         "ends_sha256 string, ends array<string>")
_TOTALS = "n_children bigint, n_leaves bigint, saved_tokens bigint"


class MessageQueue:
    """A priority queue of tuples that start with their address, larger than memory if need be."""

    def __init__(self, in_memory: int = QUEUED_IN_MEMORY):
        self.in_memory, self.new = in_memory, 0
        self.heap: list[tuple[tuple, int]] = []  # messages, and the run each came from (-1: none)
        self.runs: list[Iterator[tuple]] = []

    def push(self, message: tuple) -> None:
        heapq.heappush(self.heap, (message, -1))
        self.new += 1
        if self.new > self.in_memory:
            self._spill()

    def _spill(self) -> None:
        # Spark gives its workers folders for data that does not outlive a task.
        folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        file = tempfile.TemporaryFile(dir=folder or None)
        for message in sorted(m for m, run in self.heap if run < 0):
            pickle.dump(message, file)
        file.seek(0)
        self.heap = [entry for entry in self.heap if entry[1] >= 0]
        heapq.heapify(self.heap)
        self.runs.append(_pickled(file))
        self.new = 0
        self._refill(len(self.runs) - 1)

    def _refill(self, run: int) -> None:
        message = next(self.runs[run], None)
        if message is not None:
            heapq.heappush(self.heap, (message, run))

    def take(self, address: tuple) -> Iterator[tuple]:
        """Remove and return the messages to ``address``, and drop those to earlier ones."""
        while self.heap and self.heap[0][0][:len(address)] <= address:
            message, run = heapq.heappop(self.heap)
            if run < 0:
                self.new -= 1
            else:
                self._refill(run)
            if message[:len(address)] == address:
                yield message[len(address):]


def _pickled(file) -> Iterator[tuple]:
    with file:
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for lo in range(0, batch.num_rows, _ROWS_OUT):
            yield from batch.slice(lo, _ROWS_OUT).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    kept: list[dict] = []
    for row in rows:
        kept.append(row)
        if len(kept) == _ROWS_OUT:
            yield pa.RecordBatch.from_pylist(kept, schema)
            kept = []
    if kept:
        yield pa.RecordBatch.from_pylist(kept, schema)


_INT = pa.int64()
_NODE_FIELDS = pa.schema([("key", pa.binary()), ("parent_key", pa.binary()), ("depth", _INT), ("size", _INT), ("open", pa.bool_()),
                          ("conv_id", _INT), ("n_convs", _INT), ("ends_sha256", pa.string()), ("ends", pa.list_(pa.string()))])
_TOTAL_FIELDS = pa.schema([*_NODE_FIELDS, ("n_children", _INT), ("n_leaves", _INT), ("saved_tokens", _INT)])
_PLACED_FIELDS = pa.schema([*_TOTAL_FIELDS, ("parent_conv_id", _INT)])


class _Node:
    """A node on the current path of a shard."""

    __slots__ = ("turn", "key", "size", "open", "first", "members", "ends")

    def __init__(self, turn: tuple[int, int] | None, key: bytes, size: int, is_open: bool):
        self.turn, self.key, self.size, self.open = turn, key, size, is_open
        self.first, self.members, self.ends = None, 0, array("q")

    def add(self, first: int, members: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.members += members

    def row(self, depth: int, parent: _Node | None) -> dict:
        pieces = [",".join(map(str, self.ends[lo:lo + IDS_IN_A_PIECE])) for lo in range(0, len(self.ends), IDS_IN_A_PIECE)]
        digest = None if self.open else hashlib.sha256(",".join(pieces).encode()).hexdigest()
        return {"key": self.key, "parent_key": parent and parent.key, "depth": depth, "size": self.size, "open": self.open,
                "conv_id": self.first, "n_convs": self.members, "ends_sha256": digest, "ends": pieces if self.open else None}


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Nodes of a shard's conversations, which come in the order of their turns.

    Only the nodes of one path are held at a time.
    """
    path = [_Node(None, b"", 0, True)]
    first_path = True

    def leave(depth: int) -> Iterator[dict]:
        while len(path) > depth + 1:
            node = path.pop()
            path[-1].add(node.first, node.members)
            yield node.row(len(path), path[-1])

    for batch in batches:
        turns = batch.column("path")
        bounds = turns.offsets.to_pylist()
        a, b, size = (turns.values.field(name).to_pylist() for name in ("a", "b", "size"))
        for row, conv_id in enumerate(batch.column("conv_id").to_pylist()):
            lo, hi = bounds[row], bounds[row + 1]
            shared = 0
            while shared < min(len(path) - 1, hi - lo) and path[shared + 1].turn == (a[lo + shared], b[lo + shared]):
                shared += 1
            yield from leave(shared)
            for k in range(lo + shared, hi):
                turn = (a[k], b[k])
                path.append(_Node(turn, xxh3_128_digest(path[-1].key + b"%d,%d" % turn), size[k], first_path))
            path[-1].ends.append(conv_id)
            path[-1].add(conv_id, 1)
            first_path = False
    if not first_path:
        for node in path:
            node.open = True
        yield from leave(0)
        yield path[0].row(0, None)


def _with_totals(nodes: Iterator[dict]) -> Iterator[dict]:
    """Add subtree totals to nodes that come with the deepest level first, each level by key.

    Open nodes get the totals of what is finished below them and pass nothing on.
    """
    queue = MessageQueue()
    for node in nodes:
        children = leaves = saved = 0
        for _, below_leaves, below_saved in queue.take((-node["depth"], node["key"])):
            children, leaves, saved = children + 1, leaves + below_leaves, saved + below_saved
        if "n_children" in node:  # from earlier, finished parts
            children, leaves, saved = children + node["n_children"], leaves + node["n_leaves"], saved + node["saved_tokens"]
        if not node["open"]:
            leaves = leaves if children else 1
            saved += (node["n_convs"] - 1) * node["size"]
            if node["depth"]:
                queue.push((1 - node["depth"], node["parent_key"], node["key"], leaves, saved))
        yield node | {"n_children": children, "n_leaves": leaves, "saved_tokens": saved}


def _with_parents(nodes: Iterator[dict]) -> Iterator[dict]:
    """Add ``parent_conv_id`` where the parent is finished; nodes come from the top level down, by parent."""
    queue = MessageQueue()
    address = parent = None
    for node in nodes:
        if address != (node["depth"] - 1, node["parent_key"]) and node["depth"]:
            address = (node["depth"] - 1, node["parent_key"])
            parent = next(queue.take(address), (None,))[0]
        if not node["open"] and node["n_children"]:
            queue.push((node["depth"], node["key"], node["conv_id"]))
        yield node | {"parent_conv_id": parent if node["depth"] else None}


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """SHA-256 of each key's pieces of text, which come in order."""
    key = digest = None
    for row in _rows(batches):
        if row["key"] != key:
            if digest:
                yield {"key": key, "ends_sha256": digest.hexdigest()}
            key, digest = row["key"], hashlib.sha256(row["piece"].encode())
        else:
            digest.update(b"," + row["piece"].encode())
    if digest:
        yield {"key": key, "ends_sha256": digest.hexdigest()}


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id`` and ``path``: two hashes and the size of each turn, in order.

    A turn takes a few bytes here, however long its text.
    """
    text = lambda c: F.coalesce(c, F.lit(""))
    turn = F.struct("turn", F.xxhash64(text("role"), text("text")).alias("a"),
                    F.xxhash64(F.lit(1), text("role"), text("text")).alias("b"),
                    F.octet_length(text("text")).cast("bigint").alias("size"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    in_order = F.sort_array(F.collect_list("t"))
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.transform(in_order, lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["size"].alias("size"))).alias("path"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """A row per different sequence of first turns in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is named by ``depth`` and ``conv_id``, its smallest member; ``parent_conv_id`` names its parent.
    ``n_convs`` conversations start with it, ``n_children`` nodes continue it and ``n_leaves`` nodes in its
    subtree (itself included) have no continuation. ``saved_tokens`` adds up, over its subtree, the UTF-8
    bytes of each last turn that a cache of prefixes saves: all but the first time. ``ends_sha256`` is the
    hash of the sorted, comma-joined ids of the conversations that end here.

    Turns are ordered by number, nulls first; those with equal numbers by a hash of their content. Copies
    of a turn are turns. A null role or text is empty. Turns without ``conv_id`` are left out.
    ``conversations`` may name more, without turns; they end at the root, which has no text. Without any
    conversation there is no root. Other columns are ignored.
    """
    paths = stored(_paths(turns, conversations), "conversation-paths")
    order = [F.col("path"), F.col("conv_id")]
    nodes = (paths.repartitionByRange(shards or default_buckets(paths), *order).sortWithinPartitions(*order)
             .mapInArrow(lambda b: _batches(_shard_nodes(b), _NODE_FIELDS), _NODE)
             .sortWithinPartitions(F.col("depth").desc(), "key")
             .mapInArrow(lambda b: _batches(_with_totals(_rows(b)), _TOTAL_FIELDS), f"{_NODE}, {_TOTALS}")
             .sortWithinPartitions("depth", "parent_key")
             .mapInArrow(lambda b: _batches(_with_parents(_rows(b)), _PLACED_FIELDS), f"{_NODE}, {_TOTALS}, parent_conv_id bigint"))
    nodes = stored(nodes, "conversation-nodes")

    pieces = nodes.where("open").select("key", F.col("ends")[0].alias("_first"), F.posexplode("ends").alias("_at", "piece"))
    by_first = F.split("_first", ",")[0].cast("bigint")
    digests = (pieces.withColumn("_first", by_first).repartition("key").sortWithinPartitions("key", "_first", "_at")
               .select("key", "piece").mapInArrow(lambda b: _batches(_joined_digests(b), pa.schema(
                   [("key", pa.binary()), ("ends_sha256", pa.string())])), "key binary, ends_sha256 string"))
    total = lambda c: F.sum(c).alias(c)
    top = (nodes.where("open").groupBy("key", "parent_key", "depth", "size")
           .agg(F.min("conv_id").alias("conv_id"), *map(total, ("n_convs", "n_children", "n_leaves", "saved_tokens")))
           .join(digests, "key", "left")
           .withColumns({"open": F.lit(False), "ends": F.lit(None).cast("array<string>"),
                         "ends_sha256": F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))})
           # Two paths a shard: few rows, however large the corpus.
           .select(*_TOTAL_FIELDS.names).repartition(1).sortWithinPartitions(F.col("depth").desc(), "key")
           .mapInArrow(lambda b: _batches(_with_totals(_rows(b)), _TOTAL_FIELDS), f"{_NODE}, {_TOTALS}"))
    top = stored(top, "conversation-top")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = top.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    finished = nodes.where("NOT open")
    below_top = lookup(finished.where("parent_conv_id IS NULL").drop("parent_conv_id"), parents, "parent_key", "key")
    return (finished.where("parent_conv_id IS NOT NULL").select(*columns)
            .union(below_top.select(*columns))
            .union(top.join(parents, "parent_key", "left").select(*columns)))
