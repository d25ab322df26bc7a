"""The prefix trie of a conversation corpus, with totals per node.

Conversations that start with the same turns share the nodes of those turns.
Such a trie shows how much encoding work a shared prefix saves and where
conversations branch.

A conversation becomes a path: one fixed-size element per turn.  Paths are
sorted into shards between splitters, which are some of the paths.  A node
whose members lie in several shards is a prefix of a splitter, so the trie of
the splitters alone, the skeleton, names every node that a shard can't finish.
The skeleton is sent to all tasks.  Each task goes through its shards in
order and finishes all other nodes by itself; for skeleton nodes it returns
partial totals, which are then combined.
"""

from __future__ import annotations

import hashlib
import struct
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.session import materialize, shuffle_partitions

#: Bytes of a path element: 12 of the turn's digest and 4 with its words.
ELEMENT = 16
#: Paths that are sampled for each shard; they balance the shards and don't affect the result.
SAMPLES = 20
#: A shard returns the ids of conversations that end at a skeleton node in pieces of about this many characters.
PIECE = 1 << 20
BATCH = 10_000

_NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
_SHARD_ROW = f"{_NODE}, node int, parent int, shard int, piece int, ends string"
_NAMES = [part.split()[0] for part in _SHARD_ROW.split(", ")]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path`` of each conversation; texts stay behind.

    Turns are in the order of ``turn``, null first; equal ones are ordered
    by their digest.  Null roles and texts count as empty.  Rows without a
    ``conv_id`` belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")), 1, 24)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    element = F.concat(digest, F.lpad(F.hex(words), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("bigint"), F.struct("turn", element.alias("element")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    elements = F.sort_array(F.collect_list("at"))["element"]
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(F.array_join(elements, "")).alias("path"))


@dataclass
class Skeleton:
    """The splitters in order and the trie of their paths; node 0 is the root."""

    splitters: list[tuple[bytes, int]]
    children: dict[tuple[int, bytes], int] = field(default_factory=dict)
    #: Per node: its parent, depth and words; of the root, nothing.
    nodes: list[tuple[int, int, int]] = field(default_factory=lambda: [(-1, 0, 0)])

    def __post_init__(self):
        for path, _ in self.splitters:
            node = 0
            for depth, place in enumerate(range(0, len(path), ELEMENT), 1):
                element = path[place : place + ELEMENT]
                if (node, element) not in self.children:
                    self.children[node, element] = len(self.nodes)
                    self.nodes.append((node, depth, _words(element)))
                node = self.children[node, element]

    def shard(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id))


def _words(element: bytes) -> int:
    return struct.unpack(">I", element[-4:])[0]


class _Ends:
    """The ids of the conversations that end at a node, in ascending order, as one digest or in pieces."""

    def __init__(self, digest: bool):
        self.digest = hashlib.sha256() if digest else None
        self.pieces, self.ids, self.size, self.some = [], [], 0, False

    def add(self, conv_id: int) -> None:
        text = str(conv_id)
        if self.digest:
            self.digest.update((("," if self.some else "") + text).encode())
        else:
            self.ids.append(text)
            self.size += len(text) + 1
            if self.size > PIECE:
                self.flush()
        self.some = True

    def flush(self) -> None:
        if self.ids:
            self.pieces.append(",".join(self.ids))
            self.ids, self.size = [], 0


class _Node:
    """A node on the path of the present conversation, with the totals of what has been seen below it."""

    __slots__ = ("children", "convs", "done", "ends", "first", "leaves", "number", "saved", "words")

    def __init__(self, number: int | None, words: int):
        self.number, self.words = number, words
        self.convs = self.children = self.leaves = self.saved = 0
        self.first: int | None = None
        self.ends: _Ends | None = None
        self.done: list[tuple] = []  # finished children, which wait for this node's smallest member


_NO_ENDS = hashlib.sha256().hexdigest()


class _Shard:
    """Goes through the sorted paths of one shard."""

    def __init__(self, shard: int, skeleton: Skeleton):
        self.number, self.skeleton = shard, skeleton
        self.path, self.open, self.out = b"", [_Node(0, 0)], []

    def add(self, path: bytes, conv_id: int) -> None:
        same = _shared(self.path, path)
        while len(self.open) > same + 1:
            self._close()
        for place in range(same * ELEMENT, len(path), ELEMENT):
            element, above = path[place : place + ELEMENT], self.open[-1].number
            self.open.append(_Node(None if above is None else self.skeleton.children.get((above, element)), _words(element)))
        self.path = path
        top = self.open[-1]
        if top.ends is None:
            top.ends = _Ends(digest=top.number is None)
        top.ends.add(conv_id)
        top.convs += 1
        top.first = conv_id if top.first is None else min(top.first, conv_id)

    def finish(self) -> list[tuple]:
        while self.open:
            self._close()
        return self.out

    def _close(self) -> None:
        """Finish the deepest open node and add it to the one above; counts reach a node when those below it close."""
        node, depth = self.open.pop(), len(self.open)
        above = self.open[-1] if self.open else None
        if above:
            above.convs += node.convs
            above.first = node.first if above.first is None else min(above.first, node.first)
        if node.number is not None:
            self._return_partial(node, depth)
            return
        for child in node.done:
            self.out.append((*child[:2], node.first, *child[3:]))
        saved, leaves = node.saved + (node.convs - 1) * node.words, node.leaves or 1
        ends = node.ends.digest.hexdigest() if node.ends else _NO_ENDS
        row = (node.first, depth, None, node.convs, node.children, leaves, saved, ends, None, above.number, self.number, 0, None)
        above.children += 1
        above.leaves += leaves
        above.saved += saved
        (above.done if above.number is None else self.out).append(row)

    def _return_partial(self, node: _Node, depth: int) -> None:
        """Totals of a skeleton node without what its children in the skeleton have."""
        pieces = [None]
        if node.ends:
            node.ends.flush()
            pieces = node.ends.pieces
        totals = (node.first, depth, None, node.convs, node.children, node.leaves, node.saved)
        for i, piece in enumerate(pieces):
            self.out.append((*(totals if i == 0 else (None,) * 7), None, node.number, None, self.number, i, piece))


def _shared(a: bytes, b: bytes) -> int:
    """How many elements two paths have in common at the start."""
    low, high = 0, min(len(a), len(b)) // ELEMENT
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * ELEMENT : middle * ELEMENT] == b[low * ELEMENT : middle * ELEMENT]:
            low = middle
        else:
            high = middle - 1
    return low


def _splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Places that cut the sorted paths into about ``shards`` equal parts, from a sample.

    Each is cut to the turns that tell it from the path before it.  Only
    equal paths are told apart by their conversation.
    """
    share = min(1.0, SAMPLES * shards / max(1, paths.count()))
    sample = paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    found = sorted((bytes(path), conv_id) for path, conv_id in sample.select("path", "conv_id").collect())
    out = []
    for i in range(SAMPLES, len(found), SAMPLES):
        (before, _), (path, conv_id) = found[i - 1], found[i]
        out.append((path, conv_id) if before == path else (path[: (_shared(before, path) + 1) * ELEMENT], -(1 << 63)))
    return out


def _finish_shards(rows: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Finished nodes (``node`` is null) and partial totals of skeleton nodes, shard by shard."""
    schema = pa.schema([(name, pa.string() if name.startswith("ends") else pa.int32() if name in ("node", "parent", "shard", "piece") else pa.int64()) for name in _NAMES])

    def batch(held: list[tuple]) -> pa.RecordBatch:
        columns = zip(*held, strict=True)
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, schema.types, strict=True)], schema=schema)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            keys = zip(rows.column("path").to_pylist(), rows.column("conv_id").to_pylist(), strict=True)
            yield rows.append_column("shard", pa.array([skeleton.shard(*key) for key in keys], pa.int32()))

    def go_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for rows in batches:
            for number, path, conv_id in zip(*(rows.column(name).to_pylist() for name in ("shard", "path", "conv_id")), strict=True):
                if shard is None or number != shard.number:
                    if shard and shard.finish():
                        yield batch(shard.out)
                    shard = _Shard(number, skeleton)
                shard.add(path, conv_id)
                if len(shard.out) > BATCH:
                    yield batch(shard.out)
                    shard.out = []
        if shard and shard.finish():
            yield batch(shard.out)

    numbered = rows.select("conv_id", "path").mapInArrow(number, "conv_id bigint, path binary, shard int")
    dealt = numbered.repartitionById(len(skeleton.splitters) + 1, "shard").sortWithinPartitions("shard", "path", "conv_id")
    return dealt.mapInArrow(go_through, _SHARD_ROW)


def _digest_pieces(pieces: DataFrame) -> DataFrame:
    """``node, digest`` of the ids that several shards found for a node; one piece is in memory at a time."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for rows in batches:
            for number, piece in zip(rows.column("node").to_pylist(), rows.column("ends").to_pylist(), strict=True):
                if number != node:
                    if state:
                        yield pa.record_batch([pa.array([node], pa.int32()), pa.array([state.hexdigest()])], ["node", "digest"])
                    node, state = number, hashlib.sha256(piece.encode())
                else:
                    state.update(b"," + piece.encode())
        if state:
            yield pa.record_batch([pa.array([node], pa.int32()), pa.array([state.hexdigest()])], ["node", "digest"])

    ordered = pieces.where("ends IS NOT NULL").select("node", "shard", "piece", "ends").repartition("node").sortWithinPartitions("node", "shard", "piece")
    return ordered.mapInArrow(digest, "node int, digest string")


def _combine(skeleton: Skeleton, partial: DataFrame) -> list[tuple]:
    """The finished skeleton nodes, each with its number; children have higher numbers than their parents."""
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    totals = {row["node"]: row.asDict() for row in partial.groupBy("node").agg(F.min("conv_id").alias("conv_id"), *sums).collect()}
    digests = dict(_digest_pieces(partial).collect())
    for node in sorted(totals, reverse=True):
        parent, _, words = skeleton.nodes[node]
        total = totals[node]
        total["n_leaves"] = total["n_leaves"] or 1
        total["saved_tokens"] += (total["n_convs"] - 1) * words
        if node:
            above = totals[parent]
            above["n_children"] += 1
            above["n_leaves"] += total["n_leaves"]
            above["saved_tokens"] += total["saved_tokens"]
    return [(total["conv_id"], skeleton.nodes[node][1], totals[skeleton.nodes[node][0]]["conv_id"] if node else None, total["n_convs"],
             total["n_children"], total["n_leaves"], total["saved_tokens"], digests.get(node, _NO_ENDS), node) for node, total in totals.items()]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """One row per distinct sequence of first turns that some conversation starts with, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; other columns are not read.
    ``conversations`` may name further ``conv_id``s, which have no turns.
    Repeated rows are repeated turns.  Without conversations there are no
    nodes.

    Per node: ``conv_id``, its smallest member (members start with the
    node's turns); ``depth``, its number of turns; ``parent_conv_id``;
    ``n_convs``, its members; ``n_children``; ``n_leaves``, the childless
    nodes below it or itself; ``saved_tokens``, the words that needn't be
    encoded again when members share this node and those below it; and
    ``ends_sha256``, a digest of the ids of the members that end here.

    Memory: a task holds one conversation's path (16 bytes a turn) and the
    nodes of its shard that wait for their parent.  The driver and every
    task hold the skeleton, at most one path per shard.
    """
    paths = materialize(conversation_paths(turns, conversations), "paths")
    skeleton = Skeleton(_splitters(paths, shards or shuffle_partitions(turns.sparkSession)))
    rows = materialize(_finish_shards(paths, skeleton), "nodes")
    combined = _combine(skeleton, rows.where("node IS NOT NULL"))
    shared = turns.sparkSession.createDataFrame(combined, f"{_NODE}, node int")
    parents = F.broadcast(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("known")))
    columns = [part.split()[0] for part in _NODE.split(", ")]
    finished = rows.where("node IS NULL").join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "known"))
    return finished.select(columns).unionByName(shared.select(columns))
