"""The trie of conversation openings: which conversations begin alike, and what sharing saves.

Each turn has an id of fixed width, made of its role and text, so a conversation is a byte
string, and its first turns are a prefix of that. The strings are sorted across the cluster.
Every task reads its range in portions and keeps each in an adaptive radix tree: nodes grow
through four layouts as they get children, and bytes without a branch are kept as one path. At
depths where a turn ends, the tree gives a node of the trie.

Openings that several portions share come out of each of them, with sums over the part of the
subtree seen there. Since the portions are sorted, just the openings that the last string of one
and the first of the next have in common are counted twice, and are corrected. So the hottest
opening costs one row for each portion.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.storage import saved

TURN_BYTES = 16  # 12 of a digest, then the number of words
PORTION_BYTES = 4 << 20  # of conversations kept in one tree
_ROOT = bytes(16)

_FIELDS = {
    "node": "binary",
    "parent": "binary",
    "depth": "long",
    "conv_id": "long",
    "n_convs": "long",
    "n_children": "long",
    "n_leaves": "long",
    "saved_tokens": "long",
    "ends_sha256": "string",  # of the conversations that end here, if all are in this portion
    "ends": "string",  # these conversations, if there may be more elsewhere
    "task": "int",
    "portion": "int",
    "first": "binary",  # on one row for each task, its first and last conversation
    "last": "binary",
}


class Node:
    """A node of the radix tree and the path that leads to it. Up to 16 children are found in a
    list of bytes, up to 48 through a table of places, and more stand at their byte."""

    __slots__ = ("path", "ends", "bytes", "children")

    def __init__(self, path: bytes):
        self.path, self.ends, self.bytes, self.children = path, [], bytearray(), []

    def get(self, byte: int) -> Node | None:
        if len(self.children) == 256:
            return self.children[byte]
        if len(self.bytes) == 256:
            place = self.bytes[byte]
            return self.children[place - 1] if place else None
        place = self.bytes.find(byte)
        return self.children[place] if place >= 0 else None

    def put(self, byte: int, child: Node) -> None:
        if len(self.children) == 256:
            self.children[byte] = child
            return
        if len(self.children) == 16 and len(self.bytes) == 16:
            table = bytearray(256)
            for place, known in enumerate(self.bytes):
                table[known] = place + 1
            self.bytes = table
        elif len(self.children) == 48:
            self.children = [self.children[place - 1] if place else None for place in self.bytes]
            self.bytes = bytearray()
            self.children[byte] = child
            return
        self.children.append(child)
        if len(self.bytes) == 256:
            self.bytes[byte] = len(self.children)
        else:
            self.bytes.append(byte)

    def items(self) -> Iterator[tuple[int, Node]]:
        if len(self.children) == 256:
            return ((byte, child) for byte, child in enumerate(self.children) if child)
        if len(self.bytes) == 256:
            return ((byte, self.children[place - 1]) for byte, place in enumerate(self.bytes) if place)
        return zip(self.bytes, self.children)


def common(a: bytes, b: bytes) -> int:
    """How many bytes two strings share at their start."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differ.bit_length() + 7) // 8


def insert(root: Node, key: bytes) -> Node:
    """The node at which ``key`` ends, made if it isn't there."""
    node, at = root, 0
    while True:
        same = len(node.path) if key.startswith(node.path, at) else common(node.path, key[at : at + len(node.path)])
        if same < len(node.path):  # the path branches: what follows goes below
            below = Node(node.path[same + 1 :])
            below.ends, below.bytes, below.children = node.ends, node.bytes, node.children
            branch = node.path[same]
            node.path, node.ends, node.bytes, node.children = node.path[:same], [], bytearray(), []
            node.put(branch, below)
        at += same
        if at == len(key):
            return node
        child = node.get(key[at])
        if child is None:
            child = Node(key[at + 1 :])
            node.put(key[at], child)
            return child
        node, at = child, at + 1


def _below(node: bytes, turn: bytes) -> bytes:
    """The name of the trie node one turn below another."""
    return hashlib.blake2b(node + turn, digest_size=16).digest()


def _words(turn: bytes) -> int:
    return int.from_bytes(turn[-4:])


def _digest(ends: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()


def trie_rows(root: Node, open_ends: set[int]) -> list[dict]:
    """The trie nodes of a radix tree, each with sums over its subtree. Nodes at which a
    conversation of ``open_ends`` ends list their ends instead of a digest."""
    rows, parents = [], []
    waiting = [(root, root.path, -1, _ROOT)]
    while waiting:
        node, path, above, name = waiting.pop()
        if above < 0:
            rows.append({"node": name, "parent": None, "depth": 0, "words": 0, "ends": []})
            parents.append(-1)
            above = 0
        whole = len(path) - len(path) % TURN_BYTES
        for a in range(0, whole, TURN_BYTES):
            turn, parent = path[a : a + TURN_BYTES], name
            name = _below(name, turn)
            rows.append({"node": name, "parent": parent, "depth": rows[above]["depth"] + 1, "words": _words(turn), "ends": []})
            parents.append(above)
            above = len(rows) - 1
        rows[above]["ends"] += node.ends
        waiting += [(child, path[whole:] + bytes([byte]) + child.path, above, name) for byte, child in node.items()]
    for row in rows:
        ends = row.pop("ends")
        row |= {"n_convs": len(ends), "conv_id": min(ends, default=None), "n_children": 0, "n_leaves": 0, "saved_tokens": 0}
        if ends:
            row |= {"ends": ",".join(map(str, ends))} if open_ends & {ends[0], ends[-1]} else {"ends_sha256": _digest(ends)}
    for row, parent in zip(reversed(rows), reversed(parents)):  # children come after their parents
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row.pop("words")
        if parent >= 0:
            above = rows[parent]
            above["n_children"] += 1
            above["conv_id"] = row["conv_id"] if above["conv_id"] is None else min(above["conv_id"], row["conv_id"])
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                above[name] += row[name]
    return rows


def corrections(last: bytes, first: bytes) -> list[dict]:
    """What two neighbouring portions count twice, ending with ``last`` and beginning with
    ``first``: the turns both share, as children and as text, and ``last`` as a leaf if
    ``first`` goes on from it."""
    shared = common(last, first) // TURN_BYTES
    turns = [first[i * TURN_BYTES : (i + 1) * TURN_BYTES] for i in range(shared)]
    no_leaf = -1 if shared * TURN_BYTES == len(last) else 0
    rows, name, words = [], _ROOT, sum(map(_words, turns))
    for depth in range(shared + 1):
        if depth:
            name = _below(name, turns[depth - 1])
        rows.append({"node": name, "n_convs": 0, "n_children": -(depth < shared), "n_leaves": no_leaf, "saved_tokens": words})
        words -= _words(turns[depth - 1]) if depth else 0
    return rows


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"binary": pa.binary(), "long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r.get(name) for r in rows], kinds[kind]) for name, kind in _FIELDS.items()], list(_FIELDS))


def _grow(portion_bytes: int):
    """Turn sorted conversations into partial trie nodes, portion by portion."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, portion, edges = TaskContext.get().partitionId(), 0, []
        root, size, first, last, ids = Node(b""), 0, b"", b"", []

        def finished() -> pa.RecordBatch:
            rows = [row | {"task": task, "portion": portion} for row in trie_rows(root, {ids[0], ids[-1]})]
            if edges:
                rows += corrections(edges[-1], first)
            edges[:] = [edges[0] if edges else first, last]
            return _batch(rows)

        for batch in batches:
            for conv_id, key in zip(batch["conv_id"].to_pylist(), batch["key"].to_pylist()):
                if not ids:
                    first = key
                insert(root, key).ends.append(conv_id)
                ids[1:] = [conv_id]
                last, size = key, size + len(key) + TURN_BYTES
                if size >= portion_bytes:
                    yield finished()
                    root, size, ids, portion = Node(b""), 0, [], portion + 1
        if ids:
            yield finished()
        if edges:
            yield _batch([{"task": task, "first": edges[0], "last": edges[1]}])

    return grow


def _correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for last, first in zip(batch["before"].to_pylist(), batch["first"].to_pylist()):
            yield _batch(corrections(last, first))


def _join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of ends listed in several rows, which come in order: one row is held at a time."""
    node, digest = None, None
    for batch in batches:
        for name, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if name == node:
                digest.update(b",")
            else:
                if node is not None:
                    yield _batch([{"node": node, "ends_sha256": digest.hexdigest()}])
                node, digest = name, hashlib.sha256()
            digest.update(ends.encode())
    if node is not None:
        yield _batch([{"node": node, "ends_sha256": digest.hexdigest()}])


def conversation_keys(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``key``, the ids of its turns in order."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 2 * TURN_BYTES - 8)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    turn = F.struct(F.col("turn").isNotNull(), "turn", F.concat(digest, F.lpad(F.hex(words), 8, "0")).alias("id"))
    listed = turns.select("conv_id", turn.alias("turn"))
    if conv_ids is not None:
        listed = listed.unionByName(conv_ids.select("conv_id"), allowMissingColumns=True)
    # A null turn isn't gathered.
    ids = F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["id"])
    return listed.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(ids, "")).alias("key"))


def prefix_nodes(turns: DataFrame, conv_ids: DataFrame | None = None, portion_bytes: int = PORTION_BYTES) -> DataFrame:
    """A row for each distinct opening of the conversations in ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``), from the empty one on.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns,
    ``parent_conv_id`` the ``conv_id`` one turn less deep, ``n_convs`` how many conversations
    begin so, ``n_children`` and ``n_leaves`` how many openings follow directly and how many
    below are the last. ``saved_tokens`` are the words that needn't be read again if every
    opening here and below is read once. ``ends_sha256`` is a digest of the conversations that
    end here.

    Turns go in the order of ``turn``, null first, and those of one number in some fixed order;
    repeated rows are turns of their own. A null role or text is empty. Rows without ``conv_id``
    take no part. ``conv_ids`` lists conversations that may have no turns. Without any
    conversation there are no rows. The turn ids of one conversation must fit in memory."""
    keys = conversation_keys(turns, conv_ids).repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    schema = ", ".join(f"{name} {kind}" for name, kind in _FIELDS.items())
    grown = saved(keys.mapInArrow(_grow(portion_bytes), schema), "openings")

    edges = grown.where("first is not null")  # one row for each task
    edges = edges.select("first", F.lag("last").over(Window.orderBy("task")).alias("before")).where("before is not null")
    listed = grown.where("ends is not null").select("node", "ends", "task", "portion")
    ends = listed.repartition("node").sortWithinPartitions("node", "task", "portion").mapInArrow(_join_ends, schema)
    parts = grown.where("node is not null").unionByName(edges.mapInArrow(_correct, schema)).unionByName(ends)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    smallest = [F.min(c).alias(c) for c in ("parent", "depth", "conv_id", "ends_sha256")]
    nodes = saved(parts.groupBy("node").agg(*sums, *smallest), "opening-nodes")

    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
