"""The trie of shared beginnings of conversations.

A node is a distinct sequence of first turns; conversations that begin with it are its
members. A server that keeps the state of each node computes shared turns once, and
``saved_tokens`` says how much that saves.

Every turn gets a digest of itself and all turns before it. A conversation's key is these
digests in a row, so keys sort in the order of the trie, and two neighbours share as many
turns as leading digests. Tasks build the forest of their own part of the sorted keys by
union-find: neighbours are joined from the deepest shared turn to the shallowest, and every
join gives the shared node another child. Nodes that reach over the edge of a part are built
in each; all that is counted of them adds up, so they are then merged by their digest.

Edge cases: a null role or text counts as an empty one, null turns as none. Conversations
without turns are members of the root. Repeated rows count each. A null id counts as a
member, but isn't in the list of ids. An empty table has no node, not even a root.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.tables import write_once

DIGEST = 16
IDS_AT_ONCE = 1 << 16
BLOCK_TURNS = 500_000

_NODES = "id binary, parent_id binary, parent_conv_id long, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
_NO_IDS = sha256(b"").hexdigest()


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key and turn sizes (bytes of text) of each conversation."""
    for batch in batches:
        keys, sizes, last = [], [], []
        for turns in batch["turns"]:
            digest, parts, lengths = b"", [], []
            for turn in turns.as_py() or []:
                role, text = ((turn[c] or "").encode() for c in ("role", "text"))
                digest = blake2b(b"%s%d %s%s" % (digest, len(role), role, text), digest_size=DIGEST).digest()
                parts.append(digest)
                lengths.append(len(text))
            keys.append(b"".join(parts))
            sizes.append(np.array(lengths, np.int64).tobytes())
            last.append(digest)
        columns = [batch["conv_id"], *(pa.array(x, pa.binary()) for x in (last, keys, sizes))]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "last", "key", "sizes"])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct conversation, from sorted rows of some of its ids each."""
    held, digest = None, None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if held is None or row["last"] != held["last"]:
                if held is not None:
                    out.append(held | {"ends": digest.hexdigest()})
                held, digest, empty = row, sha256(), True
            else:
                held["n"] += row["n"]
                held["conv_id"] = min((x for x in (held["conv_id"], row["conv_id"]) if x is not None), default=None)
            if row["ids"]:
                digest.update(("" if empty else ",").encode() + row["ids"].encode())
                empty = False
        yield _distinct(out)
    if held is not None:
        yield _distinct([held | {"ends": digest.hexdigest()}])


def _distinct(rows: list[dict]) -> pa.RecordBatch:
    schema = pa.schema([("key", pa.binary()), ("sizes", pa.binary()), ("n", pa.int64()), ("conv_id", pa.int64()), ("ends", pa.string())])
    return pa.RecordBatch.from_pylist([{c: r[c] for c in schema.names} for r in rows], schema)


def distinct_conversations(conversations: DataFrame) -> DataFrame:
    """Each distinct sequence of turns, with its number of conversations, least id and digest of ids.

    Ids are first put together in ranges, so that thousands of copies are some rows only.
    """
    encoded = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turns")
    encoded = encoded.mapInArrow(_encode, "conv_id long, last binary, key binary, sizes binary")
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    ranges = encoded.groupBy("last", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("range")).agg(
        F.array_join(ids, ",").alias("ids"),
        F.count(F.lit(1)).alias("n"),
        F.min("conv_id").alias("conv_id"),
        F.first("key").alias("key"),
        F.first("sizes").alias("sizes"),
    )
    ranges = ranges.repartition("last").sortWithinPartitions("last", "range")
    return ranges.mapInArrow(_digest_ids, "key binary, sizes binary, n long, conv_id long, ends string")


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many first turns two keys share; -1 if there is no such neighbour."""
    if a is None or b is None:
        return -1
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:  # equal digests mean that all turns before are equal too
        middle = (low + high + 1) // 2
        here = slice((middle - 1) * DIGEST, middle * DIGEST)
        low, high = (middle, high) if a[here] == b[here] else (low, middle - 1)
    return low


def _least(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


class Forest:
    """The nodes above a run of sorted distinct conversations.

    ``before`` and ``after`` are the keys beside the run. A node that began before the run
    adds neither its text nor itself as a child here: it did so where it began.
    """

    def __init__(self, rows: list[dict], before: bytes | None, after: bytes | None) -> None:
        keys = [before, *(r["key"] for r in rows), after]
        self.rows, self.shared = rows, [shared_turns(a, b) for a, b in zip(keys, keys[1:])]
        self.sizes = [np.frombuffer(r["sizes"], np.int64).tolist() for r in rows]
        self.depth, self.parent, self.row = [], [], []
        self.conv, self.n, self.children, self.leaves, self.saved, self.ends = [], [], [], [], [], []
        self.lead = list(range(len(rows)))  # union-find over rows; the first row leads its component
        self.top = [self._end_node(i) for i in range(len(rows))]
        for i in sorted(range(1, len(rows)), key=lambda i: -self.shared[i]):
            self._join(self._find(i - 1), i, self.shared[i])
        self._lift(0, 0)

    def _add(self, row: int, depth: int, n: int, conv: int | None, children: int, leaves: int, saved: int, ends: str | None) -> int:
        size = self.sizes[row][depth - 1] if depth else 0
        self.row.append(row)
        self.depth.append(depth)
        self.parent.append(-1)
        self.n.append(n)
        self.conv.append(conv)
        self.children.append(children)
        self.leaves.append(leaves)
        self.saved.append(saved + (n - (self.shared[row] < depth)) * size)
        self.ends.append(ends)
        return len(self.n) - 1

    def _end_node(self, i: int) -> int:
        row, depth = self.rows[i], len(self.sizes[i])
        return self._add(i, depth, row["n"], row["conv_id"], 0, int(self.shared[i + 1] < depth), 0, row["ends"])

    def _find(self, i: int) -> int:
        while self.lead[i] != i:
            self.lead[i] = self.lead[self.lead[i]]
            i = self.lead[i]
        return i

    def _lift(self, lead: int, depth: int) -> int:
        """Add the nodes from a component's top up to ``depth``."""
        top = self.top[lead]
        while self.depth[top] > depth:
            new = int(self.shared[lead] < self.depth[top])
            above = self._add(lead, self.depth[top] - 1, self.n[top], self.conv[top], new, self.leaves[top], self.saved[top], None)
            self.parent[top] = top = above
        self.top[lead] = top
        return top

    def _join(self, left: int, right: int, depth: int) -> None:
        """Hang the component that begins at row ``right`` below the left one's node at ``depth``."""
        node, child = self._lift(left, depth), self._lift(right, depth + 1)
        self.parent[child], self.lead[right] = node, left
        self.n[node] += self.n[child]
        self.conv[node] = _least(self.conv[node], self.conv[child])
        self.children[node] += 1
        self.leaves[node] += self.leaves[child]
        self.saved[node] += self.saved[child] + self.n[child] * (self.sizes[left][depth - 1] if depth else 0)

    def nodes(self) -> pa.RecordBatch:
        """All nodes; those that reach over an edge have their digest as ``id``."""
        shared_out = set()
        for row, limit in ((0, self.shared[0]), (len(self.rows) - 1, self.shared[-1])):
            node = row  # the end nodes were added first, in the order of rows
            while node >= 0:
                if self.depth[node] <= limit:
                    shared_out.add(node)
                node = self.parent[node]
        digest = lambda x: self.rows[self.row[x]]["key"][max(0, self.depth[x] - 1) * DIGEST : self.depth[x] * DIGEST] if x in shared_out else None
        above = self.parent
        columns = {
            "id": pa.array([digest(x) for x in range(len(above))], pa.binary()),
            "parent_id": pa.array([digest(x) for x in above], pa.binary()),
            "parent_conv_id": pa.array([None if x < 0 or x in shared_out else self.conv[x] for x in above], pa.int64()),
        }
        counted = {"depth": self.depth, "conv_id": self.conv, "n_convs": self.n, "n_children": self.children, "n_leaves": self.leaves, "saved_tokens": self.saved}
        columns |= {name: pa.array(values, pa.int64()) for name, values in counted.items()}
        return pa.RecordBatch.from_pydict(columns | {"ends": pa.array(self.ends, pa.string())})


def _build(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[pa.RecordBatch]:
    """Forests of blocks of about ``block_turns`` turns, from rows sorted by ``part`` and ``key``."""
    held, turns, before = [], 0, None
    for batch in batches:
        for row in batch.to_pylist():
            if held and (row["part"] != held[-1]["part"] or turns >= block_turns):
                same = row["part"] == held[-1]["part"]
                yield Forest(held, before, row["key"] if same else held[-1]["after"]).nodes()
                before, held, turns = held[-1]["key"] if same else None, [], 0
            if not held and before is None:
                before = row["before"]
            held.append(row)
            turns += len(row["key"]) // DIGEST + 1
    if held:
        yield Forest(held, before, held[-1]["after"]).nodes()


def build_trie(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per node of the trie of ``conversations`` (``conv_id``, ``turns``: array of role and text).

    A node is named by its smallest member ``conv_id`` and its ``depth``; ``parent_conv_id``
    is that of its parent. ``n_leaves`` and ``saved_tokens`` (bytes of text that need no second
    pass) cover its whole subtree. ``ends_sha256`` digests the ids of members that end here. A task holds
    ``block_turns`` turns at once, or one conversation if that is longer.
    """
    placed = distinct_conversations(conversations).repartitionByRange("key").withColumn("part", F.spark_partition_id())
    placed = write_once(placed, "sorted-conversations")
    in_order = Window.orderBy("part")  # a row per part
    edges = placed.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    edges = edges.select("part", "low", "high", F.lag("high").over(in_order).alias("last_before"), F.lead("low").over(in_order).alias("first_after"))
    rows = placed.join(edges, "part").select(
        "part", "key", "sizes", "n", "conv_id", "ends",
        F.when(F.col("key") == F.col("low"), F.col("last_before")).alias("before"),
        F.when(F.col("key") == F.col("high"), F.col("first_after")).alias("after"),
    )
    nodes = write_once(rows.repartition("part").sortWithinPartitions("part", "key").mapInArrow(partial(_build, block_turns=block_turns), _NODES), "trie-nodes")

    counted = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    merged = nodes.where("id IS NOT NULL").groupBy("id", "depth").agg(
        F.max("parent_id").alias("parent_id"),
        F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in counted),
        F.max("ends").alias("ends"),
    )
    merged = write_once(merged, "merged-nodes")
    columns = ("parent_id", "depth", "conv_id", *counted, "ends")
    every = nodes.where("id IS NULL").select("parent_conv_id", *columns)
    every = every.unionByName(merged.select(F.lit(None).cast("long").alias("parent_conv_id"), *columns))
    parents = merged.select(F.col("id").alias("parent_id"), F.col("conv_id").alias("merged_parent"))
    return every.join(parents, "parent_id", "left").select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "merged_parent").alias("parent_conv_id"),
        *counted,
        F.coalesce("ends", F.lit(_NO_IDS)).alias("ends_sha256"),
    )
