"""Merge conversations that start alike into one tree, whose nodes are their distinct prefixes.

A prefix has a 128-bit digest.  Tasks take conversations in shards of a bounded size.  The
distinct digests of a shard get slots by a minimal perfect hash, which checks the digest stored
in a slot; counts are then flat arrays, and each slot knows that of its parent.  Sums
over subtrees follow from one pass from the deepest slots up.

A node occurs in the shards of all its members, each with the whole way up to the root.  So
what shards find adds up: of all members the smallest conversation owns a node, and
only its row counts the node itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludotheque.llm.words import mixed
from ludotheque.session import materialize

#: Rows of a shard.
SHARD_ROWS = 1 << 17
#: Nodes with more than this share of all nodes as children are joined apart: at most 1000.
HOT_SHARE = 0.001
_SUMS = ("n_convs", "n_children", "n_leaves", "saved")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _digests(column: pa.Array) -> np.ndarray:
    """Digests as rows of two 64-bit numbers; null is zero."""
    zero = bytes(16)
    return np.frombuffer(b"".join([v or zero for v in column.to_pylist()]), np.uint64).reshape(-1, 2)


def _binary(digests: np.ndarray) -> pa.Array:
    digests = np.ascontiguousarray(digests)
    ends = np.arange(len(digests) + 1, dtype=np.int32) * 16
    return pa.Array.from_buffers(pa.binary(), len(digests), [None, pa.py_buffer(ends), pa.py_buffer(digests)])


def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of every prefix of conversations, and whether the conversation ends there.
    They come one after the other, each with an empty first row.  A prefix adds up digests of
    its turns that depend on their places.  The last row of a batch waits for the next batch,
    which shows whether it ends a conversation."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        convs, sizes = (batch.column(c).to_numpy() for c in ("conv_id", "size"))
        start = np.flatnonzero(batch.column("digest").is_null().to_numpy(zero_copy_only=False))
        place = np.arange(len(convs))
        since = np.searchsorted(start, place, side="right") - 1
        goes_on = since < 0
        depths = np.where(goes_on, place + (held[1][0] + 1 if held else 0), place - np.append(start, 0)[since])
        own = mixed(_digests(batch.column("digest")) + depths.astype(np.uint64)[:, None] * _ODD)
        own[depths == 0] = 0
        sums = np.cumsum(own, axis=0)
        nodes = sums - np.where(goes_on[:, None], np.uint64(0), sums[np.append(start, 0)[since]])
        if held:
            nodes[goes_on] += held[2]
        parents = np.concatenate([held[2] if held else nodes[:1], nodes[:-1]])
        parents[depths == 0] = 0
        rows = [convs, depths, nodes, parents, sizes]
        if held:
            rows = [np.concatenate(both) for both in zip(held, rows)]
        yield _prefix_rows([r[:-1] for r in rows], rows[1][1:] == 0)
        held = [r[-1:] for r in rows]
    if held:
        yield _prefix_rows(held, np.array([True]))


def _prefix_rows(rows: list[np.ndarray], last: np.ndarray) -> pa.RecordBatch:
    convs, depths, nodes, parents, sizes = rows
    return pa.RecordBatch.from_arrays([pa.array(convs), pa.array(depths), _binary(nodes), _binary(parents), pa.array(sizes), pa.array(last)],
                                      ["conv_id", "depth", "node", "parent", "size", "last"])


def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(keys[:, 0] + np.uint64(level * int(_ODD) % 2**64) ^ keys[:, 1]) % np.uint64(size)).astype(np.int64)


class SlotTable:
    """A minimal perfect hash of distinct digests: each has a slot of its own, from 0 on.

    Digests that are alone in their cell of a level get a slot there, the others go on to the
    next level."""

    def __init__(self, keys: np.ndarray) -> None:
        order = np.lexsort(keys.T)
        keys = keys[order]
        keys = keys[np.append(True, (keys[1:] != keys[:-1]).any(axis=1))[:len(keys)]]
        self.levels, rest, first = [], keys, 0
        while len(rest):
            at = _cells(rest, len(self.levels), 2 * len(rest))
            alone = np.bincount(at, minlength=2 * len(rest)) == 1
            self.levels.append((alone, first + np.cumsum(alone) - 1))
            first += int(alone.sum())
            rest = rest[~alone[at]]
        self.keys = np.zeros_like(keys)
        self.keys[self._place(keys)] = keys

    def _place(self, keys: np.ndarray) -> np.ndarray:
        found, rest = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, slot) in enumerate(self.levels):
            at = _cells(keys[rest], level, len(alone))
            here = alone[at]
            found[rest[here]] = slot[at[here]]
            rest = rest[~here]
        return found

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those not in the table."""
        found = self._place(keys)
        return np.where((self.keys[found] == keys).all(axis=1) & (found >= 0), found, -1) if len(self.keys) else found


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[pa.Table, bool]]:
    """Conversations in shards of about ``most`` rows, and whether the shard's only conversation
    goes on in the next one.  A node's owner row stays with the row that follows it."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        while rows > most:
            table = pa.Table.from_batches(held)
            convs = table.column("conv_id").to_numpy()
            end = int(np.searchsorted(convs, convs[-1]))
            if not end:
                end = int(np.flatnonzero(~table.column("owner").to_numpy()[:rows - 1])[-1]) + 1
                yield table.slice(0, end), True
            else:
                yield table.slice(0, end), False
            held, rows = table.slice(end).to_batches(), rows - end
            if rows <= most or convs[end] == convs[-1]:
                break
    if rows:
        yield pa.Table.from_batches(held), False


def subtree_sums(batches: Iterator[pa.RecordBatch], most: int = SHARD_ROWS) -> Iterator[pa.RecordBatch]:
    """What each shard adds to its nodes: members, children, leaves and characters saved.
    Rows come by conversation and from the deepest prefix up; the row of an owner comes first."""
    leaves_below = saved_below = child_below = 0
    for table, goes_on in _shards(batches, most):
        marks = table.column("owner").to_numpy()
        rows = np.flatnonzero(~marks)
        owned = np.append(False, marks[:-1])[rows]
        leaves = (owned & np.append(False, table.column("last").to_numpy()[:-1])[rows]).astype(np.int64)
        table = table.take(pa.array(rows))
        convs, depths, sizes = (table.column(c).to_numpy() for c in ("conv_id", "depth", "size"))
        nodes, parents = (_digests(table.column(c)) for c in ("node", "parent"))
        saved = np.where(owned, 0, sizes)
        leaves[0] += leaves_below
        saved[0] += saved_below
        slots = SlotTable(nodes)
        own, up = slots.slots(nodes), slots.slots(parents)
        up[depths == 0] = -1
        n = len(slots.keys)
        sums = np.zeros((n, 4), np.int64)
        np.add.at(sums, own, np.stack([np.ones_like(saved), np.zeros_like(saved), leaves, saved], axis=1))
        np.add.at(sums[:, 1], up[owned & (up >= 0)], 1)
        sums[own[0], 1] += child_below
        leaves_below, saved_below, child_below = (int(leaves.sum()), int(saved.sum()), int(owned[-1])) if goes_on else (0, 0, 0)
        parent, depth, first, above = np.full(n, -1), np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.zeros((n, 2), np.uint64)
        parent[own], depth[own], above[own] = up, depths, parents
        np.minimum.at(first, own, convs)
        order = np.argsort(-depth, kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
            level = level[parent[level] >= 0]
            np.add.at(sums[:, 2:], parent[level], sums[level, 2:])
        yield pa.RecordBatch.from_arrays(
            [_binary(slots.keys), _binary(above), pa.array(depth), pa.array(first), *(pa.array(sums[:, i]) for i in range(4))],
            ["node", "parent", "depth", "conv_id", *_SUMS])


def _ends(ends: DataFrame) -> DataFrame:
    """A digest of all conversations that end at a node, in ascending order: node, ends_sha256.
    Sorted ids are joined to pieces of text first, so that a node with very many of them leaves
    little work to the one task that hashes them."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, convs = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
            cuts = [i for i in range(len(nodes)) if not i or nodes[i] != nodes[i - 1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([nodes[i] for i in cuts], pa.binary()), pa.array([convs[i] for i in cuts], pa.int64()),
                 pa.array([",".join(map(str, convs[i:j])) for i, j in zip(cuts, [*cuts[1:], len(nodes)])], pa.string())],
                ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if own != node:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = own, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield rows(done)
        if state:
            yield rows([(node, state.hexdigest())])

    def rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))],
                                          ["node", "ends_sha256"])

    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        join, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all prefixes of conversations, from the empty one down.

    ``turns``: conv_id, turn, role, text; a null role or text is empty.  Turns follow each other
    by turn, null first, and then by a digest of role and text.  Rows without conv_id are left
    out.  ``conversations`` may name more of them (conv_id), which then have no turns.

    Returns a row for each distinct prefix: conv_id (the smallest of its members, the
    conversations that start with it), depth (its turns), parent_conv_id, n_convs (members),
    n_children, n_leaves (nodes without children in its subtree), saved (characters that its
    subtree's turns hold beyond one copy of each) and ends_sha256 (of the ids, joined by commas,
    of the members that end here).  Without conversations there are no rows.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    told = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("kind"), "turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.length(text).cast("long").alias("size"))
    ids = told.select("conv_id") if conversations is None else told.select("conv_id").unionAll(conversations.select("conv_id"))
    starts = ids.where("conv_id is not null").distinct().select(
        "conv_id", F.lit(0), F.lit(None).cast(turns.schema["turn"].dataType), F.lit(None).cast("binary"), F.lit(0).cast("long"))
    rows = told.unionAll(starts).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "digest")
    paths = materialize(rows.mapInArrow(prefixes, "conv_id long, depth long, node binary, parent binary, size long, last boolean"), "prefixes")
    members = paths.groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), F.min("last").alias("leaf"))
    owners = members.select("conv_id", "depth", F.lit(None).cast("binary"), F.lit(None).cast("binary"), F.lit(0).cast("long"), "leaf", F.lit(True))
    sums = (paths.withColumn("owner", F.lit(False)).unionAll(owners).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.desc("depth"), F.desc("owner"))
            .mapInArrow(subtree_sums, "node binary, parent binary, depth long, conv_id long, " + ", ".join(f"{c} long" for c in _SUMS)))
    nodes = materialize(sums.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _SUMS]), "nodes")
    found = _with_parents(nodes).join(_ends(paths.where("last").select("node", "conv_id")), "node", "left")
    return found.select("conv_id", "depth", "parent_conv_id", *_SUMS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add the smallest member of each node's parent.  Parents that hold a large share of all
    nodes as children are few, and joined without a shuffle."""
    parents = nodes.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    hot = parents.where(F.col("n_children") > HOT_SHARE * nodes.count()).drop("n_children")
    below = nodes.where("depth > 0").join(F.broadcast(hot), F.col("parent") == F.col("up"), "left").drop("up")
    others = below.where("parent_conv_id is null").drop("parent_conv_id").join(parents.drop("n_children"), F.col("parent") == F.col("up")).drop("up")
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return below.where("parent_conv_id is not null").unionByName(others).unionByName(root)
