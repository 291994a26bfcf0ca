"""Link near copies among embeddings by traversing pairs of cover trees.

The vectors of a label are cut into blocks, and each block gets a cover tree: nested levels of
centres whose radius halves from level to level.  For each pair of blocks, both trees are
descended together.  Two nodes are left aside when their centres lie further apart than both
covering radii and the distance looked for allow, so the links found are exact.

In data without clusters no bound on distances can spare comparisons, and the work grows with
the square of a label's distinct vectors; it is then spread over more pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from ludotheque.llm.batches import block_pairs
from ludotheque.llm.components import components
from ludotheque.session import materialize

#: Radii of the levels below the root, on the unit sphere.
RADII = (1.0, 0.5, 0.25)
#: Distinct vectors in a block.
BLOCK_ROWS = 1024
#: Distances are compared with this much to spare, against rounding.
SLACK = 1e-9
_VALID = ("vec_id is not null and label is not null and embedding is not null and size(embedding) > 0 "
          "and forall(embedding, x -> coalesce(abs(x) < double('infinity'), false)) and exists(embedding, x -> x <> 0)")


def _unit(rows: pa.Array) -> np.ndarray:
    """Lists of one length as rows of a matrix, scaled to length 1 in double precision."""
    matrix = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _cover(vectors: np.ndarray, rows: np.ndarray, radius: float, first: int) -> np.ndarray:
    """For each of ``rows`` its centre: rows further apart than ``radius``, one of which lies
    within ``radius`` of every row.  ``first`` is a centre in any case, so levels are nested."""
    near = 1 - radius * radius / 2
    centre = np.full(len(rows), -1)
    rest = np.concatenate([np.flatnonzero(rows == first), np.flatnonzero(rows != first)])
    while len(rest):
        tried = rest[:64]
        close = vectors[rows[rest]] @ vectors[rows[tried]].T >= near
        close[np.arange(len(tried)), np.arange(len(tried))] = True
        chosen: list[int] = []
        for i in range(len(tried)):
            if not close[i, chosen].any():
                chosen.append(i)
        found = close[:, chosen]
        covered = found.any(axis=1)
        centre[rest[covered]] = rows[tried[np.array(chosen)[found[covered].argmax(axis=1)]]]
        centre[tried[chosen]] = rows[tried[chosen]]
        rest = rest[~covered]
    return centre


def build_tree(vectors: np.ndarray) -> np.ndarray:
    """The row of each vector's centre in every level below the root: (vector, level)."""
    levels, above = [], np.zeros(len(vectors), np.int64)
    for radius in RADII:
        centres = np.empty(len(vectors), np.int64)
        order = np.argsort(above, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(above[order])) + 1):
            centres[rows] = _cover(vectors, rows, radius, above[rows[0]]) if len(rows) > 1 else rows
        levels.append(centres)
        above = centres
    return np.stack(levels, axis=1)


class Tree:
    """A block's vectors with the nodes of each level: centre, covering radius and the rows of
    the vectors below."""

    def __init__(self, vectors: np.ndarray, centres: np.ndarray):
        self.vectors = vectors
        order = np.lexsort(centres.T[::-1])
        self.levels = [(np.zeros(1, np.int64), np.full(1, 2.0), [order])]
        for own in centres.T:
            rows = np.split(order, np.flatnonzero(np.diff(own[order])) + 1)
            middle = own[[r[0] for r in rows]]
            away = np.sqrt(np.maximum(2 - 2 * (vectors * vectors[own]).sum(axis=1), 0))
            self.levels.append((middle, np.array([away[r].max() for r in rows]), rows))
        # Children of a node are neighbours in the next level, since rows are in tree order.
        self.children = []
        for (_, _, above), (_, _, below) in zip(self.levels, self.levels[1:]):
            ends = np.cumsum([0, *map(len, below)])
            starts = np.cumsum([0, *map(len, above)])
            self.children.append(np.searchsorted(ends, starts))


def close_groups(left: Tree, right: Tree, distance: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Descend two trees together and give the rows of each pair of lowest nodes that may hold
    vectors within ``distance``."""
    pairs = [(0, 0)]
    for depth in range(len(RADII)):
        (middle, wide, _), (other, broad, _) = left.levels[depth + 1], right.levels[depth + 1]
        below = []
        for a, b in pairs:
            i, j = (slice(*tree.children[depth][n:n + 2]) for tree, n in ((left, a), (right, b)))
            apart = np.sqrt(np.maximum(2 - 2 * left.vectors[middle[i]] @ right.vectors[other[j]].T, 0))
            x, y = np.nonzero(apart <= wide[i, None] + broad[j] + distance + SLACK)
            below += zip((x + i.start).tolist(), (y + j.start).tolist())
        pairs = below
    for a, b in pairs:
        yield left.levels[-1][2][a], right.levels[-1][2][b]


def compare_blocks(vectors: np.ndarray, centres: np.ndarray, nodes: np.ndarray, copies: np.ndarray, side: np.ndarray,
                   least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between two blocks, or within one if ``side`` is the same for all rows: how many
    vectors each row is linked with, and links (as two columns) that connect what is linked."""
    own = [np.flatnonzero(side == s) for s in np.unique(side)]
    place = np.zeros(len(side), np.int64)
    for rows in own:
        place[rows] = np.arange(len(rows))
    trees = [Tree(vectors[rows], place[centres[rows]]) for rows in own]
    count, joined = np.zeros(len(nodes), np.int64), [np.empty((0, 2), np.int64)]
    for a, b in close_groups(trees[0], trees[-1], np.sqrt(2 - 2 * least)):
        x, y = own[0][a], own[-1][b]
        linked = vectors[x] @ vectors[y].T >= least
        linked &= x[:, None] != y
        if not linked.any():
            continue
        count[x] += linked @ copies[y]
        if len(own) > 1:
            count[y] += copies[x] @ linked
        roots, others = nodes[x], np.full(len(y), np.iinfo(np.int64).max)
        while True:
            others = np.where(linked, roots[:, None], np.iinfo(np.int64).max).min(axis=0)
            others = np.where(linked.any(axis=0), np.minimum(others, nodes[y]), others)
            nearer = np.minimum(roots, np.where(linked, others, np.iinfo(np.int64).max).min(axis=1))
            if (nearer == roots).all():
                break
            roots = nearer
        met = linked.any(axis=0)
        joined += [np.stack([nodes[x], roots], axis=1), np.stack([nodes[y][met], others[met]], axis=1)]
    links = np.concatenate(joined)
    return count, np.unique(links[links[:, 0] != links[:, 1]], axis=0)


def near_copies(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more, and group those connected.

    ``vectors``: vec_id, embedding (array of numbers), label.  Vectors that are null, empty,
    zero, or hold null or non-finite numbers link with nothing, as do those without label or
    vec_id; vectors of different length never link.  Equal vectors are compared once and count
    each.  Every row gives one row; rows that repeat a vec_id are in one component.

    Returns vec_id, n_links (other vectors linked directly), component_id (smallest vec_id of
    the component) and kept (whether this is the vector's own).
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    key = ["label", "embedding"]
    distinct = materialize(vectors.where(_VALID).groupBy(*key).agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    found = materialize(_compare(distinct.withColumn("length", F.size("embedding")), least), "vector-links")
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = components(found.where("b is not null").select("a", "b"))
    placed = (distinct.join(counts, "node", "left").join(groups, "node", "left")
              .select(*[F.col(k).alias(f"own_{k}") for k in key], F.coalesce("component", "node").alias("component_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    valid = F.expr(_VALID)
    return (vectors.join(placed, valid & (F.col("label") == F.col("own_label")) & (F.col("embedding") == F.col("own_embedding")), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _compare(distinct: DataFrame, least: float) -> DataFrame:
    """Compare all distinct vectors of a label and length.  Returns a row (a, links) for each
    node and pair of blocks with links, and rows (a, b) that connect what is linked."""
    unit = ["label", "length"]
    sizes = distinct.groupBy(*unit).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    placed = distinct.join(sizes, unit).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    kept = ["label", "length", "blocks", "block", "node", "copies", "embedding"]

    def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
        """Rows in runs of equal keys; runs are whole, as rows are sorted by them."""
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            values = list(zip(*(batch.column(k).to_pylist() for k in keys)))
            start = 0
            for i, value in enumerate(values):
                if value != last:
                    if i > start:
                        held.append(batch.slice(start, i - start))
                    if held:
                        yield pa.Table.from_batches(held).combine_chunks()
                    held, last, start = [], value, i
            if batch.num_rows:
                held.append(batch.slice(start))
        if held:
            yield pa.Table.from_batches(held).combine_chunks()

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, ["label", "length", "block"]):
            nodes = rows["node"].to_numpy()
            centres = nodes[build_tree(_unit(rows["embedding"].combine_chunks()))]
            ends = pa.array(np.arange(len(nodes) + 1) * len(RADII), pa.int32())
            yield from rows.append_column("centres", pa.ListArray.from_arrays(ends, pa.array(centres.ravel()))).to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, ["label", "length", "left", "right"]):
            nodes, side = rows["node"].to_numpy(), rows["block"].to_numpy()
            if rows["left"][0] != rows["right"][0] and (side == side[0]).all():
                continue
            order = np.argsort(nodes)
            centres = order[np.searchsorted(nodes, rows["centres"].combine_chunks().flatten().to_numpy(), sorter=order)]
            count, links = compare_blocks(_unit(rows["embedding"].combine_chunks()), centres.reshape(len(nodes), -1), nodes,
                                          rows["copies"].to_numpy(), side, least)
            some = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([nodes[some], links[:, 0]])),
                 pa.array(np.concatenate([count[some], np.zeros(len(links), np.int64)])),
                 pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(links[:, 1])])], ["a", "links", "b"])

    trees = (placed.select(*kept).repartition("label", "length", "block").sortWithinPartitions("label", "length", "block")
             .mapInArrow(plant, placed.select(*kept).schema.add("centres", ArrayType(LongType()))))
    return (trees.select(*kept, "centres", F.inline(block_pairs(F.col("block"), F.col("blocks"))))
            .repartition("label", "length", "left", "right").sortWithinPartitions("label", "length", "left", "right")
            .mapInArrow(compare, "a long, links long, b long"))
