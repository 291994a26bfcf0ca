"""Link documents whose sets of word n-grams overlap strongly, by PartEnum signatures.

Sets are compared within bands of similar size.  Two similar sets of a band differ in at most
k elements.  The domain of all n-grams is cut into groups of three parts, more than k / 2 of
them: in at least one group the two sets differ in one part at most, so they agree on two of
its parts.  A signature is what a set has in two parts of a group; similar sets share one.

Similar sets share several signatures, so one or two in common are mostly chance.  A set is
first compared with the one partner that it shares most signatures with.  That joins groups of near copies,
however large, by one comparison for each set.  After that only sets of different groups are
compared, where they share enough signatures.  Sets with many elements that no other has are
similar to none and drop out.  Sketches rule most of the other pairs out, before these become rows: the bits
in which the sketches of two sets differ are never more than the elements in which the sets do.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludotheque.llm.batches import block_pairs, by_bytes
from ludotheque.llm.bloom import may_match
from ludotheque.llm.components import components
from ludotheque.llm.words import mixed, shingle_sets, text_buffer, word_hashes
from ludotheque.session import materialize

#: Each band of sizes ends at so many times its start.
BAND = 1.3
#: Sets that share a signature stay together if they are so many at most, else they are cut into blocks.
SMALL_GROUP = 64
#: Sets in a block.
BLOCK_ROWS = 1024
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


@lru_cache(maxsize=1)
def band_starts() -> list[int]:
    """The smallest set size of each band."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(int(starts[-1] * BAND) + 1)
    return starts


@lru_cache(maxsize=4096)
def _band(number: int, percent: int) -> tuple[int, int, np.ndarray]:
    """Groups of a band, how many of them may be spared, and where parts end in the upper half
    of a hash.

    A few more groups than needed are cut, so that similar sets agree in 1 + spared groups.
    A set that has nothing in two parts of a group, but only in so many groups as are spared,
    can do without those empty signatures: another group will do.
    """
    differ = 2 * (band_starts()[number + 1] - 1) * (100 - percent) // (100 + percent)
    spared = differ // 16
    groups = (differ // 2 + 1 + spared) if differ else 0
    parts = max(3 * groups, 1)
    return groups, spared, np.array([-(-(p << 32) // parts) for p in range(parts + 1)], np.uint64)


def signatures(own: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of a set, given as sorted hashes, and how many of its band the set shares at
    least with any similar one.  Of two different sets whose similarity reaches ``percent``, the
    smaller of both numbers holds, and it is one at least."""
    if not len(own):
        return own, own.astype(np.int64)
    starts = band_starts()
    first = bisect_right(starts, len(own)) - 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(own ^ _ODD[0]))])
    found, need = [], []
    for number in (first, first + 1):
        if number > first and 100 * len(own) < percent * starts[number]:
            break
        groups, spared, ends = _band(number, percent)
        if not groups:
            continue
        cuts = np.searchsorted(own >> np.uint64(32), ends)
        held = (sums[cuts[1:]] - sums[cuts[:-1]]).reshape(groups, 3)
        empty = (np.diff(cuts) == 0).reshape(groups, 3)
        pairs = held * _ODD[1] + held[:, [1, 2, 0]] * _ODD[2]
        pairs += (np.arange(3 * groups, dtype=np.uint64) + np.uint64(number << 40)).reshape(groups, 3)
        nothing = empty & empty[:, [1, 2, 0]]
        bare = int(nothing.any(axis=1).sum())
        found.append(mixed(pairs)[~nothing] if bare <= spared else mixed(pairs).ravel())
        need.append(np.full(len(found[-1]), 1 + spared - (bare if bare <= spared else 0)))
    return (np.concatenate(found), np.concatenate(need)) if found else (own[:0], own[:0].astype(np.int64))


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows with their n-gram sets, where each starts and ends, and a 64-bit name of each set."""
    for batch in batches:
        for rows in by_bytes(batch):
            own, ends = shingle_sets(*word_hashes(*text_buffer(rows.column("text"))), width)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(own ^ _ODD[1]))])
            yield rows, own, ends, mixed(sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)


def signed_sets(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The signatures of each set, with its name.  Copies add nothing, so equal sets of a task
    are signed once: however many there are, few rows meet at their signatures."""
    signed = set()
    for _, own, ends, names in _sets(batches, width):
        new = [i for i, name in enumerate(names.tolist()) if name not in signed and not signed.add(name)]
        found = [signatures(own[ends[i]:ends[i + 1]], percent) for i in new]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([own[:0], *[f for f, _ in found]]).view(np.int64)), _ints(np.repeat(names[new], [len(f) for f, _ in found])),
             pa.array(np.concatenate([own[:0], *[n for _, n in found]]).astype(np.int16))], ["signature", "name", "need"])


def _ints(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.int64, copy=False))


def sketch(own: np.ndarray) -> bytes:
    """A bit for each value of some low bits of a hash: whether an odd number of the set's
    elements has it.  Sets get two bits an element or more."""
    bits = 1 << max(2 * len(own) - 1, 63).bit_length()
    return np.packbits(np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def may_link(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with the sketches ``a`` (one or many rows) and ``b`` can be similar, given the sizes of both
    together.  Of sketches of different lengths the longer one is folded first."""
    while a.shape[-1] != b.shape[-1]:
        if a.shape[-1] < b.shape[-1]:
            a, b = b, a
        half = a.shape[-1] // 2
        a = a[..., :half] ^ a[..., half:]
    return (100 + percent) * np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64) <= (100 - percent) * sizes


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link all documents whose sets of ``width`` words in a row have a Jaccard similarity of
    ``percent`` hundredths or more, and group those connected by links.

    Words are runs without ASCII white space, compared without ASCII case.  A text with fewer
    words has its whole sequence as its only element; one without words, or null, links with
    nothing.  Elements are compared by 64-bit hashes.  Every row gives one row; rows that
    repeat a doc_id are in one component if their texts are similar; a row without doc_id gets
    the component of its equal copies, or null.  Only doc_id and text are read.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the component).
    """
    texts = docs.select("doc_id", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, ends, names in _sets(batches, width):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), _ints(np.diff(ends)), _ints(names)], ["doc_id", "n", "name"])

    sets = materialize(texts.mapInArrow(describe, "doc_id long, n long, name long"), "sets")
    # Equal sets have one name, so copies meet in one node, named by their smallest doc_id.
    nodes = sets.where("n > 0").groupBy("name").agg(F.min("doc_id").alias("node")).where("node is not null")
    signed = texts.mapInArrow(lambda batches: signed_sets(batches, width, percent), "signature long, name long, need short")
    met = materialize(_shared(signed), "shared-signatures")
    elements = materialize(_elements(texts, met.select("name").distinct().join(nodes, "name"), width), "elements")
    near = materialize(_similar(_closest(met), elements, percent), "closest-sets")
    groups = materialize(components(near), "groups-of-copies")
    others = materialize(_similar(_apart(met, groups, elements, percent), elements, percent), "similar-sets")
    found = components(near.unionAll(others))
    found = found.unionAll(found.select("component", "component").distinct()).toDF("name", "class")
    linked = found.join(nodes, "name").join(found.join(nodes, "name").groupBy("class").agg(F.min("node").alias("least")), "class")
    placed = nodes.join(linked.select("name", "least"), "name", "left").select(
        F.col("name").alias("own"), F.coalesce("least", "node").alias("component_id"))
    return (sets.join(placed, (F.col("name") == F.col("own")) & (F.col("n") > 0), "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in parts that are cut between its values."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        own = batch.column(key).to_numpy()
        cut = int(np.searchsorted(own, own[-1]))
        if held and (cut or held[-1].column(key)[-1] != batch.column(key)[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _shared(signed: DataFrame) -> DataFrame:
    """Without repeated rows and signatures that only one set has; with members, the number of
    rows that share the signature."""
    all_at = Window.partitionBy("signature")
    return (signed.repartition("signature").select("*", F.min("name").over(all_at).alias("least"), F.max("name").over(all_at).alias("most"),
                                                   F.count(F.lit(1)).over(all_at).alias("members"))
            .where("least < most").select("signature", "name", "need", "members").distinct())


def _closest(met: DataFrame) -> DataFrame:
    """For each set one other to compare it with first.  At each signature the set that meets
    most others is the centre; a set is compared with the centre that it shares most signatures
    with.  A text that others were edited from is closer to them than they are to each other."""
    weights = met.groupBy("name").agg(F.sum("members").alias("weight"))
    centre = F.max(F.struct("weight", "name")).over(Window.partitionBy("signature"))["name"]
    shared = met.join(weights, "name").select("name", centre.alias("other")).where("name <> other")
    return (shared.groupBy("name", "other").count().groupBy("name").agg(F.max(F.struct("count", "other")).alias("best"))
            .select(F.col("name").alias("a"), F.col("best.other").alias("b")))


def _elements(texts: DataFrame, names: DataFrame, width: int) -> DataFrame:
    """The whole sets of some ``names`` (name, node: a doc_id), with a sketch of each."""
    names = materialize(names, "signed-names")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, own, ends, found in _sets(batches, width):
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _ints(own.view(np.int64)))
            sketches = pa.array([sketch(own[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())
            # Rows that share a doc_id may have other texts.
            same = pa.array(found == rows.column("name").to_numpy())
            yield pa.RecordBatch.from_arrays([rows.column("name"), _ints(np.diff(ends)), sketches, lists], ["name", "size", "sketch", "elements"]).filter(same)

    some = texts.where(may_match(names.select("node"), F.col("doc_id")))
    return some.join(names, F.col("doc_id") == F.col("node")).select("text", "name").mapInArrow(
        collect, "name long, size long, sketch binary, elements array<long>")


def _similar(pairs: DataFrame, elements: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets reach the similarity, by all their elements."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            (a, a_ends), (b, b_ends) = ((c.values.to_numpy(), c.offsets.to_numpy()) for c in (rows.column("a_elements"), rows.column("b_elements")))
            sizes = np.diff(a_ends) + np.diff(b_ends)
            inner = np.array([len(np.intersect1d(a[a_ends[i]:a_ends[i + 1]], b[b_ends[i]:b_ends[i + 1]], assume_unique=True))
                              for i in range(rows.num_rows)], np.int64)
            yield rows.select(["a", "b"]).filter(pa.array(100 * inner >= percent * (sizes - inner)))

    for side in "ab":
        pairs = pairs.join(elements.select(F.col("name").alias(side), F.col("elements").alias(f"{side}_elements")), side)
    return pairs.mapInArrow(compare, "a long, b long")


def _apart(met: DataFrame, groups: DataFrame, elements: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets (a, b) that may be similar and are not in one of the ``groups`` yet.

    Sets that can't be similar to any other are left out.  Tasks compare the sketches of those
    that share a signature, if many in pairs of blocks.  Only pairs that sketches leave open
    become rows; they have to share as many signatures as similar sets do."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "unit"):
            unit, group, name, need, size, block, one = (table.column(c).to_numpy() for c in ("unit", "group", "name", "need", "size", "block", "one"))
            starts = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
            rows = np.diff(np.append(starts, len(unit)))
            ends = np.repeat(starts + rows, rows)
            cuts = np.flatnonzero(np.append((unit[1:] != unit[:-1]) | (group[1:] != group[:-1]), True)) + 1
            following = np.repeat(cuts, np.diff(cuts, prepend=0))
            sketches = table.column("sketch").to_pylist()
            lengths = np.array([len(x) for x in sketches])
            short = np.repeat(np.minimum.reduceat(lengths, starts), rows)
            for length in np.unique(short):
                a = np.flatnonzero(short == length)
                bits, at = _folded([sketches[i] for i in a], length), np.cumsum(short == length) - 1
                b = following[a]
                while len(a := a[inside := b < ends[a]]):
                    b = b[inside]
                    met_here = one[a] | (block[a] != block[b])
                    x, y = a[met_here], b[met_here]
                    may = may_link(bits[at[x]], bits[at[y]], size[x] + size[y], percent)
                    if may.any():
                        x, y = x[may], y[may]
                        yield pa.RecordBatch.from_arrays([_ints(name[x]), _ints(name[y]), _ints(np.minimum(need[x], need[y]))], ["a", "b", "need"])
                    b = b + 1

    placed = met.join(groups, met["name"] == groups["node"], "left").select("signature", "name", "need", F.coalesce("component", "name").alias("group"))
    found = _with_partners(materialize(_several_groups(placed), "open-groups"), elements, percent)
    blocks = F.when(F.col("many") > SMALL_GROUP, F.ceil(F.col("many") / BLOCK_ROWS)).otherwise(F.lit(1).cast("long"))
    pairs = (found.join(elements.select("name", "sketch"), "name")
             .withColumn("block", F.pmod(F.xxhash64("name"), blocks))
             .select("signature", "group", "name", "need", "size", "sketch", "block", F.inline(block_pairs(F.col("block"), blocks)))
             .select(F.xxhash64("signature", "left", "right").alias("unit"), "group", "name", "need", "size", "sketch", "block",
                     (F.col("left") == F.col("right")).alias("one"))
             .repartition("unit").sortWithinPartitions("unit", "group")
             .mapInArrow(compare, "a long, b long, need long"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"), F.min("need").alias("need")).where("shared >= need").select("a", "b")


def _folded(sketches: list[bytes], length: int) -> np.ndarray:
    """Sketches of at least ``length`` bytes, each folded to that length, as rows of 64-bit numbers."""
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, length // 8), axis=0) for x in sketches])


def _several_groups(placed: DataFrame) -> DataFrame:
    """The rows at signatures where sets of different groups meet, with the number of sets there."""
    all_at = Window.partitionBy("signature")
    return (placed.select("*", F.min("group").over(all_at).alias("least"), F.max("group").over(all_at).alias("most"),
                          F.count(F.lit(1)).over(all_at).alias("many"))
            .where("least < most").drop("least", "most"))


def _with_partners(found: DataFrame, elements: DataFrame, percent: int) -> DataFrame:
    """Without sets that have too many elements of their own to be similar to any other.

    What no other set has is in no intersection.  The rest of a set limits how large a similar
    one can be; where all sets at a signature are larger, the set has no partner there."""
    sets = elements.join(found.select("name").distinct(), "name")
    alone = (sets.select("name", F.explode("elements").alias("element")).groupBy("element")
             .agg(F.min("name").alias("name"), F.count(F.lit(1)).alias("sets")).where("sets = 1").groupBy("name").agg(F.count(F.lit(1)).alias("alone")))
    sizes = materialize(sets.select("name", "size").join(alone, "name", "left").select(
        "name", "size", F.expr(f"(size - coalesce(alone, 0)) * {100 + percent} div {percent} - size").alias("largest")), "partner-sizes")
    sized = found.drop("many").join(sizes, "name")
    smallest = sized.groupBy("signature").agg(F.min("size").alias("smallest"))
    return _several_groups(sized.join(smallest, "signature").where("smallest <= largest"))
