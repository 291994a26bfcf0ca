"""Mix documents of several sources to target weights, and deal the mix out to shards.

Documents of a source are hashed into blocks of about equal words.  A mix takes whole blocks
in a permuted order until the source's target is met.  How many blocks of each source go to
which shard is drawn by a splitting tree: every node hands half of its blocks to either child,
by a multivariate hypergeometric draw, as if all blocks had been shuffled together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludotheque.llm.batches import set_aside
from ludotheque.session import materialize

#: Words in a block, on average.
BLOCK_WORDS = 65_536
#: Words in a shard, at most on average, where a mix fills more than the fewest shards.
SHARD_WORDS = 1 << 26


def _uniform(*of: Column) -> Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) * F.lit(2.0 ** -53)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """The words to take from each source.  ``sizes``: source, source_size.

    Sources, in the order of their names with null last, get ``weights`` in turn, over and
    over.  ``share`` times all words are dealt by weight; no source gives more than ``most``
    times its words, and what it can't give goes to the others by weight.

    Returns source, source_size, target and number (of the source, from 0).
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    full = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before, onward = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    ranked = (sizes.withColumn("number", F.row_number().over(by_name) - 1)
              .withColumn("weight", F.array(*map(F.lit, map(float, weights)))[F.pmod("number", F.lit(len(weights)))])
              .withColumn("most", F.col("source_size") * F.lit(float(most))))
    # Sources fill up in the order of most / weight.  With the first ones full, the others
    # share what is left at one level for each unit of weight; the largest such level holds.
    level = ((F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (ranked.withColumn("level", level)
            .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(every)))
            .select("source", "source_size", "target", "number"))


def _hypergeometric(population: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` items out of a population are marked ones: the value at ``chance``
    of the distribution, summed up within ten standard deviations of its mean."""
    whole = F.greatest(population, F.lit(1)).cast("double")
    mean = drawn * marked / whole
    wide = 10 * F.sqrt(mean * (1 - marked / whole) * (1 - drawn / whole) + 1) + 2
    low = F.greatest(F.lit(0), drawn - (population - marked), F.floor(mean - wide)).cast("long")
    high = F.least(marked, drawn, F.ceil(mean + wide)).cast("long")
    values = F.sequence(low, F.greatest(low, high))

    def onward(weight: Column, x: Column) -> Column:
        return weight * (marked - x) * (drawn - x) / ((x + 1) * (population - marked - drawn + x + 1)).cast("double")

    total = F.aggregate(values, F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum")),
                        lambda a, x: F.struct(onward(a["weight"], x).alias("weight"), (a["sum"] + a["weight"]).alias("sum")),
                        lambda a: a["sum"])
    return F.aggregate(values, F.struct(F.lit(1.0).alias("weight"), (total * chance).alias("left"), low.alias("value")),
                       lambda a, x: F.struct(onward(a["weight"], x).alias("weight"), (a["left"] - a["weight"]).alias("left"),
                                             F.when(a["left"] > 0, x).otherwise(a["value"]).alias("value")),
                       lambda a: a["value"])


def shard_quotas(counts: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split each source's blocks among 2^levels shards.  ``counts``: number (from 0), blocks.

    Returns number, shard, blocks and end: how many of the source's blocks go to this shard, and
    to all shards up to it.
    """
    nodes = counts.agg(F.transform(F.sort_array(F.collect_list(F.struct("number", "blocks"))),
                                   lambda s: s["blocks"]).alias("blocks")).withColumn("node", F.lit(1))
    add = lambda a, x: a + x
    for _ in range(levels):
        every = F.aggregate("blocks", F.lit(0).cast("long"), add)
        start = F.struct(F.floor(every / 2).alias("drawn"), every.alias("population"),
                         F.array().cast("array<bigint>").alias("taken"))

        def draw(a: Column, blocks: Column) -> Column:
            """Draw one source's share of the left half, and leave the rest to the next sources."""
            found = _hypergeometric(a["population"], blocks, a["drawn"],
                                    _uniform(F.lit(seed), F.col("node"), F.size(a["taken"])))
            return F.transform(F.array(found), lambda x: F.struct(
                (a["drawn"] - x).alias("drawn"), (a["population"] - blocks).alias("population"),
                F.concat(a["taken"], F.array(x)).alias("taken")))[0]

        left = F.aggregate("blocks", start, draw, lambda a: a["taken"])
        nodes = (nodes.select("node", "blocks", F.explode(F.array(left)).alias("left"))
                 .select(F.explode(F.array(
                     F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("blocks")),
                     F.struct((F.col("node") * 2 + 1).alias("node"),
                              F.zip_with("blocks", "left", lambda a, b: a - b).alias("blocks")))).alias("child"))
                 .select("child.*"))
    so_far = Window.partitionBy("number").orderBy("node")
    return (nodes.select("node", F.posexplode("blocks").alias("number", "blocks"))
            .withColumn("end", F.sum("blocks").over(so_far))
            .select("number", (F.col("node") - (1 << levels)).cast("int").alias("shard"), "blocks", "end"))


def _shards_of(blocks: DataFrame, quotas: DataFrame) -> DataFrame:
    """The shard of each copy of a block.  ``blocks`` have number, block, drawn and end (copies
    drawn from the source up to this block).  Returns number, block and shards."""
    copies = blocks.where("drawn > 0").select("number", "block", F.explode(
        F.sequence(F.col("end") - F.col("drawn") + 1, "end")).alias("place"), F.lit(None).cast("int").alias("shard"))
    starts = quotas.where("blocks > 0").select("number", F.lit(None).cast("long").alias("block"),
                                               (F.col("end") - F.col("blocks") + 1).alias("place"), "shard")
    begun = Window.partitionBy("number").orderBy("place", F.col("shard").asc_nulls_last())
    return (copies.unionByName(starts).withColumn("shard", F.last("shard", ignorenulls=True).over(begun))
            .where("block is not null").groupBy("number", "block")
            .agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "shard"))), lambda c: c["shard"]).alias("shards")))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        levels: int | None = None, seed: int = 1, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Choose how often each document enters a mix of all sources, and in which shards.

    Targets are those of ``source_targets``, in words (runs without ASCII white space; a null
    text has none).  A source gives each document as often as its target holds all its words,
    and once more those of the first blocks in permuted order.  Of the block where the target
    is met, documents are taken while they fit, so a source misses its target by about half
    of its smallest document left over at most.  Null is a source like others.  Repeated rows are taken
    or left one by one.  The same rows give the same mix.

    There are 2^``levels`` shards; by default 16, and twice as many as often as it takes to
    leave at most ``SHARD_WORDS`` in a shard on average.

    Returns the columns of ``docs``, then size, source_size, target, copies and shards (one
    for each copy), which replace columns of these names.
    """
    return _mix(docs, weights, share, most, levels, seed, block_words)[0]


def _mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
         levels: int | None = None, seed: int = 1, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, int]:
    """The result of ``mix``, and the number of shards."""
    added = ["size", "source_size", "target", "copies", "shards"]
    docs = docs.drop(*added)
    names = docs.columns
    rest = [F.col(f"doc.`{name}`") for name in names]
    sized = docs.select(F.struct(*[docs[c] for c in names]).alias("doc"), "source",
                        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id").alias("order"))
    targets, blocks, shards = _mix_plan(materialize(sized.select("source", "size", "order"), "sizes"),
                                        weights, share, most, levels, seed, block_words)
    placed = (sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
              .select("doc", "size", "order", "source_size", "target", "number",
                      F.pmod("order", "source_blocks").alias("block"))
              .join(blocks, ["number", "block"]))
    ready = placed.where("left <= 0").withColumn("more", F.lit(0))
    filled = _fill(placed.where("left > 0"))
    mixed = (ready.unionByName(filled.select(*ready.columns))
             .withColumn("copies", (F.col("whole") + F.col("more")).cast("int"))
             .select(*[c.alias(n) for c, n in zip(rest, names)], "size", "source_size", "target", "copies",
                     F.slice("shards", 1, F.col("copies")).alias("shards")))
    return mixed, shards


def _mix_plan(sized: DataFrame, weights: Sequence[float], share: float, most: float, levels: int | None, seed: int,
              block_words: int) -> tuple[DataFrame, DataFrame, int]:
    """Targets by source, blocks, and the number of shards.  Each block has whole (copies of all
    its documents), left (words to take once more from a part of them) and shards (one for
    each copy)."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, weights, share, most).withColumns({
        "source_blocks": F.greatest(F.ceil(F.col("source_size") / block_words), F.lit(1)),
        "rounds": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)}), "targets")
    permuted = Window.partitionBy("number").orderBy(F.xxhash64(F.lit(seed), "number", "block"), "block")
    blocks = (sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
              .groupBy("number", F.pmod("order", "source_blocks").alias("block"), "rounds",
                       (F.col("target") - F.col("rounds") * F.col("source_size")).alias("rest"))
              .agg(F.sum("size").alias("words"))
              .withColumn("before", F.sum("words").over(permuted) - F.col("words"))
              .withColumn("in_full", F.col("before") + F.col("words") <= F.col("rest"))
              .withColumn("left", F.when(F.col("in_full"), 0.0).otherwise(F.greatest(F.col("rest") - F.col("before"), F.lit(0.0))))
              .withColumn("whole", F.col("rounds") + F.col("in_full").cast("int"))
              .withColumn("drawn", (F.col("whole") + (F.col("left") > 0).cast("int")).cast("int")))
    blocks = materialize(blocks.withColumn("end", F.sum("drawn").over(permuted)), "blocks")
    if levels is None:
        words = targets.agg(F.sum("target")).first()[0] or 0
        levels = max(4, math.ceil(math.log2(max(words / SHARD_WORDS, 1))))
    quotas = shard_quotas(blocks.groupBy("number").agg(F.sum("drawn").alias("blocks")), levels, seed)
    placed = blocks.join(_shards_of(blocks, quotas), ["number", "block"], "left")
    placed = materialize(placed.select("number", "block", "whole", "left",
                                       F.coalesce("shards", F.array().cast("array<int>")).alias("shards")), "placed-blocks")
    return targets.drop("rounds"), placed, 1 << levels


def _fill(rows: DataFrame, passes: int = 6) -> DataFrame:
    """Take rows of each block once more until ``left`` words are full.  Each pass takes rows
    that still fit while their sum fits: first in random order, then the largest first.  At
    the end the smallest row left over is taken too if that comes nearer."""
    block = Window.partitionBy("number", "block")
    by_size = block.orderBy(F.desc("size"), "order")
    rows = rows.withColumns({"more": F.lit(0), "room": F.col("left")})
    for i in range(passes + 1):
        if i < passes:
            fits = (F.col("more") == 0) & (F.col("size") <= F.col("room"))
            order = by_size if i else block.orderBy("order", "size")
            so_far = F.sum(F.when(fits, F.col("size")).otherwise(0)).over(order.rowsBetween(Window.unboundedPreceding, 0))
            taken = fits & (so_far <= F.col("room"))
        else:
            first = F.row_number().over(block.orderBy("more", "size", "order")) == 1
            taken = first & (F.col("more") == 0) & (F.col("size") < 2 * F.col("room"))
        rows = (rows.withColumn("now", F.coalesce(taken, F.lit(False)))
                .withColumn("room", F.col("room") - F.coalesce(F.sum(F.when(F.col("now"), F.col("size"))).over(block), F.lit(0)))
                .withColumn("more", F.col("more") + F.col("now").cast("int")))
    return rows


def mixture(docs: DataFrame, seed: int = 1, **options) -> DataFrame:
    """The mix itself: every document as often as ``mix`` takes it, dealt out to its shards and
    shuffled within them.  Returns the columns of ``docs``."""
    def deal(docs: DataFrame) -> DataFrame:
        mixed, shards = _mix(docs, seed=seed, **options)
        return (mixed.withColumn("in shard", F.explode("shards")).repartitionById(shards, F.col("in shard"))
                .sortWithinPartitions(F.xxhash64(F.lit(seed), "doc_id", "size")))

    return set_aside(docs, {"doc_id", "text", "source"}, deal)
