"""Merkle manifest of a dataset: one digest for all documents, and for each document the
digests that lead from it to this root.

Nodes in a row are stored as one string of hexadecimal digests, so that SQL functions can cut
out runs of a fixed width.  A block holds 512 nodes; its own levels are strings too, each made
by hashing the runs of the one below.  The nodes that remain of all blocks form the blocks
of the next tier.  On the way back, the strings on both sides of a node in its run are its
siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludotheque.operators.ids import number_in_ranges
from ludotheque.session import materialize

#: Nodes in a run, which become one parent.
FAN = 8
#: Levels of a block, which holds FAN ** LEVELS nodes.
LEVELS = 3
#: Characters of a digest.
WIDTH = 64
BLOCK = FAN ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _sha(data: Column) -> Column:
    return F.sha2(data, 256).cast("binary")


def leaf(*values: Column) -> Column:
    """Digest of a document's values: each with its length in bytes before it, null as a dash.
    It is the lower-case hexadecimal text of a SHA-256, as bytes."""
    framed = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
              for v in values]
    return _sha(F.concat(*framed))


def _part(level: Column, start: Column, end: Column) -> Column:
    """The nodes from ``start`` to before ``end``, as far as the level has them."""
    return F.substring(level, (start * WIDTH + 1).cast("int"), ((end - start) * WIDTH).cast("int"))


def _parents(level: Column) -> Column:
    """The level above: each run of nodes hashed to one."""
    runs = F.sequence(F.lit(0), F.ceil(F.octet_length(level) / (FAN * WIDTH)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(_part(level, i * FAN, i * FAN + FAN), 256)), "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Cut each tree's ``nodes`` (tree, place from 0, node, own) into blocks with all their
    levels: tree, block, members, height, level0 and so on, and top, the one node that remains."""
    members = F.array_sort(F.collect_list(F.struct("place", "node", "own")))
    blocks = (nodes.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block")).agg(members.alias("members"))
              .withColumn("level0", F.array_join(F.transform("members.node", lambda n: n.cast("string")), "").cast("binary"))
              .withColumn("members", F.transform("members", lambda m: F.struct(m["place"].alias("place"), m["own"].alias("own")))))
    for i in range(LEVELS):
        blocks = blocks.withColumn(f"level{i + 1}", _parents(F.col(f"level{i}")))
    # The only block of a tree ends with the level that has one node.
    height = F.when(F.col("block") > 0, LEVELS).otherwise(sum(
        (F.size("members") > FAN ** i).cast("int") for i in range(LEVELS)))
    top = F.element_at(F.array(*[F.col(f"level{i}") for i in range(LEVELS + 1)]), F.col("height") + 1)
    return blocks.withColumn("height", height).withColumn("top", top)


def _siblings(place: Column) -> Column:
    """The strings before and after a node in its run, at each level of its block."""
    steps = []
    for i in range(LEVELS):
        at = F.floor(F.pmod(place, F.lit(BLOCK)) / FAN ** i)
        start = at - F.pmod(at, F.lit(FAN))
        level = F.col(f"level{i}")
        steps.append(F.struct(_part(level, start, at).alias("before"), _part(level, at + 1, start + FAN).alias("after")))
    return F.slice(F.array(*steps), F.lit(1), F.col("height"))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Tiers of blocks over some nodes; each tree has one block in the last of them."""
    tiers = [materialize(_blocks(nodes), "blocks")]
    while tiers[-1].where("block > 0").limit(1).count():
        tops = tiers[-1].select("tree", F.col("block").alias("place"), F.col("top").alias("node"), F.lit(None).cast("string").alias("own"))
        tiers.append(materialize(_blocks(tops), "blocks"))
    return tiers


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The way from each node of the first tier up to the root: node, own, roots and path.

    ``above`` has what lies over the last tier: tree, roots and path.  Blocks meet it, not
    single nodes, so that ways are never shuffled."""
    above = above.withColumn("place", F.lit(0).cast("long"))
    for tier in reversed(tiers):
        over = above.select(F.col("tree").alias("over"), F.col("place").alias("at"), "roots", "path")
        at = lambda place: F.pmod(place, F.lit(BLOCK))
        nodes = F.transform("members", lambda m: F.struct(
            m["place"].alias("place"), _part(F.col("level0"), at(m["place"]), at(m["place"]) + 1).alias("node"),
            m["own"].alias("own"), _siblings(m["place"]).alias("steps")))
        above = (tier.join(over, F.col("tree").eqNullSafe(F.col("over")) & (F.col("block") == F.col("at")))
                 .select("tree", "roots", "path", F.explode(nodes).alias("found"))
                 .select("tree", "roots", "found.place", "found.node", "found.own", F.concat("found.steps", "path").alias("path")))
    return above


def manifest(docs: DataFrame, *keep: str, by: str = "lang", key: str = "doc_id", fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Hash all documents to one root, through a root for each value of ``by``.

    The leaves of a group follow each other by ``key``, nulls first, and those that share a key
    by digest.  As long as several nodes remain, every 8 in a row become the digest of their
    text; the last run may be shorter.  Groups, null first, form a tree of their own in the
    same way.  An empty table has no root and gives no rows.

    Returns a row for each document: ``key``, leaf, subroot and root (hexadecimal text), path
    (array of before and after: the text of a node's siblings on both sides, from the leaf to
    the root) and the columns of ``docs`` named by ``keep``.
    """
    leaves = docs.select(F.col(by).alias("tree"), leaf(*[F.col(f) for f in fields]).alias("node"),
                         F.struct(F.col(key).alias("key"), *keep).alias("own"))
    leaves = materialize(leaves, "leaves")  # sorting reads its input twice
    tiers = _climb(number_in_ranges(leaves, [F.col("own.key").asc(), F.col("node").asc()], ["tree"], "place", 0))
    groups = tiers[-1].select(F.lit(0).alias("tree"), F.col("top").alias("node"), F.struct("tree", "top").alias("own"))
    upper = _climb(number_in_ranges(groups, [F.col("own.tree").asc()], name="place", start=0))
    nothing = F.array().cast("array<struct<before: binary, after: binary>>")
    over = _descend(upper, upper[-1].select("tree", F.col("top").alias("roots"), nothing.alias("path")))
    over = over.select("own.tree", F.struct(F.col("own.top").alias("subroot"), F.col("roots").alias("root")).alias("roots"), "path")
    text = lambda name: F.col(name).cast("string")
    return _descend(tiers, materialize(over, "subroots")).select(
        F.col("own.key").alias(key), text("node").alias("leaf"), text("roots.subroot").alias("subroot"),
        text("roots.root").alias("root"), "path", *[F.col("own").getField(k).alias(k) for k in keep])


def siblings_digest(path: Column) -> Column:
    """One digest of all siblings on a way to the root, from left to right at each level."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"]).cast("string")), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its way: the dataset's, if the leaf belongs there."""
    return F.aggregate(path, leaf.cast("binary"), lambda node, s: _sha(F.concat(s["before"], node, s["after"]))).cast("string")
