"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludotheque.session import materialize


def _stars(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on its smallest one, then all its smaller ones."""
    both = links.unionAll(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    large = (both.where("b > a").join(least, "a")
             .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
    down = large.where("a <> b")
    root = down.groupBy("a").agg(F.min("b").alias("least"))
    return (down.join(root, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionAll(root.select("a", F.col("least").alias("b"))).distinct())


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` has two columns of node ids; direction, order and repetition don't matter.
    Links with a null or from a node to itself are ignored.  Rounds end when the links no
    longer change, after about as many rounds as the logarithm of the longest path; each is
    written to shared storage.
    """
    links = links.toDF("a", "b").where("a <> b")
    before = None
    while True:
        links = materialize(_stars(links), "components")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return links.toDF("node", "component")
        before = now
