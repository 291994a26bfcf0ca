"""Row numbering and key assignment without a single-task window.

A plain ``row_number()`` over a window partitioned by a group puts every row of
a group in one task, and an unpartitioned window puts the whole table in one
task.  ``number_rows`` splits each group further by the leading keys of the
order (a day, a block of sequence numbers), numbers rows inside each split,
and adds the number of the group's rows in earlier splits, read from a small
table of per-split counts.  The splits are defined by the data, so the result
does not depend on how rows are partitioned and survives recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludotheque.session import materialize


def number_rows(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (),
                split: Sequence[str] = (), name: str = "position", start: int = 1) -> DataFrame:
    """Number rows ``start, start + 1, ...`` within each group (null is one
    group) in ``order``.

    ``split`` names the columns that ``order`` begins with, in the same
    directions; rows are numbered inside each (group, split) and shifted by
    the count of the group's rows in earlier splits.  Rows that tie on every
    order key get distinct numbers in arbitrary order.

    The (group, split) key is one struct column (struct equality treats nulls
    as equal), so the numbering window and the join back to the offsets share
    one shuffle of the rows; the per-split counts are a partial aggregate, so
    only (key, count) pairs cross the network for them.
    """
    group, split = list(group), list(split)
    order = list(order)
    if not split:
        w = Window.partitionBy(*group).orderBy(*order)
        return df.withColumn(name, (F.row_number().over(w) + F.lit(start - 1)).cast("long"))
    keyed = df.withColumn("_key", F.struct(*[F.col(k) for k in group + split]))
    local = Window.partitionBy("_key").orderBy(*order[len(split):] or [F.lit(1)])
    numbered = keyed.withColumn("_local", F.row_number().over(local))
    counts = (keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
              .select("_key", "_key.*", "_n"))
    before = Window.partitionBy(*group).orderBy(*order[:len(split)]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_key", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = numbered.join(offsets, "_key", "inner")
    return (out.withColumn(name, (F.col("_off") + F.col("_local") + F.lit(start - 1)).cast("long"))
            .drop("_key", "_local", "_off"))


def split_points(df: DataFrame, col: str, parts: int) -> list:
    """About ``parts - 1`` increasing values of ``col`` cutting its rows into
    parts of similar size, from an approximate quantile sketch (a partial
    aggregate; only the split values reach the driver)."""
    if parts <= 1:
        return []
    fractions = [i / parts for i in range(1, parts)]
    accuracy = max(1000, 8 * parts)
    got = df.agg(F.percentile_approx(col, fractions, accuracy).alias("p")).first()["p"]
    return sorted({v for v in (got or []) if v is not None})


def block_of(col: Column, points: Sequence) -> Column:
    """Index of the part ``col`` falls in: the number of split points at or
    below it, found by a balanced tree of comparisons (about log2 of the
    number of points per row, inside generated code)."""
    points = list(points)

    def tree(lo: int, hi: int) -> Column:
        # index among points[lo:hi], knowing points[lo-1] <= col < points[hi]
        if lo >= hi:
            return F.lit(lo).cast("long")
        mid = (lo + hi) // 2
        return F.when(col < F.lit(points[mid]), tree(lo, mid)).otherwise(tree(mid + 1, hi))

    return tree(0, len(points))


def number_in_ranges(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (),
                     name: str = "position", start: int = 1) -> DataFrame:
    """Number rows ``start, start + 1, ...`` within each group (null is one group) in ``order``.

    One range shuffle sorts the whole table, and each partition's rows are shifted by the
    group's rows in earlier partitions.  So the work is spread evenly however the keys are
    distributed, and partitions are as many as the data needs.  The sorted rows are written to
    shared storage, because another run could cut the ranges elsewhere.  Rows that tie on
    group and order get distinct numbers in arbitrary order.
    """
    key = F.struct(*[F.col(k) for k in group]) if group else F.lit(0)
    keys = [*(F.col(k).asc() for k in group), *order]
    placed = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumns({"_part": F.spark_partition_id(),
                            "_at": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))}))
    placed = materialize(placed, "sorted-rows").withColumn("_key", key)
    # A group's rows follow each other within a partition.
    runs = placed.groupBy("_key", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    before = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = materialize(runs.select(
        "_key", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift")), "row-shifts")
    return (placed.join(shifts, ["_key", "_part"])
            .withColumn(name, F.col("_at") + F.col("_shift") + F.lit(start)).select(*df.columns, name))


def assign_ids(rows: DataFrame, order_col: str, name: str, first_id: int, then: Sequence[str] = ()) -> DataFrame:
    """Give rows increasing keys ``first_id, first_id + 1, ...`` in the order of ``order_col``
    and the columns ``then`` (further ties broken arbitrarily)."""
    return number_in_ranges(rows, [F.col(c).asc() for c in (order_col, *then)], name=name, start=first_id)


def next_id(table: DataFrame, key: str) -> int:
    """max(key) + 1 over ``table`` (1 when empty): the first key for new rows.
    One partial aggregate; only the single number reaches the driver."""
    top = table.agg(F.max(key).alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1


def running_by_key(df: DataFrame, key: str, order_col: str, value: Column, how: str,
                   inclusive: bool, name: str, parts: int = 256,
                   points: Sequence | None = None) -> DataFrame:
    """Running max or sum of ``value`` per ``key`` in ``order_col`` order.

    Rows with the same order value count together (a range frame), and the
    current row is included only when ``inclusive``.  The order values are
    cut into ``parts`` blocks at their quantiles: the running figure is taken
    inside each (key, block), and the figure of all earlier blocks comes from
    a small per-block table (at most ``parts`` rows per key).  A key holding a
    large share of all rows is therefore spread over many tasks.  ``points``
    may be given when they are already known for the same order values.
    """
    agg = {"max": F.max, "sum": F.sum}[how]
    if points is None:
        points = split_points(df, order_col, parts)
    d = df.withColumn("_blk", block_of(F.col(order_col), points)).withColumn("_v", value)
    w = (Window.partitionBy(key, "_blk").orderBy(order_col)
         .rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    d = d.withColumn("_in", agg("_v").over(w))
    per_block = d.groupBy(key, "_blk").agg(agg("_v").alias("_b"))
    earlier = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select(F.col(key).alias("_pk"), F.col("_blk").alias("_pb"),
                              agg("_b").over(earlier).alias("_pre"))
    j = d.join(prefix, (d[key] == prefix["_pk"]) & (d["_blk"] == prefix["_pb"]), "inner")
    if how == "max":
        combined = F.greatest(F.col("_in"), F.col("_pre"))
    else:
        combined = F.coalesce(F.col("_in"), F.lit(0)) + F.coalesce(F.col("_pre"), F.lit(0))
    return j.withColumn(name, combined).drop("_blk", "_v", "_in", "_pk", "_pb", "_pre")
