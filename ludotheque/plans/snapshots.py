"""The month-end run: all logs of a month applied to the six shop tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ludotheque.operators import workflows as W
from ludotheque.operators.commands import apply_commands, close_lines, with_stock
from ludotheque.schema import SHOP_TABLES
from ludotheque.session import scratch_path
from ludotheque.sources.tables import read_shop, read_table, read_tables, write_table

#: The column of a table that its report adds up.
TOTALS = {"games": "stock", "rental_lines": "line_price", "invoices": "amount"}


def next_snapshot(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Apply the month's sign-ups, rents, returns and payments, and write the next snapshot.

    Each log sees the old snapshot only, not what the others add.  Repeated old rows are kept
    once.  All six tables go to a new folder under ``target``; only when they are complete does one
    small file name it as the current version (``current_snapshot``).  So readers never see half a snapshot, and
    a rerun replaces the earlier result with an equal one.

    Returns for each table: table_name, rows_before, rows_added, rows_changed, rows_after and
    total (stock, line prices or amounts), from the tables as written.
    """
    shop = read_shop(spark, base_dir)
    forms, commands, payments = read_tables(spark, base_dir, "registrations", "rental_commands", "payment_requests")
    run = apply_commands(shop.users, shop.games, shop.rentals, shop.rental_lines, shop.invoices, commands)
    old = {name: shop.table(name).distinct() for name in SHOP_TABLES}
    final = old | {"games": with_stock(old["games"].withColumn("_before", F.col("stock")), run.stock),
                   "rental_lines": close_lines(old["rental_lines"].withColumn("_before", F.col("returned_date")), run.closures)}
    changed = {"games": "stock", "rental_lines": "returned_date"}
    new = {"users": W.register_users(shop.users, forms).new_users, "rentals": run.new_rentals,
           "rental_lines": close_lines(run.new_lines, run.closures), "invoices": run.new_invoices,
           "payments": W.record_payments(shop.invoices, shop.payments, shop.users, payments).new_payments}
    target = (target or scratch_path(spark, "snapshots")).rstrip("/")
    version = uuid.uuid4().hex
    reports = []
    for name in SHOP_TABLES:
        # Old rows are counted while they are written; the joins and the distinct run once for each table.
        differs = ~F.col("_before").eqNullSafe(F.col(changed[name])) if name in changed else F.lit(False)
        counts = Observation()
        rows = final[name].observe(counts, F.count(F.lit(1)).alias("before"), F.count_if(differs).alias("differ")).drop("_before")
        written = write_table(rows.unionByName(new[name]) if name in new else rows, name, f"{target}/{version}")
        before, differ = counts.get["before"], counts.get["differ"]
        total = F.sum(TOTALS[name]).cast("double") if name in TOTALS else F.lit(None).cast("double")
        after = F.count(F.lit(1))
        reports.append(written.agg(after.alias("rows_after"), total.alias("total")).select(
            F.lit(name).alias("table_name"), F.lit(before).cast("long").alias("rows_before"), (F.col("rows_after") - before).alias("rows_added"),
            F.lit(differ).cast("long").alias("rows_changed"), "rows_after", "total"))
    (spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published"))
     .coalesce(1).write.mode("append").parquet(f"{target}/versions"))
    return reduce(DataFrame.unionAll, reports)


def current_snapshot(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The six tables of the version that was published last."""
    target = target.rstrip("/")
    version = spark.read.parquet(f"{target}/versions").agg(F.max_by("version", "published")).first()[0]
    return {name: read_table(spark, f"{target}/{version}", name) for name in SHOP_TABLES}
