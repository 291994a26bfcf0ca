"""Rents and returns applied as they stream in.

Commands arrive as files in seq order.  Each micro-batch is applied to the shop as all earlier
ones left it, one command at a time (``operators.commands``).  That state is the snapshot and
what each micro-batch added to it: rentals, lines, invoices, returns, and the stock of the
games it touched.  Every micro-batch writes to partitions of its own number and
replaces them when it is replayed after a restart, so no command takes effect twice.
"""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludotheque.operators.commands import ACCEPTED, CommandRun, apply_commands, close_lines, with_stock
from ludotheque.schema import SCHEMAS
from ludotheque.session import path_exists
from ludotheque.sources.tables import read_table, stream_table

#: What a micro-batch adds to each part of the state.
PARTS = {
    "outcomes": (T.StructType().add("seq", "long").add("outcome", "string").add("line_price", "double").add("due_date", "date")
                 .add("invoice_amount", "double").add("fee", "double").add("rental_id", "long")),
    "new_rentals": SCHEMAS["rentals"],
    "new_lines": SCHEMAS["rental_lines"],
    "closures": T.StructType().add("seq", "long").add("rental_id", "long").add("game_id", "long").add("returned_date", "date"),
    "stock": T.StructType().add("game_id", "long").add("stock", "integer"),
    "new_invoices": SCHEMAS["invoices"],
}


def added(spark: SparkSession, state_dir: str, part: str, before: int | None = None) -> DataFrame:
    """What micro-batches (those ``before`` a number) added to a part, with batch_id."""
    path = f"{state_dir.rstrip('/')}/{part}"
    schema = T.StructType([*PARTS[part].fields, T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return rows if before is None else rows.where(F.col("batch_id") < before)


def current_shop(spark: SparkSession, snapshot_dir: str, state_dir: str, before: int | None = None) -> dict[str, DataFrame]:
    """The shop's tables as micro-batches left them."""
    rows = {part: added(spark, state_dir, part, before) for part in PARTS}
    shop = {name: read_table(spark, snapshot_dir, name) for name in ("users", "games", "rentals", "rental_lines", "invoices")}
    for name, part in (("rentals", "new_rentals"), ("rental_lines", "new_lines"), ("invoices", "new_invoices")):
        shop[name] = shop[name].unionByName(rows[part].drop("batch_id"))
    shop["rental_lines"] = close_lines(shop["rental_lines"], rows["closures"])
    latest = rows["stock"].groupBy("game_id").agg(F.max(F.struct("batch_id", "stock")).alias("last"))
    shop["games"] = with_stock(shop["games"], latest.select("game_id", "last.stock"))
    return shop


def apply_batch(spark: SparkSession, snapshot_dir: str, state_dir: str, batch: DataFrame, batch_id: int) -> CommandRun:
    """Apply one micro-batch of commands and write what it adds."""
    shop = current_shop(spark, snapshot_dir, state_dir, batch_id)
    # Rents of earlier micro-batches are known by the rental they led to.
    earlier = (added(spark, state_dir, "outcomes", batch_id).where(F.col("outcome").isin(*ACCEPTED) & F.col("due_date").isNotNull())
               .select(F.col("seq").alias("rent_seq"), F.col("rental_id").alias("rented")))
    batch = (batch.join(earlier, "rent_seq", "left").withColumn("rental_id", F.coalesce("rental_id", "rented"))
             .select(*SCHEMAS["rental_commands"].fieldNames()))
    run = apply_commands(*(shop[n] for n in ("users", "games", "rentals", "rental_lines", "invoices")), batch)
    for field in fields(run):
        getattr(run, field.name).write.mode("overwrite").parquet(f"{state_dir.rstrip('/')}/{field.name}/batch_id={batch_id}")
    return run


def run_rental_stream(spark: SparkSession, snapshot_dir: str, folder: str, state_dir: str, checkpoint: str,
                      file_glob: str = "rental_commands*", files_at_once: int | None = None) -> None:
    """Apply every command file available now, then stop; another run with the same checkpoint
    goes on with new files."""
    query = (stream_table(spark, folder, "rental_commands", file_glob, files_at_once).writeStream
             .foreachBatch(lambda batch, batch_id: apply_batch(spark, snapshot_dir, state_dir, batch, batch_id) and None)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
