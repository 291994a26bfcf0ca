"""Live carts: every cart's units and total kept current as actions stream in.

Cart actions are read as a stream and applied in seq order within each
micro-batch by ``applyInPandasWithState``, many carts at a time, with the same
rules as the batch replay (``CartState``).  The state per cart is its items (at
most five units) and the largest seq applied; an event at or below that seq is late:
it is not applied and goes to a side output.  The sink writes each
micro-batch's updated carts and late events to a partition named by the batch
id, replacing it whole, so a batch replayed after a restart leaves the same
files.  The current table is the newest row per cart.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ludotheque.functions import text as X
from ludotheque.operators.carts import CartState
from ludotheque.schema import MAX_CART_UNITS
from ludotheque.session import path_exists
from ludotheque.sources.tables import stream_table

OUTPUT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("cart_id", T.LongType()),
    T.StructField("units", T.IntegerType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("last_seq", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("action", T.StringType()),
])
STATE = T.StructType([T.StructField("carts", T.StringType())])
#: Carts share this many states.  A call of Python takes milliseconds, so it serves many carts.  The
#: number is part of a stream's checkpoint.
CART_GROUPS = 2048


def _apply_cart_events(_, frames, state):
    """Apply one micro-batch of a group of carts to their stored state: for each cart its
    largest seq and its items."""
    stored = {cart_id: (last_seq, items) for cart_id, last_seq, items in json.loads(state.get[0])} if state.exists else {}
    names = ("seq", "cart_id", "no_cart", "action", "game_id", "no_game", "name", "price", "stock")
    cols = {c: [] for c in names}
    for frame in frames:
        for c in names:
            cols[c] += frame[c].tolist()
    carts, applied = {}, {}
    late_cart, late_seq, late_action = [], [], []
    rows = list(zip(*cols.values()))
    for i in sorted(range(len(rows)), key=cols["seq"].__getitem__):
        seq, cart_id, no_cart, action, gid, no_game, name, price, stock = rows[i]
        cart_id = None if no_cart else cart_id
        cart = carts.get(cart_id)
        if cart is None:
            applied[cart_id], items = stored.get(cart_id, (None, []))
            cart = carts[cart_id] = CartState(MAX_CART_UNITS, {game: item for game, *item in items})
        last_seq = applied[cart_id]
        if last_seq is not None and seq <= last_seq:
            late_cart.append(cart_id)
            late_seq.append(seq)
            late_action.append(action)
            continue
        stock = None if stock is None or stock != stock else int(stock)
        price = None if price is None or price != price else price
        cart.apply(action, None if no_game else gid, name, price, stock)
        applied[cart_id] = seq
    stored |= {cart_id: (applied[cart_id], [(game, *item) for game, item in cart.items.items()]) for cart_id, cart in carts.items()}
    state.update((json.dumps([(cart_id, *kept) for cart_id, kept in stored.items()]),))
    n, n_late = len(carts), len(late_seq)
    yield pd.DataFrame({
        "kind": ["cart"] * n + ["late"] * n_late,
        "cart_id": pd.array([*carts, *late_cart], dtype="Int64"),
        "units": pd.array([cart.units for cart in carts.values()] + [None] * n_late, dtype="Int32"),
        "total": [float(cart.total()) for cart in carts.values()] + [None] * n_late,
        "last_seq": pd.array([*applied.values()] + [None] * n_late, dtype="Int64"),
        "seq": pd.array([None] * n + late_seq, dtype="Int64"),
        "action": [None] * n + late_action,
    })


def cart_updates(events: DataFrame) -> DataFrame:
    """The stateful stream of cart updates and late events."""
    # Pandas would turn whole numbers with nulls among them into floats.
    whole = [F.coalesce(c, F.lit(0)).alias(c) for c in ("cart_id", "game_id")]
    normalized = events.select("seq", *whole, F.isnull("cart_id").alias("no_cart"), F.isnull("game_id").alias("no_game"),
                               "name", "price", "stock", F.lower(X.utrim(F.col("action"))).alias("action"),
                               F.pmod(F.hash("cart_id"), F.lit(CART_GROUPS)).alias("cart_group"))
    return normalized.groupBy("cart_group").applyInPandasWithState(
        _apply_cart_events, OUTPUT, STATE, "update", GroupStateTimeout.NoTimeout)


def read_cart_event_stream(spark: SparkSession, folder: str, file_glob: str = "cart_events*",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Cart actions as a stream of Parquet files in ``folder`` with the
    declared schema."""
    return stream_table(spark, folder, "cart_events", file_glob, max_files_per_trigger)


def _sink(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        (batch.filter(F.col("kind") == "cart").select("cart_id", "units", "total", "last_seq")
         .write.mode("overwrite").parquet(f"{out_dir}/carts/batch_id={batch_id}"))
        (batch.filter(F.col("kind") == "late").select("cart_id", "seq", "action")
         .write.mode("overwrite").parquet(f"{out_dir}/late/batch_id={batch_id}"))
        batch.unpersist()
    return write


def run_cart_stream(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                    file_glob: str = "cart_events*", max_files_per_trigger: int | None = None) -> None:
    """Process every file available now, then stop.  Rerunning with the same
    checkpoint picks up only new files."""
    events = read_cart_event_stream(spark, folder, file_glob, max_files_per_trigger)
    query = (cart_updates(events).writeStream.outputMode("update")
             .foreachBatch(_sink(out_dir.rstrip("/")))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_carts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest state of every cart written by the stream."""
    written = spark.read.parquet(f"{out_dir.rstrip('/')}/carts")
    newest = F.max_by(F.struct("units", "total", "last_seq"), "batch_id")
    return (written.groupBy("cart_id").agg(newest.alias("c"))
            .select("cart_id", "c.units", "c.total", "c.last_seq"))


def late_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/late")


def _late_sink(spark: SparkSession, out_dir: str):
    """Write each micro-batch's late rows and the largest seq that its carts have applied, to
    partitions of its own, which a replay replaces."""
    applied = T.StructType.fromDDL("cart_id long, last_seq long, batch_id long")

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/applied"
        known = spark.read.schema(applied).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], applied)
        known = known.where(F.col("batch_id") < batch_id).groupBy("cart_id").agg(F.max("last_seq").alias("last_seq"))
        # Copies are equal rows, so a seq has one cart, time and action.
        rows = batch.groupBy("seq", "cart_id").agg(F.count(F.lit(1)).alias("rows"), F.min(F.struct("ts", "action")).alias("e"))
        in_time = F.coalesce(F.col("seq") > F.col("last_seq"), F.lit(True))
        judged = rows.join(known, "cart_id", "left").withColumn("late_rows", F.col("rows") - in_time.cast("long"))
        (judged.where("late_rows > 0").select("seq", "cart_id", "e.ts", "e.action", "late_rows")
         .write.mode("overwrite").parquet(f"{out_dir}/late_rows/batch_id={batch_id}"))
        (batch.groupBy("cart_id").agg(F.max("seq").alias("last_seq"))
         .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))
    return write


def run_late_events(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                    file_glob: str = "cart_events*", max_files_per_trigger: int | None = None) -> None:
    """Account for every row delivered so far: the first row of a seq is applied if its cart has not
    applied a larger one in an earlier micro-batch, all others are late.  Another run with the same checkpoint goes on
    with new files and reports nothing twice."""
    events = read_cart_event_stream(spark, folder, file_glob, max_files_per_trigger)
    query = (events.select("seq", "cart_id", "ts", "action").writeStream.foreachBatch(_late_sink(spark, out_dir.rstrip("/")))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per seq with late rows: seq, cart_id, ts, action, late_rows."""
    schema = T.StructType.fromDDL("seq long, cart_id long, ts timestamp, action string, late_rows long, batch_id long")
    return (spark.read.schema(schema).parquet(f"{out_dir.rstrip('/')}/late_rows")
            .groupBy("seq", "cart_id", "ts", "action").agg(F.sum("late_rows").alias("late_rows")))
