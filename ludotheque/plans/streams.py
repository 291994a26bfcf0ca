"""Streaming jobs run to completion over the tables available now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludotheque.session import scratch_path
from ludotheque.streaming import carts as S
from ludotheque.streaming import rentals as RS


def cart_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                checkpoint: str | None = None) -> DataFrame:
    """Stream cart_events of ``base_dir`` into live carts and return the
    current carts.  Output and stream checkpoint go to new folders under the
    checkpoint folder unless given."""
    run = scratch_path(spark, "cart-stream")
    out_dir = out_dir or f"{run}/out"
    checkpoint = checkpoint or f"{run}/stream-checkpoint"
    S.run_cart_stream(spark, base_dir, out_dir, checkpoint, file_glob="cart_events.parquet")
    return S.current_carts(spark, out_dir)


def rental_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Stream rental_commands of ``base_dir`` against its shop snapshot; one row for each rent
    or return.  What they change is written to ``state_dir``."""
    run = scratch_path(spark, "rental-stream")
    state_dir = state_dir or f"{run}/state"
    RS.run_rental_stream(spark, base_dir, base_dir, state_dir, checkpoint or f"{run}/stream-checkpoint", "rental_commands.parquet")
    return RS.added(spark, state_dir, "outcomes").drop("rental_id", "batch_id")


def late_cart_events(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     checkpoint: str | None = None) -> DataFrame:
    """The cart events of ``base_dir`` that the stream of carts gets too late to apply, with how
    many rows of each: redelivered copies, and events older than what their cart had applied."""
    run = scratch_path(spark, "late-cart-events")
    out_dir = out_dir or f"{run}/out"
    S.run_late_events(spark, base_dir, out_dir, checkpoint or f"{run}/stream-checkpoint", file_glob="cart_events.parquet")
    return S.late_rows(spark, out_dir)
