"""Synthetic data jobs over the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludotheque.operators import generate as G
from ludotheque.session import scratch_path
from ludotheque.sources.tables import read_tables


def generate_rentals(spark: SparkSession, base_dir: str, n: int = 300, seed: int = 0) -> DataFrame:
    (users,) = read_tables(spark, base_dir, "users")
    return G.generate_rentals(users, n, seed)


def generate_rental_lines(spark: SparkSession, base_dir: str, n: int = 300, seed: int = 0) -> DataFrame:
    rentals, games = read_tables(spark, base_dir, "rentals", "games")
    return G.generate_rental_lines(rentals, games, n, seed)


def generate_invoices(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    (rentals,) = read_tables(spark, base_dir, "rentals")
    return G.generate_invoices(rentals, seed)


def generate_payments(spark: SparkSession, base_dir: str, n: int = 300, seed: int = 0) -> DataFrame:
    invoices, users = read_tables(spark, base_dir, "invoices", "users")
    return G.generate_payments(invoices, users, n, seed)


def extend_catalogue(spark: SparkSession, base_dir: str, n: int = 300, seed: int = 0,
                     target: str | None = None) -> DataFrame:
    """New games for the catalogue.  The whole catalogue, new games included, is written to the new
    folder ``target`` (by default one under the checkpoint folder)."""
    (games,) = read_tables(spark, base_dir, "games")
    new = G.extend_catalogue(games, n, seed)
    games.unionByName(new).write.parquet(f"{(target or scratch_path(spark, 'catalogue')).rstrip('/')}/games.parquet")
    return new
