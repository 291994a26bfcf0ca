"""Rent runs and checkouts: admission of rent requests, buy-now checkouts
and cart checkouts, all through one ordered admission engine."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludotheque.operators import carts as C
from ludotheque.operators import renting as RN
from ludotheque.operators.lookups import resolve_emails
from ludotheque.schema import CHARGE_PREFIX
from ludotheque.sources.tables import read_tables, write_run

_SNAPSHOT = ("users", "games", "rentals", "rental_lines", "invoices")


def rent_batch_run(spark: SparkSession, base_dir: str) -> RN.RentRun:
    users, games, rentals, lines, invoices, requests = read_tables(
        spark, base_dir, *_SNAPSHOT, "rent_requests")
    return RN.rent_batch(users, games, rentals, lines, invoices, RN.rent_requests_frame(requests))


def rent_batch(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """One outcome per rent request, with price, due date and invoice.  Writes new rentals, lines
    and invoices and the lowered stock to the new folder ``target``, by default one under the
    checkpoint folder; so do both checkouts."""
    out = write_run(rent_batch_run(spark, base_dir), target)
    return out.select(F.col("o1").alias("seq"), "outcome", "line_price", "due_date",
                      "invoice_amount")


def rent_eligibility(spark: SparkSession, base_dir: str) -> DataFrame:
    users, games, rentals, lines, requests = read_tables(
        spark, base_dir, "users", "games", "rentals", "rental_lines", "rent_requests")
    return RN.rent_eligibility(users, games, rentals, lines, requests)


def single_checkout_requests(users: DataFrame, games: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Buy-now checkouts as one-unit rent requests with their pre-checks."""
    single = checkouts.filter(F.col("game_id").isNotNull())
    known = games.select("game_id", F.lit(True).alias("_known"))
    r = resolve_emails(users, single.select("seq", "email", "game_id", "paid", "request_date"))
    r = r.join(known, "game_id", "left")
    post = (F.when(~F.coalesce(F.col("paid"), F.lit(False)), F.lit("NOT_PAID"))
            .when(F.col("user_id").isNull(), F.lit("UNKNOWN_USER")))
    return r.select(F.col("seq").alias("o1"), F.lit(0).cast("long").alias("o2"), "user_id", "game_id",
                    F.lit(1).alias("quantity"), F.col("request_date").alias("today"),
                    F.when(F.col("_known").isNull(), F.lit("UNKNOWN_GAME")).alias("pre_code"),
                    post.alias("post_code"), F.lit(True).alias("strict_stock"))


def checkout_single_run(spark: SparkSession, base_dir: str) -> tuple[DataFrame, RN.RentRun]:
    users, games, rentals, lines, invoices, checkouts = read_tables(
        spark, base_dir, *_SNAPSHOT, "checkouts")
    run = RN.rent_batch(users, games, rentals, lines, invoices,
                        single_checkout_requests(users, games, checkouts))
    charge = games.select("game_id", (F.col("daily_price") * F.lit(100.0)).try_cast("bigint").alias("_cents"),
                          F.concat(F.lit(CHARGE_PREFIX), F.col("name")).alias("_desc"))
    charged = ~F.col("outcome").isin("UNKNOWN_GAME", "OUT_OF_STOCK")
    out = (run.outcomes.join(charge, "game_id", "left")
           .select(F.col("o1").alias("seq"), "outcome",
                   F.when(charged, F.col("_cents")).alias("charge_cents"),
                   F.when(charged, F.col("_desc")).alias("description")))
    return out, run


def checkout_single(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Buy-now checkouts: charge, then rent one unit when paid."""
    charged, run = checkout_single_run(spark, base_dir)
    return write_run(replace(run, outcomes=charged), target)


def checkout_carts_run(spark: SparkSession, base_dir: str) -> tuple[DataFrame, RN.RentRun]:
    users, games, rentals, lines, invoices, checkouts = read_tables(
        spark, base_dir, *_SNAPSHOT, "checkouts")
    coded = C.checkout_codes(checkouts)
    items, _ = C.parse_checkout_items(checkouts)
    buyers = resolve_emails(users, coded.select("seq", "email", "paid", "request_date", "code",
                                                "tokens_dropped"))
    code = (F.when(F.col("code").isNotNull(), F.col("code"))
            .when(~F.coalesce(F.col("paid"), F.lit(False)), F.lit("NOT_PAID"))
            .when(F.col("user_id").isNull(), F.lit("UNKNOWN_USER")))
    heads = buyers.select("seq", "user_id", "request_date", "tokens_dropped", code.alias("code"))
    requests = (items.join(heads.filter(F.col("code").isNull()), "seq")
                .select(F.col("seq").alias("o1"), F.col("position").cast("long").alias("o2"),
                        "user_id", F.col("id").alias("game_id"), "quantity",
                        F.col("request_date").alias("today")))
    run = RN.rent_batch(users, games, rentals, lines, invoices, requests)
    per_item = run.outcomes.groupBy(F.col("o1").alias("seq")).agg(
        F.count_if(F.col("outcome") == "ACCEPTED").cast("int").alias("lines_ok"),
        F.sort_array(F.collect_list(F.when(F.col("outcome") != "ACCEPTED",
                                           F.struct("o2", "outcome")))).alias("_errs"))
    summary = (heads.join(per_item, "seq", "left")
               .select("seq", F.coalesce("code", F.lit("ACCEPTED")).alias("outcome"),
                       "tokens_dropped", F.coalesce("lines_ok", F.lit(0)).alias("lines_ok"),
                       F.coalesce(F.transform("_errs", lambda e: e["outcome"]),
                                  F.array().cast("array<string>")).alias("errors")))
    return summary, run


def checkout_carts(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Cart checkouts: one summary per checkout."""
    summary, run = checkout_carts_run(spark, base_dir)
    return write_run(replace(run, outcomes=summary), target)


RENT_ELIGIBILITY_SQL = """
WITH held AS (
  SELECT r.user_id, sum(l.quantity) AS h
  FROM (SELECT DISTINCT * FROM rental_lines WHERE returned_date IS NULL) l
  JOIN rentals r ON r.rental_id = l.rental_id WHERE r.user_id IS NOT NULL GROUP BY r.user_id)
SELECT q.seq, CAST(coalesce(held.h, 0) AS BIGINT) AS held_units,
       CASE WHEN u.is_active = false THEN 'NOT_MEMBER'
            WHEN coalesce(held.h, 0) + q.quantity > 5 THEN 'OVER_LIMIT'
            WHEN g.stock < q.quantity THEN 'INSUFFICIENT_STOCK' ELSE 'ACCEPTED' END AS outcome
FROM rent_requests q LEFT JOIN users u ON u.user_id = q.user_id
LEFT JOIN games g ON g.game_id = q.game_id LEFT JOIN held ON held.user_id = q.user_id
"""
