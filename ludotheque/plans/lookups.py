"""Request lookups against the catalogue, members, emails and invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludotheque.operators import lookups as L
from ludotheque.schema import DEFAULT_RENTAL_DAYS
from ludotheque.sources.tables import read_tables


def catalog_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.catalog_listing(*read_tables(spark, base_dir, "games"))


def game_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.game_lookup(*read_tables(spark, base_dir, "games", "rent_requests"))


def stock_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.stock_check(*read_tables(spark, base_dir, "games", "rent_requests"))


def user_by_email(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.user_by_email(*read_tables(spark, base_dir, "users", "checkouts"))


def member_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.member_check(*read_tables(spark, base_dir, "users", "rent_requests"))


def active_user_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.active_user_gate(*read_tables(spark, base_dir, "users", "rent_requests"))


def new_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.new_emails(*read_tables(spark, base_dir, "users", "registrations"))


def invoice_exists(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.invoice_exists(*read_tables(spark, base_dir, "invoices", "payment_requests"))


def price_requests(spark: SparkSession, base_dir: str, days: int = DEFAULT_RENTAL_DAYS) -> DataFrame:
    games, requests = read_tables(spark, base_dir, "games", "rent_requests")
    return L.price_requests(games, requests, days)


def display_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.display_names(*read_tables(spark, base_dir, "users"))


def returnable_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.returnable_lines(*read_tables(spark, base_dir, "rental_lines", "return_requests"))


def owned_rental_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of each whole-rental return request's rental, when owned."""
    return owned_rental_lines_with_refusals(spark, base_dir)[0]


def owned_rental_lines_with_refusals(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return L.owned_rental_lines(*read_tables(spark, base_dir, "users", "rentals", "rental_lines",
                                             "games", "return_requests"))


def refused_rental_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-rental return requests refused for a missing or foreign rental."""
    return owned_rental_lines_with_refusals(spark, base_dir)[1]


# DuckDB has no accent-insensitive collation key; lower(strip_accents(x))
# states the same comparison for the shop's data.
CATALOG_LISTING_SQL = """
SELECT game_id, name, category, daily_price, stock, 'Tous les jeux' AS label FROM games
"""

GAME_LOOKUP_SQL = """
SELECT q.seq, q.game_id, g.game_id IS NOT NULL AS found, g.name, g.category, g.daily_price, g.stock
FROM rent_requests q LEFT JOIN games g ON g.game_id = q.game_id
"""

STOCK_CHECK_SQL = """
SELECT q.seq, g.stock,
       CASE WHEN g.stock <= 0 THEN 'OUT_OF_STOCK' WHEN g.stock < q.quantity THEN 'INSUFFICIENT'
            ELSE 'OK' END AS stock_status
FROM rent_requests q LEFT JOIN games g ON g.game_id = q.game_id
"""

USER_BY_EMAIL_SQL = """
WITH u AS (SELECT lower(strip_accents(email)) AS k, min(user_id) AS user_id
           FROM users WHERE email IS NOT NULL GROUP BY 1)
SELECT c.seq, c.email, u.user_id IS NOT NULL AS found, u.user_id, us.last_name, us.first_name
FROM checkouts c LEFT JOIN u ON u.k = lower(strip_accents(c.email))
LEFT JOIN users us ON us.user_id = u.user_id
"""

MEMBER_CHECK_SQL = """
SELECT q.seq, q.user_id, u.is_active, coalesce(u.is_active = false, false) AS rejected
FROM rent_requests q LEFT JOIN users u ON u.user_id = q.user_id
"""

ACTIVE_USER_GATE_SQL = """
SELECT q.seq, q.user_id, coalesce(u.is_active, false) AS admitted
FROM rent_requests q LEFT JOIN users u ON u.user_id = q.user_id
"""

NEW_EMAILS_SQL = """
SELECT seq, email FROM registrations r
WHERE email IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM users u WHERE lower(strip_accents(u.email)) = lower(strip_accents(r.email)))
"""

INVOICE_EXISTS_SQL = """
SELECT q.seq, q.invoice_id,
       EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_id = q.invoice_id) AS "exists"
FROM payment_requests q
"""

PRICE_REQUESTS_SQL = """
SELECT q.seq, g.daily_price, g.daily_price * CAST(q.quantity AS DOUBLE) * 2.0 AS line_price
FROM rent_requests q LEFT JOIN games g ON g.game_id = q.game_id
"""

DISPLAY_NAMES_SQL = """
SELECT user_id, CASE WHEN first_name IS NULL AND last_name IS NULL THEN NULL
                     ELSE concat_ws(' ', first_name, last_name) END AS display_name
FROM users
"""

RETURNABLE_LINES_SQL = """
WITH o AS (
  SELECT rental_id, game_id, quantity, due_date,
         row_number() OVER (PARTITION BY rental_id, game_id
                            ORDER BY quantity NULLS FIRST, due_date NULLS FIRST) AS rn
  FROM rental_lines WHERE returned_date IS NULL)
SELECT q.seq, q.rental_id, q.game_id, o.rental_id IS NOT NULL AS found, o.due_date, o.quantity
FROM return_requests q LEFT JOIN o
  ON o.rental_id = q.rental_id AND o.game_id = q.game_id AND o.rn = 1
WHERE q.game_id IS NOT NULL
"""

OWNED_RENTAL_LINES_SQL = """
SELECT q.seq, l.rental_id, l.game_id, l.quantity, l.due_date, l.returned_date
FROM return_requests q
JOIN rentals r ON r.rental_id = q.rental_id
JOIN users u ON u.user_id = r.user_id
JOIN rental_lines l ON l.rental_id = r.rental_id
JOIN games g ON g.game_id = l.game_id
WHERE q.game_id IS NULL AND lower(strip_accents(u.email)) = lower(strip_accents(q.email))
"""

REFUSED_RENTAL_RETURNS_SQL = """
SELECT q.seq, q.rental_id, q.email,
       CASE WHEN q.rental_id IS NULL THEN 'MISSING_ID' ELSE 'NOT_FOUND_OR_NOT_OWNER' END AS code
FROM return_requests q
WHERE q.game_id IS NULL AND NOT EXISTS (
  SELECT 1 FROM rentals r JOIN users u ON u.user_id = r.user_id
  JOIN rental_lines l ON l.rental_id = r.rental_id JOIN games g ON g.game_id = l.game_id
  WHERE r.rental_id = q.rental_id AND lower(strip_accents(u.email)) = lower(strip_accents(q.email)))
"""
