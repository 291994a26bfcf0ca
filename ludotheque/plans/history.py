"""Rental history, status, lateness and fee jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludotheque.functions.dates import as_date
from ludotheque.operators import history as H
from ludotheque.operators.lookups import users_by_email
from ludotheque.functions import text as X
from ludotheque.schema import DEFAULT_AS_OF
from ludotheque.sources.tables import read_table, read_tables, write_table


def history_rows(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every user's rented lines with status, numbered in page order."""
    rentals, lines, games = read_tables(spark, base_dir, "rentals", "rental_lines", "games")
    return H.rental_history(rentals, lines, games, as_date(as_of))


def rental_history(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                   target: str | None = None) -> DataFrame:
    """The history of all users, written as ``rental_history`` to the new folder ``target``, by
    default one under the checkpoint folder."""
    return write_table(history_rows(spark, base_dir, as_of), "rental_history", target)


def rental_history_report(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                          target: str | None = None) -> DataFrame:
    """The history formatted as the page prints it, written as ``rental_history_report``."""
    return write_table(H.history_report(history_rows(spark, base_dir, as_of)), "rental_history_report", target)


def busiest_email(spark: SparkSession, base_dir: str) -> str | None:
    """The non-null email of the user with the most rental lines (lowest
    user_id on ties): a sample signed-in member."""
    lines = read_table(spark, base_dir, "rental_lines").select("rental_id")
    rentals = read_table(spark, base_dir, "rentals")
    users = read_table(spark, base_dir, "users").filter(F.col("email").isNotNull())
    per_user = (lines.join(rentals, "rental_id").groupBy("user_id").count()
                .join(users.select("user_id", "email"), "user_id"))
    top = per_user.orderBy(F.desc("count"), F.asc("user_id")).select("email").first()
    return None if top is None else top["email"]


def rental_history_by_email(spark: SparkSession, base_dir: str, email: str | None = None,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """History page of one signed-in email; by default the busiest member."""
    if email is None:
        email = busiest_email(spark, base_dir)
    users, rentals, lines, games = read_tables(spark, base_dir, "users", "rentals",
                                               "rental_lines", "games")
    same = X.ci_ai(F.col("email")) == X.ci_ai(F.lit(email).cast("string"))
    who = users_by_email(users.where(same)).select("user_id")
    return H.rental_history_for_user(rentals, lines, games, who, as_date(as_of))


def rental_status(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return H.rental_status(read_table(spark, base_dir, "rental_lines"), as_date(as_of))


def open_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.open_lines(read_table(spark, base_dir, "rental_lines"))


def days_late(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return H.days_late(read_table(spark, base_dir, "rental_lines"), as_date(as_of))


def late_fee_flat(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return H.late_fee_flat(read_table(spark, base_dir, "rental_lines"), as_date(as_of))


def late_fee_percent(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return H.late_fee_percent(read_table(spark, base_dir, "rental_lines"), as_date(as_of))


_HISTORY_BASE_SQL = """
  SELECT r.user_id, l.rental_id, l.game_id, g.name, g.daily_price, l.line_price, l.quantity,
         l.duration_days, l.start_date, l.due_date, l.returned_date,
         CASE WHEN l.returned_date IS NOT NULL THEN 'terminée'
              WHEN l.due_date < DATE '2024-07-01' THEN 'en retard' ELSE 'active' END AS status,
         CASE WHEN l.returned_date IS NULL AND l.due_date >= DATE '2024-07-01' THEN 0
              WHEN l.returned_date IS NULL AND l.due_date < DATE '2024-07-01' THEN 1
              ELSE 2 END AS rnk
  FROM rental_lines l JOIN rentals r USING (rental_id) JOIN games g USING (game_id)
"""

RENTAL_HISTORY_SQL = f"""
SELECT user_id, rental_id, game_id, name, daily_price, line_price, quantity, duration_days,
       start_date, due_date, returned_date, status,
       row_number() OVER (PARTITION BY user_id ORDER BY rnk, start_date DESC NULLS LAST,
           rental_id, game_id, quantity NULLS FIRST, returned_date NULLS FIRST,
           due_date NULLS FIRST, duration_days NULLS FIRST, line_price NULLS FIRST) AS position
FROM ({_HISTORY_BASE_SQL}) h
"""

RENTAL_HISTORY_REPORT_SQL = f"""
SELECT user_id, position,
       coalesce(strftime(start_date, '%d/%m/%Y'), '') AS start_text,
       coalesce(strftime(due_date, '%d/%m/%Y'), '') AS due_text,
       CASE WHEN line_price IS NULL THEN '' ELSE printf('%.2f', line_price) || ' $' END
           AS line_price_text,
       CASE WHEN status = 'terminée'
            THEN status || ' (retourné le ' || coalesce(strftime(returned_date, '%d/%m/%Y'), '') || ')'
            ELSE status END AS status_text,
       status IN ('active', 'en retard') AS can_return
FROM ({RENTAL_HISTORY_SQL}) x
"""

RENTAL_STATUS_SQL = """
SELECT rental_id, game_id, due_date, returned_date,
       CASE WHEN returned_date IS NOT NULL THEN 'terminée'
            WHEN due_date < DATE '2024-07-01' THEN 'en retard' ELSE 'active' END AS status
FROM rental_lines
"""

OPEN_LINES_SQL = "SELECT * FROM rental_lines WHERE returned_date IS NULL"

DAYS_LATE_SQL = """
SELECT rental_id, game_id, due_date,
       CAST(coalesce(greatest(DATE '2024-07-01' - due_date, 0), 0) AS INTEGER) AS days_late
FROM rental_lines WHERE returned_date IS NULL
"""

LATE_FEE_FLAT_SQL = """
SELECT rental_id, game_id, days_late, 5.0 * days_late AS fee FROM (
  SELECT rental_id, game_id,
         CAST(coalesce(greatest(DATE '2024-07-01' - due_date, 0), 0) AS INTEGER) AS days_late
  FROM rental_lines WHERE returned_date IS NULL)
"""

LATE_FEE_PERCENT_SQL = """
SELECT rental_id, game_id, days_late,
       line_price * 0.1 * CAST(days_late AS DOUBLE) * CAST(quantity AS DOUBLE) AS fee FROM (
  SELECT rental_id, game_id, line_price, quantity,
         CAST(coalesce(greatest(DATE '2024-07-01' - due_date, 0), 0) AS INTEGER) AS days_late
  FROM rental_lines WHERE returned_date IS NULL)
"""

RENTAL_HISTORY_BY_EMAIL_SQL = f"""
WITH c AS (SELECT r.user_id, count(*) AS n FROM rental_lines l JOIN rentals r USING (rental_id)
           GROUP BY r.user_id),
top AS (SELECT u.email FROM c JOIN users u USING (user_id) WHERE u.email IS NOT NULL
        ORDER BY c.n DESC, u.user_id LIMIT 1),
who AS (SELECT min(u.user_id) AS user_id FROM users u JOIN top
          ON lower(strip_accents(u.email)) = lower(strip_accents(top.email)))
SELECT h.* FROM ({RENTAL_HISTORY_SQL}) h JOIN who ON h.user_id = who.user_id
"""
