"""Per-rental, per-user and per-game figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludotheque.functions.dates import as_date
from ludotheque.operators import rentals as R
from ludotheque.schema import DEFAULT_AS_OF
from ludotheque.sources.tables import read_tables


def open_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.open_quantity(*read_tables(spark, base_dir, "users", "rentals", "rental_lines"))


def invoice_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.invoice_count(*read_tables(spark, base_dir, "rentals", "invoices"))


def open_line_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.open_line_count(*read_tables(spark, base_dir, "rentals", "rental_lines"))


def open_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.open_amount(*read_tables(spark, base_dir, "rental_lines"))


def max_days_late(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.max_days_late(*read_tables(spark, base_dir, "rental_lines"))


def monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental sales by month and game category."""
    return R.monthly_sales(*read_tables(spark, base_dir, "games", "rentals", "rental_lines"))


def peak_units_out(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The most units of each game out on one day, beside the units the shop owns."""
    return R.peak_units_out(*read_tables(spark, base_dir, "games", "rental_lines"), as_date(as_of))


def late_fee_rental(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.late_fee_rental(*read_tables(spark, base_dir, "rental_lines"))


def same_day_rental(spark: SparkSession, base_dir: str, day: str = "2024-06-30") -> DataFrame:
    rentals, lines = read_tables(spark, base_dir, "rentals", "rental_lines")
    return R.same_day_rental(rentals, lines, as_date(day))


def first_line_per_rental(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.first_line_per_rental(*read_tables(spark, base_dir, "rental_lines"))


def owned_units(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.owned_units(*read_tables(spark, base_dir, "games", "rental_lines"))


def overdue_report(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    users, rentals, lines = read_tables(spark, base_dir, "users", "rentals", "rental_lines")
    return R.overdue_report(users, rentals, lines, as_date(as_of))


def unpaid_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.unpaid_invoices(*read_tables(spark, base_dir, "invoices", "payments"))


def outstanding_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.outstanding_balance(*read_tables(spark, base_dir, "rentals", "invoices", "payments"))


def invoice_cap_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.invoice_cap_violations(*read_tables(spark, base_dir, "invoices"))


def duplicate_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.duplicate_payments(*read_tables(spark, base_dir, "payments", "invoices"))


def due_date_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.due_date_mismatches(*read_tables(spark, base_dir, "rental_lines"))


def renters_per_game_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.renters_per_game_approx(*read_tables(spark, base_dir, "rentals", "rental_lines"))


def days_late_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.days_late_quantiles(*read_tables(spark, base_dir, "rental_lines", "games"))


OPEN_QUANTITY_SQL = """
SELECT u.user_id, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS open_units
FROM users u
LEFT JOIN rentals r ON r.user_id = u.user_id
LEFT JOIN (SELECT DISTINCT * FROM rental_lines WHERE returned_date IS NULL) l
       ON l.rental_id = r.rental_id
GROUP BY u.user_id
"""

INVOICE_COUNT_SQL = """
SELECT r.rental_id, count(i.invoice_id) AS invoice_count, count(i.invoice_id) >= 2 AS at_cap
FROM rentals r LEFT JOIN invoices i ON i.rental_id = r.rental_id GROUP BY r.rental_id
"""

OPEN_LINE_COUNT_SQL = """
SELECT r.rental_id, count(l.rental_id) AS open_lines
FROM rentals r
LEFT JOIN (SELECT DISTINCT * FROM rental_lines WHERE returned_date IS NULL) l
       ON l.rental_id = r.rental_id
GROUP BY r.rental_id
"""

OPEN_AMOUNT_SQL = """
SELECT rental_id, sum(line_price) AS open_amount
FROM (SELECT DISTINCT * FROM rental_lines WHERE returned_date IS NULL) GROUP BY rental_id
"""

MAX_DAYS_LATE_SQL = """
SELECT rental_id, CAST(max(returned_date - due_date) AS INTEGER) AS max_days_late
FROM rental_lines GROUP BY rental_id
"""

LATE_FEE_RENTAL_SQL = """
SELECT rental_id, m AS max_days_late, CASE WHEN m > 0 THEN 5.0 * m END AS fee FROM (
  SELECT rental_id, CAST(max(returned_date - due_date) AS INTEGER) AS m,
         count(*) FILTER (WHERE returned_date IS NULL) AS open_n
  FROM rental_lines GROUP BY rental_id) WHERE open_n = 0
"""

SAME_DAY_RENTAL_SQL = """
SELECT r.user_id, min(r.rental_id) AS rental_id
FROM rentals r JOIN rental_lines l ON l.rental_id = r.rental_id
WHERE l.returned_date IS NULL AND l.start_date = DATE '2024-06-30' AND r.user_id IS NOT NULL
GROUP BY r.user_id
"""

FIRST_LINE_PER_RENTAL_SQL = """
SELECT rental_id, game_id, quantity, line_price, due_date, returned_date FROM (
  SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY game_id, quantity NULLS FIRST,
             returned_date NULLS FIRST, line_price NULLS FIRST, due_date NULLS FIRST) AS rn
  FROM rental_lines) WHERE rn = 1
"""

OWNED_UNITS_SQL = """
SELECT g.game_id, g.stock, CAST(coalesce(o.u, 0) AS BIGINT) AS open_units,
       CAST(g.stock + coalesce(o.u, 0) AS BIGINT) AS owned_units
FROM games g LEFT JOIN (
  SELECT game_id, sum(quantity) AS u
  FROM (SELECT DISTINCT * FROM rental_lines WHERE returned_date IS NULL) GROUP BY game_id) o
ON o.game_id = g.game_id
"""

OVERDUE_REPORT_SQL = """
WITH o AS (SELECT DISTINCT * FROM rental_lines
           WHERE returned_date IS NULL AND due_date < DATE '2024-07-01'),
x AS (SELECT r.user_id, o.*, DATE '2024-07-01' - o.due_date AS late
      FROM o JOIN rentals r ON r.rental_id = o.rental_id WHERE r.user_id IS NOT NULL)
SELECT u.user_id,
       CASE WHEN u.first_name IS NULL AND u.last_name IS NULL THEN NULL
            ELSE concat_ws(' ', u.first_name, u.last_name) END AS display_name,
       u.email, count(*) AS overdue_lines, CAST(sum(x.quantity) AS BIGINT) AS overdue_units,
       CAST(max(x.late) AS INTEGER) AS max_days_late, sum(5.0 * x.late) AS flat_fees,
       sum(x.line_price * 0.1 * x.late * x.quantity) AS percent_fees
FROM x JOIN users u ON u.user_id = x.user_id
GROUP BY u.user_id, u.first_name, u.last_name, u.email
"""

UNPAID_INVOICES_SQL = """
SELECT invoice_id, rental_id, invoice_date, amount FROM invoices i
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.invoice_id = i.invoice_id)
"""

OUTSTANDING_BALANCE_SQL = f"""
SELECT r.user_id, count(*) AS unpaid_invoices, coalesce(sum(u.amount), 0.0) AS unpaid_amount,
       count(*) FILTER (WHERE u.amount IS NULL) AS null_amounts,
       min(u.invoice_date) AS oldest_invoice_date
FROM ({UNPAID_INVOICES_SQL}) u JOIN rentals r ON r.rental_id = u.rental_id
WHERE r.user_id IS NOT NULL GROUP BY r.user_id
"""

INVOICE_CAP_VIOLATIONS_SQL = """
SELECT rental_id, count(*) AS invoice_count, sum(amount) AS total_amount
FROM invoices WHERE rental_id IS NOT NULL GROUP BY rental_id HAVING count(*) > 2
"""

DUPLICATE_PAYMENTS_SQL = """
SELECT p.invoice_id, p.n AS payment_count, p.first_d AS first_payment_date,
       p.last_d AS last_payment_date, i.amount, i.amount * (p.n - 1) AS overpaid
FROM (SELECT invoice_id, count(*) AS n, min(payment_date) AS first_d, max(payment_date) AS last_d
      FROM payments WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) >= 2) p
LEFT JOIN invoices i ON i.invoice_id = p.invoice_id
"""

DUE_DATE_MISMATCHES_SQL = """
SELECT rental_id, game_id, start_date, duration_days, due_date,
       CAST(start_date + duration_days AS DATE) AS expected_due
FROM rental_lines
WHERE start_date IS NOT NULL AND duration_days IS NOT NULL
  AND (due_date IS NULL OR due_date <> start_date + duration_days)
"""

MONTHLY_SALES_SQL = """
SELECT CAST(date_trunc('month', l.start_date) AS DATE) AS month, g.category, count(*) AS lines,
       CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units, coalesce(sum(l.line_price), 0.0) AS sales,
       count(DISTINCT r.user_id) AS renters
FROM (SELECT DISTINCT * FROM rental_lines) l
LEFT JOIN games g ON g.game_id = l.game_id LEFT JOIN rentals r ON r.rental_id = l.rental_id
GROUP BY 1, 2
"""

PEAK_UNITS_OUT_SQL = f"""
WITH d AS (
  SELECT game_id, quantity, unnest(generate_series(start_date::TIMESTAMP,
         least(coalesce(returned_date - 1, DATE '2024-07-01'), DATE '2024-07-01')::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day
  FROM (SELECT DISTINCT * FROM rental_lines) WHERE start_date IS NOT NULL AND quantity >= 1),
u AS (SELECT game_id, day, sum(quantity) AS units FROM d GROUP BY game_id, day),
p AS (SELECT game_id, units, min(day) AS day, count(*) AS days FROM u GROUP BY game_id, units
      QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY units DESC) = 1)
SELECT o.game_id, CAST(coalesce(p.units, 0) AS BIGINT) AS peak_units, p.day AS peak_date,
       p.days AS days_at_peak, o.owned_units
FROM ({OWNED_UNITS_SQL}) o LEFT JOIN p ON p.game_id = o.game_id
"""
