"""Sign-up, payment, billing and return runs over the request logs.

Each job returns one outcome row per request and writes the rows that it adds or
changes to ``target``, a new folder (by default one under the checkpoint folder).
The ``*_run`` functions return all of these tables unwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludotheque.functions.dates import as_date
from ludotheque.operators import workflows as W
from ludotheque.schema import DEFAULT_AS_OF
from ludotheque.sources.tables import read_table, read_tables, write_run


def required_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.required_fields(read_table(spark, base_dir, "registrations"))


def validate_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.validate_registrations(read_table(spark, base_dir, "registrations"))


def register_users_run(spark: SparkSession, base_dir: str) -> W.Registration:
    return W.register_users(*read_tables(spark, base_dir, "users", "registrations"))


def register_users(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Sign-ups; writes ``new_users``."""
    return write_run(register_users_run(spark, base_dir), target)


def record_payments_run(spark: SparkSession, base_dir: str) -> W.PaymentRun:
    return W.record_payments(*read_tables(spark, base_dir, "invoices", "payments", "users",
                                          "payment_requests"))


def record_payments(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Payments of invoices; writes ``new_payments``."""
    return write_run(record_payments_run(spark, base_dir), target)


def invoice_rentals_run(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> W.BillingRun:
    rentals, lines, invoices = read_tables(spark, base_dir, "rentals", "rental_lines", "invoices")
    return W.invoice_rentals(rentals, lines, invoices, as_date(as_of))


def invoice_rentals(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                    target: str | None = None) -> DataFrame:
    """One billing run over all rentals; writes ``new_invoices``."""
    return write_run(invoice_rentals_run(spark, base_dir, as_of), target)


def return_lines_run(spark: SparkSession, base_dir: str) -> W.ReturnRun:
    return W.return_lines(*read_tables(spark, base_dir, "rental_lines", "games", "invoices",
                                       "return_requests"))


def return_lines(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Returns of single lines; writes ``rental_lines``, ``games`` and ``new_invoices``."""
    return write_run(return_lines_run(spark, base_dir), target)


def return_rentals_run(spark: SparkSession, base_dir: str) -> W.ReturnRun:
    return W.return_rentals(*read_tables(spark, base_dir, "users", "rentals", "rental_lines",
                                         "games", "invoices", "return_requests"))


def return_rentals(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Returns of whole rentals; writes ``rental_lines``, ``games`` and ``new_invoices``."""
    return write_run(return_rentals_run(spark, base_dir), target)


_MISSING_ANY = """(last_name IS NULL OR last_name = '' OR first_name IS NULL OR first_name = ''
  OR email IS NULL OR email = '' OR birth_date IS NULL OR birth_date = ''
  OR password_hash IS NULL OR password_hash = '' OR status IS NULL OR status = '')"""

REQUIRED_FIELDS_SQL = """
SELECT seq, missing FROM (
  SELECT seq, list_filter([
    CASE WHEN last_name IS NULL OR last_name = '' THEN 'last_name' END,
    CASE WHEN first_name IS NULL OR first_name = '' THEN 'first_name' END,
    CASE WHEN email IS NULL OR email = '' THEN 'email' END,
    CASE WHEN birth_date IS NULL OR birth_date = '' THEN 'birth_date' END,
    CASE WHEN password_hash IS NULL OR password_hash = '' THEN 'password_hash' END,
    CASE WHEN status IS NULL OR status = '' THEN 'status' END], lambda x: x IS NOT NULL) AS missing
  FROM registrations) WHERE len(missing) > 0
"""

_TRIM = "regexp_replace(coalesce({c}, ''), '^[\\s\\p{{Z}}\\x{{FEFF}}]+|[\\s\\p{{Z}}\\x{{FEFF}}]+$', '', 'g')"
_NS = "[^\\s\\p{Z}\\x{FEFF}]"

VALIDATE_REGISTRATIONS_SQL = f"""
SELECT seq, errors, len(errors) = 0 AS valid FROM (
  SELECT seq, list_filter([
    CASE WHEN {_TRIM.format(c='last_name')} = '' THEN 'LAST_NAME' END,
    CASE WHEN {_TRIM.format(c='first_name')} = '' THEN 'FIRST_NAME' END,
    CASE WHEN NOT regexp_full_match({_TRIM.format(c='email')}, '{_NS}+@{_NS}+\\.{_NS}+')
         THEN 'EMAIL' END,
    CASE WHEN coalesce(birth_date, '') = '' THEN 'BIRTH_DATE' END,
    CASE WHEN length(coalesce(password, '')) < 8 THEN 'PASSWORD' END,
    CASE WHEN coalesce(confirm_password, '') <> coalesce(password, '') THEN 'CONFIRM' END,
    CASE WHEN coalesce(status, '') = '' THEN 'STATUS' END], lambda x: x IS NOT NULL) AS errors
  FROM registrations)
"""

REGISTER_USERS_SQL = f"""
WITH f AS (
  SELECT r.*, {_MISSING_ANY} AS missing, lower(strip_accents(email)) AS k,
         EXISTS (SELECT 1 FROM users u
                 WHERE lower(strip_accents(u.email)) = lower(strip_accents(r.email))) AS taken
  FROM registrations r),
first AS (SELECT k, min(seq) AS s FROM f WHERE NOT missing AND NOT taken GROUP BY k),
d AS (
  SELECT f.*, CASE WHEN missing THEN 'MISSING_FIELD'
                   WHEN taken OR f.seq <> first.s THEN 'EMAIL_TAKEN' ELSE 'ACCEPTED' END AS outcome
  FROM f LEFT JOIN first ON first.k = f.k)
SELECT seq, outcome,
       CASE WHEN outcome = 'ACCEPTED' AND regexp_full_match(birth_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(birth_date AS DATE) END AS birth_date,
       CASE WHEN outcome = 'ACCEPTED' THEN status = '1' END AS is_active
FROM d
"""

RECORD_PAYMENTS_SQL = """
WITH banks(b) AS (VALUES ('RBC'), ('Desjardins'), ('National Bank'), ('Tangerine'), ('BMO')),
r AS (
  SELECT q.*,
         EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_id = q.invoice_id) AS known,
         EXISTS (SELECT 1 FROM payments p WHERE p.invoice_id = q.invoice_id) AS paid,
         (SELECT min(b) FROM banks WHERE lower(b) = lower(q.bank)) AS canon,
         q.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = q.user_id)
           AS unknown_user
  FROM payment_requests q),
v AS (SELECT *, coalesce(length(card_number) > 19, false) OR (bank IS NOT NULL AND canon IS NULL)
             AS invalid FROM r),
first AS (SELECT invoice_id, min(seq) AS s FROM v
          WHERE known AND NOT paid AND NOT invalid AND NOT unknown_user GROUP BY invoice_id),
d AS (
  SELECT v.seq, CASE WHEN NOT known THEN 'UNKNOWN_INVOICE'
                     WHEN paid OR v.seq > first.s THEN 'ALREADY_PAID'
                     WHEN invalid THEN 'INVALID_VALUE'
                     WHEN unknown_user THEN 'UNKNOWN_USER' ELSE 'ACCEPTED' END AS outcome, canon
  FROM v LEFT JOIN first ON first.invoice_id = v.invoice_id)
SELECT seq, outcome, CASE WHEN outcome = 'ACCEPTED' THEN canon END AS bank FROM d
"""

INVOICE_RENTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM rental_lines),
l AS (SELECT rental_id, count(*) FILTER (WHERE returned_date IS NULL) AS n_open,
             sum(line_price) FILTER (WHERE returned_date IS NULL) AS open_amount,
             max(returned_date - due_date) AS worst
      FROM d GROUP BY rental_id),
i AS (SELECT rental_id, count(*) AS n FROM invoices GROUP BY rental_id)
SELECT r.rental_id, coalesce(i.n, 0) AS invoice_count, coalesce(l.n_open, 0) AS open_lines,
       CASE WHEN coalesce(i.n, 0) >= 2 THEN 'INVOICE_LIMIT' ELSE 'ACCEPTED' END AS outcome,
       CASE WHEN coalesce(i.n, 0) >= 2 THEN NULL
            WHEN coalesce(l.n_open, 0) > 0 THEN l.open_amount
            WHEN l.worst > 0 THEN 5.0 * l.worst END AS amount
FROM rentals r LEFT JOIN l ON l.rental_id = r.rental_id LEFT JOIN i ON i.rental_id = r.rental_id
"""

RETURN_LINES_SQL = """
WITH o AS (
  SELECT rental_id, game_id, quantity, due_date,
         row_number() OVER (PARTITION BY rental_id, game_id
                            ORDER BY quantity NULLS FIRST, due_date NULLS FIRST) AS rn
  FROM (SELECT DISTINCT * FROM rental_lines WHERE returned_date IS NULL)),
q AS (
  SELECT r.seq, r.request_date, o.quantity, o.due_date, o.rental_id IS NOT NULL AS found,
         row_number() OVER (PARTITION BY r.rental_id, r.game_id, o.rental_id IS NOT NULL
                            ORDER BY r.seq) AS k
  FROM return_requests r
  LEFT JOIN o ON o.rental_id = r.rental_id AND o.game_id = r.game_id AND o.rn = 1
  WHERE r.game_id IS NOT NULL),
d AS (SELECT *, found AND k = 1 AS ok,
             CAST(coalesce(greatest(request_date - due_date, 0), 0) AS INTEGER) AS late FROM q)
SELECT seq, CASE WHEN ok THEN 'ACCEPTED' ELSE 'NO_OPEN_LINE' END AS outcome,
       CASE WHEN ok THEN late END AS days_late, CASE WHEN ok THEN 5.0 * late END AS fee,
       CASE WHEN ok THEN quantity END AS restocked
FROM d
"""

RETURN_RENTALS_SQL = """
WITH k AS (SELECT l.* FROM rental_lines l WHERE l.game_id IN (SELECT game_id FROM games)),
f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY game_id, quantity NULLS FIRST,
             returned_date NULLS FIRST, line_price NULLS FIRST, due_date NULLS FIRST) AS rn
    FROM k) WHERE rn = 1),
q AS (
  SELECT r.seq, r.rental_id, r.request_date, f.game_id, f.quantity, f.line_price, f.due_date,
         f.returned_date,
         f.rental_id IS NOT NULL AND coalesce(
           lower(strip_accents(u.email)) = lower(strip_accents(r.email)), false) AS owner_ok
  FROM return_requests r
  LEFT JOIN f ON f.rental_id = r.rental_id
  LEFT JOIN rentals re ON re.rental_id = r.rental_id
  LEFT JOIN users u ON u.user_id = re.user_id
  WHERE r.game_id IS NULL),
firsts AS (SELECT rental_id, min(seq) AS s FROM q
           WHERE rental_id IS NOT NULL AND owner_ok AND returned_date IS NULL GROUP BY rental_id),
d AS (
  SELECT q.*, CASE WHEN q.rental_id IS NULL THEN 'MISSING_ID'
                   WHEN NOT owner_ok THEN 'NOT_FOUND_OR_NOT_OWNER'
                   WHEN returned_date IS NOT NULL OR q.seq <> firsts.s THEN 'ALREADY_RETURNED'
                   ELSE 'ACCEPTED' END AS outcome,
         CAST(coalesce(greatest(request_date - due_date, 0), 0) AS INTEGER) AS late
  FROM q LEFT JOIN firsts ON firsts.rental_id = q.rental_id)
SELECT seq, outcome, CASE WHEN outcome = 'ACCEPTED' THEN game_id END AS first_game_id,
       CASE WHEN outcome = 'ACCEPTED' THEN late END AS days_late,
       CASE WHEN outcome = 'ACCEPTED'
            THEN line_price * 0.1 * CAST(late AS DOUBLE) * CAST(quantity AS DOUBLE) END AS fee
FROM d
"""
