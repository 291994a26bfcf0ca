"""Integrity reports, the cascade delete and the snapshot load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludotheque.operators import quality as Q
from ludotheque.schema import SCHEMAS, SHOP_TABLES
from ludotheque.session import scratch_path
from ludotheque.sources.tables import read_shop, read_tables, write_table


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.check_unique(read_shop(spark, base_dir))


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.check_foreign_keys(read_shop(spark, base_dir))


def check_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.check_domains(read_shop(spark, base_dir))


def cascade_delete_rentals(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Rows removed by deleting the rentals of unknown users.  The rentals, lines, invoices and
    payments that stay are written to the new folder ``target`` (by default one under the
    checkpoint folder)."""
    result = Q.cascade_delete_rentals(read_shop(spark, base_dir))
    target = target or scratch_path(spark, "rentals-deleted")
    for name in ("rentals", "rental_lines", "invoices", "payments"):
        write_table(result.kept.table(name), name, target)
    return result.removed


def cascade_delete_users(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Delete inactive users without rentals, with their payments, and write the users and payments
    that stay to the new folder ``target`` (by default one under the checkpoint folder)."""
    outcomes, users, payments = Q.delete_inactive_users(*read_tables(spark, base_dir, "users", "rentals", "payments"))
    target = (target or scratch_path(spark, "users-deleted")).rstrip("/")
    users.write.parquet(f"{target}/users.parquet")
    payments.write.parquet(f"{target}/payments.parquet")
    return outcomes


def cascade_delete_games(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Delete games of unknown categories, with their rental lines, and write the games and lines
    that stay to the new folder ``target`` (by default one under the checkpoint folder)."""
    removed, games, lines = Q.delete_unknown_categories(*read_tables(spark, base_dir, "games", "rental_lines"))
    target = (target or scratch_path(spark, "games-deleted")).rstrip("/")
    games.write.parquet(f"{target}/games.parquet")
    lines.write.parquet(f"{target}/rental_lines.parquet")
    return removed


def load_shop_snapshot(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load the six raw tables into ``target`` (a new folder under the
    checkpoint folder by default), parents first.  Each table is written once
    as ``<target>/<table>`` partitioned by ``status`` (``loaded`` or
    ``quarantined``, the latter with the failed rule in ``reason``) and
    replaced whole, so a rerun leaves the same tables.  Children check their
    references against the parents' loaded rows as written.  Returns the
    per-table counts, read back from what was written."""
    target = (target or scratch_path(spark, "shop-load")).rstrip("/")
    raw = read_shop(spark, base_dir)
    loaded: dict[str, DataFrame] = {}
    parts = []
    for t in SHOP_TABLES:
        classified = Q.classify_rows(t, raw.table(t), loaded)
        status = F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("quarantined"))
        (classified.withColumn("status", status)
         .write.mode("overwrite").partitionBy("status").parquet(f"{target}/{t}"))
        written_schema = T.StructType(SCHEMAS[t].fields + [
            T.StructField("reason", T.StringType()), T.StructField("status", T.StringType())])
        written = spark.read.schema(written_schema).parquet(f"{target}/{t}")
        loaded[t] = written.filter(F.col("status") == "loaded").select(*SCHEMAS[t].fieldNames())
        tagged = (raw.table(t).select(F.lit("read").alias("status"))
                  .unionByName(written.select("status")))
        parts.append(tagged.groupBy().agg(
            F.count_if(F.col("status") == "read").alias("rows_read"),
            F.count_if(F.col("status") == "loaded").alias("rows_loaded"),
            F.count_if(F.col("status") == "quarantined").alias("rows_quarantined"))
            .select(F.lit(t).alias("table_name"), "rows_read", "rows_loaded", "rows_quarantined"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_FOREIGN_KEYS_SQL = """
SELECT 'rentals.user_id' AS fk_name, user_id AS child_value, count(*) AS rows FROM rentals
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
GROUP BY user_id
UNION ALL
SELECT 'invoices.rental_id', rental_id, count(*) FROM invoices
WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rentals WHERE rental_id IS NOT NULL)
GROUP BY rental_id
UNION ALL
SELECT 'payments.invoice_id', invoice_id, count(*) FROM payments
WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL)
GROUP BY invoice_id
UNION ALL
SELECT 'payments.user_id', user_id, count(*) FROM payments
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
GROUP BY user_id
UNION ALL
SELECT 'rental_lines.rental_id', rental_id, count(*) FROM rental_lines
WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rentals WHERE rental_id IS NOT NULL)
GROUP BY rental_id
UNION ALL
SELECT 'rental_lines.game_id', game_id, count(*) FROM rental_lines
WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM games WHERE game_id IS NOT NULL)
GROUP BY game_id
"""

CHECK_DOMAINS_SQL = """
WITH v AS (
  SELECT 'users' AS t, 'user_id' AS c, 'NOT_NULL' AS r, NULL AS b FROM users WHERE user_id IS NULL
  UNION ALL SELECT 'users', 'password_hash', 'NOT_NULL', NULL FROM users WHERE password_hash IS NULL
  UNION ALL SELECT 'users', 'last_name', 'LENGTH', last_name FROM users WHERE length(last_name) > 50
  UNION ALL SELECT 'users', 'first_name', 'LENGTH', first_name FROM users WHERE length(first_name) > 50
  UNION ALL SELECT 'users', 'email', 'LENGTH', email FROM users WHERE length(email) > 100
  UNION ALL SELECT 'users', 'password_hash', 'LENGTH', password_hash FROM users
            WHERE length(password_hash) > 255
  UNION ALL SELECT 'games', 'game_id', 'NOT_NULL', NULL FROM games WHERE game_id IS NULL
  UNION ALL SELECT 'games', 'category', 'ENUM', category FROM games WHERE category IS NOT NULL
            AND lower(category) NOT IN ('classique', 'console', 'ordinateur', 'equipement')
  UNION ALL SELECT 'games', 'name', 'LENGTH', name FROM games WHERE length(name) > 50
  UNION ALL SELECT 'rentals', 'rental_id', 'NOT_NULL', NULL FROM rentals WHERE rental_id IS NULL
  UNION ALL SELECT 'rental_lines', 'rental_id', 'NOT_NULL', NULL FROM rental_lines WHERE rental_id IS NULL
  UNION ALL SELECT 'rental_lines', 'game_id', 'NOT_NULL', NULL FROM rental_lines WHERE game_id IS NULL
  UNION ALL SELECT 'invoices', 'invoice_id', 'NOT_NULL', NULL FROM invoices WHERE invoice_id IS NULL
  UNION ALL SELECT 'payments', 'payment_id', 'NOT_NULL', NULL FROM payments WHERE payment_id IS NULL
  UNION ALL SELECT 'payments', 'bank', 'ENUM', bank FROM payments WHERE bank IS NOT NULL
            AND lower(bank) NOT IN ('rbc', 'desjardins', 'national bank', 'tangerine', 'bmo')
  UNION ALL SELECT 'payments', 'card_number', 'LENGTH', card_number FROM payments
            WHERE length(card_number) > 19)
SELECT t AS table_name, c AS column_name, r AS rule, b AS bad_value, count(*) AS rows
FROM v GROUP BY t, c, r, b
"""

CHECK_UNIQUE_SQL = """
SELECT 'users' AS table_name, 'users.user_id' AS key_name, CAST(user_id AS VARCHAR) AS key_value,
       count(*) AS rows
FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'users', 'users.email', min(email), count(*) FROM users WHERE email IS NOT NULL
GROUP BY lower(strip_accents(email)) HAVING count(*) > 1
UNION ALL
SELECT 'games', 'games.game_id', CAST(game_id AS VARCHAR), count(*) FROM games
WHERE game_id IS NOT NULL GROUP BY game_id HAVING count(*) > 1
UNION ALL
SELECT 'games', 'games.name_category', min(name || '|' || category), count(*) FROM games
WHERE name IS NOT NULL AND category IS NOT NULL
GROUP BY lower(strip_accents(name)), lower(strip_accents(category)) HAVING count(*) > 1
UNION ALL
SELECT 'rentals', 'rentals.rental_id', CAST(rental_id AS VARCHAR), count(*) FROM rentals
WHERE rental_id IS NOT NULL GROUP BY rental_id HAVING count(*) > 1
UNION ALL
SELECT 'rental_lines', 'rental_lines.rental_id_game_id', rental_id || '|' || game_id, count(*)
FROM rental_lines WHERE rental_id IS NOT NULL AND game_id IS NOT NULL
GROUP BY rental_id, game_id HAVING count(*) > 1
UNION ALL
SELECT 'invoices', 'invoices.invoice_id', CAST(invoice_id AS VARCHAR), count(*) FROM invoices
WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1
UNION ALL
SELECT 'invoices', 'invoices.invoice_id_rental_id', invoice_id || '|' || rental_id, count(*)
FROM invoices WHERE invoice_id IS NOT NULL AND rental_id IS NOT NULL
GROUP BY invoice_id, rental_id HAVING count(*) > 1
UNION ALL
SELECT 'payments', 'payments.payment_id', CAST(payment_id AS VARCHAR), count(*) FROM payments
WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
"""

CASCADE_DELETE_RENTALS_SQL = """
WITH doomed AS (SELECT rental_id FROM rentals r
                WHERE r.user_id IS NULL OR r.user_id NOT IN (SELECT user_id FROM users))
SELECT 'rentals' AS table_name, rental_id, NULL::BIGINT AS game_id, NULL::BIGINT AS invoice_id,
       NULL::BIGINT AS payment_id FROM doomed
UNION ALL
SELECT 'rental_lines', l.rental_id, l.game_id, NULL, NULL FROM rental_lines l
WHERE l.rental_id IN (SELECT rental_id FROM doomed)
UNION ALL
SELECT 'invoices', i.rental_id, NULL, i.invoice_id, NULL FROM invoices i
WHERE i.rental_id IN (SELECT rental_id FROM doomed)
UNION ALL
SELECT 'payments', i.rental_id, NULL, p.invoice_id, p.payment_id
FROM payments p JOIN invoices i ON i.invoice_id = p.invoice_id
WHERE i.rental_id IN (SELECT rental_id FROM doomed)
"""

CASCADE_DELETE_USERS_SQL = """
WITH gone AS (SELECT DISTINCT u.user_id, r.user_id IS NOT NULL AS rents
              FROM users u LEFT JOIN rentals r ON r.user_id = u.user_id
              WHERE NOT u.is_active AND u.user_id IS NOT NULL)
SELECT g.user_id, CASE WHEN rents THEN 'HAS_RENTALS' ELSE 'DELETED' END AS outcome,
       count(p.user_id) AS payments_removed
FROM gone g LEFT JOIN payments p ON p.user_id = g.user_id AND NOT rents
GROUP BY g.user_id, rents
"""

CASCADE_DELETE_GAMES_SQL = """
SELECT game_id, category,
       (SELECT count(*) FROM rental_lines l WHERE l.game_id = g.game_id) AS lines_removed
FROM games g WHERE lower(category) NOT IN ('classique', 'console', 'ordinateur', 'equipement')
"""
