"""Cart snapshot, checkout token and cart replay jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludotheque.operators import carts as C
from ludotheque.sources.tables import read_table, read_tables


def _checkouts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "checkouts")


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cart_events")


def cart_snapshot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed items of the stored browser carts."""
    return C.snapshot_items(_checkouts(spark, base_dir))


def rejected_cart_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.rejected_snapshots(_checkouts(spark, base_dir))


def cart_snapshot_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored carts written back as JSON text, ids as strings."""
    return C.snapshot_json(_checkouts(spark, base_dir))


def cart_item_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.cart_item_count(_checkouts(spark, base_dir))


def cart_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.cart_total(_checkouts(spark, base_dir))


def cart_total_rounded(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.cart_total_rounded(_checkouts(spark, base_dir))


def encode_checkout_items(spark: SparkSession, base_dir: str, days: int = 1) -> DataFrame:
    return C.encode_checkout_items(_checkouts(spark, base_dir), days)


def parse_checkout_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.parse_checkout_items(_checkouts(spark, base_dir))[0]


def rejected_checkouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart checkouts refused while parsing, with code and dropped tokens."""
    return C.parse_checkout_items(_checkouts(spark, base_dir))[1]


def pending_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered (id, quantity) pairs of every accepted cart checkout."""
    return C.pending_purchases(C.parse_checkout_items(_checkouts(spark, base_dir))[0])


def charge_line_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.charge_line_items(C.parse_checkout_items(_checkouts(spark, base_dir))[0])


def checkout_charge_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per paid cart, the amount charged beside the amount the catalogue bills."""
    games, checkouts = read_tables(spark, base_dir, "games", "checkouts")
    return C.charge_gaps(C.parse_checkout_items(checkouts.where("paid"))[0], games)


def cart_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per game, how many units put into carts were bought, dropped or left there."""
    return C.cart_conversion(_events(spark, base_dir))


def cart_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.cart_replay(_events(spark, base_dir))


def cart_add_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.cart_add_outcomes(_events(spark, base_dir))


def cart_quantity_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.cart_quantity_changes(_events(spark, base_dir))


def cart_removals(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.cart_removals(_events(spark, base_dir))


def cart_clears(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.cart_clears(_events(spark, base_dir))


def cart_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.cart_sessions(_events(spark, base_dir))


CART_SNAPSHOT_ITEMS_SQL = """
WITH c AS (
  SELECT seq, cart_json FROM checkouts
  WHERE cart_json IS NOT NULL AND json_valid(cart_json)
    AND json_type(TRY_CAST(cart_json AS JSON)) = 'ARRAY'
    AND NOT EXISTS (SELECT 1 FROM unnest(TRY_CAST(cart_json AS JSON[])) AS e(v)
                    WHERE v IS NULL OR json_type(v) <> 'OBJECT')),
e AS (SELECT seq, unnest(TRY_CAST(cart_json AS JSON[])) AS v,
             generate_subscripts(TRY_CAST(cart_json AS JSON[]), 1) AS position FROM c)
SELECT seq, CAST(position AS INTEGER) AS position,
       TRY_CAST(v ->> 'id' AS BIGINT) AS id, v ->> 'name' AS name,
       TRY_CAST(v ->> 'price' AS DOUBLE) AS price, TRY_CAST(v ->> 'quantity' AS INTEGER) AS quantity,
       TRY_CAST(v ->> 'maxStock' AS INTEGER) AS max_stock
FROM e
"""


_WELL_FORMED_SNAPSHOTS = """
  SELECT seq, cart_json FROM checkouts
  WHERE cart_json IS NULL OR (json_valid(cart_json)
    AND json_type(TRY_CAST(cart_json AS JSON)) = 'ARRAY'
    AND NOT EXISTS (SELECT 1 FROM unnest(TRY_CAST(cart_json AS JSON[])) AS e(v)
                    WHERE v IS NULL OR json_type(v) <> 'OBJECT'))
"""

CART_ITEM_COUNT_SQL = f"""
WITH c AS ({_WELL_FORMED_SNAPSHOTS}),
e AS (SELECT seq, unnest(TRY_CAST(cart_json AS JSON[])) AS v FROM c WHERE cart_json IS NOT NULL)
SELECT c.seq, CAST(coalesce(sum(coalesce(TRY_CAST(e.v ->> 'quantity' AS INTEGER), 0)), 0) AS BIGINT)
       AS units
FROM c LEFT JOIN e ON e.seq = c.seq GROUP BY c.seq
"""

CART_TOTAL_SQL = f"""
WITH c AS ({_WELL_FORMED_SNAPSHOTS}),
e AS (SELECT seq, unnest(TRY_CAST(cart_json AS JSON[])) AS v FROM c WHERE cart_json IS NOT NULL)
SELECT c.seq, coalesce(sum(coalesce(TRY_CAST(e.v ->> 'price' AS DOUBLE)
                                    * TRY_CAST(e.v ->> 'quantity' AS INTEGER), 0.0)), 0.0) AS total
FROM c LEFT JOIN e ON e.seq = c.seq GROUP BY c.seq
"""

_TOKENS = """
  SELECT seq, t.token, t.position, string_split(t.token, ':') AS p
  FROM (SELECT seq, unnest(items) AS token, generate_subscripts(items, 1) AS position
        FROM checkouts WHERE game_id IS NULL AND items IS NOT NULL) t
"""

_INT_RE = "'^\\s*[+-]?[0-9]+\\s*$'"
_DEC_RE = "'^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$'"

PARSE_CHECKOUT_ITEMS_SQL = f"""
WITH t AS ({_TOKENS}),
k AS (SELECT *, regexp_matches(p[1], {_INT_RE}) AND regexp_matches(p[3], {_DEC_RE})
                AND regexp_matches(p[4], {_INT_RE})
                AND TRY_CAST(trim(p[1]) AS BIGINT) IS NOT NULL
                AND TRY_CAST(trim(p[4]) AS INTEGER) IS NOT NULL AS ok
      FROM t WHERE len(p) = 4),
good AS (SELECT seq FROM k GROUP BY seq HAVING bool_and(ok))
SELECT k.seq, CAST(k.position AS INTEGER) AS position, CAST(trim(p[1]) AS BIGINT) AS id,
       p[2] AS name, CAST(trim(p[3]) AS DOUBLE) AS price, CAST(trim(p[4]) AS INTEGER) AS quantity
FROM k JOIN good ON good.seq = k.seq
"""

CHARGE_LINE_ITEMS_SQL = f"""
SELECT seq, position, 'eur' AS currency, name AS product_name,
       CAST(trunc(price * 100.0) AS BIGINT) AS unit_amount, quantity
FROM ({PARSE_CHECKOUT_ITEMS_SQL}) x
"""

# Cents from the exact binary value, an exact half going away from zero.
_ROUND_CENTS = """(CASE WHEN {x} IS NULL THEN NULL
  WHEN {x} * 8 = floor({x} * 8) AND CAST(floor({x} * 8) AS HUGEINT) % 2 <> 0
  THEN sign({x}) * (floor(abs({x}) * 100) + 1) / 100
  ELSE CAST(printf('%.2f', {x}) AS DOUBLE) END)"""

CART_TOTAL_ROUNDED_SQL = f"""
WITH c AS ({_WELL_FORMED_SNAPSHOTS}),
e AS (SELECT seq, unnest(TRY_CAST(cart_json AS JSON[])) AS v,
             generate_subscripts(TRY_CAST(cart_json AS JSON[]), 1) AS pos
      FROM c WHERE cart_json IS NOT NULL),
l AS (SELECT seq, pos, coalesce({_ROUND_CENTS.format(
          x="(TRY_CAST(v ->> 'price' AS DOUBLE) * TRY_CAST(v ->> 'quantity' AS INTEGER))")}, 0.0) AS r
      FROM e),
t AS (SELECT c.seq, coalesce(list_reduce(list(l.r ORDER BY l.pos), lambda a, b: a + b), 0.0) AS s
      FROM c LEFT JOIN l ON l.seq = c.seq GROUP BY c.seq)
SELECT seq, {_ROUND_CENTS.format(x="s")} AS total_rounded,
       printf('%.2f', {_ROUND_CENTS.format(x="s")}) || ' $' AS total_text
FROM t
"""

CHECKOUT_CHARGE_GAPS_SQL = f"""
SELECT i.seq, coalesce(sum(trunc(i.price * 100) * i.quantity) FILTER (g.daily_price IS NOT NULL), 0) / 100 AS charged,
       coalesce(sum(g.daily_price * i.quantity * 2), 0) AS billed,
       count(*) FILTER (i.price <> g.daily_price) AS stale_items,
       count(*) FILTER (g.daily_price IS NULL) AS unpriced_items
FROM ({PARSE_CHECKOUT_ITEMS_SQL}) i JOIN checkouts c ON c.seq = i.seq AND c.paid
LEFT JOIN games g ON g.game_id = i.id
GROUP BY i.seq
"""
