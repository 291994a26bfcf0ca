"""Integrity rules of the shop schema as data-quality jobs.

The shop's database enforced keys, references, NOT NULL, enumerations and
lengths on write; Parquet does not, so these jobs find the rows that break
them.  Every check is a partial aggregate or an anti join, one pass per
table, and the same rule list drives both the reports and the snapshot load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludotheque.functions import text as X
from ludotheque.schema import BANKS, CATEGORIES, SCHEMAS, SHOP_TABLES
from ludotheque.session import materialize
from ludotheque.sources.tables import Shop

# (table, key name, key columns, text columns among them)
UNIQUE_KEYS = [
    ("users", "users.user_id", ["user_id"], []),
    ("users", "users.email", ["email"], ["email"]),
    ("games", "games.game_id", ["game_id"], []),
    ("games", "games.name_category", ["name", "category"], ["name", "category"]),
    ("rentals", "rentals.rental_id", ["rental_id"], []),
    ("rental_lines", "rental_lines.rental_id_game_id", ["rental_id", "game_id"], []),
    ("invoices", "invoices.invoice_id", ["invoice_id"], []),
    ("invoices", "invoices.invoice_id_rental_id", ["invoice_id", "rental_id"], []),
    ("payments", "payments.payment_id", ["payment_id"], []),
]

# (child table, fk name, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("rentals", "rentals.user_id", "user_id", "users", "user_id"),
    ("invoices", "invoices.rental_id", "rental_id", "rentals", "rental_id"),
    ("payments", "payments.invoice_id", "invoice_id", "invoices", "invoice_id"),
    ("payments", "payments.user_id", "user_id", "users", "user_id"),
    ("rental_lines", "rental_lines.rental_id", "rental_id", "rentals", "rental_id"),
    ("rental_lines", "rental_lines.game_id", "game_id", "games", "game_id"),
]

NOT_NULL = {
    "users": ["user_id", "password_hash"],
    "games": ["game_id"],
    "rentals": ["rental_id"],
    "rental_lines": ["rental_id", "game_id"],
    "invoices": ["invoice_id"],
    "payments": ["payment_id"],
}
ENUMS = {"games": {"category": CATEGORIES}, "payments": {"bank": BANKS}}
LENGTHS = {
    "users": {"last_name": 50, "first_name": 50, "email": 100, "password_hash": 255},
    "games": {"name": 50},
    "payments": {"card_number": 19},
}


def domain_violations(table: str) -> Column:
    """Array of (column_name, rule, bad_value) structs a row of ``table``
    breaks, in rule order."""
    checks = []
    for c in NOT_NULL.get(table, []):
        checks.append(F.when(F.col(c).isNull(), F.struct(
            F.lit(c).alias("column_name"), F.lit("NOT_NULL").alias("rule"),
            F.lit(None).cast("string").alias("bad_value"))))
    for c, allowed in ENUMS.get(table, {}).items():
        ok = F.lower(F.col(c)).isin(*[a.lower() for a in allowed])
        checks.append(F.when(F.col(c).isNotNull() & ~ok, F.struct(
            F.lit(c).alias("column_name"), F.lit("ENUM").alias("rule"),
            F.col(c).cast("string").alias("bad_value"))))
    for c, n in LENGTHS.get(table, {}).items():
        checks.append(F.when(F.length(F.col(c)) > n, F.struct(
            F.lit(c).alias("column_name"), F.lit("LENGTH").alias("rule"),
            F.col(c).cast("string").alias("bad_value"))))
    if not checks:
        return F.array().cast("array<struct<column_name:string,rule:string,bad_value:string>>")
    return F.array_compact(F.array(*checks))


# Column defaults of the shop schema: a rental line's duration is 2 days.
DEFAULTS = {"rental_lines": {"duration_days": 2}}


def apply_defaults(rows: DataFrame, table: str) -> DataFrame:
    """Rows shaped to ``table``'s schema: an omitted column takes its default
    (null when it has none); a column present with a null keeps the null."""
    out = []
    for field in SCHEMAS[table].fields:
        if field.name in rows.columns:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            default = DEFAULTS.get(table, {}).get(field.name)
            out.append(F.lit(default).cast(field.dataType).alias(field.name))
    return rows.select(*out)


def check_domains(shop: Shop) -> DataFrame:
    """(table_name, column_name, rule, bad_value, rows) for every broken
    NOT NULL, enumeration or length rule."""
    parts = []
    for t in SHOP_TABLES:
        v = shop.table(t).select(F.explode(domain_violations(t)).alias("v"))
        parts.append(v.groupBy("v.column_name", "v.rule", "v.bad_value").agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "column_name",
                                                    "rule", "bad_value", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_exprs(cols: list[str], text_cols: list[str]) -> list[Column]:
    return [X.ci_ai(F.col(c)).alias(f"_k{i}") if c in text_cols else F.col(c).alias(f"_k{i}")
            for i, c in enumerate(cols)]


def check_unique(shop: Shop) -> DataFrame:
    """(table_name, key_name, key_value, rows) for every key value carried by
    two or more rows; text keys compare ignoring case and accents and show
    their smallest spelling."""
    parts = []
    for table, name, cols, text_cols in UNIQUE_KEYS:
        df = shop.table(table).filter(F.forall(F.array(*[F.col(c).isNotNull() for c in cols]),
                                               lambda b: b))
        keyed = df.select(*_key_exprs(cols, text_cols),
                          F.struct(*[F.col(c).cast("string").alias(c) for c in cols]).alias("_raw"))
        g = keyed.groupBy(*[f"_k{i}" for i in range(len(cols))]).agg(
            F.count(F.lit(1)).alias("rows"), F.min("_raw").alias("_shown")).filter(F.col("rows") > 1)
        value = F.concat_ws("|", *[F.col("_shown")[c] for c in cols])
        parts.append(g.select(F.lit(table).alias("table_name"), F.lit(name).alias("key_name"),
                              value.alias("key_value"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(shop: Shop) -> DataFrame:
    """(fk_name, child_value, rows) for every non-null reference to a
    missing parent."""
    parts = []
    for child, name, col, parent, pcol in FOREIGN_KEYS:
        values = shop.table(child).filter(F.col(col).isNotNull()).groupBy(
            F.col(col).alias("child_value")).agg(F.count(F.lit(1)).alias("rows"))
        parents = shop.table(parent).select(F.col(pcol).alias("child_value")).distinct()
        parts.append(values.join(parents, "child_value", "left_anti")
                     .select(F.lit(name).alias("fk_name"), "child_value", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class CascadeDelete:
    removed: DataFrame  # table_name, rental_id, game_id, invoice_id, payment_id
    kept: Shop


def cascade_delete_rentals(shop: Shop) -> CascadeDelete:
    """Delete rentals of no known user with their lines, invoices and the
    payments of those invoices."""
    users = shop.users.select("user_id").distinct()
    doomed = (shop.rentals.join(users, "user_id", "left_anti").select("rental_id"))
    lines = shop.rental_lines.join(doomed, "rental_id", "left_semi")
    invoices = shop.invoices.join(doomed, "rental_id", "left_semi")
    inv_ids = invoices.select("invoice_id", F.col("rental_id").alias("_rid"))
    payments = shop.payments.join(inv_ids, "invoice_id")
    null_long = F.lit(None).cast("long")
    removed = (
        shop.rentals.join(doomed, "rental_id", "left_semi").select(
            F.lit("rentals").alias("table_name"), "rental_id", null_long.alias("game_id"),
            null_long.alias("invoice_id"), null_long.alias("payment_id"))
        .unionByName(lines.select(F.lit("rental_lines").alias("table_name"), "rental_id", "game_id",
                                  null_long.alias("invoice_id"), null_long.alias("payment_id")))
        .unionByName(invoices.select(F.lit("invoices").alias("table_name"), "rental_id",
                                     null_long.alias("game_id"), "invoice_id",
                                     null_long.alias("payment_id")))
        .unionByName(payments.select(F.lit("payments").alias("table_name"),
                                     F.col("_rid").alias("rental_id"), null_long.alias("game_id"),
                                     "invoice_id", "payment_id")))
    doomed_inv = invoices.select("invoice_id").distinct()
    kept = shop.replace(
        rentals=shop.rentals.join(doomed, "rental_id", "left_anti"),
        rental_lines=shop.rental_lines.join(doomed, "rental_id", "left_anti"),
        invoices=shop.invoices.join(doomed, "rental_id", "left_anti"),
        payments=shop.payments.join(doomed_inv, "invoice_id", "left_anti"))
    return CascadeDelete(removed, kept)


# ---------------------------------------------------------------- snapshot load

def classify_rows(table: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of ``table`` with ``reason``: null for a row the shop's
    database would accept, else the first rule it breaks (a domain rule, a
    key value shared with another distinct row, or a reference to a parent
    row missing from ``parents``, the already loaded parent tables).

    Shared keys and missing parents are found from the key columns alone and
    written first.  So the planner knows how many there are, and shuffles whole
    rows to meet them only where they are too many to broadcast."""
    cols = rows.columns
    d = distinct = materialize(rows.distinct(), "distinct-rows")
    v = domain_violations(table)
    d = d.withColumn("_domain", F.when(F.size(v) > 0, F.concat(v[0]["rule"], F.lit(":"),
                                                                v[0]["column_name"])))
    reasons = [F.col("_domain")]
    for i, (_t, name, kcols, text_cols) in enumerate(k for k in UNIQUE_KEYS if k[0] == table):
        flag = f"_dup{i}"
        keys = _key_exprs(kcols, text_cols)
        knames = [f"_k{j}" for j in range(len(kcols))]
        shared = (distinct.filter(F.forall(F.array(*[F.col(c).isNotNull() for c in kcols]), lambda b: b))
                  .select(*keys).groupBy(*knames).count().filter("count > 1")
                  .select(*[F.col(k).alias(f"{flag}_{k}") for k in knames],
                          F.lit(f"DUPLICATE_KEY:{name}").alias(flag)))
        shared = materialize(shared, "shared-keys")
        cond = None
        for j, k in enumerate(keys):
            c = k == F.col(f"{flag}_{knames[j]}")
            cond = c if cond is None else cond & c
        d = d.join(shared, cond, "left").drop(*[f"{flag}_{k}" for k in knames])
        reasons.append(F.col(flag))
    for i, (_c, name, col, parent, pcol) in enumerate(f for f in FOREIGN_KEYS if f[0] == table):
        flag = f"_fk{i}"
        known = parents[parent].select(F.col(pcol).alias(f"{flag}_p"))
        missing = (distinct.select(F.col(col).alias(f"{flag}_p")).filter(F.col(f"{flag}_p").isNotNull()).distinct()
                   .join(known, f"{flag}_p", "left_anti").withColumn(flag, F.lit(f"FOREIGN_KEY:{name}")))
        d = d.join(materialize(missing, "missing-parents"), F.col(col) == F.col(f"{flag}_p"), "left").drop(f"{flag}_p")
        reasons.append(F.col(flag))
    return d.select(*cols, F.coalesce(*reasons).alias("reason"))


def delete_inactive_users(users: DataFrame, rentals: DataFrame,
                          payments: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete inactive users with their payments, but for those who have rentals.  Returns one
    outcome per inactive user, and the users and the payments that stay."""
    inactive = users.where(~F.col("is_active") & F.col("user_id").isNotNull()).select("user_id").distinct()
    renting = rentals.select("user_id").distinct().withColumn("_rents", F.lit(True))
    paid = payments.groupBy("user_id").agg(F.count(F.lit(1)).alias("_paid"))
    outcomes = inactive.join(renting, "user_id", "left").join(paid, "user_id", "left").select(
        "user_id", F.when(F.col("_rents"), "HAS_RENTALS").otherwise("DELETED").alias("outcome"),
        F.when(F.col("_rents"), F.lit(0)).otherwise(F.coalesce("_paid", F.lit(0))).cast("long").alias("payments_removed"))
    deleted = inactive.join(renting, "user_id", "left_anti").withColumn("is_active", F.lit(False))
    return (outcomes, users.join(deleted, ["user_id", "is_active"], "left_anti").select(*users.columns),
            payments.join(deleted, "user_id", "left_anti").select(*payments.columns))


def delete_unknown_categories(games: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete games of categories that the shop does not have, with their rental lines.  Returns
    the deleted games with the number of lines each took along, and the games and lines that stay."""
    known = F.coalesce(F.lower("category").isin(*[c.lower() for c in CATEGORIES]), F.lit(True))
    deleted = games.where(~known).select("game_id", "category")
    counts = lines.groupBy("game_id").agg(F.count(F.lit(1)).alias("_lines"))
    removed = deleted.join(counts, "game_id", "left").select(
        "game_id", "category", F.coalesce("_lines", F.lit(0)).cast("long").alias("lines_removed"))
    return removed, games.where(known), lines.join(deleted, "game_id", "left_anti").select(*lines.columns)
