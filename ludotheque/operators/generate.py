"""Synthetic shop data of any size, generated in parallel.

Every random draw is a hash of (seed, row id, column tag), so the output does
not depend on how the work is split.  Draws "from a table" index the table
densely (``assign_ids``) and join on a hashed index; no table is collected.
Distinct (rental, game) pairs come from an affine permutation of the pair
index space, so no candidate is drawn twice and nothing is discarded.
"""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludotheque.operators.ids import assign_ids
from ludotheque.schema import BANKS, CATEGORIES


def draw(seed: int, tag: str, row: Column, modulo: int | Column) -> Column:
    """A hash-based draw in [0, modulo) for one row and column tag."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), row)
    m = modulo if isinstance(modulo, Column) else F.lit(modulo)
    return F.pmod(h, m.cast("long"))


# Syllables from which member and game names are built.
NAME_SYLLABLES = ("ba", "be", "bo", "ca", "ce", "da", "de", "di", "fa", "fe", "ga", "gi", "la",
                  "le", "li", "lo", "ma", "me", "mi", "na", "ne", "no", "pa", "pe", "ra", "re",
                  "ri", "ro", "sa", "se", "ta", "te", "to", "va", "ve", "za")
GAME_WORDS = ("Pixel", "Citadelle", "Royaume", "Galaxie", "Odyssée", "Tempête", "Labyrinthe",
              "Orbite", "Empire", "Quête")


def _word(seed: int, tag: str, row: Column, syllables: int) -> Column:
    arr = F.array(*[F.lit(s) for s in NAME_SYLLABLES])
    parts = [F.element_at(arr, (draw(seed, f"{tag}{i}", row, len(NAME_SYLLABLES)) + 1).cast("int"))
             for i in range(syllables)]
    return F.initcap(F.concat(*parts))


def generate_users(spark: SparkSession, n: int = 300, seed: int = 0,
                   as_of: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """n members, ids 1..n: ages 18 to 60 on ``as_of``, even odds of being
    active, and an email made unique by a numeric suffix."""
    row = F.col("row")
    first, last = _word(seed, "first", row, 2), _word(seed, "last", row, 3)
    age_days = draw(seed, "age", row, (60 - 18) * 365) + 18 * 365
    email = F.concat(F.lower(first), F.lit("."), F.lower(last), row.cast("string"), F.lit("@example.com"))
    return _ids(spark, n).select(
        row.alias("user_id"), last.alias("last_name"), first.alias("first_name"), email.alias("email"),
        F.date_sub(F.lit(as_of), age_days.cast("int")).alias("birth_date"),
        F.sha2(F.concat(F.lit(seed).cast("string"), row.cast("string")), 256).alias("password_hash"),
        (draw(seed, "active", row, 2) == 1).alias("is_active"))


def generate_games(spark: SparkSession, n: int = 300, seed: int = 0, numbers_after: int = 0) -> DataFrame:
    """n games, ids 1..n, each (name, category) unique because the name ends
    with a number of its own, the id plus ``numbers_after``; price 5 to 30 with two decimals, stock 1 to 10."""
    row = F.col("row")
    words = F.array(*[F.lit(w) for w in GAME_WORDS])
    name = F.concat(F.element_at(words, (draw(seed, "word", row, len(GAME_WORDS)) + 1).cast("int")),
                    F.lit(" "), _word(seed, "name", row, 2), F.lit(" "), (row + numbers_after).cast("string"))
    categories = F.array(*[F.lit(c) for c in CATEGORIES])
    return _ids(spark, n).select(
        row.alias("game_id"), name.alias("name"),
        F.element_at(categories, (draw(seed, "category", row, len(CATEGORIES)) + 1).cast("int"))
        .alias("category"),
        ((draw(seed, "price", row, 2501) + 500) / F.lit(100.0)).alias("daily_price"),
        (draw(seed, "stock", row, 10) + 1).cast("int").alias("stock"))


def extend_catalogue(games: DataFrame, n: int = 300, seed: int = 0) -> DataFrame:
    """n new games whose ids follow the highest one in ``games``.  Their names end with higher
    numbers than any name there does, so none is in the catalogue yet."""
    last_number = F.regexp_extract("name", r"([0-9]{1,18})$", 1).try_cast("long")
    highest, number = (v or 0 for v in games.agg(F.max("game_id"), F.max(last_number)).first())
    new = generate_games(games.sparkSession, n, seed, max(highest, number))
    return new.withColumn("game_id", F.col("game_id") + highest)


def _indexed(df: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` with a dense ``_idx`` 0.. in ``key`` order."""
    return assign_ids(df, key, "_idx", 0)


def _year_span(as_of: dt.date) -> tuple[dt.date, int]:
    start = dt.date(as_of.year, 1, 1)
    return start, (as_of - start).days + 1


def _ids(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(1, n + 1).withColumnRenamed("id", "row")


def generate_rentals(users: DataFrame, n: int = 300, seed: int = 0) -> DataFrame:
    """n rental headers, ids 1..n, each user drawn evenly from active users."""
    spark = users.sparkSession
    active = users.filter(F.col("is_active") == F.lit(True)).select("user_id").distinct()
    k = active.count()
    if k == 0 or n <= 0:
        return spark.createDataFrame([], "rental_id long, user_id long")
    idx = _indexed(active, "user_id")
    picks = _ids(spark, n).withColumn("_idx", draw(seed, "user", F.col("row"), k))
    return picks.join(idx, "_idx").select(F.col("row").alias("rental_id"), "user_id")


def _coprime_multiplier(space: int, seed: int) -> tuple[int, int]:
    rng = random.Random(seed)
    if space <= 1:
        return 1, 0
    a = rng.randrange(1, space)
    while math.gcd(a, space) != 1:
        a = a % (space - 1) + 1
    return a, rng.randrange(0, space)


def distinct_pairs(rows: DataFrame, lefts: int, rights: int, seed: int) -> DataFrame:
    """Give each number ``row`` from 1 a pair of its own: _ri below ``lefts``, _gi below ``rights``.

    Pairs are numbered, and ``row`` is mapped to a number by multiplication with a factor that
    has no divisor in common with their count, so no pair comes twice.  All steps are exact in
    integers.  There may be up to 2^63 - 1 pairs, and no more rows than pairs."""
    space = lefts * rights
    if space >= 1 << 63:
        raise ValueError(f"cannot number {space} pairs in 64 bits")
    a, b = _coprime_multiplier(space, seed)
    exact = lambda n: F.lit(str(n)).cast("decimal(19,0)")
    number = F.pmod(F.pmod(exact(a) * (F.col("row") - 1).cast("decimal(18,0)"), exact(space)) + exact(b), exact(space))
    return (rows.withColumn("_pair", number.cast("long"))
            .withColumn("_ri", F.expr(f"_pair div {rights}L")).withColumn("_gi", F.expr(f"_pair % {rights}L")))


def generate_rental_lines(rentals: DataFrame, games: DataFrame, n: int = 300, seed: int = 0,
                          as_of: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """n lines with distinct (rental, game) pairs, returned within a day of due."""
    spark = rentals.sparkSession
    r_idx = _indexed(rentals.select("rental_id").distinct(), "rental_id")
    g_idx = _indexed(games.select("game_id").distinct(), "game_id")
    n_r, n_g = r_idx.count(), g_idx.count()
    space = n_r * n_g
    if n > space:
        raise ValueError(f"cannot draw {n} distinct pairs from {space}")
    start, span = _year_span(as_of)
    rows = distinct_pairs(_ids(spark, n), n_r, n_g, seed)
    j = (rows.join(r_idx.withColumnRenamed("_idx", "_ri"), "_ri")
         .join(g_idx.withColumnRenamed("_idx", "_gi"), "_gi"))
    row = F.col("row")
    duration = (draw(seed, "duration", row, 10) + 1).cast("int")
    start_date = F.date_add(F.lit(start), draw(seed, "start", row, span).cast("int"))
    due = F.date_add(start_date, duration)
    return j.select(
        "rental_id", "game_id", (draw(seed, "quantity", row, 3) + 1).cast("int").alias("quantity"),
        duration.alias("duration_days"),
        ((draw(seed, "price", row, 4501) + 500) / F.lit(100.0)).alias("line_price"),
        start_date.alias("start_date"), due.alias("due_date"),
        F.date_add(due, (draw(seed, "slip", row, 3) - 1).cast("int")).alias("returned_date"))


def generate_invoices(rentals: DataFrame, seed: int = 0,
                      as_of: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """One invoice per rental, ids 1..number of rentals."""
    start, span = _year_span(as_of)
    numbered = assign_ids(rentals.select("rental_id"), "rental_id", "invoice_id", 1)
    row = F.col("invoice_id")
    return numbered.select(
        "invoice_id", "rental_id",
        F.date_add(F.lit(start), draw(seed, "date", row, span).cast("int")).alias("invoice_date"),
        ((draw(seed, "amount", row, 8001) + 2000) / F.lit(100.0)).alias("amount"))


def generate_payments(invoices: DataFrame, users: DataFrame, n: int = 300, seed: int = 0,
                      as_of: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """n payments naming a random invoice and a random payer each."""
    spark = invoices.sparkSession
    inv = _indexed(invoices.select("invoice_id").distinct(), "invoice_id")
    usr = _indexed(users.select("user_id").distinct(), "user_id")
    n_i, n_u = inv.count(), usr.count()
    if n_i == 0 or n_u == 0 or n <= 0:
        return spark.createDataFrame(
            [], "payment_id long, invoice_id long, user_id long, card_number string, "
                "bank string, payment_date date")
    start, span = _year_span(as_of)
    row = F.col("row")
    rows = (_ids(spark, n).withColumn("_ii", draw(seed, "invoice", row, n_i))
            .withColumn("_ui", draw(seed, "payer", row, n_u)))
    j = (rows.join(inv.withColumnRenamed("_idx", "_ii"), "_ii")
         .join(usr.withColumnRenamed("_idx", "_ui"), "_ui"))
    digits = F.concat(F.lpad(draw(seed, "card1", row, 10 ** 9).cast("string"), 9, "0"),
                      F.lpad(draw(seed, "card2", row, 10 ** 10).cast("string"), 10, "0"))
    length = (draw(seed, "card_len", row, 7) + 13).cast("int")
    bank = F.element_at(F.array(*[F.lit(b) for b in BANKS]),
                        (draw(seed, "bank", row, len(BANKS)) + 1).cast("int"))
    return j.select(
        F.col("row").alias("payment_id"), "invoice_id", "user_id",
        F.substring(digits, F.lit(1), length).alias("card_number"), bank.alias("bank"),
        F.date_add(F.lit(start), draw(seed, "date", row, span).cast("int")).alias("payment_date"))
