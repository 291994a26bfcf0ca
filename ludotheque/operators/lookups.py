"""Lookups of requests against the shop tables: catalogue, members, stock,
emails, invoices.  Each is a left join from the requests, so every request
keeps exactly one row; the looked-up side is reduced to one row per key first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludotheque.functions import text as X
from ludotheque.schema import CATALOG_LABEL, DEFAULT_RENTAL_DAYS


def catalog_listing(games: DataFrame) -> DataFrame:
    """The whole catalogue under the shop page's single label."""
    return games.select("game_id", "name", "category", "daily_price", "stock",
                        F.lit(CATALOG_LABEL).alias("label"))


def game_lookup(games: DataFrame, requests: DataFrame) -> DataFrame:
    """Catalogue entry of each request's game; ``found`` flags known games."""
    g = games.select(F.col("game_id").alias("_gid"), "name", "category", "daily_price", "stock")
    j = requests.select("seq", "game_id").join(g, F.col("game_id") == F.col("_gid"), "left")
    return j.select("seq", "game_id", F.col("_gid").isNotNull().alias("found"),
                    "name", "category", "daily_price", "stock")


def stock_check(games: DataFrame, requests: DataFrame) -> DataFrame:
    """OUT_OF_STOCK when stock <= 0, INSUFFICIENT when below the quantity,
    else OK; a missing stock or quantity fails no test."""
    j = requests.select("seq", "game_id", "quantity").join(
        games.select("game_id", "stock"), "game_id", "left")
    status = (F.when(F.col("stock") <= 0, F.lit("OUT_OF_STOCK"))
              .when(F.col("stock") < F.col("quantity"), F.lit("INSUFFICIENT"))
              .otherwise(F.lit("OK")))
    return j.select("seq", "stock", status.alias("stock_status"))


def users_by_email(users: DataFrame) -> DataFrame:
    """One row per email under the shop's key collation: the lowest user_id
    carrying it, with that user's names."""
    first = F.min(F.struct("user_id", "last_name", "first_name"))
    return (users.filter(F.col("email").isNotNull())
            .groupBy(X.ci_ai(F.col("email")).alias("_email_key"))
            .agg(first.alias("u"))
            .select("_email_key", F.col("u.user_id").alias("user_id"),
                    F.col("u.last_name").alias("last_name"),
                    F.col("u.first_name").alias("first_name")))


def resolve_emails(users: DataFrame, requests: DataFrame, email_col: str = "email") -> DataFrame:
    """Requests with the user their email names (case and accents ignored,
    white space counted), null columns when unknown."""
    keyed = requests.withColumn("_req_key", X.ci_ai(F.col(email_col)))
    return (keyed.join(users_by_email(users), F.col("_req_key") == F.col("_email_key"), "left")
            .drop("_req_key", "_email_key"))


def user_by_email(users: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Each checkout's email resolved to a user id and names."""
    j = resolve_emails(users, checkouts.select("seq", "email"))
    return j.select("seq", "email", F.col("user_id").isNotNull().alias("found"),
                    "user_id", "last_name", "first_name")


def member_check(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests from members whose status is false are rejected; a missing
    status or unknown user is not."""
    j = requests.select("seq", "user_id").join(users.select("user_id", "is_active"),
                                               "user_id", "left")
    return j.select("seq", "user_id", "is_active",
                    F.col("is_active").eqNullSafe(F.lit(False)).alias("rejected"))


def active_user_gate(users: DataFrame, requests: DataFrame) -> DataFrame:
    """A new rental header is admitted only for an existing, active user."""
    active = users.filter(F.col("is_active") == F.lit(True)).select(
        F.col("user_id").alias("_uid")).distinct()
    j = requests.select("seq", "user_id").join(active, F.col("user_id") == F.col("_uid"), "left")
    return j.select("seq", "user_id", F.col("_uid").isNotNull().alias("admitted"))


def new_emails(users: DataFrame, forms: DataFrame) -> DataFrame:
    """Forms whose email no user already has (forms are not compared with
    each other)."""
    taken = users.filter(F.col("email").isNotNull()).select(
        X.ci_ai(F.col("email")).alias("_key")).distinct()
    cand = forms.filter(F.col("email").isNotNull()).select(
        "seq", "email", X.ci_ai(F.col("email")).alias("_fkey"))
    return cand.join(taken, F.col("_fkey") == F.col("_key"), "left_anti").select("seq", "email")


def new_games(games: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate games whose (name, category) the catalogue does not already
    hold, case and accents ignored."""
    taken = games.select(X.ci_ai(F.col("name")).alias("_n"), X.ci_ai(F.col("category")).alias("_c")) \
        .distinct()
    keyed = candidates.withColumn("_cn", X.ci_ai(F.col("name"))).withColumn(
        "_cc", X.ci_ai(F.col("category")))
    cond = (F.col("_cn") == F.col("_n")) & (F.col("_cc") == F.col("_c"))
    return keyed.join(taken, cond, "left_anti").drop("_cn", "_cc")


def invoice_exists(invoices: DataFrame, requests: DataFrame) -> DataFrame:
    """Whether the invoice each payment request pays exists."""
    ids = invoices.select(F.col("invoice_id").alias("_iid")).distinct()
    j = requests.select("seq", "invoice_id").join(ids, F.col("invoice_id") == F.col("_iid"), "left")
    return j.select("seq", "invoice_id", F.col("_iid").isNotNull().alias("exists"))


def price_requests(games: DataFrame, requests: DataFrame, days: int = DEFAULT_RENTAL_DAYS) -> DataFrame:
    """daily price × quantity × days for each request, unrounded."""
    j = requests.select("seq", "game_id", "quantity").join(
        games.select("game_id", "daily_price"), "game_id", "left")
    price = F.col("daily_price") * F.col("quantity").cast("double") * F.lit(float(days))
    return j.select("seq", "daily_price", price.alias("line_price"))


def display_names(users: DataFrame) -> DataFrame:
    """'first last' for every user."""
    return users.select("user_id", X.display_name(F.col("first_name"), F.col("last_name"))
                        .alias("display_name"))


def returnable_lines(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Each single-line return request matched to its open line on the
    snapshot; among distinct open rows of a pair, the smallest quantity then
    the earliest due date."""
    open_pairs = (lines.filter(F.col("returned_date").isNull())
                  .groupBy("rental_id", "game_id")
                  .agg(F.min(F.struct("quantity", "due_date")).alias("m")))
    req = requests.filter(F.col("game_id").isNotNull()).select("seq", "rental_id", "game_id")
    j = req.join(open_pairs, ["rental_id", "game_id"], "left")
    return j.select("seq", "rental_id", "game_id", F.col("m").isNotNull().alias("found"),
                    F.col("m.due_date").alias("due_date"), F.col("m.quantity").alias("quantity"))


def rental_owners(users: DataFrame, rentals: DataFrame) -> DataFrame:
    """rental_id with its owner's email key."""
    return (rentals.select("rental_id", "user_id")
            .join(users.select("user_id", X.ci_ai(F.col("email")).alias("_owner_key")), "user_id")
            .select("rental_id", "_owner_key"))


def owned_rental_lines(users: DataFrame, rentals: DataFrame, lines: DataFrame, games: DataFrame,
                       requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For whole-rental return requests, the lines of the rental when it
    belongs to the requesting email.  Returns (lines, refused requests)."""
    req = (requests.filter(F.col("game_id").isNull())
           .select("seq", "rental_id", X.ci_ai(F.col("email")).alias("_req_key")))
    owned = (req.join(rental_owners(users, rentals), "rental_id")
             .filter(F.col("_req_key") == F.col("_owner_key")).select("seq", "rental_id"))
    known = lines.join(games.select("game_id"), "game_id", "left_semi")
    out = owned.join(known, "rental_id").select("seq", "rental_id", "game_id", "quantity",
                                                "due_date", "returned_date")
    code = F.when(F.col("rental_id").isNull(), F.lit("MISSING_ID")).otherwise(F.lit("NOT_FOUND_OR_NOT_OWNER"))
    refused = (requests.filter(F.col("game_id").isNull()).join(out.select("seq"), "seq", "left_anti")
               .select("seq", "rental_id", "email", code.alias("code")))
    return out, refused
