"""Request logs processed in order: sign-ups, payments, billing, returns.

Each rule below depends on earlier requests only through a single key (an
email, an invoice, a rental line, a rental), and an earlier request changes
that key's state only by being accepted.  So "handle requests one by one in
seq order" reduces to "the first eligible request per key wins": a minimum
seq per key, found with a partial aggregate, then joined back.  Results are
one outcome row per request plus the rows to write, all taken from one stored
table of decisions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludotheque.functions import dates as D
from ludotheque.functions import text as X
from ludotheque.operators.ids import assign_ids, next_id
from ludotheque.operators.rentals import distinct_open_lines, is_open
from ludotheque.schema import BANKS, MAX_INVOICES_PER_RENTAL
from ludotheque.session import materialize


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def _first_seq_per_key(rows: DataFrame, key: Column, eligible: Column, name: str) -> DataFrame:
    """(key, min seq of eligible rows) as (``_key``, ``name``)."""
    return (rows.filter(eligible).groupBy(key.alias("_key"))
            .agg(F.min("seq").alias(name)))


# ---------------------------------------------------------------- sign-ups

REQUIRED_FIELDS = ("last_name", "first_name", "email", "birth_date", "password_hash", "status")


def required_fields(forms: DataFrame) -> DataFrame:
    """Forms missing a required field, as the server checks them (no trim)."""
    missing = F.array_compact(F.array(*[F.when(_blank(F.col(c)), F.lit(c)) for c in REQUIRED_FIELDS]))
    return forms.select("seq", missing.alias("missing")).filter(F.size("missing") > 0)


# One or more non-space characters, '@', one or more, '.', one or more.
_EMAIL_RULE = r"(?U)^[^\s\p{Z}\x{FEFF}]+@[^\s\p{Z}\x{FEFF}]+\.[^\s\p{Z}\x{FEFF}]+$"


def validate_registrations(forms: DataFrame) -> DataFrame:
    """All seven browser-side rules, every failure reported in rule order."""
    def text(c):
        return F.coalesce(F.col(c), F.lit(""))
    email = X.utrim(text("email"))
    rules = [
        ("LAST_NAME", X.utrim(text("last_name")) == ""),
        ("FIRST_NAME", X.utrim(text("first_name")) == ""),
        ("EMAIL", ~F.coalesce(email.rlike(_EMAIL_RULE), F.lit(False))),
        ("BIRTH_DATE", text("birth_date") == ""),
        ("PASSWORD", F.length(text("password")) < 8),
        ("CONFIRM", text("confirm_password") != text("password")),
        ("STATUS", text("status") == ""),
    ]
    errors = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return forms.select("seq", errors.alias("errors")).withColumn("valid", F.size("errors") == 0)


@dataclass
class Registration:
    outcomes: DataFrame   # seq, outcome, birth_date, is_active
    new_users: DataFrame  # users rows to append


def register_users(users: DataFrame, forms: DataFrame) -> Registration:
    """Sign-ups in seq order: MISSING_FIELD, EMAIL_TAKEN (by a user or an
    earlier accepted form, case and accents ignored), else ACCEPTED."""
    missing = F.exists(F.array(*[_blank(F.col(c)) for c in REQUIRED_FIELDS]), lambda b: b)
    f = forms.withColumn("_missing", missing).withColumn("_ekey", X.ci_ai(F.col("email")))
    taken = users.filter(F.col("email").isNotNull()).select(
        X.ci_ai(F.col("email")).alias("_tkey")).distinct()
    f = f.join(taken, F.col("_ekey") == F.col("_tkey"), "left").withColumn(
        "_taken", F.col("_tkey").isNotNull())
    first = _first_seq_per_key(f, F.col("_ekey"), ~F.col("_missing") & ~F.col("_taken"), "_first")
    f = f.join(first, F.col("_ekey") == F.col("_key"), "left")
    outcome = (F.when(F.col("_missing"), F.lit("MISSING_FIELD"))
               .when(F.col("_taken") | (F.col("seq") != F.col("_first")), F.lit("EMAIL_TAKEN"))
               .otherwise(F.lit("ACCEPTED")))
    ok = outcome == F.lit("ACCEPTED")
    birth = F.when(F.col("birth_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                   F.try_to_date(F.col("birth_date"), "yyyy-MM-dd"))
    decided = f.select("seq", "last_name", "first_name", "email", "password_hash",
                       outcome.alias("outcome"),
                       F.when(ok, birth).alias("birth_date"),
                       F.when(ok, F.col("status") == F.lit("1")).alias("is_active"))
    decided = materialize(decided, "decided")
    accepted = decided.filter(F.col("outcome") == "ACCEPTED")
    new_users = assign_ids(accepted, "seq", "user_id", next_id(users, "user_id")).select(
        "user_id", "last_name", "first_name", "email", "birth_date", "password_hash", "is_active")
    return Registration(decided.select("seq", "outcome", "birth_date", "is_active"), new_users)


# ---------------------------------------------------------------- payments

@dataclass
class PaymentRun:
    outcomes: DataFrame      # seq, outcome, bank
    new_payments: DataFrame  # payments rows to append


def canonical_bank(bank: Column) -> Column:
    """The listed spelling of a bank name matched ignoring case (white space
    counts); null when not listed."""
    out = F.lit(None).cast("string")
    for b in reversed(BANKS):
        out = F.when(F.lower(bank) == F.lit(b.lower()), F.lit(b)).otherwise(out)
    return out


def record_payments(invoices: DataFrame, payments: DataFrame, users: DataFrame,
                    requests: DataFrame) -> PaymentRun:
    """Payments in seq order: UNKNOWN_INVOICE, ALREADY_PAID (by a stored
    payment or an earlier accepted request), INVALID_VALUE, UNKNOWN_USER,
    else ACCEPTED.  The first fully valid request per invoice is accepted."""
    known = invoices.select(F.col("invoice_id").alias("_inv")).distinct()
    paid = payments.filter(F.col("invoice_id").isNotNull()).select(
        F.col("invoice_id").alias("_paid")).distinct()
    members = users.select(F.col("user_id").alias("_uid")).distinct()
    r = (requests.join(known, F.col("invoice_id") == F.col("_inv"), "left")
         .join(paid, F.col("invoice_id") == F.col("_paid"), "left")
         .join(members, F.col("user_id") == F.col("_uid"), "left"))
    bank = canonical_bank(F.col("bank"))
    invalid = (F.coalesce(F.length("card_number") > 19, F.lit(False))
               | (F.col("bank").isNotNull() & bank.isNull()))
    unknown_user = F.col("user_id").isNotNull() & F.col("_uid").isNull()
    r = r.withColumn("_invalid", invalid).withColumn("_unknown_user", unknown_user)
    eligible = (F.col("_inv").isNotNull() & F.col("_paid").isNull() & ~F.col("_invalid")
                & ~F.col("_unknown_user"))
    first = _first_seq_per_key(r, F.col("invoice_id"), eligible, "_first")
    r = r.join(first, F.col("invoice_id") == F.col("_key"), "left")
    outcome = (F.when(F.col("_inv").isNull(), F.lit("UNKNOWN_INVOICE"))
               .when(F.col("_paid").isNotNull() | (F.col("seq") > F.col("_first")),
                     F.lit("ALREADY_PAID"))
               .when(F.col("_invalid"), F.lit("INVALID_VALUE"))
               .when(F.col("_unknown_user"), F.lit("UNKNOWN_USER"))
               .otherwise(F.lit("ACCEPTED")))
    decided = r.select("seq", "invoice_id", "user_id", "card_number", "request_date",
                       outcome.alias("outcome"),
                       F.when(outcome == "ACCEPTED", bank).alias("bank"))
    decided = materialize(decided, "decided")
    accepted = decided.filter(F.col("outcome") == "ACCEPTED")
    new_payments = assign_ids(accepted, "seq", "payment_id", next_id(payments, "payment_id")).select(
        "payment_id", "invoice_id", "user_id", "card_number", "bank",
        F.col("request_date").alias("payment_date"))
    return PaymentRun(decided.select("seq", "outcome", "bank"), new_payments)


# ---------------------------------------------------------------- billing run

@dataclass
class BillingRun:
    outcomes: DataFrame      # rental_id, invoice_count, open_lines, outcome, amount
    new_invoices: DataFrame  # invoices rows to append


def invoice_rentals(rentals: DataFrame, lines: DataFrame, invoices: DataFrame, as_of: Column,
                    cap: int = MAX_INVOICES_PER_RENTAL, per_day: float = 5.0) -> BillingRun:
    """Invoice every rental once on ``as_of``: open lines are billed at the
    sum of their prices; a fully returned rental is billed per_day × its worst
    lateness when positive (null otherwise).  Rentals at the cap are refused.
    The lines are read once with one conditional aggregate."""
    d = lines.distinct()
    per_rental = d.groupBy("rental_id").agg(
        F.count_if(is_open()).alias("_open"),
        F.sum(F.when(is_open(), F.col("line_price"))).alias("_open_amount"),
        F.max(F.datediff("returned_date", "due_date")).alias("_worst"))
    counts = invoices.groupBy("rental_id").agg(F.count(F.lit(1)).alias("_inv"))
    j = (rentals.select("rental_id").join(per_rental, "rental_id", "left")
         .join(counts, "rental_id", "left"))
    n_inv = F.coalesce("_inv", F.lit(0)).cast("long")
    n_open = F.coalesce("_open", F.lit(0)).cast("long")
    outcome = F.when(n_inv >= cap, F.lit("INVOICE_LIMIT")).otherwise(F.lit("ACCEPTED"))
    amount = (F.when(outcome != "ACCEPTED", F.lit(None).cast("double"))
              .when(n_open > 0, F.col("_open_amount"))
              .when(F.col("_worst") > 0, (F.lit(float(per_day)) * F.col("_worst")).cast("double")))
    decided = j.select("rental_id", n_inv.alias("invoice_count"), n_open.alias("open_lines"),
                       outcome.alias("outcome"), amount.alias("amount"))
    decided = materialize(decided, "decided")
    accepted = decided.filter(F.col("outcome") == "ACCEPTED")
    new_invoices = assign_ids(accepted, "rental_id", "invoice_id", next_id(invoices, "invoice_id")) \
        .select("invoice_id", "rental_id", as_of.alias("invoice_date"), "amount")
    return BillingRun(decided, new_invoices)


# ---------------------------------------------------------------- returns

@dataclass
class ReturnRun:
    outcomes: DataFrame      # one row per request
    rental_lines: DataFrame  # all lines, returned ones closed
    games: DataFrame         # all games, restocked
    new_invoices: DataFrame  # fee invoices to append


def _restock(games: DataFrame, restocked: DataFrame, null_as_zero: bool) -> DataFrame:
    per_game = restocked.groupBy("game_id").agg(F.sum("_units").alias("_add"))
    j = games.join(per_game, "game_id", "left")
    base = F.coalesce(F.col("stock"), F.lit(0)) if null_as_zero else F.col("stock")
    stock = F.when(F.col("_add").isNull(), F.col("stock")).otherwise((base + F.col("_add")).cast("int"))
    return j.select("game_id", "name", "category", "daily_price", stock.alias("stock"))


def _fee_invoices(accepted_fees: DataFrame, invoices: DataFrame) -> DataFrame:
    """Fee invoices (rental_id, today, fee > 0) with new ids in seq order."""
    fees = accepted_fees.filter(F.col("fee") > 0)
    return assign_ids(fees, "seq", "invoice_id", next_id(invoices, "invoice_id")).select(
        "invoice_id", "rental_id", F.col("today").alias("invoice_date"), F.col("fee").alias("amount"))


def return_lines(lines: DataFrame, games: DataFrame, invoices: DataFrame,
                 requests: DataFrame, per_day: float = 5.0) -> ReturnRun:
    """Single-line returns in seq order.  The first request naming an open
    (rental, game) pair closes it (every open row of the pair), restocks the
    smallest quantity and is charged per_day per day late; later requests
    for the pair find no open line."""
    req = requests.filter(F.col("game_id").isNotNull()).select(
        "seq", "rental_id", "game_id", F.col("request_date").alias("today"))
    open_pairs = (distinct_open_lines(lines).groupBy("rental_id", "game_id")
                  .agg(F.min(F.struct("quantity", "due_date")).alias("_line")))
    r = req.join(open_pairs, ["rental_id", "game_id"], "left")
    first = (r.filter(F.col("_line").isNotNull()).groupBy("rental_id", "game_id")
             .agg(F.min("seq").alias("_first")))
    r = r.join(first, ["rental_id", "game_id"], "left")
    ok = F.col("seq") == F.col("_first")
    late = D.days_late(F.col("_line.due_date"), F.col("today"))
    decided = r.select(
        "seq", "rental_id", "game_id", "today",
        F.when(ok, F.lit("ACCEPTED")).otherwise(F.lit("NO_OPEN_LINE")).alias("outcome"),
        F.when(ok, late).alias("days_late"),
        F.when(ok, D.flat_fee(late, per_day)).alias("fee"),
        F.when(ok, F.col("_line.quantity")).alias("restocked"))
    decided = materialize(decided, "decided")
    accepted = decided.filter(F.col("outcome") == "ACCEPTED")
    closing = accepted.select("rental_id", "game_id", F.col("today").alias("_closed_on"))
    new_lines = (lines.join(closing, ["rental_id", "game_id"], "left")
                 .withColumn("returned_date", F.when(is_open() & F.col("_closed_on").isNotNull(),
                                                     F.col("_closed_on"))
                             .otherwise(F.col("returned_date")))
                 .drop("_closed_on"))
    new_games = _restock(games, accepted.select("game_id", F.col("restocked").alias("_units")), True)
    return ReturnRun(decided.select("seq", "outcome", "days_late", "fee", "restocked"),
                     new_lines, new_games, _fee_invoices(accepted, invoices))


def return_rentals(users: DataFrame, rentals: DataFrame, lines: DataFrame, games: DataFrame,
                   invoices: DataFrame, requests: DataFrame, share: float = 0.1) -> ReturnRun:
    """Whole-rental web returns in seq order.  MISSING_ID, then
    NOT_FOUND_OR_NOT_OWNER unless the rental has a line of a known game and
    belongs to the request's email, then ALREADY_RETURNED when its first
    line (lowest game id) is returned, by the snapshot or an earlier accepted
    request.  Acceptance closes every line of the rental, restocks the first
    line only and charges the percentage fee on it."""
    req = requests.filter(F.col("game_id").isNull()).select(
        "seq", "rental_id", F.col("request_date").alias("today"),
        X.ci_ai(F.col("email")).alias("_req_key"))
    known = lines.join(games.select("game_id"), "game_id", "left_semi")
    first_line = known.groupBy("rental_id").agg(F.min(F.struct(
        "game_id", "quantity", "returned_date", "line_price", "due_date")).alias("_first_line"))
    owners = (rentals.select("rental_id", "user_id")
              .join(users.select("user_id", X.ci_ai(F.col("email")).alias("_owner_key")), "user_id")
              .select("rental_id", "_owner_key"))
    r = req.join(first_line, "rental_id", "left").join(owners, "rental_id", "left")
    owner_ok = F.col("_first_line").isNotNull() & F.coalesce(
        F.col("_req_key") == F.col("_owner_key"), F.lit(False))
    snap_returned = F.col("_first_line.returned_date").isNotNull()
    r = r.withColumn("_owner_ok", owner_ok)
    first = (r.filter(F.col("rental_id").isNotNull() & F.col("_owner_ok") & ~snap_returned)
             .groupBy("rental_id").agg(F.min("seq").alias("_first")))
    r = r.join(first, "rental_id", "left")
    outcome = (F.when(F.col("rental_id").isNull(), F.lit("MISSING_ID"))
               .when(~F.col("_owner_ok"), F.lit("NOT_FOUND_OR_NOT_OWNER"))
               .when(snap_returned | (F.col("seq") != F.col("_first")), F.lit("ALREADY_RETURNED"))
               .otherwise(F.lit("ACCEPTED")))
    ok = outcome == F.lit("ACCEPTED")
    fl = F.col("_first_line")
    late = D.days_late(fl["due_date"], F.col("today"))
    decided = r.select(
        "seq", "rental_id", "today", outcome.alias("outcome"),
        F.when(ok, fl["game_id"]).alias("first_game_id"),
        F.when(ok, late).alias("days_late"),
        F.when(ok, D.percent_fee(fl["line_price"], late, fl["quantity"], share)).alias("fee"),
        F.when(ok, fl["quantity"]).alias("_units"))
    decided = materialize(decided, "decided")
    accepted = decided.filter(F.col("outcome") == "ACCEPTED")
    closing = accepted.select("rental_id", F.col("today").alias("_closed_on"))
    new_lines = (lines.join(closing, "rental_id", "left")
                 .withColumn("returned_date", F.coalesce(F.col("_closed_on"), F.col("returned_date")))
                 .drop("_closed_on"))
    new_games = _restock(games, accepted.select(F.col("first_game_id").alias("game_id"), "_units"),
                         False)
    return ReturnRun(decided.select("seq", "outcome", "first_game_id", "days_late", "fee"),
                     new_lines, new_games, _fee_invoices(accepted, invoices))
