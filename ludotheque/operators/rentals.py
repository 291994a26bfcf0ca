"""Per-rental, per-user and per-game figures over rental lines and invoices.

Rental lines may hold exact repeated rows; wherever a figure must count a line
once, the lines are de-duplicated after the filter that selects them, so the
shuffle carries only the rows that matter.  All sums are plain partial
aggregates, so a hot key is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludotheque.functions import dates as D
from ludotheque.functions import text as X
from ludotheque.schema import FLAT_FEE_PER_DAY, MAX_INVOICES_PER_RENTAL

def is_open() -> Column:
    """A line is open while it has no return date."""
    return F.col("returned_date").isNull()


def distinct_open_lines(lines: DataFrame) -> DataFrame:
    """Open lines, each exact repeated row once."""
    return lines.filter(is_open()).distinct()


def open_units_by_user(rentals: DataFrame, lines: DataFrame) -> DataFrame:
    """(user_id, open_units) for users holding something; user-less rentals
    are left out."""
    per_rental = (distinct_open_lines(lines).groupBy("rental_id")
                  .agg(F.sum("quantity").alias("_units")))
    return (per_rental.join(rentals.filter(F.col("user_id").isNotNull()), "rental_id")
            .groupBy("user_id").agg(F.sum("_units").cast("long").alias("open_units")))


def open_quantity(users: DataFrame, rentals: DataFrame, lines: DataFrame) -> DataFrame:
    """Units each user holds across all their rentals, 0 if none."""
    held = open_units_by_user(rentals, lines)
    return (users.select("user_id").join(held, "user_id", "left")
            .select("user_id", F.coalesce("open_units", F.lit(0)).cast("long").alias("open_units")))


def invoice_count(rentals: DataFrame, invoices: DataFrame,
                  cap: int = MAX_INVOICES_PER_RENTAL) -> DataFrame:
    """Invoices per rental and whether the cap is reached."""
    per_rental = invoices.groupBy("rental_id").agg(F.count(F.lit(1)).alias("_n"))
    n = F.coalesce("_n", F.lit(0)).cast("long")
    return (rentals.select("rental_id").join(per_rental, "rental_id", "left")
            .select("rental_id", n.alias("invoice_count"), (n >= cap).alias("at_cap")))


def open_line_count(rentals: DataFrame, lines: DataFrame) -> DataFrame:
    """Open lines per rental (repeated rows once), 0 if none."""
    per_rental = distinct_open_lines(lines).groupBy("rental_id").agg(F.count(F.lit(1)).alias("_n"))
    return (rentals.select("rental_id").join(per_rental, "rental_id", "left")
            .select("rental_id", F.coalesce("_n", F.lit(0)).cast("long").alias("open_lines")))


def open_amount(lines: DataFrame) -> DataFrame:
    """Sum of line prices of each rental's open lines; null when all are null."""
    return (distinct_open_lines(lines).groupBy("rental_id")
            .agg(F.sum("line_price").alias("open_amount")))


def _lateness() -> Column:
    return F.datediff(F.col("returned_date"), F.col("due_date"))


def max_days_late(lines: DataFrame) -> DataFrame:
    """Worst returned − due over each rental's lines having both dates; may be
    negative; null when no line has both."""
    return lines.groupBy("rental_id").agg(F.max(_lateness()).cast("int").alias("max_days_late"))


def late_fee_rental(lines: DataFrame, per_day: float = FLAT_FEE_PER_DAY) -> DataFrame:
    """Penalty of fully returned rentals: per_day × the worst lateness when
    positive, else null."""
    per_rental = lines.groupBy("rental_id").agg(
        F.max(_lateness()).cast("int").alias("max_days_late"),
        F.count_if(is_open()).alias("_open"))
    worst = F.col("max_days_late")
    return (per_rental.filter(F.col("_open") == 0)
            .select("rental_id", "max_days_late",
                    F.when(worst > 0, (F.lit(float(per_day)) * worst).cast("double")).alias("fee")))


def same_day_rental(rentals: DataFrame, lines: DataFrame, day: Column) -> DataFrame:
    """Per user, the lowest rental with an open line started on ``day``."""
    started = (lines.filter(is_open() & (F.col("start_date") == day))
               .select("rental_id").distinct())
    return (started.join(rentals.filter(F.col("user_id").isNotNull()), "rental_id")
            .groupBy("user_id").agg(F.min("rental_id").alias("rental_id")))


def first_line_per_rental(lines: DataFrame) -> DataFrame:
    """The line the web return treats as the rental: lowest game id, then the
    smallest quantity, then the earliest return date (open first)."""
    first = F.min(F.struct("game_id", "quantity", "returned_date", "line_price", "due_date"))
    return (lines.groupBy("rental_id").agg(first.alias("f"))
            .select("rental_id", "f.game_id", "f.quantity", "f.line_price", "f.due_date",
                    "f.returned_date"))


def owned_units(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Shelf stock plus units out on open lines, per game."""
    out = distinct_open_lines(lines).groupBy("game_id").agg(F.sum("quantity").alias("_out"))
    open_units = F.coalesce("_out", F.lit(0)).cast("long")
    return (games.select("game_id", "stock").join(out, "game_id", "left")
            .select("game_id", "stock", open_units.alias("open_units"),
                    (F.col("stock").cast("long") + open_units).alias("owned_units")))


def peak_units_out(games: DataFrame, lines: DataFrame, as_of: Column) -> DataFrame:
    """The most units of each game out on one day up to ``as_of``, the first such day, how many
    days had as many, and the units the shop owns.

    Lines are reduced to changes per game and day first, so the running sum of a game has at
    most one row for each day of the calendar."""
    day_after = F.date_add(as_of, 1)
    back = F.least(F.coalesce("returned_date", day_after), day_after)
    units = F.col("quantity").cast("long")
    changes = (lines.distinct().where((units >= 1) & (F.col("start_date") < back))
               .select("game_id", F.explode(F.array(
                   F.struct(F.col("start_date").alias("day"), units.alias("change")),
                   F.struct(back.alias("day"), (-units).alias("change")))).alias("c"))
               .groupBy("game_id", "c.day").agg(F.sum("c.change").alias("change")))
    by_day = Window.partitionBy("game_id").orderBy("day")
    spans = changes.select("game_id", "day", F.sum("change").over(by_day).alias("units"),
                           F.datediff(F.lead("day").over(by_day), "day").alias("days"))
    levels = spans.where("units > 0").groupBy("game_id", "units").agg(
        F.min("day").alias("day"), F.sum("days").alias("days"))
    peaks = levels.groupBy("game_id").agg(F.max(F.struct("units", "day", "days")).alias("peak"))
    return owned_units(games, lines).join(peaks, "game_id", "left").select(
        "game_id", F.coalesce("peak.units", F.lit(0)).cast("long").alias("peak_units"),
        F.col("peak.day").alias("peak_date"), F.col("peak.days").alias("days_at_peak"), "owned_units")


def overdue_report(users: DataFrame, rentals: DataFrame, lines: DataFrame, as_of: Column) -> DataFrame:
    """Per user, overdue lines on ``as_of`` with days late and both fees."""
    overdue = lines.filter(is_open() & (F.col("due_date") < as_of)).distinct()
    late = F.datediff(as_of, F.col("due_date"))
    per_rental = overdue.groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("units"),
        F.max(late).alias("worst"), F.sum(D.flat_fee(late)).alias("flat"),
        F.sum(D.percent_fee(F.col("line_price"), late, F.col("quantity"))).alias("pct"))
    per_user = (per_rental.join(rentals.filter(F.col("user_id").isNotNull()), "rental_id")
                .groupBy("user_id").agg(
                    F.sum("n").cast("long").alias("overdue_lines"),
                    F.sum("units").cast("long").alias("overdue_units"),
                    F.max("worst").cast("int").alias("max_days_late"),
                    F.sum("flat").alias("flat_fees"), F.sum("pct").alias("percent_fees")))
    return per_user.join(users, "user_id").select(
        "user_id", X.display_name(F.col("first_name"), F.col("last_name")).alias("display_name"),
        "email", "overdue_lines", "overdue_units", "max_days_late", "flat_fees", "percent_fees")


def unpaid_invoices(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Invoices no payment names."""
    return (invoices.join(payments.select("invoice_id"), "invoice_id", "left_anti")
            .select("invoice_id", "rental_id", "invoice_date", "amount"))


def outstanding_balance(rentals: DataFrame, invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per user, unpaid invoices of their rentals and what they add up to."""
    unpaid = unpaid_invoices(invoices, payments)
    per_rental = unpaid.groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"),
        F.count_if(F.col("amount").isNull()).alias("nulls"),
        F.min("invoice_date").alias("oldest"))
    return (per_rental.join(rentals.filter(F.col("user_id").isNotNull()), "rental_id")
            .groupBy("user_id").agg(
                F.sum("n").cast("long").alias("unpaid_invoices"),
                F.coalesce(F.sum("amt"), F.lit(0.0)).alias("unpaid_amount"),
                F.sum("nulls").cast("long").alias("null_amounts"),
                F.min("oldest").alias("oldest_invoice_date")))


def invoice_cap_violations(invoices: DataFrame, cap: int = MAX_INVOICES_PER_RENTAL) -> DataFrame:
    """Rentals named by more invoices than the cap allows."""
    return (invoices.filter(F.col("rental_id").isNotNull()).groupBy("rental_id")
            .agg(F.count(F.lit(1)).alias("invoice_count"), F.sum("amount").alias("total_amount"))
            .filter(F.col("invoice_count") > cap))


def duplicate_payments(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoices paid more than once, with what was paid too much."""
    paid = (payments.filter(F.col("invoice_id").isNotNull()).groupBy("invoice_id")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.min("payment_date").alias("first_payment_date"),
                 F.max("payment_date").alias("last_payment_date"))
            .filter(F.col("payment_count") >= 2))
    amounts = invoices.groupBy("invoice_id").agg(F.max("amount").alias("amount"))
    return (paid.join(amounts, "invoice_id", "left")
            .withColumn("overpaid", F.col("amount") * (F.col("payment_count") - 1).cast("double")))


def due_date_mismatches(lines: DataFrame) -> DataFrame:
    """Lines whose due date is not start date plus duration."""
    expected = F.date_add(F.col("start_date"), F.col("duration_days"))
    return (lines.filter(F.col("start_date").isNotNull() & F.col("duration_days").isNotNull())
            .withColumn("expected_due", expected)
            .filter(F.col("due_date").isNull() | (F.col("due_date") != F.col("expected_due")))
            .select("rental_id", "game_id", "start_date", "duration_days", "due_date",
                    "expected_due"))


def renters_per_game_approx(rentals: DataFrame, lines: DataFrame, rsd: float = 0.01,
                            exact_below: int = 100) -> DataFrame:
    """Distinct renting users per game, approximated with HyperLogLog++.

    Games whose estimate is small (up to twice ``exact_below``) are recounted
    exactly from their (game, user) pairs, so small counts are exact; the
    recount touches only the pairs of those games.
    """
    pairs = (lines.select("game_id", "rental_id")
             .join(rentals.select("rental_id", "user_id"), "rental_id", "left"))
    approx = pairs.groupBy("game_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("_approx"),
        F.count(F.lit(1)).alias("lines"))
    small = approx.filter(F.col("_approx") <= 2 * exact_below).select("game_id")
    exact = (pairs.filter(F.col("user_id").isNotNull()).join(small, "game_id", "left_semi")
             .select("game_id", "user_id").distinct()
             .groupBy("game_id").agg(F.count(F.lit(1)).alias("_exact")))
    return (approx.join(exact, "game_id", "left")
            .select("game_id",
                    F.when(F.col("_approx") <= 2 * exact_below, F.coalesce("_exact", F.lit(0)))
                    .otherwise(F.col("_approx")).cast("long").alias("renters"),
                    F.col("lines").cast("long")))


def days_late_quantiles(lines: DataFrame, games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of lateness of returned lines per game
    category (lines of unknown games under a null category), from a
    mergeable quantile sketch."""
    late = (lines.filter(F.col("returned_date").isNotNull() & F.col("due_date").isNotNull())
            .select("game_id", _lateness().alias("late"))
            .join(games.select("game_id", "category"), "game_id", "left"))
    q = F.percentile_approx("late", [0.5, 0.9, 0.99], accuracy)
    return (late.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("category", "lines", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def monthly_sales(games: DataFrame, rentals: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, units, value and distinct renters by month of start and game
    category; repeated rows count once, and unknown games have no category.

    Lines are first summed for each renter, month and category, so a large
    category is spread over its renters before they are counted."""
    by = [F.trunc("start_date", "month").alias("month"), F.col("category")]
    per_renter = (lines.distinct().join(games.select("game_id", "category"), "game_id", "left")
                  .join(rentals.select("rental_id", "user_id"), "rental_id", "left")
                  .groupBy(*by, "user_id")
                  .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                       F.sum("line_price").alias("sales")))
    return per_renter.groupBy("month", "category").agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"), F.count("user_id").alias("renters"))
