"""Rental lines as members see them: status, lateness, fees and the history page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludotheque.functions import dates as D
from ludotheque.functions import text as X
from ludotheque.operators.ids import number_rows
from ludotheque.schema import STATUS_ACTIVE, STATUS_OVERDUE, STATUS_RETURNED

LINE_COLUMNS = ["rental_id", "game_id", "quantity", "duration_days", "line_price",
                "start_date", "due_date", "returned_date"]


def open_lines(lines: DataFrame) -> DataFrame:
    """Lines not yet returned, all columns as stored."""
    return lines.filter(F.col("returned_date").isNull()).select(*LINE_COLUMNS)


def rental_status(lines: DataFrame, as_of: Column) -> DataFrame:
    """Every line labelled finished, overdue or active on ``as_of``."""
    return lines.select("rental_id", "game_id", "due_date", "returned_date",
                        D.rental_status(F.col("returned_date"), F.col("due_date"), as_of)
                        .alias("status"))


def days_late(lines: DataFrame, as_of: Column) -> DataFrame:
    """Days past due of every open line on ``as_of``."""
    return open_lines(lines).select(
        "rental_id", "game_id", "due_date",
        D.days_late(F.col("due_date"), as_of).alias("days_late"))


def late_fee_flat(lines: DataFrame, as_of: Column) -> DataFrame:
    """Five per day late for every open line, whatever its quantity."""
    late = D.days_late(F.col("due_date"), as_of)
    return open_lines(lines).select("rental_id", "game_id", late.alias("days_late"),
                                    D.flat_fee(late).alias("fee"))


def late_fee_percent(lines: DataFrame, as_of: Column) -> DataFrame:
    """Ten percent of the line price per day late, times quantity, for every
    open line, as the web return charges it."""
    late = D.days_late(F.col("due_date"), as_of)
    return open_lines(lines).select(
        "rental_id", "game_id", late.alias("days_late"),
        D.percent_fee(F.col("line_price"), late, F.col("quantity")).alias("fee"))


def history_lines(rentals: DataFrame, lines: DataFrame, games: DataFrame, as_of: Column) -> DataFrame:
    """rental_lines joined to their rental and game, with status and page rank.
    Lines whose rental or game is missing are not shown."""
    joined = (lines.join(rentals.select("rental_id", "user_id"), "rental_id")
              .join(games.select("game_id", "name", "daily_price"), "game_id"))
    return joined.select(
        "user_id", "rental_id", "game_id", "name", "daily_price", "line_price", "quantity",
        "duration_days", "start_date", "due_date", "returned_date",
        D.rental_status(F.col("returned_date"), F.col("due_date"), as_of).alias("status"),
        D.history_rank(F.col("returned_date"), F.col("due_date"), as_of).alias("_rank"))


def history_order() -> list[Column]:
    """Page order within a user.  Rows equal on the page's keys are ordered
    by their remaining columns, so numbering is deterministic."""
    return [F.col("_rank").asc(), F.col("start_date").desc_nulls_last(),
            F.col("rental_id").asc(), F.col("game_id").asc(),
            F.col("quantity").asc_nulls_first(), F.col("returned_date").asc_nulls_first(),
            F.col("due_date").asc_nulls_first(), F.col("duration_days").asc_nulls_first(),
            F.col("line_price").asc_nulls_first()]

HISTORY_COLUMNS = ["user_id", "rental_id", "game_id", "name", "daily_price", "line_price",
                   "quantity", "duration_days", "start_date", "due_date", "returned_date",
                   "status", "position"]


def rental_history(rentals: DataFrame, lines: DataFrame, games: DataFrame, as_of: Column) -> DataFrame:
    """Every user's lines numbered in page order: open and on time first, then
    overdue, then the rest, newest start first.  Rentals without a user form
    one group.  Each user's lines are numbered per (rank, start day), so a
    heavy renter or the user-less group is spread over many tasks."""
    numbered = number_rows(history_lines(rentals, lines, games, as_of), history_order(),
                           ["user_id"], ["_rank", "start_date"], name="position")
    return numbered.select(*HISTORY_COLUMNS)


def rental_history_for_user(rentals: DataFrame, lines: DataFrame, games: DataFrame,
                            user_id: DataFrame, as_of: Column) -> DataFrame:
    """History of the users in ``user_id`` (a one-column DataFrame), numbered
    in page order.  The user's rentals are found first, so only their lines
    are read into the numbering."""
    mine = rentals.join(user_id.select("user_id").distinct(), "user_id", "left_semi")
    return rental_history(mine, lines, games, as_of)


def history_report(history: DataFrame) -> DataFrame:
    """History rows formatted as the page prints them."""
    returned = F.col("status") == F.lit(STATUS_RETURNED)
    return history.select(
        "user_id", "position",
        X.day_first(F.col("start_date")).alias("start_text"),
        X.day_first(F.col("due_date")).alias("due_text"),
        F.when(F.col("line_price").isNull(), F.lit(""))
        .otherwise(F.concat(X.two_decimals(F.col("line_price")), F.lit(" $")))
        .alias("line_price_text"),
        F.when(returned, F.concat(F.col("status"), F.lit(" (retourné le "),
                                  X.day_first(F.col("returned_date")), F.lit(")")))
        .otherwise(F.col("status")).alias("status_text"),
        F.col("status").isin(STATUS_ACTIVE, STATUS_OVERDUE).alias("can_return"))
