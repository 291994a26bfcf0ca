"""Rental status, lateness and late fees as column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludotheque.schema import (FLAT_FEE_PER_DAY, PERCENT_FEE_PER_DAY, STATUS_ACTIVE,
                               STATUS_OVERDUE, STATUS_RETURNED)


def as_date(value: str | dt.date | Column) -> Column:
    """A date literal from ``yyyy-mm-dd`` text or a ``date``; columns pass through."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.lit(dt.date.fromisoformat(value))


def rental_status(returned_date: Column, due_date: Column, as_of: Column) -> Column:
    """'terminée' once returned, 'en retard' when open and due before ``as_of``,
    otherwise 'active' (due on ``as_of`` or no due date)."""
    return (F.when(returned_date.isNotNull(), F.lit(STATUS_RETURNED))
            .when(due_date < as_of, F.lit(STATUS_OVERDUE))
            .otherwise(F.lit(STATUS_ACTIVE)))


def history_rank(returned_date: Column, due_date: Column, as_of: Column) -> Column:
    """Page order of a line: open and on time 0, overdue 1, everything else 2.
    An open line without a due date ranks 2 although its status is 'active'."""
    return (F.when(returned_date.isNull() & (due_date >= as_of), F.lit(0))
            .when(returned_date.isNull() & (due_date < as_of), F.lit(1))
            .otherwise(F.lit(2)))


def days_late(due_date: Column, today: Column) -> Column:
    """Days past due on ``today``; 0 when on time or without a due date."""
    return F.coalesce(F.greatest(F.datediff(today, due_date), F.lit(0)), F.lit(0))


def flat_fee(days: Column, per_day: float = FLAT_FEE_PER_DAY) -> Column:
    """Flat fee per day late, whatever the quantity."""
    return (F.lit(float(per_day)) * days).cast("double")


def percent_fee(line_price: Column, days: Column, quantity: Column,
                share: float = PERCENT_FEE_PER_DAY) -> Column:
    """line price × share × days late × quantity, in that order.  Quantity
    counts although the line price already includes it, as the web return
    charges it."""
    return line_price * F.lit(float(share)) * days.cast("double") * quantity.cast("double")
