"""Return runs, billing and payments on small made-up shops, and rent
admission against the one-at-a-time model on random shops."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ludotheque.operators import renting as RN
from ludotheque.operators import workflows as W
from ludotheque.schema import SCHEMAS
from tests import models as M

D = dt.date


def _df(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def _shop(spark):
    # made-up shop: line (1, A) of 2 units priced 40 due 01-07, rental 1 also has line (1, B)
    users = _df(spark, "users", [(1, "Doe", "Jo", "jo@x.com", None, "h", True)])
    games = _df(spark, "games", [(1, "A", "Console", 10.0, 5), (2, "B", "Console", 20.0, None)])
    rentals = _df(spark, "rentals", [(1, 1)])
    lines = _df(spark, "rental_lines", [(1, 1, 2, 2, 40.0, D(2024, 1, 5), D(2024, 1, 7), None),
                                        (1, 2, 1, 2, 40.0, D(2024, 1, 5), D(2024, 1, 7), None)])
    invoices = _df(spark, "invoices", [(1, 1, D(2024, 1, 5), 80.0)])
    return users, games, rentals, lines, invoices


def test_line_return_twice(spark):
    users, games, rentals, lines, invoices = _shop(spark)
    req = _df(spark, "return_requests", [(1, 1, 1, None, D(2024, 1, 10)), (2, 1, 1, None, D(2024, 1, 11))])
    run = W.return_lines(lines, games, invoices, req)
    out = {r.seq: (r.outcome, r.days_late, r.fee, r.restocked) for r in run.outcomes.collect()}
    assert out == {1: ("ACCEPTED", 3, 15.0, 2), 2: ("NO_OPEN_LINE", None, None, None)}
    assert {r.game_id: r.stock for r in run.games.collect()} == {1: 7, 2: None}
    assert [r.amount for r in run.new_invoices.collect()] == [15.0]


def test_whole_rental_return(spark):
    users, games, rentals, lines, invoices = _shop(spark)
    req = _df(spark, "return_requests", [(1, 1, None, "JO@x.com", D(2024, 1, 10)),
                                         (2, 1, None, "jo@x.com", D(2024, 1, 10)),
                                         (3, 1, None, "someone@x.com", D(2024, 1, 10)),
                                         (4, None, None, "jo@x.com", D(2024, 1, 10))])
    run = W.return_rentals(users, rentals, lines, games, invoices, req)
    out = {r.seq: (r.outcome, r.first_game_id, r.days_late, r.fee) for r in run.outcomes.collect()}
    assert out[1] == ("ACCEPTED", 1, 3, 24.0)
    assert out[2][0] == "ALREADY_RETURNED"
    assert out[3][0] == "NOT_FOUND_OR_NOT_OWNER"
    assert out[4][0] == "MISSING_ID"
    assert {r.game_id: r.returned_date for r in run.rental_lines.collect()} == {
        1: D(2024, 1, 10), 2: D(2024, 1, 10)}
    assert {r.game_id: r.stock for r in run.games.collect()} == {1: 7, 2: None}


def test_billing_and_payments(spark):
    _u, _g, rentals, _l, _i = _shop(spark)
    lines = _df(spark, "rental_lines", [(1, 1, 2, 2, 40.0, D(2024, 1, 5), D(2024, 1, 7), D(2024, 1, 8)),
                                        (1, 2, 1, 2, 40.0, D(2024, 1, 5), D(2024, 1, 7), D(2024, 1, 11)),
                                        (2, 1, 1, 2, 40.0, D(2024, 1, 5), D(2024, 1, 7), D(2024, 1, 6))])
    rentals = _df(spark, "rentals", [(1, 1), (2, 1), (3, 1)])
    invoices = _df(spark, "invoices", [(1, 3, None, 1.0), (2, 3, None, 2.0)])
    run = W.invoice_rentals(rentals, lines, invoices, F.lit(D(2024, 1, 12)))
    out = {r.rental_id: (r.outcome, r.amount) for r in run.outcomes.collect()}
    assert out == {1: ("ACCEPTED", 20.0), 2: ("ACCEPTED", None), 3: ("INVOICE_LIMIT", None)}
    users = _df(spark, "users", [(1, "Doe", "Jo", "jo@x.com", None, "h", True)])
    payments = _df(spark, "payments", [])
    # made-up card numbers
    req = _df(spark, "payment_requests", [(1, 1, 1, "4111111111111111", "rbc", D(2024, 1, 12)),
                                          (2, 1, 1, "4111111111111111", "RBC", D(2024, 1, 12)),
                                          (3, 9, 1, "4111111111111111", "RBC", D(2024, 1, 12)),
                                          (4, 2, 1, "41111111111111111111", "RBC", D(2024, 1, 12)),
                                          (5, 2, 7, "4111", None, D(2024, 1, 12))])
    pay = W.record_payments(invoices, payments, users, req)
    got = {r.seq: (r.outcome, r.bank) for r in pay.outcomes.collect()}
    assert got == {1: ("ACCEPTED", "RBC"), 2: ("ALREADY_PAID", None), 3: ("UNKNOWN_INVOICE", None),
                   4: ("INVALID_VALUE", None), 5: ("UNKNOWN_USER", None)}


def _random_shop(rng, spark):
    days = [D(2024, 7, 1), D(2024, 7, 2)]
    users = [(u, "N", "P", f"u{u}@x.com", None, "h", rng.choice([True, True, False, None]))
             for u in range(1, 7)]
    games = [(g, f"G{g}", "Console", rng.choice([5.0, 12.5, None]), rng.choice([0, 1, 2, 3, 6, None, -1]))
             for g in range(1, 5)]
    rentals = [(r, rng.choice([1, 2, 3, 4, 5, 6, None, 42])) for r in range(1, 9)]
    lines = []
    for r in range(1, 9):
        for g in rng.sample(range(1, 6), rng.randint(0, 2)):
            start = rng.choice(days + [D(2024, 6, 20)])
            lines.append((r, g, rng.choice([1, 2, None]), 2, rng.choice([10.0, None]), start,
                          start + dt.timedelta(days=2), rng.choice([None, None, D(2024, 6, 25)])))
    lines += lines[:2]
    invoices = [(i, rng.randint(1, 8), None, 1.0) for i in range(1, rng.randint(2, 10))]
    requests = [(s, 0, rng.choice([1, 2, 3, 4, 5, 6, None, 42]), rng.choice([1, 2, 3, 4, 99]),
                 rng.choice([1, 1, 2, 3, 0, None, 6]), rng.choice(days)) for s in range(1, 41)]
    frames = [_df(spark, "users", users), _df(spark, "games", games), _df(spark, "rentals", rentals),
              _df(spark, "rental_lines", lines), _df(spark, "invoices", invoices)]
    req = spark.createDataFrame(requests, "o1 long, o2 long, user_id long, game_id long, "
                                          "quantity int, today date")
    return frames, req


def test_rent_admission_equals_serial_order_on_random_shops(spark):
    rng = random.Random(7)
    for _ in range(3):
        frames, req = _random_shop(rng, spark)
        run = RN.rent_batch(*frames, req)
        got = {(r.o1, r.o2): (r.outcome, r.line_price, r.invoice_amount) for r in run.outcomes.collect()}
        exp = M.rent_serial(*[[r.asDict() for r in f.collect()] for f in frames],
                            [r.asDict() for r in req.collect()])
        assert got == exp


def test_split_folds_equal_serial_order(spark):
    rng = random.Random(11)
    for _ in range(2):
        frames, req = _random_shop(rng, spark)
        run = RN.rent_batch(*frames, req, hot_game_requests=0, blocks=4, hot_member_requests=0)
        got = {(r.o1, r.o2): (r.outcome, r.line_price, r.invoice_amount) for r in run.outcomes.collect()}
        exp = M.rent_serial(*[[r.asDict() for r in f.collect()] for f in frames],
                            [r.asDict() for r in req.collect()])
        assert got == exp
