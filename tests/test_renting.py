"""Ordered rent admission and checkouts against a one-at-a-time model."""

import datetime as dt
import os

import pytest

from ludotheque.operators import renting as RN
from ludotheque.plans import renting as PR
from ludotheque.plans.carts import rejected_checkouts
from ludotheque.sources.tables import read_tables
from tests import models as M

TODAY = dt.date(2024, 1, 10)


def _close(a, b):
    return a[0] == b[0] and all((x is None and y is None) or (
        x is not None and y is not None and abs(x - y) < 1e-6) for x, y in zip(a[1:], b[1:]))


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _check_against_model(snapshot, requests_df, run):
    got = {(r.o1, r.o2): (r.outcome, r.line_price, r.invoice_amount) for r in run.outcomes.collect()}
    exp = M.rent_serial(*[_rows(t) for t in snapshot], _rows(requests_df))
    bad = [(k, got.get(k), v) for k, v in exp.items() if not _close(got.get(k, (None,) * 3), v)]
    assert not bad, bad[:5]
    assert len(got) == len(exp)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rent_batch_matches_model(spark, data_root, folder):
    snapshot = read_tables(spark, os.path.join(data_root, folder), "users", "games", "rentals",
                           "rental_lines", "invoices")
    (rr,) = read_tables(spark, os.path.join(data_root, folder), "rent_requests")
    req = RN.rent_requests_frame(rr)
    _check_against_model(snapshot, req, RN.rent_batch(*snapshot, req))


def test_single_checkout_matches_model(spark, data_root):
    base = os.path.join(data_root, "odd")
    users, games, rentals, lines, invoices, co = read_tables(
        spark, base, "users", "games", "rentals", "rental_lines", "invoices", "checkouts")
    req = PR.single_checkout_requests(users, games, co)
    snapshot = [users, games, rentals, lines, invoices]
    _check_against_model(snapshot, req, RN.rent_batch(*snapshot, req))


# Small made-up shop: games A, B, C at 10, 20 and 5 a day with 5 in stock.
def _shop(spark, users=None, stock_a=5):
    users = users or [(1, "Doe", "Jo", "jo@x.com", None, "h", True)]
    u = spark.createDataFrame(users, "user_id long, last_name string, first_name string, email string, "
                                     "birth_date date, password_hash string, is_active boolean")
    g = spark.createDataFrame([(1, "A", "Console", 10.0, stock_a), (2, "B", "Console", 20.0, 5),
                               (3, "C", "Console", 5.0, 5)],
                              "game_id long, name string, category string, daily_price double, stock int")
    r = spark.createDataFrame([], "rental_id long, user_id long")
    rl = spark.createDataFrame([], "rental_id long, game_id long, quantity int, duration_days int, "
                                   "line_price double, start_date date, due_date date, returned_date date")
    i = spark.createDataFrame([], "invoice_id long, rental_id long, invoice_date date, amount double")
    return u, g, r, rl, i


def _requests(spark, rows):
    return spark.createDataFrame([(s, 0, u, g, q, TODAY) for s, u, g, q in rows],
                                 "o1 long, o2 long, user_id long, game_id long, quantity int, today date")


def _outcomes(run):
    return {r.o1: (r.outcome, r.line_price, r.invoice_amount) for r in run.outcomes.collect()}


def test_two_of_a(spark):
    shop = _shop(spark)
    run = RN.rent_batch(*shop, _requests(spark, [(1, 1, 1, 2)]))
    assert _outcomes(run) == {1: ("ACCEPTED", 40.0, 40.0)}
    assert run.new_lines.first().due_date == dt.date(2024, 1, 12)
    assert {r.game_id: r.stock for r in run.games.collect()}[1] == 3


def test_refused_request_uses_no_quota(spark):
    run = RN.rent_batch(*_shop(spark), _requests(spark, [(1, 1, 1, 4), (2, 1, 2, 3), (3, 1, 3, 1)]))
    out = _outcomes(run)
    assert out[1] == ("ACCEPTED", 80.0, 80.0)
    assert out[2][0] == "OVER_LIMIT"
    assert out[3] == ("ACCEPTED", 10.0, 90.0)


def test_third_line_hits_invoice_cap_and_duplicates(spark):
    run = RN.rent_batch(*_shop(spark), _requests(spark, [(1, 1, 1, 1), (2, 1, 2, 1), (3, 1, 3, 1),
                                                         (4, 1, 1, 1)]))
    out = _outcomes(run)
    assert out[1] == ("ACCEPTED", 20.0, 20.0)
    assert out[2] == ("ACCEPTED", 40.0, 60.0)
    assert out[3][0] == "ACCEPTED_NO_INVOICE"
    assert out[4][0] == "DUPLICATE_LINE"
    assert run.new_rentals.count() == 1


def test_stock_shared_between_members(spark):
    users = [(u, "Doe", "Jo", f"u{u}@x.com", None, "h", True) for u in (1, 2, 3)]
    run = RN.rent_batch(*_shop(spark, users), _requests(spark, [(1, 1, 1, 4), (2, 2, 1, 2), (3, 3, 1, 1)]))
    out = _outcomes(run)
    assert [out[i][0] for i in (1, 2, 3)] == ["ACCEPTED", "INSUFFICIENT_STOCK", "ACCEPTED"]
    assert {r.game_id: r.stock for r in run.games.collect()}[1] == 0


def test_null_status_and_odd_requests(spark):
    users = [(1, "Doe", "Jo", "jo@x.com", None, "h", None), (2, "Roe", "Al", "al@x.com", None, "h", False)]
    run = RN.rent_batch(*_shop(spark, users), _requests(
        spark, [(1, 1, 1, 1), (2, 2, 1, 1), (3, None, 1, 1), (4, 1, 99, 1), (5, 1, 1, 0), (6, 1, 1, None)]))
    out = {k: v[0] for k, v in _outcomes(run).items()}
    assert out == {1: "INACTIVE_USER", 2: "NOT_MEMBER", 3: "INACTIVE_USER", 4: "INACTIVE_USER",
                   5: "INVALID_QUANTITY", 6: "INVALID_QUANTITY"}


def test_eligibility_is_a_dry_run(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    out = PR.rent_eligibility(spark, base)
    assert out.count() == spark.read.parquet(os.path.join(base, "rent_requests.parquet")).count()


def test_long_chain_of_dependent_requests(spark):
    """Each member is refused the game that the member before took, so still has room for the next."""
    members = [(u, "Doe", "Jo", f"u{u}@x.com", None, "h", True) for u in range(1, 12)]
    users, _, rentals, lines, invoices = _shop(spark, members)
    games = spark.createDataFrame([(g, f"G{g}", "Console", 10.0, 5) for g in range(1, 12)],
                                  "game_id long, name string, category string, daily_price double, stock int")
    wanted = [(1, 1)] + [pair for u in range(2, 12) for pair in ((u, u - 1), (u, u))]
    req = _requests(spark, [(seq, u, g, 5) for seq, (u, g) in enumerate(wanted, 1)])
    run = RN.rent_batch(users, games, rentals, lines, invoices, req)
    assert [v[0] for _, v in sorted(_outcomes(run).items())] == ["ACCEPTED"] + ["INSUFFICIENT_STOCK", "ACCEPTED"] * 10


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cart_checkouts_match_model(spark, data_root, folder):
    """Each checkout's summary, from a serial reading of its tokens and serial admission."""
    snapshot = read_tables(spark, os.path.join(data_root, folder), "users", "games", "rentals", "rental_lines", "invoices")
    (checkouts,) = read_tables(spark, os.path.join(data_root, folder), "checkouts")
    users = [_rows(t) for t in snapshot]
    buyer = {}
    for u in users[0]:
        if u["email"] is not None:
            buyer[M.plain(u["email"])] = min(u["user_id"], buyer.get(M.plain(u["email"]), u["user_id"]))
    expected, requests = {}, {}
    for c in _rows(checkouts):
        if c["game_id"] is not None:
            continue
        tokens, email = c["items"] or [], M.plain(c["email"])
        kept = [(i, t.split(":")) for i, t in enumerate(tokens, 1) if t is not None and t.count(":") == 3]
        try:
            items = [(i, int(t[0]), float(t[2]), int(t[3])) for i, t in kept]
            code = "EMPTY_CART" if not tokens else None if items else "NO_VALID_ITEMS"
        except ValueError:
            items, code = [], "BAD_NUMBER"
        code = code or (None if c["paid"] else "NOT_PAID") or (None if email in buyer else "UNKNOWN_USER")
        expected[c["seq"]] = [code or "ACCEPTED", len(tokens) - len(kept), 0, []]
        if code is None:
            for i, game, _, quantity in items:
                requests[c["seq"], i] = {"o1": c["seq"], "o2": i, "user_id": buyer[email], "game_id": game,
                                         "quantity": quantity, "today": c["request_date"]}
    for (seq, _), (code, *_) in sorted(M.rent_serial(*users, [*requests.values()]).items()):
        if code == "ACCEPTED":
            expected[seq][2] += 1
        else:
            expected[seq][3].append(code)
    found = {r.seq: [r.outcome, r.tokens_dropped, r.lines_ok, r.errors]
             for r in PR.checkout_carts(spark, os.path.join(data_root, folder)).collect()}
    assert found == expected
    refused = {r.seq: (r.code, r.tokens_dropped) for r in rejected_checkouts(spark, os.path.join(data_root, folder)).collect()}
    assert refused == {seq: (e[0], e[1]) for seq, e in expected.items() if e[0] in ("EMPTY_CART", "BAD_NUMBER", "NO_VALID_ITEMS")}
