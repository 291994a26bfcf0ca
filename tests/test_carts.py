"""Cart replay, snapshots, tokens and the live cart stream."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ludotheque.operators import carts as C
from ludotheque.streaming import carts as S
from tests import models as M

EVENT_DDL = ("seq long, ts timestamp, cart_id long, user_id long, action string, game_id long, "
             "name string, price double, stock int")


def _events(spark, rows):
    import datetime as dt
    t0 = dt.datetime(2024, 7, 1)
    full = [(s, t0, c, None, a, g, n, p, st) for s, c, a, g, n, p, st in rows]
    return spark.createDataFrame(full, EVENT_DDL)


def test_add_six_times_hits_the_cap(spark):
    ev = _events(spark, [(i, 1, "add", 10, "A", 10.0, 9) for i in range(1, 7)])
    out = {r.seq: (r.outcome, r.quantity_after) for r in C.cart_add_outcomes(ev).collect()}
    assert out[5] == ("ACCEPTED", 5)
    assert out[6] == ("CART_FULL", 5)


def test_stock_reached_and_refusals(spark):
    rows = [(1, 1, "add", 10, "A", 10.0, 3)] * 1 + [(i, 1, "add", 10, "A", 10.0, 3) for i in (2, 3, 4)]
    rows += [(5, 1, " ADD", 11, None, None, None), (6, 1, "add", 12, "B", 5.0, 0),
             (7, 1, "Add", 10, "A", 10.0, 3)]
    ev = _events(spark, rows)
    out = {r.seq: r.outcome for r in C.cart_add_outcomes(ev).collect()}
    assert [out[i] for i in range(1, 8)] == ["ACCEPTED", "ACCEPTED", "ACCEPTED", "STOCK_REACHED",
                                             "UNKNOWN_GAME", "OUT_OF_STOCK", "STOCK_REACHED"]


def test_add_decrement_increment_leaves_empty_cart(spark):
    ev = _events(spark, [(1, 1, "add", 10, "A", 10.0, 5), (2, 1, "decrement", 10, None, None, None),
                         (3, 1, "increment", 10, None, None, None)])
    assert C.cart_replay(ev).count() == 0
    q = {r.seq: (r.applied, r.quantity_after) for r in C.cart_quantity_changes(ev).collect()}
    assert q == {2: (True, 0), 3: (False, 0)}


def test_copies_count_once_and_clear_reports(spark):
    rows = [(1, 1, "add", 10, "A", 10.0, 5), (1, 1, "add", 10, "A", 10.0, 5),
            (2, 1, "add", 11, "B", 2.5, 5), (3, 1, "clear", None, None, None, None),
            (4, 1, "add", 11, "B", 2.5, 5), (5, 1, "dance", 11, None, None, None)]
    ev = _events(spark, rows)
    clears = C.cart_clears(ev).collect()
    assert [(r.items_cleared, r.units_cleared) for r in clears] == [(2, 2)]
    final = [(r.game_id, r.quantity, r.line_total) for r in C.cart_replay(ev).collect()]
    assert final == [(11, 1, 2.5)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_matches_serial_model(spark, data_root, folder):
    ev = spark.read.parquet(os.path.join(data_root, folder, "cart_events.parquet"))
    rows, finals = M.replay_carts([r.asDict() for r in ev.collect()])
    got = {(r.cart_id, r.game_id): (r.name, r.price, r.quantity) for r in C.cart_replay(ev).collect()}
    assert got == finals
    adds = {r.seq: (r.outcome, r.quantity_after) for r in C.cart_add_outcomes(ev).collect()}
    assert adds == {s: (r["outcome"], r["quantity_after"]) for s, r in rows.items()
                    if r["action"] == "add"}
    removals = {r.seq: r.removed_units for r in C.cart_removals(ev).collect()}
    assert removals == {s: r["removed_units"] for s, r in rows.items() if r["action"] == "remove"}
    sessions = {(r.cart_id, r.session_no): (r.first_seq, r.last_seq, r.events, r.units_at_end)
                for r in C.cart_sessions(ev).collect()}
    assert sessions == {k: (v["first"], v["last"], v["n"], v["units"])
                        for k, v in M.cart_sessions([r.asDict() for r in ev.collect()]).items()}


def _busy_log(spark, events=3000):
    """A log made up for the test: one cart that no action ever empties has most events, and
    another one is emptied now and then."""
    import random
    rng, rows = random.Random(5), []
    for seq in range(1, events + 1):
        cart = 1 if rng.random() < 0.8 else 2
        action = rng.choice(["add", "add", "increment", "decrement", "decrement", "remove"] + ["clear"] * (cart == 2))
        game = rng.randint(1, 6)
        rows.append((seq, cart, action, game, f"game {game}" if game < 6 else None, game + seq / 8, rng.randint(0, 4)))
    return _events(spark, rows + rows[100:110])


@pytest.mark.parametrize("rounds", [0, 1, 6])
def test_a_cart_that_is_never_emptied_is_folded_in_parts(spark, monkeypatch, rounds):
    ev = _busy_log(spark)
    rows, finals = M.replay_carts([r.asDict() for r in ev.collect()])
    monkeypatch.setattr(C, "BUSY_EVENTS", 150)
    monkeypatch.setattr(C, "PART_ROUNDS", rounds)
    if rounds == 6:
        parts, starts = C._in_parts(C.with_segments(C.normalized_actions(ev)).where("cart_id = 1"), 5)
        assert parts.select("part").distinct().count() == starts.count() >= 12
    got = {(r.cart_id, r.game_id): (r.name, r.price, r.quantity) for r in C.cart_replay(ev).collect()}
    assert got == finals
    folded = C.replay_carts(ev).collect()
    assert {r.seq: r.units_after for r in folded if r.kind == "event"} == {s: r["units_after"] for s, r in rows.items()}
    assert sum(r.kind == "event" for r in folded) == len(rows)
    assert {(r.cart_id, r.game_id): r.quantity for r in folded if r.kind == "item" and r.cart_id == 1} == {
        k: v[2] for k, v in finals.items() if k[0] == 1}


def test_replay_survives_repartitioning(spark, data_root):
    ev = spark.read.parquet(os.path.join(data_root, "odd", "cart_events.parquet"))
    a = {(r.cart_id, r.game_id): tuple(r) for r in C.cart_replay(ev).collect()}
    b = {(r.cart_id, r.game_id): tuple(r) for r in C.cart_replay(ev.repartition(5, "seq")).collect()}
    assert a == b
    assert all(r.units <= 5 for r in C.cart_replay(ev).groupBy("cart_id")
               .agg(F.sum("quantity").alias("units")).collect())


def test_stream_equals_batch_across_batches_and_restart(spark, data_root):
    src = os.path.join(data_root, "sf0.001", "cart_events.parquet")
    table = pq.read_table(src)
    run = tempfile.mkdtemp(prefix="cart-stream-test-")
    inbox, out, ckpt = (os.path.join(run, d) for d in ("in", "out", "ckpt"))
    os.makedirs(inbox)
    parts = 4
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(run, f"cart_events_{i}.parquet"))
    for i in range(2):
        shutil.copy(os.path.join(run, f"cart_events_{i}.parquet"), inbox)
    S.run_cart_stream(spark, inbox, out, ckpt, max_files_per_trigger=1)
    for i in range(2, parts):
        shutil.copy(os.path.join(run, f"cart_events_{i}.parquet"), inbox)
    S.run_cart_stream(spark, inbox, out, ckpt, max_files_per_trigger=1)
    assert spark.read.parquet(os.path.join(out, "carts")).select("batch_id").distinct().count() == parts
    got = {r.cart_id: (r.units, round(r.total, 6), r.last_seq) for r in S.current_carts(spark, out).collect()}
    ev = spark.read.parquet(src)
    rep = C.cart_replay(ev).groupBy("cart_id").agg(F.sum("quantity").alias("u"),
                                                   F.sum("line_total").alias("t"))
    last = ev.groupBy("cart_id").agg(F.max("seq").alias("m"))
    exp = {r.cart_id: (r.u or 0, round(r.t or 0.0, 6), r.m)
           for r in last.join(rep, "cart_id", "left").collect()}
    assert got == exp


CHECKOUT_DDL = ("seq long, email string, game_id long, items array<string>, cart_json string, "
                "paid boolean, request_date date")


def _checkouts(spark, rows):
    import datetime as dt
    d = dt.date(2024, 7, 1)
    return spark.createDataFrame([(s, "a@b.c", None, items, js, True, d) for s, items, js in rows],
                                 CHECKOUT_DDL)


def test_tokens_drop_and_bad_numbers(spark):
    co = _checkouts(spark, [(1, ["1:A:10:2", "2:B: II:20:1"], None),
                            (2, ["1:A:10:2", "2:B:x:1"], None),
                            (3, [], None), (4, ["1:A"], None),
                            (5, [" 3 :C: 1e1 : +2 "], None)])
    items, rejected = C.parse_checkout_items(co)
    got = sorted((r.seq, r.position, r.id, r.name, r.price, r.quantity) for r in items.collect())
    assert got == [(1, 1, 1, "A", 10.0, 2), (5, 1, 3, "C", 10.0, 2)]
    rej = {r.seq: (r.code, r.tokens_dropped) for r in rejected.collect()}
    assert rej == {2: ("BAD_NUMBER", 0), 3: ("EMPTY_CART", 0), 4: ("NO_VALID_ITEMS", 1)}


def test_charge_truncates_cents(spark):
    co = _checkouts(spark, [(1, ["1:A:19.99:1"], None)])
    items, _ = C.parse_checkout_items(co)
    assert C.charge_line_items(items).first().unit_amount == 1998


def test_snapshots_rounding_and_tokens(spark):
    # made-up snapshots: one valid, one truncated, one object, one with a colon in a name
    co = _checkouts(spark, [
        (1, None, '[{"id":"7","name":"A","price":0.125,"quantity":1,"maxStock":3},'
                  '{"id":"8","name":"B:C","price":2.675,"quantity":1}]'),
        (2, None, '[{"id":"7","name":"A"'),
        (3, None, '{"id":"7"}'),
        (4, None, None)])
    assert sorted(r.seq for r in C.rejected_snapshots(co).collect()) == [2, 3]
    totals = {r.seq: (r.total_rounded, r.total_text) for r in C.cart_total_rounded(co).collect()}
    assert totals[1] == (2.8, "2.80 $")
    assert totals[4] == (0.0, "0.00 $")
    tokens = {(r.seq, r.position): r.token for r in C.encode_checkout_items(co).collect()}
    assert tokens == {(1, 1): "7:A:0.125:1", (1, 2): "8:B:C:2.675:1"}
    counts = {r.seq: r.units for r in C.cart_item_count(co).collect()}
    assert counts == {1: 2, 4: 0}


def test_pending_purchases_keep_item_order(spark):
    co = _checkouts(spark, [(1, ["9:B:1:2", "bad", "3:A:2:1"], None)])
    items, _ = C.parse_checkout_items(co)
    got = C.pending_purchases(items).first()
    assert [(i.id, i.quantity) for i in got["items"]] == [(9, 2), (3, 1)]


def test_broken_snapshots_are_rejected_and_carts_written_back_whole(spark):
    texts = {  # made-up carts
        1: "[{'id': '1'}]", 2: '["{x"]', 3: '[{"id":"1"}],[{"id":"2"}]', 4: '[{"id":"1"}] more', 5: '[{"id":"1"}]]',
        6: "[1]", 7: '{"id":"1"}', 8: '[{"id":"1"}', 9: "", 10: "[]", 11: None,
        12: ' [{"id":"007","name":"Go"}, {"id":"abc"}] '}
    df = spark.createDataFrame(list(texts.items()), "seq long, cart_json string")
    assert sorted(r["seq"] for r in C.rejected_snapshots(df).collect()) == [*range(1, 10)]
    assert {r["seq"]: r["cart_json"] for r in C.snapshot_json(df).collect()} == {
        10: "[]", 11: "[]", 12: '[{"id":"007","name":"Go"},{"id":"abc"}]'}


def test_a_price_beyond_whole_cents_gives_no_amount(spark):
    df = spark.createDataFrame([(1, 1, "made up", 1e300, 1), (1, 2, "Go", 19.99, 1)],
                               "seq long, position int, name string, price double, quantity int")
    assert [r["unit_amount"] for r in C.charge_line_items(df).orderBy("position").collect()] == [None, 1998]


def test_conversion_follows_every_unit(spark):
    rows = [(1, 1, "add", 10, "A", 10.0, 5), (2, 1, "increment", 10, None, None, None),
            (3, 1, "add", 11, "B", 2.0, 5), (4, 1, "decrement", 10, None, None, None),
            (5, 1, "checkout", None, None, None, None), (6, 1, "add", 10, "A", 10.0, 5),
            (7, 1, "add", 11, "B", 2.0, 5), (8, 1, "remove", 11, None, None, None),
            (9, 2, "add", 11, "B", 2.0, 5), (10, 2, "login", None, None, None, None),
            (11, 2, "add", 12, None, None, None)]
    found = {r[0]: tuple(r)[1:] for r in C.cart_conversion(_events(spark, rows)).collect()}
    assert found == {10: (3, 1, 1, 1, 1 / 3), 11: (3, 1, 2, 0, 1 / 3)}


def test_conversion_loses_no_unit(spark, data_root):
    events = spark.read.parquet(os.path.join(data_root, "sf0.001", "cart_events.parquet"))
    found = C.cart_conversion(events)
    assert found.count() > 0
    assert found.where("units_added <> units_bought + units_dropped + units_left").count() == 0
