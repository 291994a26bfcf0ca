"""Rents that wait for the stock of others: later rounds read only what changed, and no table that
grows with the shop goes through Spark's driver."""

import glob
import os
from datetime import date

from ludotheque.operators import renting as RN
from ludotheque.operators.commands import apply_commands
from ludotheque.schema import SCHEMAS
from ludotheque.session import checkpoint_dir

DAY = date(2024, 7, 1)


def shop(spark, members):
    rows = {"users": [(u, "a", "b", f"{u}@x", DAY, "h", True) for u in range(1, members + 1)],
            "games": [(1, "One", "Console", 2.0, 1), (2, "Two", "Console", 2.0, 1), (3, "Three", "Console", 2.0, 999)],
            "rentals": [], "rental_lines": [], "invoices": []}
    return [spark.createDataFrame(rows[name], SCHEMAS[name]) for name in rows]


def test_later_rounds_fold_only_changed_members(spark):
    # Member 1 takes the last unit of game 1; member 2 gets none, so has room for game 2, and member 3 gets none of that.
    asked = [(1, 1, 1, 1), (2, 2, 1, 5), (3, 2, 2, 1), (4, 3, 2, 1)] + [(u + 1, u, 3, 1) for u in range(4, 41)]
    commands = [(seq, "rent", user, game, n, None, None, None, DAY) for seq, user, game, n in asked]
    pattern = f"{checkpoint_dir(spark).removeprefix('file:')}/command-rounds-*"
    before = set(glob.glob(pattern))
    run = apply_commands(*shop(spark, 40), spark.createDataFrame(commands, SCHEMAS["rental_commands"]))
    outcomes = {r["seq"]: r["outcome"] for r in run.outcomes.collect()}
    assert [outcomes.pop(seq) for seq in (1, 2, 3, 4)] == ["ACCEPTED", "INSUFFICIENT_STOCK", "ACCEPTED", "INSUFFICIENT_STOCK"]
    assert set(outcomes.values()) == {"ACCEPTED"} and len(outcomes) == 37
    (rounds,) = set(glob.glob(pattern)) - before
    sizes = {r["round"]: r["count"] for r in spark.read.parquet(os.path.join(rounds, "decided")).groupBy("round").count().collect()}
    assert sizes == {1: 41, 2: 2, 3: 1}


def test_only_rentals_in_play_are_folded(spark):
    # Rental 10 is back, 11 has one of two lines open, 12 is back but named by a return, 13 is of a member without commands.
    line = lambda rental, game, back: (rental, game, 1, 2, 4.0, DAY, DAY, back)
    users, games, _, _, invoices = shop(spark, 2)
    rentals = spark.createDataFrame([(10, 1), (11, 1), (12, 1), (13, 2), (14, None)], SCHEMAS["rentals"])
    lines = [line(10, 1, DAY), line(11, 2, DAY), line(11, 3, None), line(11, 3, None), line(12, 1, DAY), line(13, 1, None), line(None, 1, None),
             line(14, 2, None)]
    commands = [(1, "rent", 1, 2, 1, None, None, None, DAY), (2, "return", None, None, None, 12, None, "u1@x", DAY),
                (3, "rent", 1, 1, 4, None, None, None, DAY), (4, "return", None, 2, None, 14, None, None, DAY), (5, "return", None, 2, None, 99, None, None, DAY)]
    pattern = f"{checkpoint_dir(spark).removeprefix('file:')}/account-lines-*"
    before = set(glob.glob(pattern))
    run = apply_commands(users, games, rentals, spark.createDataFrame(lines, SCHEMAS["rental_lines"]), invoices,
                         spark.createDataFrame(commands, SCHEMAS["rental_commands"]))
    # The rental that is open since today takes no second line of the same game.
    assert {r["seq"]: r["outcome"] for r in run.outcomes.collect()} == {
        1: "DUPLICATE_LINE", 2: "NOT_FOUND_OR_NOT_OWNER", 3: "INSUFFICIENT_STOCK", 4: "ACCEPTED", 5: "NO_OPEN_LINE"}
    (stored,) = set(glob.glob(pattern)) - before
    assert sorted((r["rental_id"], r["game_id"]) for r in spark.read.parquet(stored).collect()) == [(11, 2), (11, 3), (12, 1), (14, 2)]


def test_requests_meet_the_shop_without_broadcasts(spark):
    requests = spark.createDataFrame([(1, 1, 1, 1, DAY)], SCHEMAS["rent_requests"])
    context = RN._snapshot_context(*shop(spark, 3), RN.prepare_requests(RN.rent_requests_frame(requests)))
    assert "BroadcastExchange" not in context._jdf.queryExecution().executedPlan().toString()
    assert context.count() == 1
