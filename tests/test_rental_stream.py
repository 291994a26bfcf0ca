"""Rents and returns in one log against a serial model: as a batch, as a stream cut into
micro-batches with a restart, and as part of the month-end run."""

import os
import tempfile
from datetime import date

import pyarrow.parquet as pq
import pytest

from ludotheque.operators.commands import apply_commands
from ludotheque.plans import snapshots
from ludotheque.schema import SCHEMAS
from ludotheque.sources.tables import read_table
from ludotheque.streaming import rentals as RS
from tests.models import command_serial

TABLES = ("users", "games", "rentals", "rental_lines", "invoices")


def model(spark, base):
    rows = lambda name: [r.asDict() for r in read_table(spark, base, name).collect()]
    shop = {name: rows(name) for name in TABLES}
    return shop, command_serial(shop, rows("rental_commands"))


def near(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


def result(df):
    rows = df.select("seq", "outcome", "line_price", "due_date", "invoice_amount", "fee").collect()
    assert len({r["seq"] for r in rows}) == len(rows)
    return {r["seq"]: near(tuple(r)[1:]) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_commands(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    shop, want = model(spark, base)
    run = apply_commands(*(read_table(spark, base, n) for n in TABLES), read_table(spark, base, "rental_commands"))
    assert result(run.outcomes) == {seq: near(row) for seq, row in want.items()}
    stock = {g["game_id"]: g["stock"] for g in shop["games"]}
    assert all(stock[r["game_id"]] == r["stock"] for r in run.stock.collect() if r["game_id"] in stock)


def test_stream_in_parts_with_a_restart(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    shop, want = model(spark, base)
    run = tempfile.mkdtemp(prefix="rental-stream-test-")
    inbox, state, checkpoint = (os.path.join(run, name) for name in ("in", "state", "checkpoint"))
    os.makedirs(inbox)
    commands = pq.read_table(os.path.join(base, "rental_commands.parquet")).sort_by("seq")
    third = commands.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(commands.slice(i * third, third), os.path.join(inbox, f"rental_commands_{i}.parquet"))
        if i:
            RS.run_rental_stream(spark, base, inbox, state, checkpoint, files_at_once=1)
    found = RS.added(spark, state, "outcomes")
    assert found.select("batch_id").distinct().count() == 3
    assert result(found) == {seq: near(row) for seq, row in want.items()}
    now = RS.current_shop(spark, base, state)
    assert {tuple(r) for r in now["rental_lines"].collect()} == {tuple(line.values()) for line in shop["rental_lines"]}
    assert {r["game_id"]: r["stock"] for r in now["games"].collect()} == {g["game_id"]: g["stock"] for g in shop["games"]}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_next_snapshot_and_a_rerun(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    target = tempfile.mkdtemp(prefix="next-snapshot-test-")
    report = {r["table_name"]: r for r in snapshots.next_snapshot(spark, base, target).collect()}
    tables = {name: sorted(map(str, df.collect())) for name, df in snapshots.current_snapshot(spark, target).items()}
    shop, _ = model(spark, base)
    lines = [tuple(line.values()) for line in shop["rental_lines"]]
    assert tables["rental_lines"] == sorted(str(r) for r in spark.createDataFrame(lines, read_table(spark, base, "rental_lines").schema).collect())
    old = {tuple(r) for r in read_table(spark, base, "rental_lines").collect()}
    lines_row = report["rental_lines"]
    assert (lines_row["rows_before"], lines_row["rows_after"]) == (len(old), len(lines))
    assert lines_row["rows_changed"] == sum(line not in old for line in lines[:len(old)])
    assert report["rentals"]["rows_after"] == len(shop["rentals"])
    assert report["games"]["total"] == sum(g["stock"] or 0 for g in shop["games"])
    assert len(tables["invoices"]) == report["invoices"]["rows_after"] == report["invoices"]["rows_before"] + report["invoices"]["rows_added"]
    again = {r["table_name"]: r for r in snapshots.next_snapshot(spark, base, target).collect()}
    assert again == report
    assert {name: sorted(map(str, df.collect())) for name, df in snapshots.current_snapshot(spark, target).items()} == tables


def test_next_snapshot_counts_old_rows_while_it_writes_them(spark, monkeypatch):
    day = date(2024, 7, 1)
    line = (10, 1, 1, 2, 4.0, day, day, None)
    rows = {"users": [(1, "a", "b", "a@x", day, "h", True), (2, None, None, None, None, "h", None)],
            "games": [(1, "One", "Console", 2.0, 3), (2, None, None, None, None)],
            "rentals": [(10, 1), (11, None)],
            # The first line is there twice; a line of no rental and one that is back already stay as they are.
            "rental_lines": [line, line, (None, 1, 1, 2, 4.0, day, day, None), (11, 2, 1, 2, None, day, day, day)],
            "invoices": [(5, 10, day, 4.0), (6, None, None, None)], "payments": [], "registrations": [], "payment_requests": [],
            "rental_commands": [(1, "return", None, 1, None, 10, None, None, day)]}
    base = tempfile.mkdtemp(prefix="counted-snapshot-test-")
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    monkeypatch.setattr(type(spark.range(1)), "count", lambda self: pytest.fail("a table was read again to count it"))
    report = {r["table_name"]: tuple(r)[1:] for r in snapshots.next_snapshot(spark, base).collect()}
    assert report == {"users": (2, 0, 0, 2, None), "games": (2, 0, 1, 2, 4.0), "rentals": (2, 0, 0, 2, None),
                      "rental_lines": (3, 0, 1, 3, 8.0), "invoices": (2, 0, 0, 2, 4.0), "payments": (0, 0, 0, 0, None)}
