"""Late cart events: each delivered row is applied once or reported late once."""

import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from ludotheque.plans import streams
from ludotheque.streaming import carts


def test_all_splits_agree_across_a_restart(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    events = pq.read_table(os.path.join(base, "cart_events.parquet"))
    want = {seq: n - 1 for seq, n in Counter(events.column("seq").to_pylist()).items() if n > 1}
    whole = streams.late_cart_events(spark, base)
    assert whole.columns == ["seq", "cart_id", "ts", "action", "late_rows"]
    assert {r["seq"]: r["late_rows"] for r in whole.collect()} == want and want
    run = tempfile.mkdtemp(prefix="late-events-test-")
    inbox = os.path.join(run, "in")
    os.makedirs(inbox)
    part = events.num_rows // 3 + 1
    for i in range(4):
        rows = events.slice(i * part, part) if i < 3 else events.slice(5, 1)
        pq.write_table(rows, os.path.join(inbox, f"cart_events_{i}.parquet"))
        if i in (1, 3):
            carts.run_late_events(spark, inbox, os.path.join(run, "out"), os.path.join(run, "checkpoint"), max_files_per_trigger=1)
    again = events.column("seq")[5].as_py()
    assert {r["seq"]: r["late_rows"] for r in carts.late_rows(spark, os.path.join(run, "out")).collect()} == want | {again: want.get(again, 0) + 1}


def test_an_event_behind_its_cart(spark):
    run = tempfile.mkdtemp(prefix="late-events-test-")
    inbox = os.path.join(run, "in")
    os.makedirs(inbox)
    schema = pa.schema([("seq", pa.int64()), ("cart_id", pa.int64()), ("action", pa.string())])
    for i, rows in enumerate([[(5, 1, "add"), (2, 2, "add")], [(4, 1, "clear"), (3, 2, "add"), (4, 1, "clear")]]):
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), os.path.join(inbox, f"cart_events_{i}.parquet"))
        carts.run_late_events(spark, inbox, os.path.join(run, "out"), os.path.join(run, "checkpoint"))
    assert [(r["seq"], r["action"], r["late_rows"]) for r in carts.late_rows(spark, os.path.join(run, "out")).collect()] == [(4, "clear", 2)]


def test_tables_in_folders_of_part_files(spark):
    base = tempfile.mkdtemp(prefix="late-events-test-")
    table = os.path.join(base, "cart_events.parquet")
    os.makedirs(table)
    schema = pa.schema([("seq", pa.int64()), ("cart_id", pa.int64()), ("action", pa.string())])
    for i, rows in enumerate([[(1, 1, "clear"), (2, 2, "clear")], [(2, 2, "clear"), (3, 1, "clear")]]):
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), os.path.join(table, f"part-{i}.parquet"))
    assert [(r["seq"], r["late_rows"]) for r in streams.late_cart_events(spark, base).collect()] == [(2, 1)]
    assert {(r["cart_id"], r["last_seq"]) for r in streams.cart_stream(spark, base).collect()} == {(1, 3), (2, 2)}
