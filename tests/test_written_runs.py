"""Jobs that write tables: what they add is numbered on, matches the outcomes, and a rerun leaves
equal tables."""

import os
from collections import Counter

import pytest

from ludotheque.plans import history, quality, renting, workflows
from ludotheque.sources.tables import read_table


def _written(spark, folder):
    return {name: Counter(map(tuple, spark.read.parquet(os.path.join(folder, name)).collect()))
            for name in sorted(os.listdir(folder))}


@pytest.mark.parametrize("job, added, key, accepted", [
    (workflows.register_users, "users", "user_id", "outcome = 'ACCEPTED'"),
    (workflows.record_payments, "payments", "payment_id", "outcome = 'ACCEPTED'"),
    (workflows.invoice_rentals, "invoices", "invoice_id", "outcome = 'ACCEPTED'"),
    (workflows.return_lines, "invoices", "invoice_id", "fee > 0"),
    (workflows.return_rentals, "invoices", "invoice_id", "fee > 0"),
    (renting.rent_batch, "invoices", "invoice_id", "outcome = 'ACCEPTED'"),
    (renting.checkout_single, "invoices", "invoice_id", "outcome = 'ACCEPTED'"),
])
def test_added_rows_follow_the_outcomes(spark, data_root, tmp_path, job, added, key, accepted):
    base = os.path.join(data_root, "sf0.001")
    first, again = str(tmp_path / "first"), str(tmp_path / "again")
    outcomes = job(spark, base, target=first)
    new = sorted(r[0] for r in spark.read.parquet(f"{first}/new_{added}.parquet").select(key).collect())
    top = read_table(spark, base, added).agg({key: "max"}).first()[0]
    assert new == list(range(top + 1, top + 1 + len(new)))
    assert len(new) == outcomes.where(accepted).count() > 0
    job(spark, base, target=again)
    assert _written(spark, first) == _written(spark, again)


def test_rented_units_leave_the_stock(spark, data_root, tmp_path):
    base, target = os.path.join(data_root, "sf0.001"), str(tmp_path / "run")
    renting.rent_batch(spark, base, target=target)
    before = read_table(spark, base, "games").agg({"stock": "sum"}).first()[0]
    after = spark.read.parquet(f"{target}/games.parquet").agg({"stock": "sum"}).first()[0]
    lines = spark.read.parquet(f"{target}/new_lines.parquet")
    known = read_table(spark, base, "games").where("stock is not null").select("game_id")
    assert before - after == lines.join(known, "game_id", "left_semi").agg({"quantity": "sum"}).first()[0] > 0


def test_history_and_what_a_deletion_leaves_are_written(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    shown = history.rental_history(spark, base, target=str(tmp_path / "history"))
    assert shown.count() == history.history_rows(spark, base).count() > 0
    removed = quality.cascade_delete_rentals(spark, base, target=str(tmp_path / "kept"))
    gone = Counter(r["table_name"] for r in removed.collect())
    for name in ("rentals", "rental_lines", "invoices", "payments"):
        kept = spark.read.parquet(str(tmp_path / "kept" / f"{name}.parquet")).count()
        assert kept + gone[name] == read_table(spark, base, name).count()
