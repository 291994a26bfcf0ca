"""Snapshot load and integrity reports on small made-up tables."""

import os
import tempfile

from pyspark.sql import functions as F

from ludotheque.plans import quality as PQ
from ludotheque.schema import SCHEMAS


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_snapshot_load_quarantines_and_cascades(spark):
    base = tempfile.mkdtemp(prefix="shop-raw-")
    # made-up members: 2 and 3 share an email up to case and accents; 4 is repeated exactly
    _write(spark, base, "users", [
        (1, "Doe", "Jo", "jo@x.com", None, "h", True),
        (2, "Roe", "Al", "Élise@x.com", None, "h", True),
        (3, "Poe", "Ed", "elise@X.com", None, "h", True),
        (4, "Moe", "Li", "li@x.com", None, "h", None),
        (4, "Moe", "Li", "li@x.com", None, "h", None),
        (5, "Zoe", "Bo", "bo@x.com", None, None, True)])
    _write(spark, base, "games", [(1, "A", "Console", 10.0, 5), (2, "B", "console", 5.0, 1),
                                  (3, "C", "Jouet", 5.0, 1)])
    _write(spark, base, "rentals", [(10, 1), (11, 2), (12, None), (13, 99)])
    _write(spark, base, "rental_lines", [
        (10, 1, 1, 2, 20.0, None, None, None), (10, 3, 1, 2, 10.0, None, None, None),
        (11, 1, 1, 2, 20.0, None, None, None), (12, 2, 1, 2, 10.0, None, None, None)])
    _write(spark, base, "invoices", [(100, 10, None, 20.0), (101, 11, None, 5.0)])
    _write(spark, base, "payments", [(1000, 100, 1, "4111", "rbc", None),
                                     (1001, 101, 1, "4111", "RBC", None),
                                     (1002, 100, 1, "4111", "Big Bank", None)])
    target = tempfile.mkdtemp(prefix="shop-load-")
    counts = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_quarantined)
              for r in PQ.load_shop_snapshot(spark, base, target).collect()}
    assert counts["users"] == (6, 2, 3)
    assert counts["games"] == (3, 2, 1)
    assert counts["rentals"] == (4, 2, 2)
    assert counts["rental_lines"] == (4, 2, 2)
    assert counts["invoices"] == (2, 1, 1)
    assert counts["payments"] == (3, 1, 2)
    reasons = {r.user_id: r.reason for r in spark.read.parquet(f"{target}/users")
               .filter(F.col("status") == "quarantined").collect()}
    assert reasons == {2: "DUPLICATE_KEY:users.email", 3: "DUPLICATE_KEY:users.email",
                       5: "NOT_NULL:password_hash"}
    again = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_quarantined)
             for r in PQ.load_shop_snapshot(spark, base, target).collect()}
    assert again == counts


def test_reports_on_made_up_rows(spark):
    base = tempfile.mkdtemp(prefix="shop-raw-")
    _write(spark, base, "users", [(1, "Doe", "Jo", "jo@x.com", None, "h", True),
                                  (1, "Doe", "Jo", "JO@x.com", None, "h", True)])
    _write(spark, base, "games", [(1, "A", "Console", 10.0, 5)])
    _write(spark, base, "rentals", [(10, 1), (11, 7)])
    _write(spark, base, "rental_lines", [(10, 1, 1, 2, 20.0, None, None, None),
                                         (11, 2, 1, 2, 20.0, None, None, None)])
    _write(spark, base, "invoices", [(100, 11, None, 20.0)])
    _write(spark, base, "payments", [(1000, 100, 1, "4111", "RBC", None)])
    unique = {(r.key_name, r.key_value): r.rows for r in PQ.check_unique(spark, base).collect()}
    assert unique == {("users.user_id", "1"): 2, ("users.email", "JO@x.com"): 2}
    fks = {(r.fk_name, r.child_value): r.rows for r in PQ.check_foreign_keys(spark, base).collect()}
    assert fks == {("rentals.user_id", 7): 1, ("rental_lines.game_id", 2): 1}
    removed = sorted((r.table_name, r.rental_id) for r in PQ.cascade_delete_rentals(spark, base).collect())
    assert removed == [("invoices", 11), ("payments", 11), ("rental_lines", 11), ("rentals", 11)]


def test_defaults_and_new_games(spark):
    from ludotheque.operators import lookups as L
    from ludotheque.operators import quality as Q

    lines = spark.createDataFrame([(1, 2, 3)], "rental_id long, game_id long, quantity int")
    row = Q.apply_defaults(lines, "rental_lines").first()
    assert row.duration_days == 2 and row.line_price is None
    explicit = spark.createDataFrame([(1, 2, None)], "rental_id long, game_id long, duration_days int")
    assert Q.apply_defaults(explicit, "rental_lines").first().duration_days is None
    games = spark.createDataFrame([(1, "Échecs", "Classique", 5.0, 1)], SCHEMAS["games"])
    cand = spark.createDataFrame([("echecs", "CLASSIQUE"), ("Échecs", "Console"), ("Go", "Classique")],
                                 "name string, category string")
    assert sorted((r.name, r.category) for r in L.new_games(games, cand).collect()) == [
        ("Go", "Classique"), ("Échecs", "Console")]


def test_deletes_write_what_stays(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    for job, tables, taken in ((PQ.cascade_delete_users, ("users", "payments"), "payments_removed"),
                               (PQ.cascade_delete_games, ("games", "rental_lines"), "lines_removed")):
        report = job(spark, base, str(tmp_path / taken)).collect()
        gone = [r for r in report if "outcome" not in r or r.outcome == "DELETED"]
        before, after = ([spark.read.parquet(f"{folder}/{t}.parquet").count() for t in tables]
                         for folder in (base, tmp_path / taken))
        assert [b - a for b, a in zip(before, after)] == [len(gone), sum(r[taken] for r in report)]


def test_whole_rows_meet_few_bad_keys_without_a_shuffle(spark):
    from ludotheque.operators import quality as Q

    row = lambda rental, game, quantity: (rental, game, quantity, 2, 4.0, None, None, None)
    # (10, 1) is there twice with different quantities, (10, 2) twice exactly, 11 and game 9 are unknown.
    lines = spark.createDataFrame([row(10, 1, 1), row(10, 1, None), row(10, 2, 1), row(10, 2, 1), row(11, 1, 1), row(10, 9, 1),
                                   row(None, 1, 1), row(None, 1, 2)], SCHEMAS["rental_lines"])
    parents = {"rentals": spark.createDataFrame([(10, 1), (None, 1)], SCHEMAS["rentals"]),
               "games": spark.createDataFrame([(1, "A", "Console", 1.0, 1), (2, "B", "Console", 1.0, 1)], SCHEMAS["games"])}
    found = Q.classify_rows("rental_lines", lines, parents)
    twice, orphan = "DUPLICATE_KEY:rental_lines.rental_id_game_id", "FOREIGN_KEY:rental_lines."
    assert sorted((r["rental_id"] or 0, r["game_id"], r["quantity"] or 0, r["reason"]) for r in found.collect()) == [
        (0, 1, 1, "NOT_NULL:rental_id"), (0, 1, 2, "NOT_NULL:rental_id"), (10, 1, 0, twice), (10, 1, 1, twice), (10, 2, 1, None),
        (10, 9, 1, f"{orphan}game_id"), (11, 1, 1, f"{orphan}rental_id")]
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
