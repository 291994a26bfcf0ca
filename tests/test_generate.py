"""Generated tables: sizes, ranges, distinct pairs and independence from splitting."""

import os

from pyspark.sql import functions as F

from ludotheque.operators.generate import extend_catalogue
from ludotheque.plans import generate as G


def test_rentals_from_active_users(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    r = G.generate_rentals(spark, base, n=120, seed=3)
    assert r.count() == 120 and r.agg(F.min("rental_id"), F.max("rental_id")).first() == (1, 120)
    active = spark.read.parquet(os.path.join(base, "users.parquet")).filter("is_active = true")
    assert r.join(active, "user_id", "left_anti").count() == 0


def test_lines_distinct_and_split_independent(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    a = G.generate_rental_lines(spark, base, n=400, seed=5)
    assert a.select("rental_id", "game_id").distinct().count() == 400
    slip = a.select(F.datediff("returned_date", "due_date").alias("d")).agg(F.min("d"), F.max("d")).first()
    assert slip[0] >= -1 and slip[1] <= 1
    before = sorted(a.collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert sorted(G.generate_rental_lines(spark, base, n=400, seed=5).collect()) == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_invoices_and_payments(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    inv = G.generate_invoices(spark, base)
    n = spark.read.parquet(os.path.join(base, "rentals.parquet")).count()
    assert inv.select("invoice_id").distinct().count() == n
    p = G.generate_payments(spark, base, n=50)
    lengths = p.agg(F.min(F.length("card_number")), F.max(F.length("card_number"))).first()
    assert p.count() == 50 and lengths[0] >= 13 and lengths[1] <= 19


def test_users_and_games_generators(spark):
    from ludotheque.operators import generate as OG

    users = OG.generate_users(spark, n=200, seed=1)
    assert users.count() == 200 and users.select("email").distinct().count() == 200
    ages = users.select(F.floor(F.datediff(F.lit("2024-07-01"), "birth_date") / 365).alias("a"))
    lo, hi = ages.agg(F.min("a"), F.max("a")).first()
    assert lo >= 18 and hi <= 60
    games = OG.generate_games(spark, n=200, seed=1)
    assert games.select("name", "category").distinct().count() == 200
    p = games.agg(F.min("daily_price"), F.max("daily_price"), F.min("stock"), F.max("stock")).first()
    assert p[0] >= 5 and p[1] <= 30 and p[2] >= 1 and p[3] <= 10


def test_new_games_are_not_in_the_catalogue(spark):
    games = spark.createDataFrame([(7, "Pixel Baba 9", "Console", 5.0, 1), (3, None, None, None, None)],
                                  "game_id long, name string, category string, daily_price double, stock int")
    new = extend_catalogue(games, 50, 1).collect()
    assert sorted(r.game_id for r in new) == list(range(8, 58))
    assert sorted(int(r.name.split()[-1]) for r in new) == list(range(10, 60))
    assert len(extend_catalogue(games.limit(0), 3).collect()) == 3


def test_pairs_from_a_very_large_space_are_distinct_and_in_range(spark):
    from ludotheque.operators.generate import distinct_pairs

    for lefts, rights in ((4_000_000_007, 2_000_000_011), (2**62 - 57, 2), (1, 2**63 - 1), (500, 400)):
        rows = spark.range(1, 200_001).withColumnRenamed("id", "row")
        low, high, right_low, right_high, n = distinct_pairs(rows, lefts, rights, 3).agg(
            F.min("_ri"), F.max("_ri"), F.min("_gi"), F.max("_gi"), F.count_distinct("_ri", "_gi")).first()
        assert 0 <= low <= high < lefts and 0 <= right_low <= right_high < rights and n == 200_000
