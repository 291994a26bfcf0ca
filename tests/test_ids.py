"""Numbering by range partitions: numbers follow the order, without gaps, in every group."""

import random

from pyspark.sql import functions as F

from ludotheque.operators.ids import assign_ids, number_in_ranges


def test_numbers_within_groups(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([None, *range(40)]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "lang string, day long, id long").repartition(5)
    got = number_in_ranges(df, [F.col("day").asc(), F.col("id").desc()], ["lang"], start=0)
    assert got.columns == ["lang", "day", "id", "position"]
    want, seen = {}, {}
    for lang, day, i in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, -r[2])):
        want[i] = seen[lang] = seen.get(lang, -1) + 1
    assert {r["id"]: r["position"] for r in got.collect()} == want


def test_keys_of_one_hot_value_and_of_no_rows(spark):
    df = spark.range(2000).select(F.lit(7).alias("seq"), "id")
    keys = {r["id"]: r["key"] for r in assign_ids(df, "seq", "key", 100, then=["id"]).collect()}
    assert keys == {i: 100 + i for i in range(2000)}
    assert assign_ids(df.where("false"), "seq", "key", 1).count() == 0
