"""Column expressions: status, rounding, number text, names, validation."""

import datetime as dt

from pyspark.sql import functions as F

from ludotheque.functions import dates as D
from ludotheque.functions import text as X
from ludotheque.operators import workflows as W


def test_status_and_rank(spark):
    as_of = F.lit(dt.date(2024, 1, 10))
    rows = [(dt.date(2024, 1, 10), None), (dt.date(2024, 1, 9), None),
            (dt.date(2024, 1, 9), dt.date(2024, 1, 9)), (None, None)]
    df = spark.createDataFrame(rows, "due_date date, returned_date date")
    got = [(r.s, r.k) for r in df.select(
        D.rental_status(F.col("returned_date"), F.col("due_date"), as_of).alias("s"),
        D.history_rank(F.col("returned_date"), F.col("due_date"), as_of).alias("k")).collect()]
    assert got == [("active", 0), ("en retard", 1), ("terminée", 2), ("active", 2)]


def test_cent_rounding_and_number_text(spark):
    vals = [0.125, 2.675, 1.005, -0.125, 19.99, 3.0, 1e21, 1e-7, 0.000123, 12345678.9, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    out = df.select(X.round_cents_half_away(F.col("x")).alias("r"),
                    X.js_number_text(F.col("x")).alias("t")).collect()
    assert [r.r for r in out[:6]] == [0.13, 2.67, 1.0, -0.13, 19.99, 3.0]
    assert [r.t for r in out] == ["0.125", "2.675", "1.005", "-0.125", "19.99", "3", "1e+21", "1e-7",
                                  "0.000123", "12345678.9", None]


def test_display_name_and_day_first(spark):
    df = spark.createDataFrame([("Jo", "Doe"), (None, "Doe"), (None, None)], "f string, l string")
    assert [r.n for r in df.select(X.display_name(F.col("f"), F.col("l")).alias("n")).collect()] == \
        ["Jo Doe", "Doe", None]
    d = spark.createDataFrame([(dt.date(2024, 3, 5),), (None,)], "d date")
    assert [r.t for r in d.select(X.day_first(F.col("d")).alias("t")).collect()] == ["05/03/2024", ""]


def test_registration_rules(spark):
    # made-up sign-up forms, including blank and non-breaking-space values
    ddl = ("seq long, last_name string, first_name string, email string, birth_date string, "
           "password string, confirm_password string, status string, password_hash string")
    rows = [(1, "Doe", "Jo", "jo@x.com", "2000-01-01", "secret12", "secret12", "1", "h"),
            (2, "  ", "", "bad@mail", "", "short", "other", "", None),
            (3, "Doe", "0", " jo@x.com\t", "01/02/2000", "secret12", "secret12", "0", "h")]
    forms = spark.createDataFrame(rows, ddl)
    v = {r.seq: r.errors for r in W.validate_registrations(forms).collect()}
    assert v[1] == []
    assert v[2] == ["LAST_NAME", "FIRST_NAME", "EMAIL", "BIRTH_DATE", "PASSWORD", "CONFIRM", "STATUS"]
    assert v[3] == []
    missing = {r.seq: r.missing for r in W.required_fields(forms).collect()}
    assert missing == {2: ["first_name", "birth_date", "password_hash", "status"]}


def test_number_text_matches_browser_printing(spark, data_root):
    import os

    from tests.models import js_number
    edge = [0.1 + 0.2, 1e21, 1.5e-7, 123456789012345680000.0, 5e-324, 2.5e-6, 1e-6, 999999.5,
            0.000001234, 1e20, 12.0, -7.25, 19.99 * 3, 29.25 * 2]
    carts = spark.read.parquet(os.path.join(data_root, "odd", "checkouts.parquet"))
    prices = (carts.select(F.explode(F.from_json("cart_json", "array<struct<price:double>>")).alias("i"))
              .select("i.price").filter("price is not null").distinct())
    values = edge + [r.price * d for r in prices.collect() for d in (1.0, 2.0)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(X.js_number_text(F.col("x")).alias("t")).collect()]
    assert got == [js_number(v) for v in values]
