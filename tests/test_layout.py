"""Tables saved by rental: the same rows, joined without a shuffle."""

import os

from ludotheque.sources.tables import BY_RENTAL, read_shop, saved_shop, store_by_rental
from ludotheque.schema import SHOP_TABLES


def test_joins_on_saved_rentals_need_no_shuffle(spark, data_root):
    shop = read_shop(spark, os.path.join(data_root, "odd"))
    spark.sql("CREATE DATABASE IF NOT EXISTS layout_test")
    saved = store_by_rental(shop, "layout_test", 8)
    for name in SHOP_TABLES:
        assert saved_shop(spark, "layout_test").table(name).exceptAll(shop.table(name)).count() == 0
        assert saved.table(name).count() == shop.table(name).count()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        def joined(tables):
            lines, rentals, invoices = (tables.table(name) for name in ("rental_lines", "rentals", "invoices"))
            return lines.join(rentals, "rental_id").join(invoices, "rental_id", "left")

        plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
        assert plan(joined(shop)).count("Exchange") >= len(BY_RENTAL)
        assert "SortMergeJoin" in plan(joined(saved)) and "Exchange" not in plan(joined(saved))
        assert joined(saved).exceptAll(joined(shop)).count() == 0 and joined(saved).count() == joined(shop).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        for name in SHOP_TABLES:
            spark.sql(f"DROP TABLE layout_test.{name}")
        spark.sql("DROP DATABASE layout_test")
