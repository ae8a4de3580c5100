"""Tables stored by order: nothing is lost, joins by order move no rows, and storing again replaces them."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starwright.plans import gold, order_store
from starwright.sources import aligned, runs


def made_up_tables(spark, orders: int):
    ids = spark.range(orders).selectExpr("concat('o', id) AS order_id", "id")
    lines = ids.selectExpr("order_id", "explode(sequence(0, id % 4)) AS n").where("n > 0")
    items = lines.selectExpr("order_id", "CAST(n AS DECIMAL(12,2)) AS price", "CAST(1 AS DECIMAL(12,2)) AS freight_value")
    payments = lines.selectExpr("order_id", "'boleto' AS payment_type", "1L AS payment_installments", "CAST(n AS DECIMAL(12,2)) AS payment_value")
    silver = {"orders": ids, "order_items": items, "payments": payments, "reviews": ids.where("id % 2 = 0")}
    return silver, {"fact_orders": ids, "fact_sales": lines}


def test_rows_of_an_order_lie_together(spark):
    root = runs.scratch_root(spark, "aligned-test")
    silver, facts = made_up_tables(spark, 3200)
    stored = order_store.store_orders(spark, root, silver, facts)
    for name, df in (silver | facts).items():
        assert Counter(map(tuple, stored[name].collect())) == Counter(map(tuple, df.collect()))
    places = order_store.order_places(stored).collect()
    assert len(places) == 3200
    for r in places:
        number = int(r["order_id"][1:])
        assert tuple(r)[2:] == (number % 4, number % 4, number % 2 == 0, 1, number % 4)
    sizes = Counter(r["bucket"] for r in places)
    assert set(sizes) == set(range(32)) and max(sizes.values()) <= 150

    # Each bucket is one file, sorted by order.
    file_of = stored["order_items"].selectExpr("_metadata.file_path AS path", "order_id").collect()
    assert len({r["path"] for r in file_of}) == 32
    path = file_of[0]["path"]
    ids = [r["order_id"] for r in spark.read.parquet(path).coalesce(1).collect()]
    assert ids == sorted(ids)


def test_joins_by_order_move_no_rows(spark):
    root = runs.scratch_root(spark, "aligned-test")
    order_store.store_orders(spark, root, *made_up_tables(spark, 100), buckets=4)
    orders, items, payments = (aligned.open_aligned(spark, root, name) for name in ("orders", "order_items", "payments"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = orders.join(items.groupBy("order_id").count(), "order_id").join(gold.payment_rollup(payments), "order_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == 75
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_storing_again_replaces_the_tables(spark):
    root = runs.scratch_root(spark, "aligned-test")
    with pytest.raises(ValueError, match="nothing is stored"):
        aligned.open_aligned(spark, root, "orders")
    for rows, buckets in ((50, 4), (30, 3)):
        aligned.store_aligned(spark, root, {"orders": spark.range(rows)}, "id", buckets)
        assert aligned.open_aligned(spark, root, "orders").count() == rows
    # A new session knows the folder, but not the table.
    table = aligned._table(root, runs.current_run(spark, root), "orders")
    spark.sql(f"DROP TABLE {table}")
    found = aligned.open_aligned(spark, root, "orders")
    assert found.select(aligned.bucket_number().alias("b")).distinct().count() == 3
    assert sorted(r["id"] for r in found.collect()) == list(range(30))


def test_rows_are_dealt_out_once_with_packed_ids(spark):
    rows = spark.range(60).selectExpr("IF(id % 7 = 0, NULL, md5(CAST(id % 20 AS STRING))) AS order_id", "concat('c', id) AS customer_id", "id")
    dealt = aligned.deal_out(rows, "order_id", 4)
    assert dealt.schema.simpleString() == rows.schema.simpleString()
    assert Counter(map(tuple, dealt.collect())) == Counter(map(tuple, rows.collect()))
    again = dealt.repartition(4, "order_id")  # as a table stored by order asks for
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "unhex" in plan.split("Exchange")[1]
    places = again.select("order_id", F.spark_partition_id().alias("place"))
    wanted = rows.repartition(4, "order_id").select("order_id", F.spark_partition_id().alias("place"))
    assert set(map(tuple, places.collect())) == set(map(tuple, wanted.collect()))
