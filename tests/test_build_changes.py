"""Changes between two builds of the gold tables, counted by hand."""

from __future__ import annotations

from starwright.plans.build_changes import gold_changes, table_changes
from starwright.sources.aligned import write_aligned


def test_changes_of_a_table(spark):
    schema = "id string, a long, b double"
    old = spark.createDataFrame([("x", 1, None), ("y", 2, 1.0), ("gone", 3, 1.0), (None, 4, 1.0)], schema)
    new = spark.createDataFrame([("x", 1, None), ("y", None, 1.0), ("new", 3, 1.0), ("newer", 3, 1.0)], schema)
    found = {tuple(r) for r in table_changes(old, new, ["id"]).collect()}
    assert found == {("a", 2, 2, 1, 1), ("b", 2, 2, 0, 2)}


def test_renumbered_keys_are_no_change(spark):
    def gold(people: list[tuple], buyer_of_second: int) -> dict:
        sales = [("o1", 1, people[0][0], 1, 1, 5), ("o2", 1, buyer_of_second, 1, 1, 6)]
        return {
            "dim_customer": spark.createDataFrame(people, "customer_key long, customer_unique_id string, state string"),
            "dim_seller": spark.createDataFrame([(1, "s", "SP")], "seller_key long, seller_id string, state string"),
            "dim_product": spark.createDataFrame([(1, "p", "toys")], "product_key long, product_id string, category string"),
            "dim_date": spark.createDataFrame([(20180101, 2018)], "date_key int, year int"),
            "fact_sales": spark.createDataFrame(
                sales, "order_id string, order_item_id long, customer_key long, seller_key long, product_key long, price long"
            ),
            "fact_orders": spark.createDataFrame([("o1", people[0][0])], "order_id string, customer_key long"),
        }

    old = gold([(1, "ann", "SP"), (2, "bob", None)], buyer_of_second=2)
    # A new person takes the first number; the second order now belongs to them.
    new = gold([(2, "ann", "RJ"), (3, "bob", None), (1, "abe", "SP")], buyer_of_second=1)
    found = {(r["table"], r["column"]): tuple(r)[2:] for r in gold_changes(old, new).collect()}
    assert found == {
        ("dim_customer", "state"): (1, 0, 1, 1), ("dim_seller", "state"): (0, 0, 0, 1),
        ("dim_product", "category"): (0, 0, 0, 1), ("dim_date", "year"): (0, 0, 0, 1),
        ("fact_sales", "customer_key"): (0, 0, 1, 1), ("fact_sales", "seller_key"): (0, 0, 0, 2),
        ("fact_sales", "product_key"): (0, 0, 0, 2), ("fact_sales", "price"): (0, 0, 0, 2),
        ("fact_orders", "customer_key"): (0, 0, 0, 1),
    }


def test_facts_stored_by_order_are_compared_where_they_lie(spark, tmp_path):
    schema = "order_id string, customer_key long, items long"
    old = write_aligned(spark.createDataFrame([("a", 1, 1), ("b", 2, 1), ("c", None, 1)], schema), f"{tmp_path}/old", "order_id", 2)
    new = write_aligned(spark.createDataFrame([("a", 2, 1), ("b", 1, 3), ("c", 9, 1)], schema), f"{tmp_path}/new", "order_id", 2)
    # The first two people changed numbers, and number 9 stands for nobody.
    names = [spark.createDataFrame(people, "number long, meant string") for people in ([(1, "ann"), (2, "bob")], [(2, "ann"), (1, "abe")])]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changes = table_changes(old, new, ["order_id"], {"customer_key": tuple(names)})
        assert "hashpartitioning(order_id" not in changes._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in changes.collect()} == {("customer_key", 0, 0, 1, 2), ("items", 0, 0, 1, 2)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
