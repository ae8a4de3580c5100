"""Freight per category and basket sizes on small hand-built facts."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from starwright.plans.insights import basket_size_mix, freight_share_by_category


def test_freight_share_skips_unweighed_lines_only_in_per_kg(spark):
    sales = spark.createDataFrame(
        [
            ("o1", 1, D("80.00"), D("20.00"), "delivered"),
            ("o1", 2, D("50.00"), D("10.00"), "delivered"),  # product without weight
            ("o2", 1, D("100.00"), D("30.00"), "shipped"),  # not delivered: left out
            ("o3", 3, D("10.00"), D("5.00"), "delivered"),  # zero weight
            ("o4", 1, D("40.00"), D("10.00"), None),  # unknown status: left out
        ],
        "order_id string, product_key long, price decimal(10,2), freight_value decimal(10,2), order_status string",
    )
    products = spark.createDataFrame(
        [(1, "toys", 500), (2, "toys", None), (3, "tools", 0)],
        "product_key long, category string, weight_g long",
    )
    rows = {r["category"]: r for r in freight_share_by_category(sales, products).collect()}
    assert set(rows) == {"toys", "tools"}
    toys = rows["toys"]
    assert toys["items"] == 2
    assert toys["revenue"] == D("130.00") and toys["freight"] == D("30.00")
    assert toys["freight_share"] == pytest.approx(30 / 160)
    assert toys["freight_per_kg"] == pytest.approx(20 * 1000 / 500)
    assert rows["tools"]["freight_per_kg"] is None


def test_basket_sizes_count_empty_orders_and_skip_missing_scores(spark):
    orders = spark.createDataFrame(
        [
            ("a", "delivered", 1, D("10.00"), D("2.00"), 5),
            ("b", "delivered", 1, D("30.00"), D("4.00"), None),
            ("c", "invoiced", 0, D("0.00"), D("0.00"), None),
            ("d", "canceled", 3, D("90.00"), D("9.00"), 1),
            ("e", "delivered", 2, D("20.00"), D("6.00"), 3),
        ],
        "order_id string, order_status string, items long, items_value decimal(12,2), "
        "freight_value decimal(12,2), review_score int",
    )
    got = {r["items"]: r for r in basket_size_mix(orders).collect()}
    assert set(got) == {0, 1, 2}
    assert got[1]["orders"] == 2 and got[1]["orders_pct"] == pytest.approx(50.0)
    assert got[1]["avg_items_value"] == pytest.approx(20.0)
    assert got[1]["avg_freight"] == pytest.approx(3.0)
    assert got[1]["avg_review"] == pytest.approx(5.0)
    assert got[0]["avg_review"] is None
    assert sum(r["orders"] for r in got.values()) == 4


def test_seller_curve_counts_each_seller_once_per_month(spark):
    from starwright.plans.insights import seller_retention_curve

    sales = spark.createDataFrame(
        [
            (1, 20170105, "delivered"),
            (1, 20170120, "delivered"),  # same month again: still one active seller
            (1, 20170310, "shipped"),
            (2, 20170201, "delivered"),
            (2, 20170315, "canceled"),  # canceled: not activity
            (3, None, "delivered"),  # no purchase date: left out
        ],
        "seller_key long, purchase_date_key int, order_status string",
    )
    got = {(r["cohort_month"], r["months_since"]): r for r in seller_retention_curve(sales).collect()}
    assert set(got) == {("2017-01", 1), ("2017-01", 2), ("2017-02", 1)}
    assert got[("2017-01", 1)]["active"] == 0
    assert got[("2017-01", 2)]["active"] == 1 and got[("2017-01", 2)]["active_pct"] == pytest.approx(100.0)
    assert got[("2017-02", 1)]["new_sellers"] == 1 and got[("2017-02", 1)]["active"] == 0


def test_review_trend_counts_an_order_once_per_category(spark):
    from starwright.plans.insights import category_review_trend

    sales = spark.createDataFrame(
        [
            ("o1", 1, 20170105, "delivered", 5),
            ("o1", 1, 20170105, "delivered", 5),  # second line of the same product
            ("o1", 2, 20170105, "delivered", 5),  # other product, same category
            ("o2", 1, 20170111, "delivered", 1),
            ("o3", 1, 20170112, "delivered", None),  # no score: left out
            ("o4", 1, 20170113, "canceled", 2),  # canceled: left out
            ("o5", 3, 20170214, "invoiced", 4),
        ],
        "order_id string, product_key long, purchase_date_key int, order_status string, review_score int",
    )
    products = spark.createDataFrame(
        [(1, "toys"), (2, "toys"), (3, "tools")], "product_key long, category string"
    )
    days = spark.createDataFrame(
        [(20170105, "2017-01"), (20170111, "2017-01"), (20170112, "2017-01"),
         (20170113, "2017-01"), (20170214, "2017-02")],
        "date_key int, year_month string",
    )
    got = {(r["year_month"], r["category"]): r for r in category_review_trend(sales, days, products).collect()}
    assert set(got) == {("2017-01", "toys"), ("2017-02", "tools")}
    toys = got[("2017-01", "toys")]
    assert toys["orders"] == 2
    assert toys["avg_review"] == pytest.approx(3.0)
    assert toys["negative_pct"] == pytest.approx(50.0)


def test_late_drivers_count_an_order_once_per_seller_state(spark):
    from starwright.plans.insights import late_delivery_drivers

    orders = spark.createDataFrame(
        [
            ("o1", 1, "delivered", True, 20, 10),
            ("o2", 1, "delivered", False, 5, 10),
            ("o3", 2, "delivered", None, None, 10),  # lateness unknown: left out
            ("o4", 2, "shipped", True, 30, 10),  # not delivered: left out
            ("o5", 2, "delivered", False, 40, 45),
        ],
        "order_id string, customer_key long, order_status string, is_late boolean, "
        "delivery_days int, promised_days int",
    )
    sales = spark.createDataFrame(
        [("o1", 10), ("o1", 11), ("o1", 11), ("o2", 10), ("o3", 10), ("o4", 10), ("o5", 12)],
        "order_id string, seller_key long",
    )
    sellers = spark.createDataFrame([(10, "SP"), (11, "RJ"), (12, "SP")], "seller_key long, state string")
    people = spark.createDataFrame([(1, "MG"), (2, "SP")], "customer_key long, state string")
    got = {
        (r["seller_state"], r["customer_state"], r["promise_band"]): r
        for r in late_delivery_drivers(orders, sales, sellers, people).collect()
    }
    assert set(got) == {("SP", "MG", "2. 8-14 days"), ("RJ", "MG", "2. 8-14 days"), ("SP", "SP", "5. over 30 days")}
    sp_mg = got[("SP", "MG", "2. 8-14 days")]
    assert sp_mg["orders"] == 2 and sp_mg["late_pct"] == pytest.approx(50.0)
    assert got[("RJ", "MG", "2. 8-14 days")]["orders"] == 1
    assert got[("SP", "SP", "5. over 30 days")]["late_pct"] == pytest.approx(0.0)
