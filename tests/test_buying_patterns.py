"""Addresses, baskets, words and list prices on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from starwright.plans import buying_patterns as bp


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


ORDERS = "order_id string, customer_id string, order_status string, purchased_at timestamp_ntz"


def test_address_periods(spark):
    days = [at(f"2018-01-0{n}") for n in range(1, 6)]
    orders = spark.createDataFrame(
        [(f"o{n}", f"c{n}", "delivered", day) for n, day in enumerate(days, 1)] + [("o9", "gone", "delivered", days[0])], ORDERS
    )
    people = [("c1", "u", "1"), ("c2", "u", "1"), ("c3", "u", None), ("c4", "u", "1"), ("c5", "v", "2")]
    customers = spark.createDataFrame(people, "customer_id string, customer_unique_id string, zip_prefix string")
    assert rows(bp.customer_address_history(orders, customers)) == [
        ("u", 1, "1", days[0], days[2], 2, False),
        ("u", 2, None, days[2], days[3], 1, False),
        ("u", 3, "1", days[3], None, 1, True),
        ("v", 1, "2", days[4], None, 1, True),
    ]


def test_cube_counts_anew_at_each_level(spark):
    sales = spark.createDataFrame(
        [
            ("o1", 1, 1, 20180105, "delivered", D("1.00"), D("0.50")), ("o1", 1, 2, 20180105, "delivered", D("2.00"), D("0.50")),
            ("o2", 1, 1, 20180205, "shipped", D("4.00"), D("0.00")), ("o3", 2, 1, 20180105, "canceled", D("9.00"), D("9.00")),
        ],
        "order_id string, customer_key long, product_key long, purchase_date_key int, order_status string, price decimal(10,2), freight_value decimal(10,2)",
    )
    people = spark.createDataFrame([(1, None), (2, "RJ")], "customer_key long, state string")
    products = spark.createDataFrame([(1, "toys"), (2, "books")], "product_key long, category string")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in bp.sales_cube(sales, people, products).collect()}
    assert found["total", None, None, None] == (2, 1, 3, D("7.00"), D("1.00"))
    assert found["state", None, None, None] == found["total", None, None, None]
    assert found["year_month", "2018-01", None, None] == (1, 1, 2, D("3.00"), D("1.00"))
    assert found["category", None, None, "toys"] == (2, 1, 2, D("5.00"), D("0.50"))
    assert found["year_month+state+category", "2018-02", None, "toys"] == (1, 1, 1, D("4.00"), D("0.00"))
    assert len(found) == 1 + 1 + 2 + 2 + 2 + 3 + 2 + 3
    # Only the sums are copied for every level; ids of orders and customers are not.
    assert bp.sales_cube(sales, people, products)._jdf.queryExecution().optimizedPlan().toString().count("Expand ") == 1


def test_products_bought_together(spark):
    orders = spark.createDataFrame([(o, "c", s, None) for o, s in [("1", "delivered"), ("2", "shipped"), ("3", "created"), ("4", "canceled"), ("5", None)]], ORDERS)
    lines = [("1", "a"), ("1", "b"), ("1", "b"), ("2", "b"), ("2", "a"), ("3", "b"), ("4", "a"), ("4", "c"), ("5", "c")]
    found = rows(bp.product_affinity(spark.createDataFrame(lines, "order_id string, product_id string"), orders))
    assert found == [("a", "b", 2, 2, 3, 1.0, 2 / 3, 1.0)]


def test_words_of_complaints(spark):
    # Messages made up for the test.
    reviews = [(1, "NÃO chegou, não!"), (2, "chegou\r\ntarde 10"), (5, "Chegou bem"), (5, "☺ !"), (1, None)]
    found = {r[0]: tuple(r)[1:] for r in bp.complaint_words(spark.createDataFrame(reviews, "review_score long, review_comment_message string")).collect()}
    assert set(found) == {"nao", "chegou", "tarde", "10", "bem"}
    assert found["chegou"][:2] == (3, 2) and abs(found["chegou"][3] - 1) < 1e-12
    assert found["nao"][:3] == (1, 1, 100.0) and found["bem"] == (1, 0, 0.0, 0.0)
    good = spark.createDataFrame([(5, "bem")], "review_score long, review_comment_message string")
    assert rows(bp.complaint_words(good)) == [("bem", 1, 0, 0.0, None)]


PRICES = "product_id string, valid_from timestamp_ntz, list_price double"


def test_price_in_force_at_purchase(spark):
    times = {"o1": "2018-01-01", "o2": "2018-02-01", "o3": "2018-03-05", "o4": "2017-12-31 23:59"}
    orders = spark.createDataFrame([(o, "c", "delivered", at(t)) for o, t in times.items()], ORDERS)
    lines = [(o, 1, "p", D("11.00")) for o in times] + [("o1", 2, "q", D("3.00"))]
    items = spark.createDataFrame(lines, "order_id string, order_item_id long, product_id string, price decimal(10,2)")
    prices = spark.createDataFrame([("p", at("2018-01-01"), 10.0), ("p", at("2018-02-01"), 22.005), ("p", at("2018-03-01"), None)], PRICES)
    found = {tuple(r)[:2]: tuple(r)[4:6] for r in bp.price_realisation(items, orders, prices).collect()}
    assert found == {
        ("o1", 1): (D("10.00"), "listed"), ("o2", 1): (D("22.01"), "listed"), ("o3", 1): (None, "off list"),
        ("o4", 1): (None, "not yet listed"), ("o1", 2): (None, "never listed"),
    }


def test_catalogue_by_month(spark):
    products = spark.createDataFrame([("p", "toys"), ("q", "toys"), ("r", "books")], "product_id string, category string")
    prices = [
        ("p", at("2018-01-10"), 10.0), ("p", at("2018-02-10"), None), ("p", at("2018-04-01"), 20.0),
        ("q", at("2018-02-01"), 4.0), ("q", at("2018-02-20"), 6.0), ("r", at("2018-04-30"), 1.0), ("x", at("2019-01-01"), 1.0),
    ]
    found = rows(bp.catalogue_growth(products, spark.createDataFrame(prices, PRICES)))
    assert [r for r in found if r[1] == "toys"] == [
        ("2018-01", "toys", 1, 1, 1, 10.0), ("2018-02", "toys", 1, 1, 0, 6.0),
        ("2018-03", "toys", 0, 1, 0, 6.0), ("2018-04", "toys", 0, 2, 1, 13.0),
    ]
    assert [r for r in found if r[1] == "books"][-2:] == [("2018-03", "books", 0, 0, 0, None), ("2018-04", "books", 1, 1, 1, 1.0)]
