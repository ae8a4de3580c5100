"""Reports and summaries on small facts, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from starwright.operators import quality, quarantine
from starwright.plans import reports

ORDERS = (
    "order_id string, customer_key long, order_status string, purchased_at timestamp_ntz, delivery_days long, promised_days long,"
    " is_late boolean, review_score long, payment_value decimal(20,2)"
)


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def facts(spark, orders):
    """Made-up orders as (customer, status, purchased, delivery days, promised days, score, paid)."""
    full = [
        (str(i), who, status, day(at), took, promised, None if took is None else took > promised, score, paid and D(paid))
        for i, (who, status, at, took, promised, score, paid) in enumerate(orders)
    ]
    return spark.createDataFrame(full, ORDERS)


def test_reviews_by_lateness(spark):
    # Both sides of every border; undelivered and unrated orders and those without a delivery time don't count.
    found = [(10, 5), (11, 4), (20, 4), (21, 2), (25, 3), (26, 1), (35, 2), (36, 1), (36, 4)]
    orders = [(1, "delivered", "2018-01-01", took, 20, score, "1") for took, score in found]
    orders += [(1, "shipped", "2018-01-01", 30, 20, 1, "1"), (1, "delivered", "2018-01-01", 30, 20, None, "1"), (1, "delivered", "2018-01-01", None, 20, 1, "1")]
    assert rows(reports.delivery_vs_review(facts(spark, orders))) == [
        ("1. 10+ days early", 1, 5.0, 0.0), ("2. on time", 2, 4.0, 0.0), ("3. 1-5 days late", 2, 2.5, 50.0),
        ("4. 6-15 days late", 2, 1.5, 100.0), ("5. 15+ days late", 2, 2.5, 50.0),
    ]


def test_retention_within_six_months(spark):
    bought = {
        1: ["2017-08-31 09:00", "2018-02-28 23:59"],  # the last day that counts: six months after 31 August
        2: ["2017-08-31", "2018-03-01"],  # a day too late
        3: ["2017-08-05 01:00", "2017-08-05 22:00"],  # the same day isn't coming back
        4: ["2016-12-31", "2017-01-02"],  # an earlier cohort than any reported
    }
    orders = [(who, "delivered", at, None, 20, None, "1") for who, times in bought.items() for at in times]
    orders += [(3, "canceled", "2017-09-09", None, 20, None, "1"), (5, None, "2017-09-09", None, 20, None, "1")]
    assert rows(reports.customer_retention(facts(spark, orders))) == [("2017-08", 3, 1, 33.33)]


def test_segments(spark):
    # Ten people; the later the key, the more recent the purchase and the less was paid.
    orders = [(who, "delivered", f"2018-01-{who:02}", None, 20, None, str(110 - 10 * who)) for who in range(1, 11)]
    orders += [(10, "shipped", "2018-01-09", None, 20, None, "5"), (1, "delivered", "2017-01-01", None, 20, None, "1")]
    orders += [(2, "canceled", "2018-01-20 10:00", None, 20, None, "900"), (11, "delivered", "2018-01-11", None, 20, None, None)]
    table = facts(spark, orders)
    scores = {r["customer_key"]: tuple(r)[1:7] for r in reports.rfm_scores(table).collect()}
    # Recency counts from the day after the latest order of any status, the 21st.
    assert len(scores) == 10
    assert scores[10] == (11, 2, D("15.00"), 5, 4, 1) and scores[1] == (20, 2, D("101.00"), 1, 4, 5) and scores[2] == (19, 1, D("90.00"), 1, 1, 5)
    assert rows(reports.rfm_segments(table)) == [
        ("1. Loyal (repeat, recent)", 1, 10.0, 15.0, 2.7, 11.0), ("2. Repeat, lapsing", 1, 10.0, 101.0, 18.2, 20.0),
        ("4. New customers", 3, 30.0, 90.0, 16.2, 13.0), ("5. High spenders at risk", 3, 30.0, 240.0, 43.2, 18.0),
        ("6. Low value, inactive", 2, 20.0, 110.0, 19.8, 16.0),
    ]


def test_delivery_by_state(spark):
    people = spark.createDataFrame([(1, "SP", -23.0, -46.0), (2, "RJ", -22.0, -43.0), (3, None, None, None), (4, "SP", -21.0, -48.0)], "customer_key long, state string, lat double, lng double")
    orders = [(1, "delivered", "2018-01-01", 10, 9, 5, "1"), (4, "delivered", "2018-01-01", 5, 9, None, "1"), (2, "delivered", "2018-01-01", 7, 9, 4, "1"),
              (2, "delivered", "2018-01-01", 8, 9, 3, "1"), (3, "delivered", "2018-01-01", 30, 9, 1, "1"), (2, "canceled", "2018-01-01", 90, 9, 1, "1")]
    # 7.5 days each, so the states' names decide; the third has too few orders.
    assert rows(reports.state_delivery(facts(spark, orders), people, min_orders=2)) == [("RJ", 2, 7.5, 0.0, 3.5), ("SP", 2, 7.5, 50.0, 5.0)]
    # All orders count for the map, whatever their status, but for people without a place.
    assert sorted(rows(reports.state_geo_summary(facts(spark, orders), people))) == [("RJ", -22.0, -43.0, 3, 8 / 3), ("SP", -22.0, -47.0, 2, 5.0)]


def test_revenue_by_seller_decile(spark):
    # Twelve sellers: the first two deciles hold two each.  Sellers 1 and 2 sold as much as each other.
    sales = [(who, "delivered", D(100 if who < 3 else 10)) for who in range(1, 13)] + [(12, "canceled", D(999)), (13, None, D(999))]
    found = rows(reports.seller_concentration(spark.createDataFrame(sales, "seller_key long, order_status string, price decimal(20,2)")))
    assert found[:3] == [(1, 2, 200.0, 66.7, 66.7), (2, 2, 20.0, 6.7, 73.3), (3, 1, 10.0, 3.3, 76.7)]
    assert len(found) == 10 and found[-1] == (10, 1, 10.0, 3.3, 100.0)


def test_quarantine_summary(spark):
    schema = "source_table string, record_id string, reason string, quarantined_at timestamp_ntz"
    ledger = [("orders", "1", "late", None), ("orders", "2", "late", None), ("orders", "3", "lost", None), ("payments", "1", "late", None)]
    found = quarantine.summary(spark.createDataFrame(ledger, schema))
    assert sorted(rows(found)) == [("orders", "late", 2), ("orders", "lost", 1), ("payments", "late", 1)]


def test_rows_with_unknown_keys_are_all_counted(spark):
    fact = spark.createDataFrame([(1,), (2,), (2,), (None,), (None,), (3,)], "k long")
    found = quality.unknown_keys(fact, "k", spark.createDataFrame([(1,), (3,), (None,)], "key long"), "key")
    assert sorted(rows(found), key=str) == [(2, 2), (None, 2)]
    check = quality.Check("k is known", "gold", quality.ERROR, violations=lambda t: found, counted_in="rows")
    assert quality.run_checks({}, [check]).first()["failing_rows"] == 4
