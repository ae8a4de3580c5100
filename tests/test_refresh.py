"""Refreshing the stored warehouse by deliveries, and what is published after runs that fail or repeat."""

from __future__ import annotations

import datetime as dt

import pytest

from starwright.plans import refresh, warehouse
from starwright.sources import runs
from starwright.sources.raw import read_raw_tables
from starwright.sources.schemas import RAW_SCHEMAS


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def delivery(spark, orders, people, reviews=(), lost_payments=()):
    """Raw tables of made-up orders (id, status, purchased, delivered), each with one line and one payment."""
    raw = {
        "shop_orders": [(o, f"c-{o}", status, day(bought), None, None, got and day(got), day("2018-07-30")) for o, status, bought, got in orders],
        "customers": [(f"c-{o}", person, "01000", "x", "SP") for o, person in people.items()],
        "order_items": [(o, 1, "p", "s", day("2018-07-01"), 10.0, 1.0) for o, *_ in orders],
        "order_payments": [(o, 1, "not_defined" if o in lost_payments else "boleto", 1, 11.0) for o, *_ in orders],
        "order_reviews": [(f"r-{o}", o, score, None, None, day("2018-07-09"), day("2018-07-10")) for o, score in reviews],
    }
    return {name: spark.createDataFrame(rows, RAW_SCHEMAS[name]) for name, rows in raw.items()}


def test_deliveries_replace_orders_and_keep_customer_keys(spark):
    root = runs.scratch_root(spark, "refresh-test")
    first = delivery(
        spark, [("a", "shipped", "2018-06-02", None), ("b", "delivered", "2018-05-02", "2018-05-09"), ("d", "shipped", "2018-06-05", None)],
        {"a": "zoe", "b": "bob", "d": "eve"}, [("b", 4)],
    )
    # "a" arrived, "c" is new and by someone new, and "d" is said to be delivered without a time, so it goes to quarantine.
    second = delivery(
        spark, [("a", "delivered", "2018-06-02", "2018-06-20"), ("c", "shipped", "2018-07-03", None), ("d", "delivered", "2018-06-05", None)],
        {"a": "zoe", "c": "amy", "d": "eve"}, [("a", 5)], lost_payments=("c",),
    )

    def facts(store):
        rows = refresh.order_facts(store).collect()
        return {r["order_id"]: (r["customer_key"], r["order_status"], r["items"], r["payment_value"] and int(r["payment_value"]), r["review_score"], r["delivery"]) for r in rows}

    before = refresh.merge_delivery(spark, root, first)
    assert facts(before) == {"a": (3, "shipped", 1, 11, None, 1), "b": (1, "delivered", 1, 11, 4, 1), "d": (2, "shipped", 1, 11, None, 1)}
    after = refresh.merge_delivery(spark, root, second)
    merged = {"a": (3, "delivered", 1, 11, 5, 2), "b": (1, "delivered", 1, 11, 4, 1), "c": (4, "shipped", 1, None, None, 2)}
    assert facts(after) == merged
    ledger = {r["order_id"] for r in after.table("quarantine").collect()}
    assert ledger == {"c", "d"}
    # May holds no changed order, so its files are those of the first delivery.
    assert {p for p in after.parts if p[1] == "2018-05"} == {p for p in before.parts if p[1] == "2018-05"}
    # The same delivery again changes nothing, nor do the same orders in a delivery with one more customer.
    assert refresh.merge_delivery(spark, root, second).parts == after.parts
    more = second | {"customers": second["customers"].unionByName(spark.createDataFrame([("c-x", "zoe", "01000", "x", "SP")], RAW_SCHEMAS["customers"]))}
    again = refresh.merge_delivery(spark, root, more)
    assert {o: f[:-1] for o, f in facts(again).items()} == {o: f[:-1] for o, f in merged.items()}
    for name in ("orders", "order_items", "payments", "reviews", "quarantine", "customer_keys"):
        assert again.table(name).count() == after.table(name).count(), name
    assert facts(refresh.Store.current(spark, root)) == facts(again)


def test_blocked_runs_leave_the_publication_alone(spark, data_root):
    root, raw = runs.scratch_root(spark, "publication-test"), read_raw_tables(spark, f"{data_root}/sf0.001")
    assert warehouse.current_publication(spark, root).count() == 0
    seen = []
    for number in (1, 2, 3):
        run = warehouse.Run(spark, root, dt.datetime(2019, 1, number))
        bronze = warehouse.load_bronze(run, raw)
        silver = warehouse.build_silver(run, bronze)
        gold = warehouse.build_gold(run, silver)
        if number == 2:  # made up: one order is there twice
            gold["fact_orders"] = gold["fact_orders"].unionByName(gold["fact_orders"].limit(1))
            with pytest.raises(warehouse.QualityGateError):
                warehouse.publish_if_sound(run, bronze, silver, gold)
        else:
            warehouse.publish_if_sound(run, bronze, silver, gold)
        seen.append({r["name"]: tuple(r) for r in warehouse.current_publication(spark, root).collect()})
    first, blocked, third = seen
    assert first == blocked and len(first) == 14
    assert {r[2] for r in first.values()} == {dt.datetime(2019, 1, 1)} and {r[2] for r in third.values()} == {dt.datetime(2019, 1, 3)}
    assert {name: r[3] for name, r in first.items()} == {name: r[3] for name, r in third.items()}
