"""Quarantine rules against a row-by-row reading of the raw tables."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from starwright.plans import silver
from starwright.sources.raw import read_raw_table

RUN_TIME = dt.datetime(2024, 5, 6, 7, 8, 9)
ORDER_COLS = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
    "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
    "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
)
PAYMENT_COLS = (
    "order_id string, payment_sequential int, payment_type string, payment_installments int, "
    "payment_value double"
)


def _order(oid, status, delivered):
    t = dt.datetime(2018, 1, 1, 10, 0)
    return (oid, "c1", status, t, t, t, delivered, t)


def test_only_exact_delivered_without_date_is_quarantined(spark):
    t = dt.datetime(2018, 1, 5)
    rows = [
        _order("a", "delivered", None),
        _order("a", "delivered", None),  # a repeated raw row gives two entries
        _order("b", "Delivered", None),
        _order("c", "delivered ", None),
        _order("d", None, None),
        _order("e", "delivered", t),
        _order("f", "shipped", None),
        _order(None, "delivered", None),
    ]
    df = spark.createDataFrame(rows, ORDER_COLS)
    got = silver.quarantine_orders(df, RUN_TIME).collect()
    assert sorted((r["record_id"] or "") for r in got) == ["", "a", "a"]
    assert {(r["source_table"], r["reason"], r["quarantined_at"]) for r in got} == {
        ("orders", silver.UNDELIVERED_REASON, RUN_TIME)
    }
    kept = {r["order_id"] for r in silver.clean_orders(df).collect()}
    assert kept == {"b", "c", "d", "e", "f", None}


def test_unknown_payments_are_quarantined_whatever_their_order(spark):
    rows = [
        ("o1", 1, "not_defined", 1, 10.0),
        ("o1", 12, "not_defined", 1, 10.0),
        ("o2", 1, "credit_card", 3, 5.0),
        ("o3", 1, None, 1, 5.0),
        ("o4", None, "not_defined", 1, 5.0),
        ("o5", 2, "NOT_DEFINED", 1, 5.0),
    ]
    df = spark.createDataFrame(rows, PAYMENT_COLS)
    got = silver.quarantine_payments(df, RUN_TIME).collect()
    assert sorted((r["record_id"] or "") for r in got) == ["", "o1#1", "o1#12"]
    assert {r["source_table"] for r in got} == {"order_payments"}


def test_ledger_matches_raw_rows(spark, data_root):
    """The ledger of the odd tables equals a plain scan of their rows."""
    folder = os.path.join(data_root, "odd")
    orders = pq.read_table(os.path.join(folder, "shop_orders.parquet")).to_pylist()
    payments = pq.read_table(os.path.join(folder, "order_payments.parquet")).to_pylist()
    expected = [
        ("orders", o["order_id"])
        for o in orders
        if o["order_status"] == "delivered" and o["order_delivered_customer_date"] is None
    ] + [
        (
            "order_payments",
            None
            if p["order_id"] is None or p["payment_sequential"] is None
            else f"{p['order_id']}#{p['payment_sequential']}",
        )
        for p in payments
        if p["payment_type"] == "not_defined"
    ]
    ledger = silver.quarantine_ledger(
        read_raw_table(spark, folder, "shop_orders"),
        read_raw_table(spark, folder, "order_payments"),
        RUN_TIME,
    )
    assert ledger.columns == ["source_table", "record_id", "reason", "quarantined_at"]
    got = [(r["source_table"], r["record_id"]) for r in ledger.collect()]

    def key(entry):
        return entry[0], entry[1] is not None, entry[1] or ""

    assert sorted(got, key=key) == sorted(expected, key=key)
