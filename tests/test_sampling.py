"""Seeded samples and the referentially consistent sample cut."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starwright.plans import sampling
from starwright.sources.raw import read_raw_table, read_raw_tables


def _ids(df):
    return {r[0] for r in df.collect()}


def test_sample_has_exact_size_and_is_repeatable(spark):
    rows = [(f"o{i:04d}",) for i in range(500)] + [("o0001",), ("o0002",), (None,)]
    df = spark.createDataFrame(rows, "order_id string")
    first = sampling.sample_order_keys(df, n=120, seed=42)
    ids = _ids(first)
    assert first.count() == 120 and len(ids) == 120
    assert ids <= {f"o{i:04d}" for i in range(500)}
    # Another split and row order of the same input give the same set.
    shuffled = df.orderBy(F.rand(3)).repartition(11)
    assert _ids(sampling.sample_order_keys(shuffled, n=120, seed=42)) == ids
    assert _ids(sampling.sample_order_keys(df, n=120, seed=7)) != ids


def test_sample_is_the_smallest_seeded_hashes(spark):
    rows = [(f"k{i}",) for i in range(300)] + [("k5",), (None,)]
    df = spark.createDataFrame(rows, "order_id string").repartition(5)
    got = _ids(sampling.sample_order_keys(df, n=40, seed=9))
    # Brute force: hash every distinct key on the driver-side copy and sort.
    hashed = (
        df.where(F.col("order_id").isNotNull()).distinct()
        .select("order_id", F.xxhash64(F.lit(9), F.col("order_id")).alias("h"))
        .collect()
    )
    expected = {k for k, _ in sorted(((r["order_id"], r["h"]) for r in hashed), key=lambda t: (t[1], t[0]))[:40]}
    assert got == expected


def test_sample_larger_than_input_returns_every_id(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "order_id string")
    assert _ids(sampling.sample_order_keys(df, n=10, seed=1)) == {"a", "b"}


def test_consistent_sample_has_no_orphans(spark, data_root):
    folder = os.path.join(data_root, "odd")
    raw = read_raw_tables(spark, folder)
    sample = sampling.consistent_sample(raw, n=40, seed=42)
    rows = {name: df.collect() for name, df in sample.items()}
    orders = {r["order_id"] for r in rows["shop_orders"]}
    for child in ("order_items", "order_payments", "order_reviews"):
        assert {r["order_id"] for r in rows[child]} <= orders, child
    customers = {r["customer_id"] for r in rows["customers"]}
    assert {r["customer_id"] for r in rows["shop_orders"]} <= customers
    assert {r["product_id"] for r in rows["order_items"]} <= {r["product_id"] for r in rows["products"]}
    assert {r["seller_id"] for r in rows["order_items"]} <= {r["seller_id"] for r in rows["sellers"]}
    per_zip: dict[str, int] = {}
    for r in rows["geolocation"]:
        per_zip[r["geolocation_zip_code_prefix"]] = per_zip.get(r["geolocation_zip_code_prefix"], 0) + 1
    assert max(per_zip.values(), default=0) <= sampling.POINTS_PER_ZIP
    used = {r["customer_zip_code_prefix"] for r in rows["customers"]} | {
        r["seller_zip_code_prefix"] for r in rows["sellers"]
    }
    assert set(per_zip) <= used
    assert len(rows["category_translation"]) == read_raw_table(spark, folder, "category_translation").count()
    problems = _ids(
        sampling.problem_order_keys(raw["shop_orders"], raw["order_payments"], raw["order_reviews"])
    )
    assert problems <= orders
    again = sampling.consistent_sample(read_raw_tables(spark, folder), n=40, seed=42)
    assert sorted(map(tuple, again["shop_orders"].collect()), key=str) == sorted(
        map(tuple, rows["shop_orders"]), key=str
    )
