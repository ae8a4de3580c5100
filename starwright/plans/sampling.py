"""Cut a small, referentially consistent raw sample for tests and demos.

The chosen orders are a seeded random sample plus every order that
exercises a quarantine or review rule.  The sample keeps those orders with
their lines, payments and reviews, the customers, products and sellers they
name, the whole category lookup and at most five location points per zip in
use.  Output is raw rows, unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.subset import first_n_per_group, hash_sample_keys, keep_referenced
from starwright.plans.silver import UNKNOWN_PAYMENT_TYPE

# Default sample size and seed.
SAMPLE_ORDERS = 3000
SAMPLE_SEED = 42
# How many multi-review orders always join the sample, and points kept per zip.
MULTI_REVIEW_ORDERS = 20
POINTS_PER_ZIP = 5


def sample_order_keys(orders: DataFrame, n: int = SAMPLE_ORDERS, seed: int = SAMPLE_SEED) -> DataFrame:
    return hash_sample_keys(orders, "order_id", n, seed)


def problem_order_keys(orders: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders that exercise the quarantine and review rules."""
    undelivered = orders.where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull()
    ).select("order_id")
    unknown_paid = payments.where(F.col("payment_type") == UNKNOWN_PAYMENT_TYPE).select("order_id")
    multi = (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("order_id")
        .orderBy("order_id")
        .limit(MULTI_REVIEW_ORDERS)
    )
    return (
        undelivered.unionByName(unknown_paid)
        .unionByName(multi)
        .where(F.col("order_id").isNotNull())
        .distinct()
    )


def chosen_orders(raw: dict[str, DataFrame], n: int = SAMPLE_ORDERS, seed: int = SAMPLE_SEED) -> DataFrame:
    sampled = sample_order_keys(raw["shop_orders"], n, seed)
    problems = problem_order_keys(raw["shop_orders"], raw["order_payments"], raw["order_reviews"])
    return sampled.unionByName(problems).distinct()


def related_subset(raw: dict[str, DataFrame], keys: DataFrame) -> dict[str, DataFrame]:
    """Raw rows of the chosen orders and everything they name (no geolocation)."""
    orders = keep_referenced(raw["shop_orders"], "order_id", keys)
    items = keep_referenced(raw["order_items"], "order_id", keys)
    return {
        "shop_orders": orders,
        "order_items": items,
        "order_payments": keep_referenced(raw["order_payments"], "order_id", keys),
        "order_reviews": keep_referenced(raw["order_reviews"], "order_id", keys),
        "customers": keep_referenced(raw["customers"], "customer_id", orders),
        "products": keep_referenced(raw["products"], "product_id", items),
        "sellers": keep_referenced(raw["sellers"], "seller_id", items),
        "category_translation": raw["category_translation"],
    }


def capped_zip_points(geolocation: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """At most five raw points for each zip used by the given customers or
    sellers, the first by lat, lng, city and state (NULLs last)."""
    zips = customers.select(F.col("customer_zip_code_prefix").alias("zip")).unionByName(
        sellers.select(F.col("seller_zip_code_prefix").alias("zip"))
    ).distinct()
    used = keep_referenced(geolocation, "geolocation_zip_code_prefix", zips, "zip")
    order = [
        F.col(c).asc_nulls_last()
        for c in ("geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state")
    ]
    return first_n_per_group(used, "geolocation_zip_code_prefix", order, POINTS_PER_ZIP)


def consistent_sample(
    raw: dict[str, DataFrame], n: int = SAMPLE_ORDERS, seed: int = SAMPLE_SEED
) -> dict[str, DataFrame]:
    """All nine sample tables for the chosen orders."""
    # Every table is cut by these keys, so they are worked out once.
    subset = related_subset(raw, chosen_orders(raw, n, seed).checkpoint())
    subset["geolocation"] = capped_zip_points(
        raw["geolocation"], subset["customers"], subset["sellers"]
    )
    return subset
