"""The standard suite of 28 data-quality checks over silver and gold.

Checks 1-13 cover silver, 14-24 the star schema and 25-28 reconcile the
layers.  All are errors except 13 (customer zips without a location) and 28
(payments that do not match goods plus freight), which are warnings.  The
suite reads a mapping of layer-qualified table names to DataFrames, such as
``"silver.orders"``; pass stored layers so that no check rebuilds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.quality import ERROR, WARN, Check, Tables, duplicated_keys, run_checks, unknown_keys
from starwright.plans import audits
from starwright.plans.silver import inside_box


def _unique(table: str, cols: list[str], layer: str) -> Check:
    return Check(
        f"{table}: {', '.join(cols)} is unique",
        layer,
        ERROR,
        violations=lambda t: duplicated_keys(t[table], cols),
    )


def _not_null(table: str, col: str) -> Check:
    return Check(
        f"{table}.{col} is not null", "silver", ERROR, table=table,
        predicate=lambda: F.col(col).isNull(),
    )


def _reference(key: str, dim: str, dim_key: str, name: str) -> Check:
    return Check(
        name,
        "gold",
        ERROR,
        violations=lambda t: unknown_keys(t["gold.fact_sales"], key, t[f"gold.{dim}"], dim_key),
        counted_in="rows",
    )


def standard_suite() -> list[Check]:
    """The 28 checks, in their reporting order."""
    return [
        _unique("silver.orders", ["order_id"], "silver"),
        _unique("silver.order_items", ["order_id", "order_item_id"], "silver"),
        _unique("silver.reviews", ["order_id"], "silver"),
        _unique("silver.products", ["product_id"], "silver"),
        _not_null("silver.orders", "purchased_at"),
        _not_null("silver.products", "category"),
        Check("order_status has an accepted value", "silver", ERROR, table="silver.orders",
              predicate=audits.unaccepted_status_rule),
        Check("item price is positive", "silver", ERROR, table="silver.order_items",
              predicate=lambda: F.col("price") <= 0),
        Check("review score is between 1 and 5", "silver", ERROR, table="silver.reviews",
              predicate=lambda: ~F.col("review_score").between(1, 5)),
        Check("delivery is not before purchase", "silver", ERROR, table="silver.orders",
              predicate=audits.delivered_before_purchase_rule),
        Check("delivered orders have a delivery date", "silver", ERROR, table="silver.orders",
              predicate=audits.delivered_without_date_rule),
        Check("geolocation points are inside Brazil", "silver", ERROR, table="silver.geolocation",
              predicate=lambda: ~inside_box("lat", "lng")),
        Check("customer zip has a known location", "silver", WARN,
              violations=lambda t: audits.zips_without_location(t["silver.customers"], t["silver.geolocation"])),
        _unique("gold.dim_customer", ["customer_key"], "gold"),
        _unique("gold.dim_customer", ["customer_unique_id"], "gold"),
        _unique("gold.dim_product", ["product_key"], "gold"),
        _unique("gold.dim_seller", ["seller_key"], "gold"),
        _unique("gold.dim_date", ["date_key"], "gold"),
        _unique("gold.fact_sales", ["order_id", "order_item_id"], "gold"),
        _unique("gold.fact_orders", ["order_id"], "gold"),
        _reference("customer_key", "dim_customer", "customer_key",
                   "gold.fact_sales.customer_key exists in gold.dim_customer"),
        _reference("seller_key", "dim_seller", "seller_key",
                   "gold.fact_sales.seller_key exists in gold.dim_seller"),
        _reference("product_key", "dim_product", "product_key",
                   "gold.fact_sales.product_key exists in gold.dim_product"),
        _reference("purchase_date_key", "dim_date", "date_key",
                   "fact_sales.purchase_date_key exists in gold.dim_date"),
        Check("every clean order reaches fact_orders", "reconciliation", ERROR,
              violations=lambda t: audits.orders_missing_from_facts(t["silver.orders"], t["gold.fact_orders"])),
        Check("item revenue reconciles silver -> gold", "reconciliation", ERROR,
              violations=lambda t: audits.price_total_reconciliation(t["silver.order_items"], t["gold.fact_sales"])),
        Check("bronze orders = silver orders + quarantined", "reconciliation", ERROR,
              violations=lambda t: audits.order_count_reconciliation(
                  t["bronze.shop_orders"], t["silver.orders"], t["silver.quarantine"])),
        Check("payment total matches items + freight (within 1 BRL)", "reconciliation", WARN,
              violations=lambda t: audits.payment_mismatch_orders(t["gold.fact_orders"])),
    ]


def run_standard_checks(tables: Tables) -> DataFrame:
    """Results of the standard suite: check_no, check, layer, severity,
    failing_rows, passed."""
    return run_checks(tables, standard_suite())
