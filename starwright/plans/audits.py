"""Violation listings behind the standard checks, plus data audits.

Each function returns the offending rows themselves, so an operator can see
what a failed check counted.  The standard suite counts exactly these
DataFrames, so a listing and its check never disagree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.functions.text import normalise_place, trim_spaces
from starwright.operators import quality as dq
from starwright.plans.silver import CATEGORY_OVERRIDES, UNKNOWN_CATEGORY, inside_box, surviving_orders

# The eight accepted order statuses.
ACCEPTED_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)


# ---- silver row checks ------------------------------------------------------------------


def duplicate_order_keys(orders: DataFrame) -> DataFrame:
    """Order ids occurring on more than one clean order row, with their count."""
    return dq.duplicated_keys(orders, ["order_id"])


def orders_missing_purchase_time(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("purchased_at").isNull()).select("order_id", "order_status")


def unaccepted_status_rule():
    return ~F.col("order_status").isin(*ACCEPTED_STATUSES)


def unaccepted_statuses(orders: DataFrame) -> DataFrame:
    return orders.where(unaccepted_status_rule()).select("order_id", "order_status")


def delivered_before_purchase_rule():
    return F.col("delivered_at") < F.col("purchased_at")


def delivered_before_purchase(orders: DataFrame) -> DataFrame:
    return orders.where(delivered_before_purchase_rule()).select(
        "order_id", "purchased_at", "delivered_at"
    )


def delivered_without_date_rule():
    return (F.col("order_status") == "delivered") & F.col("delivered_at").isNull()


def delivered_without_date(raw_orders: DataFrame) -> DataFrame:
    """Clean orders marked delivered that lack a delivery time, with the raw
    status spelling that escaped the exact quarantine rule."""
    kept = surviving_orders(raw_orders)
    status = F.lower(trim_spaces("order_status"))
    return kept.where(
        (status == "delivered") & F.col("order_delivered_customer_date").isNull()
    ).select("order_id", F.col("order_status").alias("raw_status"))


def out_of_box_points(points: DataFrame) -> DataFrame:
    """Raw location points outside the accepted box (repeats kept)."""
    outside = ~inside_box("geolocation_lat", "geolocation_lng")
    return points.where(outside).select(
        F.col("geolocation_zip_code_prefix").alias("zip_prefix"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    )


def zips_without_location(customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Distinct customer zips with no centre point and how many customer rows use each."""
    missing = dq.missing_from(customers, centroids.select("zip_prefix"), "zip_prefix")
    return missing.groupBy("zip_prefix").agg(F.count(F.lit(1)).alias("customers"))


def seller_zips_without_location(sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    missing = dq.missing_from(sellers, centroids.select("zip_prefix"), "zip_prefix")
    return missing.groupBy("zip_prefix").agg(F.count(F.lit(1)).alias("sellers"))


# ---- gold and reconciliation ------------------------------------------------------------

# Fact key, dimension table and dimension column of each sales-fact reference.
SALES_REFERENCES = (
    ("customer_key", "dim_customer", "customer_key"),
    ("seller_key", "dim_seller", "seller_key"),
    ("product_key", "dim_product", "product_key"),
    ("purchase_date_key", "dim_date", "date_key"),
)


def orphan_keys(sales: DataFrame, key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    return dq.orphans(sales, key, dim, dim_key).select(
        "order_id",
        "order_item_id",
        F.lit(key).alias("key_name"),
        F.col(key).cast("bigint").alias("key_value"),
    )


def orphan_fact_keys(sales: DataFrame, gold: dict[str, DataFrame]) -> DataFrame:
    """One row per sales-fact row and key kind whose key is NULL or unknown."""
    parts = [orphan_keys(sales, key, gold[dim], dim_key) for key, dim, dim_key in SALES_REFERENCES]
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out


def orders_missing_from_facts(orders: DataFrame, fact: DataFrame) -> DataFrame:
    return dq.missing_from(orders, fact.select("order_id"), "order_id").select(
        "order_id", "customer_id"
    )


def price_total_reconciliation(items: DataFrame, sales: DataFrame) -> DataFrame:
    return dq.sums_differ(items, sales, "price", ("silver_total", "gold_total"))


def order_count_reconciliation(
    raw_orders: DataFrame, orders: DataFrame, ledger: DataFrame
) -> DataFrame:
    """One row with the three counts when raw != clean + quarantined orders."""
    b = raw_orders.agg(F.count(F.lit(1)).alias("bronze_orders"))
    s = orders.agg(F.count(F.lit(1)).alias("silver_orders"))
    q = ledger.where(F.col("source_table") == "orders").agg(
        F.count(F.lit(1)).alias("quarantined_orders")
    )
    return (
        b.crossJoin(s)
        .crossJoin(q)
        .where(F.col("bronze_orders") != F.col("silver_orders") + F.col("quarantined_orders"))
    )


def payment_mismatch_orders(fact: DataFrame) -> DataFrame:
    """Orders whose amount paid differs from goods plus freight by more than 1.00."""
    expected = F.col("items_value") + F.col("freight_value")
    scope = (F.col("items") > 0) & F.col("payment_value").isNotNull()
    bad = dq.within_tolerance_violations(fact, F.col("payment_value"), expected, "1.00", scope)
    return bad.select(
        "order_id",
        "payment_value",
        "items_value",
        "freight_value",
        (F.col("payment_value") - F.col("items_value") - F.col("freight_value")).alias("difference"),
    )


# ---- raw-data audits --------------------------------------------------------------------


def duplicate_review_ids(reviews: DataFrame) -> DataFrame:
    """Review ids on two or more raw review rows, and on how many orders."""
    return (
        reviews.groupBy("review_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("order_id").alias("orders"),
        )
        .where(F.col("rows") >= 2)
    )


def untranslated_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Raw categories with neither a translation nor an override, by product count."""
    named = products.where(
        F.col("product_category_name").isNotNull()
        & ~F.col("product_category_name").isin(*CATEGORY_OVERRIDES)
    )
    keys = translation.select("product_category_name").distinct()
    return (
        named.join(keys, "product_category_name", "left_anti")
        .groupBy(F.col("product_category_name").alias("category"))
        .agg(F.count(F.lit(1)).alias("products"))
    )


def city_spelling_variants(raw_customers: DataFrame) -> DataFrame:
    """Distinct raw city spellings behind each normalised (city, state).

    The clean customer row is a row-wise projection of the raw row, so each
    raw row is paired with its clean values without a join.
    """
    paired = raw_customers.select(
        "customer_city",
        normalise_place("customer_city").alias("city"),
        F.upper(F.col("customer_state")).alias("state"),
    )
    return paired.groupBy("city", "state").agg(
        F.count_distinct("customer_city").alias("spellings"),
        F.count(F.lit(1)).alias("customers"),
    )


def duplicate_location_points(points: DataFrame) -> DataFrame:
    """Per raw zip: points, distinct (lat, lng) pairs and exact repeated rows."""
    whole = points.groupBy(*points.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_zip_rows = whole.groupBy("geolocation_zip_code_prefix").agg(
        F.sum("__copies").alias("points"),
        F.count(F.lit(1)).alias("__distinct_rows"),
    )
    pairs = (
        points.select("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")
        .distinct()
        .groupBy("geolocation_zip_code_prefix")
        .agg(F.count(F.lit(1)).alias("distinct_points"))
    )
    return per_zip_rows.join(pairs, "geolocation_zip_code_prefix", "inner").select(
        F.col("geolocation_zip_code_prefix").alias("zip_prefix"),
        F.col("points").cast("bigint").alias("points"),
        "distinct_points",
        (F.col("points") - F.col("__distinct_rows")).cast("bigint").alias("repeated"),
    )


def multi_review_orders(raw_reviews: DataFrame, kept_reviews: DataFrame) -> DataFrame:
    """Orders with several raw reviews and the review the cleaning keeps."""
    multi = (
        raw_reviews.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("review_score").alias("scores"),
        )
        .where(F.col("reviews") >= 2)
    )
    kept = kept_reviews.select("order_id", F.col("review_id").alias("kept_review_id"))
    return multi.join(kept, "order_id", "left")


def customer_zip_changes(customers: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """People whose customer rows carry two or more distinct zips."""
    people = (
        customers.groupBy("customer_unique_id")
        .agg(
            F.count_distinct("zip_prefix").alias("zips"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("zips") >= 2)
    )
    kept = customer_dim.select("customer_unique_id", F.col("zip_prefix").alias("kept_zip"))
    return people.join(kept, "customer_unique_id", "left")


def product_catalog_gaps(products: DataFrame) -> DataFrame:
    """Four issue counts over the clean products, zero counts included."""
    counts = products.agg(
        F.count_if(F.col("category") == UNKNOWN_CATEGORY).alias("unknown_category"),
        F.count_if(F.col("weight_g").isNull()).alias("no_weight"),
        F.count_if(F.col("weight_g") == 0).alias("zero_weight"),
        F.count_if(F.col("volume_cm3").isNull()).alias("no_volume"),
    )
    return counts.selectExpr(
        "stack(4, 'unknown_category', unknown_category, 'no_weight', no_weight, "
        "'zero_weight', zero_weight, 'no_volume', no_volume) as (issue, products)"
    )


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, distinct values and total text length of every column.

    Each table is read once; other columns than text have no length.
    """

    def profile(name: str, df: DataFrame) -> DataFrame:
        cells = []
        for field in df.schema.fields:
            value, is_text = F.col(f"`{field.name}`"), isinstance(field.dataType, T.StringType)
            characters = F.coalesce(F.sum(F.char_length(value)), F.lit(0)) if is_text else F.lit(None).cast("bigint")
            cells.append(
                F.struct(
                    F.lit(field.name).alias("column"),
                    F.count_if(value.isNull()).alias("nulls"),
                    F.count_distinct(value).alias("distinct_values"),
                    characters.alias("characters"),
                )
            )
        totals = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*cells).alias("cells"))
        return totals.select(F.lit(name).alias("table"), "rows", F.inline("cells")).select(
            "table", "column", "rows", "nulls", "distinct_values", "characters"
        )

    return reduce(DataFrame.unionByName, [profile(name, df) for name, df in tables.items()])
