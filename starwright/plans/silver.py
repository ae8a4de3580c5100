"""Silver layer: typed, cleaned and de-duplicated tables plus the quarantine ledger.

Order of work: quarantine rules are evaluated on the raw rows first; orders
are cleaned by removing quarantined ids; lines, payments and reviews keep
only rows of clean orders.  Rows dropped because their order is gone,
NULL-typed payments, superseded reviews and out-of-box location points are
removed without a ledger entry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.dates import day_diff
from starwright.functions.text import normalise_place, trim_spaces
from starwright.operators import quarantine as q
from starwright.operators.ranking import group_medians

# Reasons written to the ledger.
UNDELIVERED_REASON = "status delivered but no delivery date"
UNKNOWN_PAYMENT_REASON = "unknown payment type (not_defined)"
# Payment type that marks an unknown payment method.
UNKNOWN_PAYMENT_TYPE = "not_defined"
# Categories without a translation that keep a fixed English name.
CATEGORY_OVERRIDES = {
    "pc_gamer": "pc_gamer",
    "portateis_cozinha_e_preparadores_de_alimentos": "portable_kitchen_food_preparers",
}
# Fallback category for products whose category is missing or unknown.
UNKNOWN_CATEGORY = "unknown"
# Accepted location box: latitude and longitude bounds, inclusive.
LAT_RANGE = (-34.0, 6.0)
LNG_RANGE = (-74.0, -34.0)


def _undelivered_rule():
    # The raw status must equal 'delivered' exactly; other spellings escape.
    return (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull()


def quarantine_orders(orders: DataFrame, at: dt.datetime) -> DataFrame:
    """Ledger entries for raw orders marked 'delivered' without a delivery time."""
    return q.ledger_entries(
        orders, _undelivered_rule(), "orders", F.col("order_id"), UNDELIVERED_REASON, at
    )


def quarantine_payments(payments: DataFrame, at: dt.datetime) -> DataFrame:
    """Ledger entries for raw payments of the unknown type, whatever their order."""
    record_id = F.concat(F.col("order_id"), F.lit("#"), F.col("payment_sequential").cast("string"))
    return q.ledger_entries(
        payments,
        F.col("payment_type") == UNKNOWN_PAYMENT_TYPE,
        "order_payments",
        record_id,
        UNKNOWN_PAYMENT_REASON,
        at,
    )


def quarantine_ledger(orders: DataFrame, payments: DataFrame, at: dt.datetime) -> DataFrame:
    """All ledger entries of one run."""
    return q.ledger(quarantine_orders(orders, at), quarantine_payments(payments, at))


def rejected_orders(ledger: DataFrame) -> DataFrame:
    """The order ids in a ledger."""
    return ledger.where(F.col("source_table") == "orders").select(F.col("record_id").alias("order_id"))


def surviving_orders(orders: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Raw order rows whose id is not quarantined, with their raw columns.

    Pass ``rejected`` if the ids of quarantined orders are stored already:
    Spark then knows how few they are, and need not shuffle the orders.

    Every row whose id belongs to a quarantined row is removed, so a good
    duplicate of a rejected order goes too; rows with a NULL id stay.  The
    rejected ids are de-duplicated map-side before they are shuffled, and the
    orders are removed with an anti join, so an id repeated on a large share
    of the rows never gathers them into one task (adaptive execution splits
    such a partition, or broadcasts the id set when it is small).
    """
    if rejected is None:
        rejected = orders.where(_undelivered_rule()).select("order_id").distinct()
    return orders.join(rejected, "order_id", "left_anti").select(*orders.columns)


def clean_orders(orders: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Silver orders: quarantined ids removed, status trimmed and lower-cased,
    timestamps renamed, delivery and promise durations in calendar days and
    lateness by calendar date (NULL when either date is missing)."""
    kept = surviving_orders(orders, rejected)
    purchased = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    return kept.select(
        "order_id",
        "customer_id",
        F.lower(trim_spaces("order_status")).alias("order_status"),
        purchased.alias("purchased_at"),
        F.col("order_approved_at").alias("approved_at"),
        F.col("order_delivered_carrier_date").alias("shipped_at"),
        delivered.alias("delivered_at"),
        estimated.alias("estimated_delivery_at"),
        day_diff(purchased, delivered).alias("delivery_days"),
        day_diff(purchased, estimated).alias("promised_days"),
        (F.to_date(delivered) > F.to_date(estimated)).alias("is_late"),
    )


def _of_clean_orders(df: DataFrame, silver_orders: DataFrame) -> DataFrame:
    ids = silver_orders.select("order_id").where(F.col("order_id").isNotNull())
    return df.join(ids, "order_id", "left_semi")


def clean_order_items(items: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Silver order lines of clean orders, with money as decimal(10,2)."""
    return _of_clean_orders(items, silver_orders).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        F.col("shipping_limit_date").alias("shipping_limit_at"),
        F.col("price").cast("decimal(10,2)").alias("price"),
        F.col("freight_value").cast("decimal(10,2)").alias("freight_value"),
    )


def clean_payments(payments: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Silver payments of clean orders with a known type."""
    known = payments.where(
        F.col("payment_type").isNotNull() & (F.col("payment_type") != UNKNOWN_PAYMENT_TYPE)
    )
    return _of_clean_orders(known, silver_orders).select(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        F.col("payment_value").cast("decimal(10,2)").alias("payment_value"),
    )


def latest_review(reviews: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """One review per clean order: the one answered last (NULL answer times
    last), ties to the smallest review_id.  Spark plans the top-1 per order
    with a partial group limit before the shuffle."""
    latest_first = Window.partitionBy("order_id").orderBy(
        F.col("review_answer_timestamp").desc_nulls_last(), F.col("review_id").asc_nulls_last()
    )
    ranked = _of_clean_orders(reviews, silver_orders).withColumn(
        "__rn", F.row_number().over(latest_first)
    )
    return ranked.where(F.col("__rn") == 1).select(
        "order_id",
        "review_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        F.col("review_creation_date").alias("reviewed_at"),
        F.col("review_answer_timestamp").alias("answered_at"),
    )


def category_overrides(name_col: str = "product_category_name"):
    """English name for the untranslated categories that have a fixed one."""
    expr = None
    for raw, english in CATEGORY_OVERRIDES.items():
        cond = F.col(name_col) == raw
        expr = F.when(cond, english) if expr is None else expr.when(cond, english)
    return expr


def clean_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Silver products with an English category, fixed names and volume.

    The translation is the lookup of product categories.  Its size is not
    forced: the planner broadcasts it when its measured size is under the
    broadcast threshold (a few dozen rows in practice) and shuffles both
    sides otherwise, so a larger lookup can never overload the executors.
    """
    lookup = translation.select(
        F.col("product_category_name").alias("__raw_category"),
        F.col("product_category_name_english").alias("__english"),
    )
    joined = products.join(
        lookup, products["product_category_name"] == lookup["__raw_category"], "left"
    )
    return joined.select(
        "product_id",
        F.coalesce(F.col("__english"), category_overrides(), F.lit(UNKNOWN_CATEGORY)).alias(
            "category"
        ),
        F.col("product_name_lenght").alias("name_length"),
        F.col("product_description_lenght").alias("description_length"),
        F.col("product_photos_qty").alias("photos_qty"),
        F.col("product_weight_g").alias("weight_g"),
        (
            F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
        ).alias("volume_cm3"),
    )


def inside_box(lat: str, lng: str):
    """True when the point lies in the accepted box (bounds included)."""
    return F.col(lat).between(*LAT_RANGE) & F.col(lng).between(*LNG_RANGE)


def zip_centroids(points: DataFrame) -> DataFrame:
    """One centre point per zip prefix: the exact median latitude and
    longitude of its points inside the box, each taken independently.

    One zip can hold a large share of all points, so the medians use the
    distributed ranking in ``group_medians`` rather than collecting a zip's
    values in one task.  Its steps are about a kilometre wide here.
    """
    return group_medians(points_in_box(points), ["zip_prefix"], ["lat", "lng"])


def points_in_box(points: DataFrame) -> DataFrame:
    """The points that count for a zip's centre; their zips are those that have one."""
    return points.where(inside_box("geolocation_lat", "geolocation_lng")).select(
        F.col("geolocation_zip_code_prefix").alias("zip_prefix"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Silver customers: normalised city, upper-cased (untrimmed) state."""
    return customers.select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_prefix"),
        normalise_place("customer_city").alias("city"),
        F.upper(F.col("customer_state")).alias("state"),
    )


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Silver sellers with the same normalisation as customers."""
    return sellers.select(
        "seller_id",
        F.col("seller_zip_code_prefix").alias("zip_prefix"),
        normalise_place("seller_city").alias("city"),
        F.upper(F.col("seller_state")).alias("state"),
    )


# Silver table names, in build order, with the raw tables each one reads.
SILVER_TABLES = (
    "orders",
    "order_items",
    "payments",
    "reviews",
    "products",
    "geolocation",
    "customers",
    "sellers",
)


def silver_tables(raw: dict[str, DataFrame], orders: DataFrame | None = None) -> dict[str, DataFrame]:
    """The eight silver tables from raw (or bronze) tables, lazily.

    Pass ``orders`` if the clean orders are stored already.

    ``clean_orders`` applies the quarantine rule of ``quarantine_orders``
    per order id, so the silver orders and the ledger always agree.
    """
    orders = clean_orders(raw["shop_orders"]) if orders is None else orders
    return {
        "orders": orders,
        "order_items": clean_order_items(raw["order_items"], orders),
        "payments": clean_payments(raw["order_payments"], orders),
        "reviews": latest_review(raw["order_reviews"], orders),
        "products": clean_products(raw["products"], raw["category_translation"]),
        "geolocation": zip_centroids(raw["geolocation"]),
        "customers": clean_customers(raw["customers"]),
        "sellers": clean_sellers(raw["sellers"]),
    }
