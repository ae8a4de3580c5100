"""Gold layer: the star schema.

Four dimensions (customer, seller, product, date) and two facts (sales
lines and orders).  The order measures are built once and feed both facts.
Surrogate keys are gap-free 1..N in natural-key order, computed with the
distributed ranking operator, never with a single-task window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import date_key, weekday_sunday_zero, year_month
from starwright.operators.ranking import surrogate_key

# Default calendar of the date dimension, both ends included.
CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2018, 12, 31)


def _first_present(value: str, order_key: str):
    """Value on the row with the smallest ``order_key`` among rows where the
    value is present (NULL when none is)."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order_key)))


def people(customers: DataFrame) -> DataFrame:
    """One row per person (customer_unique_id).  Zip, city and state are each,
    independently, the first non-NULL value in customer_id order."""
    return customers.groupBy("customer_unique_id").agg(
        _first_present("zip_prefix", "customer_id").alias("zip_prefix"),
        _first_present("city", "customer_id").alias("city"),
        _first_present("state", "customer_id").alias("state"),
    )


def customer_keys(customers: DataFrame) -> DataFrame:
    """The surrogate key of every person, without the other attributes."""
    return surrogate_key(customers.select("customer_unique_id").distinct(), ["customer_unique_id"], "customer_key")


def seller_keys(sellers: DataFrame) -> DataFrame:
    return surrogate_key(sellers.select("seller_id"), ["seller_id"], "seller_key")


def dim_customer(customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """People with a surrogate key; coordinates come from the chosen zip's centre point."""
    keyed = surrogate_key(people(customers), ["customer_unique_id"], "customer_key")
    return keyed.join(centroids, "zip_prefix", "left").select(
        "customer_key", "customer_unique_id", "zip_prefix", "city", "state", "lat", "lng"
    )


def dim_seller(sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Sellers with a surrogate key in seller_id order and optional coordinates."""
    keyed = surrogate_key(sellers, ["seller_id"], "seller_key")
    return keyed.join(centroids, "zip_prefix", "left").select(
        "seller_key", "seller_id", "zip_prefix", "city", "state", "lat", "lng"
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Products with a surrogate key in product_id order."""
    keyed = surrogate_key(products, ["product_id"], "product_key")
    return keyed.select("product_key", "product_id", "category", "photos_qty", "weight_g", "volume_cm3")


def dim_date(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive.

    Generated with ``spark.range`` (distributed), Sunday is day 0 and the
    weekend is {0, 6}; names are three-letter English.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(0, days).select(d.alias("date"))
    dow = weekday_sunday_zero("date")
    return base.select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.date_format("date", "MMM").alias("month_name"),
        year_month("date").alias("year_month"),
        dow.alias("day_of_week"),
        F.date_format("date", "EEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: total paid, the type of the largest single payment (ties to
    the greatest type name; payments lacking a value or type are ignored for
    the type) and the highest instalment count."""
    usable = F.col("payment_value").isNotNull() & F.col("payment_type").isNotNull()
    main_key = F.when(usable, F.struct(F.col("payment_value"), F.col("payment_type")))
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value"),
        F.max_by(F.col("payment_type"), main_key).alias("payment_type"),
        F.max("payment_installments").alias("installments"),
    )


def order_measures(
    orders: DataFrame,
    customers: DataFrame,
    customer_dim: DataFrame,
    reviews: DataFrame,
    payments: DataFrame,
    move: Callable[[DataFrame, str], DataFrame] = lambda rows, key: rows,
) -> DataFrame:
    """Order attributes with the person key, latest score and payment summary.

    Orders whose customer is unknown are dropped by the inner joins.  Customers
    get their person's key first, so that the wider orders are moved once less.
    The two order_id joins come last and next to each other so that one shuffle
    of the orders serves both (reviews and the payment rollup are already
    partitioned by order_id).  For large tables, ``move`` can bring rows to their
    key before a join does it; ``aligned.deal_out`` moves fewer bytes.
    """
    keys = move(customer_dim.select("customer_unique_id", "customer_key"), "customer_unique_id")
    person = customers.join(keys, "customer_unique_id", "inner").select("customer_id", "customer_key")
    with_person = move(move(orders, "customer_id").join(move(person, "customer_id"), "customer_id", "inner"), "order_id")
    scores = reviews.select("order_id", "review_score")
    paid = payment_rollup(payments)
    return (
        with_person.join(scores, "order_id", "left")
        .join(paid, "order_id", "left")
        .select(
            "order_id",
            "customer_key",
            "order_status",
            "purchased_at",
            "delivered_at",
            "delivery_days",
            "promised_days",
            "is_late",
            "review_score",
            "payment_value",
            "payment_type",
            "installments",
        )
    )


def fact_sales(
    items: DataFrame, measures: DataFrame, seller_dim: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """Line-grain fact; lines with an unknown order, seller or product are dropped.

    The order's attributes come last: lines are moved without them, and end up by order.
    """
    sellers = seller_dim.select("seller_id", "seller_key")
    products = product_dim.select("product_id", "product_key")
    m = measures.select(
        "order_id",
        "customer_key",
        "purchased_at",
        "order_status",
        "delivery_days",
        "is_late",
        "review_score",
        "payment_type",
    )
    joined = items.join(sellers, "seller_id", "inner").join(products, "product_id", "inner").join(
        m, "order_id", "inner"
    )
    return joined.select(
        "order_id",
        "order_item_id",
        date_key("purchased_at").alias("purchase_date_key"),
        "customer_key",
        "seller_key",
        "product_key",
        "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).alias("item_total"),
        "order_status",
        "delivery_days",
        "is_late",
        "review_score",
        "payment_type",
    )


def fact_orders(measures: DataFrame, items: DataFrame) -> DataFrame:
    """Order-grain fact.  Lines are aggregated per order before the join (no
    fan-out); an order without lines gets 0 lines and 0 values."""
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("__items"),
        F.sum("price").alias("__items_value"),
        F.sum("freight_value").alias("__freight"),
    )
    joined = measures.join(per_order, "order_id", "left")
    return joined.select(
        "order_id",
        date_key("purchased_at").alias("purchase_date_key"),
        "customer_key",
        "order_status",
        "purchased_at",
        "delivered_at",
        F.coalesce(F.col("__items"), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.col("__items_value"), F.lit(0)).cast("decimal(20,2)").alias("items_value"),
        F.coalesce(F.col("__freight"), F.lit(0)).cast("decimal(20,2)").alias("freight_value"),
        "payment_value",
        "payment_type",
        "installments",
        "delivery_days",
        "promised_days",
        "is_late",
        "review_score",
    )


# Published gold tables, in build order.
GOLD_TABLES = ("dim_customer", "dim_seller", "dim_product", "dim_date", "fact_sales", "fact_orders")
