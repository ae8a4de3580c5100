"""The order-level tables, stored so that all rows of an order lie together."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.sources.aligned import BUCKETS, bucket_number, store_aligned


def store_orders(
    spark: SparkSession, root: str, silver: Mapping[str, DataFrame], gold: Mapping[str, DataFrame], buckets: int = BUCKETS
) -> dict[str, DataFrame]:
    """Store orders, their lines, payments and reviews, and both facts in buckets by order."""
    tables = {name: silver[name] for name in ("orders", "order_items", "payments", "reviews")}
    tables |= {name: gold[name] for name in ("fact_orders", "fact_sales")}
    return store_aligned(spark, root, tables, "order_id", buckets)


def order_places(stored: Mapping[str, DataFrame]) -> DataFrame:
    """The bucket of each order, and how many of its rows in the other tables lie in theirs of that number."""
    placed = stored["orders"].select("order_id", bucket_number().alias("bucket"))
    counted = {
        "items": "order_items", "payments": "payments", "reviews": "reviews", "order_facts": "fact_orders", "sales_facts": "fact_sales"
    }
    for column, table in counted.items():
        rows = stored[table].select("order_id", bucket_number().alias("found_in"))
        placed = (
            placed.join(rows, "order_id", "left")
            .groupBy(*placed.columns)
            .agg(F.count_if(F.col("found_in") == F.col("bucket")).alias(column))
        )
    return placed
