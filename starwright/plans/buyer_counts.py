"""Distinct buyers of any span of days, from small daily summaries.

A summary is a HyperLogLog sketch.  Its size has a fixed limit however many
buyers it covers, and two sketches merge into that of both groups of buyers,
each counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.plans.reports import active

# 2^13 registers: at most 8 kB a sketch, and a standard error of about 1.2%.
LOG_REGISTERS = 13
SPANS = (7, 30, 90)


def daily_buyers(sales: DataFrame, customer_dim: DataFrame, product_dim: DataFrame) -> DataFrame:
    """One sketch of the buyers per purchase date, state and category, over active sales."""
    day = F.to_date(F.col("purchase_date_key").cast("string"), "yyyyMMdd")
    return (
        sales.where(active() & F.col("purchase_date_key").isNotNull())
        .join(customer_dim.select("customer_key", "state"), "customer_key")
        .join(product_dim.select("product_key", "category"), "product_key")
        .groupBy(day.alias("date"), "state", "category")
        .agg(F.hll_sketch_agg("customer_key", F.lit(LOG_REGISTERS)).alias("buyers"))
    )


def add_days(summaries: DataFrame, store: str) -> DataFrame:
    """Append new days' summaries to ``store``; all summaries stored so far.

    Earlier sales are not read again.  A day may be added twice or in parts,
    as merging counts each buyer once.
    """
    summaries.write.mode("append").parquet(store)
    return stored_days(summaries.sparkSession, store)


def stored_days(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema("date DATE, state STRING, category STRING, buyers BINARY").parquet(store)


def distinct_buyers(summaries: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Estimated distinct buyers of the spans of days that end on each date, in total, per state and per category.

    Spans without buyers have no row.
    """
    groups = F.array(
        F.struct(F.lit("total").alias("grouping"), F.lit(None).cast("string").alias("value")),
        F.struct(F.lit("state").alias("grouping"), F.col("state").alias("value")),
        F.struct(F.lit("category").alias("grouping"), F.col("category").alias("value")),
    )
    merged = F.hll_union_agg("buyers").alias("buyers")
    daily = summaries.select("date", "buyers", F.inline(groups)).groupBy("date", "grouping", "value").agg(merged)
    last = F.broadcast(summaries.agg(F.max("date").alias("last")))
    # A longer span is covered by a few shorter ones.  These may overlap, since a buyer in both counts once.
    shorter, covered, counted = daily, 1, []
    for days in sorted(spans):
        steps = sorted({min(back, days - covered) for back in range(0, days, covered)})
        ends = F.explode(F.array(*[F.date_add("date", step) for step in steps])).alias("date")
        shorter = (
            shorter.select(ends, "grouping", "value", "buyers")
            .crossJoin(last)
            .where("date <= last")
            .groupBy("date", "grouping", "value")
            .agg(merged)
            .checkpoint()
        )
        covered = days
        counted.append(shorter.select("date", F.lit(days).alias("days"), "grouping", "value", F.hll_sketch_estimate("buyers").alias("customers")))
    result = counted[0]
    for more in counted[1:]:
        result = result.unionByName(more)
    return result
