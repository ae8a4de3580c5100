"""The eight business reports over the gold star schema.

Revenue has three meanings and they are kept apart: goods plus freight
(monthly revenue), goods only (categories, sellers) and amount paid (RFM,
payment mix).  Ratios are computed exactly in decimals and rounded half
away from zero as the last step (see ``starwright.functions.numeric``).
Windows without a partition run only over already-aggregated rows whose
count is bounded (months, categories, bands, segments, deciles); windows
over entity-sized data use the distributed ranking operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.dates import day_diff, year_month
from starwright.functions.numeric import exact_div, exact_mean, exact_rate, rounded, share_pct
from starwright.operators.ranking import with_tiles

# Default report window of the monthly revenue report.
WINDOW_START = dt.date(2017, 1, 1)
WINDOW_END = dt.date(2018, 8, 31)
# Default cohort months of the retention report.
COHORT_FIRST = "2017-01"
COHORT_LAST = "2018-02"

# Delivery bands: (upper bound of delivered minus promised days, label).
DELIVERY_BANDS = (
    (-10, "1. 10+ days early"),
    (0, "2. on time"),
    (5, "3. 1-5 days late"),
    (15, "4. 6-15 days late"),
)
LATEST_BAND = "5. 15+ days late"

# RFM segments, first match wins.
SEGMENT_LOYAL = "1. Loyal (repeat, recent)"
SEGMENT_LAPSING = "2. Repeat, lapsing"
SEGMENT_NEW_HIGH = "3. New high spenders"
SEGMENT_NEW = "4. New customers"
SEGMENT_AT_RISK = "5. High spenders at risk"
SEGMENT_LOW = "6. Low value, inactive"


def active(status: str = "order_status") -> Column:
    """Neither canceled nor unavailable; a NULL status is not active."""
    return ~F.col(status).isin("canceled", "unavailable")


def delivered(status: str = "order_status") -> Column:
    return F.col(status) == "delivered"


def _calendar_days(dim_date: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    days = dim_date.select("date_key", "date", "year_month", "day_of_week", "day_name")
    if start is not None:
        days = days.where(F.col("date") >= F.lit(start))
    if end is not None:
        days = days.where(F.col("date") <= F.lit(end))
    # One row per calendar day: bounded by the calendar, safe to broadcast.
    return F.broadcast(days)


def monthly_revenue(
    sales: DataFrame, dim_date: DataFrame, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END
) -> DataFrame:
    """Orders, revenue (goods plus freight), order value and growth per month."""
    days = _calendar_days(dim_date, start, end)
    lines = sales.where(active()).join(days, sales["purchase_date_key"] == days["date_key"], "inner")
    monthly = lines.groupBy("year_month").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("item_total").alias("__revenue"),
    )
    prev = F.lag("__revenue").over(Window.orderBy("year_month"))
    return monthly.select(
        "year_month",
        "orders",
        rounded("__revenue", 0).alias("revenue"),
        rounded(exact_div("__revenue", "orders"), 2).alias("avg_order_value"),
        rounded(share_pct(F.col("__revenue") - prev, prev), 1).alias("revenue_growth_pct"),
    ).orderBy("year_month")


def category_performance(sales: DataFrame, dim_product: DataFrame, top: int = 20) -> DataFrame:
    """Top categories by delivered goods revenue with shares and service levels."""
    products = dim_product.select("product_key", "category")
    lines = sales.where(delivered()).join(products, "product_key", "inner")
    cats = lines.groupBy("category").agg(
        F.sum("price").alias("__revenue"),
        F.count(F.lit(1)).alias("items_sold"),
        exact_mean("review_score").alias("__review"),
        exact_rate("is_late").alias("__late"),
    )
    by_revenue = Window.orderBy(F.col("__revenue").desc())
    total = F.sum("__revenue").over(Window.partitionBy())
    running = F.sum("__revenue").over(
        by_revenue.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = cats.select(
        F.rank().over(by_revenue).cast("bigint").alias("rank"),
        "category",
        rounded("__revenue", 0).alias("revenue"),
        rounded(share_pct("__revenue", total), 1).alias("revenue_share_pct"),
        rounded(share_pct(running, total), 1).alias("cumulative_share_pct"),
        "items_sold",
        rounded("__review", 2).alias("avg_review"),
        rounded(F.col("__late") * 100, 1).alias("late_pct"),
    )
    return ranked.orderBy("rank", "category").limit(top)


def delivery_band(d: Column) -> Column:
    """Label of delivered-minus-promised days; NULL falls in the last band."""
    expr = None
    for bound, label in DELIVERY_BANDS:
        expr = F.when(d <= bound, label) if expr is None else expr.when(d <= bound, label)
    return expr.otherwise(LATEST_BAND)


def delivery_vs_review(orders: DataFrame) -> DataFrame:
    """Review scores of delivered orders by lateness against the promise."""
    scope = orders.where(
        delivered() & F.col("delivery_days").isNotNull() & F.col("review_score").isNotNull()
    )
    banded = scope.withColumn(
        "delivery_vs_promise", delivery_band(F.col("delivery_days") - F.col("promised_days"))
    )
    return (
        banded.groupBy("delivery_vs_promise")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            rounded(exact_mean("review_score"), 2).alias("avg_review"),
            rounded(exact_rate(F.col("review_score") <= 2) * 100, 1).alias("pct_negative_reviews"),
        )
        .orderBy("delivery_vs_promise")
    )


def first_purchases(orders: DataFrame) -> DataFrame:
    """Active orders reduced to (customer_key, d) with each person's first date.

    Dates are de-duplicated per person before the window, and the window is
    partitioned by person, so even a very active person stays one small group.
    """
    dates = orders.where(active()).select(
        "customer_key", F.to_date("purchased_at").alias("d")
    ).distinct()
    first = F.min("d").over(Window.partitionBy("customer_key"))
    return dates.withColumn("first_date", first)


def customer_retention(
    orders: DataFrame, first: str = COHORT_FIRST, last: str = COHORT_LAST, months: int = 6
) -> DataFrame:
    """Share of each monthly cohort that buys again within ``months`` months."""
    dated = first_purchases(orders)
    came_back = (F.col("d") > F.col("first_date")) & (
        F.col("d") <= F.add_months(F.col("first_date"), months)
    )
    people = dated.groupBy("customer_key", "first_date").agg(
        F.max(came_back.cast("int")).alias("returned")
    )
    cohorts = (
        people.withColumn("cohort_month", year_month("first_date"))
        .where(F.col("cohort_month").between(first, last))
        .groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("new_customers"),
            F.sum("returned").cast("bigint").alias("returned_within_6m"),
        )
    )
    return cohorts.withColumn(
        "retention_6m_pct", rounded(share_pct("returned_within_6m", "new_customers"), 2)
    ).orderBy("cohort_month")


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Per person: recency, frequency, monetary, quintile scores and segment.

    The snapshot is the day after the latest purchase of all orders (any
    status); it is a one-row aggregate joined to every person.  Quintiles are
    distributed n-tiles with ties broken by customer_key.
    """
    snapshot = orders.agg(F.date_add(F.to_date(F.max("purchased_at")), 1).alias("__snapshot"))
    scope = orders.where(active() & F.col("payment_value").isNotNull())
    per_person = scope.groupBy("customer_key").agg(
        F.max("purchased_at").alias("__last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("payment_value").cast("decimal(20,2)").alias("monetary"),
    )
    rfm = per_person.crossJoin(F.broadcast(snapshot)).select(
        "customer_key",
        day_diff("__last", "__snapshot").alias("recency_days"),
        "frequency",
        "monetary",
    )
    r_scored = with_tiles(
        rfm, [F.col("recency_days").desc(), F.col("customer_key").asc()], 5, "r"
    )
    scored = with_tiles(r_scored, [F.col("monetary").asc(), F.col("customer_key").asc()], 5, "m")
    f = F.when(F.col("frequency") >= 3, 5).when(F.col("frequency") == 2, 4).otherwise(1)
    return scored.withColumn("f", f.cast("int")).withColumn("segment", rfm_segment()).select(
        "customer_key", "recency_days", "frequency", "monetary", "r", "f", "m", "segment"
    )


def rfm_segment() -> Column:
    r, f, m = F.col("r"), F.col("f"), F.col("m")
    return (
        F.when((f >= 4) & (r >= 4), SEGMENT_LOYAL)
        .when(f >= 4, SEGMENT_LAPSING)
        .when((r >= 4) & (m >= 4), SEGMENT_NEW_HIGH)
        .when(r >= 4, SEGMENT_NEW)
        .when(m >= 4, SEGMENT_AT_RISK)
        .otherwise(SEGMENT_LOW)
    )


def rfm_segments(orders: DataFrame) -> DataFrame:
    """Size, revenue and recency of the six RFM segments."""
    seg = rfm_scores(orders).groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("__revenue"),
        exact_mean("recency_days").alias("__recency"),
    )
    everyone = Window.partitionBy()
    return seg.select(
        "segment",
        "customers",
        rounded(share_pct("customers", F.sum("customers").over(everyone)), 1).alias("customers_pct"),
        rounded("__revenue", 0).alias("revenue"),
        rounded(share_pct("__revenue", F.sum("__revenue").over(everyone)), 1).alias("revenue_pct"),
        rounded("__recency", 0).alias("avg_recency_days"),
    ).orderBy("segment")


def state_delivery(orders: DataFrame, dim_customer: DataFrame, min_orders: int = 500) -> DataFrame:
    """Delivery time, late share and score per person state with enough orders."""
    people = dim_customer.select("customer_key", "state")
    scope = orders.where(delivered() & F.col("delivery_days").isNotNull()).join(
        people, "customer_key", "inner"
    )
    states = (
        scope.groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            rounded(exact_mean("delivery_days"), 1).alias("avg_delivery_days"),
            rounded(exact_rate("is_late") * 100, 1).alias("late_pct"),
            rounded(exact_mean("review_score"), 2).alias("avg_review"),
        )
        .where(F.col("delivered_orders") >= min_orders)
    )
    return states.orderBy(F.col("avg_delivery_days").desc(), F.col("state").asc_nulls_last())


def seller_revenue(sales: DataFrame) -> DataFrame:
    """Goods revenue per seller over delivered lines."""
    return sales.where(delivered()).groupBy("seller_key").agg(F.sum("price").alias("revenue"))


def seller_concentration(sales: DataFrame, tiles: int = 10) -> DataFrame:
    """Pareto view: sellers and revenue per revenue tile (1 = top sellers)."""
    per_seller = seller_revenue(sales)
    tiled = with_tiles(
        per_seller, [F.col("revenue").desc(), F.col("seller_key").asc()], tiles, "seller_decile"
    )
    deciles = tiled.groupBy("seller_decile").agg(
        F.count(F.lit(1)).alias("sellers"), F.sum("revenue").alias("__revenue")
    )
    total = F.sum("__revenue").over(Window.partitionBy())
    running = F.sum("__revenue").over(
        Window.orderBy("seller_decile").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return deciles.select(
        F.col("seller_decile").cast("int"),
        "sellers",
        rounded("__revenue", 0).alias("revenue"),
        rounded(share_pct("__revenue", total), 1).alias("revenue_pct"),
        rounded(share_pct(running, total), 1).alias("cumulative_pct"),
    ).orderBy("seller_decile")


def payment_mix(orders: DataFrame) -> DataFrame:
    """Orders, value and instalments per main payment type of active orders."""
    scope = orders.where(F.col("payment_type").isNotNull() & active())
    types = scope.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("payment_value").alias("__value"),
        exact_mean("payment_value").alias("__avg"),
        exact_mean("installments").alias("__inst"),
    )
    return types.select(
        "payment_type",
        "orders",
        rounded(share_pct("orders", F.sum("orders").over(Window.partitionBy())), 1).alias("orders_pct"),
        rounded("__value", 0).alias("value"),
        rounded("__avg", 2).alias("avg_order_value"),
        rounded("__inst", 1).alias("avg_installments"),
    ).orderBy(F.col("orders").desc(), F.col("payment_type").asc())


# The published reports, in file order.
REPORTS = (
    "monthly_revenue",
    "category_performance",
    "delivery_vs_review",
    "customer_retention",
    "rfm_segments",
    "state_delivery",
    "seller_concentration",
    "payment_mix",
)


def all_reports(
    gold: dict[str, DataFrame], start: dt.date = WINDOW_START, end: dt.date = WINDOW_END
) -> dict[str, DataFrame]:
    """The eight reports over gold; only monthly revenue uses the window."""
    sales, orders = gold["fact_sales"], gold["fact_orders"]
    return {
        "monthly_revenue": monthly_revenue(sales, gold["dim_date"], start, end),
        "category_performance": category_performance(sales, gold["dim_product"]),
        "delivery_vs_review": delivery_vs_review(orders),
        "customer_retention": customer_retention(orders),
        "rfm_segments": rfm_segments(orders),
        "state_delivery": state_delivery(orders, gold["dim_customer"]),
        "seller_concentration": seller_concentration(sales),
        "payment_mix": payment_mix(orders),
    }


# ---- dashboard summaries -------------------------------------------------------------


def headline_kpis(orders: DataFrame) -> DataFrame:
    """One row over all delivered orders: count, amount paid, people, score, late share."""
    scope = orders.where(delivered())
    return scope.agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("payment_value").cast("double").alias("revenue"),
        F.count_distinct("customer_key").alias("customers"),
        F.avg("review_score").alias("review"),
        F.avg(F.col("is_late").cast("int")).alias("late"),
    )


def repeat_customer_rate(orders: DataFrame) -> DataFrame:
    """Fraction of people with an active order who have more than one."""
    per_person = orders.where(active()).groupBy("customer_key").agg(F.count(F.lit(1)).alias("n"))
    return per_person.agg(F.avg((F.col("n") > 1).cast("int")).alias("r"))


def state_geo_summary(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per person state: order-weighted centre point, order count and mean score."""
    people = dim_customer.where(F.col("lat").isNotNull()).select("customer_key", "state", "lat", "lng")
    joined = orders.select("customer_key", "review_score").join(people, "customer_key", "inner")
    return joined.groupBy("state").agg(
        F.avg("lat").alias("lat"),
        F.avg("lng").alias("lng"),
        F.count(F.lit(1)).alias("orders"),
        F.avg("review_score").alias("review"),
    )
