"""Further analyses over the star schema: customers, sellers, delivery and payments.

These answer recurring operational questions (seller management, trend
charts, repurchase timing, route performance) from the same gold tables as
the published reports.  Values here are unrounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.dates import year_month
from starwright.operators.ranking import with_positions
from starwright.plans.reports import active, delivered, rfm_scores, seller_revenue

# Mean Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0


def customer_rfm_scores(orders: DataFrame) -> DataFrame:
    """Per person recency, frequency, monetary value, scores and segment."""
    return rfm_scores(orders)


def _month_index(col: str):
    d = F.to_date(F.col(col))
    return (F.year(d) * 12 + F.month(d) - 1).cast("int")


def _month_text(idx):
    return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def _activity_curve(months: DataFrame, who: str, newcomers: str) -> DataFrame:
    """Shared shape of the cohort curves.

    ``months`` holds distinct (``who``, month index ``m``) pairs.  Each member
    joins the cohort of its first month; the curve counts, for every later
    month up to the latest one seen, how many members of each cohort were
    active then.  Months without activity are included as 0.
    """
    # Per member there is at most one row per month, so this window stays small.
    tagged = months.withColumn("c", F.min("m").over(Window.partitionBy(who)))
    sizes = tagged.where(F.col("m") == F.col("c")).groupBy("c").agg(
        F.count(F.lit(1)).alias(newcomers)
    )
    activity = (
        tagged.where(F.col("m") > F.col("c"))
        .groupBy("c", (F.col("m") - F.col("c")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    latest = months.agg(F.max("m").alias("__last"))
    grid = (
        sizes.crossJoin(F.broadcast(latest))
        .where(F.col("c") < F.col("__last"))
        .withColumn("months_since", F.explode(F.sequence(F.lit(1), F.col("__last") - F.col("c"))))
    )
    curve = grid.join(activity, ["c", "months_since"], "left")
    return curve.select(
        _month_text(F.col("c")).alias("cohort_month"),
        F.col("months_since").cast("int"),
        newcomers,
        F.coalesce(F.col("active"), F.lit(0)).cast("bigint").alias("active"),
        (F.coalesce(F.col("active"), F.lit(0)) * 100.0 / F.col(newcomers)).alias("active_pct"),
    )


def cohort_retention_curve(orders: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort active in each later month, up to
    the latest active month; months without activity are included as 0."""
    months = orders.where(active()).select(
        "customer_key", _month_index("purchased_at").alias("m")
    ).distinct()
    return _activity_curve(months, "customer_key", "new_customers")


def seller_retention_curve(sales: DataFrame) -> DataFrame:
    """Share of each first-sale cohort of sellers still selling in each later
    month: a seller is active in a month when it has a line of an active
    order purchased then.  Months without activity are included as 0."""
    key = F.col("purchase_date_key")
    month = (_idiv_col(key, 10000) * 12 + F.pmod(_idiv_col(key, 100), F.lit(100)) - 1).cast("int")
    months = sales.where(active() & key.isNotNull()).select("seller_key", month.alias("m")).distinct()
    return _activity_curve(months, "seller_key", "new_sellers")


def _idiv_col(c, d: int):
    """Integer division of a non-negative integer column."""
    return F.floor(c / F.lit(d)).cast("int")


def seller_scorecard(sales: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Delivered orders, lines, revenue, freight, score and late share per seller."""
    per_seller = sales.where(delivered()).groupBy("seller_key").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
        F.avg("review_score").alias("avg_review"),
        F.avg(F.col("is_late").cast("int")).alias("late_rate"),
    )
    names = dim_seller.select("seller_key", "seller_id", "state")
    return per_seller.join(names, "seller_key", "inner").select(
        "seller_id", "state", "orders", "items", "revenue", "freight", "avg_review", "late_rate"
    )


def category_monthly_revenue(
    sales: DataFrame, dim_date: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Goods revenue, orders and lines per purchase month and category."""
    days = F.broadcast(dim_date.select("date_key", "year_month"))
    products = dim_product.select("product_key", "category")
    lines = (
        sales.where(active())
        .join(days, sales["purchase_date_key"] == days["date_key"], "inner")
        .join(products, "product_key", "inner")
    )
    return lines.groupBy("year_month", "category").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("revenue"),
    )


def state_to_state_flow(
    sales: DataFrame, dim_seller: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Delivered flows from seller state to customer state."""
    sellers = dim_seller.select("seller_key", F.col("state").alias("seller_state"))
    people = dim_customer.select("customer_key", F.col("state").alias("customer_state"))
    lines = sales.where(delivered()).join(sellers, "seller_key", "inner").join(
        people, "customer_key", "inner"
    )
    return lines.groupBy("seller_state", "customer_state").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg(F.col("is_late").cast("int")).alias("late_rate"),
    )


def haversine_km(lat1, lng1, lat2, lng2):
    """Great-circle distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(a))


def seller_customer_distance(
    sales: DataFrame, dim_seller: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Distance between the seller's and the customer's centre point per line."""
    sellers = dim_seller.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
        "seller_key", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")
    )
    people = dim_customer.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
        "customer_key", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")
    )
    lines = sales.select("order_id", "order_item_id", "seller_key", "customer_key")
    joined = lines.join(sellers, "seller_key", "inner").join(people, "customer_key", "inner")
    return joined.select(
        "order_id",
        "order_item_id",
        haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng")).alias(
            "distance_km"
        ),
    )


def weekday_revenue(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders and goods-plus-freight revenue of active orders per weekday."""
    days = F.broadcast(dim_date.select("date_key", "day_of_week", "day_name"))
    lines = sales.where(active()).join(days, sales["purchase_date_key"] == days["date_key"], "inner")
    per_day = lines.groupBy("day_of_week", "day_name").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("item_total").alias("revenue"),
    )
    return per_day.withColumn(
        "avg_order_value", F.col("revenue").cast("double") / F.col("orders")
    )


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Orders per purchase month and status, with the status share of the month."""
    per = orders.groupBy(year_month("purchased_at").alias("year_month"), "order_status").agg(
        F.count(F.lit(1)).alias("orders")
    )
    month_total = F.sum("orders").over(Window.partitionBy("year_month"))
    return per.withColumn("share_pct", F.col("orders") * 100.0 / month_total)


def monthly_delivery_performance(orders: DataFrame) -> DataFrame:
    """Delivery time, promise, late share and score of delivered orders per month."""
    scope = orders.where(delivered() & F.col("delivery_days").isNotNull())
    return scope.groupBy(year_month("purchased_at").alias("year_month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg("promised_days").alias("avg_promised_days"),
        F.avg(F.col("is_late").cast("int")).alias("late_rate"),
        F.avg("review_score").alias("avg_review"),
    )


def repeat_purchase_gaps(orders: DataFrame) -> DataFrame:
    """Days between consecutive active orders of the same person.

    Orders are numbered per person with the distributed ranking operator and
    each order is joined to its predecessor on (person, number).  The join
    key is unique, so a person with a very large share of all orders is
    spread over many tasks instead of one window partition.
    """
    scope = orders.where(active()).select(
        "customer_key", "order_id", "purchased_at", F.to_date("purchased_at").alias("d")
    )
    numbered = with_positions(
        scope,
        [F.col("purchased_at").asc_nulls_last(), F.col("order_id").asc_nulls_last()],
        group=["customer_key"],
        position="n",
    )
    prev = numbered.select(
        F.col("customer_key").alias("p_customer"),
        (F.col("n") + 1).alias("p_next"),
        F.col("order_id").alias("previous_order_id"),
        F.col("d").alias("p_d"),
    )
    cond = [numbered["customer_key"].eqNullSafe(prev["p_customer"]), numbered["n"] == prev["p_next"]]
    joined = numbered.join(prev, cond, "inner")
    return joined.select(
        "customer_key",
        "order_id",
        "previous_order_id",
        F.datediff(F.col("d"), F.col("p_d")).cast("int").alias("gap_days"),
    )


def top_sellers_per_state(sales: DataFrame, dim_seller: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` sellers with the most delivered goods revenue in each state.

    Spark applies the per-state limit before and after the shuffle, so even
    the largest state contributes only ``k`` rows per task to it.
    """
    per_seller = seller_revenue(sales).join(
        dim_seller.select("seller_key", "seller_id", "state"), "seller_key", "inner"
    )
    best_first = Window.partitionBy("state").orderBy(
        F.col("revenue").desc(), F.col("seller_id").asc()
    )
    ranked = per_seller.withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= k).select(
        "state", F.col("rank").cast("int"), "seller_id", "revenue"
    )


def _second_of_day(time: str) -> Column:
    return F.hour(time) * 3600 + F.minute(time) * 60 + F.extract(F.lit("SECOND"), F.col(time)).cast("double")


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Answer delays of the kept reviews, per score, in hours."""
    scope = reviews.where(F.col("answered_at").isNotNull() & F.col("reviewed_at").isNotNull())
    # Days and time of day apart, so that no clock change of any zone counts.
    days = F.datediff(F.to_date("answered_at"), F.to_date("reviewed_at"))
    hours = days * 24 + (_second_of_day("answered_at") - _second_of_day("reviewed_at")) / 3600
    return scope.withColumn("__h", hours).groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("__h").alias("avg_hours"),
        F.max("__h").alias("max_hours"),
    )


def installment_profile(payments: DataFrame) -> DataFrame:
    """Payments, orders and value per payment type and instalment count."""
    return payments.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("value"),
    )


def freight_share_by_category(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Shipping cost per product category over delivered lines.

    ``freight_share`` is freight over goods plus freight, as a fraction of
    what buyers paid for the lines; ``freight_per_kg`` divides freight by the
    weight of the lines whose product weight is known (NULL when none is).
    Lines of every category are kept, 'unknown' included.
    """
    products = dim_product.select("product_key", "category", "weight_g")
    lines = sales.where(delivered()).join(products, "product_key", "inner")
    weighed = F.col("weight_g").isNotNull() & (F.col("weight_g") > 0)
    per = lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
        F.sum(F.when(weighed, F.col("freight_value"))).alias("__weighed_freight"),
        F.sum(F.when(weighed, F.col("weight_g"))).alias("__weight_g"),
    )
    return per.select(
        "category",
        "items",
        "revenue",
        "freight",
        F.try_divide("freight", F.col("revenue") + F.col("freight")).cast("double").alias("freight_share"),
        (F.col("__weighed_freight") * 1000.0 / F.col("__weight_g")).cast("double").alias("freight_per_kg"),
    )


def basket_size_mix(orders: DataFrame) -> DataFrame:
    """Active orders grouped by how many lines they hold.

    Per basket size: orders, their share of all active orders, mean goods
    value, mean freight and mean review score (orders without a score are
    left out of that mean).  Orders without any line form size 0.
    """
    scope = orders.where(active())
    per = scope.groupBy(F.col("items").cast("bigint").alias("items")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("items_value").cast("double")).alias("avg_items_value"),
        F.avg(F.col("freight_value").cast("double")).alias("avg_freight"),
        F.avg("review_score").alias("avg_review"),
    )
    # The total is a one-row aggregate, so broadcasting it is safe however
    # many basket sizes there are.
    total = F.broadcast(scope.agg(F.count(F.lit(1)).alias("__all")))
    return per.crossJoin(total).select(
        "items",
        "orders",
        (F.col("orders") * 100.0 / F.col("__all")).alias("orders_pct"),
        "avg_items_value",
        "avg_freight",
        "avg_review",
    )


def category_review_trend(
    sales: DataFrame, dim_date: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Review scores per product category and purchase month.

    An order counts once per category it bought from, however many lines of
    that category it holds, so large baskets do not outweigh single buys.
    Only active orders with a score count; ``negative_pct`` is the share of
    those orders scored 1 or 2.  A category whose scores fall month after
    month shows slipping service before its revenue does.
    """
    days = F.broadcast(dim_date.select("date_key", "year_month"))
    products = dim_product.select("product_key", "category")
    scored = (
        sales.where(active() & F.col("review_score").isNotNull())
        .join(days, sales["purchase_date_key"] == days["date_key"], "inner")
        .join(products, "product_key", "inner")
        .select("order_id", "year_month", "category", "review_score")
        .distinct()
    )
    return scored.groupBy("year_month", "category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("review_score").alias("avg_review"),
        (F.count_if(F.col("review_score") <= 2) * 100.0 / F.count(F.lit(1))).alias("negative_pct"),
    )


def promise_band(days: str = "promised_days"):
    """Band of promised delivery days (purchase to estimate), upper bounds included."""
    d = F.col(days)
    return (
        F.when(d <= 7, "1. up to 7 days")
        .when(d <= 14, "2. 8-14 days")
        .when(d <= 21, "3. 15-21 days")
        .when(d <= 30, "4. 22-30 days")
        .otherwise("5. over 30 days")
    )


def late_delivery_drivers(
    orders: DataFrame, sales: DataFrame, dim_seller: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Late share of delivered orders by seller state, customer state and
    promise band, to tell slow routes from tight promises.

    Only delivered orders whose lateness is known count.  An order shipped
    by sellers in two states counts once for each state.  The customer state
    is the person's state in the customer dimension.
    """
    scope = orders.where(delivered() & F.col("is_late").isNotNull() & F.col("promised_days").isNotNull())
    seller_states = (
        sales.select("order_id", "seller_key")
        .join(dim_seller.select("seller_key", F.col("state").alias("seller_state")), "seller_key", "inner")
        .select("order_id", "seller_state")
        .distinct()
    )
    people = dim_customer.select("customer_key", F.col("state").alias("customer_state"))
    rows = scope.join(seller_states, "order_id", "inner").join(people, "customer_key", "inner")
    return rows.groupBy("seller_state", "customer_state", promise_band().alias("promise_band")).agg(
        F.count(F.lit(1)).alias("orders"),
        (F.avg(F.col("is_late").cast("int")) * 100.0).alias("late_pct"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg("promised_days").alias("avg_promised_days"),
    )
