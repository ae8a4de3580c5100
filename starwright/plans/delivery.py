"""How long deliveries take, and which are likely to be late."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.dates import day_diff
from starwright.plans.insights import haversine_km
from starwright.plans.reports import active

CUTOFF = dt.date(2018, 5, 1)
# Strength of the pull towards equal risks, which few learning orders need.
REGULARISATION = 0.001
_SIGNALS = ("promised_days", "log_promised_days", "lines", "log_weight", "log_distance", "season_x", "season_y")


def placed_orders(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame, centroids: DataFrame
) -> DataFrame:
    """What an order shows when it is placed, as numbers; NULL where it is unknown.

    Nothing here depends on what happens to the order afterwards.
    """
    place = centroids.select("zip_prefix", "lat", "lng")
    buyers = customers.join(place, "zip_prefix").select("customer_id", F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng"))
    sent_from = sellers.join(place, "zip_prefix").select("seller_id", "lat", "lng")
    lines = items.join(products.select("product_id", "weight_g"), "product_id", "left").join(sent_from, "seller_id", "left")
    per_order = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum("weight_g").alias("weight_g"), F.avg("lat").alias("lat"), F.avg("lng").alias("lng")
    )
    season = F.dayofyear("purchased_at") * (2 * 3.141592653589793 / 365.25)
    return (
        orders.join(buyers, "customer_id", "left")
        .join(per_order, "order_id", "left")
        .withColumns(
            {
                "log_promised_days": F.log1p(F.greatest("promised_days", F.lit(0))),
                "lines": F.coalesce("lines", F.lit(0)),
                "log_weight": F.log1p("weight_g"),
                "log_distance": F.log1p(haversine_km(F.col("lat"), F.col("lng"), F.col("to_lat"), F.col("to_lng"))),
                "season_x": F.cos(season),
                "season_y": F.sin(season),
            }
        )
        .select("order_id", "purchased_at", "delivered_at", "is_late", *[F.col(c).cast("double").alias(c) for c in _SIGNALS])
    )


def late_delivery_risk(placed: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """How likely each order placed from ``cutoff`` on is to arrive late.

    A logistic regression learns from the orders delivered before the cutoff.
    Unknown signals count as their average among these.  If none or all of them
    were late, every order gets their late share, or 0 if there are none.
    """
    day = F.lit(cutoff).cast("timestamp_ntz")
    # Stored once: the regression reads its orders many times.
    placed = placed.checkpoint()
    learned = placed.where((F.col("delivered_at") < day) & F.col("is_late").isNotNull())
    scored = placed.where(F.col("purchased_at") >= day)
    known = learned.agg(F.avg(F.col("is_late").cast("int")).alias("late"), *[F.avg(c).alias(c) for c in _SIGNALS]).first()
    if not known["late"] or known["late"] == 1:
        return scored.select("order_id", "purchased_at", F.lit(known["late"] or 0.0).alias("late_risk"), "is_late")
    assemble = VectorAssembler(inputCols=list(_SIGNALS), outputCol="signals")

    def signals(rows: DataFrame) -> DataFrame:
        return assemble.transform(rows.fillna({c: known[c] or 0.0 for c in _SIGNALS}))

    regression = LogisticRegression(featuresCol="signals", labelCol="late", regParam=REGULARISATION)
    model = regression.fit(signals(learned).select("signals", F.col("is_late").cast("double").alias("late")))
    risk = vector_to_array("probability")[1].alias("late_risk")
    return model.transform(signals(scored)).select("order_id", "purchased_at", risk, "is_late")


def delivery_time_survival(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each state's buyers who still wait after a number of days (Kaplan-Meier estimate).

    Orders under way count as waiting until the last day seen in the data, and
    are no longer followed after that.
    """
    last_day = orders.agg(F.greatest(F.max("purchased_at"), F.max("delivered_at")).alias("last_day"))
    lost = (F.col("order_status") == "delivered") & F.col("delivered_at").isNull()
    arrived = F.col("delivered_at").isNotNull()
    waits = (
        orders.where(active() & ~lost)
        .join(customers.select("customer_key", "state"), "customer_key")
        .crossJoin(F.broadcast(last_day))
        .select("state", arrived.alias("arrived"), F.when(arrived, F.col("delivery_days")).otherwise(day_diff("purchased_at", "last_day")).alias("days"))
        .where("days >= 0")
    )
    # One row per state and day, so a large state's window stays small.
    daily = waits.groupBy("state", F.col("days").cast("bigint").alias("days")).agg(
        F.count("*").alias("orders"), F.count_if("arrived").alias("delivered")
    )
    longer = Window.partitionBy("state").orderBy(F.col("days").desc())
    shorter = Window.partitionBy("state").orderBy("days")
    return (
        daily.withColumn("at_risk", F.sum("orders").over(longer))
        .where("delivered > 0")
        .withColumn("waiting_share", F.product(1 - F.col("delivered") / F.col("at_risk")).over(shorter))
        .select("state", "days", "at_risk", "delivered", "waiting_share")
    )
