"""Weekly demand of the coming weeks per product category and customer state."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.plans.reports import active

FIRST_WEEK = dt.date(2018, 7, 2)
WEEKS = 8
# Earlier spans of as many weeks, whose demand is known, from which the forecast learns.
LEARNING_SPANS = 4
LONG_WEEKS = 26
REGULARISATION = 0.001
_SIGNALS = ("recent", "long_run", "expected")


def weekly_demand(sales: DataFrame, customer_dim: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Lines of active orders per category, state and week, which begins on Monday."""
    day = F.to_date(F.col("purchase_date_key").cast("string"), "yyyyMMdd")
    return (
        sales.where(active() & F.col("purchase_date_key").isNotNull())
        .join(customer_dim.select("customer_key", "state"), "customer_key")
        .join(product_dim.select("product_key", "category"), "product_key")
        .groupBy("category", "state", F.trunc(day, "week").alias("week_start"))
        .agg(F.count("*").alias("lines"))
    )


def demand_forecast(weekly: DataFrame, first_week: dt.date = FIRST_WEEK, weeks: int = WEEKS) -> DataFrame:
    """Expected and actual lines of every pair of category and state sold before ``first_week``.

    A pair's own weekly mean is unsteady where it sells little.  A linear
    regression therefore weighs it against its mean over half a year and against
    what the totals of its category and state suggest.  It learns the weights from earlier
    spans of the same length; without any, the recent mean is the forecast.
    """
    starts = [first_week - dt.timedelta(weeks=weeks * n) for n in range(LEARNING_SPANS + 1)]
    away = F.floor(F.date_diff("week_start", "start") / 7)

    def lines(low: int, high: int) -> Column:
        """Lines sold from ``low`` weeks after the start until before ``high``."""
        return F.coalesce(F.sum(F.when((away >= low) & (away < high), F.col("lines"))), F.lit(0))

    # One row per pair and span: as many as there are pairs, however much was sold.
    pairs = (
        weekly.withColumn("start", F.explode(F.array(*map(F.lit, starts))))
        .groupBy("start", "category", "state")
        .agg(
            F.count_if(away < 0).alias("weeks_before"),
            (lines(-weeks, 0) / weeks).alias("recent"),
            (lines(-LONG_WEEKS, 0) / LONG_WEEKS).alias("long_run"),
            (lines(0, weeks) / weeks).alias("sold"),
            F.array(*[lines(n, n + 1) for n in range(weeks)]).alias("actual"),
        )
        .where("weeks_before > 0")
    )

    def total(*by: str) -> Column:
        return F.sum("recent").over(Window.partitionBy("start", *by))

    expected = F.coalesce(F.try_divide(total("category") * total("state"), total()), F.lit(0.0))
    pairs = pairs.withColumn("expected", expected).checkpoint()
    known, coming = pairs.where(F.col("start") < F.lit(first_week)), pairs.where(F.col("start") == F.lit(first_week))
    forecast = F.col("recent")
    if not known.isEmpty():
        assemble = VectorAssembler(inputCols=list(_SIGNALS), outputCol="signals")
        regression = LinearRegression(featuresCol="signals", labelCol="sold", regParam=REGULARISATION)
        model = regression.fit(assemble.transform(known))
        forecast = F.greatest(F.lit(0.0), sum((F.col(c) * float(w) for c, w in zip(_SIGNALS, model.coefficients, strict=True)), F.lit(float(model.intercept))))
    return coming.select("category", "state", forecast.alias("forecast"), F.posexplode("actual").alias("week", "actual")).select(
        F.date_add(F.lit(first_week), F.col("week") * 7).alias("week_start"), "category", "state", "forecast", "actual"
    )
