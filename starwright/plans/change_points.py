"""Days on which a category's daily revenue shifted lastingly."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.plans.reports import active

START, END = dt.date(2017, 1, 1), dt.date(2018, 8, 31)
SHORTEST_PERIOD = 28
# Each period must explain this many times ln(days) x noise.
PENALTY = 5.0
_PERIODS = "category string, period int, starts_on date, ends_on date, avg_daily_revenue double, change_pct double"


def split_periods(y: np.ndarray, shortest: int = SHORTEST_PERIOD, penalty: float = PENALTY) -> list[int]:
    """Where the periods of the cheapest split of ``y`` start; one period if ``y`` is too short to split.

    The cost is the squared distance of all values from their period's mean,
    plus a price per period that grows with the noise between neighbouring
    days.  Of equally cheap splits, that with the fewest periods counts, then
    that whose periods start earliest.
    """
    n = len(y)
    if n < 2 * shortest:
        return [0]
    y = y - y.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (y, y * y))
    price = penalty * np.log(n) * np.mean(np.diff(y) ** 2) / 2
    # Sums of the same values in another order differ by about this much.
    rounding = 1e-10 * (squares[-1] + price)
    # The cheapest split of the days from i on: its cost, its number of periods, and where its second period starts.
    cost, periods, following = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[n] = 0.0
    for i in range(n - shortest, -1, -1):
        ends = np.arange(i + shortest, n + 1)
        spread = squares[ends] - squares[i] - (total[ends] - total[i]) ** 2 / (ends - i)
        costs = spread + price + cost[ends]
        cheapest = ends[costs <= costs.min() + rounding]
        best = cheapest[np.argmin(periods[cheapest])]
        cost[i], periods[i], following[i] = costs.min(), periods[best] + 1, best
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def revenue_change_points(sales: DataFrame, product_dim: DataFrame, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Periods of steady daily revenue per category, from ``start`` to ``end``, and the change from one to the next.

    Days without sales count as 0; categories without revenue are left out.
    Sales are summed per day first, so a category's group has one row a day at
    most, however much it sells.
    """
    days = (end - start).days + 1
    day = F.to_date(F.col("purchase_date_key").cast("string"), "yyyyMMdd")
    daily = (
        sales.where(active())
        .groupBy("product_key", day.alias("date"))
        .agg(F.sum("price").alias("revenue"))
        .where(F.col("date").between(F.lit(start), F.lit(end)))
        .join(product_dim.select("product_key", "category"), "product_key")
        .groupBy("category", F.date_diff("date", F.lit(start)).alias("day"))
        .agg(F.sum("revenue").cast("double").alias("revenue"))
    )

    def periods(sold: pd.DataFrame) -> pd.DataFrame:
        revenue = np.zeros(days)
        revenue[sold["day"]] = sold["revenue"]
        starts = split_periods(np.log1p(revenue)) if revenue.any() else []
        ends = [*starts[1:], days]
        means = [float(revenue[a:b].mean()) for a, b in zip(starts, ends, strict=False)]
        changes = [100 * (now / before - 1) if before else None for before, now in zip(means, means[1:], strict=False)]
        rows = [
            (sold["category"].iloc[0], i + 1, start + dt.timedelta(days=a), start + dt.timedelta(days=b - 1), mean, change)
            for i, (a, b, mean, change) in enumerate(zip(starts, ends, means, [None, *changes], strict=False))
        ]
        return pd.DataFrame(rows, columns=["category", "period", "starts_on", "ends_on", "avg_daily_revenue", "change_pct"])

    return daily.groupBy("category").applyInPandas(periods, _PERIODS)
