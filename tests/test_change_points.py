"""Periods of steady revenue, against all possible splits and against planted shifts."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest

from starwright.plans.change_points import revenue_change_points, split_periods


def all_splits(n, shortest, start=0):
    """Starts of the periods of every split of the days from ``start`` to ``n``."""
    yield [start]
    for second in range(start + shortest, n - shortest + 1):
        for rest in all_splits(n, shortest, second):
            yield [start, *rest]


@pytest.mark.parametrize("seed", range(12))
def test_the_cheapest_of_all_splits_is_found(seed):
    rng = random.Random(seed)
    n = rng.randint(9, 16)
    # Few different values, so that equally cheap splits occur.
    y = np.array([rng.choice([0.0, 1.0]) + (4.0 if i > n // 2 and seed % 3 else 0.0) for i in range(n)])
    noise = sum((b - a) ** 2 for a, b in zip(y, y[1:], strict=False)) / (n - 1) / 2

    def cost(starts):
        parts = [y[a:b] for a, b in zip(starts, [*starts[1:], n], strict=True)]
        return round(sum(((p - p.mean()) ** 2).sum() for p in parts) + 0.3 * math.log(n) * noise * len(parts), 9)

    best = min(all_splits(n, 3), key=lambda starts: (cost(starts), len(starts), starts))
    assert split_periods(y, shortest=3, penalty=0.3) == best


def test_shifts_are_found_and_flat_series_stay_whole(spark):
    rng = random.Random(4)
    start = dt.date(2018, 1, 1)
    sales = []
    for i in range(120):
        key = int((start + dt.timedelta(days=i)).strftime("%Y%m%d"))
        price = rng.choice([90, 100, 110])
        # Product 1 sells three times as much from day 50 on; 2 is steady; 3 starts on day 60; 4 and 5 bring nothing.
        sales += [(key, 1, Decimal(price), "delivered")] * (3 if i >= 50 else 1)
        sales += [(key, 2, Decimal(price), "shipped"), (key, 2, Decimal(10_000 * (i % 2)), "canceled"), (key, 4, Decimal(5), None)]
        sales += [(key, 3, Decimal(price), "delivered")] * (i >= 60) + [(key, 5, Decimal(0), "delivered")]
    sales += [(20171231, 2, Decimal(10**6), "delivered"), (None, 2, Decimal(10**6), "delivered")]
    sold = spark.createDataFrame(sales, "purchase_date_key int, product_key long, price decimal(12,2), order_status string")
    names = spark.createDataFrame([(1, "grown"), (2, "steady"), (3, "new"), (4, "unpaid"), (5, "free")], "product_key long, category string")
    rows = revenue_change_points(sold, names, start, start + dt.timedelta(days=119)).collect()
    found = {(r["category"], r["period"]): r for r in rows}
    assert found.keys() == {("grown", 1), ("grown", 2), ("steady", 1), ("new", 1), ("new", 2)}
    assert found["grown", 2]["starts_on"] == start + dt.timedelta(days=50)
    assert found["grown", 1]["ends_on"] == start + dt.timedelta(days=49)
    assert found["grown", 1]["change_pct"] is None
    means = [found["grown", p]["avg_daily_revenue"] for p in (1, 2)]
    assert 90 < means[0] < 110 and 270 < means[1] < 330
    assert found["grown", 2]["change_pct"] == pytest.approx(100 * (means[1] / means[0] - 1))
    # Nothing was sold before, so there is no change in per cent.
    assert (found["new", 1]["avg_daily_revenue"], found["new", 2]["change_pct"]) == (0.0, None)
    assert found["steady", 1]["ends_on"] == start + dt.timedelta(days=119)
