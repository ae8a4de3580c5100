"""Distinct buyers of spans of days, estimated from merged summaries, against exact counts."""

from __future__ import annotations

import datetime as dt
import random

from starwright.plans import buyer_counts
from starwright.sources import runs

FIRST = dt.date(2018, 2, 20)
SALES = "purchase_date_key int, customer_key long, product_key long, order_status string"


def test_spans_are_close_to_exact_counts(spark):
    rng = random.Random(2)
    states = {c: rng.choice(["SP", "RJ", None]) for c in range(3000)}
    categories = {0: "toys", 1: "garden"}
    sales = []
    for _ in range(9000):
        # Two quiet weeks, so that some short spans are empty.
        day = FIRST + dt.timedelta(days=rng.choice([*range(40), *range(54, 100)]))
        status = rng.choice(["delivered"] * 8 + ["canceled", None])
        sales.append((int(day.strftime("%Y%m%d")), rng.randrange(3000), rng.randrange(2), status))
    people = spark.createDataFrame(list(states.items()), "customer_key long, state string")
    products = spark.createDataFrame(list(categories.items()), "product_key long, category string")

    exact = {}
    last = max(s[0] for s in sales if s[3] == "delivered")
    for key, customer, product, status in sales:
        if status != "delivered":
            continue
        bought = dt.datetime.strptime(str(key), "%Y%m%d").date()
        for days in buyer_counts.SPANS:
            for ahead in range(days):
                end = bought + dt.timedelta(days=ahead)
                if int(end.strftime("%Y%m%d")) <= last:
                    for group in (("total", None), ("state", states[customer]), ("category", categories[product])):
                        exact.setdefault((end, days, *group), set()).add(customer)

    # Stored in two parts that share some days.
    store = runs.scratch_root(spark, "buyers-test")
    for part in ([s for s in sales if s[0] <= 20180401], [s for s in sales if s[0] >= 20180325]):
        summaries = buyer_counts.add_days(buyer_counts.daily_buyers(spark.createDataFrame(part, SALES), people, products), store)
    found = {tuple(r)[:4]: r["customers"] for r in buyer_counts.distinct_buyers(summaries).collect()}
    assert found.keys() == exact.keys()
    for span, buyers in exact.items():
        assert abs(found[span] - len(buyers)) <= max(2, 0.08 * len(buyers)), span
    assert buyer_counts.distinct_buyers(summaries.where("false")).collect() == []
