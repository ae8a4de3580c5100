"""The demand forecast: its error on later weeks, and what it must not know."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starwright import jobs
from starwright.plans import demand

WEEKLY = "category string, state string, week_start date, lines long"


def test_forecast_beats_the_recent_mean_and_ignores_later_sales(spark, data_root):
    g = jobs.stored_layers(spark, f"{data_root}/sf0.1").gold
    weekly = demand.weekly_demand(g["fact_sales"], g["dim_customer"], g["dim_product"]).checkpoint()
    first, week = demand.FIRST_WEEK, dt.timedelta(weeks=1)
    sold = defaultdict(int) | {(r["category"], r["state"], r["week_start"]): r["lines"] for r in weekly.collect()}
    pairs = {(c, s) for c, s, start in sold if start < first}
    rows = demand.demand_forecast(weekly).collect()
    assert {(r["category"], r["state"], r["week_start"]) for r in rows} == {(*p, first + n * week) for p in pairs for n in range(8)}
    assert len(rows) == 8 * len(pairs) and all(r["forecast"] >= 0 for r in rows)
    error = plain = 0.0
    for r in rows:
        pair = (r["category"], r["state"])
        assert r["actual"] == sold[*pair, r["week_start"]]
        error += (r["forecast"] - r["actual"]) ** 2
        plain += (sum(sold[*pair, first - n * week] for n in range(1, 9)) / 8 - r["actual"]) ** 2
    assert error <= 0.98 * plain
    changed = weekly.withColumn("lines", F.when(F.col("week_start") >= first, F.col("lines") * 9).otherwise(F.col("lines")))
    again = {tuple(r)[:3]: r["forecast"] for r in demand.demand_forecast(changed).collect()}
    assert again == pytest.approx({tuple(r)[:3]: r["forecast"] for r in rows})


def test_forecast_without_earlier_spans(spark):
    sold = [("toys", None, dt.date(2018, 6, 25), 16), ("toys", None, dt.date(2018, 7, 9), 3), ("new", "SP", dt.date(2018, 7, 2), 1)]
    rows = sorted(tuple(r) for r in demand.demand_forecast(spark.createDataFrame(sold, WEEKLY)).collect())
    assert [r[3:] for r in rows] == [(2.0, 3 if n == 1 else 0) for n in range(8)]
    assert demand.demand_forecast(spark.createDataFrame([], WEEKLY)).count() == 0
