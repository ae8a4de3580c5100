"""Late-delivery risk, waiting times, distribution centres and nearest sellers, against plain calculations."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from starwright import jobs
from starwright.plans import delivery, places


def km(a, b) -> float:
    (p1, l1), (p2, l2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def test_nearest_points_equal_brute_force(spark):
    rng = random.Random(3)
    # A crowd, single far points, one on a cell border, and two targets at the same place.
    points = [(f"c{i:03}", rng.gauss(-23, 0.3), rng.gauss(-46, 0.3)) for i in range(60)]
    points += [("far", 5.5, -73.0), ("edge", -23.0, -46.0), ("south", -33.9, -34.1)]
    targets = [(f"s{i:03}", rng.gauss(-23, 1.0), rng.gauss(-46, 3.0)) for i in range(40)] + [("t2", 0.0, -60.0), ("t1", 0.0, -60.0)]
    schema = "id string, lat double, lng double"
    found = {r["id"]: r for r in places.nearest_points(spark.createDataFrame(points, schema), spark.createDataFrame(targets, schema)).collect()}
    assert len(found) == len(points)
    for name, *at in points:
        distance = {t: km(at, place) for t, *place in targets}
        nearest = min(t for t, d in distance.items() if d <= min(distance.values()) + places.TIE_KM)
        assert (found[name]["target"], found[name]["distance_km"]) == (nearest, pytest.approx(distance[nearest]))


def test_centres_are_close_to_the_best_split(spark):
    rng = random.Random(5)
    zips = [(f"z{i}", rng.randint(1, 30), rng.uniform(-30, 0), rng.uniform(-70, -40)) for i in range(9)]
    demand = spark.createDataFrame(zips, "zip_prefix string, orders long, lat double, lng double")
    found = places.distribution_centres(demand, centres=2).collect()
    total = sum(r["orders"] * r["distance_km"] for r in found)

    def cost(group) -> float:
        """Lowest cost of one site for some zips, by a search that narrows down."""
        def at(p):
            return sum(n * km(p, (lat, lng)) for _, n, lat, lng in group)

        site, step = (group[0][2], group[0][3]), 16.0
        while step > 0.01:
            near = min(((site[0] + a * step, site[1] + b * step) for a in (-1, 0, 1) for b in (-1, 0, 1)), key=at)
            site, step = near, step if near != site else step / 2
        return at(site)

    splits = [[z for z, side in zip(zips[1:], sides, strict=True) if side] for sides in itertools.product((0, 1), repeat=8)]
    best = min(cost(own) + cost([z for z in zips if z not in own]) for own in splits if own)
    assert best * 0.999 <= total <= best * 1.1
    sites = {r["centre"]: (r["centre_lat"], r["centre_lng"]) for r in found}
    for r, (_, _, lat, lng) in zip(sorted(found, key=lambda r: r["zip_prefix"]), zips, strict=True):
        assert r["distance_km"] == pytest.approx(min(km((lat, lng), site) for site in sites.values()))


def test_fewer_zips_than_centres(spark):
    schema = "zip_prefix string, orders long, lat double, lng double"
    found = places.distribution_centres(spark.createDataFrame([("a", 1, 0.0, -40.0), ("b", 2, 1.0, -41.0)], schema)).collect()
    assert [r["distance_km"] for r in found] == pytest.approx([0, 0], abs=0.1)
    assert places.distribution_centres(spark.createDataFrame([], schema)).count() == 0


def test_waiting_shares_of_a_worked_table(spark):
    def day(n):
        return dt.datetime(2018, 1, 1) + dt.timedelta(days=n)

    # State A: delivered after 2, 2 and 5 days, one has waited 3 days on the last one, the 10th, one lost, one canceled.
    orders = [(1, "delivered", day(0), day(2), 2), (1, "delivered", day(1), day(3), 2), (1, "delivered", day(5), day(10), 5),
              (1, "shipped", day(7), None, None), (1, "delivered", day(1), None, None), (1, "canceled", day(1), None, None),
              (2, "delivered", day(4), day(4), 0), (2, "delivered", day(4), day(3), -1), (2, None, day(4), day(6), 2)]
    fact = spark.createDataFrame(orders, "customer_key long, order_status string, purchased_at timestamp_ntz, delivered_at timestamp_ntz, delivery_days long")
    people = spark.createDataFrame([(1, "A"), (2, None)], "customer_key long, state string")
    found = {(r["state"], r["days"]): tuple(r)[2:] for r in delivery.delivery_time_survival(fact, people).collect()}
    assert found == {("A", 2): (4, 2, 0.5), ("A", 5): (1, 1, 0.0), (None, 0): (1, 1, 0.0)}


def test_late_risk_tells_late_orders_and_ignores_their_outcome(spark, data_root):
    s = jobs.stored_layers(spark, f"{data_root}/sf0.1").silver
    tables = [s[name] for name in ("orders", "customers", "order_items", "products", "sellers", "geolocation")]
    placed = delivery.placed_orders(*tables).checkpoint()
    rows = delivery.late_delivery_risk(placed).collect()
    late, punctual = ([r["late_risk"] for r in rows if r["is_late"] is outcome] for outcome in (True, False))
    share = placed.where("delivered_at < '2018-05-01'").agg(F.avg(F.col("is_late").cast("int"))).first()[0]
    error = sum((1 - p) ** 2 for p in late) + sum(p * p for p in punctual)
    assert error <= 1.02 * (len(late) * (1 - share) ** 2 + len(punctual) * share**2)
    assert sum((p > q) + (p == q) / 2 for p in late for q in punctual) >= 0.65 * len(late) * len(punctual)
    assert all(r["late_risk"] is not None for r in rows) and any(r["is_late"] is None for r in rows)
    # Scored orders change their outcome; nobody's risk changes.
    scored = F.col("purchased_at") >= F.lit("2018-05-01").cast("timestamp_ntz")
    changed = placed.withColumns({
        "delivered_at": F.when(scored, None).otherwise(F.col("delivered_at")),
        "is_late": F.when(scored, ~F.col("is_late")).otherwise(F.col("is_late")),
    })
    again = {r["order_id"]: r["late_risk"] for r in delivery.late_delivery_risk(changed).collect()}
    assert again == pytest.approx({r["order_id"]: r["late_risk"] for r in rows})


def test_late_risk_without_anything_to_learn_from(spark, data_root):
    s = jobs.stored_layers(spark, f"{data_root}/sf0.1").silver
    tables = [s[name] for name in ("orders", "customers", "order_items", "products", "sellers", "geolocation")]
    placed = delivery.placed_orders(*tables).limit(5)
    risks = {r["late_risk"] for r in delivery.late_delivery_risk(placed, dt.date(2000, 1, 1)).collect()}
    assert risks == {0.0}
