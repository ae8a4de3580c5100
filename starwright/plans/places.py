"""Where goods should be stored, and which sellers are near to buyers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.plans.insights import EARTH_RADIUS_KM, haversine_km
from starwright.plans.reports import active

CENTRES = 5
# Independent first guesses, and how often each is improved at most.
STARTS, IMPROVEMENTS = 12, 60
# Shortest angle that counts (about 60 m), so that a centre can leave a zip it stands on.
_LEAST_ANGLE = 1e-5
# Sizes of grid cells in degrees; the last is larger than the earth.
CELLS = (1 / 16, 1 / 4, 1.0, 4.0, 16.0, 360.0)
# Sellers up to a metre farther away count as equally near.
TIE_KM = 0.001

Point = tuple[float, float, float]


def demand_by_zip(orders: DataFrame, customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Active orders of every zip that has a centre point."""
    bought = orders.where(active()).join(customers.select("customer_id", "zip_prefix"), "customer_id")
    return bought.groupBy("zip_prefix").agg(F.count("*").alias("orders")).join(centroids, "zip_prefix")


def _improved(sites: list[Point], sums: dict[int, Point]) -> list[Point]:
    """Sites moved to the weighted mean of their zips; those without zips stay."""
    moved = [sums.get(i, site) for i, site in enumerate(sites)]
    return [tuple(v / math.hypot(*site) for v in site) for site in moved]


def distribution_centres(demand: DataFrame, centres: int = CENTRES, starts: int = STARTS) -> DataFrame:
    """The ``centres`` sites that bring goods closest to buyers, with the zips that each serves.

    ``demand`` has zip_prefix, orders, lat and lng.  What is kept small is the sum
    of orders times distance.  Every start begins with zips drawn by their
    orders and their distance to the sites it has, and then moves all sites to
    where their own zips need them, until no start gets better.  All starts
    share each pass over the zips; the driver holds only their sites.
    """
    spark = demand.sparkSession
    lat, lng = F.radians("lat"), F.radians("lng")
    points = demand.select(
        "zip_prefix", "orders", (F.cos(lat) * F.cos(lng)).alias("x"), (F.cos(lat) * F.sin(lng)).alias("y"), F.sin(lat).alias("z")
    ).checkpoint()

    def nearest(sites: list[list[Point]]) -> DataFrame:
        """Every zip with each start's nearest site and the angle to it."""
        table = spark.createDataFrame(list(enumerate(sites)), "start int, sites array<struct<x: double, y: double, z: double>>")

        def angle(site: Column, number: Column) -> Column:
            cosine = F.col("x") * site["x"] + F.col("y") * site["y"] + F.col("z") * site["z"]
            return F.struct(F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine))).alias("angle"), number.alias("site"))

        return points.crossJoin(F.broadcast(table)).withColumn("near", F.array_min(F.transform("sites", angle)))

    sites: list[list[Point]] = [[] for _ in range(starts)]
    for number in range(centres):
        # A draw in proportion to weights: the largest log(u) / weight wins.
        u = (F.pmod(F.xxhash64("zip_prefix", "start", F.lit(number)), F.lit(1 << 40)) + 1) / float((1 << 40) + 1)
        weight = F.col("orders") * F.greatest(F.coalesce("near.angle", F.lit(1.0)), F.lit(_LEAST_ANGLE))
        drawn = nearest(sites).groupBy("start").agg(F.max_by(F.struct("x", "y", "z"), F.struct(F.log(u) / weight, "zip_prefix")))
        for start, site in drawn.collect():
            sites[start].append(tuple(site))
    best, before = (math.inf, sites[0]), math.inf
    for _ in range(IMPROVEMENTS if sites[0] else 0):
        pull = F.col("orders") / F.greatest("near.angle", F.lit(_LEAST_ANGLE))
        sums = nearest(sites).groupBy("start", "near.site").agg(
            F.sum(F.col("orders") * F.col("near.angle")).alias("cost"), *[F.sum(pull * F.col(c)).alias(c) for c in "xyz"]
        ).collect()  # one row for each start and site
        costs = [sum(r["cost"] for r in sums if r["start"] == start) for start in range(starts)]
        best = min(best, *zip(costs, sites, strict=True))
        if sum(costs) > before * (1 - 1e-3):
            break
        before = sum(costs)
        sites = [
            _improved(own, {r["site"]: (r["x"], r["y"], r["z"]) for r in sums if r["start"] == start})
            for start, own in enumerate(sites)
        ]
    chosen = [(i, math.degrees(math.asin(z)), math.degrees(math.atan2(y, x))) for i, (x, y, z) in enumerate(best[1], 1)]
    table = spark.createDataFrame([(chosen,)], "centres array<struct<centre: int, lat: double, lng: double>>")

    def distance(site: Column) -> Column:
        return F.struct(haversine_km(F.col("lat"), F.col("lng"), site["lat"], site["lng"]).alias("km"), site.alias("at"))

    served = demand.crossJoin(F.broadcast(table)).withColumn("near", F.array_min(F.transform("centres", distance)))
    return served.select(
        "zip_prefix", "orders", F.col("near.at.centre").alias("centre"), F.col("near.at.lat").alias("centre_lat"),
        F.col("near.at.lng").alias("centre_lng"), F.col("near.km").alias("distance_km"),
    )


def nearest_points(points: DataFrame, targets: DataFrame) -> DataFrame:
    """For every point its nearest target: ``id``, ``target`` and ``distance_km``.

    Both sides have id, lat and lng.  Points are joined with the targets of their
    own grid cell and the eight around it.  A point that finds one nearer than
    any outside these cells can be is settled; the others try larger cells.
    """
    found, waiting = [], points
    for size in CELLS:
        row, column = (F.floor(F.col(c) / size) for c in ("lat", "lng"))
        around = F.array(*[F.struct((row + i).alias("row"), (column + j).alias("column")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
        there = targets.select(
            F.struct(row.alias("row"), column.alias("column")).alias("cell"), F.col("id").alias("target"),
            F.col("lat").alias("target_lat"), F.col("lng").alias("target_lng"),
        )
        km = haversine_km(F.col("lat"), F.col("lng"), F.col("target_lat"), F.col("target_lng"))
        near = waiting.withColumn("cell", F.explode(around)).join(there, "cell").withColumn("distance_km", km)
        # What lies outside is at least a cell's height or width away.
        reach = EARTH_RADIUS_KM * F.asin(F.cos(F.radians("lat")) * math.sin(math.radians(size)))
        limit = F.min("distance_km").over(Window.partitionBy("id")) + TIE_KM
        settled = (
            near.withColumn("limit", limit)
            .where((F.col("distance_km") <= F.col("limit")) & (F.lit(size == CELLS[-1]) | (F.col("limit") < reach)))
            .groupBy("id")
            .agg(F.min(F.struct("target", "distance_km")).alias("near"))
            .select("id", "near.target", "near.distance_km")
            .checkpoint()
        )
        found.append(settled)
        waiting = waiting.join(settled, "id", "left_anti").checkpoint()
        if waiting.isEmpty():
            break
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result


def nearest_seller_by_zip(customers: DataFrame, sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """The nearest seller zip of every customer zip, however far away; zips without a centre point are left out."""
    buyers = customers.groupBy("zip_prefix").agg(F.count_distinct("customer_unique_id").alias("customers")).checkpoint()
    offers = sellers.groupBy("zip_prefix").agg(F.count("*").alias("sellers")).checkpoint()

    def placed(zips: DataFrame) -> DataFrame:
        return zips.join(centroids, "zip_prefix").select(F.col("zip_prefix").alias("id"), "lat", "lng").checkpoint()

    near = nearest_points(placed(buyers), placed(offers))
    return (
        near.withColumnsRenamed({"id": "zip_prefix", "target": "seller_zip"})
        .join(buyers, "zip_prefix")
        .join(offers.withColumnRenamed("zip_prefix", "seller_zip"), "seller_zip")
        .select("zip_prefix", "customers", "seller_zip", "sellers", "distance_km")
    )
