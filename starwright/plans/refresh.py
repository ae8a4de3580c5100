"""A warehouse that is refreshed by deliveries instead of rebuilt.

The order-level tables are stored by the month in which an order was placed.
A delivery brings new and changed orders with everything that belongs to them;
its version of an order replaces the stored one in every table.  Only months
that hold such orders are read and written again, so a refresh costs as much as
the delivery and its months, not as much as the history.

Layout under a root (nothing is changed in place)::

    <root>/<version>/<table>/part=<month>/    months written by that version
    <root>/_versions/                         one record per version: where each table's months lie

A version becomes visible when its record is appended, after all its tables
were written.  Customer keys are given once, in order of the ids of one
delivery's new people, and are only ever appended.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import year_month
from starwright.operators.ranking import surrogate_key
from starwright.plans import gold, silver
from starwright.sources import runs

_VERSION = "version string, number int, published_at timestamp_ntz, content string, parts array<struct<table: string, part: string, path: string>>"
# What identifies the rows that a delivery replaces.
REPLACED_BY = {
    "orders": "order_id",
    "order_items": "order_id",
    "payments": "order_id",
    "reviews": "order_id",
    "quarantine": "order_id",
    "fact_orders": "order_id",
    "customers": "customer_id",
}
NO_MONTH = "none"


def month_of(time: Column | str) -> Column:
    return F.coalesce(year_month(time), F.lit(NO_MONTH))


@dataclass
class Store:
    """One version of the stored tables."""

    spark: SparkSession
    root: str
    number: int = 0  # of deliveries merged so far
    parts: list[tuple[str, str, str]] = field(default_factory=list)  # table, month, path
    content: str | None = None  # of the latest delivery, as ``content_of`` tells it

    @classmethod
    def current(cls, spark: SparkSession, root: str) -> Store:
        """The latest version under ``root``; an empty one before the first delivery."""
        root = root.rstrip("/")
        try:
            last = spark.read.schema(_VERSION).json(f"{root}/_versions").orderBy(F.col("number").desc()).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None
        return cls(spark, root, last["number"], [tuple(p) for p in last["parts"]], last["content"]) if last else cls(spark, root)

    def table(self, name: str) -> DataFrame | None:
        """A stored table; None if nothing was ever stored in it."""
        paths = [path for table, _, path in self.parts if table == name]
        return self.spark.read.parquet(*paths) if paths else None

    def publish(self, version: str, at: dt.datetime) -> None:
        record = self.spark.createDataFrame([(version, self.number, at, self.content, self.parts)], _VERSION)
        record.coalesce(1).write.mode("append").json(f"{self.root}/_versions")


def content_of(delivery: dict[str, DataFrame]) -> str:
    """Row counts and hash sums of a delivery's tables; equal for equal rows in any order."""
    sums = [
        df.agg(F.concat_ws(":", F.lit(name), F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).alias("of_table"))
        for name, df in sorted(delivery.items())
    ]
    return ",".join(row["of_table"] for row in reduce(DataFrame.unionAll, sums).collect())


def _write_parts(folder: str, name: str, rows: DataFrame) -> list[tuple[str, str, str]]:
    """Write rows by ``month``; the parts written."""
    path = f"{folder}/{name}"
    # The month stays a column of the files, which are read one part at a time.
    rows.withColumn("part", F.col("month")).repartition("part").write.partitionBy("part").option("compression", "zstd").parquet(path)
    months = rows.sparkSession.read.parquet(path).select("month").distinct().collect()  # as many as the calendar has
    return [(name, month, f"{path}/part={month}") for (month,) in sorted(months)]


def _replace(store: Store, folder: str, name: str, new: DataFrame, keys: DataFrame) -> list[tuple[str, str, str]]:
    """Parts of a table after rows with any of ``keys`` gave way to the new ones."""
    stored, key = store.table(name), REPLACED_BY[name]
    kept_parts = [part for part in store.parts if part[0] == name]
    if stored is not None:
        outdated = stored.select(key, "month").join(keys, key, "left_semi").select("month")
        months = [row["month"] for row in outdated.union(new.select("month")).distinct().collect()]
        new = stored.where(F.col("month").isin(months)).join(keys, key, "left_anti").unionByName(new)
        kept_parts = [part for part in kept_parts if part[1] not in months]
    return kept_parts + (_write_parts(folder, name, new) if not new.isEmpty() else [])


def _customer_keys(store: Store, customers: DataFrame) -> DataFrame:
    """Keys of people who have none yet; they follow those given before."""
    people, known = customers.select("customer_unique_id").distinct(), store.table("customer_keys")
    last = 0
    if known is not None:
        people = people.join(known, "customer_unique_id", "left_anti")
        last = known.agg(F.max("customer_key")).first()[0] or 0
    numbered = surrogate_key(people, ["customer_unique_id"], "customer_key")
    return numbered.withColumn("customer_key", F.col("customer_key") + last)


def merge_delivery(spark: SparkSession, root: str, raw: dict[str, DataFrame], at: dt.datetime | None = None) -> Store:
    """Merge raw orders and what belongs to them into the store; the new version.

    ``raw`` holds shop_orders, customers, order_items, order_payments and
    order_reviews.  An order that is sent to quarantine leaves all tables but
    the ledger.  A delivery that is the latest one again is not merged twice.
    """
    at = at or runs.utc_now()
    before, content = Store.current(spark, root), content_of(raw)
    if before.content == content:
        return before
    version = runs.new_run_id(at)
    folder = f"{before.root}/{version}"

    def staged(name: str, df: DataFrame) -> DataFrame:
        runs.write_table(df, f"{folder}/delivery/{name}")
        return spark.read.parquet(f"{folder}/delivery/{name}")

    orders = staged("orders", silver.clean_orders(raw["shop_orders"]))
    customers = staged("customers", silver.clean_customers(raw["customers"]))
    items = staged("order_items", silver.clean_order_items(raw["order_items"], orders))
    payments = staged("payments", silver.clean_payments(raw["order_payments"], orders))
    reviews = staged("reviews", silver.latest_review(raw["order_reviews"], orders))
    new_keys = staged("customer_keys", _customer_keys(before, customers).withColumn("month", F.lit(version)))
    known = before.table("customer_keys")
    keys = new_keys if known is None else known.unionByName(new_keys)

    months = staged(
        "months",
        raw["shop_orders"].groupBy("order_id").agg(
            F.min(month_of("order_purchase_timestamp")).alias("month"), F.min("customer_id").alias("customer_id")
        ),
    )
    of_order = months.drop("customer_id")
    ledger = silver.quarantine_ledger(raw["shop_orders"], raw["order_payments"], at)
    ledger = ledger.withColumn("order_id", F.substring_index("record_id", "#", 1))
    measures = gold.order_measures(orders, customers, keys, reviews, payments)
    facts = gold.fact_orders(measures, items).join(keys.drop("month"), "customer_key")
    new = {
        "orders": orders.join(of_order, "order_id"),
        "order_items": items.join(of_order, "order_id"),
        "payments": payments.join(of_order, "order_id"),
        "reviews": reviews.join(of_order, "order_id"),
        "quarantine": ledger.join(of_order, "order_id", "left").fillna(NO_MONTH, ["month"]),
        "fact_orders": facts.join(of_order, "order_id").withColumn("delivery", F.lit(before.number + 1)),
        "customers": customers.join(months.drop("order_id"), "customer_id", "left").fillna(NO_MONTH, ["month"]),
    }
    # Payments may name orders that no delivery has; their ledger entries are replaced too.
    rejected = ledger.select("order_id").union(months.select("order_id")).distinct()
    replaced = {name: of_order.select("order_id") for name in new} | {
        "customers": customers.select("customer_id").distinct(),
        "quarantine": rejected,
    }
    written = runs.run_concurrently(
        {name: (lambda n=name: _replace(before, folder, n, new[n], replaced[n])) for name in new}
    )
    parts = [part for of_table in written.values() for part in of_table]
    parts += [part for part in before.parts if part[0] == "customer_keys"]
    if not new_keys.isEmpty():
        parts.append(("customer_keys", version, f"{folder}/delivery/customer_keys"))
    after = Store(spark, before.root, before.number + 1, parts, content)
    after.publish(version, at)
    return after


def dim_customer(store: Store, centroids: DataFrame) -> DataFrame:
    """People with the keys they were given first; everything else as in a full build."""
    keys = store.table("customer_keys").drop("month")
    people = gold.people(store.table("customers")).join(keys, "customer_unique_id")
    return people.join(centroids, "zip_prefix", "left").select(
        "customer_key", "customer_unique_id", "zip_prefix", "city", "state", "lat", "lng"
    )


def order_facts(store: Store) -> DataFrame:
    """The order fact, with the person and the delivery that brought each order."""
    return store.table("fact_orders").select(
        "order_id", "customer_key", "customer_unique_id", "order_status", "purchased_at", "delivered_at", "items",
        "items_value", "freight_value", "payment_value", "is_late", "review_score", "delivery",
    )
