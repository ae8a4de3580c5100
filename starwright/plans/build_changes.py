"""What a rebuild changed in the gold tables, column by column."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NATURAL_KEYS = {
    "dim_customer": ["customer_unique_id"],
    "dim_seller": ["seller_id"],
    "dim_product": ["product_id"],
    "dim_date": ["date_key"],
    "fact_sales": ["order_id", "order_item_id"],
    "fact_orders": ["order_id"],
}
SURROGATE_KEYS = {"dim_customer": "customer_key", "dim_seller": "seller_key", "dim_product": "product_key"}


def table_changes(
    old: DataFrame, new: DataFrame, keys: list[str], meanings: Mapping[str, tuple[DataFrame, DataFrame]] | None = None
) -> DataFrame:
    """Rows added and removed, and for each other column of ``new`` how many matched rows changed.

    NULL equals NULL in a column; a row whose key is NULL matches no other.
    ``meanings`` names columns that hold numbers given anew by every build, with
    what these stand for in the old and in the new one (``number``, ``meant``).
    """
    meanings = meanings or {}
    columns = [c for c in new.columns if c not in keys]
    before, after = (rows.select(*keys, F.struct(*columns).alias(side)) for rows, side in ((old, "before"), (new, "after")))
    matched = F.col("before").isNotNull() & F.col("after").isNotNull()
    changed = [
        F.lit(None).cast("bigint") if c in meanings else F.count_if(matched & ~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")))
        for c in columns
    ]
    counts = before.join(after, keys, "full").agg(
        F.count_if(F.col("before").isNull()).alias("added"),
        F.count_if(F.col("after").isNull()).alias("removed"),
        F.count_if(matched).alias("matched"),
        F.array(*[F.struct(F.lit(c).alias("column"), n.alias("changed")) for c, n in zip(columns, changed, strict=True)]).alias("columns"),
    )
    found = counts.select("added", "removed", "matched", F.inline("columns"))
    if meanings:
        renamed = _changed_meanings(old, new, keys, meanings).withColumnRenamed("changed", "meant_changed")
        found = found.join(renamed, "column", "left").withColumn("changed", F.coalesce("changed", "meant_changed"))
    return found.select("column", "added", "removed", "changed", (F.col("matched") - F.col("changed")).alias("unchanged"))


def _changed_meanings(
    old: DataFrame, new: DataFrame, keys: list[str], meanings: Mapping[str, tuple[DataFrame, DataFrame]]
) -> DataFrame:
    """Per column, in how many matched rows the old and the new number mean different things.

    Pairs of numbers are counted before they are looked up, so no whole row is moved for that.
    """
    before, after = (
        rows.select(*keys, F.array(*[F.col(c).cast("bigint") for c in meanings]).alias(side))
        for rows, side in ((old, "before"), (new, "after"))
    )
    pairs = before.join(after, keys).select(F.posexplode(F.arrays_zip("before", "after")).alias("no", "pair"))
    pairs = pairs.groupBy("no", "pair.before", "pair.after").agg(F.count(F.lit(1)).alias("rows"))
    parts = []
    for no, (column, sides) in enumerate(meanings.items()):
        meant = pairs.where(F.col("no") == no)
        for side, names in zip(("before", "after"), sides, strict=True):
            meant = meant.join(names.select(F.col("number").alias(side), F.col("meant").alias(f"{side}_meant")), side, "left")
        differs = ~F.col("before_meant").eqNullSafe(F.col("after_meant"))
        rows = F.coalesce(F.sum(F.when(differs, F.col("rows"))), F.lit(0))
        parts.append(meant.agg(rows.alias("changed")).select(F.lit(column).alias("column"), "changed"))
    return reduce(DataFrame.unionAll, parts)


def gold_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """``table_changes`` of all gold tables of two builds; new surrogate keys alone are no change."""

    def names(gold: dict[str, DataFrame], dimension: str) -> DataFrame:
        return gold[dimension].select(
            F.col(SURROGATE_KEYS[dimension]).alias("number"), F.col(NATURAL_KEYS[dimension][0]).alias("meant")
        )

    found = []
    for name, keys in NATURAL_KEYS.items():
        own = SURROGATE_KEYS.get(name, "")
        before, after = old[name].drop(own), new[name].drop(own)
        meanings = {key: (names(old, d), names(new, d)) for d, key in SURROGATE_KEYS.items() if key in after.columns}
        found.append(table_changes(before, after, keys, meanings).select(F.lit(name).alias("table"), "*"))
    return reduce(DataFrame.unionAll, found)
