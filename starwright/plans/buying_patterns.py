"""How people buy over time: addresses, baskets, prices and complaints.

These answer questions that need the order of events or several levels of
detail, which the star schema's reports don't keep.  Values are unrounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.dates import year_month
from starwright.functions.text import normalise_place
from starwright.plans.reports import active

# A word is a longest run of letters and decimal digits.
_WORD = r"[\p{L}\p{Nd}]+"
# Reviews with this score or less are negative.
NEGATIVE_SCORE = 2


def customer_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Periods in which a person's consecutive orders went to one zip.

    A period ends when the next one begins; going back to an earlier zip
    begins a new period.
    """
    in_time = Window.partitionBy("customer_unique_id").orderBy("purchased_at", "order_id")
    moved = F.row_number().over(in_time).eqNullSafe(1) | ~F.col("zip_prefix").eqNullSafe(F.lag("zip_prefix").over(in_time))
    people = customers.select("customer_id", "customer_unique_id", "zip_prefix")
    placed = orders.select("order_id", "customer_id", "purchased_at").join(people, "customer_id")
    periods = (
        placed.withColumn("moved", moved.cast("int"))
        .withColumn("period", F.sum("moved").over(in_time).cast("int"))
        .groupBy("customer_unique_id", "period")
        .agg(F.first("zip_prefix").alias("zip_prefix"), F.min("purchased_at").alias("valid_from"), F.count(F.lit(1)).alias("orders"))
    )
    by_period = Window.partitionBy("customer_unique_id").orderBy("period")
    return periods.select(
        "customer_unique_id",
        "period",
        "zip_prefix",
        "valid_from",
        F.lead("valid_from").over(by_period).alias("valid_to"),
        "orders",
        F.lead("period").over(by_period).isNull().alias("is_current"),
    )


def sales_cube(sales: DataFrame, customer_dim: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Active sales by month, customer state and category, with all subtotals.

    Orders and customers are counted anew at each level.  Each of them first
    gathers the few lowest rows it belongs to, so that only counts go up from
    there, as sums do.
    """
    day = F.col("purchase_date_key")
    month = F.when(day.isNotNull(), F.format_string("%04d-%02d", F.floor(day / 10000), F.floor(day / 100) % 100))
    lines = (
        sales.where(active())
        .join(customer_dim.select("customer_key", "state"), "customer_key", "left")
        .join(product_dim.select("product_key", "category"), "product_key", "left")
        .withColumn("year_month", month)
    )
    levels = ["year_month", "state", "category"]
    lowest = lines.groupBy(*levels).agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight")
    )
    subsets = [kept for n in range(len(levels) + 1) for kept in combinations(levels, n)]
    used = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in levels]).alias("used")

    def distinct(column: str, name: str) -> DataFrame:
        cells = F.collect_set(F.struct(*levels)).alias("cells")
        each = lines.where(F.col(column).isNotNull()).groupBy(column).agg(cells)
        counted = each.select(F.explode(F.flatten(F.array(*[_cells_at(kept, levels) for kept in subsets]))).alias("cell"))
        return counted.select("cell.*").groupBy("used", *levels).agg(F.count(F.lit(1)).alias(name))

    sums = lowest.cube(*levels).agg(used, *[F.sum(c).alias(c) for c in ("items", "revenue", "freight")])
    parts = sums.unionByName(distinct("order_id", "orders"), allowMissingColumns=True).unionByName(
        distinct("customer_key", "customers"), allowMissingColumns=True
    )
    return (
        parts.groupBy("used", *levels)
        .agg(
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("orders", "customers", "items")],
            *[F.sum(c).cast("decimal(20,2)").alias(c) for c in ("revenue", "freight")],
        )
        .select(
            F.when(F.col("used") == "", "total").otherwise(F.col("used")).alias("level"),
            *levels, "orders", "customers", "items", "revenue", "freight",
        )
    )


def _cells_at(kept: Sequence[str], levels: Sequence[str]) -> Column:
    """The distinct ``cells`` that are left when only the ``kept`` levels are told apart."""

    def cell(lowest: Column) -> Column:
        values = [(lowest[c] if c in kept else F.lit(None).cast("string")).alias(c) for c in levels]
        return F.struct(F.lit("+".join(kept)).alias("used"), *values)

    return F.array_distinct(F.transform("cells", cell))


def product_affinity(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Products bought in one order, and how much more often than by chance.

    Pairs are made within an order only, whose lines are few.
    """
    baskets = items.join(orders.where(active()), "order_id", "left_semi").select("order_id", "product_id").distinct()
    n = baskets.agg(F.count_distinct("order_id").alias("n"))
    each = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    first, second = (baskets.select("order_id", F.col("product_id").alias(f"product_{x}")) for x in "ab")
    together = (
        first.join(second, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    for x in "ab":
        together = together.join(each.select(F.col("product_id").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}")), f"product_{x}")
    return together.crossJoin(F.broadcast(n)).select(
        "product_a",
        "product_b",
        "orders",
        "orders_a",
        "orders_b",
        (F.col("orders") / F.col("orders_a")).alias("a_to_b"),
        (F.col("orders") / F.col("orders_b")).alias("b_to_a"),
        (F.col("orders") * F.col("n") / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
    )


def complaint_words(reviews: DataFrame) -> DataFrame:
    """Words of review messages, with how much they mark negative reviews.

    Case and accents don't matter; a word counts once per review.
    """
    words = F.array_distinct(F.regexp_extract_all(normalise_place("review_comment_message"), F.lit(_WORD), F.lit(0)))
    negative = F.coalesce(F.col("review_score") <= NEGATIVE_SCORE, F.lit(False)).cast("int")
    said = reviews.select(words.alias("words"), negative.alias("is_negative")).where(F.size("words") > 0)
    share = said.agg(F.avg("is_negative").alias("share"))
    return (
        said.select(F.explode("words").alias("word"), "is_negative")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("is_negative").alias("negative"))
        .crossJoin(F.broadcast(share))
        .select(
            "word",
            "reviews",
            "negative",
            (100 * F.col("negative") / F.col("reviews")).alias("negative_pct"),
            F.try_divide(F.col("negative") / F.col("reviews"), F.col("share")).alias("lift"),
        )
    )


def price_realisation(items: DataFrame, orders: DataFrame, price_list: DataFrame) -> DataFrame:
    """Every sold line with the list price in force when it was bought.

    Price entries become periods that don't overlap, the first of them before
    any entry, so a line meets one period at most.  Lines are joined and never
    gathered by product, so those of a much-sold one can be split over tasks.
    """
    start, end = F.col("valid_from"), F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    entries = price_list.dropDuplicates(["product_id", "valid_from"])
    unlisted = entries.groupBy("product_id").agg(F.min("valid_from").alias("end"))
    periods = entries.select("product_id", start.alias("start"), end.alias("end"), "list_price").unionByName(
        unlisted.select("product_id", F.lit(None).cast("timestamp_ntz").alias("start"), "end"), allowMissingColumns=True
    )
    lines = items.join(orders.select("order_id", F.col("purchased_at").alias("at")), "order_id").alias("line")
    # A line without a time of purchase falls into the period before any entry.
    within = F.coalesce(F.col("at") >= F.col("start"), F.col("start").isNull()) & F.coalesce(F.col("at") < F.col("end"), F.lit(True))
    same = F.col("line.product_id") == F.col("period.product_id")
    paired = lines.join(periods.alias("period"), same & within, "left").select(
        "order_id", "order_item_id", "line.product_id", "price", F.col("list_price").cast("decimal(10,2)").alias("list_price"),
        F.col("start").isNotNull().alias("in_force"), F.col("period.product_id").isNotNull().alias("has_entries"),
    )
    ratio = F.try_divide(F.col("price").cast("double"), F.col("list_price").cast("double"))
    return paired.select(
        "order_id",
        "order_item_id",
        "product_id",
        "price",
        "list_price",
        F.when(F.col("list_price").isNotNull(), "listed")
        .when(F.col("in_force"), "off list")
        .when(F.col("has_entries"), "not yet listed")
        .otherwise("never listed")
        .alias("listing"),
        (100 * (ratio - 1)).alias("difference_pct"),
    )


def catalogue_growth(products: DataFrame, price_list: DataFrame) -> DataFrame:
    """Products launched and on offer per category and month, with list prices.

    Each product adds its changes from month to month; running sums of these
    changes per category give what is on offer at the end of a month.
    """
    month = F.trunc("valid_from", "month")
    entries = price_list.join(products.select("product_id", "category"), "product_id").withColumn("month", month)
    by_month = Window.partitionBy("product_id").orderBy("month")
    # Decimals keep running sums of prices free of rounding errors.
    price = F.max_by("list_price", "valid_from").cast("decimal(28,10)")
    monthly = (
        entries.groupBy("product_id", "category", "month")
        .agg(price.alias("price"), F.count("list_price").alias("priced"))
        .withColumn("before", F.lag("price").over(by_month))
        .withColumn("priced_so_far", F.sum("priced").over(by_month))
    )
    launched = (F.col("priced") > 0) & (F.col("priced") == F.col("priced_so_far"))
    changes = monthly.groupBy("category", "month").agg(
        F.count_if(launched).alias("launched"),
        F.sum(F.col("price").isNotNull().cast("int") - F.col("before").isNotNull().cast("int")).alias("change"),
        F.sum(F.coalesce("price", F.lit(0)) - F.coalesce("before", F.lit(0))).alias("price_change"),
    )
    span = changes.agg(F.min(F.when(F.col("launched") > 0, F.col("month"))).alias("first"), F.max("month").alias("last"))
    grid = (
        changes.where(F.col("launched") > 0).select("category").distinct()
        .crossJoin(F.broadcast(span))
        .select("category", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    )
    so_far = Window.partitionBy("category").orderBy("month")
    filled = grid.join(changes, ["category", "month"], "left").na.fill(0, ["launched", "change"])
    return (
        filled.withColumn("on_offer", F.sum("change").over(so_far))
        .withColumn("prices", F.sum(F.coalesce("price_change", F.lit(0))).over(so_far))
        .select(
            year_month("month").alias("year_month"),
            "category",
            "launched",
            "on_offer",
            "change",
            F.try_divide(F.col("prices").cast("double"), F.col("on_offer")).alias("avg_list_price"),
        )
    )
