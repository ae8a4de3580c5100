"""Distributed ordering: gap-free row numbers, n-tiles and exact medians.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) moves
every row into a single task.  The operators here get the same answers with
work spread over all tasks:

1. range-partition the rows on the full sort key (grouping columns first),
   so that each task holds one contiguous slice of the order and a hot group
   is split across several tasks;
2. sort each slice locally and number its rows with
   ``monotonically_increasing_id``, which is consecutive within a partition;
3. count the rows of every (partition, group) slice - a table with one row
   per slice, i.e. about (groups + partitions) rows - and turn those counts
   into the number of the group's rows in earlier partitions;
4. join the offsets back and add them to the local position.

The result is each row's 1-based position within its group, plus the group
size, from which n-tiles and medians follow with plain column arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__sw_part"
_SEQ = "__sw_seq"
_N = "__sw_n"
_FIRST = "__sw_first"
_BEFORE = "__sw_before"


def _idiv(a: Column, b: Column | int) -> Column:
    """Integer division of a non-negative ``a`` by a positive ``b``, exact."""
    b = F.lit(b) if isinstance(b, int) else b
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def _join_slices(rows: DataFrame, slices: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Attach per-slice columns to every row, matching NULL group values too.

    The slice table is derived from ``rows``; its key columns are renamed
    first so the self-join is unambiguous.
    """
    renamed = slices.select(
        *[F.col(c).alias(f"__sw_k{i}") for i, c in enumerate(cols)],
        *[c for c in slices.columns if c not in cols],
    )
    cond = [rows[c].eqNullSafe(renamed[f"__sw_k{i}"]) for i, c in enumerate(cols)]
    joined = rows.join(renamed, cond, "inner")
    return joined.drop(*[f"__sw_k{i}" for i in range(len(cols))])


def _pinned_slices(df: DataFrame, keys: Sequence[Column], partitions: int | None) -> DataFrame:
    """Range-partition and locally sort ``df`` on ``keys``, then pin the result.

    Range boundaries come from sampling the input, and the input's row order
    is not fixed when it comes out of a shuffle.  The slice counts and the
    rows they are joined back to must see exactly the same partitions, so
    the sorted slices are checkpointed (reliably, to the session's
    checkpoint directory) and both are computed from that one copy.  It also
    makes the positions survive the loss of an executor unchanged.
    """
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    pinned = ranged.sortWithinPartitions(*keys).checkpoint(eager=True)
    return pinned.withColumn(_PART, F.spark_partition_id()).withColumn(
        _SEQ, F.monotonically_increasing_id()
    )


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    position: str = "position",
    group_size: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``position`` (1..n within each group, in ``order``) to every row.

    ``order`` should make rows unique within a group (add a key column as
    the last tie-break) so that positions are repeatable.  Rows with a NULL
    group value form one group.  ``group_size`` optionally adds the group's
    row count.  Without groups this is a global, gap-free row number.
    """
    group = list(group)
    keys = [F.col(g).asc_nulls_last() for g in group] + list(order)
    local = _pinned_slices(df, keys, partitions)
    slices = local.groupBy(_PART, *group).agg(
        F.count(F.lit(1)).alias(_N), F.min(_SEQ).alias(_FIRST)
    )
    earlier = Window.partitionBy(*group).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = slices.withColumn(_BEFORE, F.coalesce(F.sum(_N).over(earlier), F.lit(0)))
    if group_size:
        offsets = offsets.withColumn(group_size, F.sum(_N).over(Window.partitionBy(*group)))
    offsets = offsets.drop(_N)
    if not group:
        # One row per partition: a proven bound, so the broadcast is safe.
        offsets = F.broadcast(offsets)
    joined = _join_slices(local, offsets, [_PART, *group])
    return joined.withColumn(
        position, (F.col(_BEFORE) + F.col(_SEQ) - F.col(_FIRST) + 1).cast("bigint")
    ).drop(_PART, _SEQ, _FIRST, _BEFORE)


def surrogate_key(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Gap-free keys 1..N in ``order``, placed as the first column.

    Keys depend on membership: adding or removing a row shifts later keys.
    """
    order_cols = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]
    numbered = with_positions(df, order_cols, position=name)
    return numbered.select(name, *[c for c in df.columns])


def tile_of(position: Column | str, size: Column | str, tiles: int) -> Column:
    """Tile (1..tiles) of the row at ``position`` among ``size`` ordered rows.

    Tiles hold equal counts and earlier tiles take one extra row each while
    the remainder lasts (7 rows in 5 tiles: 2, 2, 1, 1, 1), like SQL NTILE.
    """
    i = F.col(position) if isinstance(position, str) else position
    n = F.col(size) if isinstance(size, str) else size
    q = _idiv(n, tiles)
    r = n - q * tiles
    big = r * (q + 1)
    head = _idiv(i - 1, q + 1) + 1
    tail = r + _idiv(i - 1 - big, F.greatest(q, F.lit(1))) + 1
    return F.when(i <= big, head).otherwise(tail).cast("int")


def with_tiles(
    df: DataFrame,
    order: Sequence[Column],
    tiles: int,
    name: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add an NTILE-style tile number over ``order`` (optionally per group)."""
    pos, size = "__sw_pos", "__sw_size"
    ranked = with_positions(df, order, group=group, position=pos, group_size=size)
    return ranked.withColumn(name, tile_of(pos, size, tiles)).drop(pos, size)


def group_medians(df: DataFrame, group: Sequence[str], values: Sequence[str], step: float = 0.01) -> DataFrame:
    """Exact median of each of the ``values`` per group (the mean of the two
    middle values for an even count).  NULL values are ignored; repeated
    values all count.

    Values are first counted in steps of ``step``; only those in the steps that
    hold a group's middle are then sorted.  Choose ``step`` so that a group
    spans a few to some thousand steps.  A very large group is spread over
    several tasks by the range partitioning of ``with_positions``, and so are
    many copies of one value, which an input number tells apart.
    """
    pos, column, value, copy, middle = "__sw_pos", "__sw_column", "__sw_value", "__sw_copy", "__sw_middle"
    middles = _middle_steps(df, group, values, step).cache()
    middles.count()  # so that Spark knows how small the table is when it plans the join
    each = [F.struct(F.col(v).alias(value), F.col(f"{middle}{i}").alias(middle)) for i, v in enumerate(values)]
    rows = _join_slices(df.select(*group, *values), middles, group).select(*group, F.posexplode(F.array(*each)).alias(column, "cell"))
    near = rows.select(*group, column, f"cell.{value}", f"cell.{middle}.*").where(
        _step_of(value, step).between(F.col("first"), F.col("last"))
    )
    ranked = with_positions(
        near.withColumn(copy, F.monotonically_increasing_id()),
        [F.col(value).asc(), F.col(copy).asc()],
        group=[*group, column],
        position=pos,
    )
    middles.unpersist()  # the ranked rows are stored
    place = F.col(pos) + F.col("before")
    found = ranked.where((place == _lower_middle("size")) | (place == _upper_middle("size")))
    return found.groupBy(*group).agg(
        *[F.avg(F.when(F.col(column) == i, F.col(value))).alias(name) for i, name in enumerate(values)]
    )


def _lower_middle(size: str) -> Column:
    return _idiv(F.col(size) + 1, 2)


def _upper_middle(size: str) -> Column:
    return _idiv(F.col(size), 2) + 1


def _step_of(value: str, step: float) -> Column:
    return F.rint(F.col(value) / F.lit(step))


def _middle_steps(df: DataFrame, group: Sequence[str], values: Sequence[str], step: float) -> DataFrame:
    """Per group and value column: the first and last step that hold a middle
    value, the number of values in earlier steps, and that of all values."""
    column, value, at, n = "__sw_column", "__sw_value", "__sw_step", "__sw_n"
    cells = df.select(*group, F.posexplode(F.array(*values)).alias(column, value)).where(F.col(value).isNotNull())
    counted = cells.groupBy(*group, column, _step_of(value, step).alias(at)).agg(F.count(F.lit(1)).alias(n))
    whole = Window.partitionBy(*group, column)
    until = F.sum(n).over(whole.orderBy(at))
    placed = counted.withColumns({"before": until - F.col(n), "until": until, "size": F.sum(n).over(whole)})
    held = placed.where((F.col("before") < _upper_middle("size")) & (F.col("until") >= _lower_middle("size")))
    bounds = F.struct(*[f(c).alias(name) for f, c, name in (
        (F.min, at, "first"), (F.max, at, "last"), (F.min, "before", "before"), (F.max, "size", "size"))])
    per_column = held.groupBy(*group, column).agg(bounds.alias("bounds"))
    return per_column.groupBy(*group).agg(
        *[F.max(F.when(F.col(column) == i, F.col("bounds"))).alias(f"__sw_middle{i}") for i in range(len(values))]
    )
