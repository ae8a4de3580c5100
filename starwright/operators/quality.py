"""Data-quality checks: each check describes the rows that violate it.

A check passes when it finds no violations.  A predicate that evaluates to
NULL is not a violation.  Checks come in two kinds:

* row checks - a predicate over one table; all row checks of a table are
  evaluated together in a single aggregate (``count_if`` per check), so the
  table is scanned once however many checks read it;
* set checks - a function returning a violations DataFrame (duplicated
  keys, orphans, reconciliation differences); its row count is the number
  of failing rows.

``run_checks`` turns a suite into one lazy DataFrame with a row per check;
collecting it evaluates every check in one Spark job and never stops early.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_SCHEMA = (
    "check_no int, check string, layer string, severity string, failing_rows bigint, passed boolean"
)
ERROR = "error"
WARN = "warn"

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """One named check.  Exactly one of ``predicate`` or ``violations`` is set.

    If each violation stands for several failing rows, ``counted_in`` names the
    column with their number.
    """

    name: str
    layer: str
    severity: str
    table: str | None = None
    predicate: Callable[[], Column] | None = None
    violations: Callable[[Tables], DataFrame] | None = None
    counted_in: str | None = None


# ---- set-check building blocks --------------------------------------------------------


def duplicated_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per key value occurring more than once, with its count.
    NULLs group together; keys may be composite."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def orphans(fact: DataFrame, key: str, dim: DataFrame, dim_key: str | None = None) -> DataFrame:
    """Fact rows whose ``key`` has no row in ``dim``; a NULL key is an orphan."""
    keys = dim.select(F.col(dim_key or key).alias("__dim_key")).distinct()
    return fact.join(keys, fact[key] == keys["__dim_key"], "left_anti")


def unknown_keys(fact: DataFrame, key: str, dim: DataFrame, dim_key: str | None = None) -> DataFrame:
    """Keys without a row in ``dim``, and in how many fact ``rows`` they are.

    Rows are counted before they are shuffled, so a key costs one row of every task.
    """
    return orphans(fact.groupBy(key).agg(F.count("*").alias("rows")), key, dim, dim_key)


def missing_from(upstream: DataFrame, downstream: DataFrame, key: str) -> DataFrame:
    """Upstream rows whose key never reached ``downstream`` (NULL keys included)."""
    keys = downstream.select(F.col(key).alias("__down_key")).distinct()
    return upstream.join(keys, upstream[key] == keys["__down_key"], "left_anti")


def uncovered_keys(df: DataFrame, key: str, lookup: DataFrame, lookup_key: str | None = None) -> DataFrame:
    """Distinct values of ``key`` with no match in ``lookup`` (NULL once)."""
    return missing_from(df.select(key).distinct(), lookup.select(F.col(lookup_key or key).alias(key)), key)


def sums_differ(a: DataFrame, b: DataFrame, col: str, names: tuple[str, str]) -> DataFrame:
    """One row with both totals when they differ; none when equal or either is NULL."""
    left = a.agg(F.sum(col).alias(names[0]))
    right = b.agg(F.sum(col).alias(names[1]))
    return left.crossJoin(right).where(F.col(names[0]) != F.col(names[1]))


def within_tolerance_violations(
    df: DataFrame, actual: Column, expected: Column, tolerance: float | str, where: Column
) -> DataFrame:
    """Rows in scope whose absolute difference is strictly above ``tolerance``."""
    tol = F.lit(tolerance).cast("decimal(10,2)") if not isinstance(tolerance, float) else F.lit(tolerance)
    return df.where(where & (F.abs(actual - expected) > tol))


# ---- running a suite ------------------------------------------------------------------


def run_checks(tables: Tables, suite: Sequence[Check]) -> DataFrame:
    """Evaluate every check of ``suite`` and return one row per check, in
    suite order, numbered from 1."""
    counts: list[DataFrame] = []
    by_table: dict[str, list[tuple[int, Check]]] = {}
    for no, check in enumerate(suite, start=1):
        if check.predicate is not None:
            by_table.setdefault(check.table, []).append((no, check))
        else:
            rows = F.coalesce(F.sum(check.counted_in), F.lit(0)) if check.counted_in else F.count("*")
            failing = check.violations(tables).agg(rows.alias("failing_rows"))
            counts.append(failing.select(F.lit(no).alias("check_no"), "failing_rows"))
    for table, checks in by_table.items():
        fused = tables[table].agg(
            *[F.count_if(c.predicate()).alias(f"c{no}") for no, c in checks]
        )
        pairs = ", ".join(f"{no}, c{no}" for no, _ in checks)
        stacked = fused.selectExpr(f"stack({len(checks)}, {pairs}) as (check_no, failing_rows)")
        counts.append(stacked)
    all_counts = counts[0]
    for more in counts[1:]:
        all_counts = all_counts.unionByName(more)
    meta = all_counts.sparkSession.createDataFrame(
        [(no, c.name, c.layer, c.severity) for no, c in enumerate(suite, start=1)],
        "check_no int, check string, layer string, severity string",
    )
    joined = F.broadcast(meta).join(all_counts, "check_no", "left")
    return joined.select(
        F.col("check_no").cast("int"),
        "check",
        "layer",
        "severity",
        F.col("failing_rows").cast("bigint"),
        (F.col("failing_rows") == 0).alias("passed"),
    ).orderBy("check_no")


def gate(results: DataFrame) -> DataFrame:
    """One row: passed checks, failed warnings, failed errors, total, and
    whether publishing may proceed (no failed error check)."""
    failed = ~F.col("passed")
    return results.agg(
        F.count_if(F.col("passed")).alias("passed"),
        F.count_if(failed & (F.col("severity") == WARN)).alias("warnings"),
        F.count_if(failed & (F.col("severity") == ERROR)).alias("errors"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("publish", F.col("errors") == 0)
