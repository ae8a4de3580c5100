"""Referentially consistent subsets and seeded samples.

A subset starts from a set of keys and follows references with semi joins,
so every kept child names a kept parent and nothing is duplicated.  Samples
are exact-size and repeatable: keys are ordered by a seeded hash with the key
itself as tie-break, a total order, so the first n do not depend on how the
input is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def hash_sample_keys(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly min(n, distinct non-NULL keys) distinct keys, chosen by a seeded
    64-bit hash.  Each key has the same chance; the same seed and input give
    the same set however the input is split or ordered."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    scored = keys.withColumn("__h", F.xxhash64(F.lit(seed), F.col(key)))
    # A top-n over a total order: every task keeps only its n smallest keys
    # and the final merge holds n rows at a time, so the cost is one pass over
    # the keys and memory in n (a sample size, a few thousand), not in the data.
    return scored.orderBy(F.col("__h").asc(), F.col(key).asc()).limit(n).select(key)


def keep_referenced(df: DataFrame, col: str, keys: DataFrame, key_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``col`` occurs in ``keys`` (a semi join)."""
    k = keys.select(F.col(key_col or col).alias("__k")).where(F.col("__k").isNotNull())
    return df.join(k, df[col] == k["__k"], "left_semi")


def first_n_per_group(df: DataFrame, group: str, order: Sequence[Column], n: int) -> DataFrame:
    """At most ``n`` rows per group, the first in ``order``; exact repeats
    are separate rows.  Planned with a group limit before the shuffle."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")
