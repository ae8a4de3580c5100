"""Exact ratios and half-away-from-zero rounding.

Reports round ratios of sums and counts.  Computing those ratios in binary
floating point and rounding afterwards misplaces values that sit on a
rounding boundary (1.005 is stored as 1.00499...).  These helpers keep the
arithmetic in decimals: both operands are widened to ``decimal(24,4)`` so
that Spark's division keeps at least 14 fractional digits, the quotient is
rounded half away from zero with ``round`` on the decimal, and only the
final value becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(24,4)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def exact_div(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a high-scale decimal; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_c(num).cast(_WIDE), _c(den).cast(_WIDE))


def rounded(value: Column | str, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, returned as double."""
    return F.round(_c(value), places).cast("double")


def share_pct(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` exactly (decimal), NULL when ``den`` is 0."""
    return exact_div(_c(num).cast(_WIDE) * 100, den)


def exact_mean(col: Column | str) -> Column:
    """Aggregate: mean of the non-NULL values as an exact decimal."""
    c = _c(col)
    return exact_div(F.sum(c.cast(_WIDE)), F.count(c))


def exact_rate(flag: Column | str) -> Column:
    """Aggregate: share of true among non-NULL flags, as an exact decimal."""
    c = _c(flag)
    return exact_div(F.count_if(c), F.count(c))
