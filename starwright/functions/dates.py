"""Calendar expressions on zone-less timestamps.

Date keys are computed arithmetically from date parts so that no time-zone
conversion can shift a zone-less timestamp into another day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(col: Column | str) -> Column:
    """``yyyymmdd`` as an integer, e.g. 2017-03-05 12:00 -> 20170305."""
    d = F.to_date(_c(col))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_diff(start: Column | str, end: Column | str) -> Column:
    """Calendar days from ``start`` to ``end`` (midnights crossed), as bigint.

    23:59 on one day to 00:01 on the next is one day.  NULL if either is NULL.
    """
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start))).cast("bigint")


def weekday_sunday_zero(col: Column | str) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(_c(col)) - 1).cast("int")


def year_month(col: Column | str) -> Column:
    """'yyyy-MM' text of a date or timestamp, built from its parts; NULL stays NULL."""
    d = F.to_date(_c(col))
    return F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), F.month(d)))
