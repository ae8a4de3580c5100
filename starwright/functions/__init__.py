"""Column expressions shared by the jobs; all are built-in Spark functions."""

from starwright.functions.dates import date_key, day_diff, weekday_sunday_zero, year_month
from starwright.functions.numeric import exact_div, exact_mean, exact_rate, rounded, share_pct
from starwright.functions.text import normalise_place, strip_accents, trim_spaces

__all__ = [
    "date_key",
    "day_diff",
    "weekday_sunday_zero",
    "year_month",
    "exact_div",
    "exact_mean",
    "exact_rate",
    "rounded",
    "share_pct",
    "normalise_place",
    "strip_accents",
    "trim_spaces",
]
