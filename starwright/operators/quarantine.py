"""Rule-based quarantine: rejected records become ledger entries.

A ledger entry names the source table, the rejected record's id, the reason
and the run time.  It never carries the row payload, and the ledger is
rebuilt from scratch on every run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER_COLUMNS = ("source_table", "record_id", "reason", "quarantined_at")
LEDGER_SCHEMA = "source_table string, record_id string, reason string, quarantined_at timestamp_ntz"


def utc_time(at: dt.datetime) -> Column:
    """A zone-less time as it stands, whatever the zones of host and session."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def ledger_entries(
    df: DataFrame, rule: Column, source_table: str, record_id: Column, reason: str, at: dt.datetime
) -> DataFrame:
    """One ledger row per row of ``df`` for which ``rule`` is true.

    A NULL rule value is not a rejection.  Repeated rows give repeated entries.
    """
    return df.where(rule).select(
        F.lit(source_table).alias("source_table"),
        record_id.cast("string").alias("record_id"),
        F.lit(reason).alias("reason"),
        utc_time(at).alias("quarantined_at"),
    )


def ledger(*entries: DataFrame) -> DataFrame:
    """Bag union of ledger entry sets, keeping every row."""
    out = entries[0].select(*LEDGER_COLUMNS)
    for more in entries[1:]:
        out = out.unionByName(more.select(*LEDGER_COLUMNS))
    return out


def summary(ledger_df: DataFrame) -> DataFrame:
    """Ledger rows per (source_table, reason)."""
    return ledger_df.groupBy("source_table", "reason").agg(F.count(F.lit(1)).alias("records"))
