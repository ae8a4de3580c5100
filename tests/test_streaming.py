"""The bronze order stream resumes after a stop without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import os

from starwright.sources.schemas import RAW_SCHEMAS
from starwright.streaming.bronze_orders import ingest_available


def _orders(spark, start: int, count: int):
    t = dt.datetime(2018, 3, 1, 12, 0)
    rows = [
        (f"o{i}", f"c{i % 7}", "delivered" if i % 3 else None, t, None, None, None, t)
        for i in range(start, start + count)
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"])


def test_restart_picks_up_only_new_files(spark, scratch_dir):
    source = os.path.join(scratch_dir, "incoming")
    bronze = os.path.join(scratch_dir, "bronze")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    _orders(spark, 0, 30).coalesce(1).write.parquet(os.path.join(source, "part=a"))
    _orders(spark, 30, 20).coalesce(1).write.parquet(os.path.join(source, "part=b"))
    first = ingest_available(spark, source, bronze, checkpoint, files_per_batch=1)
    assert first.count() == 50
    # Run again with nothing new: nothing is written twice.
    assert ingest_available(spark, source, bronze, checkpoint).count() == 50
    _orders(spark, 50, 25).coalesce(1).write.parquet(os.path.join(source, "part=c"))
    out = ingest_available(spark, source, bronze, checkpoint, files_per_batch=1)
    rows = out.collect()
    assert sorted(r["order_id"] for r in rows) == sorted(f"o{i}" for i in range(75))
    assert all(r["_source_file"].endswith(".parquet") and r["_loaded_at"] is not None for r in rows)
    assert out.columns[: len(RAW_SCHEMAS["shop_orders"].fields)] == RAW_SCHEMAS["shop_orders"].fieldNames()
