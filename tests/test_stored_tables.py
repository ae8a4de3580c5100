"""How much the stored tables write, and that nothing is lost by writing less."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from starwright import jobs
from starwright.operators.quality import duplicated_keys
from starwright.plans import gold
from starwright.sources import runs
from starwright.sources.raw import read_raw_tables


def _codecs(folder: Path) -> set[str]:
    files = [pq.ParquetFile(path).metadata for path in folder.rglob("*.parquet")]
    return {f.row_group(0).column(0).compression for f in files if f.num_row_groups}


def test_tables_are_stored_by_zstd(spark, tmp_path):
    runs.write_table(spark.range(5), str(tmp_path / "numbers"))
    assert _codecs(tmp_path / "numbers") == {"ZSTD"}
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 5


def test_layers_of_reports_hold_no_copy_of_the_raw_tables(spark, data_root):
    raw_dir = f"{data_root}/sf0.001"
    layers, raw = jobs.stored_layers(spark, raw_dir), read_raw_tables(spark, raw_dir)
    folder = Path(layers.run.folder.removeprefix("file:"))
    assert {path.name for path in folder.iterdir()} == {"silver", "gold", "work"}
    assert set(layers.bronze) == set(raw)
    for name, rows in layers.bronze.items():
        assert rows.columns == [*raw[name].columns, "_source_file", "_loaded_at"]
        assert rows.drop("_source_file", "_loaded_at").exceptAll(raw[name]).isEmpty()
        assert rows.count() == raw[name].count()


def test_layers_are_joined_by_order_without_moving_rows(spark, data_root):
    layers = jobs.stored_layers(spark, f"{data_root}/sf0.001")
    orders, facts = layers.silver["orders"], layers.gold["fact_orders"]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = orders.join(facts, "order_id").join(layers.silver["order_items"], "order_id", "left_semi")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert 0 < joined.count() <= orders.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert not [t.name for t in spark.catalog.listTables() if t.name.endswith("_table")]
    assert spark.read.parquet(layers.run.path("silver", "orders")).count() == orders.count()


def test_customers_and_sold_lines_are_grouped_without_moving_rows(spark, data_root):
    layers = jobs.stored_layers(spark, f"{data_root}/sf0.001")
    customers, sales = layers.silver["customers"], layers.gold["fact_sales"]
    for grouped in (gold.people(customers), duplicated_keys(sales, ["order_id", "order_item_id"])):
        plan = grouped._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" in plan and "Exchange" not in plan
    assert gold.people(customers).count() == customers.select("customer_unique_id").distinct().count() > 0
    assert spark.read.parquet(layers.run.path("gold", "fact_sales")).count() == sales.count() > 0
