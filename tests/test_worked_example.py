"""Facts, reports and publishing on a marketplace of four orders, worked out by hand."""

from __future__ import annotations

import datetime as dt
import time
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starwright import jobs
from starwright.functions.dates import year_month
from starwright.functions.text import trim_spaces
from starwright.operators.quarantine import utc_time
from starwright.plans import insights, warehouse
from starwright.sources import runs
from starwright.sources.schemas import RAW_SCHEMAS
from starwright.sources.text_files import write_csv


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# Made-up orders: on time, late, canceled, and delivered without a delivery time.
RAW = {
    "shop_orders": [
        ("o1", "c1", "delivered", day("2017-01-10 10:00"), None, None, day("2017-01-15 09:00"), day("2017-01-20")),
        ("o2", "c2", "delivered", day("2017-02-05 23:30"), None, None, day("2017-03-01 01:00"), day("2017-02-20")),
        ("o3", "c3", "canceled", day("2017-02-07 08:00"), None, None, None, day("2017-02-21")),
        ("o4", "c4", "delivered", day("2017-02-08 08:00"), None, None, None, day("2017-02-21")),
    ],
    "customers": [
        ("c1", "u1", "01000", "São Paulo ", "SP"), ("c2", "u1", "02000", "osasco", "SP"),
        ("c3", "u2", "01000", "sao paulo", "SP"), ("c4", "u3", "03000", None, "RJ"),
    ],
    "order_items": [
        ("o1", 1, "p1", "s1", day("2017-01-12"), 10.0, 2.0), ("o1", 2, "p2", "s1", day("2017-01-12"), 30.5, 0.0),
        ("o2", 1, "p1", "s2", day("2017-02-08"), 20.0, 5.0), ("o3", 1, "p2", "s1", day("2017-02-09"), 100.0, 1.0),
    ],
    "order_payments": [
        ("o1", 1, "credit_card", 2, 42.5), ("o2", 1, "voucher", 1, 10.0), ("o2", 2, "boleto", 1, 15.0),
        ("o3", 1, "credit_card", 1, 101.0),
    ],
    "order_reviews": [
        ("r1", "o1", 5, None, "ok", day("2017-01-16"), day("2017-01-17 12:00")),
        ("r2", "o2", 3, None, None, day("2017-03-02"), day("2017-03-03")),
        ("r3", "o2", 1, None, None, day("2017-03-02"), day("2017-03-04")),
    ],
    "products": [("p1", "beleza_saude", 9, 9, 1, 500, 10, 10, 10), ("p2", "moveis", 9, 9, 1, 900, 10, 20, 10)],
    "sellers": [("s1", "01000", "sao paulo", "SP"), ("s2", "02000", "osasco", "SP")],
    "geolocation": [("01000", -23.5, -46.6, "sao paulo", "SP"), ("02000", -23.4, -46.7, "osasco", "SP"), ("03000", -22.9, -43.2, "rio", "RJ")],
    "category_translation": [("beleza_saude", "health_beauty"), ("moveis", "furniture")],
}


def write_raw(spark, folder: str, **changed) -> str:
    for name, rows in (RAW | changed).items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    return write_raw(spark, str(tmp_path_factory.mktemp("market") / "raw"))


EXPECTED = {
    "fact_orders": [
        ("o1", 20170110, 1, "delivered", day("2017-01-10 10:00"), day("2017-01-15 09:00"), 2, D("40.50"), D("2.00"), D("42.50"), "credit_card", 2, 5, 10, False, 5),
        ("o2", 20170205, 1, "delivered", day("2017-02-05 23:30"), day("2017-03-01 01:00"), 1, D("20.00"), D("5.00"), D("25.00"), "boleto", 1, 24, 15, True, 1),
        ("o3", 20170207, 2, "canceled", day("2017-02-07 08:00"), None, 1, D("100.00"), D("1.00"), D("101.00"), "credit_card", 1, None, 14, None, None),
    ],
    "fact_sales": [
        ("o1", 1, 20170110, 1, 1, 1, D("10.00"), D("2.00"), D("12.00"), "delivered", 5, False, 5, "credit_card"),
        ("o1", 2, 20170110, 1, 1, 2, D("30.50"), D("0.00"), D("30.50"), "delivered", 5, False, 5, "credit_card"),
        ("o2", 1, 20170205, 1, 2, 1, D("20.00"), D("5.00"), D("25.00"), "delivered", 24, True, 1, "boleto"),
        ("o3", 1, 20170207, 2, 1, 2, D("100.00"), D("1.00"), D("101.00"), "canceled", None, None, None, "credit_card"),
    ],
    "dim_customer": [(1, "u1", "01000", "sao paulo", "SP", -23.5, -46.6), (2, "u2", "01000", "sao paulo", "SP", -23.5, -46.6), (3, "u3", "03000", None, "RJ", -22.9, -43.2)],
    "monthly_revenue": [("2017-01", 1, 43.0, 42.5, None), ("2017-02", 1, 25.0, 25.0, -41.2)],
    "category_performance": [(1, "furniture", 31.0, 50.4, 50.4, 1, 5.0, 0.0), (2, "health_beauty", 30.0, 49.6, 100.0, 2, 3.0, 50.0)],
    "payment_mix": [("boleto", 1, 50.0, 25.0, 25.0, 1.0), ("credit_card", 1, 50.0, 43.0, 42.5, 2.0)],
    "headline_kpis": [(2, 67.5, 1, 3.0, 0.5)],
    "repeat_customer_rate": [(1.0,)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_worked_results(spark, raw, name):
    found = sorted(map(tuple, getattr(jobs, name)(spark, raw).collect()), key=str)
    assert found == sorted(EXPECTED[name], key=str)


def test_publications(spark, raw, tmp_path):
    root = f"file://{tmp_path}/warehouse"
    first = warehouse.build_warehouse(spark, raw, root)
    assert first.published
    exported = warehouse.published_export(spark, root, "fact_orders")
    assert exported.count() == 3 and warehouse.published_report(spark, root, "monthly_revenue").count() == 2

    # Made-up fault: a negative price fails an error check.
    bad = [(*row[:5], -1.0, row[6]) for row in RAW["order_items"]]
    faulty = write_raw(spark, f"{tmp_path}/faulty", order_items=bad)
    with pytest.raises(warehouse.QualityGateError, match="/checks"):
        warehouse.build_warehouse(spark, faulty, root)
    assert runs.current_run(spark, root) == first.run.run_id

    again = warehouse.build_warehouse(spark, raw, root)
    assert runs.current_run(spark, root) == again.run.run_id != first.run.run_id
    replaced = warehouse.published_export(spark, root, "fact_orders")
    assert sorted(map(str, replaced.collect())) == sorted(map(str, exported.collect()))


def test_no_publication_yet(spark, tmp_path):
    assert runs.current_run(spark, f"file://{tmp_path}/none") is None


def test_times_do_not_follow_any_zone(spark, monkeypatch):
    before = spark.conf.get("spark.sql.session.timeZone")
    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        at = dt.datetime(2018, 2, 3, 7, 8, 9)
        assert spark.range(1).select(utc_time(at).cast("string")).first()[0] == "2018-02-03 07:08:09"
        # Clocks went back in the night between these two days.
        reviews = spark.sql("select 5L review_score, timestamp_ntz'2018-02-17 00:00:00' reviewed_at, timestamp_ntz'2018-02-19 00:30:00' answered_at")
        assert insights.review_response_times(reviews).first()["avg_hours"] == 48.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
        monkeypatch.undo()
        time.tzset()


def test_texts_and_numbers(spark, tmp_path):
    row = spark.range(1).select(
        year_month(F.lit(None).cast("date")), trim_spaces(F.lit("  ab \n")), trim_spaces(F.lit("ab  "))
    ).first()
    assert tuple(row) == (None, "ab \n", "ab")
    numbers = [12345678.25, 5.0, -1e20, 0.0001]
    write_csv(spark.createDataFrame([(n,) for n in numbers], "n double"), f"{tmp_path}/csv", single_file=True)
    texts = [r[0] for r in spark.read.option("header", "true").csv(f"{tmp_path}/csv").collect()]
    assert texts == ["12345678.25", "5.0", "-100000000000000000000", "0.0001"]


def test_free_goods_have_no_freight_share(spark):
    sales = spark.sql("select 1L product_key, 'delivered' order_status, 0.00BD price, 0.00BD freight_value")
    products = spark.sql("select 1L product_key, 'gifts' category, 100L weight_g")
    assert insights.freight_share_by_category(sales, products).first()["freight_share"] is None


def test_changed_files_are_read_again(spark, tmp_path):
    folder = write_raw(spark, str(tmp_path / "changing"))
    assert jobs.headline_kpis(spark, folder).first()["orders"] == 2
    more = spark.createDataFrame([("o5", "c3", "delivered", *RAW["shop_orders"][0][3:])], RAW_SCHEMAS["shop_orders"])
    more.write.mode("append").parquet(f"{folder}/shop_orders.parquet")
    assert jobs.headline_kpis(spark, folder).first()["orders"] == 3
