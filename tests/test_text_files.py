"""CSV and JSON round trips keep every record byte for byte."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import types as T

from starwright.sources.raw import read_raw_table
from starwright.sources.schemas import RAW_SCHEMAS
from starwright.sources.text_files import read_csv, read_json, write_csv, write_json


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_awkward_text_survives_csv(spark, scratch_dir):
    schema = T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("text", T.StringType()),
            T.StructField("n", T.IntegerType()),
            T.StructField("at", T.TimestampNTZType()),
        ]
    )
    # Made-up review texts with quotes, separators, line breaks and edge spaces.
    rows = [
        ("01", 'he said "fine", then left', 1, dt.datetime(2018, 1, 2, 3, 4, 5)),
        ("02", "line one\nline two\r\nline three", None, None),
        ("03", "  leading and trailing  ", 3, dt.datetime(2017, 12, 31, 23, 59, 59)),
        ("04", "", 4, None),
        ("05", None, 5, None),
        ("06", "comma, semicolon; tab\there", 6, None),
        ("07", "São Paulo – ação", 7, None),
    ]
    df = spark.createDataFrame(rows, schema).repartition(3)
    path = os.path.join(scratch_dir, "awkward")
    write_csv(df, path)
    assert _bag(read_csv(spark, path, schema)) == _bag(df)


def test_raw_reviews_round_trip(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    reviews = read_raw_table(spark, folder, "order_reviews")
    path = os.path.join(scratch_dir, "reviews")
    write_csv(reviews, path)
    back = read_csv(spark, path, RAW_SCHEMAS["order_reviews"])
    assert back.columns == reviews.columns
    assert _bag(back) == _bag(reviews)


def test_json_round_trip_keeps_nulls(spark, scratch_dir):
    schema = T.StructType(
        [T.StructField("check_no", T.IntegerType()), T.StructField("passed", T.BooleanType())]
    )
    df = spark.createDataFrame([(1, True), (2, None)], schema)
    path = os.path.join(scratch_dir, "results")
    write_json(df, path)
    assert _bag(read_json(spark, path, schema)) == _bag(df)
