"""Readers for the raw marketplace tables.

A raw folder holds one table per name, ``<folder>/<name>.parquet`` (a file or
a directory of part files), or ``<folder>/<name>.csv`` as exported.  Tables are read with their declared schema, so
Parquet matches columns by name and never infers a type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.sources.schemas import PRICE_LIST_SCHEMA, RAW_SCHEMAS
from starwright.sources.text_files import read_csv

# The nine raw tables, in load order.
RAW_TABLES: tuple[str, ...] = (
    "shop_orders",
    "customers",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "geolocation",
    "category_translation",
)


def raw_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def read_raw_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One raw table with its declared schema applied by column name."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(raw_dir, name))


def read_price_list(spark: SparkSession, raw_dir: str) -> DataFrame:
    return spark.read.schema(PRICE_LIST_SCHEMA).parquet(raw_path(raw_dir, "price_list"))


def raw_version(spark: SparkSession, raw_dir: str) -> tuple:
    """Number and hash of the names, sizes and times of all raw files: changes when the data do.

    The files are listed, not read.
    """
    files = spark.read.format("binaryFile").load([raw_path(raw_dir, name) for name in RAW_TABLES])
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def read_raw_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """All nine raw tables, keyed by name."""
    return {name: read_raw_table(spark, raw_dir, name) for name in RAW_TABLES}


def read_raw_csv_tables(spark: SparkSession, csv_dir: str) -> dict[str, DataFrame]:
    """All nine raw tables of a folder of CSV exports, with the same types."""
    return {name: read_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", RAW_SCHEMAS[name]) for name in RAW_TABLES}
