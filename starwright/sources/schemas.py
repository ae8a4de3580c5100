"""Declared schemas of the nine raw marketplace tables.

Columns are matched by name, never by position.  Ids and zip prefixes are
text (zip prefixes keep their leading zeros); money arrives as double and is
typed to cents-exact decimals in silver; timestamps are zone-less.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _schema(columns: str) -> T.StructType:
    """Build a schema from 'name TYPE, name TYPE, ...' (nullable columns)."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Kept by the catalogue team; the warehouse build doesn't load it.
PRICE_LIST_SCHEMA = _schema("product_id STRING, valid_from TIMESTAMP_NTZ, list_price DOUBLE")

RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        "order_id STRING, customer_id STRING, order_status STRING, "
        "order_purchase_timestamp TIMESTAMP_NTZ, order_approved_at TIMESTAMP_NTZ, "
        "order_delivered_carrier_date TIMESTAMP_NTZ, order_delivered_customer_date TIMESTAMP_NTZ, "
        "order_estimated_delivery_date TIMESTAMP_NTZ"
    ),
    "customers": _schema(
        "customer_id STRING, customer_unique_id STRING, customer_zip_code_prefix STRING, "
        "customer_city STRING, customer_state STRING"
    ),
    "order_items": _schema(
        "order_id STRING, order_item_id BIGINT, product_id STRING, seller_id STRING, "
        "shipping_limit_date TIMESTAMP_NTZ, price DOUBLE, freight_value DOUBLE"
    ),
    "order_payments": _schema(
        "order_id STRING, payment_sequential BIGINT, payment_type STRING, "
        "payment_installments BIGINT, payment_value DOUBLE"
    ),
    "order_reviews": _schema(
        "review_id STRING, order_id STRING, review_score BIGINT, review_comment_title STRING, "
        "review_comment_message STRING, review_creation_date TIMESTAMP_NTZ, "
        "review_answer_timestamp TIMESTAMP_NTZ"
    ),
    "products": _schema(
        "product_id STRING, product_category_name STRING, product_name_lenght BIGINT, "
        "product_description_lenght BIGINT, product_photos_qty BIGINT, product_weight_g BIGINT, "
        "product_length_cm BIGINT, product_height_cm BIGINT, product_width_cm BIGINT"
    ),
    "sellers": _schema(
        "seller_id STRING, seller_zip_code_prefix STRING, seller_city STRING, seller_state STRING"
    ),
    "geolocation": _schema(
        "geolocation_zip_code_prefix STRING, geolocation_lat DOUBLE, geolocation_lng DOUBLE, "
        "geolocation_city STRING, geolocation_state STRING"
    ),
    "category_translation": _schema(
        "product_category_name STRING, product_category_name_english STRING"
    ),
}
