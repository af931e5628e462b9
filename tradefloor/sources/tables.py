"""Declared schemas for the project's tables and a reader that enforces them.

Scanning with a declared schema fails at plan time when a required column is
missing and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "bars": (
        "symbol STRING, ts TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
        "adj_close DOUBLE, volume BIGINT, fetched_at TIMESTAMP"
    ),
    "universe": "category STRING, entry STRING, added_at TIMESTAMP",
    "fundamentals": (
        "symbol STRING, current_price DOUBLE, previous_close DOUBLE, sector STRING, market_cap BIGINT, "
        "trailing_pe DOUBLE, dividend_yield DOUBLE, rating STRING, summary STRING"
    ),
    "categories": "id STRING, name STRING",
    "products": (
        "id BIGINT, name STRING, category STRING, price BIGINT, original_price BIGINT, stock BIGINT, "
        "unit STRING, description STRING, rating DOUBLE, updated_at TIMESTAMP"
    ),
    "customers": (
        "id STRING, name STRING, phone STRING, email STRING, pin STRING, address STRING, "
        "subdistrict STRING, district STRING, city STRING, postal STRING, notes STRING, label STRING, "
        "created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "staff": (
        "id STRING, name STRING, username STRING, phone STRING, email STRING, password STRING, "
        "role STRING, referral_code STRING, status STRING, created_at TIMESTAMP, last_login TIMESTAMP"
    ),
    "referral_codes": (
        "code STRING, role STRING, usage_limit INT, used INT, "
        "used_by ARRAY<STRUCT<admin_id: STRING, used_at: TIMESTAMP>>, created_at TIMESTAMP, "
        "created_by STRING"
    ),
    "shop_orders": (
        "id STRING, items ARRAY<STRUCT<product_id: BIGINT, qty: BIGINT, name: STRING, price: BIGINT, "
        "unit: STRING>>, total BIGINT, status STRING, "
        "customer STRUCT<name: STRING, phone: STRING, address: STRING>, notes STRING, "
        "customer_id STRING, customer_phone STRING, created_at TIMESTAMP, updated_at TIMESTAMP, "
        "shipping_cost BIGINT, grand_total BIGINT, confirmed_at TIMESTAMP, paid_at TIMESTAMP, "
        "cancelled_at TIMESTAMP, cancelled_by STRING"
    ),
    "order_events": (
        "order_id STRING, seq BIGINT, ts TIMESTAMP, action STRING, status STRING, shipping_cost BIGINT"
    ),
    "cart_events": (
        "cart_id BIGINT, seq BIGINT, ts TIMESTAMP, product_id BIGINT, action STRING, delta INT, "
        "recipient STRUCT<name: STRING, phone: STRING, address: STRING, notes: STRING>"
    ),
    "snapshots": (
        "collection STRING, version BIGINT, record_id STRING, payload STRING, arrived_at TIMESTAMP"
    ),
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table of a folder of ``<name>.parquet`` files with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))
