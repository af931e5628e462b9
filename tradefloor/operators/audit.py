"""Records of the store whose references or sums don't hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradefloor.functions.columns import blank_to_null


def _findings(rule: str, rows: DataFrame, record: str, value: str) -> DataFrame:
    return rows.select(F.lit(rule).alias("rule"), F.col(record).cast("string").alias("record_id"), F.col(value).cast("string").alias("value"))


def _unknown(rule: str, rows: DataFrame, record: str, value: str, known: DataFrame, key: str) -> DataFrame:
    """References to nothing.  Repeats go first, so that a popular target is looked up once per record."""
    given = rows.select(record, value).where(F.col(value).isNotNull()).distinct()
    return _findings(rule, given.join(known.select(F.col(key).alias(value)), value, "left_anti"), record, value)


def store_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """(rule, record_id, value) for every reference to a missing record and every sum that is off, each once."""
    orders, staff, codes = tables["shop_orders"], tables["staff"], tables["referral_codes"]
    lines = orders.select("id", F.explode("items.product_id").alias("product_id"))
    or_zero = lambda c: F.coalesce(c, F.lit(0))
    line_sum = F.aggregate(_lines(), F.lit(0).cast("bigint"), lambda total, line: total + or_zero(line["price"]) * or_zero(line["qty"]))
    plain = lambda c: F.upper(blank_to_null(c))
    lost_codes = staff.withColumn("_code", plain("referral_code")).where("_code IS NOT NULL").join(codes.select(plain("code").alias("_code")), "_code", "left_anti")
    found = [
        _unknown("order_customer", orders, "id", "customer_id", tables["customers"], "id"),
        _unknown("order_product", lines, "id", "product_id", tables["products"], "id"),
        _unknown("event_order", tables["order_events"], "seq", "order_id", orders, "id"),
        _unknown("cart_product", tables["cart_events"], "cart_id", "product_id", tables["products"], "id"),
        _unknown("product_category", tables["products"], "id", "category", tables["categories"], "id"),
        _findings("staff_code", lost_codes, "id", "referral_code"),
        _findings("order_total", orders.where(or_zero(F.col("total")) != line_sum), "id", "total"),
        _findings("order_grand_total", orders.where((F.col("grand_total") != 0) & (F.col("grand_total") != or_zero(F.col("total")) + or_zero(F.col("shipping_cost")))), "id", "grand_total"),
        _findings("code_used", codes.where(F.col("used") != F.coalesce(F.array_size("used_by"), F.lit(0))), "code", "used"),
    ]
    return reduce(DataFrame.unionByName, found).distinct()


def _lines() -> Column:
    """An order's lines, none where the column is NULL."""
    return F.coalesce("items", F.array().cast("array<struct<product_id:bigint,qty:bigint,name:string,price:bigint,unit:string>>"))
