"""Customer analytics: normalisation, search, first-registration wins, order summaries.

Orders match customers on the phone exactly as stored.  Orders are always
aggregated per phone before the join, so a phone shared by very many orders
(guest checkouts) becomes one row before any shuffle join.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradefloor.functions.columns import blank_to_null, digits_only
from tradefloor.operators.catalog import rule_errors

DEFAULT_AS_OF = "2026-01-20 00:00:00"
ACTIVE_DAYS = 30
MIN_PHONE_DIGITS = 9


def _as_of(as_of: str):
    """A UTC instant literal, independent of the session time zone."""
    moment = datetime.fromisoformat(as_of)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return F.lit(moment)


def clean_customers(customers: DataFrame) -> DataFrame:
    """Trimmed records, digits-only phone and the sign-up rules each record fails.

    Text fields are trimmed and empty text becomes NULL, including a phone
    with no digits and an empty label.
    """
    digits = digits_only("phone")
    phone = F.when(F.length(digits) > 0, digits)
    name, address, city = blank_to_null("name"), blank_to_null("address"), blank_to_null("city")
    errors = rule_errors(
        [
            ("name", name.isNull()),
            ("phone", F.coalesce(F.length(phone), F.lit(0)) == 0),
            ("phone_length", F.coalesce(F.length(phone), F.lit(0)) < MIN_PHONE_DIGITS),
            ("address", address.isNull()),
            ("city", city.isNull()),
        ]
    )
    out = customers.select(
        "id", name.alias("name"), phone.alias("phone_digits"), city.alias("city"),
        F.lower(blank_to_null("label")).alias("label"), errors.alias("errors"),
    )
    staff_ok = ~F.array_contains("errors", "name") & ~F.array_contains("errors", "phone")
    return out.select("*", staff_ok.alias("staff_ok"), (F.size("errors") == 0).alias("signup_ok"))


def search_customers(customers: DataFrame, q: str = "") -> DataFrame:
    """Customers whose name or email (ignoring case) or phone (as typed) contains ``q``."""
    low = F.lit(q.lower())
    cond = (
        F.coalesce(F.lower("name").contains(low), F.lit(False))
        | F.coalesce(F.col("phone").contains(F.lit(q)), F.lit(False))
        | F.coalesce(F.lower("email").contains(low), F.lit(False))
    )
    return customers.where(cond).select("id", "name", "phone")


def insert_new_customers(customers: DataFrame) -> DataFrame:
    """One customer per digits-only phone: earliest created_at wins, ties by id."""
    keyed = customers.select(digits_only("phone").alias("phone_digits"), "id", "created_at").where(
        F.length("phone_digits") > 0
    )
    agg = keyed.groupBy("phone_digits").agg(
        F.min(F.struct("created_at", "id")).alias("w"), F.count("*").alias("_n")
    )
    return agg.select("phone_digits", F.col("w.id").alias("id"), F.col("w.created_at").alias("created_at"), (F.col("_n") - 1).alias("rejected"))


def orders_by_phone(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.col("customer.phone").alias("_phone")).agg(
        F.count("*").alias("n_orders"), F.sum("total").alias("spent"), F.max("created_at").alias("last_order_at")
    )


def customer_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Order count, spend (all statuses, no shipping) and last order time per customer."""
    per_phone = orders_by_phone(orders)
    joined = customers.select("id", "phone").join(per_phone, F.col("phone") == F.col("_phone"), "left")
    return joined.select(
        "id",
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce("spent", F.lit(0)).cast("bigint").alias("spent"),
        "last_order_at",
    )


def active_customers(customers: DataFrame, orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers with an order in [as_of - 30 x 24 hours, as_of]."""
    end = _as_of(as_of)
    start = end - F.expr(f"INTERVAL {ACTIVE_DAYS * 24} HOURS")
    recent = orders.where((F.col("created_at") >= start) & (F.col("created_at") <= end))
    per_phone = recent.groupBy(F.col("customer.phone").alias("_phone")).agg(F.max("created_at").alias("last_order_at"))
    joined = customers.select("id", "phone").join(per_phone, F.col("phone") == F.col("_phone"))
    return joined.select("id", "last_order_at")


def customer_kpis(customers: DataFrame, orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row of dashboard counts; each count is a scalar subquery."""
    end = _as_of(as_of)
    new_cond = (F.col("created_at") > end - F.expr("INTERVAL 24 HOURS")) & (F.col("created_at") <= end)
    spark = customers.sparkSession
    return spark.range(1).select(
        customers.select(F.count("*")).scalar().alias("customers"),
        active_customers(customers, orders, as_of).select(F.count("*")).scalar().alias("active"),
        orders.select(F.count("*")).scalar().alias("orders"),
        customers.select(F.count_if(new_cond)).scalar().alias("new_24h"),
    )


def recent_orders(orders: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest orders per stored phone, ties by id descending.

    ``row_number() <= n`` lets Spark keep only the top rows per phone in each
    partition before the shuffle, so a phone with very many orders does not
    move them all to one task.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("phone").orderBy(F.col("created_at").desc(), F.col("id").desc())
    ranked = orders.select(F.col("customer.phone").alias("phone"), "id", "created_at", "total")
    ranked = ranked.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)
    return ranked.select("phone", "rn", "id", "created_at", "total")


def _numbered(customers: DataFrame) -> DataFrame:
    """Customers with the number that identifies a person, and a key that unites those who share one."""
    number = phone_number(F.col("phone"))
    return customers.withColumn("number", number).withColumn("person", F.coalesce(F.concat(F.lit("n"), number), F.concat(F.lit("c"), F.col("id"))))


def phone_number(phone: Column) -> Column:
    """A phone's digits without the country code 62 or else one leading zero; NULL under 9 digits."""
    digits = digits_only(phone)
    return F.when(F.length(digits) >= 9, F.regexp_replace(digits, "^(62|0)", ""))


def merge_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person: the earliest record of a phone number, with gaps filled from later ones, and the person's orders.

    Orders without items don't count.  An order belongs to its customer, or to
    the person of its phone number if it names no known customer.
    """
    people = _numbered(customers)
    rank = F.struct("created_at", "id")
    earliest = lambda c: F.min_by(blank_to_null(c), F.when(blank_to_null(c).isNotNull(), rank)).alias(c)
    merged = people.groupBy("person").agg(
        F.min(rank)["id"].alias("id"), F.first("number").alias("number"), *map(earliest, ("name", "email", "address", "city")), (F.count("*") - 1).alias("merged")
    )
    spent = orders.where(F.size("items") > 0).groupBy("customer_id", phone_number(F.col("customer.phone")).alias("number")).agg(
        F.count("*").alias("n_orders"), F.sum("total").alias("spent")
    )
    owners = people.select(F.col("id").alias("customer_id"), "person")
    numbers = merged.where("number IS NOT NULL").select("number", F.col("person").alias("by_number"))
    totals = spent.join(owners, "customer_id", "left").join(numbers, "number", "left").groupBy(F.coalesce("person", "by_number").alias("person")).agg(
        F.sum("n_orders").alias("n_orders"), F.sum("spent").alias("spent")
    )
    return merged.join(totals, "person", "left").fillna(0, ["n_orders", "spent"]).select("id", "number", "name", "email", "address", "city", "merged", "n_orders", "spent")


def write_merged_customers(customers: DataFrame, orders: DataFrame, customers_path: str, orders_path: str) -> None:
    """Write the merged customers with all their columns, and the orders with items, pointing to the customers that remain."""
    merged = merge_customers(customers, orders).select("id", *(F.col(c).alias(f"_{c}") for c in ("name", "email", "address", "city")))
    edited = customers.join(merged, "id").select([F.col(f"_{c}").alias(c) if f"_{c}" in merged.columns else c for c in customers.columns])
    edited.write.mode("overwrite").parquet(customers_path)
    people = _numbered(customers).select("id", "person", "created_at")
    survivors = people.groupBy("person").agg(F.min(F.struct("created_at", "id"))["id"].alias("_survivor"))
    moved = people.join(survivors, "person").select(F.col("id").alias("customer_id"), "_survivor")
    kept = orders.where(F.size("items") > 0).join(moved, "customer_id", "left")
    kept.withColumn("customer_id", F.coalesce("_survivor", "customer_id")).select(orders.columns).write.mode("overwrite").parquet(orders_path)
