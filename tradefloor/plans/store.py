"""Store jobs: each takes (spark, tables folder) and returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradefloor.operators import audit, carts, catalog, customers, orders, sales, staff
from tradefloor.sources.tables import read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def clean_products(spark: SparkSession, base: str) -> DataFrame:
    return catalog.clean_products(_t(spark, base, "products"))


def clean_products_job(spark: SparkSession, base: str, quarantine_path: str) -> DataFrame:
    """Validate the catalogue and write invalid rows with their errors to a quarantine table."""
    cleaned = clean_products(spark, base)
    catalog.write_product_quarantine(cleaned, quarantine_path)
    return cleaned


def product_discounts(spark: SparkSession, base: str) -> DataFrame:
    return catalog.product_discounts(_t(spark, base, "products"))


def search_products(spark: SparkSession, base: str, category: str = "all", q: str = "", limit: int | None = None) -> DataFrame:
    return catalog.search_products(_t(spark, base, "products"), category, q, limit)


def label_categories(spark: SparkSession, base: str) -> DataFrame:
    return catalog.label_categories(_t(spark, base, "products"), _t(spark, base, "categories"))


def catalog_counts(spark: SparkSession, base: str) -> DataFrame:
    return catalog.catalog_counts({n: _t(spark, base, n) for n in catalog.STORE_TABLES})


def clean_customers(spark: SparkSession, base: str) -> DataFrame:
    return customers.clean_customers(_t(spark, base, "customers"))


def search_customers(spark: SparkSession, base: str, q: str = "") -> DataFrame:
    return customers.search_customers(_t(spark, base, "customers"), q)


def insert_new_customers(spark: SparkSession, base: str) -> DataFrame:
    return customers.insert_new_customers(_t(spark, base, "customers"))


def customer_summary(spark: SparkSession, base: str) -> DataFrame:
    return customers.customer_summary(_t(spark, base, "customers"), _t(spark, base, "shop_orders"))


def active_customers(spark: SparkSession, base: str, as_of: str = customers.DEFAULT_AS_OF) -> DataFrame:
    return customers.active_customers(_t(spark, base, "customers"), _t(spark, base, "shop_orders"), as_of)


def customer_kpis(spark: SparkSession, base: str, as_of: str = customers.DEFAULT_AS_OF) -> DataFrame:
    return customers.customer_kpis(_t(spark, base, "customers"), _t(spark, base, "shop_orders"), as_of)


def recent_orders(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    return customers.recent_orders(_t(spark, base, "shop_orders"), n)


def referral_usage(spark: SparkSession, base: str) -> DataFrame:
    return staff.referral_usage(_t(spark, base, "referral_codes"), _t(spark, base, "staff"))


def order_state(spark: SparkSession, base: str) -> DataFrame:
    return orders.order_state(_t(spark, base, "order_events"))


def order_worklist(spark: SparkSession, base: str, status: str = "all", phone: str | None = None) -> DataFrame:
    return orders.order_worklist(_t(spark, base, "shop_orders"), status, phone)


def order_status_counts(spark: SparkSession, base: str) -> DataFrame:
    return orders.order_status_counts(_t(spark, base, "shop_orders"))


def order_totals(spark: SparkSession, base: str) -> DataFrame:
    return orders.order_totals(_t(spark, base, "shop_orders"))


def order_statements(spark: SparkSession, base: str) -> DataFrame:
    return orders.order_statements(_t(spark, base, "shop_orders"))


def cart_state(spark: SparkSession, base: str) -> DataFrame:
    return carts.cart_lines(_t(spark, base, "cart_events"), _t(spark, base, "products"))


def price_carts(spark: SparkSession, base: str) -> DataFrame:
    return carts.price_carts(_t(spark, base, "cart_events"), _t(spark, base, "products"))


def _review(spark: SparkSession, base: str) -> DataFrame:
    return carts.checkout_review(_t(spark, base, "cart_events"), _t(spark, base, "products"))


def invalid_carts(spark: SparkSession, base: str) -> DataFrame:
    return carts.invalid_carts(_review(spark, base))


def build_orders(spark: SparkSession, base: str) -> DataFrame:
    return carts.build_orders(_review(spark, base))


def remaining_stock(spark: SparkSession, base: str) -> DataFrame:
    return carts.remaining_stock(carts.build_orders(_review(spark, base)), _t(spark, base, "products"))


def checkout_orders(spark: SparkSession, base: str) -> DataFrame:
    return carts.checkout_orders(_review(spark, base))


def current_orders(spark: SparkSession, base: str) -> DataFrame:
    return orders.current_orders(_t(spark, base, "shop_orders"), _t(spark, base, "order_events"))


def merge_customers(spark: SparkSession, base: str) -> DataFrame:
    return customers.merge_customers(_t(spark, base, "customers"), _t(spark, base, "shop_orders"))


def bought_together(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    return sales.bought_together(_t(spark, base, "shop_orders"), n)


def sales_report(spark: SparkSession, base: str) -> DataFrame:
    return sales.sales_report(_t(spark, base, "shop_orders"), _t(spark, base, "products"))


def abandoned_carts(spark: SparkSession, base: str) -> DataFrame:
    return carts.abandoned_carts(_t(spark, base, "cart_events"), _t(spark, base, "products"))


def restock_list(spark: SparkSession, base: str, as_of: str = customers.DEFAULT_AS_OF) -> DataFrame:
    return sales.restock_list(_t(spark, base, "products"), _t(spark, base, "shop_orders"), as_of)


def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    return sales.customer_retention(_t(spark, base, "shop_orders"))


def store_audit(spark: SparkSession, base: str) -> DataFrame:
    names = ("shop_orders", "order_events", "cart_events", "products", "categories", "customers", "staff", "referral_codes")
    return audit.store_audit({name: _t(spark, base, name) for name in names})
