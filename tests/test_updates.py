"""Jobs that replace stored orders and customers."""

from pyspark.sql import functions as F

from tradefloor.functions.versions import latest_version
from tradefloor.operators.customers import merge_customers, write_merged_customers
from tradefloor.operators.orders import current_orders, update_stored_orders
from tradefloor.sources.tables import read_table


def test_applying_events_again_changes_nothing(spark, sf001, tmp_path):
    orders, events = read_table(spark, sf001, "shop_orders"), read_table(spark, sf001, "order_events")
    versions, unknown = str(tmp_path / "orders"), str(tmp_path / "unknown")
    (tmp_path / "orders" / "version=7").mkdir(parents=True)  # left by a stopped run
    assert latest_version(spark, versions) is None
    first = spark.read.parquet(update_stored_orders(orders, events, versions, unknown))
    second = spark.read.parquet(update_stored_orders(first, events, versions, unknown))
    assert latest_version(spark, versions).endswith("version=2")
    assert first.columns == orders.columns and first.count() == orders.count()
    assert first.exceptAll(second).isEmpty() and not current_orders(orders, events).exceptAll(orders.select(current_orders(orders, events).columns)).isEmpty()
    known = {r.id for r in orders.select("id").collect()}
    assert {r.order_id for r in spark.read.parquet(unknown).collect()} == {r.order_id for r in events.collect()} - known


def test_merging_customers_again_deletes_nothing(spark, sf001, tmp_path):
    customers, orders = read_table(spark, sf001, "customers"), read_table(spark, sf001, "shop_orders")
    paths = [str(tmp_path / name) for name in ("customers", "orders")]
    write_merged_customers(customers, orders, *paths)
    kept, moved = map(spark.read.parquet, paths)
    merged = merge_customers(customers, orders)
    assert kept.count() == merged.count() < customers.count() and kept.columns == customers.columns
    assert moved.where("size(items) = 0").isEmpty()
    again = merge_customers(kept, moved)
    assert again.where("merged > 0").isEmpty()
    assert again.drop("merged").exceptAll(merged.drop("merged")).isEmpty()
    deleted = customers.join(kept, "id", "left_anti").select(F.col("id").alias("customer_id"))
    assert moved.join(deleted, "customer_id").isEmpty()
