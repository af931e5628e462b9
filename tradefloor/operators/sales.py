"""What sells when, and what sells together."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradefloor.functions.columns import local_date
from tradefloor.functions.ordering import dense_index
from tradefloor.operators.customers import phone_number


def bought_together(orders: DataFrame, n: int = 5) -> DataFrame:
    """For each product the ``n`` others most often in the same order, and the share of its orders that hold them.

    An order's pairs are counted before the shuffle, and each task keeps only
    its best ``n`` of a product, so a best seller is no task of its own.
    """
    products = F.array_sort(F.array_compact(F.array_distinct(F.col("items.product_id"))))
    held = orders.select(products.alias("p"))
    n_orders = held.select(F.explode("p").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("n_orders"))
    later = F.flatten(F.transform("p", lambda a, i: F.transform(F.slice("p", i + 2, F.size("p")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    pairs = held.where(F.size("p") > 1).select(F.explode(later).alias("x")).groupBy("x.a", "x.b").agg(F.count("*").alias("together"))
    side = lambda one, other: F.struct(F.col(one).alias("product_id"), F.col(other).alias("other_id"))
    both = pairs.select(F.explode(F.array(side("a", "b"), side("b", "a"))).alias("x"), "together")
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("together"), "other_id"))
    best = both.select("x.*", "together").withColumn("rank", rank).where(F.col("rank") <= n)
    return best.join(n_orders, "product_id").select("product_id", "rank", "other_id", "together", (F.col("together") / F.col("n_orders")).alias("share"))


def sales_report(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue per month and product, per month and category, and per month; cancelled orders don't count.

    Lines are summed per order first, so that an order counts once at each level.
    """
    lines = orders.where("status <> 'cancelled'").select("id", F.trunc(local_date("created_at"), "month").alias("month"), F.explode("items").alias("line"))
    lines = lines.where(F.col("line").isNotNull()).select(
        "id", "month", F.col("line.product_id").alias("product_id"), F.coalesce("line.qty", F.lit(0)).alias("units"),
        (F.coalesce("line.price", F.lit(0)) * F.coalesce("line.qty", F.lit(0))).alias("revenue"),
    )
    sums = [F.sum("units").alias("units"), F.sum("revenue").alias("revenue")]
    of_order = lines.groupBy("id", "month", "product_id").agg(*sums)
    of_order = of_order.join(products.select(F.col("id").alias("product_id"), "category"), "product_id", "left")
    out = None
    for level, keys in (("product", ["category", "product_id"]), ("category", ["category"]), ("all", [])):
        of_order = of_order.groupBy("id", "month", *keys).agg(*sums)
        rows = of_order.groupBy("month", *keys).agg(F.count("*").alias("orders"), *sums).withColumn("level", F.lit(level))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out.select("month", "level", "category", "product_id", "orders", "units", "revenue")


def restock_list(products: DataFrame, orders: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Products that sold more in the ``days`` before ``as_of`` than is in stock, those that run out first on top."""
    end = datetime.fromisoformat(as_of)
    end = end.replace(tzinfo=end.tzinfo or timezone.utc)
    recent = orders.where(F.col("created_at").between(F.lit(end - timedelta(days=days)), F.lit(end)) & (F.col("status") != "cancelled"))
    sold = recent.select(F.explode("items").alias("line")).groupBy(F.col("line.product_id").alias("id")).agg(F.sum("line.qty").alias("sold"))
    short = products.select("id", "name", "stock").join(sold, "id").where("sold > stock")
    found = short.select("id", "name", "stock", "sold", (F.col("sold") - F.col("stock")).alias("missing"), (F.lit(float(days)) * F.col("stock") / F.col("sold")).alias("days_left"))
    ranked = dense_index(found, [F.col("days_left"), F.desc("missing"), F.col("id")], "rank")
    return ranked.select("id", F.col("rank").cast("int").alias("rank"), "name", "stock", "sold", "missing", "days_left")


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order and month since: how many of these customers ordered, and for how much.

    A customer is a phone number.  Every month up to the last one with an
    order has a row, also where nobody came back.
    """
    counted = orders.where("status <> 'cancelled'").select(phone_number(F.col("customer.phone")).alias("number"), F.trunc(local_date("created_at"), "month").alias("month"), "total")
    monthly = counted.where("number IS NOT NULL").groupBy("number", "month").agg(F.sum("total").alias("spent"))
    first = monthly.groupBy("number").agg(F.min("month").alias("cohort"))
    months_since = F.months_between("month", "cohort").cast("int").alias("month_no")
    active = monthly.join(first, "number").groupBy("cohort", months_since).agg(F.count("*").alias("active"), F.sum("spent").alias("spent"))
    last = monthly.agg(F.max("month").alias("last"))
    cohorts = first.groupBy("cohort").agg(F.count("*").alias("customers")).join(F.broadcast(last))  # one row
    grid = cohorts.select("cohort", "customers", F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort").cast("int"))).alias("month_no"))
    out = grid.join(active, ["cohort", "month_no"], "left").fillna(0, ["active", "spent"])
    return out.select("cohort", "month_no", "customers", "active", (F.col("active") / F.col("customers")).alias("share"), "spent")
