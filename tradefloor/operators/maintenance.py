"""Table maintenance as batches of changes: upserts, first-wins inserts, deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradefloor.functions.ordering import dense_index


def upsert_records(target: DataFrame, edits: DataFrame, key: str = "id", assign_new_keys: bool = False, order: str = "edit_no") -> DataFrame:
    """Apply a batch of edits by key.

    Supplied (non-NULL) fields overwrite the stored ones; of several edits of
    one key, the last value supplied for each field counts, by the column
    ``order``.  An edit whose key is unknown is ignored.  With ``assign_new_keys`` (numeric keys), edits with a
    NULL key are inserts numbered from the current maximum key upwards in the
    batch's order, ties by the remaining columns.
    """
    fields = [c for c in target.columns if c != key]
    upd = edits.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_new_{c}") for c in fields if c in edits.columns]
    )
    merged = target.join(upd, key, "left").select(
        key,
        *[
            (F.coalesce(F.col(f"_new_{c}"), F.col(c)) if c in edits.columns else F.col(c)).alias(c)
            for c in fields
        ],
    )
    if not assign_new_keys:
        return merged
    top = target.select(F.coalesce(F.max(key), F.lit(0))).scalar()
    inserts = edits.where(F.col(key).isNull()).select(
        F.col(order).alias("_order"), *[F.col(c) if c in edits.columns else F.lit(None).alias(c) for c in fields]
    )
    numbered = dense_index(inserts, ["_order", *(c for c in fields if c in edits.columns)], "_pos").withColumn(key, (F.lit(top) + F.col("_pos")).cast(target.schema[key].dataType))
    return merged.unionByName(numbered.select(key, *fields))


def delete_by_key(target: DataFrame, doomed: DataFrame, key: str, doomed_key: str | None = None) -> DataFrame:
    """Rows of ``target`` whose key is not among ``doomed``'s keys (anti join)."""
    dk = doomed_key or key
    return target.join(doomed.select(F.col(dk).alias("_gone")).distinct(), F.col(key) == F.col("_gone"), "left_anti")


def delete_records(
    products: DataFrame,
    cart_events: DataFrame,
    customers: DataFrame,
    staff: DataFrame,
    orders: DataFrame,
    product_ids: DataFrame,
    customer_ids: DataFrame,
    staff_ids: DataFrame,
    order_ids: DataFrame,
) -> dict[str, DataFrame]:
    """Delete products (cascading to cart events), customers (their orders stay), staff and orders.

    Owner accounts are protected: an owner id in ``staff_ids`` is kept.
    """
    protected = staff.where(F.col("role") == "owner").select("id")
    removable_staff = staff_ids.select("id").join(protected, "id", "left_anti")
    return {
        "products": delete_by_key(products, product_ids, "id"),
        "cart_events": delete_by_key(cart_events, product_ids, "product_id", "id"),
        "customers": delete_by_key(customers, customer_ids, "id"),
        "staff": delete_by_key(staff, removable_staff, "id"),
        "shop_orders": delete_by_key(orders, order_ids, "id"),
    }


def deletion_summary(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows before and after a delete batch, per table."""
    rows = None
    for name in before:
        one = before[name].sparkSession.range(1).select(
            F.lit(name).alias("table"),
            before[name].select(F.count("*")).scalar().alias("before"),
            after[name].select(F.count("*")).scalar().alias("after"),
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows.select("table", "before", "after", (F.col("before") - F.col("after")).alias("deleted"))
