"""Cart analytics from the cart event feed: current lines, pricing, validation, orders.

Replaying a cart is a per-line state machine (add, update, remove) plus
cart-wide clears, applied in seq order up to the cart's first checkout:

1. Repeated events collapse (identical copies).
2. A line's state restarts from empty at its last reset, which is its last
   ``remove`` or the cart's last ``clear``; both are window aggregates over
   the one shuffle by cart, so clears are never fanned out to lines.
3. The events of a line after that reset are folded in seq order with the
   ``aggregate`` higher-order function against the product's stock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradefloor.functions.columns import blank_to_null, strip
from tradefloor.functions.lineage import written

LINE_ACTIONS = ("add", "update", "remove")


def distinct_events(cart_events: DataFrame) -> DataFrame:
    """One row per (cart_id, seq): re-sent events are identical copies.

    Because copies are identical, a plain ``distinct`` over the used columns
    removes them with a hash aggregate that combines map-side.
    """
    cols = ["cart_id", "seq", "ts", "product_id", "action", "delta", "recipient"]
    return cart_events.select(*[c for c in cols if c in cart_events.columns]).distinct()


def _replay_step(stock: Column) -> callable:
    def step(q: Column, e: Column) -> Column:
        act, delta = e["action"], e["delta"]
        added = F.when(q == 0, F.lit(1).cast("bigint")).when(q < stock, q + 1).otherwise(q)
        moved = q + delta.cast("bigint")
        updated = F.when(moved <= 0, F.lit(0).cast("bigint")).when(moved > stock, q).otherwise(moved)
        return (
            F.when(act == "add", F.when(stock > 0, added).otherwise(q))
            .when(act == "update", F.when(q > 0, updated).otherwise(q))
            .otherwise(q)
        )

    return step


def replay(cart_events: DataFrame, products: DataFrame) -> DataFrame:
    """Replayed cart lines plus one marker row per checked-out cart.

    One linear pipeline: de-duplicate, one shuffle by cart (per-cart first
    checkout and last clear are window aggregates over it), drop events
    before each line's last reset, fold each line's remaining events, and
    join the catalogue once.  Line rows carry ``qty`` and the product's
    catalogue fields; the marker row (``product_id`` NULL) carries the
    checkout time and recipient.  A cart line's events after its last reset
    are the only thing gathered in one place.
    """
    ev = distinct_events(cart_events)
    act, seq = F.col("action"), F.col("seq")
    per_cart = Window.partitionBy("cart_id")
    ev = ev.withColumn("checkout_seq", F.min(F.when(act == "checkout", seq)).over(per_cart))
    before = F.col("checkout_seq").isNull() | (seq < F.col("checkout_seq"))
    ev = ev.where(before | (seq == F.col("checkout_seq")))
    ev = ev.withColumn("clear_seq", F.max(F.when((act == "clear") & before, seq)).over(per_cart))
    ev = ev.withColumn("_line", act.isin(*LINE_ACTIONS) & F.col("product_id").isNotNull() & before)
    ev = ev.withColumn("_checkout", (act == "checkout") & (seq == F.col("checkout_seq")))
    last_remove = F.max(F.when(F.col("_line") & (act == "remove"), seq)).over(Window.partitionBy("cart_id", "product_id"))
    reset = F.greatest(F.coalesce(last_remove, F.lit(-1)), F.coalesce(F.col("clear_seq"), F.lit(-1)))
    ev = ev.withColumn("_reset", reset)
    kept = ev.where((F.col("_line") & (seq > F.col("_reset"))) | F.col("_checkout"))
    kept = kept.withColumn("product_id", F.when(F.col("_line"), F.col("product_id")))
    grouped = kept.groupBy("cart_id", "product_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("_line"), F.struct("seq", "action", "delta")))).alias("events"),
        F.max(F.col("checkout_seq").isNotNull()).alias("checked_out"),
        F.max(F.when(F.col("_checkout"), F.struct("ts", "recipient"))).alias("_chk"),
    )
    catalogue = products.select(
        F.col("id").alias("product_id"), F.col("id").alias("_known"), "name", "price", "unit", "stock"
    )
    joined = grouped.join(catalogue, "product_id", "left")
    qty = F.aggregate("events", F.lit(0).cast("bigint"), _replay_step(F.coalesce(F.col("stock"), F.lit(0)).cast("bigint")))
    return joined.select(
        "cart_id", "product_id", qty.alias("qty"), "checked_out", "_known", "name", "price", "unit", "stock",
        F.col("_chk.ts").alias("checkout_ts"), F.col("_chk.recipient").alias("recipient"),
    )


def cart_lines(cart_events: DataFrame, products: DataFrame) -> DataFrame:
    """(cart_id, product_id, qty, checked_out) for every line left after replay."""
    r = replay(cart_events, products)
    return r.where(F.col("product_id").isNotNull() & (F.col("qty") > 0)).select("cart_id", "product_id", "qty", "checked_out")


def price_carts(cart_events: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and subtotal at catalogue prices for every cart with a line."""
    r = replay(cart_events, products).where(F.col("product_id").isNotNull() & (F.col("qty") > 0))
    return r.groupBy("cart_id").agg(
        F.count("*").alias("lines"),
        F.sum("qty").alias("units"),
        F.coalesce(F.sum(F.col("price") * F.col("qty")), F.lit(0)).cast("bigint").alias("subtotal"),
    )


def checkout_review(cart_events: DataFrame, products: DataFrame) -> DataFrame:
    """Per checked-out cart: its priced lines, recipient and rejection reasons."""
    return reviewed(replay(cart_events, products))


def reviewed(r: DataFrame) -> DataFrame:
    """``checkout_review`` of carts that are already replayed."""
    line = F.col("product_id").isNotNull() & (F.col("qty") > 0)
    per_cart = r.groupBy("cart_id").agg(
        F.max(F.when(F.col("product_id").isNull(), F.struct("checkout_ts", "recipient"))).alias("_chk"),
        F.count_if(line & F.col("_known").isNull()).alias("_unknown"),
        F.count_if(line & (F.col("qty") > F.col("stock"))).alias("_over"),
        F.sort_array(F.collect_list(F.when(line, F.struct("product_id", "qty", "name", "price", "unit")))).alias("items"),
        F.sum(F.when(line, F.col("price") * F.col("qty"))).cast("bigint").alias("total"),
    ).where(F.col("_chk").isNotNull())
    rcp = F.col("_chk.recipient")
    missing_recipient = (
        rcp.isNull() | blank_to_null(rcp["name"]).isNull() | blank_to_null(rcp["phone"]).isNull()
        | blank_to_null(rcp["address"]).isNull()
    )
    reasons = F.array_compact(F.array(
        F.when(F.size("items") == 0, F.lit("empty")),
        F.when(missing_recipient, F.lit("recipient")),
        F.when(F.col("_unknown") > 0, F.lit("unknown_product")),
        F.when(F.col("_over") > 0, F.lit("stock")),
    ))
    return per_cart.select(
        "cart_id", F.col("_chk.checkout_ts").alias("checkout_ts"), rcp.alias("recipient"),
        F.when(F.size("items") > 0, F.col("items")).alias("items"), "total", reasons.alias("reasons"),
    )


def invalid_carts(review: DataFrame) -> DataFrame:
    return review.where(F.size("reasons") > 0).select("cart_id", "reasons")


def build_orders(review: DataFrame) -> DataFrame:
    """Pending orders for accepted carts, lines sorted by product id."""
    accepted = review.where(F.size("reasons") == 0)
    r = F.col("recipient")
    customer = F.struct(strip(r["name"]).alias("name"), strip(r["phone"]).alias("phone"), strip(r["address"]).alias("address"))
    return accepted.select(
        "cart_id", "items", "total", F.lit("pending").alias("status"), customer.alias("customer"),
        F.col("checkout_ts").alias("created_at"),
    )


def remaining_stock(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Catalogue stock less what the accepted orders took, floored at zero."""
    ordered = orders.select(F.inline("items")).groupBy("product_id").agg(F.sum("qty").alias("ordered"))
    joined = products.select("id", "stock").join(ordered, F.col("id") == F.col("product_id"), "left")
    got = F.coalesce("ordered", F.lit(0)).cast("bigint")
    return joined.select("id", got.alias("ordered"), F.greatest(F.col("stock") - got, F.lit(0)).cast("bigint").alias("remaining"))


def checkout_orders(review: DataFrame) -> DataFrame:
    """Outcome per checked-out cart: accepted, total (NULL when rejected) and reasons."""
    accepted = F.size("reasons") == 0
    return review.select("cart_id", accepted.alias("accepted"), F.when(accepted, F.col("total")).alias("total"), "reasons")


def abandoned_carts(cart_events: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: carts that took it in, ordered it or were left with it without a checkout, and what was left.

    A product enters a cart with the first ``add`` before the checkout that
    finds it in stock; later removal doesn't undo that.  Carts whose checkout
    is rejected count only as having taken it in.
    """
    replayed = written(replay(cart_events, products), "replayed-carts")
    events = distinct_events(cart_events)
    checkouts = events.where("action = 'checkout'").groupBy("cart_id").agg(F.min("seq").alias("end"))
    adds = events.where("action = 'add'").groupBy("cart_id", "product_id").agg(F.min("seq").alias("seq"))
    entered = adds.join(checkouts, "cart_id", "left").where("end IS NULL OR seq < end")
    added = entered.groupBy("product_id").agg(F.count("*").alias("added"))
    items = reviewed(replayed).where(F.size("reasons") == 0).select(F.inline("items"))
    ordered = items.groupBy("product_id").agg(F.count("*").alias("ordered"))
    left = replayed.where("product_id IS NOT NULL AND qty > 0 AND NOT checked_out")
    left = left.groupBy("product_id").agg(F.count("*").alias("abandoned"), F.sum("qty").alias("abandoned_units"))
    out = products.select(F.col("id").alias("product_id"), "price", "stock")
    for part in (added, ordered, left):
        out = out.join(part, "product_id", "left")
    out = out.fillna(0, ["added", "ordered", "abandoned", "abandoned_units"])
    return out.select(
        F.col("product_id").alias("id"), F.when(F.col("stock") > 0, F.col("added")).otherwise(F.lit(0)).cast("bigint").alias("added"),
        "ordered", "abandoned", "abandoned_units", (F.col("abandoned_units") * F.col("price")).alias("abandoned_value"),
    )
