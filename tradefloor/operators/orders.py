"""Order analytics: state from events, worklists, counts, totals and statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradefloor.functions.versions import write_version

STATUSES = ["pending", "confirmed", "processing", "shipped", "completed", "cancelled"]
CANCELLABLE = ["pending", "confirmed"]


def _latest(cond: Column, value: Column) -> Column:
    """Value of the highest-seq event meeting ``cond`` that carries a value.

    A status change without a status sets nothing.
    """
    return F.max(F.when(cond & value.isNotNull(), F.struct(F.col("seq"), value.alias("v"))))["v"]


def order_state(order_events: DataFrame) -> DataFrame:
    """Current status, shipping cost and milestone times per order from its events.

    A shipping quote above zero confirms the order; a payment moves it to
    processing; a cancel cancels it; staff may set any status or edit the
    shipping cost, a missing one counting as 0.  Later events (by seq) overwrite earlier ones.
    """
    ev = order_events.select("order_id", "seq", "ts", "action", "status", "shipping_cost").distinct()
    act = F.col("action")
    quote = (act == "quote_shipping") & (F.coalesce(F.col("shipping_cost"), F.lit(0)) > 0)
    status_value = (
        F.when(quote, F.lit("confirmed"))
        .when(act == "confirm_payment", F.lit("processing"))
        .when(act == "cancel", F.lit("cancelled"))
        .when(act == "set_status", F.col("status"))
    )
    sets_status = quote | act.isin("confirm_payment", "cancel", "set_status")
    sets_shipping = quote | (act == "edit_shipping")
    return ev.groupBy("order_id").agg(
        _latest(sets_status, status_value).alias("status"),
        _latest(sets_shipping, F.coalesce("shipping_cost", F.lit(0))).alias("shipping_cost"),
        _latest(quote, F.col("ts")).alias("confirmed_at"),
        _latest(act == "confirm_payment", F.col("ts")).alias("paid_at"),
        _latest(act == "cancel", F.col("ts")).alias("cancelled_at"),
        F.count("*").alias("n_events"),
    )


def current_orders(orders: DataFrame, order_events: DataFrame) -> DataFrame:
    """Stored orders brought up to date with their events; what no event sets keeps its stored value.

    A new shipping cost also gives a new grand total.  ``updated_at`` is the
    time of the last event (by seq) that set something.  Events of unknown
    orders change nothing.
    """
    kind = F.col("action")
    sets = (
        kind.isin("confirm_payment", "cancel", "edit_shipping")
        | ((kind == "quote_shipping") & (F.coalesce("shipping_cost", F.lit(0)) > 0))
        | ((kind == "set_status") & F.col("status").isNotNull())
    )
    touched = order_events.where(sets).groupBy(F.col("order_id").alias("id")).agg(F.max_by("ts", "seq").alias("_updated_at"))
    fields = ("status", "shipping_cost", "confirmed_at", "paid_at", "cancelled_at")
    state = order_state(order_events).select(F.col("order_id").alias("id"), *(F.col(c).alias(f"_{c}") for c in fields))
    now = orders.join(state, "id", "left").join(touched, "id", "left")
    return now.select(
        "id", F.coalesce("_status", "status").alias("status"), "total",
        F.coalesce("_shipping_cost", "shipping_cost").alias("shipping_cost"),
        F.coalesce(F.col("total") + F.col("_shipping_cost"), "grand_total").alias("grand_total"),
        *(F.coalesce(f"_{c}", c).alias(c) for c in ("confirmed_at", "paid_at", "cancelled_at")),
        F.when(F.col("_cancelled_at").isNotNull(), "customer").otherwise(F.col("cancelled_by")).alias("cancelled_by"),
        F.coalesce("_updated_at", "updated_at").alias("updated_at"),
    )


def update_stored_orders(orders: DataFrame, order_events: DataFrame, versions: str, quarantine: str) -> str:
    """Write the updated orders as a new version below ``versions`` and events of unknown orders to ``quarantine``; return its folder.

    A version counts only when Spark has finished it, so a stopped run leaves
    readers on the one before (``latest_version``).
    """
    unknown = order_events.distinct().join(orders.select(F.col("id").alias("order_id")), "order_id", "left_anti")
    unknown.write.mode("overwrite").parquet(quarantine)
    changed = current_orders(orders, order_events)
    kept = orders.select("id", *(c for c in orders.columns if c not in changed.columns))
    return write_version(kept.join(changed, "id").select(orders.columns), versions)


def order_worklist(orders: DataFrame, status: str = "all", phone: str | None = None) -> DataFrame:
    out = orders
    if status != "all":
        out = out.where(F.col("status") == status)
    if phone is not None:
        out = out.where(F.col("customer.phone") == phone)
    needs_payment = (F.col("status") == "confirmed") & (F.coalesce(F.col("shipping_cost"), F.lit(0)) > 0)
    return out.select("id", "status", needs_payment.alias("needs_payment"), F.col("status").isin(*CANCELLABLE).alias("can_cancel"))


def order_status_counts(orders: DataFrame) -> DataFrame:
    s = F.col("status")
    return orders.agg(
        F.count("*").alias("total"),
        F.count_if(s == "pending").alias("pending"),
        F.count_if(s == "confirmed").alias("confirmed"),
        F.count_if(s == "completed").alias("completed"),
    )


def order_units(items: str | Column = "items") -> Column:
    return F.aggregate(items, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x["qty"], F.lit(0)).cast("bigint"))


def order_totals(orders: DataFrame) -> DataFrame:
    grand = F.col("total") + F.coalesce(F.col("shipping_cost"), F.lit(0))
    shown = F.coalesce(F.nullif(F.col("grand_total"), F.lit(0)), F.col("total"))
    return orders.select("id", order_units().alias("units"), grand.alias("grand_total"), shown.alias("shown_total"))


def rupiah(c: Column) -> Column:
    """Whole rupiah with dots as thousands separators, e.g. Rp 1.250.000."""
    return F.concat(F.lit("Rp "), F.replace(F.format_number(c.cast("double"), 0), F.lit(","), F.lit(".")))


# Customer-facing status names of the store, in status order.
STATUS_LABELS = {
    "pending": "Waiting for confirmation",
    "confirmed": "Confirmed, awaiting payment",
    "processing": "Being processed",
    "shipped": "Shipped",
    "completed": "Completed",
    "cancelled": "Cancelled",
}


def order_statements(orders: DataFrame) -> DataFrame:
    """A plain-text statement per order: numbered lines, totals, address, status, payment."""
    labels = F.create_map(*[F.lit(x) for kv in STATUS_LABELS.items() for x in kv])

    def line(x: Column, i: Column) -> Column:
        return F.format_string(
            "%d. %s x%d %s @ %s = %s",
            i + 1,
            F.coalesce(x["name"], F.lit("(unnamed item)")),
            F.coalesce(x["qty"], F.lit(0)),
            F.coalesce(x["unit"], F.lit("pcs")),
            rupiah(F.coalesce(x["price"], F.lit(0))),
            rupiah(F.coalesce(x["price"], F.lit(0)) * F.coalesce(x["qty"], F.lit(0))),
        )
    shipping = F.coalesce(F.col("shipping_cost"), F.lit(0))
    payment = (
        F.when(F.col("paid_at").isNotNull(), F.concat(F.lit("Paid on "), F.date_format("paid_at", "yyyy-MM-dd HH:mm")))
        .when((F.col("status") == "confirmed") & (shipping > 0), F.lit("Awaiting payment"))
        .otherwise(F.lit("Not yet payable"))
    )
    text = F.concat_ws(
        "\n",
        F.format_string("Order %s (%s)", F.col("id"), F.date_format("created_at", "yyyy-MM-dd HH:mm")),
        F.concat(F.lit("Customer: "), F.coalesce(F.col("customer.name"), F.lit("-")), F.lit(" / "), F.coalesce(F.col("customer.phone"), F.lit("-"))),
        F.array_join(F.transform("items", line), "\n"),
        F.concat(F.lit("Subtotal: "), rupiah(F.col("total"))),
        F.concat(F.lit("Shipping: "), rupiah(shipping)),
        F.concat(F.lit("Grand total: "), rupiah(F.col("total") + shipping)),
        F.concat(F.lit("Address: "), F.coalesce(F.col("customer.address"), F.lit("-"))),
        F.concat(F.lit("Status: "), F.coalesce(F.try_element_at(labels, F.col("status")), F.col("status"))),
        F.concat(F.lit("Payment: "), payment),
    )
    return orders.select("id", order_units().alias("units"), text.alias("statement"))
