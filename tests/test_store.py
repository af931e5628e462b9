"""Store jobs against brute-force replays and boundary cases."""

from datetime import datetime, timedelta, timezone

import pytest

from tradefloor.operators import carts, catalog, customers, staff
from tradefloor.sources.tables import read_table


def _replay(events, stock):
    """Sequential replay of one cart, written independently of the Spark plan."""
    lines = {}
    seen = set()
    checked = False
    for e in sorted(events, key=lambda e: e["seq"]):
        if e["seq"] in seen:
            continue
        seen.add(e["seq"])
        a, p = e["action"], e["product_id"]
        if a == "checkout":
            checked = True
            break
        if a == "clear":
            lines = {}
        elif a == "remove":
            lines.pop(p, None)
        elif a == "add":
            s = stock.get(p)
            if p is None or s is None or s == 0:
                continue
            if p not in lines:
                lines[p] = 1
            elif lines[p] < s:
                lines[p] += 1
        elif a == "update":
            if p not in lines or stock.get(p) is None:
                continue
            q = lines[p] + e["delta"]
            if q <= 0:
                del lines[p]
            elif q <= stock[p]:
                lines[p] = q
    return lines, checked


@pytest.mark.parametrize("which", ["sf001", "odd_tables"])
def test_abandoned_carts_match_sequential_replays(spark, which, request):
    base = request.getfixturevalue(which)
    events, products = (read_table(spark, base, name) for name in ("cart_events", "products"))
    stock = {r.id: r.stock for r in products.collect()}
    accepted = {r.cart_id for r in carts.build_orders(carts.checkout_review(events, products)).collect()}
    want = {p: [0, 0, 0, 0] for p in stock}
    by_cart = {}
    for r in events.select("cart_id", "seq", "product_id", "action", "delta").collect():
        by_cart.setdefault(r.cart_id, []).append(r.asDict())
    for cart, evs in by_cart.items():
        lines, checked = _replay(evs, stock)
        end = min((e["seq"] for e in evs if e["action"] == "checkout"), default=10**9)
        for p in {e["product_id"] for e in evs if e["action"] == "add" and e["seq"] < end and stock.get(e["product_id"])}:
            want[p][0] += 1
        for p, q in lines.items():
            want[p][1] += cart in accepted
            want[p][2] += not checked
            want[p][3] += 0 if checked else q
    found = carts.abandoned_carts(events, products).collect()
    assert {r.id: [r.added, r.ordered, r.abandoned, r.abandoned_units] for r in found} == want
    price = {r.id: r.price for r in products.collect()}
    assert all(r.abandoned_value == r.abandoned_units * price[r.id] and r.added >= r.ordered + r.abandoned for r in found)


@pytest.mark.parametrize("which", ["sf001", "odd_tables"])
def test_cart_state_matches_sequential_replay(spark, which, request):
    base = request.getfixturevalue(which)
    events = read_table(spark, base, "cart_events")
    products = read_table(spark, base, "products")
    stock = {r["id"]: r["stock"] for r in products.select("id", "stock").collect()}
    by_cart = {}
    for r in events.select("cart_id", "seq", "product_id", "action", "delta").collect():
        by_cart.setdefault(r["cart_id"], []).append(r.asDict())
    want = {}
    for cart, evs in by_cart.items():
        lines, checked = _replay(evs, stock)
        for p, q in lines.items():
            want[(cart, p)] = (q, checked)
    got = {(r["cart_id"], r["product_id"]): (r["qty"], r["checked_out"]) for r in carts.cart_lines(events, products).collect()}
    assert got == want


def test_quantity_equal_to_stock_is_accepted_and_one_more_rejected(spark):
    t0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
    recipient = ("Made up", "0812000000", "Jl. Test 1", None)  # invented recipient for the test
    ev = [
        (1, 1, t0, 7, "add", 1, None), (1, 2, t0, 7, "add", 1, None), (1, 3, t0, None, "checkout", 0, recipient),
        (2, 1, t0, 7, "add", 1, None), (2, 2, t0, 7, "update", 5, None), (2, 3, t0, None, "checkout", 0, recipient),
        (3, 1, t0, None, "checkout", 0, ("", None, " ", None)),
    ]
    schema = "cart_id BIGINT, seq BIGINT, ts TIMESTAMP, product_id BIGINT, action STRING, delta INT, recipient STRUCT<name: STRING, phone: STRING, address: STRING, notes: STRING>"
    events = spark.createDataFrame(ev, schema)
    products = spark.createDataFrame([(7, "Rice", 100, "kg", 2)], "id BIGINT, name STRING, price BIGINT, unit STRING, stock BIGINT")
    review = carts.checkout_review(events, products)
    out = {r["cart_id"]: r for r in carts.checkout_orders(review).collect()}
    assert out[1]["accepted"] and out[1]["total"] == 200
    assert out[2]["accepted"] and out[2]["total"] == 100
    assert out[3]["reasons"] == ["empty", "recipient"]
    left = {r["id"]: r for r in carts.remaining_stock(carts.build_orders(review), products).collect()}
    assert left[7]["ordered"] == 3 and left[7]["remaining"] == 0


def test_discount_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 35000, 45000, 3), (2, 100, None, 0), (3, 50, 40, 1)], "id BIGINT, price BIGINT, original_price BIGINT, stock BIGINT")
    got = {r["id"]: (r["discount_pct"], r["sold_out"]) for r in catalog.product_discounts(df).collect()}
    assert got == {1: (22, False), 2: (0, True), 3: (0, False)}


def test_referral_limits(spark):
    # Codes, staff ids and sign-up times are made up for the test.
    t0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
    codes = spark.createDataFrame(
        [("ABC", 0, 5), ("LIM", 1, 0)], "code STRING, usage_limit INT, used INT"
    )
    people = spark.createDataFrame(
        [("S1", " abc", t0), ("S2", "ABC", t0 + timedelta(1)), ("S3", "lim", t0), ("S4", "LIM ", t0 + timedelta(1))],
        "id STRING, referral_code STRING, created_at TIMESTAMP",
    )
    got = {r["code"]: r for r in staff.referral_usage(codes, people).collect()}
    assert got["ABC"]["uses"] == 2 and not got["ABC"]["exhausted"] and got["ABC"]["redeemers"] == ["S1", "S2"]
    assert got["LIM"]["uses"] == 1 and got["LIM"]["refused"] == 1 and got["LIM"]["exhausted"]


def test_activity_windows_include_and_exclude_their_edges(spark):
    # Customers, phones and orders are made up for the test.
    as_of = datetime(2026, 1, 20, tzinfo=timezone.utc)
    people = spark.createDataFrame(
        [("C1", "081", as_of - timedelta(hours=24)), ("C2", "082", as_of - timedelta(hours=23))],
        "id STRING, phone STRING, created_at TIMESTAMP",
    )
    orders = spark.createDataFrame(
        [("O1", ("A", "081", "x"), as_of - timedelta(days=30), 10), ("O2", ("B", "082", "y"), as_of - timedelta(days=30, seconds=1), 10)],
        "id STRING, customer STRUCT<name: STRING, phone: STRING, address: STRING>, created_at TIMESTAMP, total BIGINT",
    )
    active = {r["id"] for r in customers.active_customers(people, orders).collect()}
    assert active == {"C1"}
    kpi = customers.customer_kpis(people, orders).collect()[0]
    assert kpi["new_24h"] == 1 and kpi["active"] == 1
