"""Worked cases for rounding, white space, infinities, numbering and repeated edits."""

from pyspark.sql import functions as F

from tradefloor.functions.columns import nan_to_null
from tradefloor.functions.ordering import dense_index
from tradefloor.operators.catalog import product_discounts, search_products
from tradefloor.operators.maintenance import delete_records, upsert_records
from tradefloor.sources.universe import resolve_entries
from tradefloor.streaming.snapshots import SnapshotSync


def test_discounts_round_halves_up(spark):
    rows = [(1, 18_500, 20_000, 1), (2, 20_000, 18_500, 0), (3, 5, None, 1)]
    found = product_discounts(spark.createDataFrame(rows, "id BIGINT, price BIGINT, original_price BIGINT, stock BIGINT")).collect()
    assert {r.id: (r.discount_pct, r.sold_out) for r in found} == {1: (8, False), 2: (0, True), 3: (0, False)}


def test_empty_search_returns_products_without_texts(spark):
    rows = [(1, None, "a", 1, None), (2, "Rice", "a", 1, None)]
    products = spark.createDataFrame(rows, "id BIGINT, name STRING, category STRING, price BIGINT, description STRING")
    assert search_products(products).count() == 2 and search_products(products, q="RI").count() == 1


def test_entries_lose_all_white_space_at_their_ends(spark):
    typed = spark.createDataFrame([("Bank", "bbca,\nbbri\t")], "category STRING, entry STRING")
    listed = spark.createDataFrame([("BBCA.JK",), ("BBRI.JK",)], "symbol STRING")
    assert {r.symbol for r in resolve_entries(typed, listed).collect()} == {"BBCA.JK", "BBRI.JK"}


def test_only_nan_becomes_null(spark):
    rows = spark.createDataFrame([(float("nan"),), (float("inf"),), (1.0,), (None,)], "x DOUBLE")
    assert [r[0] for r in rows.select(nan_to_null("x")).collect()] == [None, float("inf"), 1.0, None]


def test_numbers_are_gapless_with_long_texts(spark):
    rows = spark.range(20_000).select(F.col("id"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 5).alias("text"))
    found = dense_index(rows.repartition(7), ["text"], "n").agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(found) == (20_000, 1, 20_000)


def test_repeated_edits_change_one_row(spark):
    stored = spark.createDataFrame([(1, "a", 5), (2, "b", 6)], "id BIGINT, name STRING, stock BIGINT")
    edits = spark.createDataFrame(
        [(1, None, 25, 1), (1, "z", None, 2), (1, "k", 0, 3), (9, "ghost", 1, 4)], "id BIGINT, name STRING, stock BIGINT, edit_no INT"
    )
    assert sorted(map(tuple, upsert_records(stored, edits).collect())) == [(1, "k", 0), (2, "b", 6)]


def test_snapshot_rows_after_their_marker_are_kept(spark, tmp_path):
    schema = "collection STRING, version BIGINT, record_id STRING, payload STRING, arrived_at TIMESTAMP"
    batch = lambda *rows: spark.createDataFrame([("products", 3, i, p, None) for i, p in rows], schema)
    sync = SnapshotSync(str(tmp_path))
    sync(batch(("p1", "{}"), (None, '{"count": 2}')), 0)
    sync(batch(("p2", "{}")), 1)
    assert {r.record_id for r in sync.read_current(spark).collect()} >= {"p1", "p2"}


def test_deletes_reach_carts_keep_owners_and_leave_other_orders(spark):
    # All records are made up for the test.
    def table(schema, *rows):
        return spark.createDataFrame(list(rows), schema)

    after = delete_records(
        products=table("id BIGINT", (1,), (2,)),
        cart_events=table("cart_id BIGINT, product_id BIGINT", (1, 1), (1, 2), (1, None)),
        customers=table("id STRING", ("C1",), ("C2",)),
        staff=table("id STRING, role STRING", ("S1", "owner"), ("S2", "staff")),
        orders=table("id STRING, customer_id STRING", ("O1", "C1"), ("O2", "C1"), (None, "C2")),
        product_ids=table("id BIGINT", (1,), (1,), (9,)), customer_ids=table("id STRING", ("C1",)),
        staff_ids=table("id STRING", ("S1",), ("S2",)), order_ids=table("id STRING", ("O1",)),
    )
    kept = {name: {row[-1] if name == "cart_events" else row[0] for row in rows.collect()} for name, rows in after.items()}
    assert kept == {"products": {2}, "cart_events": {2, None}, "customers": {"C2"}, "staff": {"S1"}, "shop_orders": {"O2", None}}
