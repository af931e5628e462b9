"""Snapshot sync: the stream equals the batch statement, survives restarts and counts real changes."""

import os
import tempfile
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tradefloor.operators import carts
from tradefloor.sources.tables import SCHEMAS, read_table
from tradefloor.streaming import snapshots as snap
from tradefloor.streaming.checkout import CheckoutBatch, run_checkout_stream

SCHEMA = "collection STRING, version BIGINT, record_id STRING, payload STRING, arrived_at TIMESTAMP"


def _write_versions(spark, folder, rows, name):
    """One Parquet file per pushed batch, straight into the watched folder."""
    table = pa.table({
        "collection": [r[0] for r in rows],
        "version": pa.array([r[1] for r in rows], pa.int64()),
        "record_id": [r[2] for r in rows],
        "payload": [r[3] for r in rows],
        "arrived_at": pa.array([r[4] for r in rows], pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_stream_equals_batch_and_restart_changes_nothing(spark, sf001):
    run = tempfile.mkdtemp(prefix="tradefloor-test-")
    state, chk = os.path.join(run, "state"), os.path.join(run, "chk")
    sync = snap.run_snapshot_sync(spark, snap.stream_source(sf001), state, chk)
    first = sync.read_current(spark)
    want = snap.current_content(read_table(spark, sf001, "snapshots"))
    assert first.exceptAll(want).count() == 0 and want.exceptAll(first).count() == 0
    again = snap.run_snapshot_sync(spark, snap.stream_source(sf001), state, chk).read_current(spark)
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0


def test_only_complete_and_newer_versions_replace(spark):
    t = datetime(2025, 1, 1, tzinfo=timezone.utc)
    src = tempfile.mkdtemp(prefix="tradefloor-src-")
    # made-up product records for the test
    _write_versions(spark, src, [
        ("products", 2, "p1", '{"id": 1, "name": "new"}', t),
        ("products", 2, None, '{"count": 1}', t),
    ], "batch1")
    _write_versions(spark, src, [
        ("products", 1, "p1", '{"id": 1, "name": "old"}', t),
        ("products", 1, None, '{"count": 1}', t),
        ("products", 3, "p1", '{"id": 1, "name": "incomplete"}', t),
    ], "batch2")
    run = tempfile.mkdtemp(prefix="tradefloor-test-")
    sync = snap.run_snapshot_sync(spark, src, os.path.join(run, "s"), os.path.join(run, "c"), max_files_per_trigger=1)
    rows = sync.read_current(spark).collect()
    assert [(r["version"], r["payload"]) for r in rows] == [(2, '{"id": 1, "name": "new"}')]


def test_equal_pushes_are_not_changes(spark):
    t = datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = []
    for version, name in [(1, "A"), (2, "A"), (3, "B"), (4, "A")]:
        rows += [("products", version, "p1", name, t), ("products", version, None, '{"count": 1}', t)]
    out = snap.version_changes(spark.createDataFrame(rows, SCHEMA)).collect()[0]
    assert out["versions"] == 4 and out["changes"] == 3


def test_checkout_stream_matches_batch_and_reruns_add_nothing(spark, sf001):
    products = read_table(spark, sf001, "products")
    events = read_table(spark, sf001, "cart_events")
    run = tempfile.mkdtemp(prefix="tradefloor-test-")
    state, chk = os.path.join(run, "state"), os.path.join(run, "chk")
    handler = run_checkout_stream(spark, snap.stream_source(sf001, "cart_events"), products, state, chk)
    got = {tuple(r) for r in handler.read_orders(spark).select("cart_id", "total").collect()}
    review = carts.checkout_review(events, products)
    want = {tuple(r) for r in carts.build_orders(review).select("cart_id", "total").collect()}
    assert got == want
    rej = {r[0] for r in handler.read_rejected(spark).select("cart_id").collect()}
    assert rej == {r[0] for r in carts.invalid_carts(review).select("cart_id").collect()}
    n_orders = spark.read.parquet(os.path.join(state, "orders")).count()
    run_checkout_stream(spark, snap.stream_source(sf001, "cart_events"), products, state, chk)
    assert spark.read.parquet(os.path.join(state, "orders")).count() == n_orders
    stock = handler.read_stock(spark)
    assert stock.count() == products.count()


@pytest.mark.parametrize("written", ["orders", "rejected"])
def test_checkout_stopped_between_writes_ends_like_an_unbroken_run(spark, monkeypatch, written):
    # Carts, the recipient and the product are made up for the test.
    t = datetime(2025, 1, 1, tzinfo=timezone.utc)
    recipient = ("Made up", "0812000000", "Jl. Test 1", None)
    batch = spark.createDataFrame([
        (1, 1, t, 7, "add", 1, None), (1, 2, t, 7, "add", 1, None), (1, 3, t, None, "checkout", 0, recipient), (2, 1, t, None, "checkout", 0, recipient),
    ], SCHEMAS["cart_events"])
    products = spark.createDataFrame([(7, "Rice", 100, "kg", 5)], "id BIGINT, name STRING, price BIGINT, unit STRING, stock BIGINT")
    handler = CheckoutBatch(products, tempfile.mkdtemp(prefix="tradefloor-test-"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(carts, "invalid_carts" if written == "orders" else "remaining_stock", stop)
        with pytest.raises(RuntimeError):
            handler(batch, 0)
    handler(batch, 0)
    assert [tuple(r) for r in handler.read_stock(spark).collect()] == [(7, 2, 3)]
    assert [(r.cart_id, r.total) for r in handler.read_orders(spark).collect()] == [(1, 200)]
    assert [(r.cart_id, r.reasons) for r in handler.read_rejected(spark).collect()] == [(2, ["empty"])]
