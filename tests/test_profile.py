"""The store profile is the same however its snapshots arrive, and survives stops, backups and restores."""

import json
import random
from datetime import datetime, timedelta, timezone

from tradefloor.plans.backup import export_masked, restore_backup
from tradefloor.sources.tables import SCHEMAS, read_table
from tradefloor.streaming.profile import PROFILE_SCHEMA, ProfileSync, profile_of, pushed_fields, run_profile_sync, store_profile

START = datetime(2025, 1, 1, tzinfo=timezone.utc)


def push(version, *payloads, complete=True):
    rows = [("profile", version, "profile", p, START + timedelta(seconds=i)) for i, p in enumerate(payloads)]
    return rows + [("profile", version, None, json.dumps({"count": len(payloads)}), START)] * complete


# Made-up pushes.
PUSHES = [
    *push(1, '{"name": "Toko A", "phone": "1", "hours": {"mon": "8-20", "sun": null}, "old": true}'), *push(2, '{"name": "Toko B", "phone": null}'),
    *push(3, '{"name": "first"}', '{"name": "Toko é", "fee": 1500}'), *push(4, '{"name": "never complete", "x": 1}', complete=False),
    *push(5, "not json", "[1, 2]"), *push(6), ("products", 9, "p", '{"name": "Rice"}', START), ("products", 9, None, '{"count": 1}', START),
]
WANT = {("name", "Toko é", 3), ("phone", None, 2), ("hours", '{"mon":"8-20","sun":null}', 1), ("old", "true", 1), ("fee", "1500", 3)}


def test_any_order_of_arrival_gives_the_same_profile(spark, tmp_path):
    for seed in range(4):
        rows = PUSHES + PUSHES[:5]
        random.Random(seed).shuffle(rows)
        sync = ProfileSync(str(tmp_path / str(seed)))
        for i in range(0, len(rows), 5):
            batch = spark.createDataFrame(rows[i : i + 5], SCHEMAS["snapshots"])
            sync(batch, i)
            if i == 5:  # a stopped stream repeats its last batch
                sync(batch, i)
        assert {tuple(r) for r in sync.read_profile(spark).collect()} == WANT


def test_a_restarted_stream_goes_on(spark, tmp_path):
    source, state, checkpoint = (str(tmp_path / name) for name in ("source", "state", "checkpoint"))
    spark.createDataFrame(PUSHES[:4], SCHEMAS["snapshots"]).coalesce(1).write.parquet(source)
    run_profile_sync(spark, source, state, checkpoint)
    spark.createDataFrame(PUSHES[4:], SCHEMAS["snapshots"]).repartition(3).write.mode("append").parquet(source)
    sync = run_profile_sync(spark, source, state, checkpoint, max_files_per_trigger=1)
    assert {tuple(r) for r in sync.read_profile(spark).collect()} == WANT


def test_stream_equals_the_stored_table(spark, sf001):
    want = profile_of(pushed_fields(read_table(spark, sf001, "snapshots"))).collect()
    assert want and set(store_profile(spark, sf001).collect()) == set(want)


def test_backup_and_restore_carry_the_profile(spark, tmp_path):
    profile = profile_of(pushed_fields(spark.createDataFrame(PUSHES, SCHEMAS["snapshots"])))
    folder = export_masked(spark, {"profile": profile}, str(tmp_path / "backups"))
    restored = restore_backup(spark, folder, str(tmp_path / "restored"), {"profile": PROFILE_SCHEMA}, {})
    assert [tuple(r) for r in restored.collect()] == [("profile", len(WANT))]
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "restored" / "profile")).collect()} == WANT
