"""Jobs that write: reruns replace or append as their outputs require."""

import os
import tempfile

from tradefloor.plans import market
from tradefloor.plans.backup import export_masked, read_manifest, restore_backup
from tradefloor.sources.bars import run_ingest
from tradefloor.sources.tables import SCHEMAS, read_table


def test_ingest_rerun_replaces_output(spark, sf001):
    out = tempfile.mkdtemp(prefix="tradefloor-test-")
    first = run_ingest(spark, sf001, os.path.join(out, "bars"), os.path.join(out, "quarantine"))
    again = run_ingest(spark, sf001, os.path.join(out, "bars"), os.path.join(out, "quarantine"))
    assert first == again and first["clean"] > 0 and first["rejected"] > 0
    years = spark.read.parquet(os.path.join(out, "bars")).select("year").distinct().count()
    assert years > 1


def test_recommendation_report_is_replaced(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="tradefloor-test-"), "report")
    market.recommendation_report(spark, sf001, out)
    market.recommendation_report(spark, sf001, out)
    rows = spark.read.option("header", True).csv(out)
    assert rows.count() == market.recommendation(spark, sf001).count()
    assert rows.columns == ["symbol", "date", "score", "label", "reasons"]


def test_backup_masks_secrets_and_restore_skips_staff(spark, sf001):
    root = tempfile.mkdtemp(prefix="tradefloor-test-")
    tables = {t: read_table(spark, sf001, t) for t in ("products", "customers", "shop_orders", "staff")}
    folder = export_masked(spark, tables, os.path.join(root, "backups"))
    manifest = read_manifest(spark, folder)
    assert manifest["collections"]["admins"] == tables["staff"].count()
    admins = spark.read.json(os.path.join(folder, "admins"))
    assert {r[0] for r in admins.select("password").distinct().collect()} <= {"***", None}
    pins = spark.read.json(os.path.join(folder, "customers")).select("pin").distinct().collect()
    assert {r[0] for r in pins} <= {"***", None}
    schemas = {"products": SCHEMAS["products"], "customers": SCHEMAS["customers"], "orders": SCHEMAS["shop_orders"]}
    restored = {r["collection"]: r["rows"] for r in restore_backup(spark, folder, os.path.join(root, "restored"), schemas, tables).collect()}
    assert restored == {"products": tables["products"].count(), "orders": tables["shop_orders"].count(), "customers": tables["customers"].count()}
    assert not os.path.exists(os.path.join(root, "restored", "admins"))
    pins = spark.read.parquet(os.path.join(root, "restored", "customers")).select("id", "pin")
    assert pins.exceptAll(tables["customers"].select("id", "pin")).isEmpty()
