"""Versioned store backups with secrets masked, and restores from them.

A backup is a folder with one JSON dataset per collection and a manifest
(export time, format version, row counts).  The manifest is written last, so
a folder without one is an incomplete export and is never restored; each
export goes to a new versioned folder, so nothing is overwritten.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradefloor.sources.tables import read_table

FORMAT_VERSION = "1.0"
MASK = "***"
MANIFEST = "_manifest"

# Backup collection -> (source table, key column, secret columns to mask).
COLLECTIONS = {
    "profile": ("profile", "field", []),
    "products": ("products", "id", []),
    "customers": ("customers", "id", ["pin"]),
    "orders": ("shop_orders", "id", []),
    "admins": ("staff", "id", ["password"]),
}
# Collections a restore may replace; staff accounts are never restored.
RESTORABLE = ["profile", "products", "orders", "customers"]


def masked(df: DataFrame, secrets: list[str]) -> DataFrame:
    return df.select(*[F.when(F.col(c).isNotNull(), F.lit(MASK)).alias(c) if c in secrets else F.col(c) for c in df.columns])


def _held(tables: dict[str, DataFrame]) -> dict[str, tuple[str, str, list[str]]]:
    """The collections whose tables are given."""
    return {coll: source for coll, source in COLLECTIONS.items() if source[0] in tables}


def export_plan(tables: dict[str, DataFrame]) -> DataFrame:
    """(collection, record_id, masked) for every record a backup will hold."""
    out = None
    for coll, (table, key, secrets) in _held(tables).items():
        part = tables[table].select(
            F.lit(coll).alias("collection"), F.col(key).cast("string").alias("record_id"), F.lit(bool(secrets)).alias("masked")
        )
        out = part if out is None else out.unionByName(part)
    return out


def export_masked(spark: SparkSession, tables: dict[str, DataFrame], backups_root: str, version: str | None = None) -> str:
    """Write a new versioned backup folder and publish it with its manifest; return the folder."""
    stamp = datetime.now(timezone.utc)
    version = version or stamp.strftime("%Y%m%dT%H%M%S%fZ")
    folder = os.path.join(backups_root, f"backup-{version}")
    counts = {}
    for coll, (table, _key, secrets) in _held(tables).items():
        path = os.path.join(folder, coll)
        masked(tables[table], secrets).write.mode("errorifexists").json(path)
        counts[coll] = spark.read.text(path).count()  # one line a record
    manifest = {"export_date": stamp.isoformat(), "version": FORMAT_VERSION, "collections": counts}
    spark.createDataFrame([(json.dumps(manifest),)], "manifest STRING").coalesce(1).write.mode("errorifexists").text(
        os.path.join(folder, MANIFEST)
    )
    return folder


def read_manifest(spark: SparkSession, folder: str) -> dict | None:
    """The backup's manifest, or None when the folder was never published."""
    try:
        lines = spark.read.text(os.path.join(folder, MANIFEST)).collect()
    except Exception:
        return None
    return json.loads(lines[0][0]) if lines else None


def read_backup(spark: SparkSession, folder: str, schemas: dict[str, str]) -> dict[str, DataFrame]:
    """The restorable collections of a published backup; raises if it has no manifest."""
    manifest = read_manifest(spark, folder)
    if manifest is None:
        raise ValueError(f"{folder} is not a published backup (no manifest)")
    present = manifest.get("collections", {})
    return {
        coll: spark.read.schema(schemas[coll]).json(os.path.join(folder, coll))
        for coll in RESTORABLE
        if coll in present and coll in schemas
    }


def with_stored_secrets(backup: DataFrame, stored: DataFrame, key: str, secrets: list[str]) -> DataFrame:
    """``backup`` with each masked secret replaced by the stored one; NULL if the record is no longer stored."""
    held = stored.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_stored_{c}") for c in secrets])
    joined = backup.join(held, F.col(key) == F.col("_key"), "left")
    return joined.select(*[F.when(F.col(c) == MASK, F.col(f"_stored_{c}")).otherwise(F.col(c)).alias(c) if c in secrets else F.col(c) for c in backup.columns])


def restore_backup(
    spark: SparkSession, folder: str, tables_root: str, schemas: dict[str, str], stored: dict[str, DataFrame]
) -> DataFrame:
    """Replace each restorable collection present in the backup; staff are never touched.

    Each collection is written to its own folder with overwrite, so a rerun
    replaces the same output.  ``stored`` holds the present tables, whose
    secrets stay where the backup only has the mask.  Returns (collection, rows) of what was restored.
    """
    restored = read_backup(spark, folder, schemas)
    rows = []
    for coll, df in restored.items():
        path = os.path.join(tables_root, coll)
        table, key, secrets = COLLECTIONS[coll]
        if secrets:
            df = with_stored_secrets(df, stored[table], key, secrets)
        df.write.mode("overwrite").parquet(path)
        rows.append((coll, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "collection STRING, rows BIGINT")


def export_masked_query(spark: SparkSession, base: str) -> DataFrame:
    """What a backup of the store would hold, record by record."""
    tables = {t: read_table(spark, base, t) for t in ("products", "customers", "shop_orders", "staff")}
    return export_plan(tables)


def restore_backup_query(spark: SparkSession, base: str) -> DataFrame:
    """Round trip: export the store to a new backup, then restore it into fresh tables.

    The scratch folder lies in the folder that the cluster's machines share.
    """
    from tradefloor.sources.tables import SCHEMAS
    from tradefloor.streaming.profile import PROFILE_SCHEMA, profile_of, pushed_fields
    from tradefloor.streaming.snapshots import scratch_root

    run = scratch_root(spark)
    tables = {t: read_table(spark, base, t) for t in ("products", "customers", "shop_orders", "staff")}
    tables["profile"] = profile_of(pushed_fields(read_table(spark, base, "snapshots")))
    folder = export_masked(spark, tables, os.path.join(run, "backups"))
    schemas = {"products": SCHEMAS["products"], "customers": SCHEMAS["customers"], "orders": SCHEMAS["shop_orders"], "profile": PROFILE_SCHEMA}
    return restore_backup(spark, folder, os.path.join(run, "restored"), schemas, tables)
