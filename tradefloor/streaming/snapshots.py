"""Snapshot sync: each store collection follows its newest complete pushed version.

Devices push whole collections as versions: one row per record plus a marker
row (``record_id`` NULL, payload ``{"count": N}``) that completes the
version.  The stream applies micro-batches with ``foreachBatch``:

* every batch is stored under ``received/batch_id=<id>`` (partitioned by
  collection) with overwrite, so a replayed batch rewrites the same files
  and changes nothing; a version's rows are read back through collection
  pruning and a pushed-down version filter rather than a full scan;
* a per-version ledger (``versions/batch_id=<id>``) records record counts and
  markers, so completeness is decided from a small table, not from payloads;
* a collection is replaced only by a complete version above its current one,
  written with dynamic partition overwrite of that collection alone; lower
  versions arriving later never replace it;
* after each applied change the live counters are recomputed.

The checkpoint lets a stopped stream resume from its last committed batch.
Batch functions at the bottom state the same results over a static table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradefloor.functions.lineage import shared_path
from tradefloor.sources.tables import SCHEMAS, table_path

SNAPSHOT_SCHEMA = SCHEMAS["snapshots"]
CURRENT_COLUMNS = ["collection", "record_id", "version", "payload"]


# Batch semantics ------------------------------------------------------------


def version_ledger(rows: DataFrame) -> DataFrame:
    """(collection, version, complete, n_records) from snapshot rows."""
    distinct = rows.select("collection", "version", "record_id", "payload").distinct()
    return distinct.groupBy("collection", "version").agg(
        F.count_if(F.col("record_id").isNull()).alias("_markers"),
        F.count("record_id").alias("n_records"),
    ).select("collection", "version", (F.col("_markers") > 0).alias("complete"), "n_records")


def current_versions(rows: DataFrame) -> DataFrame:
    """Highest complete version per collection."""
    led = version_ledger(rows).where("complete")
    return led.groupBy("collection").agg(F.max("version").alias("version"))


def current_content(rows: DataFrame) -> DataFrame:
    """Records of each collection's current version (repeated rows once)."""
    cur = current_versions(rows)
    recs = rows.where(F.col("record_id").isNotNull()).select(*CURRENT_COLUMNS).distinct()
    return recs.join(cur, ["collection", "version"]).select(*CURRENT_COLUMNS)


def version_changes(rows: DataFrame) -> DataFrame:
    """Complete versions and real content changes per collection.

    Consecutive complete versions are compared as sets of (record_id,
    payload): a version is a change unless it has the same number of records
    as its predecessor and every record matches one of the predecessor's.
    The first version is compared with the empty collection.
    """
    led = version_ledger(rows).where("complete")
    w = Window.partitionBy("collection").orderBy("version")
    led = led.select(
        "collection", "version", "n_records",
        F.lag("version").over(w).alias("prev_version"),
        F.coalesce(F.lag("n_records").over(w), F.lit(0)).alias("prev_n"),
    )
    recs = rows.where(F.col("record_id").isNotNull()).select("collection", "version", "record_id", "payload").distinct()
    linked = recs.join(led.select("collection", "version", "prev_version"), ["collection", "version"])
    prev = recs.select(
        "collection", F.col("version").alias("prev_version"), "record_id", "payload", F.lit(1).alias("_hit")
    )
    matched = linked.join(prev, ["collection", "prev_version", "record_id", "payload"], "left").groupBy(
        "collection", "version"
    ).agg(F.count("_hit").alias("matched"))
    cmp = led.join(matched, ["collection", "version"], "left")
    changed = (F.col("n_records") != F.col("prev_n")) | (F.coalesce("matched", F.lit(0)) != F.col("n_records"))
    return cmp.groupBy("collection").agg(
        F.count("*").alias("versions"), F.count_if(changed).alias("changes")
    )


def live_counters_of(current: DataFrame) -> DataFrame:
    """Products, pending orders and customers in the current collections."""
    status = F.get_json_object("payload", "$.status")
    c = F.col("collection")
    return current.agg(
        F.count_if(c == "products").alias("products"),
        F.count_if((c == "orders") & (status == "pending")).alias("pending_orders"),
        F.count_if(c == "customers").alias("customers"),
    )


# Streaming job ----------------------------------------------------------------


class SnapshotSync:
    """foreachBatch handler keeping ``<state>/current`` equal to the newest complete versions."""

    def __init__(self, state_dir: str):
        self.state_dir = state_dir
        self.received = os.path.join(state_dir, "received")
        self.versions = os.path.join(state_dir, "versions")
        self.current = os.path.join(state_dir, "current")
        self.counters = os.path.join(state_dir, "counters")

    def _exists(self, spark: SparkSession, path: str) -> bool:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select("collection", "version", "record_id", "payload", "arrived_at")
        mine_path = os.path.join(self.received, f"batch_id={batch_id}")
        batch.write.mode("overwrite").partitionBy("collection").parquet(mine_path)
        mine = spark.read.option("basePath", mine_path).parquet(mine_path)
        version_ledger(mine).write.mode("overwrite").parquet(os.path.join(self.versions, f"batch_id={batch_id}"))

        ledger = spark.read.parquet(self.versions)
        complete = ledger.groupBy("collection", "version").agg(F.max(F.col("complete").cast("int")).alias("_c")).where("_c = 1")
        best = complete.groupBy("collection").agg(F.max("version").alias("version"))
        if self._exists(spark, self.current):
            held = spark.read.parquet(self.current).where(F.col("record_id").isNull()).select(
                "collection", F.col("version").alias("_held")
            )
            best = best.join(held, "collection", "left").where(F.col("_held").isNull() | (F.col("version") >= F.col("_held")))
        best = best.select("collection", "version")
        # Rows of the current version may arrive after its marker, or again when a batch is replayed.
        touched = batch.select("collection", "version").distinct()
        todo = best.join(touched, ["collection", "version"]).persist()
        try:
            if todo.isEmpty():
                return
            versions_to_write = todo.select("collection", "version")
            wanted = [(r["collection"], r["version"]) for r in versions_to_write.collect()]
            # One (collection, version) pair per changed collection: a small,
            # bounded list that prunes the received folders to those versions.
            cond = F.lit(False)
            for coll, ver in wanted:
                cond = cond | ((F.col("collection") == coll) & (F.col("version") == ver))
            recs = (
                self.read_received(spark).where(cond)
                .select("collection", "version", "record_id", "payload")
                .distinct()
            )
            content = recs.where(F.col("record_id").isNotNull()).unionByName(
                versions_to_write.select(
                    "collection", F.lit(None).cast("string").alias("record_id"), "version",
                    F.lit(None).cast("string").alias("payload"),
                )
            ).select("record_id", "version", "payload", "collection")
            (
                content.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("collection")
                .parquet(self.current)
            )
            current = self.read_current(spark)
            live_counters_of(current).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
                os.path.join(self.counters, f"batch_id={batch_id}")
            )
        finally:
            todo.unpersist()

    def read_current(self, spark: SparkSession) -> DataFrame:
        if not self._exists(spark, self.current):
            return spark.createDataFrame([], "collection STRING, record_id STRING, version BIGINT, payload STRING")
        cur = spark.read.parquet(self.current)
        return cur.where(F.col("record_id").isNotNull()).select(*CURRENT_COLUMNS)

    def read_received(self, spark: SparkSession) -> DataFrame:
        """All stored rows; received/batch_id=N/collection=C folders."""
        rows = spark.read.parquet(self.received)
        return rows.select(
            F.col("collection").cast("string").alias("collection"), F.col("version").cast("bigint").alias("version"),
            "record_id", "payload", "arrived_at",
        )

    def read_counters(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.counters)


def run_snapshot_sync(spark: SparkSession, source: str, state_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> SnapshotSync:
    """Process every snapshot file available under ``source`` and stop (restartable)."""
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sync = SnapshotSync(state_dir)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(sync)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sync


def scratch_root(spark: SparkSession) -> str:
    """A fresh folder for one run, below the folder that the cluster's machines share."""
    return shared_path(spark, "tradefloor-sync")


def stream_source(base: str, name: str = "snapshots") -> str:
    """File-stream path of one table: a folder of files, or a glob matching the single file.

    A file stream lists a directory or a glob; a bracket glob matches exactly
    the ``<name>.parquet`` file of a tables folder.
    """
    path = table_path(base, name)
    if os.path.isdir(path):
        return path
    return os.path.join(base, f"[{name[0]}]{name[1:]}.parquet")


def _synced(spark: SparkSession, base: str) -> tuple[SnapshotSync, SparkSession]:
    run = scratch_root(spark)
    sync = run_snapshot_sync(spark, stream_source(base), os.path.join(run, "state"), os.path.join(run, "checkpoint"))
    return sync, spark


def sync_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Stream the snapshot table and return each collection's synced content."""
    sync, _ = _synced(spark, base)
    return sync.read_current(spark)


def changed_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Stream the snapshot table, then count complete versions and real changes."""
    sync, _ = _synced(spark, base)
    return version_changes(sync.read_received(spark))


def live_counters(spark: SparkSession, base: str) -> DataFrame:
    """Stream the snapshot table; counters of the synced collections after the last change."""
    sync, _ = _synced(spark, base)
    return live_counters_of(sync.read_current(spark))
