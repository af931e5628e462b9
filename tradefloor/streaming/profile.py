"""The store profile, put together from pushed snapshots that each may hold only some of its fields.

Complete versions are merged in version order, whatever their order of arrival:
a field has the value of the highest complete version that holds it.  The
stream keeps that value per field, the fields of versions that aren't complete
yet, and the numbers of the complete ones.
"""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from tradefloor.functions.versions import finished_versions
from tradefloor.sources.tables import SCHEMAS
from tradefloor.streaming.snapshots import scratch_root, stream_source

PROFILE_SCHEMA = "field STRING, value STRING, version BIGINT"
STATE_SCHEMA = PROFILE_SCHEMA + ", arrived_at TIMESTAMP"


@F.pandas_udf(MapType(StringType(), StringType()))
def json_fields(payload: pd.Series) -> pd.Series:
    """Top-level fields of JSON objects: plain text, NULL, or compact JSON; NULL for anything else."""

    def fields(text: str | None) -> dict[str, str | None] | None:
        try:
            found = json.loads(text or "")
        except ValueError:
            return None
        plain = lambda v: v if v is None or isinstance(v, str) else json.dumps(v, ensure_ascii=False, separators=(",", ":"))
        return {k: plain(v) for k, v in found.items()} if isinstance(found, dict) else None

    return payload.map(fields)


def pushed_fields(snapshots: DataFrame) -> DataFrame:
    """The profile's fields in ``snapshots``, and a row without field for each complete version."""
    rows = snapshots.where("collection = 'profile'")
    fields = rows.where("record_id IS NOT NULL").select(F.explode(json_fields("payload")).alias("field", "value"), "version", "arrived_at")
    complete = rows.where("record_id IS NULL").select(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("value"), "version", "arrived_at")
    return fields.unionByName(complete)


def merged_state(state: DataFrame) -> DataFrame:
    """The same state with what can no longer matter left out: fields that a higher complete version holds, and repeated rows."""
    complete = state.where("field IS NULL").groupBy("version").agg(F.max("arrived_at").alias("arrived_at"))
    marked = state.where("field IS NOT NULL").join(complete.select("version", F.lit(True).alias("complete")), "version", "left")
    pending = F.when(F.col("complete").isNull(), F.col("version"))  # versions that aren't complete stay apart
    best = marked.groupBy("field", pending.alias("pending")).agg(F.max(F.struct("version", "arrived_at", "value")).alias("best"))
    kept = best.select("field", "best.value", "best.version", "best.arrived_at")
    return kept.unionByName(complete, allowMissingColumns=True)


def profile_of(state: DataFrame) -> DataFrame:
    """(field, value, version) of the profile that a state describes."""
    merged = merged_state(state)
    complete = merged.where("field IS NULL").select("version")
    return merged.where("field IS NOT NULL").join(complete, "version", "left_semi").select("field", "value", "version")


class ProfileSync:
    """foreachBatch handler; each batch writes the state after it as a version of its own, so a repeated batch gives the same state."""

    def __init__(self, state_dir: str):
        self.state_dir = state_dir

    def _state(self, spark: SparkSession, before: float) -> DataFrame:
        batches = [n for n in finished_versions(spark, self.state_dir) if n < before]
        if not batches:
            return spark.createDataFrame([], STATE_SCHEMA)
        return spark.read.schema(STATE_SCHEMA).parquet(os.path.join(self.state_dir, f"version={batches[-1]}"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        state = merged_state(self._state(batch.sparkSession, batch_id).unionByName(pushed_fields(batch)))
        state.write.mode("overwrite").parquet(os.path.join(self.state_dir, f"version={batch_id}"))

    def read_profile(self, spark: SparkSession) -> DataFrame:
        return profile_of(self._state(spark, float("inf")))


def run_profile_sync(spark: SparkSession, source: str, state_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> ProfileSync:
    """Merge every snapshot file that has arrived under ``source`` since the last run, and stop."""
    reader = spark.readStream.schema(SCHEMAS["snapshots"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sync = ProfileSync(state_dir)
    stream = reader.parquet(source).writeStream.foreachBatch(sync).option("checkpointLocation", checkpoint)
    stream.trigger(availableNow=True).start().awaitTermination()
    return sync


def store_profile(spark: SparkSession, base: str) -> DataFrame:
    """Stream the snapshots table and return the profile they add up to."""
    run = scratch_root(spark)
    return run_profile_sync(spark, stream_source(base), os.path.join(run, "profile"), os.path.join(run, "checkpoint")).read_profile(spark)
