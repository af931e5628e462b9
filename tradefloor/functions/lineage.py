"""Cutting lineage through the folder that a cluster's machines share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder for intermediate data that the driver and every executor can read.

    It is the one the session names in ``spark.checkpoint.dir``.  A local
    session that names none gets a fresh temporary folder; on a cluster a
    missing setting is an error, because executors could not read each
    other's files.
    """
    context = spark.sparkContext
    found = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not context.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all machines of the cluster share.")
        found = tempfile.mkdtemp(prefix="tradefloor-shared-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(found)
    return found


def shared_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other run uses."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and continue from the written copy.

    Used where a small derived table feeds several later steps (scalar
    subqueries, a global numbering), so its expensive lineage runs once and
    survives lost executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Smaller on disk than a checkpoint, and later readers still prune its columns.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
