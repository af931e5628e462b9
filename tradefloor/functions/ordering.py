"""Global numbering of rows without gathering them into one partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradefloor.functions.lineage import materialize


def dense_index(df: DataFrame, order: list[str | Column], name: str = "index") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (which should be a total order).

    Rows are range-sorted, numbered within their partition, and shifted by
    the row counts of the earlier partitions; only one small row per
    partition is broadcast, so no partition ever holds the whole table.  The
    sorted rows are written once: numbers and counts come from the same copy.
    """
    ordered = materialize(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()))
    local = ordered.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = ordered.groupBy("_pid").agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        "_pid", F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_offset")
    )
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_local") + F.coalesce("_offset", F.lit(0))).drop("_pid", "_local", "_offset")
