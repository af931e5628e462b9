"""Tables kept as numbered versions, of which readers see only finished ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def finished_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the versions whose write Spark has marked as complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/version=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete version, if there is one."""
    found = finished_versions(spark, root)
    return f"{root.rstrip('/')}/version={found[-1]}" if found else None


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version and return its folder; what a stopped run left there is replaced."""
    folder = f"{root.rstrip('/')}/version={([0, *finished_versions(df.sparkSession, root)])[-1] + 1}"
    df.write.mode("overwrite").parquet(folder)
    return folder
