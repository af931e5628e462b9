"""Nightly checkout as a restartable stream over the cart event feed.

Each micro-batch of cart events is stored idempotently, then every cart
whose checkout arrived in the batch is decided from all of its stored
events: accepted carts become pending orders (appended, skipping carts
already ordered, so a replayed batch adds nothing), rejected carts are
written with their reasons, and the stock table is rewritten as catalogue
stock less everything ordered so far.  The checkpoint makes a stopped run
resume after its last committed batch, reading each event once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradefloor.operators import carts
from tradefloor.sources.tables import SCHEMAS


class CheckoutBatch:
    def __init__(self, products: DataFrame, state_dir: str):
        self.products = products
        self.events = os.path.join(state_dir, "events")
        self.orders = os.path.join(state_dir, "orders")
        self.rejected = os.path.join(state_dir, "rejected")
        self.stock = os.path.join(state_dir, "stock")

    @staticmethod
    def _exists(spark: SparkSession, path: str) -> bool:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _decided(self, spark: SparkSession) -> DataFrame:
        parts = [
            spark.read.parquet(p).select("cart_id")
            for p in (self.orders, self.rejected)
            if self._exists(spark, p)
        ]
        out = spark.createDataFrame([], "cart_id BIGINT")
        for p in parts:
            out = out.unionByName(p)
        return out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(os.path.join(self.events, f"batch_id={batch_id}"))
        mine = spark.read.parquet(os.path.join(self.events, f"batch_id={batch_id}"))
        arrived = mine.where(F.col("action") == "checkout").select("cart_id").distinct()
        if arrived.isEmpty():
            return
        history = spark.read.parquet(self.events).drop("batch_id")
        todo = history.join(arrived, "cart_id", "left_semi").join(self._decided(spark), "cart_id", "left_anti")
        review = carts.checkout_review(todo, self.products).persist()
        try:
            if not review.isEmpty():
                carts.build_orders(review).withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(self.orders)
                carts.invalid_carts(review).withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(self.rejected)
        finally:
            review.unpersist()
        # Also on a replay that finds every cart decided: the run may have stopped before it wrote the stock.
        stock_path = os.path.join(self.stock, f"after_batch={batch_id}")
        carts.remaining_stock(self.read_orders(spark), self.products).write.mode("overwrite").parquet(stock_path)

    def read_orders(self, spark: SparkSession) -> DataFrame:
        """Orders so far; a batch replayed after a failure may have appended twice, so keep one per cart."""
        return spark.read.parquet(self.orders).drop("batch_id").dropDuplicates(["cart_id"])

    def read_rejected(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.rejected).drop("batch_id").dropDuplicates(["cart_id"])

    def read_stock(self, spark: SparkSession) -> DataFrame:
        """Stock after the latest batch that produced orders."""
        latest = spark.read.parquet(self.stock).agg(F.max("after_batch")).first()[0]
        return spark.read.parquet(os.path.join(self.stock, f"after_batch={latest}"))


def run_checkout_stream(
    spark: SparkSession, events_source: str, products: DataFrame, state_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> CheckoutBatch:
    """Process every cart event file available under ``events_source`` and stop (restartable)."""
    reader = spark.readStream.schema(SCHEMAS["cart_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    handler = CheckoutBatch(products, state_dir)
    q = (
        reader.parquet(events_source)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return handler
