"""Resharding by minimum-cost flow.

How many bytes each old shard hands to each new one is the solution of a
transport problem: every shard ends at its new capacity and the fewest bytes
move.  A shard's documents are put in a fixed order, large ones first, and the
flows cut that order into ranges.  Whether a document moves follows from its
own size and id and from the few cuts of its shard, so texts are read and
written once and never shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradefloor.functions.lineage import shared_path, written
from tradefloor.sources.tables import read_table

SHARDS = 24
ROW_BYTES = 8
BLOCKS = 64


def cheapest_flows(held: np.ndarray, capacity: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Amounts to send from each old to each new shard at the least total cost; both sides have equal sums.

    Successive shortest paths: each round sends what is left over along the
    cheapest way to a shard with room, which may take back earlier flows.
    """
    flow = np.zeros(cost.shape, dtype=np.int64)
    left, room = held.astype(np.int64).copy(), capacity.astype(np.int64).copy()
    while left.any():
        to_old = np.where(left > 0, 0.0, np.inf)
        to_new = np.full(len(capacity), np.inf)
        via_new, via_old = np.full(len(held), -1), np.full(len(capacity), -1)
        while True:
            reach = to_old[:, None] + cost
            nearer = reach.min(axis=0) < to_new - 1e-9
            via_old[nearer], to_new[nearer] = reach.argmin(axis=0)[nearer], reach.min(axis=0)[nearer]
            back = np.where(flow > 0, to_new[None, :] - cost, np.inf)
            better = back.min(axis=1) < to_old - 1e-9
            if not better.any():
                break
            via_new[better] = back.argmin(axis=1)[better]
            to_old[better] = back.min(axis=1)[better]
        new = int(np.where(room > 0, to_new, np.inf).argmin())
        path, old = [], int(via_old[new])
        last = new
        while True:
            path.append((old, last, 1))
            if via_new[old] < 0:
                break
            last = int(via_new[old])
            path.append((old, last, -1))
            old = int(via_old[last])
        amount = min(left[old], room[new], *(flow[i, j] for i, j, way in path if way < 0))
        for i, j, way in path:
            flow[i, j] += way * amount
        left[old] -= amount
        room[new] -= amount
    return flow


def _size() -> Column:
    return F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("bigint") + ROW_BYTES


def _place() -> Column:
    """Order within a shard: size classes from the largest down, then a hash of the id."""
    return F.struct((-F.floor(F.log2("_size"))).cast("int").alias("size_class"), F.xxhash64("doc_id").alias("hash"))


def reshard(docs: DataFrame, old_shard: str, shards: int, path: str) -> tuple[DataFrame, list[int]]:
    """Spread ``docs`` (doc_id, text, ...) over ``shards`` shards of equal bytes; rewrite those that change.

    ``old_shard`` names a column with each row's present shard.  The old
    shards, in order, keep the numbers 0, 1, ...; those beyond ``shards`` are
    emptied.  Changed shards are written below ``path`` as Parquet, one folder
    ``shard=N`` each.  Returns all rows with their new shard in a column
    ``shard`` (read from the new files where there are any), and the numbers
    of the rewritten shards.  A size is the text's UTF-8 bytes plus 8; a null
    text has none.  Rows with equal ids and sizes stay together, and null ids
    count as one.  An empty table writes nothing.
    """
    own = [F.col("_row")[c].alias(c) for c in docs.columns if c != "shard"]
    # The rows travel whole, so none of their columns can clash with a step's own.
    docs = docs.select(F.struct("*").alias("_row"), "doc_id", _size().alias("_size"), F.col(old_shard).cast("string").alias("_old"))
    docs = docs.select("_row", "_size", "_old", _place().alias("_place"))
    rows = written(docs.select("_old", "_place", "_size"), "document-sizes")
    totals = sorted((r[0] or "", r[1], r[0]) for r in rows.groupBy("_old").agg(F.sum("_size")).collect())  # one row per old shard
    if not totals:
        return docs.select(*own, F.lit(0).alias("shard")), []
    held = np.array([t[1] for t in totals])
    capacity = np.full(shards, held.sum() // shards) + (np.arange(shards) < held.sum() % shards)
    flow = cheapest_flows(held, capacity, 1.0 - np.eye(len(held), shards))
    same = [bool(i < len(held) and held[i] == flow[i, i] == capacity[i]) for i in range(shards)]

    cuts = []
    for (_, _, name), flows in zip(totals, flow):
        ends = np.cumsum(flows)
        cuts += [(name, int(ends[j]), int(j)) for j in np.flatnonzero(flows)]
    spark = docs.sparkSession
    cut_rows = spark.createDataFrame(cuts, "_old STRING, _end BIGINT, shard INT")
    cut_lists = cut_rows.groupBy("_old").agg(F.array_sort(F.collect_list(F.struct("_end", "shard"))).alias("_cuts"))

    # Running bytes in two steps: over blocks of the order, then over the rows of each block.
    block = [F.col("_old"), F.col("_place.size_class").alias("_class"), F.shiftright("_place.hash", 58).alias("_bucket")]
    rows = rows.select(*block, "_place", "_size")
    keys = ["_old", "_class", "_bucket"]
    before = Window.partitionBy("_old").orderBy("_class", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys).agg(F.sum("_size").alias("_sum")).withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    starts = starts.select(*(F.col(k).alias(f"{k}_") for k in keys), "_start")
    within = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_place"))
    placed = rows.withColumn("_within", within).join(starts, [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in keys])
    placed = placed.select(F.col("_old").alias("_of"), "_place", (F.col("_start") + F.col("_within") - F.col("_size") / 2).alias("_middle"))
    placed = placed.join(cut_lists, F.col("_of").eqNullSafe(F.col("_old")))
    segment = F.filter("_cuts", lambda c: c["_end"] >= F.col("_middle"))[0]
    lasts = placed.groupBy("_of", segment.alias("_cut")).agg(F.max("_place").alias("last"))
    lasts = lasts.groupBy("_of").agg(F.array_sort(F.collect_list(F.struct("last", F.col("_cut.shard").alias("shard")))).alias("_lasts"))
    lasts = written(lasts, "shard-cuts")  # a row per old shard

    assigned = docs.join(F.broadcast(lasts), F.col("_old").eqNullSafe(F.col("_of")))
    assigned = assigned.withColumn("shard", F.filter("_lasts", lambda c: c["last"] >= F.col("_place"))[0]["shard"])
    assigned = assigned.select(*own, "shard")
    unchanged = [i for i, stays in enumerate(same) if stays]
    assigned.where(~F.col("shard").isin(unchanged)).write.partitionBy("shard").parquet(path)
    changed = spark.read.schema(assigned.schema).parquet(path)
    result = changed.unionByName(assigned.where(F.col("shard").isin(unchanged))) if unchanged else changed
    return result, [i for i in range(shards) if i not in unchanged]


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with a gapless number from 0 within each shard, in column ``slot``.

    Rows are numbered in blocks by a hash of their id, which no shard's size makes large.
    """
    block = F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS * SHARDS)).alias("_block")
    rows = rows.select("*", block)
    counts = rows.groupBy("shard", "_block").count()
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("doc_id", "size"))
    return rows.withColumn("_row", place).join(counts, ["shard", "_block"]).withColumn("slot", F.col("_start") + F.col("_row") - 1).drop("_block", "_start", "_row")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reshard the stored files of the documents into 24 shards of nearly equal bytes, and list what lies where."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", F.col("_metadata.file_path").alias("stored_in"))
    placed, _ = reshard(docs, "stored_in", SHARDS, shared_path(spark, "document-shards"))
    rows = placed.select(
        "doc_id", _size().alias("size"), F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), F.col("shard").cast("int"),
    )
    return numbered(rows).select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("bigint"), F.lit(None).cast("int").alias("grown_shard"))
