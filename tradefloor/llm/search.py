"""Exact search for the largest inner products, with one ball tree per shard.

The vectors are dealt into shards of bounded size.  A block of queries walks a
shard's ball tree from the node with the highest possible inner product down,
and skips nodes whose bound lies below its k-th best score so far.  That score
is shared: every block first searches one shard, and what it finds there is
the floor for all others.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradefloor.functions.lineage import written
from tradefloor.sources.tables import read_table

TOP = 20
LEAF = 256
SHARD_ROWS = 8192
BLOCK_QUERIES = 2048
SCALE = 64
QUERY_EVERY = 20


@dataclass
class Ball:
    """A node: its vectors' centre and radius, and either their positions (a leaf) or two smaller balls."""

    centre: np.ndarray
    radius: float
    members: np.ndarray
    parts: list["Ball"] = field(default_factory=list)


def ball_tree(vectors: np.ndarray, members: np.ndarray | None = None) -> Ball:
    """Split at the median of the direction to the farthest vector, down to leaves of LEAF vectors."""
    members = np.arange(len(vectors)) if members is None else members
    own = vectors[members]
    centre = own.mean(axis=0)
    away = np.linalg.norm(own - centre, axis=1)
    node = Ball(centre, float(away.max()), members)
    if len(members) > LEAF and node.radius > 0:
        order = np.argsort((own - centre) @ (own[away.argmax()] - centre), kind="stable")
        node.parts = [ball_tree(vectors, members[half]) for half in np.array_split(order, 2)]
    return node


def search_tree(
    tree: Ball, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, top: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids (queries x top) of the best vectors that score at least ``floor``; unused places score -inf."""
    best = np.full((len(queries), top), -np.inf)
    best_ids = np.full((len(queries), top), np.iinfo(np.int64).max)
    least = floor.astype(float).copy()
    norms = np.linalg.norm(queries, axis=1)

    def bound(node: Ball) -> np.ndarray:
        rounding = norms * (np.linalg.norm(node.centre) + node.radius) * 1e-9 + 1e-6
        return queries @ node.centre + norms * node.radius + rounding

    heap = [(0.0, 0, tree, bound(tree))]
    pushed = 0
    while heap:
        _, _, node, limit = heapq.heappop(heap)
        alive = np.flatnonzero(limit >= least)
        if not alive.size:
            continue
        for part in node.parts:
            pushed += 1
            limit = bound(part)
            heapq.heappush(heap, (-float(limit[alive].max()), pushed, part, limit))
        if node.parts:
            continue
        for k in range(0, len(node.members), LEAF):
            members = node.members[k : k + LEAF]
            scores = queries[alive] @ vectors[members].T
            scores[query_ids[alive][:, None] == ids[members]] = -np.inf
            hits = (scores >= least[alive][:, None]) & (scores > -np.inf)
            some = np.flatnonzero(hits.any(axis=1))
            rows = alive[some]
            all_scores = np.hstack([best[rows], np.where(hits[some], scores[some], -np.inf)])
            all_ids = np.hstack([best_ids[rows], np.broadcast_to(ids[members], (len(rows), len(members)))])
            order = np.lexsort((all_ids, -all_scores), axis=1)[:, :top]
            best[rows], best_ids[rows] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)
            least[rows] = np.maximum(least[rows], best[rows, -1])
    return best, best_ids


def _searched(vectors: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    """Search each group (dim, shard, block) of queries (with ``floor``) in its copy of the shard."""

    def run(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "query_hash", "vec_id", "score")})
        if shard.empty or block.empty:
            return empty
        data, asked = (np.array(x["vector"].tolist(), dtype=np.float64) for x in (shard, block))
        ids, query_ids = shard["vec_id"].to_numpy(), block["query_id"].to_numpy()
        scores, found = search_tree(ball_tree(data), data, ids, asked, query_ids, block["floor"].fillna(-np.inf).to_numpy(), top)
        row, place = np.nonzero(scores > -np.inf)
        return pd.DataFrame({"query_id": query_ids[row], "query_hash": block["query_hash"].to_numpy()[row], "vec_id": found[row, place], "score": scores[row, place].astype(np.int64)})

    keys = ["dim", "shard", "block"]
    # Both sides may come from one table; new column identities keep them apart.
    vectors, queries = (x.select(*(F.col(c).alias(c) for c in [*keys, *others])) for x, others in ((vectors, ["vec_id", "vector"]), (queries, ["query_id", "query_hash", "vector", "floor"])))
    return vectors.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(run, "query_id BIGINT, query_hash BIGINT, vec_id BIGINT, score BIGINT")


def top_inner_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``top`` largest inner products of each query with every other vector.

    ``vectors`` (vec_id, vector: whole numbers) and ``queries`` (query_id,
    vector); products must stay below 2^53, where they are exact.  A vector
    with the query's id is left out.  Equal scores go to the smaller vec_id.
    Only vectors of the same length meet.  Repeated rows of ``vectors`` each
    take a place.  Repeated queries are searched once; different vectors under
    one query_id are queries of their own, each with all its ranks.  Null ids and
    null vectors take no part; without vectors there are no rows.
    """
    length = F.size("vector").alias("dim")
    vectors = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector", length)
    queries = queries.where("query_id IS NOT NULL AND vector IS NOT NULL").select("query_id", "vector", length).distinct()
    queries = queries.withColumn("query_hash", F.xxhash64("vector"))
    query = ["query_id", "query_hash"]
    per_part = lambda rows, size, name: rows.groupBy("dim").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    parts = written(per_part(vectors, SHARD_ROWS, "shards").join(per_part(queries, BLOCK_QUERIES, "blocks"), "dim"), "parts")
    dealt = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    held = vectors.join(F.broadcast(parts), "dim").withColumn("shard", dealt("vec_id", "shards"))  # a row per vector length
    held = held.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    asked = queries.join(F.broadcast(parts), "dim").withColumn("block", dealt("query_id", "blocks"))
    first = F.col("block") % F.col("shards")
    seeds = written(
        _searched(held.where(F.col("shard") == first), asked.withColumns({"shard": first, "floor": F.lit(None).cast("double")}), top), "first-shard"
    )
    floors = seeds.groupBy(*query).agg(F.when(F.count("*") >= top, F.min("score")).cast("double").alias("floor"))
    others = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).where(F.col("shard") != first)
    rest = _searched(held.where(F.col("shard") != first), others.join(floors, query, "left"), top)
    order = Window.partitionBy(*query).orderBy(F.desc("score"), "vec_id")
    return seeds.unionByName(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with each component x turned into floor(scale * x); only vectors of finite numbers."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("bigint"), F.transform(x, lambda v: F.floor(v * scale).cast("bigint")).alias("vector")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = whole_vectors(read_table(spark, sf_dir, "embeddings"))
    queries = vectors.where(F.col("vec_id") % QUERY_EVERY == 0).withColumnRenamed("vec_id", "query_id")
    return top_inner_products(vectors, queries)
