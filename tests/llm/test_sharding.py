from collections import defaultdict
from itertools import product

import numpy as np

from tradefloor.llm.sharding import cheapest_flows, numbered, reshard


def least_cost(held, capacity, cost):
    """Cheapest way to deal out unit by unit, over all ways."""
    units = [i for i, n in enumerate(held) for _ in range(n)]
    ways = product(range(len(capacity)), repeat=len(units))
    return min(sum(cost[i][j] for i, j in zip(units, way)) for way in ways if all(way.count(j) == c for j, c in enumerate(capacity)))


def test_flows_cost_the_least():
    rng = np.random.default_rng(3)
    for _ in range(25):
        held, capacity = rng.multinomial(6, [0.3, 0.3, 0.4]), rng.multinomial(6, [0.5, 0.2, 0.3])
        cost = rng.integers(0, 5, (3, 3)).astype(float)
        flow = cheapest_flows(held, capacity, cost)
        assert (flow >= 0).all() and (flow.sum(1) == held).all() and (flow.sum(0) == capacity).all()
        assert (flow * cost).sum() == least_cost(held.tolist(), capacity.tolist(), cost.tolist())


def test_shards_become_equal_and_few_bytes_move(spark, tmp_path):
    rows = [(i, "x" * (i * 37 % 300), f"part-{i * i % 5}") for i in range(3000)] + [(3001, None, "part-1"), (3002, "y" * 9000, None), (None, "", "part-2")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, shard STRING")
    placed, changed = reshard(docs, "shard", 7, f"{tmp_path}/new")
    found = numbered(placed.selectExpr("doc_id", "coalesce(octet_length(text), 0) + 8L AS size", "text", "shard")).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in found) == sorted((i or -1, t or "") for i, t, _ in rows)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in found:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) == set(changed) == set(range(7))
    assert max(sizes.values()) - min(sizes.values()) < 700


def test_balanced_shards_are_not_rewritten(spark, tmp_path):
    docs = spark.createDataFrame([(i, "same size", i % 2) for i in range(20)], "doc_id BIGINT, text STRING, old INT")
    placed, changed = reshard(docs, "old", 2, f"{tmp_path}/new")
    assert changed == [] and {(r.doc_id % 2, r.shard) for r in placed.collect()} == {(0, 0), (1, 1)}
    placed, changed = reshard(docs.where("false"), "old", 2, f"{tmp_path}/none")
    assert changed == [] and placed.collect() == []


def test_no_column_is_lost(spark, tmp_path):
    names = ["_id", "_size", "_old", "_place", "_row", "_of", "_lasts"]
    rows = [(i, "x" * i, f"part-{i % 2}", *range(i, i + 7)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, file STRING, " + ", ".join(f"{n} INT" for n in names))
    placed, _ = reshard(docs, "file", 3, f"{tmp_path}/new")
    assert placed.columns == [*docs.columns, "shard"] and placed.drop("shard").exceptAll(docs).isEmpty() and placed.count() == 40
    assert reshard(docs.limit(0), "file", 3, f"{tmp_path}/none")[0].columns == [*docs.columns, "shard"]
