import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradefloor.llm.prefixes import conversation_trie
from tradefloor.llm.running import in_order, running_sums

TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def plain_trie(conversations):
    """{(conv_id, depth): (parent, members, children, leaves, saved bytes, place in preorder)} and each conversation's last node."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), set()).add(c)
    below = {p: sorted((q for q in members if len(q) == len(p) + 1 and q[:-1] == p), key=lambda q: min(members[q])) for p in members}
    nodes, order = {}, []

    def visit(p):
        order.append(p)
        under = [visit(q) for q in below[p]]
        own = (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
        leaves, saved = sum(u[0] for u in under) or 1, own + sum(u[1] for u in under)
        nodes[min(members[p]), len(p)] = (min(members[p[:-1]]) if p else None, len(members[p]), len(below[p]), leaves, saved)
        return leaves, saved

    if members:
        visit(())
    places = {(min(members[p]), len(p)): i for i, p in enumerate(order)}
    return {k: (*v, places[k]) for k, v in nodes.items()}, {c: (min(members[tuple(t)]), len(t)) for c, t in conversations.items()}


def found_trie(spark, rows, extra=None, **options):
    nodes, ends = conversation_trie(spark.createDataFrame(rows, TURNS), extra, **options)
    nodes, ends = nodes.collect(), ends.collect()
    assert len({(r.conv_id, r.depth) for r in nodes}) == len(nodes)
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in nodes}, {r.member_id: (r.conv_id, r.depth) for r in ends}


@pytest.mark.parametrize("block", [8, 64, 1 << 20])
def test_random_conversations(spark, block):
    """Small blocks make the tour leave and enter them often, and rank what is left by doubling."""
    rng = random.Random(block)
    talks = {c * 3: [("user" if i % 2 else "system", rng.choice(["a", "bé", "ccc"])) for i in range(rng.randint(1, 7))] for c in range(60)}
    talks[500] = [("user", str(i % 7)) for i in range(90)]  # one long conversation
    rows = [(c, i, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    assert found_trie(spark, rows, block=block) == plain_trie(talks)


def test_odd_turns(spark):
    long = "x" * 300_000
    talks = {1: [("", ""), ("user", long)], 2: [("", "")], 4: [("user", long), ("user", long)], 7: [], 9: []}
    rows = [(1, None, None, None), (1, 5, "user", long), (2, 3, "", ""), (4, 1, "user", long), (4, 1, "user", long), (None, 1, "user", "of nobody")]
    extra = spark.createDataFrame([(7, 1), (9, 1), (9, 1), (1, 1), (None, 1)], "conv_id BIGINT, depth INT")
    assert found_trie(spark, rows, extra) == plain_trie(talks)
    assert found_trie(spark, []) == ({}, {})
    clashing = spark.createDataFrame([(1, 0, "user", "a", 3, 4, 5)], TURNS + ", depth INT, hash1 INT, node INT")
    assert [r.depth for r in conversation_trie(clashing)[0].orderBy("depth").collect()] == [0, 1]


def test_running_sums_over_partitions_of_one_key(spark):
    rng = np.random.default_rng(3)
    keys = np.sort(np.r_[rng.integers(0, 40, 300), np.full(700, 17)])
    rows = spark.createDataFrame([(int(k), i, int(v)) for i, (k, v) in enumerate(zip(keys, rng.integers(-9, 9, 1000)))], "k BIGINT, i BIGINT, v BIGINT")
    ordered = in_order(rows.repartition(8), "k", ["i"], ["k", "i", "v"])
    found = running_sums(ordered, "k", {"total": "v"})
    want = rows.select("*", F.expr("sum(v) OVER (PARTITION BY k ORDER BY i)").alias("total"))
    assert found.drop("_part").exceptAll(want).isEmpty() and found.count() == 1000
