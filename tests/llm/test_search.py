import numpy as np

from tradefloor.llm import search


def brute_force(vectors, queries, top):
    out = set()
    for q, x in queries:
        ranked = sorted((-int(np.dot(x, v)), i) for i, v in vectors if i != q and len(v) == len(x))
        out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(ranked[:top], 1)}
    return out


def test_equals_brute_force_with_ties_and_copies(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_ROWS", 300)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 40)
    rng = np.random.default_rng(9)
    vectors = [(i, rng.integers(-5, 6, 6).tolist()) for i in range(900)] + [(i, [3, 3, 3, 3, 3, 3]) for i in range(900, 1500)]
    vectors += [(2000 + i, [i, 1]) for i in range(5)] + [(3000, [0, 0, 0, 0, 0, 0])]
    queries = [(i, v) for i, v in vectors if i % 10 == 0]
    frame = lambda rows, name: spark.createDataFrame([*rows, (None, [1, 1]), (7777, None)], f"{name} BIGINT, vector ARRAY<BIGINT>")
    found = search.top_inner_products(frame(vectors, "vec_id"), frame(queries, "query_id"), 7).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == brute_force(vectors, queries, 7)


def test_only_finite_vectors_take_part(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [])]
    found = search.whole_vectors(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")).collect()
    assert {r.vec_id: r.vector for r in found} == {1: [32, -1], 6: []}
    none = spark.createDataFrame([], "vec_id BIGINT, vector ARRAY<BIGINT>")
    assert search.top_inner_products(none, none.withColumnRenamed("vec_id", "query_id")).collect() == []


def test_repeated_queries_are_searched_once(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_ROWS", 20)
    vectors = [(i, [i % 7, -i]) for i in range(60)]
    queries = [(0, [1, 1]), (0, [1, 1]), (20, [2, -1]), (20, [-1, 3])]
    frame = lambda rows, name: spark.createDataFrame(rows, f"{name} BIGINT, vector ARRAY<BIGINT>")
    found = [tuple(r) for r in search.top_inner_products(frame(vectors, "vec_id"), frame(queries, "query_id"), 5).collect()]
    assert len(found) == 15 and set(found) == brute_force(vectors, queries, 5)


def test_ties_of_large_negative_scores_go_to_the_smaller_id():
    vectors = np.full((600, 2), -30_000.0)
    ids = np.arange(600)[::-1].copy()
    vectors[:300, 0] -= 1  # a ball of its own
    queries = np.array([[30_000.0, 30_000.0]])
    tree = search.Ball(vectors.mean(axis=0), 1.0, np.arange(600), [search.ball_tree(vectors, np.arange(300, 450)), search.ball_tree(vectors, np.arange(450, 600))])
    scores, found = search.search_tree(tree, vectors, ids, queries, np.array([-1]), np.array([-1.8e9]), 3)
    assert found.tolist() == [[0, 1, 2]] and (scores == -1.8e9).all()
