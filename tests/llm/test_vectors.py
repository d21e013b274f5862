"""Vector searches against brute force."""

import numpy as np
import pytest

from civitas.llm import neighbours, topk_search


def frame(spark, values, kind):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values.tolist())], f"id long, vector array<{kind}>")


@pytest.mark.parametrize("scale", [1, 256 * 600_000 // 40])
def test_top_scores_equal_brute_force(spark, scale):
    chance = np.random.default_rng(1)
    values = chance.integers(-40, 40, (3000, 12)) * scale
    values[::3] = values[0]  # a large group of copies, so ties are decided by id
    rows = frame(spark, values, "long")
    found = topk_search.nearest(rows, rows.where("id % 100 = 0"), 5).collect()
    want = []
    for query in range(0, 3000, 100):
        scores = values @ values[query]
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:5]
        want += [(query, rank + 1, i, scores[i]) for rank, i in enumerate(order)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_scores_beyond_a_long_count_as_its_end(spark):
    rows = spark.createDataFrame([(1, [2.0 ** 40, 0.5]), (2, [2.0 ** 40, 0.5]), (3, [-(2.0 ** 40), 0.5]), (4, [1e30, 0.0])], "id long, v array<double>")
    rows = rows.select("id", topk_search.whole_numbers(rows["v"]).alias("vector"))
    found = topk_search.nearest(rows, rows.where("id = 1"), 5).collect()
    assert [(r["vec_id"], r["score"]) for r in sorted(found)] == [(2, 2 ** 63 - 1), (4, 2 ** 63 - 1), (3, -2 ** 63)]


def test_unusable_vectors_are_told_apart(spark):
    rows = spark.createDataFrame([(None,), ([],), ([1.0, None],), ([float("nan")],), ([float("inf")],), ([0.5, -0.001],)], "v array<float>")
    assert [r[0] for r in rows.select(topk_search.usable(rows["v"])).collect()] == [False] * 5 + [True]
    assert rows.select(topk_search.whole_numbers(rows["v"])).collect()[-1][0] == [128, -1]


def test_graph_search_finds_nine_in_ten(spark):
    values = np.random.default_rng(2).normal(size=(4000, 24)).astype(np.float32)
    rows = frame(spark, values, "float")
    found = neighbours.greedy_search(neighbours.neighbour_graph(rows, degree=30, rounds=2), rows, rows.where("id % 50 = 0"), 10)
    met = {(r["query_id"], r["id"]) for r in found.collect()}
    scores = values[::50] @ values.T
    scores[np.arange(80), np.arange(0, 4000, 50)] = -np.inf
    want = {(q * 50, i) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :10]) for i in row}
    assert len(met) == len(want) and len(met & want) >= 0.9 * len(want)


def test_search_walks_on_while_it_finds_better(spark):
    # A ring of points, each linked to the next ones only, and far from its best neighbours.
    turn = np.arange(400) * 2 * np.pi / 400
    size = 1 + np.arange(400) / 400
    values = np.stack([np.cos(turn) * size, np.sin(turn) * size], 1).astype(np.float32)
    rows = frame(spark, values, "float")
    links = [(i, i + n, float(values[i] @ values[i + n])) for i in range(400) for n in (1, 2, 3) if i + n < 400]
    found = neighbours.greedy_search(spark.createDataFrame(links, neighbours.EDGES), rows, rows.where("id = 100"), 3, width=3)
    want = np.argsort(-(values @ values[100]))[:3]
    assert sorted(r["id"] for r in found.collect()) == sorted(want.tolist())


def test_graphs_stay_in_their_shards(spark):
    rows = frame(spark, np.random.default_rng(3).normal(size=(5000, 8)).astype(np.float32), "float")
    shards = neighbours.shard_count(rows)
    edges = neighbours.neighbour_graph(rows, degree=10)
    sides = edges.select(neighbours.shard("node", shards).alias("a"), neighbours.shard("other", shards).alias("b"), "node")
    assert shards > 1 and sides.where("a != b").isEmpty()
    assert sides.groupBy("node").count().where("count = 10").count() == 5000


def test_fewer_vectors_than_neighbours(spark):
    for count in (1, 3):
        rows = frame(spark, np.arange(1, 2 * count + 1, dtype=np.float32).reshape(count, 2), "float")
        found = neighbours.greedy_search(neighbours.neighbour_graph(rows), rows, rows, 5).collect()
        assert sorted((r["query_id"], r["id"]) for r in found) == [(a, b) for a in range(count) for b in range(count) if a != b]
