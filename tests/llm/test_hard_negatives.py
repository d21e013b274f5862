"""Hard negatives against brute force."""

import numpy as np
import pytest

from civitas.llm import hard_negatives


def brute_force(ids, labels, vectors, anchors):
    out = []
    for a in anchors:
        scores = [sum(x * y for x, y in zip(vectors[a], v)) for v in vectors]
        order = sorted((i for i in range(len(ids)) if i != a), key=lambda i: (-scores[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out += [(ids[a], ids[p], rank + 1, ids[i], scores[p], scores[i]) for rank, i in enumerate(near[:5])]
    return sorted(out)


def mined(spark, ids, labels, vectors, anchors):
    rows = spark.createDataFrame(list(zip(ids, labels, vectors)), "id long, label long, vector array<bigint>")
    wanted = rows.where(rows["id"].isin([ids[a] for a in anchors]))
    return sorted(map(tuple, hard_negatives.mine(rows, wanted).collect()))


@pytest.mark.parametrize("scale", [1, 1 << 24])
def test_equal_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 500)
    chance = np.random.default_rng(3)
    centres = chance.normal(0, 30, (4, 6))
    values = np.floor(centres[chance.integers(0, 4, 2000)] + chance.normal(0, 12, (2000, 6))).astype(int)
    values[::5] = values[0]  # a large group of copies, so ties are decided by id
    values[7] = 0
    vectors = [[int(x) * scale for x in v] for v in values]
    vectors[8] = vectors[8][:4]
    ids, labels = list(range(2000)), chance.integers(0, 4, 2000).tolist()
    anchors = [0, 7, 8, *range(100, 2000, 100)]
    found = mined(spark, ids, labels, vectors, anchors)
    assert found and found == brute_force(ids, labels, vectors, anchors)


def test_reading_stops_early_where_scores_fall_off():
    values = [[1000 - i, 1000 - i] for i in range(2000)]
    shard = hard_negatives.SortedLists(np.arange(2000), np.arange(2000) % 2, values)
    read = []
    whole = shard.read

    def counted(vector):
        for rows, scores, bound in whole(vector):
            read.append(len(rows))
            yield rows, scores, bound

    shard.read = counted
    assert [hit[1] for hit in shard.positives({"id": 0, "label": 0, "vector": [5, 5]}, 5)] == [2, 4, 6, 8, 10]
    assert sum(read) == hard_negatives.FIRST_DEPTH


def test_few_candidates_and_none(spark):
    assert mined(spark, [1, 2, 3], [0, 0, 1], [[2], [3], [3]], [0]) == [(1, 2, 1, 3, 6, 6)]
    assert mined(spark, [1, 2, 3], [0, 0, 1], [[2], [-3], [-3]], [0]) == []      # a positive below 0 has no window
    assert mined(spark, [1, 2], [0, 0], [[1], [1]], [0]) == []
    empty = spark.createDataFrame([], "id long, label long, vector array<bigint>")
    assert hard_negatives.mine(empty, empty).count() == 0
