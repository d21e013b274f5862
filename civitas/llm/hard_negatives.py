"""Hard negatives: vectors of other labels that score nearly as high as an anchor's positives.

Fagin's threshold algorithm finds them.  Vectors are dealt out to shards, and a
shard keeps one list a dimension, sorted by value.  For an anchor each list is
read from the end that its weight favours; whatever turns up is looked up whole
and scored in whole numbers at once.  The last values read bound every score
still unseen, and reading stops when that bound is strictly below the worst
score that each of the anchor's windows still needs.  Anchors meet the shards
in blocks, and the best of all shards are the best of all vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.llm.lineage import cut

SHARD_ROWS = 8192
ANCHOR_BLOCK = 4096
# Entries read from every list at first; each further reading goes twice as deep.
FIRST_DEPTH = 64
_LONG = np.iinfo(np.int64)


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component, in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100)) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Both inputs have rows of ``(id, label, vector)`` with whole numbers; ids are
    unique, and no column holds a NULL.  A score is the inner product with the
    anchor; equal ones go to the smaller id.  An anchor's positives are its best
    ``positives`` others of the same label.  The negatives of each are the best
    ``negatives`` of other labels whose score is within ``percent`` of the
    positive's, so a positive below 0 has none.  Shorter vectors count as padded
    with zeros, and scores outside the range of a long as its ends.  Without
    anchors or vectors there are no rows.
    """
    shards = max(1, round(vectors.count() / SHARD_ROWS))
    blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))

    def met(asked: DataFrame, columns: list[str], search: Callable) -> DataFrame:
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        home = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
        listed = vectors.select("id", "label", "vector", home(shards).alias("shard"), every(blocks).alias("block"))
        # Anchors are often taken from the vectors, so their columns need names of their own.
        asked = asked.select(*(F.col(c).alias(c) for c in asked.columns), home(blocks).alias("block"), every(shards).alias("shard"))

        def search_shard(rows: pa.Table, block: pa.Table) -> pa.Table:
            shard = SortedLists(rows["id"].to_numpy(), rows["label"].to_numpy(), rows["vector"].to_pylist())
            hits = [hit for anchor in block.to_pylist() for hit in search(shard, anchor)]
            return pa.table([pa.array([hit[i] for hit in hits], pa.int64()) for i in range(len(columns))], names=columns)

        groups = listed.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
        return groups.applyInArrow(search_shard, ", ".join(f"{c} long" for c in columns))

    found = met(anchors.select("id", "label", "vector"), ["anchor_id", "id", "score"],
                lambda shard, anchor: shard.positives(anchor, positives))
    best = cut(_best(found, ["anchor_id"], positives))
    windows = best.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = anchors.select("id", "label", "vector").join(windows, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    found = met(asked, ["anchor_id", "positive_id", "positive_score", "id", "score"],
                lambda shard, anchor: shard.negatives(anchor, negatives, percent))
    return _best(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _best(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The first ``count`` of each key, ranked; a limit that Spark also applies before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


class SortedLists:
    """The vectors of a shard, with the order of their values in every dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: list[list[int]]):
        self.ids, self.labels = ids, labels
        self.width = max(map(len, vectors), default=0)
        self.values = np.array([v + [0] * (self.width - len(v)) for v in vectors], np.int64).reshape(len(ids), self.width)
        self.order = np.argsort(self.values, axis=0, kind="stable")
        self.largest = max(int(self.values.max(initial=0)), -int(self.values.min(initial=0)))
        self.doubles = self.values.astype(float)

    def read(self, vector: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yields the rows that turn up, their scores, and a bound on the scores of all others.

        The bound is None once no others are left.
        """
        # Weights beyond the width of the shard meet zeros only.
        weights = np.array((vector + [0] * self.width)[:self.width], np.int64)
        reach = self.largest * sum(map(abs, weights.tolist()))
        # Doubles are exact, and fast, below 2^53; Python's whole numbers are exact at any size.
        exact = float if reach < 1 << 53 else object
        values, weights = (self.doubles if exact is float else self.values.astype(object)), weights.astype(exact)
        up, down = np.flatnonzero(weights > 0), np.flatnonzero(weights < 0)
        count, depth = len(self.ids), 0
        seen = np.zeros(count, bool)
        while depth < count:
            upto = min(count, max(FIRST_DEPTH, 2 * depth)) if len(up) + len(down) else count
            fresh = np.zeros(count, bool)
            fresh[self.order[count - upto:count - depth, up]] = True
            fresh[self.order[depth:upto, down]] = True
            if upto == count:
                fresh[:] = True
            rows = np.flatnonzero(fresh & ~seen)
            seen |= fresh
            bound = (values[self.order[count - upto, up], up] @ weights[up] + values[self.order[upto - 1, down], down] @ weights[down])
            scores = values[rows] @ weights
            if exact is object:
                scores = np.array([min(max(int(s), _LONG.min), _LONG.max) for s in scores], np.int64)
            yield rows, scores.astype(np.int64), None if seen.all() else int(bound)
            depth = upto

    def positives(self, anchor: dict, count: int) -> Iterator[tuple[int, ...]]:
        """``(anchor, id, score)`` of the best others of the anchor's label."""
        best = _Best(count)
        for rows, scores, bound in self.read(anchor["vector"]):
            fits = (self.labels[rows] == anchor["label"]) & (self.ids[rows] != anchor["id"])
            best.add(self.ids[rows[fits]], scores[fits])
            if bound is None or best.worst is not None and bound < best.worst:
                break
        return ((anchor["id"], *hit) for hit in best.hits())

    def negatives(self, anchor: dict, count: int, percent: tuple[int, int]) -> Iterator[tuple[int, ...]]:
        """``(anchor, positive, positive's score, id, score)`` of the best of other labels for each positive."""
        windows = []
        for positive in anchor["positives"]:
            low, high = (part * positive["score"] for part in percent)
            if low <= high:
                windows.append((-(-low // 100), high // 100, positive, _Best(count)))
        if not windows:
            return
        for rows, scores, bound in self.read(anchor["vector"]):
            other = self.labels[rows] != anchor["label"]
            rows, scores = rows[other], scores[other]
            for low, high, _, best in windows:
                fits = (scores >= low) & (scores <= high)
                best.add(self.ids[rows[fits]], scores[fits])
            # A window that isn't full still needs any score from its lower end on.
            if bound is None or all(bound < (low if best.worst is None else best.worst) for low, _, _, best in windows):
                break
        for _, _, positive, best in windows:
            for hit in best.hits():
                yield anchor["id"], positive["id"], positive["score"], *hit


class _Best:
    """The ``count`` highest scores so far, ties by the smaller id."""

    def __init__(self, count: int):
        self.count, self.worst = count, None
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(ids):
            return
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        # Ascending by score reversed bit by bit, which negation can't do to the smallest long.
        first = np.lexsort((ids, ~scores))[:self.count]
        self.ids, self.scores = ids[first], scores[first]
        if len(first) == self.count:
            self.worst = int(self.scores[-1])

    def hits(self) -> Iterator[tuple[int, int]]:
        return zip(self.ids.tolist(), self.scores.tolist())
