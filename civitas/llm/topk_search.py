"""Exact top-k search by inner product over sorted lists, without random access.

Vectors are dealt out to shards, and each shard keeps one list a dimension,
sorted by value.  For a query the lists are read from their best end only, all
to the same depth.  What has been read of a vector bounds its score from below
and above; once no vector outside a small set can reach the k-th best lower
bound, reading stops and that set's scores are worked out.  The best of all
shards are the best of all vectors.  Queries meet the shards in blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 1024
QUERY_BLOCK = 2048
# Parts of the lists read before the bounds are looked at again.
DEPTHS = (0.25, 0.5, 0.75, 1.0)
# Vectors a query may leave open, as a part of a shard, when reading stops.
OPEN_PART = 0.05
_LONG = np.iinfo(np.int64)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component, in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best vectors of every query.

    Both inputs have rows of ``(id, vector)`` with whole numbers; ids are unique
    and not NULL.  A query's own id is no candidate.  Equal scores go to the
    smaller id.  Shorter vectors count as padded with zeros, and scores outside the
    range of a long as its ends.
    """
    shards = max(1, round(vectors.count() / SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    home = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    listed = vectors.select("id", "vector", home(shards).alias("shard"), every(blocks).alias("block"))
    asked = queries.select("id", "vector", home(blocks).alias("block"), every(shards).alias("shard"))

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        ids, values = _matrix(rows)
        query_ids, weights = _matrix(wanted)
        width = max(values.shape[1], weights.shape[1])
        values, weights = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (values, weights))
        found = best_of_shard(ids, values, query_ids, weights, k) if len(ids) and len(query_ids) else []
        sides = [np.concatenate([np.empty(0, np.int64), *side]) for side in (zip(*found) if found else ((), (), ()))]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), sides)))

    found = listed.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    best = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct(F.bitwise_not("score").alias("less"), "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", F.bitwise_not("hit.less").alias("score"))


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, lists = rows["id"].to_numpy(), rows["vector"].combine_chunks()
    if not len(ids):
        return ids, np.zeros((0, 0), np.int64)
    sizes, flat = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
    values = np.zeros((len(ids), sizes.max()), np.int64)
    values[np.arange(values.shape[1]) < sizes[:, None]] = flat
    return ids, values


def exact_scores(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Inner products in whole numbers, held within the range of a long."""
    reach = np.abs(values.astype(float)).max(initial=0) * np.abs(weights.astype(float)).sum()
    if reach < 2.0 ** 62:
        return values @ weights
    return np.array([min(max(int(s), _LONG.min), _LONG.max) for s in values.astype(object) @ weights.astype(object)], np.int64)


def best_of_shard(ids: np.ndarray, values: np.ndarray, query_ids: np.ndarray, weights: np.ndarray, k: int):
    """Yields (query id, vector id, score) arrays with each query's ``k`` best vectors of one shard."""
    count, width = values.shape
    order = np.argsort(values, axis=0, kind="stable")
    lists = np.take_along_axis(values, order, 0).astype(float)
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(count)[:, None], 0)
    # A query reads a dimension from the top where its weight is positive, else from the bottom.
    sides = np.hstack([np.maximum(weights, 0), np.minimum(weights, 0)]).astype(float)
    worst = np.hstack([lists[0], lists[-1]])
    slack = 1e-9 * (np.abs(weights.astype(float)) @ np.abs(values.astype(float)).max(0))
    active = np.arange(len(query_ids))
    for depth in DEPTHS:
        reach = min(count, max(k + 1, round(depth * count)))
        read = np.hstack([place >= count - reach, place < reach])
        edge = np.hstack([lists[count - reach], lists[reach - 1]])
        side = sides[active]
        # Read entries count as they are, unread ones as the worst or the last one read.
        known = np.where(read, np.hstack([values, values]), 0.0) @ side.T
        unread = (~read).astype(float)
        lower = (known + unread @ (side * worst).T).T
        upper = (known + unread @ (side * edge).T).T + slack[active, None]
        own = ids == query_ids[active, None]
        lower[own] = upper[own] = -np.inf
        bar = np.partition(lower, max(0, count - k), axis=1)[:, max(0, count - k)] - slack[active]
        open_rows = upper >= bar[:, None]
        open_rows &= ~own
        settled = (open_rows.sum(1) <= max(k, OPEN_PART * count)) | (reach == count)
        for row in np.flatnonzero(settled):
            left = np.flatnonzero(open_rows[row])
            scores = exact_scores(values[left], weights[active[row]])
            best = np.lexsort((ids[left], ~scores))[:k]
            yield np.full(len(best), query_ids[active[row]]), ids[left][best], scores[best]
        active = active[~settled]
        if not len(active):
            return
