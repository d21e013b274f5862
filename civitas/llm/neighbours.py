"""Approximate nearest neighbours by inner product, over neighbour graphs.

Vectors are dealt out to shards, and each shard has a graph of its own.  A graph
starts from exact neighbours inside small groups of vectors that lie on the same
side of some planes.  NN-descent then improves it: neighbours of a common vector
are probably neighbours of each other, so each round compares the members of
every vector's neighbourhood and keeps the best.  A search walks the graph of
every shard greedily, and the best of all shards are the result.  So a vector
moves to its shard only, however many rounds its graph takes.

Equal vectors are one node, so large groups of copies don't crowd the graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAPH_DEGREE = 32
# Rounds go on until a smaller share of the edges than this is new.
FEW_NEW = 0.02
FIRST_TREES = 2
GROUP_ROWS = 512
# A walk costs little more in a large shard than in a small one, so shards are as few as
# parallel work and the memory of a task allow.
PARALLEL_SHARDS, LEAST_SHARD_ROWS, MOST_SHARD_ROWS = 8, 1024, 65_536
# Nodes that every query is compared with to find where its walk sets out.
ENTRY_NODES = 512
# Best nodes so far whose neighbours are looked at in one hop.
HOP_NODES = 8
LEAST_WIDTH = 80
BLOCK_ROWS, BLOCK_QUERIES, BLOCKS_A_MERGE, MERGE_ROWS = 1024, 128, 16, 8192
SEED = 17
EDGES = "node long, other long, near float"


def shard_count(vectors: DataFrame) -> int:
    total = vectors.count()
    return max(1, min(PARALLEL_SHARDS, total // LEAST_SHARD_ROWS), -(-total // MOST_SHARD_ROWS))


def shard(node: str, shards: int) -> Column:
    """The shard that a node's id belongs to."""
    return F.pmod(F.xxhash64(node), F.lit(shards)).cast("int")


def _rows(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1).astype(np.float32) if len(lists) else np.zeros((0, 0), np.float32)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a.astype(np.float64), b.astype(np.float64))


def neighbour_graph(vectors: DataFrame, degree: int = GRAPH_DEGREE, rounds: int | None = None) -> DataFrame:
    """``(node, other, near)`` with about the ``degree`` nearest others of every node in its shard.

    ``vectors`` has distinct rows of ``(id, vector)`` of one length.  Without a
    number of ``rounds`` a graph is improved until hardly any edge is new.
    """
    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids, values = group["id"].to_numpy(), _rows(group["vector"])
        links, near = _first_links(values, degree)
        for done in count():
            if done == rounds:
                break
            new = _improve(values, links, near)
            if rounds is None and new < FEW_NEW:
                break
        row, column = np.nonzero(links >= 0)
        return pa.table({"node": ids[row], "other": ids[links[row, column]], "near": near[row, column]})

    return vectors.select(shard("id", shard_count(vectors)).alias("shard"), "id", "vector").groupBy("shard").applyInArrow(build, EDGES)


def _halves(values: np.ndarray, chance: np.random.Generator) -> Iterator[np.ndarray]:
    """Groups of rows, halved by planes until they are small."""
    parts = [np.arange(len(values))]
    while parts:
        part = parts.pop()
        if len(part) <= GROUP_ROWS:
            yield part
            continue
        a, b = values[chance.choice(part, 2, replace=False)]
        order = np.argpartition(values[part] @ (a - b), len(part) // 2)
        parts += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]


def _first_links(values: np.ndarray, degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's best others in its groups, best first, and their scores; -1 where there are fewer."""
    links, near = np.full((len(values), degree), -1, np.int32), np.full((len(values), degree), -np.inf, np.float32)
    chance = np.random.default_rng(SEED)
    for _ in range(FIRST_TREES):
        for part in _halves(values, chance):
            scores = values[part] @ values[part].T
            np.fill_diagonal(scores, -np.inf)
            best = np.argsort(-scores, axis=1)[:, :min(degree, len(part) - 1)]
            _merge(links, near, np.repeat(part, best.shape[1]), part[best].ravel(), np.take_along_axis(scores, best, 1).ravel())
    return links, near


def _listed(row: np.ndarray, value: np.ndarray, near: np.ndarray, rows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best values of every row, and their scores."""
    order = np.lexsort((-near, row))
    row, value, near = row[order], value[order], near[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    kept = place < width
    values, scores = np.full((rows, width), -1, np.int32), np.full((rows, width), -np.inf, np.float32)
    values[row[kept], place[kept]], scores[row[kept], place[kept]] = value[kept], near[kept]
    return values, scores


def _merge(links: np.ndarray, near: np.ndarray, node: np.ndarray, other: np.ndarray, score: np.ndarray) -> None:
    """Puts edges among the nodes' links where they are better."""
    degree = links.shape[1]
    # Both ends of an edge may have found it, so repeats go before the best are picked.
    _, once = np.unique(node.astype(np.int64) * len(links) + other, return_index=True)
    touched, row = np.unique(node[once], return_inverse=True)
    more, scores = _listed(row, other[once], score[once], len(touched), 2 * degree)
    for at in range(0, len(touched), MERGE_ROWS):
        block = slice(at, at + MERGE_ROWS)
        rows = touched[block]
        others, nears = np.hstack([links[rows], more[block]]), np.hstack([near[rows], scores[block]])
        order = np.argsort(others, axis=1, kind="stable")
        others, nears = np.take_along_axis(others, order, 1), np.take_along_axis(nears, order, 1)
        nears[:, 1:][others[:, 1:] == others[:, :-1]] = -np.inf
        order = np.argsort(-nears, axis=1)[:, :degree]
        others, nears = np.take_along_axis(others, order, 1), np.take_along_axis(nears, order, 1)
        links[rows], near[rows] = np.where(np.isinf(nears), -1, others), nears


def _neighbourhoods(node: np.ndarray, other: np.ndarray, near: np.ndarray, rows: int) -> np.ndarray:
    """For every node its neighbours and as many of the nodes that it is a neighbour of; -1 fills up."""
    width = int(np.bincount(node).max(initial=0))
    members = np.hstack([_listed(node, other, near, rows, width)[0], _listed(other, node, near, rows, width)[0]])
    members.sort(axis=1)
    members[:, 1:][members[:, 1:] == members[:, :-1]] = -1
    return members


def _improve(values: np.ndarray, links: np.ndarray, near: np.ndarray) -> float:
    """One round: members of a neighbourhood become neighbours where that is better.  Returns the share of new edges."""
    node, column = np.nonzero(links >= 0)
    if not len(node):
        return 0.0
    before = node * len(links) + links[node, column]
    members = _neighbourhoods(node, links[node, column], near[node, column], len(links))
    found = []
    for at in range(0, len(members), BLOCK_ROWS):
        block = members[at:at + BLOCK_ROWS]
        scores = values[block] @ values[block].transpose(0, 2, 1)
        least = np.where(block >= 0, near[block, -1], np.inf)
        row, a, b = np.nonzero(scores > least[:, :, None])
        first, second = block[row, a], block[row, b]
        real = (second >= 0) & (first != second)
        found.append((first[real], second[real], scores[row, a, b][real]))
        if len(found) == BLOCKS_A_MERGE or at + BLOCK_ROWS >= len(members):
            _merge(links, near, *(np.concatenate(side) for side in zip(*found)))
            found = []
    node, column = np.nonzero(links >= 0)
    return float(1 - np.isin(node * len(links) + links[node, column], before).mean())


def greedy_search(graph: DataFrame, vectors: DataFrame, queries: DataFrame, k: int, width: int | None = None) -> DataFrame:
    """``(query_id, id, score)``: the best ``k`` nodes that a query's walks meet, without its own node.

    ``graph`` is a ``neighbour_graph`` of ``vectors``.  Each shard is walked from
    the best of some fixed nodes.  A walk looks at the neighbours of the best nodes
    so far, both ways, until it has done so for all of the ``width`` best; without a
    ``width`` these grow with the shard, as larger graphs are harder to search.
    ``score`` is the inner product in double precision.
    """
    shards = shard_count(vectors)
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    rows = vectors.select(shard("id", shards).alias("shard"), "id", "vector", F.lit(False).alias("asked")).union(
        queries.select(every, "id", "vector", F.lit(True)))
    links = graph.select(shard("node", shards).alias("shard"), "node", "other", "near")

    def walk(links: pa.Table, rows: pa.Table) -> pa.Table:
        asked = rows["asked"].to_numpy()
        query_ids, wanted = rows["id"].to_numpy()[asked], _rows(rows["vector"].filter(rows["asked"]))
        ids, values = rows["id"].to_numpy()[~asked], _rows(rows["vector"].filter(pa.array(~asked)))
        order = np.argsort(ids)
        ids, values = ids[order], values[order]
        found = []
        if len(ids) and len(query_ids):
            node, other = (np.searchsorted(ids, links[name].to_numpy()) for name in ("node", "other"))
            members = _neighbourhoods(node, other, links["near"].to_numpy(), len(ids))
            reach = max(k + 1, width or max(LEAST_WIDTH, round(len(ids) ** 0.5)))
            for at in range(0, len(query_ids), BLOCK_QUERIES):
                block = slice(at, at + BLOCK_QUERIES)
                met = _walk(values, members, wanted[block], reach)
                met.sort(axis=1)
                row, column = np.nonzero((met >= 0) & (ids[met] != query_ids[block, None]))
                near = np.full(met.shape, -np.inf)
                near[row, column] = _products(wanted[block][row], values[met[row, column]])
                best = np.argsort(-near, axis=1, kind="stable")[:, :k]
                near, met = np.take_along_axis(near, best, 1), np.take_along_axis(met, best, 1)
                row, column = np.nonzero(near > -np.inf)
                found.append((query_ids[block][row], ids[met[row, column]], near[row, column]))
        sides = zip(*found) if found else ([np.empty(0, kind)] for kind in (np.int64, np.int64, np.float64))
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, sides))))

    found = links.groupBy("shard").cogroup(rows.groupBy("shard")).applyInArrow(walk, "query_id long, id long, score double")
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "id"))), 1, k).alias("best"))
    return best.select("query_id", F.explode("best").alias("b")).select("query_id", "b.id", (-F.col("b.less")).alias("score"))


def _walk(values: np.ndarray, members: np.ndarray, queries: np.ndarray, width: int) -> np.ndarray:
    """The best ``width`` rows that each query meets; -1 where there are fewer."""
    width = min(width, len(values))
    entries = np.random.default_rng(SEED).permutation(len(values))[:max(width, ENTRY_NODES)].astype(np.int32)
    # The number of the step that met a row for a query, 0 before.  Of steps made at once the last one counts.
    seen = np.zeros(len(queries) * len(values), np.int32)
    seen.reshape(len(queries), -1)[:, entries] = -1
    best, near, left = _best(np.broadcast_to(entries, (len(queries), len(entries))), queries @ values[entries].T, width)
    walking = np.arange(len(queries))
    while len(walking):
        at = np.argsort(np.where(left[walking], -near[walking], np.inf), axis=1)[:, :HOP_NODES]
        onward = np.where(np.take_along_axis(left[walking], at, 1)[:, :, None], members[np.take_along_axis(best[walking], at, 1)], -1)
        left[walking[:, None], at] = False
        onward = onward.reshape(len(walking), -1)
        row, column = np.nonzero(onward >= 0)
        place = walking[row] * len(values) + onward[row, column]
        new = np.flatnonzero(seen[place] == 0)
        seen[place[new]] = new + 1
        new = new[seen[place[new]] == new + 1]
        row, column = row[new], column[new]
        scores = np.full(onward.shape, -np.inf, np.float32)
        scores[row, column] = np.einsum("ij,ij->i", queries[walking[row]], values[onward[row, column]])
        both = np.hstack([best[walking], onward]), np.hstack([near[walking], scores]), np.hstack([left[walking], scores > -np.inf])
        best[walking], near[walking], left[walking] = _best(*both[:2], width, both[2])
        walking = walking[left[walking].any(axis=1)]
    return np.where(near > -np.inf, best, -1)


def _best(rows: np.ndarray, near: np.ndarray, width: int, left: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``width`` best of every line, with their scores and whether their neighbours are still to be looked at."""
    order = np.argpartition(-near, width - 1, axis=1)[:, :width]
    left = np.ones(rows.shape, bool) if left is None else left
    return tuple(np.take_along_axis(side, order, 1) for side in (rows, near, left))


def own_products(queries: DataFrame) -> DataFrame:
    """``(query_id, id, score)`` of every query with its own node, computed as in a search."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = _rows(pa.chunked_array([batch.column("vector")]))
                yield pa.record_batch({"query_id": batch.column("id"), "id": batch.column("id"), "score": pa.array(_products(values, values))})

    return queries.select("id", "vector").mapInArrow(multiply, "query_id long, id long, score double")
