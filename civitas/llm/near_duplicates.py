"""Near-duplicate documents by SimHash, searched with vantage-point trees.

Two fingerprints that differ in at most ``max_bits`` of 64 bits differ in at
most half of that on one of their 32-bit halves.  So there is one search for
each half, with the small radius that this leaves.  A tree of vantage points,
grown on a bounded sample, deals all fingerprints out to shards: those closer
to a vantage point than its cut go one way, the others the other way, and by
the triangle inequality only fingerprints within the radius of the cut can have
partners on both sides, so only they are copied across.  Each shard then grows
a tree over its own rows down to small leaves, where all 64 bits are compared.
Every pair within ``max_bits`` meets in some leaf.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from civitas.llm.components import connected_components
from civitas.llm.lineage import cut

SEED = 42
HALVES = (np.uint64(0), np.uint64(32))
# Fingerprints that the driver reads to grow the shard tree: at most this many are expected.
SAMPLE_ROWS = 1 << 16
SHARD_ROWS = 4096
LEAF_ROWS = 256
VANTAGE_TRIALS = 6
_CHUNK = 1 << 16


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """64-bit fingerprint of a UTF-8 text.

    A bit is set if it is set in over half the XXH64 hashes of all runs of
    ``shingle_words`` words, with A-Z in lower case.  A shorter text is one run;
    a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    # Maps and zip make and hash the runs without a step of Python code for each.
    runs = map(b" ".join, zip(*(words[first:] for first in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64, count)
    counts = np.zeros(64, np.int64)
    for at in range(0, count, _CHUNK):
        part = hashes[at:at + _CHUNK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > count, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """:func:`simhash` of a text column, as a signed long with the same bits; NULL counts as empty."""

    @F.arrow_udf(LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.array([simhash(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary())], np.uint64)
        return pa.array(found.view(np.int64))

    return fingerprints(text)


class VantageTree:
    """Deals fingerprints out so that any two within ``radius`` on one half share a leaf."""

    def __init__(self, sample: np.ndarray, shift: np.uint64, radius: int, leaf_rows: float, spread: bool = False):
        """``spread`` splits leaves that no vantage point can split into tiles of about ``leaf_rows``."""
        self.shift, self.radius, self.nodes, self.leaves = shift, radius, [], 0
        chance = np.random.default_rng(SEED)
        todo = [(_half(sample, shift), -1, 0)]
        while todo:
            rows, parent, side = todo.pop()
            if parent >= 0:
                self.nodes[parent][2 + side] = len(self.nodes)
            split = self._split(rows, chance) if len(rows) > leaf_rows else None
            if split is None:
                tiles = max(1, round(len(rows) / leaf_rows)) if spread else 1
                self.nodes.append([tiles, self.leaves])
                self.leaves += tiles * (tiles + 1) // 2
            else:
                vantage, cut_at, far = split
                self.nodes.append([vantage, cut_at, 0, 0])
                todo += [(rows[far <= cut_at], len(self.nodes) - 1, 0),
                         (rows[far > cut_at - radius], len(self.nodes) - 1, 1)]

    def _split(self, rows: np.ndarray, chance: np.random.Generator):
        """The vantage point and cut that leave the fewest pairs; None if none leaves many fewer."""
        best, fewest = None, 0.8 * len(rows) ** 2
        for vantage in chance.choice(rows, VANTAGE_TRIALS):
            far = np.bitwise_count(rows ^ vantage)
            inside = np.cumsum(np.bincount(far, minlength=33))
            outside = len(rows) - np.concatenate([np.zeros(self.radius, np.int64), inside])[:33]
            pairs = inside ** 2 + outside ** 2
            cut_at = int(pairs.argmin())
            if pairs[cut_at] < fewest:
                best, fewest = (vantage, cut_at), pairs[cut_at]
        return None if best is None else (*best, np.bitwise_count(rows ^ best[0]))

    def deal(self, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, positions of its values in ``values``)."""
        halves, todo = _half(values, self.shift), [(0, np.arange(len(values)))]
        while todo:
            node, rows = todo.pop()
            if len(self.nodes[node]) == 4:
                vantage, cut_at, inside, outside = self.nodes[node]
                far = np.bitwise_count(halves[rows] ^ vantage)
                todo += [(inside, rows[far <= cut_at]), (outside, rows[far > cut_at - self.radius])]
            elif len(rows):
                tiles, first = self.nodes[node]
                if tiles == 1:
                    yield first, rows
                    continue
                # Tile (i, j) holds parts i and j, so any two parts meet in one tile.
                part = (values[rows] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(tiles)
                for i in range(tiles):
                    for j in range(i, tiles):
                        yield first + j * (j + 1) // 2 + i, rows[(part == i) | (part == j)]


def _half(values: np.ndarray, shift: np.uint64) -> np.ndarray:
    return (values >> shift).astype(np.uint32)


def _blocks(parts: Iterable[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Joins small parts, tuples of equally long columns, to blocks of at least ``_CHUNK`` rows; the last may have fewer.

    A walk through a tree, or a batch handed on, costs about the same for few rows as for many."""
    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += len(part[0])
        if rows >= _CHUNK:
            yield tuple(map(np.concatenate, zip(*held)))
            held, rows = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def links_within(values: np.ndarray, shift: np.uint64, radius: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of one shard's values within ``max_bits``, as (values, value that they hang on)."""
    for _, rows in VantageTree(values, shift, radius, LEAF_ROWS).deal(values):
        leaf = np.sort(values[rows])
        near = np.concatenate([(np.bitwise_count(leaf[at:at + LEAF_ROWS, None] ^ leaf) <= max_bits).sum(1)
                               for at in range(0, len(leaf), LEAF_ROWS)])
        left = leaf[near > 1]
        while len(left):  # the rest of each component hangs on its smallest value
            root, left = left[0], left[1:]
            reached = [root]
            while reached and len(left):
                close = np.bitwise_count(left ^ reached.pop()) <= max_bits
                if close.any():
                    found, left = left[close], left[~close]
                    reached.extend(found)
                    yield found, np.full(len(found), root)


def similar_fingerprints(values: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` whose components are those of all pairs within ``max_bits``.

    ``values`` has distinct fingerprints in its only column, ``fingerprint``.
    """
    radius = max_bits // 2
    total = values.count()
    every = max(1, -(-total // SAMPLE_ROWS))
    sample = values.where(F.pmod(F.xxhash64("fingerprint"), F.lit(every)) == 0).limit(2 * SAMPLE_ROWS)
    rows = np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64)
    trees = [VantageTree(rows, shift, radius, max(8.0, SHARD_ROWS / every), spread=True) for shift in HALVES]

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for found, in _blocks((batch.column(0).to_numpy(),) for batch in batches):
            for number, tree in enumerate(trees):
                for leaf, positions in tree.deal(found.view(np.uint64)):
                    yield np.full(len(positions), number, np.int32), np.full(len(positions), leaf, np.int64), found[positions]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _blocks(copies(batches)):
            yield pa.record_batch([*map(pa.array, columns)], ["half", "leaf", "fingerprint"])

    def search(shard: pa.Table) -> pa.Table:
        found = [*links_within(shard["fingerprint"].to_numpy().view(np.uint64), HALVES[shard["half"][0].as_py()], radius, max_bits)]
        a, b = (np.concatenate([np.empty(0, np.uint64), *side]).view(np.int64) for side in (zip(*found) if found else ((), ())))
        return pa.table({"a": a, "b": b})

    shards = values.mapInArrow(deal, "half int, leaf long, fingerprint long")
    return shards.groupBy("half", "leaf").applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(id, fingerprint, component)`` of every row.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked; the
    component is the smallest id that links reach.  NULL and empty texts have
    fingerprint 0 and are linked like any other.  Rows that repeat an id keep
    their own fingerprints.
    """
    prints = cut(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")))
    groups = cut(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    linked = connected_components(similar_fingerprints(groups.select("fingerprint"), max_bits))
    linked = linked.withColumnRenamed("node", "fingerprint").join(groups, "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("first").alias("least"))
    merged = linked.join(smallest, "component").select("fingerprint", "least")
    groups = groups.join(merged, "fingerprint", "left").select("fingerprint", F.coalesce("least", "first").alias("component"))
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "component")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The row with the smallest id of every group of near duplicates, with all its columns.

    Of rows that repeat that id, one stays.  Rows with a NULL id can't be told
    apart, so they all stay.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    kept = cut(found.where("id = component").groupBy("id").count())
    row_id = F.col(f"`{id_col}`")
    unnamed = docs.where(row_id.isNull())
    once, again = (docs.join(kept.where(kind), row_id == kept["id"], "left_semi") for kind in ("count = 1", "count > 1"))
    result = once.unionByName(unnamed)
    return result if kept.where("count > 1").isEmpty() else result.unionByName(again.dropDuplicates([id_col]))
