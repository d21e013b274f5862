"""A Merkle manifest of a table: one digest for all of it, and a proof for every row.

Rows are the leaves of one tree a group, and the roots of these trees are the
leaves of a tree above them.  A level is built by a self-join: the first node of
every run of ``RUN`` computes the places of its siblings by their offsets, an
equijoin fetches them, and their digests together give the parent.  So every
level is a join of small rows on (tree, place), however large one group is.

A row's proof holds its siblings on every level.  ``fold`` works out the root
from a digest and a proof; it is the manifest's root only if the row is unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.llm.lineage import cut

RUN = 16
# monotonically_increasing_id puts the partition above this bit.
_PARTITION_BIT = 33


def digest(*texts: Column) -> Column:
    """Hex SHA-256 of the texts, one after the other."""
    return F.sha2(F.concat(*texts), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: ``-`` for a NULL, else the value's length in bytes, ``:`` and the value."""
    texts = [c.cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one text, level by level, left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def with_proofs(rows: DataFrame, group: str, order: list[str], leaf: str) -> DataFrame:
    """``rows`` with ``subroot`` (of the row's group), ``root`` and ``proof``.

    Groups are ordered by name, NULL first, and the rows of a group by ``order``.
    Rows that tie are ordered by their digest, so repeated rows are leaves of their
    own and the root does not depend on how the table is stored.  A table without
    rows gives no rows and has no root.
    """
    kept = F.struct(*(F.col(c) for c in rows.columns)).alias("row")
    # A name with a mark before it, so that NULL is a name too and comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    keys = F.struct(*(F.col(c) for c in order), F.col(leaf)).alias("key")
    levels, lone, tops = _grow(rows.select(tree, keys, F.col(leaf).alias("digest"), kept))

    tops = cut(tops)
    above = _grow(tops.select(F.lit("").alias("tree"), F.struct("tree").alias("key"), "digest", F.struct("tree", F.col("digest").alias("subroot")).alias("row")))
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    root = above[2].select("tree", F.struct(F.col("digest").alias("root"), nothing.alias("proof")).alias("way"))
    ways = _descend(above[0], above[1], root).select(
        "row.tree", F.struct("row.subroot", "way.root", "way.proof").alias("way"))
    return _descend(levels, lone, cut(ways)).select("row.*", "way.*")


def _grow(leaves: DataFrame) -> tuple[list[DataFrame], list[DataFrame], DataFrame]:
    """Builds the trees over ``(tree, key, digest, row)``.

    Gives the runs of every level, the nodes of every level that are their tree's
    last one, and ``(tree, digest)`` of all trees.
    """
    nodes = cut(_numbered(leaves))
    no_row = F.lit(None).cast(leaves.schema["row"].dataType).alias("row")
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels, lone = [], []
    while largest > 1:
        lone.append(nodes.where("size = 1"))
        levels.append(cut(_runs(nodes.where("size > 1"))))
        nodes = levels[-1].select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / RUN).alias("size"),
                                  F.sha2(F.array_join("nodes.digest", ""), 256).alias("digest"), no_row)
        largest = -(-largest // RUN)
    lone.append(nodes)
    return levels, lone, reduce(DataFrame.union, [n.select("tree", "digest") for n in lone])


def _numbered(leaves: DataFrame) -> DataFrame:
    """The leaves with their ``place`` in their tree, from 0, and its ``size``.

    Sorted ranges are numbered each on its own; counts of the ranges before, one
    small row a tree and range, give the rest.
    """
    at = F.monotonically_increasing_id()
    placed = cut(leaves.repartitionByRange("tree", "key").sortWithinPartitions("tree", "key").select("tree", "digest", "row", at.alias("at")))
    placed = placed.withColumn("range", F.shiftright("at", _PARTITION_BIT))
    counts = placed.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("at").alias("rows"))
    whole = Window.partitionBy("tree")
    before = F.sum("rows").over(whole.orderBy("range")) - F.col("rows")
    counts = counts.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    return placed.join(counts, ["tree", "range"]).select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", "digest", "row")


def _runs(nodes: DataFrame) -> DataFrame:
    """``(tree, run, size, nodes)``: the siblings of every run, in order."""
    last = F.least(F.col("place") + RUN - 1, F.col("size") - 1)
    heads = nodes.where(F.col("place") % RUN == 0).select(
        "tree", "size", (F.col("place") / RUN).cast("long").alias("run"), F.explode(F.sequence("place", last)).alias("place"))
    met = heads.join(nodes.select("tree", "place", "digest", "row"), ["tree", "place"])
    in_order = F.array_sort(F.collect_list(F.struct("place", "digest", "row")), lambda a, b: (a["place"] - b["place"]).cast("int"))
    return met.groupBy("tree", "run", "size").agg(in_order.alias("nodes"))


def _descend(levels: list[DataFrame], lone: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``(row, way)`` of all leaves, where ``tops`` has the ``way`` of each tree's last node.

    A way holds a proof, and what else is known of the tree; each level down puts a
    node's siblings before its parent's proof.
    """
    upper = lone[-1].join(tops, "tree").select("tree", "place", "row", "way")
    for runs, ends in zip(reversed(levels), reversed(lone[:-1])):
        parents = upper.select("tree", F.col("place").alias("run"), "way")
        inner = runs.join(parents, ["tree", "run"]).select("tree", "way", F.col("nodes.digest").alias("all"), F.posexplode("nodes").alias("slot", "node"))
        level = F.struct(F.array_join(F.slice("all", F.lit(1), F.col("slot")), "").alias("before"),
                         F.array_join(F.slice("all", F.col("slot") + 2, F.lit(RUN)), "").alias("after"))
        upper = inner.select("tree", "node.place", "node.row", F.col("way").withField("proof", F.concat(F.array(level), "way.proof")).alias("way"))
        upper = upper.union(ends.join(tops, "tree").select("tree", "place", "row", "way"))
    return upper
