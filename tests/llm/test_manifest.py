"""The Merkle manifest against a tree built by hand."""

import hashlib

import pytest

from pyspark.sql import functions as F

from civitas.llm import manifest


def H(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(digests):
    """The root, and each leaf's siblings on every level, as (before, after)."""
    proofs, nodes, owner = [[] for _ in digests], digests, list(range(len(digests)))
    while len(nodes) > 1:
        for leaf, place in enumerate(owner):
            start = place // 16 * 16
            proofs[leaf].append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + 16])))
        nodes = [H(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        owner = [place // 16 for place in owner]
    return nodes[0], proofs


def by_hand(rows):
    """{(source, id, leaf): (subroot, root, proof)} of (source, id, leaf) rows."""
    groups = {}
    for source, doc, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(source, []).append((doc, leaf))
    trees = [tree([leaf for _, leaf in leaves]) for leaves in groups.values()]
    root, above = tree([subroot for subroot, _ in trees])
    return sorted((str(source), str(doc), leaf, subroot, root, own + up) for (source, leaves), (subroot, proofs), up in zip(groups.items(), trees, above)
                  for (doc, leaf), own in zip(leaves, proofs))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 700, "b": 1, "c": 16, "d": 17, None: 2}, {f"s{i}": 1 + i % 3 for i in range(40)} | {"é": 257}])
def test_proofs_equal_a_tree_built_by_hand(spark, sizes):
    rows = [(source, doc * 7 % 1009, H(str(source), str(doc))) for source, size in sizes.items() for doc in range(size)]
    rows += [rows[0], rows[0], (None, None, H("no id"))]
    found = manifest.with_proofs(spark.createDataFrame(rows, "source string, id long, leaf string").repartition(7), "source", ["id"], "leaf")
    found = found.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert all(r["folded"] == r["root"] for r in found)
    got = sorted((str(r["source"]), str(r["id"]), r["leaf"], r["subroot"], r["root"], [tuple(level) for level in r["proof"]]) for r in found)
    assert got == by_hand(rows)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    rows = spark.createDataFrame([(i % 3, i, H(str(i))) for i in range(50)], "tree int, size int, leaf string")
    found = manifest.with_proofs(rows, "tree", ["size"], "leaf")
    assert found.where(manifest.fold(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).count() == 0
    assert found.columns == ["tree", "size", "leaf", "subroot", "root", "proof"]


def test_values_are_framed_by_their_length(spark):
    row = spark.createDataFrame([(12, None, "né")], "a int, b string, c string")
    assert row.select(manifest.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == H("2:12", "-", "3:né")


def test_no_rows(spark):
    assert manifest.with_proofs(spark.createDataFrame([], "source string, id long, leaf string"), "source", ["id"], "leaf").count() == 0
