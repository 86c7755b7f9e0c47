"""Merkle manifests against trees built one node at a time."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from teamscore.llm import dataset_manifest as dm


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves, arity):
    """The root and each leaf's list of (left, right) digests."""
    proofs, where, nodes = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(nodes) > 1:
        for proof, at in zip(proofs, where):
            low = at - at % arity
            proof.append(("".join(nodes[low:at]), "".join(nodes[at + 1:low + arity])))
        where = [x // arity for x in where]
        nodes = [digest(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0], proofs


def expected(rows, arity):
    by_source = {}
    for doc_id, source, leaf, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        by_source.setdefault(source, []).append((doc_id, leaf))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf for _, leaf in by_source[s]], arity) for s in names]
    root, above = tree([t[0] for t in trees], arity)
    return [(doc_id, s, leaf, subroot, root, proof + up) for s, (subroot, proofs), up in zip(names, trees, above)
            for (doc_id, leaf), proof in zip(by_source[s], proofs)]


COLUMNS = "doc_id long, source string, leaf string, root int, part string"


@pytest.mark.parametrize("arity,sizes", [(3, {"a": 30, "B": 1, None: 4, "": 10, "é": 3}), (2, {"a": 17, "b": 2}), (3, {"only": 1})])
def test_same_as_trees_built_node_by_node(spark, arity, sizes):
    rows = [((i * 7) % n if i else None, s, digest(str(s), str(i % 11)), 1, "x") for s, n in sizes.items() for i in range(n)]
    out = dm.prove(spark.createDataFrame(rows, COLUMNS).repartition(3), arity)
    assert set(out.columns) == {"doc_id", "source", "leaf", "part", "subroot", "root", "proof"}
    found = out.withColumn("folded", dm.folded(F.col("leaf"), F.col("proof"))).collect()
    key = lambda r: repr(r)
    assert sorted([(r.doc_id, r.source, r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) for r in found], key=key) == sorted(expected(rows, arity), key=key)
    assert all(r.folded == r.root for r in found)


def test_changed_rows_lead_elsewhere(spark):
    rows = [(i, "s", digest(str(i)), 1, "x") for i in range(8)]
    out = dm.prove(spark.createDataFrame(rows, COLUMNS))
    leaf = F.when(F.col("doc_id") == 3, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf"))
    assert {r.doc_id for r in out.where(dm.folded(leaf, F.col("proof")) != F.col("root")).collect()} == {3}


def test_row_digests(spark):
    rows = spark.createDataFrame([(1, "é", None), (None, "", "2:")], "a int, b string, c string")
    found = [r[0] for r in rows.select(dm.row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [digest("1:12:é-"), digest("-0:2:2:")]


def test_empty_table(spark):
    assert dm.prove(spark.createDataFrame([], COLUMNS)).collect() == []
