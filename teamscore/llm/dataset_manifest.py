"""A manifest that proves, row by row, what a dataset held.

Every row has a digest, its leaf. The leaves of a source, in order, form a Merkle tree: runs of
neighbours are digested together, level by level, until one digest is left. The last digests of all sources form one more
tree, whose root stands for the whole dataset. A row's proof lists the digests beside its path to
that root, so whoever knows the root can check a single row without the rest of the data.

Each level is a table of nodes, joined with itself: the numbers of a node's siblings follow from its own,
and the first node of each run then emits the parent. The join keys are single nodes, so a source with
most of the rows spreads like any other. What the rows inherit (proof and roots) is handed down from
parent to child in the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from .scratch import save

ARITY = 3
PROOF = "array<struct<left:string,right:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of some values; a dash for null, else length in bytes, colon and text, so no two rows read alike."""
    def field(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def _number(leaves: DataFrame, *order: str) -> DataFrame:
    """Add ``__at``, each leaf's place in its tree from 0, and ``__nodes``, the tree's size.

    Rows are range-partitioned by tree and order, so many tasks number a large tree.
    """
    parts = save(leaves.repartitionByRange("__tree", *order).withColumn("__part", F.spark_partition_id()), "leaves")
    tree = Window.partitionBy("__tree")
    sizes = parts.groupBy("__tree", "__part").agg(F.count("*").alias("__n")).select(
        "__tree", "__part", F.sum("__n").over(tree).alias("__nodes"),
        (F.sum("__n").over(tree.orderBy("__part")) - F.col("__n")).alias("__before"))
    place = F.row_number().over(Window.partitionBy("__tree", "__part").orderBy(*order)) - 1
    return (parts.withColumn("__at", place).join(sizes, ["__tree", "__part"])
            .withColumn("__at", F.col("__at") + F.col("__before")).drop("__part", "__before"))


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``__step``, the joined digests of the siblings on a node's left and on its right."""
    slot, out = F.col("__at") % arity, nodes
    for i in range(1, arity):
        other = nodes.select(F.col("__tree").alias("__t"), F.col("__at").alias("__a"), F.col("__digest").alias(f"__s{i}"))
        sibling = F.col("__at") - slot + (slot + i) % arity
        out = out.join(other, (F.col("__tree") == F.col("__t")) & (sibling == F.col("__a")), "left").drop("__t", "__a")
    found = [f"__s{i}" for i in range(1, arity)]
    left = [F.when(slot + i >= arity, F.col(s)) for i, s in enumerate(found, 1)]
    right = [F.when(slot + i < arity, F.col(s)) for i, s in enumerate(found, 1)]
    return out.withColumn("__step", F.struct(F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))).drop(*found)


def _climb(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """The levels of all trees, from the leaves up to the level where the largest tree has one node."""
    levels = [save(_with_siblings(leaves, arity), "level")]
    while True:
        open_trees = levels[-1].where("__nodes > 1")
        if open_trees.isEmpty():
            return levels
        parents = open_trees.where(F.col("__at") % arity == 0).select(
            "__tree", F.floor(F.col("__at") / arity).alias("__at"), F.ceil(F.col("__nodes") / arity).alias("__nodes"),
            F.sha2(F.concat("__digest", "__step.right"), 256).alias("__digest"))
        levels.append(save(_with_siblings(parents, arity), "level"))


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last digest of every tree."""
    return reduce(DataFrame.union, [x.where("__nodes = 1").select("__tree", "__digest") for x in levels])


def _descend(levels: list[DataFrame], given: DataFrame, arity: int) -> DataFrame:
    """The leaves with what is ``given`` for each tree, their steps put before the tree's ``proof``."""
    inherited = [c for c in given.columns if c != "__tree"]
    nodes = None
    for level in reversed(levels):
        below = level.where("__nodes = 1").join(given, "__tree").drop("__step")
        if nodes is not None:
            parents = nodes.select("__tree", F.col("__at").alias("__up"), *inherited)
            children = level.where("__nodes > 1").withColumn("__up", F.floor(F.col("__at") / arity)).join(parents, ["__tree", "__up"])
            below = below.unionByName(children.withColumn("proof", F.concat(F.array("__step"), "proof")).drop("__up", "__step"))
        nodes = below
    return nodes


def prove(rows: DataFrame, arity: int = ARITY) -> DataFrame:
    """Add to every row the ``subroot`` of its source, the ``root`` of all and its ``proof``.

    ``rows`` has ``leaf``, a digest of the row, with ``source`` and ``doc_id``; other columns stay, except those named like
    a result. Leaves are ordered by ``doc_id``, null first, and equal ones by digest, so repeated rows have places of
    their own. Sources are ordered by their bytes; null is one of its own, before all others. An empty table gives an
    empty one.
    """
    tree = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), F.col("source").cast("string")))
    leaves = rows.drop("subroot", "root", "proof").withColumns({"__tree": tree, "__digest": F.col("leaf")})
    levels = _climb(_number(leaves, "doc_id", "__digest"), arity)

    sources = _tops(levels).select(F.lit("").alias("__tree"), F.col("__tree").alias("__source"), "__digest")
    last = _climb(_number(sources, "__source"), arity)
    root = _tops(last).select("__tree", F.col("__digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    given = _descend(last, root, arity).select(F.col("__source").alias("__tree"), F.col("__digest").alias("subroot"), "root", "proof")
    return _descend(levels, save(given, "sources"), arity).drop("__tree", "__digest", "__at", "__nodes")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof; it differs from the true one if the row was changed."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's siblings up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)
