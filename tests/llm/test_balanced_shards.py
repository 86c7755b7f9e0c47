"""Copies stay whole beside a group larger than several shards, and linked texts move together."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from teamscore.llm import balanced_shards


@pytest.mark.parametrize("singles", [0, 1501])
def test_small_groups_stay_whole_beside_a_large_one(spark, singles):
    groups = ["hot"] * 2000 + [f"pair{i // 2}" for i in range(3000)] + [f"many{i // 90}" for i in range(900)] + [None] * singles
    rows = spark.createDataFrame(list(enumerate(groups)), "id long, group string").repartition(5)
    out = balanced_shards.balance(rows, 16).collect()
    assert sorted(r.id for r in out) == list(range(len(groups)))
    sizes = Counter(r.shard for r in out)
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in out} == {(s, i) for s, n in sizes.items() for i in range(n)}
    found = defaultdict(set)
    for r in out:
        found[r.group].add(r.shard)
    assert len(found["hot"]) <= 2000 // min(sizes.values()) + 2
    split = [g for g, shards in found.items() if g not in ("hot", None) and len(shards) > 1]
    assert len(split) <= (0 if singles else 16)  # without single rows, odd room splits a pair per shard at most


def cut(out, links):
    """Pairs of texts that share a line but no shard, each divided by the number of texts with the line."""
    shard, seats = {r.id: r.shard for r in out}, defaultdict(Counter)
    for i, line in links:
        seats[line][shard[i]] += 1
    return sum((sum(c.values()) - sum(n * n for n in c.values()) / sum(c.values())) / 2 for c in seats.values())


def test_linked_texts_move_to_their_neighbours(spark):
    # Families of eight texts: neighbours share a line, and every third text of all holds one common line.
    texts = {i: f"own {i}\nline {i // 8} {i % 8 // 2}\nline {i // 8} {(i + 1) % 8 // 2} b" + ("\ncommon" if i % 3 == 0 else "") for i in range(1600)}
    texts |= {i: f"alone {i}" for i in range(1600, 2003)}
    docs = spark.createDataFrame(list(texts.items()), "id long, text string").withColumn("group", F.col("text")).repartition(4)
    shared = balanced_shards.shared_lines(docs)
    found = {(r.node, r.line) for r in shared.collect()}
    held = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            held[line].add(i)
    links = [(i, line) for line, ids in held.items() if len(ids) > 1 for i in ids]
    assert len(found) == len(links) == shared.count()

    rows = docs.select("id", "group")
    out = balanced_shards.balance(rows, 8, shared).collect()
    sizes = Counter(r.shard for r in out)
    assert sorted(r.id for r in out) == sorted(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in out} == {(s, i) for s, n in sizes.items() for i in range(n)}
    families = [x for x in links if x[1] != "common"]
    # Rings of links keep some borders, where each text has one neighbour on either side.
    assert cut(out, families) < 0.5 * cut(balanced_shards.balance(rows, 8).collect(), families)


def test_propagation_keeps_to_the_room_and_cuts_less_each_round(spark):
    nodes = spark.createDataFrame([(i, 1 + i % 3, i % 4) for i in range(400)], "node long, size long, shard int")
    links = spark.createDataFrame([(i, i // 5, False) for i in range(400)], "node long, line long, common boolean")
    free = [210] * 4
    moved, cuts = balanced_shards.propagate(nodes, links, free)
    rows = moved.collect()
    assert sorted((r.node, r.size) for r in rows) == [(i, 1 + i % 3) for i in range(400)]
    assert all(sum(r.size for r in rows if r.shard == s) <= 210 for s in range(4))
    assert cuts == sorted(cuts, reverse=True) and cuts[-1] < cuts[0] / 2
    seats = defaultdict(Counter)
    for r in rows:
        seats[r.node // 5][r.shard] += 1
    assert cuts[-1] == pytest.approx(sum((5 - sum(n * n for n in c.values()) / 5) / 2 for c in seats.values()))


def test_shards_let_in_the_best_moves_that_fit():
    flows = np.zeros((2, 2, 3), np.int64)
    flows[0, 1], flows[1, 0] = [4, 4, 4], [2, 2, 0]
    assert balanced_shards._admitted(flows, np.array([0, 1])).tolist() == [3, 1]
    assert balanced_shards._admitted(flows, np.array([0, 8])).tolist() == [3, 3]
