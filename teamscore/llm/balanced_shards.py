"""Dealing documents to shards of equal size that keep linked documents together.

Documents with equal texts form a group, and texts that share a line are linked. Balanced label
propagation starts from an even spread. In each round, every linked text counts in which shards its
neighbours lie and may move to where most of them are, as far as that shard has room after all moves. This
goes on while it cuts clearly fewer links.

Then groups of copies settle as a whole, if possible in the shard they have reached. Groups larger than a
shard get room of their own, in as few shards as possible. Single documents keep their shard as far as there is room; the
others, those without links first, fill the gaps, so that row counts differ by one at most.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from .scratch import drop, save

#: Most rounds of settling groups; nearly all have a shard after the first few.
ROUNDS = 24
#: Sub-ranges in which rows are numbered side by side.
PARTS = 512
#: Parts of the groups of one size class that a shard takes or leaves as a whole.
LOTS = 1024
#: A key of more than this part of all rows is common. So there are fewer common keys than this.
COMMON = 2048
#: Votes of one line, shared by the texts that hold it: a rare line binds its texts more than a common one.
VOTES = 1 << 20
#: Rounds of moves go on while each leaves at most this part of the cut links of the one before.
FALL = 0.98
#: Classes of gain by which moves are let in, and parts of each class.
GAINS, SHARES = 8, 32


def _pick(values: list[float], index: Column) -> Column:
    """The value at an index of a short list."""
    return F.get(F.array(*[F.lit(v) for v in values]), index)


def _meet(rows: DataFrame, others: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to one row of ``others`` per key. Those marked ``common``, fewer than ``COMMON``, go to every
    task, so that no task gets all rows of a common key."""
    common, rare = F.broadcast(others.where("common")), others.where("not common")
    rest = rows.join(common.select(key), key, "left_anti").join(rare, key, how)
    return rows.join(common, key).unionByName(rest).drop("common")


def shared_lines(docs: DataFrame) -> DataFrame:
    """``(node, line, common)``: the lines that at least two different texts hold, blank ones aside.

    ``docs`` has ``group`` and ``text``; ``node`` is the hash of the group.
    """
    lines = F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), lambda x: F.xxhash64(F.trim(x)))
    held = save(docs.where("group is not null").select(F.xxhash64("group").alias("node"), F.explode(F.array_distinct(lines)).alias("line")).distinct(), "lines")
    counts = save(held.groupBy("line").count().where("count > 1"), "line-counts")
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    common = F.col("count") * COMMON > total
    links = save(held.join(F.broadcast(counts.where(common)), "line").select("node", "line", F.lit(True).alias("common")).union(
        held.join(F.broadcast(counts.where(common)), "line", "left_anti").join(counts.where(~common), "line").select("node", "line", F.lit(False))), "links")
    drop(held)
    drop(counts)
    return links


def _admitted(flows: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many lots each shard lets in, so that none of them gets more than its room after all moves.

    ``flows`` holds the rows that wish to move by old shard, new shard and lot, the best lots first.
    """
    limits = np.full(len(room), flows.shape[2])
    while True:
        moved = np.where(np.arange(flows.shape[2]) < limits[:, None], flows, 0).sum(2)
        over = (moved.sum(0) - moved.sum(1) > room) & (moved.sum(0) > 0)
        if not over.any():
            return limits
        limits[over] -= 1  # fewer rows then leave the others, which are looked at again


def propagate(nodes: DataFrame, links: DataFrame, free: list[int]) -> tuple[DataFrame, list[float]]:
    """Move linked nodes towards their neighbours' shards; ``(node, size, shard)`` and the cut after each round.

    ``nodes`` has ``node``, its ``size`` in rows and the ``shard`` where it starts; ``links`` is as ``shared_lines`` gives it.
    ``free`` is the room of each shard. The cut counts the pairs of nodes that share a line but no shard, each divided by
    the number of nodes with that line.
    """
    shards, cuts, before = range(len(free)), [], None
    while True:
        seats = save(links.join(nodes, "node").groupBy("line", "common").agg(
            F.count("*").alias("n"), F.array(*[F.count_if(F.col("shard") == s) for s in shards]).alias("seats")), "seats")
        inside = F.aggregate("seats", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        cut = seats.agg(F.coalesce(F.sum((F.col("n") - inside / F.col("n")) / 2), F.lit(0.0))).first()[0]
        if cuts and cut > cuts[-1]:
            return before, cuts
        cuts.append(cut)
        if cut == 0 or (len(cuts) > 1 and cut > FALL * cuts[-2]):
            return nodes, cuts
        # A node's own seat does not count, and a random half may move, so that two neighbours don't swap shards for ever.
        share = F.floor(VOTES / F.col("n"))
        votes = _meet(links.drop("common"), seats, "line").groupBy("node").agg(
            F.sum(share).alias("own"), F.array(*[F.sum(F.col("seats")[s] * share) for s in shards]).alias("votes"))
        others = lambda s: F.get("votes", s) - F.when(F.col("shard") == s, F.col("own")).otherwise(0)
        best = F.array_max(F.array(*[F.struct(others(F.lit(s)).alias("votes"), F.xxhash64("node", F.lit(s)).alias("order"), F.lit(s).alias("to")) for s in shards]))
        gain = F.col("best.votes") - others(F.col("shard"))
        mark = F.xxhash64("node", F.lit(len(cuts)))
        lot = (GAINS - 1 - F.least(F.floor(F.log2(1 + F.col("gain") / (VOTES / 8))), F.lit(GAINS - 1))) * SHARES + F.pmod(F.shiftright(mark, 1), F.lit(SHARES))
        wishes = save(nodes.join(votes, "node", "left").withColumn("best", best).withColumn("gain", gain).select(
            "node", "size", "shard", F.when((F.col("gain") > 0) & (F.col("best.to") != F.col("shard")) & (mark % 2 == 0), F.col("best.to")).alias("to"),
            lot.cast("int").alias("lot")), "wishes")
        drop(seats)
        flows, load = np.zeros((len(free), len(free), GAINS * SHARES), np.int64), np.zeros(len(free), np.int64)
        for old, new, part, n in wishes.groupBy("shard", "to", F.when(F.col("to").isNotNull(), F.col("lot"))).agg(F.sum("size")).collect():  # at most one row per cell of ``flows``
            load[old] += n
            if new is not None:
                flows[old, new, part] = n
        limits = _admitted(flows, np.array(free) - load).tolist()
        before, nodes = nodes, save(wishes.select(
            "node", "size", F.when(F.col("lot") < _pick(limits, F.col("to")), F.col("to")).otherwise(F.col("shard")).alias("shard")), "nodes")
        drop(wishes)


def settle(groups: DataFrame, free: list[int]) -> DataFrame:
    """``(group, shard)`` of all groups that fit into a shard as a whole.

    ``groups`` has ``group``, ``size`` and ``home``, the shard it should have if there is room.
    ``free`` is the room of each shard; no shard gets more.
    """
    free, placed = list(free), []
    for step in range(ROUNDS):
        # Home first; elsewhere, shards are chosen in proportion to their room.
        chance = lambda s: -F.log((F.pmod(F.xxhash64("group", F.lit(s), F.lit(step)), F.lit(1 << 20)) + 1) / float((1 << 20) + 1)) / max(free[s], 1)
        offers = [F.when(F.col("size") <= free[s], F.struct((F.col("home") != s).alias("away"), chance(s).alias("chance"), F.lit(s).alias("shard")))
                  for s in range(len(free))]
        # Large groups come first, as they fit into fewer gaps.
        lot = (63 - F.floor(F.log2("size"))) * LOTS + F.pmod(F.xxhash64("group", F.lit(step)), F.lit(LOTS))
        wish = save(groups.withColumn("shard", F.array_min(F.array(*offers))["shard"]).where("shard is not null").withColumn("lot", lot), "wishes")
        ends, full = [-1] * len(free), set()
        for shard, lot, n in wish.groupBy("shard", "lot").agg(F.sum("size")).orderBy("shard", "lot").collect():  # at most LOTS per size class and shard
            if shard not in full and n <= free[shard]:
                free[shard] -= n
                ends[shard] = lot
            else:
                full.add(shard)
        taken = F.col("lot") <= _pick(ends, F.col("shard"))
        placed.append(wish.where(taken).select("group", "shard"))
        if not full:
            break
        groups = wish.where(~taken).select("group", "size", "home")
    return reduce(DataFrame.union, placed)


def _numbered(rows: DataFrame, by: list[str], part: Column, order: list[str]) -> DataFrame:
    """Add ``rank``, gapless from 0 for each value of ``by``, numbering each part in its own task."""
    from pyspark.sql import Window

    rows = save(rows.withColumn("part", part), "parts")
    sizes = rows.groupBy(*by, "part").count()
    before = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*by, "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy(*by, "part").orderBy(*order)) - 1
    return rows.withColumn("inside", inside).join(sizes, [*by, "part"]).withColumn("rank", F.col("before") + F.col("inside")).drop("part", "inside", "before")


def _counts(rows: DataFrame, shards: int) -> np.ndarray:
    """Rows of each shard."""
    sizes = np.zeros(shards, np.int64)
    for shard, n in rows.groupBy("shard").count().collect():  # one row per shard
        sizes[shard] = n
    return sizes


def balance(rows: DataFrame, shards: int = 16, links: DataFrame | None = None) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with a long ``id`` and a ``group``.

    Counts of the shards differ by one at most; slots are gapless from 0. ``links`` ties groups together, as ``shared_lines``
    gives them. A null group links to nothing. A group larger than a shard is spread over several. Repeated rows each take a slot.
    """
    rows = save(rows.withColumn("row", F.monotonically_increasing_id()), "rows")
    total = rows.count()
    target = [total // shards + (s < total % shards) for s in range(shards)]
    groups = save(rows.where("group is not null").groupBy("group").agg(F.count("*").alias("size")).withColumn("node", F.xxhash64("group")), "groups")
    large = F.col("size") > max(target)
    rest, free = groups.where(large).agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0], []
    for t in target:
        free.append(t - min(t, rest))
        rest -= min(t, rest)

    ends = np.cumsum(free).tolist()
    start = lambda key: sum((F.when(F.pmod(F.xxhash64(key, F.lit(2)), F.lit(max(ends[-1], 1))) >= e, 1).otherwise(0) for e in ends[:-1]), F.lit(0)).cast("int")
    groups = groups.withColumn("home", start("node"))
    if links is not None:
        nodes = links.select("node").distinct().join(groups.where(~large), "node").groupBy("node").agg(F.sum("size").alias("size"), F.first("home").alias("shard"))
        homes, _ = propagate(save(nodes, "nodes"), links, free)
        groups = groups.join(homes.select("node", F.col("shard").alias("reached")), "node", "left").withColumn("home", F.coalesce("reached", "home"))
    else:
        groups = groups.withColumn("reached", F.lit(None).cast("int"))
    groups = save(groups, "homes")
    settled = save(settle(groups.where(~large & (F.col("size") > 1)), free), "settled")
    # Groups without a shard of their own stay together: they take neighbouring places.
    labels = groups.join(settled, "group", "left").select(
        "group", "shard", (F.col("size") > 1).alias("copied"), F.col("reached").isNotNull().alias("linked"), "home", (F.col("size") * COMMON > total).alias("common"))
    placed = save(_meet(rows, labels, "group", "left").withColumns({
        "copied": F.coalesce("copied", F.lit(False)), "linked": F.coalesce("linked", F.lit(False)), "home": F.coalesce("home", start("row"))}), "placed")

    spread = F.pmod(F.xxhash64("row", F.lit(1)), F.lit(PARTS)).cast("int")
    columns = [*[c for c in rows.columns if c != "row"], "shard", F.col("rank").cast("long").alias("slot")]
    whole = _numbered(placed.where("shard is not null"), ["shard"], spread, ["row"])
    sizes = _counts(placed.where("shard is not null"), shards)
    # Single documents stay at home while there is room, linked ones first.
    single = _numbered(placed.where("shard is null and not copied").drop("shard").withColumnRenamed("home", "shard"), ["shard"],
                       F.when(F.col("linked"), spread).otherwise(PARTS + spread), ["row"])
    single = save(single.withColumn("stays", F.col("rank") < _pick((np.array(free) - sizes).tolist(), F.col("shard"))), "singles")
    stay = single.where("stays").withColumn("rank", F.col("rank") + _pick(sizes.tolist(), F.col("shard")))
    sizes = sizes + _counts(single.where("stays"), shards)
    gaps = np.array(target) - sizes
    ends = np.cumsum(gaps)
    # The shards' gaps lie one after the other; each other row takes the next place, those of large groups first.
    part = F.when(F.col("copied"), F.pmod(F.xxhash64("group"), F.lit(PARTS)).cast("int") * 64 + spread % 64).otherwise(PARTS * 64 + spread)
    names = [*rows.columns, "copied"]
    others = placed.where("shard is null and copied").select(*names).union(single.where("not stays").select(*names))
    others = _numbered(others.withColumn("all", F.lit(0)), ["all"], part, ["group", "row"])
    shard = sum((F.when(F.col("rank") >= e, 1).otherwise(0) for e in ends[:-1].tolist()), F.lit(0))
    others = others.withColumn("shard", shard.cast("int")).withColumn("rank", F.col("rank") + _pick((sizes - ends + gaps).tolist(), F.col("shard")))
    return whole.select(*columns).unionByName(stay.select(*columns)).unionByName(others.select(*columns))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deal documents to shards, keeping equal texts together and texts that share lines close; a null text equals none."""
    group = F.unhex(F.sha2("text", 256)).alias("group")
    rows = docs.select(F.col("doc_id").alias("id"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("text_crc32"), group)
    return balance(rows, shards, shared_lines(docs.select(group, "text"))).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
