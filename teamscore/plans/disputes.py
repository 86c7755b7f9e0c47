"""Reports for settling disputes: how results came about, what corrections cost and what faulty
entries could change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teamscore.operators import boards as B
from teamscore.operators import ledger as L
from teamscore.operators import matches as M
from teamscore.operators import segments as S
from teamscore.operators import settings as ST
from teamscore.operators.ordered import previous_row, running_sums
from teamscore.plans.rescore import rescored_matches
from teamscore.plans.standings import match_sides
from teamscore.sources.publish import cut_lineage
from teamscore.sources.schemas import BOARD_KEY, MATCH_KEY
from teamscore.sources.tables import Tables, read_table, read_tables

POINTS = ["home_points", "visitors_points"]
# What a match's points are made of, as sums over its boards and edits.
PARTS = ["complete", "paired1", "h_saldo1", "v_saldo1", "imp_sum1", "bam_sum1", "base_sum1", "h", "v", "h_nulls", "v_nulls"]


def board_moments(scores: DataFrame) -> DataFrame:
    """What every board adds to the parts of its match from each moment on at which it got a score."""
    counts = ["entered", "open_rows", "closed_rows", "open_score", "closed_score"]
    entered = scores.where("score is not null").withColumn("ts", F.col("entered_at"))
    room, score = F.col("room"), F.col("score")
    moments = entered.groupBy(*BOARD_KEY, "ts").agg(
        F.count("*").alias("entered"), F.count(F.when(room == 1, 1)).alias("open_rows"), F.count(F.when(room == 2, 1)).alias("closed_rows"),
        F.max(F.when(room == 1, score)).alias("open_score"), F.max(F.when(room == 2, score)).alias("closed_score"))
    so_far = Window.partitionBy(*BOARD_KEY).orderBy("ts")
    total = [(F.max if c.endswith("score") else F.sum)(c).over(so_far).alias(c) for c in counts]
    boards = B.with_flags(moments.select(*BOARD_KEY, "ts", *total), "ts")
    one = S.segment_scores(boards, "board", "ts").withColumn("in1", (F.col("segment") == 1) & (F.col("paired") > 0))
    first = [F.coalesce(F.when(F.col("in1"), F.col(c)), F.lit(0)).cast("long").alias(f"{c}1")
             for c in ("paired", "h_saldo", "v_saldo", "imp_sum", "bam_sum", "base_sum")]
    return one.select(*BOARD_KEY, "ts", F.col("complete").cast("long"), *first)


def match_moments(t: Tables, valid: DataFrame) -> DataFrame:
    """Every match's parts from each moment on at which a score or an edit came in; ``ts`` is NULL
    for what held before."""
    parts = PARTS[:7]
    before = Window.partitionBy(*BOARD_KEY).orderBy("ts")
    boards = board_moments(t.scores).select(*MATCH_KEY, "ts", *[
        (F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0))).alias(c) for c in parts])
    boards = boards.where(F.greatest(*[F.abs(c) for c in parts]) > 0)  # a board's first score changes nothing
    edits = L.with_deltas(L.kept_changes(t.changes, valid)).select(
        *MATCH_KEY, "ts", *[F.coalesce(f"{s}_delta", F.lit(0.0)).alias(s) for s in "hv"],
        *[F.col(f"{s}_delta").isNull().cast("long").alias(f"{s}_nulls") for s in "hv"])
    start = M.distinct_matches(t.matches).select(*MATCH_KEY, F.lit(None).cast("timestamp").alias("ts"))
    rows = start.unionByName(boards, allowMissingColumns=True).unionByName(edits, allowMissingColumns=True)
    moments = rows.groupBy(*MATCH_KEY, "ts").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in PARTS])
    return running_sums(moments, MATCH_KEY, ["ts"], PARTS).select(*MATCH_KEY, "ts", *[F.col(f"{c}_sum").alias(c) for c in PARTS])


def result_history(spark: SparkSession, path: str) -> DataFrame:
    """When each match's final points changed, and to what, as scores and edits came in.

    A match's points are sums over its boards and edits. A board that changes takes back what it
    gave and gives its new value, so one ordered scan per match yields its points at all moments.
    """
    t = read_tables(spark, path)
    valid = ST.valid_settings(t.tournaments)
    matches = M.distinct_matches(t.matches).join(valid.select("tourn", "mode", "n"), "tourn")
    prior = M.distinct_ledger(t.ledger).withColumn("prior", F.lit(True))
    known = matches.join(prior, MATCH_KEY, "left")

    def ledger(side: str) -> Column:
        lost = (F.col(f"{side}_nulls") > 0) | (F.col("prior").isNotNull() & F.col(f"{side}_adj").isNull())
        return F.when(~lost, F.coalesce(f"{side}_adj", F.lit(0.0)) + F.col(side))

    whole = [c for c in PARTS if c not in ("h", "v")]
    moments = (match_moments(t, valid).withColumns({c: F.col(c).cast("long") for c in whole}).join(known, MATCH_KEY)
               .withColumns({"h_adj": ledger("h"), "v_adj": ledger("v"), "has_complete": F.col("complete") > 0,
                             "max_saldo1": F.greatest("h_saldo1", "v_saldo1")}))
    points = M.with_points(moments, F.col("mode")).select(
        *MATCH_KEY, "ts", "mode", *[F.round(c, 3).alias(c) for c in POINTS])
    change = ~F.col("has_prev")
    for c in POINTS:
        change = change | (F.col(c) != F.col(f"prev_{c}"))
    periods = previous_row(points, MATCH_KEY, ["ts"], POINTS).where(change)
    order = Window.partitionBy(*MATCH_KEY).orderBy("ts")
    return periods.select(*MATCH_KEY, F.row_number().over(order).alias("period"), F.col("ts").alias("from_ts"),
                          F.lead("ts").over(order).alias("until_ts"), "mode", *POINTS)


def correction_effects(spark: SparkSession, path: str) -> DataFrame:
    """How many places each manual correction cost or gained a team in its tournament's final ranking.

    Teams are counted per distinct total first, so a league with very many teams reaches the ranking
    window as one row per total, asked for or held.
    """
    t = read_tables(spark, path)
    valid = ST.valid_settings(t.tournaments)
    lineups = read_table(spark, path, "lineups").join(valid.select("tourn"), "tourn", "left_semi")
    ledger = cut_lineage(L.ledger_update(t.changes, t.ledger, valid))
    sides = cut_lineage(match_sides(rescored_matches(t, ledger, valid), lineups)).where("team is not null")

    entered = lineups.select("tourn", F.explode(F.array("home_team", "visitors_team")).alias("team")).where("team is not null").distinct()
    totals = (entered.join(sides.groupBy("tourn", "team").agg(F.sum("points").alias("total")), ["tourn", "team"], "left")
              .select("tourn", "team", F.round(F.coalesce("total", F.lit(0.0)), 3).alias("total")))
    amount = F.round(F.when(F.col("side") == "home", F.col("h_adj")).otherwise(F.col("v_adj")), 3)
    asked = (sides.join(ledger, MATCH_KEY).withColumn("adjustment", amount).where("adjustment != 0")
             .select(*MATCH_KEY, "side", "team", "adjustment").join(totals, ["tourn", "team"])
             .withColumn("without", F.round(F.col("total") - F.col("adjustment"), 3)))
    asked = cut_lineage(asked)

    levels = totals.select("tourn", F.col("total").alias("level"), F.lit(1).alias("n")).unionByName(
        asked.select("tourn", F.col("without").alias("level"), F.lit(0).alias("n")))
    higher = Window.partitionBy("tourn").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    above = levels.groupBy("tourn", "level").agg(F.sum("n").alias("n")).select(
        "tourn", "level", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"))
    for name, level in (("above_now", "total"), ("above_then", "without")):
        asked = asked.join(above.select("tourn", F.col("level").alias(level), F.col("above").alias(name)), ["tourn", level])
    itself = (F.col("total") > F.col("without")).cast("long")
    return asked.select(*MATCH_KEY, "side", "team", "adjustment", "total", (F.col("above_now") + 1).alias("rank"),
                        (F.col("above_then") + 1 - itself).alias("rank_without"))


def room_faults(scores: DataFrame) -> DataFrame:
    """Boards of segment 1 whose two entered scores are both keyed into room 1, or both into room 2,
    with the lower and the higher score. A row stored twice is no fault."""
    row = F.struct("score", "mecz", "entered_at")
    return (scores.where("segment = 1 and score is not null").groupBy(*BOARD_KEY)
            .agg(F.count("*").alias("rows"), F.min("room").alias("room"), F.max("room").alias("last_room"),
                 F.min(row).alias("one"), F.max(row).alias("other"))
            .where("rows = 2 and room = last_room and room in (1, 2) and one != other")
            .select(*BOARD_KEY, F.col("one.score").alias("low"), F.col("other.score").alias("high")))


def room_repair_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """What matches with scores in the wrong room could end as, once these are put right.

    Repairing a board one way or the other only turns its difference round. Both board and balance
    points grow with every difference, so the extremes are reached with all faults repaired in favour of one side,
    and no combination needs to be tried.
    """
    t = read_tables(spark, path)
    valid = ST.valid_settings(t.tournaments)
    faults = cut_lineage(room_faults(t.scores.join(valid.select("tourn"), "tourn", "left_semi")))
    counted = faults.groupBy(*MATCH_KEY).agg(F.count("*").alias("faults"))
    near = lambda df: df.join(counted, MATCH_KEY, "left_semi")
    concerned = t.with_(matches=near(t.matches), scores=near(t.scores), ledger=near(t.ledger), changes=near(t.changes))
    ledger = cut_lineage(L.ledger_update(concerned.changes, concerned.ledger, valid))
    boards = cut_lineage(B.entered_boards(concerned.scores))
    others = boards.join(faults, BOARD_KEY, "left_anti")

    def outcome(boards: DataFrame, home: str, visitors: str) -> DataFrame:
        return rescored_matches(concerned, ledger, valid, boards=boards).select(
            *MATCH_KEY, F.col("home_points").alias(home), F.col("visitors_points").alias(visitors))

    def repaired(opened: str, closed: str) -> DataFrame:
        put_right = faults.select(
            *BOARD_KEY, F.lit(2).cast("long").alias("entered"), F.lit(True).alias("complete"), F.lit(True).alias("paired"),
            F.col(opened).alias("open_score"), F.col(closed).alias("closed_score"),
            (F.col(opened) - F.col(closed)).cast("long").alias("diff"))
        return others.unionByName(put_right)

    out = (outcome(boards, "home_points", "visitors_points").join(counted, MATCH_KEY)
           .join(outcome(repaired("low", "high"), "home_least", "visitors_most"), MATCH_KEY)
           .join(outcome(repaired("high", "low"), "home_most", "visitors_least"), MATCH_KEY))
    return out.select(*MATCH_KEY, "faults", *POINTS, "home_least", "home_most", "visitors_least", "visitors_most",
                      (F.round("home_least", 3) == F.round("home_most", 3)).alias("settled"))
