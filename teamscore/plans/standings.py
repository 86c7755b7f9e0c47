"""Reports for players: standings after every round and scorecards of single matches.

Both start from the final match points with all manual edits counted, as the nightly
run publishes them, and add who played from ``lineups`` and ``teams``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teamscore.functions.scoring import halves
from teamscore.operators import boards as B
from teamscore.operators import ledger as L
from teamscore.operators import settings as ST
from teamscore.operators.segments import point_halves
from teamscore.plans.rescore import rescored_matches
from teamscore.sources.publish import cut_lineage, output_root, publish
from teamscore.sources.schemas import MATCH_KEY
from teamscore.sources.tables import Tables, read_table, read_tables


def _current_matches(t: Tables, valid: DataFrame, boards: DataFrame | None = None) -> DataFrame:
    """Every match of a valid tournament, rescored with all edits of the feed."""
    return rescored_matches(t, L.ledger_update(t.changes, t.ledger, valid), valid, boards=boards)


def match_sides(results: DataFrame, lineups: DataFrame) -> DataFrame:
    """Two rows per match, ``side`` home and visitors, with the side's ``team`` (NULL
    if unknown) and ``points``."""
    playing = lineups.dropDuplicates(MATCH_KEY)
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"{side}_team").alias("team"),
                               F.col(f"{side}_points").alias("points"))
                      for side in ("home", "visitors")])
    return (results.select(*MATCH_KEY, "home_points", "visitors_points")
            .join(playing, MATCH_KEY, "left").select(*MATCH_KEY, F.inline(sides)))


def rank_teams(sides: DataFrame, lineups: DataFrame, teams: DataFrame) -> DataFrame:
    """Points, running total and rank of every team after each round in ``lineups``.

    Ranks count teams per distinct total first, so a league with very many teams
    reaches the ranking window as one row per total.
    """
    entered = lineups.select("tourn", F.explode(F.array("home_team", "visitors_team")).alias("team"))
    grid = (entered.where("team is not null").distinct()
            .join(lineups.select("tourn", "rnd").distinct(), "tourn"))
    got = sides.where("team is not null").groupBy("tourn", "rnd", "team").agg(F.sum("points").alias("points"))
    so_far = Window.partitionBy("tourn", "team").orderBy("rnd")
    totals = (grid.join(got, ["tourn", "rnd", "team"], "left")
              .withColumn("points", F.coalesce("points", F.lit(0.0)))
              .withColumn("total", F.sum("points").over(so_far))
              .withColumn("_level", F.round("total", 3)))
    better = (Window.partitionBy("tourn", "rnd").orderBy(F.desc("_level"))
              .rowsBetween(Window.unboundedPreceding, -1))
    levels = (totals.groupBy("tourn", "rnd", "_level").agg(F.count(F.lit(1)).alias("_teams"))
              .withColumn("rank", 1 + F.coalesce(F.sum("_teams").over(better), F.lit(0))).drop("_teams"))
    names = teams.select("team", "name").dropDuplicates(["team"])
    return (totals.join(levels, ["tourn", "rnd", "_level"]).join(names, "team", "left")
            .select("tourn", "rnd", "team", "name", "points", "total", "rank"))


def standings(spark: SparkSession, path: str) -> DataFrame:
    """Rank each tournament's teams after every round by their points so far.

    Publishes ``unplaced_results``: the match sides whose points reach no team, because the
    match has no lineup or the lineup lacks that side.
    """
    t = read_tables(spark, path)
    valid = ST.valid_settings(t.tournaments)
    lineups = read_table(spark, path, "lineups").join(valid.select("tourn"), "tourn", "left_semi")
    sides = cut_lineage(match_sides(_current_matches(t, valid), lineups))
    publish(spark, output_root(spark, path), {"unplaced_results": sides.where("team is null").drop("team")})
    return rank_teams(sides, lineups, read_table(spark, path, "teams"))


def _or_zero(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(0.0))


def match_scorecards(spark: SparkSession, path: str) -> DataFrame:
    """Each match's final points in four parts (the host's base, boards, balance and manual
    corrections), with its boards and the names of its teams."""
    t = read_tables(spark, path)
    valid = ST.valid_settings(t.tournaments)
    boards = cut_lineage(B.entered_boards(t.scores))
    first = boards.where("paired and segment = 1")
    card = F.struct("board", "open_score", "closed_score", "h_bam", "v_bam")
    cards = B.board_results(first, valid).groupBy(*MATCH_KEY).agg(F.sort_array(F.collect_list(card)).alias("boards"))

    imp = F.col("mode") == "imp"
    points = point_halves(F.col("mode"), F.col("n"), *[F.col(c) for c in (
        "h_saldo1", "v_saldo1", "max_saldo1", "imp_sum1", "bam_sum1")])
    played = F.col("paired1") > 0
    won = _or_zero(F.when(imp, F.col("imp_sum1")).otherwise(F.col("bam_sum1")))
    parts = _current_matches(t, valid, boards).select(
        *MATCH_KEY, "mode",
        _or_zero(F.when(imp, F.col("new_vph")).otherwise(F.col("base_home"))).alias("home_base"),
        _or_zero(F.when(imp, F.col("new_vpv")).otherwise(F.col("base_visitors"))).alias("visitors_base"),
        won.alias("home_boards"), (F.lit(0.0) - won).alias("visitors_boards"),
        _or_zero(F.when(played, halves(points["h_points"]))).alias("home_balance"),
        _or_zero(F.when(played, halves(points["v_points"]))).alias("visitors_balance"),
        _or_zero(F.col("h_adj")).alias("home_manual"), _or_zero(F.col("v_adj")).alias("visitors_manual"),
        "home_points", "visitors_points")

    playing = read_table(spark, path, "lineups").dropDuplicates(MATCH_KEY)
    teams = read_table(spark, path, "teams").select("team", "name").dropDuplicates(["team"])
    for side in ("home", "visitors"):
        named = teams.select(F.col("team").alias(f"{side}_team"), F.col("name").alias(f"{side}_name"))
        playing = playing.join(named, f"{side}_team", "left")
    return (parts.join(playing, MATCH_KEY, "left").join(cards, MATCH_KEY, "left")
            .withColumn("boards", F.coalesce("boards", F.array().cast(cards.schema["boards"].dataType)))
            .select(*MATCH_KEY, "mode", "home_name", "visitors_name",
                    *[f"{side}_{part}" for part in ("base", "boards", "balance", "manual", "points")
                      for side in ("home", "visitors")], "boards"))
