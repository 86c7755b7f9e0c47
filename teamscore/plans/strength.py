"""How strong each team of a tournament is, whoever it was drawn against.

A match says how much better one team is than another: half the difference of their points. The strengths
that fit all matches of a tournament best, by least squares, solve one linear equation per team. It says that a
team's surplus over its opponents is what its matches gave it. Teams that no chain of matches links are not comparable, so every
pool of linked teams has the mean of a drawn match.

Matches are summed up per pair of teams first. Tournaments of usual size are solved each in one task: directly, or
by conjugate gradients if they have many teams. A league with more pairs than a task should hold takes the same steps
spread over the cluster: each is a join of the pairs with the teams' current values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamscore.operators import ledger as L
from teamscore.operators import settings as ST
from teamscore.plans.rescore import rescored_matches
from teamscore.sources.publish import cut_lineage
from teamscore.sources.schemas import MATCH_KEY
from teamscore.sources.tables import read_table, read_tables

# Largest number of teams whose equations are solved directly; they then take 8 MB.
DIRECT = 1000
# Largest number of pairs of teams that one task solves; they take 40 MB.
PAIRS = 1 << 20
# Conjugate gradients stop once the surplus left unexplained is so small, in points.
EXACT = 1e-7

FITTED = "tourn long, team long, pool long, fit double"


def fit_tournament(pairs: pd.DataFrame) -> pd.DataFrame:
    """Strengths around 0 of the teams of one tournament, from its pairs ``(a, b, games, lead)``."""
    teams, at = np.unique(pairs[["a", "b"]].to_numpy().ravel(), return_inverse=True)
    a, b = at.reshape(-1, 2).T
    pool, before = np.arange(len(teams)), None
    while not np.array_equal(pool, before):
        before = pool.copy()
        for x, y in ((a, b), (b, a)):
            np.minimum.at(pool, x, pool[y])
        pool = pool[pool]
    if len(teams) > DIRECT:
        fit = fit_by_steps(a, b, pairs["games"].to_numpy(), pairs["lead"].to_numpy(), pool)
        return pd.DataFrame({"tourn": pairs["tourn"].iloc[0], "team": teams, "pool": teams[pool], "fit": fit})
    games, surplus = np.zeros((len(teams), len(teams))), np.zeros(len(teams))
    for x, y, lead in ((a, b, pairs["lead"]), (b, a, -pairs["lead"])):
        np.add.at(games, (x, y), -pairs["games"])
        np.add.at(games, (x, x), pairs["games"])
        np.add.at(surplus, x, lead)
    # Asking for a mean of 0 in every pool makes the solution unique.
    fit = np.linalg.solve(games + (pool[:, None] == pool), surplus)
    return pd.DataFrame({"tourn": pairs["tourn"].iloc[0], "team": teams, "pool": teams[pool], "fit": fit})


def fit_by_steps(a: np.ndarray, b: np.ndarray, games: np.ndarray, lead: np.ndarray, pool: np.ndarray) -> np.ndarray:
    """Strengths around 0 by conjugate gradients, in memory that grows with the pairs and not with the square of the teams."""
    n = len(pool)
    add = lambda x, y: np.bincount(a, x, n) + np.bincount(b, y, n)
    per_pool = lambda x: np.bincount(pool, x, n)[pool]
    ratio = lambda x, y: np.divide(x, y, out=np.zeros(n), where=y > 0)
    played, left, fit = add(games, games), add(lead, -lead), np.zeros(n)
    way = left / played
    size = per_pool(left * way)
    while np.abs(left).max() > EXACT:
        effect = played * way - add(games * way[b], games * way[a])
        step = ratio(size, per_pool(way * effect))
        if not step.any():
            break
        fit, left = fit + step * way, left - step * effect
        before, size = size, per_pool(left * left / played)
        way = left / played + ratio(size, before) * way
    return fit - per_pool(fit) / per_pool(np.ones(n))


def link_teams(sides: DataFrame) -> DataFrame:
    """``(tourn, team, pool)`` of all teams in ``sides``, ``(tourn, team, other)`` in both directions; the pool is
    the smallest team that is linked. Each round looks one match further and then as far as the team found so."""
    pools = cut_lineage(sides.groupBy("tourn", "team").agg(F.least("team", F.min("other")).alias("pool")))
    while True:
        near = sides.join(pools.select("tourn", F.col("team").alias("other"), F.col("pool").alias("found")), ["tourn", "other"])
        least = near.groupBy("tourn", "team").agg(F.min("found").alias("found"))
        moved = pools.join(least, ["tourn", "team"]).select("tourn", "team", F.least("pool", "found").alias("pool"), F.col("pool").alias("old"))
        further = moved.select("tourn", F.col("team").alias("pool"), F.col("pool").alias("found"))
        moved = cut_lineage(moved.join(further, ["tourn", "pool"]).select("tourn", "team", F.col("found").alias("pool"), "old"))
        pools = moved.drop("old")
        if moved.where("pool != old").isEmpty():
            return pools


def fit_large(pairs: DataFrame) -> DataFrame:
    """:func:`fit_tournament` for all tournaments in ``pairs`` at once, of any size."""
    turned = pairs.select("tourn", F.col("b").alias("a"), F.col("a").alias("b"), "games", (-F.col("lead")).alias("lead"))
    sides = cut_lineage(pairs.select("tourn", "a", "b", "games", "lead").unionByName(turned).withColumnsRenamed({"a": "team", "b": "other"}))
    teams = sides.groupBy("tourn", "team").agg(F.sum("games").alias("games"), F.sum("lead").alias("left"))
    zero = F.lit(0.0)
    state = cut_lineage(teams.join(link_teams(sides.select("tourn", "team", "other")), ["tourn", "team"]).select(
        "*", *[zero.alias(c) for c in ("fit", "way", "effect", "size0")], F.lit(1.0).alias("step0")))
    while not state.where(F.abs("left") > EXACT).isEmpty():
        # The surplus per game is where to go next; its effect is what opponents do not share.
        state = state.withColumn("u", F.col("left") / F.col("games"))
        shared = sides.join(state.select("tourn", F.col("team").alias("other"), F.col("u").alias("theirs")), ["tourn", "other"])
        shared = shared.groupBy("tourn", "team").agg(F.sum(F.col("games") * F.col("theirs")).alias("theirs"))
        state = cut_lineage(state.join(shared, ["tourn", "team"]).withColumn("w", F.col("left") - F.col("theirs")).drop("theirs"))
        sizes = state.groupBy("tourn", "pool").agg(F.sum(F.col("left") * F.col("u")).alias("size"), F.sum(F.col("w") * F.col("u")).alias("bend"))
        state = state.join(sizes, ["tourn", "pool"])
        turn = F.when(F.col("size0") > 0, F.col("size") / F.col("size0")).otherwise(zero)
        state = state.withColumn("turn", turn)
        bend = F.col("bend") - F.col("turn") * F.col("size") / F.col("step0")
        state = state.withColumn("step", F.when((F.col("size") > 0) & (bend > 0), F.col("size") / bend).otherwise(zero))
        state = state.withColumns({"way": F.col("u") + F.col("turn") * F.col("way"), "effect": F.col("w") + F.col("turn") * F.col("effect")})
        state = cut_lineage(state.select(
            "tourn", "team", "pool", "games", (F.col("left") - F.col("step") * F.col("effect")).alias("left"),
            (F.col("fit") + F.col("step") * F.col("way")).alias("fit"), "way", "effect", F.col("size").alias("size0"),
            F.when(F.col("step") > 0, F.col("step")).otherwise(F.lit(1.0)).alias("step0")))
    means = state.groupBy("tourn", "pool").agg(F.avg("fit").alias("mean"))
    return state.join(means, ["tourn", "pool"]).select("tourn", "team", "pool", (F.col("fit") - F.col("mean")).alias("fit"))


def fit_strengths(matches: DataFrame, most: int = PAIRS) -> DataFrame:
    """``(tourn, team, pool, fit)`` from matches ``(tourn, home_team, visitors_team, lead)``, where ``lead``
    is how much better home did than the visitors. One task solves tournaments of at most ``most`` pairs of teams."""
    turn = F.col("home_team") > F.col("visitors_team")
    pairs = cut_lineage(matches.groupBy("tourn", F.least("home_team", "visitors_team").alias("a"), F.greatest("home_team", "visitors_team").alias("b")).agg(
        F.count("*").cast("double").alias("games"), F.sum(F.when(turn, -F.col("lead")).otherwise(F.col("lead"))).alias("lead")))
    large = cut_lineage(pairs.groupBy("tourn").count().where(F.col("count") > most).select("tourn"))
    fitted = pairs.join(large, "tourn", "left_anti").groupBy("tourn").applyInPandas(fit_tournament, FITTED)
    return fitted if large.isEmpty() else fitted.unionByName(fit_large(pairs.join(large, "tourn", "left_semi")))


def team_strength(spark: SparkSession, path: str) -> DataFrame:
    """Rate the teams of every tournament from all their matches at once.

    A match counts if segment 1 has a paired board and its lineup two different teams.
    """
    t = read_tables(spark, path)
    valid = ST.valid_settings(t.tournaments)
    playing = read_table(spark, path, "lineups").dropDuplicates(MATCH_KEY).where("home_team != visitors_team")
    scored = rescored_matches(t, L.ledger_update(t.changes, t.ledger, valid), valid).where("paired1 > 0")
    matches = cut_lineage(scored.join(playing, MATCH_KEY).select(
        "tourn", "home_team", "visitors_team", ((F.col("home_points") - F.col("visitors_points")) / 2).alias("lead")))
    played = (matches.select("tourn", F.explode(F.array("home_team", "visitors_team")).alias("team"))
              .groupBy("tourn", "team").agg(F.count("*").alias("matches")))
    return (fit_strengths(matches).join(played, ["tourn", "team"]).join(valid.select("tourn", "n"), "tourn")
            .select("tourn", "team", "pool", "matches", (1.5 * F.col("n") + F.col("fit")).alias("strength")))
