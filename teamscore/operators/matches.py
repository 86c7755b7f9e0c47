"""Matches: from segment results to the published corrections and final points.

One match is ``(tourn, rnd, tabl)``. Only segment 1 reaches a match's
corrections; all segments are still scored. The match-level figures are computed
from one aggregate of the segment table, and the settings are joined at match
grain, the smallest grain at which ``n`` matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamscore.functions.scoring import halves
from teamscore.operators.segments import point_halves
from teamscore.sources.schemas import MATCH_KEY, SEGMENT_KEY


def distinct_matches(matches: DataFrame) -> DataFrame:
    """One row per match key; repeated match rows are exact copies."""
    return matches.dropDuplicates(MATCH_KEY)


def distinct_ledger(ledger: DataFrame) -> DataFrame:
    """The kept ledger, one row per match key with ``h_adj, v_adj``."""
    return ledger.select(*MATCH_KEY, "h_adj", "v_adj").dropDuplicates(MATCH_KEY)


def match_scores(segs: DataFrame) -> DataFrame:
    """Per match with an entered board: whether any segment has a complete
    board, the number of scored segments and, for segment 1 alone, its paired
    boards, balances and board-point sums (NULL when segment 1 has no paired
    board)."""
    s1 = (F.col("segment") == 1) & (F.col("paired") > 0)

    def first_segment(c: str) -> Column:
        return F.max(F.when(s1, F.col(c))).alias(f"{c}1")

    return segs.groupBy(*MATCH_KEY).agg(
        (F.max("complete") > 0).alias("has_complete"),
        F.count(F.when(F.col("paired") > 0, 1)).alias("scored_segments"),
        *[first_segment(c) for c in ("paired", "h_saldo", "v_saldo", "max_saldo",
                                     "imp_sum", "bam_sum", "base_sum")],
    )


def score_matches(matches_valid: DataFrame, scores_by_match: DataFrame, ledger: DataFrame,
                  mode: Column | None = None) -> DataFrame:
    """Rescore matches.

    ``matches_valid`` holds one row per match of a valid tournament with its
    ``mode`` and ``n``; ``scores_by_match`` comes from :func:`match_scores`;
    ``ledger`` has one row per match. ``mode`` overrides the tournament's own
    mode, e.g. ``F.lit("imp")`` to score every match as IMP.

    Keeps the stored ``corrh, corrv, vph, vpv`` and adds ``new_corrh, new_corrv``
    (segment-1 totals plus the ledger, 0 for a missing part), ``new_vph,
    new_vpv`` (IMP draws seeded for started matches, else the stored values),
    ``base_home, base_visitors`` (the host's BAM count of segment 1) and
    ``home_points, visitors_points`` (base plus corrections).
    """
    return with_points(with_parts(matches_valid, scores_by_match, ledger), F.col("mode") if mode is None else mode)


def with_parts(matches_valid: DataFrame, scores_by_match: DataFrame, ledger: DataFrame) -> DataFrame:
    """Matches with all that their points are computed from, whatever the mode."""
    return (matches_valid
            .join(scores_by_match, MATCH_KEY, "left")
            .join(ledger.select(*MATCH_KEY, "h_adj", "v_adj"), MATCH_KEY, "left"))


def with_points(joined: DataFrame, m: Column) -> DataFrame:
    """Add the columns of :func:`score_matches` by the rules of mode ``m``."""
    n = F.col("n")
    h = point_halves(m, n, *[F.col(c) for c in ("h_saldo1", "v_saldo1", "max_saldo1",
                                                 "imp_sum1", "bam_sum1")])
    seg1 = F.coalesce(F.col("paired1"), F.lit(0)) > 0
    zero = F.lit(0.0)

    def correction(total: Column, adj: str) -> Column:
        return F.coalesce(F.when(seg1, halves(total)), zero) + F.coalesce(F.col(adj), zero)

    imp = m == F.lit("imp")
    started = F.coalesce(F.col("has_complete"), F.lit(False))
    draw = halves(3 * n)
    paired1 = F.coalesce(F.col("paired1"), F.lit(0)).cast("long")
    base_sum1 = F.coalesce(F.col("base_sum1"), F.lit(0)).cast("long")
    scored = joined.select(
        "*",
        correction(h["h_total"], "h_adj").alias("new_corrh"),
        correction(h["v_total"], "v_adj").alias("new_corrv"),
        F.when(imp & started, draw).otherwise(F.col("vph")).alias("new_vph"),
        F.when(imp & started, draw).otherwise(F.col("vpv")).alias("new_vpv"),
        (paired1 + base_sum1).cast("double").alias("base_home"),
        (paired1 - base_sum1).cast("double").alias("base_visitors"),
    )
    return scored.select(
        "*",
        (F.when(imp, F.coalesce(F.col("new_vph"), zero)).otherwise(F.col("base_home"))
         + F.col("new_corrh")).alias("home_points"),
        (F.when(imp, F.coalesce(F.col("new_vpv"), zero)).otherwise(F.col("base_visitors"))
         + F.col("new_corrv")).alias("visitors_points"),
    )


def exclude_scores(scores: DataFrame, imp_valid: DataFrame) -> DataFrame:
    """Every score row; ``mecz`` becomes 0 for rows of valid IMP tournaments so
    the host shows each of their matches as a draw."""
    marked = imp_valid.select("tourn", F.lit(True).alias("_imp"))
    out = scores.join(marked, "tourn", "left")
    cols = [F.when(F.col("_imp"), F.lit(0)).otherwise(F.col("mecz")).alias("mecz")
            if c == "mecz" else F.col(c) for c in scores.columns]
    return out.select(*cols)


def draw_vp_scale(tabvp: DataFrame, imp_valid: DataFrame) -> DataFrame:
    """Every VP-scale row; the zero-difference row of a valid IMP tournament
    becomes the full-match draw of 1.5·n per side. No row is added."""
    out = tabvp.join(imp_valid.select("tourn", "n"), "tourn", "left")
    draw = (F.col("dimp") == 0) & F.col("n").isNotNull()
    return out.select(
        "tourn", "dimp",
        F.when(draw, halves(3 * F.col("n"))).otherwise(F.col("vpns")).alias("vpns"),
        F.when(draw, halves(3 * F.col("n"))).otherwise(F.col("vpew")).alias("vpew"),
    )


def seed_draws(matches_valid: DataFrame, scores_by_match: DataFrame) -> DataFrame:
    """Matches of valid IMP tournaments; those with a complete board in any
    segment get the draw 1.5·n as base VP, the others keep theirs."""
    started = scores_by_match.where("has_complete").select(*MATCH_KEY, F.lit(True).alias("_s"))
    draw = halves(3 * F.col("n"))
    return (matches_valid.join(started, MATCH_KEY, "left")
            .select(*MATCH_KEY, "corrh", "corrv",
                    F.when(F.col("_s"), draw).otherwise(F.col("vph")).alias("vph"),
                    F.when(F.col("_s"), draw).otherwise(F.col("vpv")).alias("vpv")))


def host_bam_points(scores_by_match: DataFrame, valid: DataFrame) -> DataFrame:
    """The host's own board-a-match count of segment 1: 2 : 0 for any positive
    difference, 1 : 1 for an equal board, over paired boards."""
    b = F.col("paired1").cast("long")
    s = F.col("base_sum1").cast("long")
    return (scores_by_match.where(F.col("paired1") > 0)
            .join(valid.select("tourn"), "tourn")
            .select(*MATCH_KEY, b.alias("boards"),
                    (b + s).cast("double").alias("base_home"),
                    (b - s).cast("double").alias("base_visitors")))


def segment_rows(boards: DataFrame) -> DataFrame:
    """Per segment with any score row: the distinct boards seen and the number of
    paired boards, for the progress reports. ``boards`` has boards without an entered score too."""
    return (boards
            .groupBy(*SEGMENT_KEY).agg(
                F.count(F.lit(1)).alias("boards"),
                F.count(F.when(F.col("paired"), 1)).alias("paired")))
