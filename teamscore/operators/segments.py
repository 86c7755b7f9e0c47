"""Segments: the teams' gross balances and the balance points they earn.

A segment's *balance* is the total a team scored on its paired boards: home
collects positive open-room and negative closed-room scores, the visitors the
rest. The lead between the balances, relative to the larger one, falls in one of
three bands. Everything here except the band value itself is independent of the
tournament settings, so the settings are joined only where ``n`` is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamscore.functions.scoring import (
    bam_board_points,
    band_halves,
    halves,
    imp_board_points,
    int_sign,
)
from teamscore.sources.schemas import SEGMENT_KEY

BALANCES = ["h_saldo", "v_saldo", "max_saldo"]


def segment_scores(boards: DataFrame, *parts: str) -> DataFrame:
    """Per segment with an entered board (from :func:`entered_boards`), or per part of it that
    further columns name:

    ``complete`` and ``paired`` board counts, the balances over paired boards,
    the sums of IMP and BAM board points, ``base_sum`` = Σ sign(diff) for the
    host's own count and ``ten_point`` = paired boards won by exactly ten.
    Balances are NULL when no board is paired.
    """
    p = F.col("paired")
    o, c, d = F.col("open_score"), F.col("closed_score"), F.col("diff")
    zero = F.lit(0)

    def paired_sum(x: Column, name: str) -> Column:
        return F.sum(F.when(p, x)).cast("long").alias(name)

    segs = boards.groupBy(*SEGMENT_KEY, *parts).agg(
        F.count(F.when(F.col("complete"), 1)).alias("complete"),
        F.count(F.when(p, 1)).alias("paired"),
        paired_sum(F.greatest(o, zero) + F.greatest(-c, zero), "h_saldo"),
        paired_sum(F.greatest(-o, zero) + F.greatest(c, zero), "v_saldo"),
        paired_sum(imp_board_points(d), "imp_sum"),
        paired_sum(bam_board_points(d), "bam_sum"),
        paired_sum(int_sign(d), "base_sum"),
        F.count(F.when(p & (F.abs(d) == 10), 1)).alias("ten_point"),
    )
    return segs.withColumn("max_saldo", F.greatest("h_saldo", "v_saldo"))


def scored(segs: DataFrame) -> DataFrame:
    """Segments with at least one paired board: the only ones with a balance."""
    return segs.where(F.col("paired") > 0)


def band(h_saldo: Column, v_saldo: Column, max_saldo: Column) -> Column:
    """Name of the balance band: 'top' (lead above a third), 'middle' (a tenth to
    a third, both included), 'small' (below a tenth) or 'all_zero'."""
    gap = F.abs(h_saldo - v_saldo)
    return (F.when(3 * gap > max_saldo, F.lit("top"))
            .when((max_saldo > 0) & (10 * gap >= max_saldo), F.lit("middle"))
            .when(max_saldo > 0, F.lit("small"))
            .otherwise(F.lit("all_zero")))


def point_halves(mode: Column, n: Column, h_saldo: Column, v_saldo: Column,
                 max_saldo: Column, imp_sum: Column, bam_sum: Column) -> dict[str, Column]:
    """Balance points and segment totals per side, in half points.

    IMP: balance points are relative to a draw and sum to 0. BAM: both sides get
    ``n/2`` on top, so they sum to ``n``; the board part is the ten-point
    correction. ``mode`` is 'imp' or 'bam' (a literal folds away).
    """
    p2 = band_halves(h_saldo, v_saldo, max_saldo, n)
    bam = mode == F.lit("bam")
    imp_total = 2 * imp_sum + p2
    return {
        "h_points": F.when(bam, p2 + n).otherwise(p2),
        "v_points": F.when(bam, n - p2).otherwise(-p2),
        "h_total": F.when(bam, 2 * bam_sum + p2 + n).otherwise(imp_total),
        "v_total": F.when(bam, n - p2 - 2 * bam_sum).otherwise(-imp_total),
    }


def segment_balances(segs: DataFrame) -> DataFrame:
    """``h_saldo, v_saldo, max_saldo`` of every segment with a paired board."""
    return scored(segs).select(*SEGMENT_KEY, *BALANCES)


def _scored_with_settings(segs: DataFrame, mode_valid: DataFrame) -> DataFrame:
    return scored(segs).join(mode_valid.select("tourn", "mode", "n"), "tourn")


def balance_points(segs: DataFrame, mode_valid: DataFrame) -> DataFrame:
    """Balances with the balance points of each side, for the tournaments of
    ``mode_valid`` (valid settings of one mode)."""
    s = _scored_with_settings(segs, mode_valid)
    h = point_halves(F.col("mode"), F.col("n"), *[F.col(c) for c in BALANCES],
                     F.col("imp_sum"), F.col("bam_sum"))
    return s.select(*SEGMENT_KEY, *BALANCES,
                    halves(h["h_points"]).alias("h_points"),
                    halves(h["v_points"]).alias("v_points"))


def segment_adjustments(segs: DataFrame, mode_valid: DataFrame) -> DataFrame:
    """Per scored segment, each side's board points plus its balance points,
    the balance points counted once per segment."""
    s = _scored_with_settings(segs, mode_valid)
    h = point_halves(F.col("mode"), F.col("n"), *[F.col(c) for c in BALANCES],
                     F.col("imp_sum"), F.col("bam_sum"))
    return s.select(*SEGMENT_KEY,
                    halves(h["h_total"]).alias("h_total"),
                    halves(h["v_total"]).alias("v_total"))


def threshold_edges(segs: DataFrame, valid: DataFrame) -> DataFrame:
    """Scored segments of valid tournaments whose lead is exactly a third
    ('third') or exactly a tenth ('tenth') of the larger balance; both edges
    belong to the middle band, so ``p`` is the sign of the lead."""
    h, v, m = F.col("h_saldo"), F.col("v_saldo"), F.col("max_saldo")
    gap = F.abs(h - v)
    edge = (F.when((m > 0) & (3 * gap == m), F.lit("third"))
            .when((m > 0) & (10 * gap == m), F.lit("tenth")))
    return (scored(segs).join(valid.select("tourn"), "tourn")
            .select(*SEGMENT_KEY, *BALANCES, edge.alias("edge"),
                    int_sign(h - v).cast("double").alias("p"))
            .where(F.col("edge").isNotNull()))


def band_summary(segs: DataFrame, valid: DataFrame) -> DataFrame:
    """Per valid tournament with a scored segment: how its segments fall into the
    bands, its paired boards and those won by exactly ten points."""
    b = band(F.col("h_saldo"), F.col("v_saldo"), F.col("max_saldo"))
    per_tourn = (scored(segs).select("tourn", b.alias("band"), "paired", "ten_point")
                 .groupBy("tourn").agg(
                     F.count(F.lit(1)).alias("segments"),
                     *[F.count(F.when(F.col("band") == k, 1)).alias(k)
                       for k in ("top", "middle", "small", "all_zero")],
                     F.sum("paired").cast("long").alias("paired"),
                     F.sum("ten_point").cast("long").alias("ten_point"),
                 ))
    return (per_tourn.join(valid.select("tourn", "mode"), "tourn")
            .select("tourn", "mode", "segments", "top", "middle", "small", "all_zero",
                    "paired", "ten_point"))


def segment_size_mismatch(scores: DataFrame, valid: DataFrame) -> DataFrame:
    """Segments of valid tournaments whose number of distinct boards in the score
    rows (NULL scores included) differs from the configured ``n``."""
    per_seg = (scores.select(*SEGMENT_KEY, "board").distinct()
               .groupBy(*SEGMENT_KEY).agg(F.count(F.lit(1)).alias("boards")))
    return (per_seg.join(valid.select("tourn", "n"), "tourn")
            .where(F.col("boards") != F.col("n"))
            .select(*SEGMENT_KEY, "boards", "n"))
