"""Scoring steps as jobs: each of the rescoring stages on its own, for
inspection and for building custom pipelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamscore.operators import boards as B
from teamscore.operators import matches as M
from teamscore.operators import segments as S
from teamscore.operators import settings as ST
from teamscore.sources.tables import read_table, read_tables


def _scores(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "scores")


def _valid(spark: SparkSession, path: str) -> DataFrame:
    return ST.valid_settings(read_table(spark, path, "tournaments"))


def _mode(spark: SparkSession, path: str, mode: str) -> DataFrame:
    return ST.mode_settings(read_table(spark, path, "tournaments"), mode)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    return S.segment_scores(B.entered_boards(_scores(spark, path)))


def settings_check(spark: SparkSession, path: str) -> DataFrame:
    """Tournaments that cannot be scored, with the reason."""
    return ST.settings_check(read_tables(spark, path))


def scores_with_settings(spark: SparkSession, path: str) -> DataFrame:
    """Score rows of valid tournaments with their mode and boards per segment."""
    return ST.scores_with_settings(_scores(spark, path), _valid(spark, path))


def complete_boards(spark: SparkSession, path: str) -> DataFrame:
    """Boards with exactly two entered scores."""
    return B.complete_boards(_scores(spark, path))


def paired_boards(spark: SparkSession, path: str) -> DataFrame:
    """Complete boards with one score per room, as open and closed score."""
    return B.paired_boards(_scores(spark, path))


def board_results_imp(spark: SparkSession, path: str) -> DataFrame:
    """IMP board points of paired boards: a difference of ten or less is a tie."""
    return B.board_results(B.paired_boards(_scores(spark, path)), _mode(spark, path, "imp"), "imp")


def board_results_bam(spark: SparkSession, path: str) -> DataFrame:
    """BAM corrections of paired boards: the host's ten-point wins taken back."""
    return B.board_results(B.paired_boards(_scores(spark, path)), _mode(spark, path, "bam"), "bam")


def segment_balances(spark: SparkSession, path: str) -> DataFrame:
    """Gross points of each team per segment over its paired boards."""
    return S.segment_balances(_segments(spark, path))


def balance_points_imp(spark: SparkSession, path: str) -> DataFrame:
    """IMP balance points per segment, relative to a draw."""
    return S.balance_points(_segments(spark, path), _mode(spark, path, "imp"))


def balance_points_bam(spark: SparkSession, path: str) -> DataFrame:
    """BAM balance points per segment, totalling n."""
    return S.balance_points(_segments(spark, path), _mode(spark, path, "bam"))


def segment_adjustments_imp(spark: SparkSession, path: str) -> DataFrame:
    """IMP board points plus balance points per segment."""
    return S.segment_adjustments(_segments(spark, path), _mode(spark, path, "imp"))


def segment_adjustments_bam(spark: SparkSession, path: str) -> DataFrame:
    """BAM ten-point corrections plus balance points per segment."""
    return S.segment_adjustments(_segments(spark, path), _mode(spark, path, "bam"))


def excluded_scores(spark: SparkSession, path: str) -> DataFrame:
    """Every score row, with IMP tournaments' rows left out of the host's result."""
    return M.exclude_scores(_scores(spark, path), _mode(spark, path, "imp"))


def draw_vp_scale(spark: SparkSession, path: str) -> DataFrame:
    """VP scales with IMP tournaments' zero-difference row set to the draw."""
    return M.draw_vp_scale(read_table(spark, path, "tabvp"), _mode(spark, path, "imp"))


def seeded_draws(spark: SparkSession, path: str) -> DataFrame:
    """IMP matches with the draw as base VP once started."""
    imp = _mode(spark, path, "imp")
    mv = M.distinct_matches(read_table(spark, path, "matches")).join(imp, "tourn")
    ms = M.match_scores(S.segment_scores(B.entered_boards(_scores(spark, path))))
    return M.seed_draws(mv, ms)


def host_bam_points(spark: SparkSession, path: str) -> DataFrame:
    """The host's board-a-match base of segment 1 per match."""
    ms = M.match_scores(S.segment_scores(B.entered_boards(
        _scores(spark, path).where(F.col("segment") == 1))))
    return M.host_bam_points(ms, _valid(spark, path))
