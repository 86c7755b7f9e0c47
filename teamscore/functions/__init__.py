"""Column expressions for the scoring rules, all built from Spark's own functions."""

from teamscore.functions.scoring import (
    band_halves,
    bam_board_points,
    bam_delta,
    halves,
    imp_board_points,
    imp_delta,
    int_sign,
    normalized_mode,
    not_equal_null_safe,
)

__all__ = [
    "band_halves",
    "bam_board_points",
    "bam_delta",
    "halves",
    "imp_board_points",
    "imp_delta",
    "int_sign",
    "normalized_mode",
    "not_equal_null_safe",
]
