"""Scoring rules as Spark column expressions.

Board and balance points are multiples of one half. To keep every sum exact and
to never write a negative zero, the rules compute in whole numbers of half points
(integers) and turn them into doubles only at the end with :func:`halves`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The scoring modes, as written in the settings once trimmed and lower-cased.
MODES = ("bam", "imp")

# A board difference up to this many points is a tie.
TIE_LIMIT = 10


def normalized_mode(mode: Column) -> Column:
    """Settings mode trimmed of white space and lower-cased; NULL stays NULL."""
    return F.lower(F.regexp_replace(mode, r"^\s+|\s+$", ""))


def int_sign(x: Column) -> Column:
    """Sign of a number as an integer -1, 0 or 1 (NULL stays NULL)."""
    return F.when(x > 0, F.lit(1)).when(x < 0, F.lit(-1)).when(x == 0, F.lit(0))


def imp_board_points(diff: Column) -> Column:
    """Home's board point in IMP mode: the sign of the difference beyond a tie."""
    return (F.when(diff > TIE_LIMIT, F.lit(1))
            .when(diff < -TIE_LIMIT, F.lit(-1))
            .otherwise(F.lit(0)))


def bam_board_points(diff: Column) -> Column:
    """Home's correction in BAM mode: the host counts a ten-point edge as a win,
    this library as a tie, so the win is taken back; all else is the host's."""
    return (F.when(diff == TIE_LIMIT, F.lit(-1))
            .when(diff == -TIE_LIMIT, F.lit(1))
            .otherwise(F.lit(0)))


def band_halves(h_saldo: Column, v_saldo: Column, max_saldo: Column, n: Column) -> Column:
    """Home's balance points relative to a draw, in half points.

    With ``gap = |h - v|`` and ``m`` the larger balance: a lead above a third of
    ``m`` is worth ``n/2``; a lead from a tenth to a third of ``m``, both ends
    included, is worth 1; anything smaller, or an all-zero segment, is a draw.
    The tests are integer cross-multiplications, so no ratio is ever rounded and
    an all-zero segment never divides by zero.
    """
    gap = F.abs(h_saldo - v_saldo)
    s = int_sign(h_saldo - v_saldo)
    return (F.when(3 * gap > max_saldo, s * n)
            .when((max_saldo > 0) & (10 * gap >= max_saldo), 2 * s)
            .otherwise(F.lit(0)))


def halves(x: Column) -> Column:
    """Half points (an integer) as a double; an integer zero gives +0.0."""
    return x.cast("double") / F.lit(2.0)


def bam_delta(old: Column, new: Column) -> Column:
    """Ledger delta of one side under the BAM rule: an empty old value counts as
    zero; an empty new value gives NULL."""
    return new - F.coalesce(old, F.lit(0.0))


def imp_delta(old: Column, new: Column) -> Column:
    """Ledger delta of one side under the IMP rule: only a change between two
    numbers counts; edits from or to an empty value record nothing."""
    return (F.when(old.isNotNull() & new.isNotNull() & (old != new), new - old)
            .otherwise(F.lit(0.0)))


def not_equal_null_safe(a: Column, b: Column) -> Column:
    """True when two values differ, NULL equal to NULL and unequal to a number."""
    return ~a.eqNullSafe(b)
