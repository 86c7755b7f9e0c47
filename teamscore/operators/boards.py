"""Boards: which boards are scored, how the two rooms pair up and what each
board is worth.

Only boards with exactly two entered scores are looked at. A board is *paired*
when those two scores are one from room 1 (open) and one from room 2 (closed);
pairing is a single grouped aggregate, so a board never yields more than one row
however its rows are mis-keyed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamscore.functions.scoring import bam_board_points, imp_board_points
from teamscore.sources.schemas import BOARD_KEY, SCORES

# Scores beyond this size are reported as suspicious; ordinary board results stay below it.
EXTREME_SCORE = 2500

# Board faults reported by :func:`score_anomalies`, in this order.
ANOMALY_KINDS = ("extra_rows", "same_room", "bad_room", "repeated_row", "odd_score",
                 "extreme_score")
# Faults that make a board unscorable; its rows go to quarantine.
QUARANTINE_KINDS = ("extra_rows", "same_room", "bad_room")


def entered_boards(scores: DataFrame, all_rows: bool = False) -> DataFrame:
    """Per board key: the number of entered (non-NULL) scores, how many of them
    are in room 1 and room 2, their scores and the flags ``complete`` (exactly two
    entered rows) and ``paired`` (one entered row in each room).

    By default only boards with an entered score appear and the NULL filter
    reaches the Parquet scan; with ``all_rows`` every board with any score row
    appears, which the progress reports need.

    The aggregate combines rows map-side before its shuffle, so a board with
    very many rows, exact copies included, reaches its reducer as one partial
    row per input task.
    """
    return with_flags(board_counts(scores if all_rows else scores.where("score is not null")))


def board_counts(scores: DataFrame) -> DataFrame:
    """What :func:`entered_boards` needs to know of each board; :func:`merge_counts` adds it up."""
    room, score = F.col("room"), F.col("score")
    entered = score.isNotNull()
    return scores.select(*BOARD_KEY, "room", "score").groupBy(*BOARD_KEY).agg(
        F.count(score).alias("entered"),
        F.count(F.when(entered & (room == 1), 1)).alias("open_rows"),
        F.count(F.when(entered & (room == 2), 1)).alias("closed_rows"),
        F.max(F.when(room == 1, score)).alias("open_score"),
        F.max(F.when(room == 2, score)).alias("closed_score"),
    )


def merge_counts(counts: DataFrame) -> DataFrame:
    """One row per board from the counts of several parts of its score rows."""
    return counts.groupBy(*BOARD_KEY).agg(
        *[F.sum(c).alias(c) for c in ("entered", "open_rows", "closed_rows")],
        *[F.max(c).alias(c) for c in ("open_score", "closed_score")])


def with_flags(boards: DataFrame, *others: str) -> DataFrame:
    """Boards from their counts, as :func:`entered_boards` returns them, with ``others`` of their columns."""
    complete = F.col("entered") == 2
    paired = complete & (F.col("open_rows") == 1) & (F.col("closed_rows") == 1)
    return boards.select(
        *BOARD_KEY, *others, "entered",
        complete.alias("complete"), paired.alias("paired"),
        "open_score", "closed_score",
        F.when(paired, (F.col("open_score") - F.col("closed_score")).cast("long")).alias("diff"),
    )


def complete_boards(scores: DataFrame) -> DataFrame:
    """Board keys with exactly two entered scores, counted as stored: repeats and
    two rows in one room count, NULL scores do not."""
    return entered_boards(scores).where("complete").select(*BOARD_KEY)


def paired_boards(scores: DataFrame) -> DataFrame:
    """One row per complete board whose rows are one per room: ``open_score``
    (room 1), ``closed_score`` (room 2) and ``diff`` = open − closed."""
    return (entered_boards(scores).where("paired")
            .select(*BOARD_KEY, "open_score", "closed_score", "diff"))


def board_results(paired: DataFrame, valid: DataFrame, mode: str | None = None) -> DataFrame:
    """Board points of paired boards of the tournaments in ``valid``, by each
    tournament's own mode or, when given, by ``mode``.

    IMP: home scores the sign of a difference beyond ten. BAM: the host's win for
    a ten-point edge is taken back. ``v_bam`` is always ``-h_bam``.
    """
    d = F.col("diff")
    if mode is None:
        h = F.when(F.col("mode") == "imp", imp_board_points(d)).otherwise(bam_board_points(d))
    else:
        h = imp_board_points(d) if mode == "imp" else bam_board_points(d)
    return (paired.join(valid.select("tourn", "mode"), "tourn")
            .select(*BOARD_KEY, "open_score", "closed_score",
                    h.cast("double").alias("h_bam"), (-h).cast("double").alias("v_bam")))


def ten_point_boards(paired: DataFrame, valid: DataFrame) -> DataFrame:
    """Paired boards of valid tournaments won by exactly ten points, with the
    side the host credits (``edge_to``)."""
    d = F.col("diff")
    return (paired.where(F.abs(d) == 10)
            .join(valid.select("tourn", "mode"), "tourn")
            .select(*BOARD_KEY, "mode", "open_score", "closed_score",
                    F.when(d == 10, F.lit("home")).otherwise(F.lit("visitors")).alias("edge_to")))


def odd_difference_boards(paired: DataFrame, valid: DataFrame) -> DataFrame:
    """Paired boards of valid tournaments whose rooms differ by 1 to 9 points:
    a tie in IMP mode, a win for the host's BAM count, and likely a typo."""
    ad = F.abs(F.col("diff"))
    return (paired.where((ad > 0) & (ad < 10))
            .join(valid.select("tourn", "mode"), "tourn")
            .select(*BOARD_KEY, "mode", "open_score", "closed_score"))


def _kinds(*flags: tuple[str, Column]) -> Column:
    return F.filter(F.array(*[F.when(c, F.lit(k)) for k, c in flags]), lambda x: x.isNotNull())


def score_anomalies(scores: DataFrame) -> DataFrame:
    """One row per board key and fault kind, any tournament.

    The rows are grouped by their full content first, which finds exact repeats,
    and then by board. The first grouping collapses copies map-side before any
    shuffle, so even a huge group of identical rows costs one row per task.
    """
    all_cols = [f.name for f in SCORES.fields]
    copies = scores.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("copies"))
    score, room, w = F.col("score"), F.col("room"), F.col("copies")
    entered = score.isNotNull()
    boards = copies.groupBy(*BOARD_KEY).agg(
        F.sum(w).alias("rows"),
        F.sum(F.when(entered, w).otherwise(0)).alias("entered"),
        F.sum(F.when(entered & (room == 1), w).otherwise(0)).alias("open_rows"),
        F.sum(F.when(entered & (room == 2), w).otherwise(0)).alias("closed_rows"),
        F.max(~room.isin(1, 2)).alias("bad_room"),
        F.max(w > 1).alias("repeated"),
        F.max(entered & (score % 10 != 0)).alias("odd"),
        F.max(entered & (F.abs(score) > EXTREME_SCORE)).alias("extreme"),
    )
    e = F.col("entered")
    kinds = _kinds(
        ("extra_rows", e > 2),
        ("same_room", (e == 2) & ~((F.col("open_rows") == 1) & (F.col("closed_rows") == 1))),
        ("bad_room", F.col("bad_room")),
        ("repeated_row", F.col("repeated")),
        ("odd_score", F.coalesce(F.col("odd"), F.lit(False))),
        ("extreme_score", F.coalesce(F.col("extreme"), F.lit(False))),
    )
    return (boards.select(*BOARD_KEY, "rows", F.explode(kinds).alias("kind"))
            .select(*BOARD_KEY, "kind", F.col("rows").cast("long").alias("rows")))


def quarantined_scores(scores: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Score rows of boards that cannot be scored (extra rows, one room twice or
    an unknown room), kept aside for the directors to fix."""
    bad = (anomalies.where(F.col("kind").isin(*QUARANTINE_KINDS))
           .select(*BOARD_KEY).distinct())
    return scores.join(bad, BOARD_KEY, "left_semi")
