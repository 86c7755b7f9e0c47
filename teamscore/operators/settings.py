"""Tournament settings: which tournaments can be scored, with which mode and size.

A tournament is valid when it has exactly one settings row, a board count ``n``
of at least 1 and a mode that reads BAM or IMP in any case and spacing. Invalid
tournaments are left out of every scoring output and listed with a reason
instead of failing the whole run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamscore.functions.scoring import MODES, normalized_mode
from teamscore.sources.tables import Tables

# Reasons a tournament cannot be scored, in the order they are reported.
REASONS = ("missing", "repeated", "no_size", "no_mode")


def settings(tournaments: DataFrame) -> DataFrame:
    """One row per tourn of the settings table with its normalised mode, its
    board count ``n`` and ``reason``, NULL when the tournament is valid."""
    per_tourn = tournaments.groupBy("tourn").agg(
        F.count(F.lit(1)).alias("settings_rows"),
        F.first("mode").alias("raw_mode"),
        F.first("boardspersegment").alias("n"),
    )
    mode = normalized_mode(F.col("raw_mode"))
    reason = (F.when(F.col("settings_rows") >= 2, F.lit("repeated"))
              .when(F.col("n").isNull() | (F.col("n") < 1), F.lit("no_size"))
              .when(~F.coalesce(mode.isin(*MODES), F.lit(False)), F.lit("no_mode")))
    return per_tourn.select("tourn", mode.alias("mode"), "n", reason.alias("reason"))


def valid_settings(tournaments: DataFrame) -> DataFrame:
    """``tourn, mode, n`` of every valid tournament, one row each.

    The result has one row per tournament, so joins against it never fan out.
    It is a small table next to ``scores``; Spark broadcasts it when its measured
    size is under the broadcast threshold and shuffles it otherwise.
    """
    return (settings(tournaments)
            .where(F.col("reason").isNull())
            .select("tourn", "mode", "n"))


def mode_settings(tournaments: DataFrame, mode: str) -> DataFrame:
    """Valid tournaments of one mode, ``"bam"`` or ``"imp"``."""
    return valid_settings(tournaments).where(F.col("mode") == mode)


def known_tournaments(tables: Tables) -> DataFrame:
    """Every tourn that appears in any input table, once."""
    keys = [t.select("tourn") for t in (tables.tournaments, tables.scores, tables.matches,
                                        tables.tabvp, tables.changes, tables.ledger)]
    return reduce(DataFrame.unionByName, keys).distinct()


def settings_check(tables: Tables) -> DataFrame:
    """``tourn, reason`` for every tournament seen anywhere that cannot be scored:
    'missing', 'repeated', 'no_size' or 'no_mode', the first that applies."""
    found = settings(tables.tournaments).select("tourn", "reason", F.lit(True).alias("_found"))
    reason = F.when(F.col("_found").isNull(), F.lit("missing")).otherwise(F.col("reason"))
    return (known_tournaments(tables)
            .join(found, "tourn", "left")
            .select("tourn", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def scores_with_settings(scores: DataFrame, valid: DataFrame) -> DataFrame:
    """Every score row of a valid tournament with its ``mode`` and ``n``."""
    return scores.join(valid, "tourn")
