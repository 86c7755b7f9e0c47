"""The manual-adjustment ledger and the change feed of corrections.

Directors enter penalties and corrections by editing a match's ``corrh`` and
``corrv``; the scorer itself also writes those columns. Each edit arrives in the
``changes`` feed with its before and after values. The ledger keeps, per match,
the running sum of the manual edits so a rescoring run can add them back on top
of the computed corrections instead of overwriting them.

Deltas follow the tournament's mode:

* BAM: ``new - old`` with an empty old value counted as 0; an empty new value
  gives NULL, and a NULL makes that side's ledger NULL.
* IMP: ``new - old`` only when both are numbers and differ, else 0.

Replayed deliveries of a change carry the same ``change_id`` and are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamscore.functions.scoring import bam_delta, imp_delta, not_equal_null_safe
from teamscore.operators.ordered import previous_row, running_sums
from teamscore.sources.schemas import CHANGES, MATCH_KEY

CHANGE_COLUMNS = [f.name for f in CHANGES.fields]
SIDES = (("h", "corrh"), ("v", "corrv"))


def is_manual() -> Column:
    """True for edits made by people: ``by_engine`` false or NULL."""
    return ~F.col("by_engine").eqNullSafe(True)


def dedup_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` with its stored columns and ``copies``, the
    number of deliveries of it. Copies are identical, so any one stands for all."""
    others = [c for c in CHANGE_COLUMNS if c != "change_id"]
    return (changes.groupBy("change_id")
            .agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies"))
            .select(*CHANGE_COLUMNS, "copies"))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Each change once, whatever the number of replays."""
    return changes.dropDuplicates(["change_id"])


def manual_changes(changes: DataFrame) -> DataFrame:
    """Distinct edits made by people, with every column as stored. The filter
    runs before the de-duplication, so the scorer's writes are never shuffled."""
    return distinct_changes(changes.where(is_manual())).select(*CHANGE_COLUMNS)


def delta(mode: Column, side: str) -> Column:
    """Ledger delta of one side (``"corrh"`` or ``"corrv"``) by the rule of
    ``mode`` ('bam' or 'imp'; a literal folds away)."""
    old, new = F.col(f"old_{side}"), F.col(f"new_{side}")
    return F.when(mode == F.lit("bam"), bam_delta(old, new)).otherwise(imp_delta(old, new))


def change_deltas(manual: DataFrame, mode: str) -> DataFrame:
    """``h_delta, v_delta`` of each manual change under one mode's rule."""
    m = F.lit(mode)
    return manual.select("change_id", *MATCH_KEY,
                         *[delta(m, side).alias(f"{s}_delta") for s, side in SIDES])


def kept_changes(changes: DataFrame, valid: DataFrame) -> DataFrame:
    """Distinct manual changes of valid tournaments with their ``mode``, the
    changes the ledger is built from."""
    return manual_changes(changes).join(valid.select("tourn", "mode"), "tourn")


def rejected_changes(changes: DataFrame, valid: DataFrame) -> DataFrame:
    """Distinct manual changes of tournaments that cannot be scored."""
    return manual_changes(changes).join(valid.select("tourn"), "tourn", "left_anti")


def with_deltas(kept: DataFrame, mode: Column | None = None) -> DataFrame:
    """Kept changes with ``h_delta, v_delta`` by their tournament's rule, or by
    the rule of ``mode`` when given."""
    m = F.col("mode") if mode is None else mode
    return kept.select("*", *[delta(m, side).alias(f"{s}_delta") for s, side in SIDES])


def null_propagating_sum(x: Column) -> Column:
    """Sum that is NULL as soon as one term is NULL, as SQL addition is."""
    nulls = F.count(F.when(x.isNull(), 1))
    return F.when(nulls > 0, F.lit(None).cast("double")).otherwise(F.sum(x))


def fold_ledger(deltas: DataFrame, prior: DataFrame | None) -> DataFrame:
    """Add change deltas to the prior ledger, one row per match key with a prior
    row or a delta. A match without a prior row starts at 0; a NULL prior value or
    delta makes that side NULL. Order of the changes does not matter.

    Prior rows and deltas are unioned and summed in one grouped aggregate, so the
    fold is a single shuffle on the match key with map-side partial sums.
    """
    rows = deltas.select(*MATCH_KEY, F.col("h_delta").alias("h"), F.col("v_delta").alias("v"))
    if prior is not None:
        rows = rows.unionByName(prior.select(*MATCH_KEY, F.col("h_adj").alias("h"),
                                             F.col("v_adj").alias("v")))
    return rows.groupBy(*MATCH_KEY).agg(null_propagating_sum(F.col("h")).alias("h_adj"),
                                        null_propagating_sum(F.col("v")).alias("v_adj"))


def ledger_update(changes: DataFrame, prior: DataFrame, valid: DataFrame) -> DataFrame:
    """The kept ledger with every manual edit of a valid tournament folded in."""
    return fold_ledger(with_deltas(kept_changes(changes, valid)), prior)


CHANGE_ORDER = ["ts", "change_id"]


def ledger_history(changes: DataFrame, prior: DataFrame, valid: DataFrame) -> DataFrame:
    """For every kept change, the match's ledger right after it: the prior value
    plus the running sum of deltas, NULL from the first NULL on. The running sums
    are an ordered scan that splits a match with very many edits over tasks."""
    d = with_deltas(kept_changes(changes, valid)).select(
        "change_id", *MATCH_KEY, "ts", "h_delta", "v_delta")
    running = running_sums(d, MATCH_KEY, CHANGE_ORDER, ["h_delta", "v_delta"])
    prior_rows = prior.select(*MATCH_KEY, F.lit(True).alias("_prior"),
                              F.col("h_adj").alias("_h0"), F.col("v_adj").alias("_v0"))
    j = running.join(prior_rows, MATCH_KEY, "left")

    def after(s: str) -> Column:
        prior_null = F.col("_prior").isNotNull() & F.col(f"_{s}0").isNull()
        return (F.when(prior_null | (F.col(f"{s}_delta_nulls") > 0), F.lit(None).cast("double"))
                .otherwise(F.coalesce(F.col(f"_{s}0"), F.lit(0.0)) + F.col(f"{s}_delta_sum")))

    return j.select("change_id", *MATCH_KEY, "ts", "h_delta", "v_delta",
                    after("h").alias("h_adj_after"), after("v").alias("v_adj_after"))


def broken_links(changes: DataFrame) -> DataFrame:
    """Distinct changes whose old values do not continue the previous change's new
    values in the same match (``h_gap``, ``v_gap``), with that change's columns as
    ``prev_*``. The previous change comes from an ordered scan that splits a very
    long match over tasks."""
    d = distinct_changes(changes).select("change_id", *MATCH_KEY, "ts", "old_corrh",
                                         "old_corrv", "new_corrh", "new_corrv")
    p = previous_row(d, MATCH_KEY, CHANGE_ORDER, ["change_id", "ts", "new_corrh", "new_corrv"])
    h_gap = not_equal_null_safe(F.col("old_corrh"), F.col("prev_new_corrh"))
    v_gap = not_equal_null_safe(F.col("old_corrv"), F.col("prev_new_corrv"))
    return (p.where("has_prev").withColumns({"h_gap": h_gap, "v_gap": v_gap})
            .where(F.col("h_gap") | F.col("v_gap")))


def change_chain_gaps(changes: DataFrame) -> DataFrame:
    """Changes that do not continue the previous change of their match, a sign of
    edits that never reached the feed."""
    return broken_links(changes).select("change_id", *MATCH_KEY, "prev_change_id", "h_gap", "v_gap")


def lost_edits(changes: DataFrame, valid: DataFrame) -> DataFrame:
    """Proposes the edits that never reached the feed, one row per broken link.

    The value that one change left and the next one found are the old and new value
    of what was edited in between. Several edits lost in a row become one proposal, whose
    old and new values are right for all of them together. Edits lost before the first or after the
    last change of a match, and those that changed no value, leave no trace.

    ``h_delta`` and ``v_delta`` are what the ledger lacks if a person made the edit,
    by the rule of the tournament's mode; NULL where that tournament cannot be scored."""
    found = broken_links(changes).select(
        *MATCH_KEY, F.col("prev_change_id").alias("after_change_id"),
        F.col("change_id").alias("before_change_id"), F.col("prev_ts").alias("after_ts"),
        F.col("ts").alias("before_ts"),
        *[x for _, side in SIDES for x in (F.col(f"prev_new_{side}").alias(f"old_{side}"),
                                           F.col(f"old_{side}").alias(f"new_{side}"))])
    mode = F.col("mode")
    return found.join(valid.select("tourn", "mode"), "tourn", "left").select(
        *found.columns, *[F.when(mode.isNotNull(), delta(mode, side)).alias(f"{s}_delta")
                          for s, side in SIDES])


def ledger_rule_disagreement(changes: DataFrame, prior: DataFrame, valid: DataFrame) -> DataFrame:
    """Matches with a kept change whose ledger differs between the BAM and the
    IMP edit rule, with the same prior row; NULL against a number differs.

    Both rules are folded in the same grouped aggregate: one shuffle."""
    kept = kept_changes(changes, valid)
    rules = {"bam": F.lit("bam"), "imp": F.lit("imp")}
    deltas = kept.select(*MATCH_KEY, F.lit(1).alias("_kept"),
                         *[delta(m, side).alias(f"{s}_{r}")
                           for r, m in rules.items() for s, side in SIDES])
    prior_rows = prior.select(*MATCH_KEY, F.lit(0).alias("_kept"),
                              *[F.col(f"{s}_adj").alias(f"{s}_{r}")
                                for r in rules for s, _ in SIDES])
    folded = deltas.unionByName(prior_rows).groupBy(*MATCH_KEY).agg(
        F.max("_kept").alias("_kept"),
        *[null_propagating_sum(F.col(f"{s}_{r}")).alias(f"{s}_{r}_rule")
          for r in rules for s, _ in SIDES])
    differs = (not_equal_null_safe(F.col("h_bam_rule"), F.col("h_imp_rule"))
               | not_equal_null_safe(F.col("v_bam_rule"), F.col("v_imp_rule")))
    return (folded.where((F.col("_kept") == 1) & differs)
            .select(*MATCH_KEY, "h_bam_rule", "v_bam_rule", "h_imp_rule", "v_imp_rule"))
