"""Ledger jobs: the change feed of manual corrections, folded and audited."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamscore.operators import ledger as L
from teamscore.operators import matches as M
from teamscore.operators import settings as ST
from teamscore.plans.rescore import DEFAULT_AS_OF, fold_feed, ledger_as_of_frame
from teamscore.sources.publish import output_root, publish
from teamscore.sources.schemas import MATCH_KEY
from teamscore.sources.tables import read_table, read_tables


def _changes(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "changes")


def _valid(spark: SparkSession, path: str) -> DataFrame:
    return ST.valid_settings(read_table(spark, path, "tournaments"))


def dedup_changes(spark: SparkSession, path: str) -> DataFrame:
    """One row per change, with the number of times it was delivered."""
    return L.dedup_changes(_changes(spark, path))


def manual_changes(spark: SparkSession, path: str) -> DataFrame:
    """Distinct correction edits made by people."""
    return L.manual_changes(_changes(spark, path))


def change_deltas_bam(spark: SparkSession, path: str) -> DataFrame:
    """Ledger delta of each manual edit under the BAM rule."""
    return L.change_deltas(L.manual_changes(_changes(spark, path)), "bam")


def change_deltas_imp(spark: SparkSession, path: str) -> DataFrame:
    """Ledger delta of each manual edit under the IMP rule."""
    return L.change_deltas(L.manual_changes(_changes(spark, path)), "imp")


def ledger_update(spark: SparkSession, path: str) -> DataFrame:
    """Fold the manual edits of the feed into the kept ledger and write the new
    ledger whole, with the edits of unscorable tournaments listed as rejected."""
    root = output_root(spark, path)
    folded = fold_feed(spark, read_tables(spark, path), root)
    publish(spark, root, folded)
    return folded["ledger"]


def ledger_rebuild(spark: SparkSession, path: str) -> DataFrame:
    """The ledger rebuilt from the whole change history alone."""
    return L.fold_ledger(L.with_deltas(L.kept_changes(_changes(spark, path), _valid(spark, path))),
                         None)


def ledger_history(spark: SparkSession, path: str) -> DataFrame:
    """For every kept edit, the match's ledger right after it."""
    t = read_tables(spark, path)
    return L.ledger_history(t.changes, t.ledger, ST.valid_settings(t.tournaments))


def ledger_as_of(spark: SparkSession, path: str, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The ledger as it stood at ``at``."""
    return ledger_as_of_frame(read_tables(spark, path), at)


def ledger_rule_disagreement(spark: SparkSession, path: str) -> DataFrame:
    """Matches whose ledger depends on which mode's edit rule applies."""
    t = read_tables(spark, path)
    return L.ledger_rule_disagreement(t.changes, t.ledger, ST.valid_settings(t.tournaments))


def change_chain_gaps(spark: SparkSession, path: str) -> DataFrame:
    """Edits whose old value does not continue the match's previous edit."""
    return L.change_chain_gaps(_changes(spark, path))


def lost_edits(spark: SparkSession, path: str) -> DataFrame:
    """Edits that never reached the feed, proposed from the changes around them."""
    return L.lost_edits(_changes(spark, path), _valid(spark, path))


def unlogged_corrections(spark: SparkSession, path: str) -> DataFrame:
    """Stored corrections that never entered the ledger or the feed, which the
    next rescoring run would overwrite."""
    t = read_tables(spark, path)
    stored = F.lit(False)
    for c in ("corrh", "corrv"):
        stored = stored | (F.col(c).isNotNull() & (F.col(c) != 0))
    return (M.distinct_matches(t.matches)
            .join(ST.valid_settings(t.tournaments).select("tourn"), "tourn")
            .where(stored)
            .join(t.ledger.select(*MATCH_KEY), MATCH_KEY, "left_anti")
            .join(t.changes.select(*MATCH_KEY), MATCH_KEY, "left_anti")
            .select(*MATCH_KEY, "corrh", "corrv"))
