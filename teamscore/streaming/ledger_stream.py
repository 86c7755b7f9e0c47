"""The adjustment ledger kept current from the change feed.

Manual edits of valid tournaments are summed per match, each ``change_id`` once. A micro-batch adds its
edits to the totals of the matches it touches and publishes these in place of the earlier ones, so its
work is proportional to the batch alone. The prior ledger is added once, when the ledger is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamscore.operators import ledger as L
from teamscore.operators import matches as M
from teamscore.operators import settings as ST
from teamscore.sources.publish import cut_lineage, merge_runs, publish, read_published
from teamscore.sources.schemas import MATCH_KEY
from teamscore.sources.tables import read_table
from teamscore.streaming.common import FILES_PER_BATCH, read_stream, run_available, stream_dirs
from teamscore.streaming.match_state import Touched, edit_totals, first_deliveries, totals_so_far


def _with_prior(totals: DataFrame, prior: DataFrame) -> DataFrame:
    """Stream totals plus the match's prior ledger row, NULL as SQL adds."""
    p = prior.select(*MATCH_KEY, F.lit(True).alias("_prior"),
                     F.col("h_adj").alias("_h0"), F.col("v_adj").alias("_v0"))
    j = totals.join(p, MATCH_KEY, "left")

    def side(s: str):
        null = (F.col(f"{s}_nulls") > 0) | (F.col("_prior").isNotNull() & F.col(f"_{s}0").isNull())
        return (F.when(null, F.lit(None).cast("double"))
                .otherwise(F.coalesce(F.col(f"_{s}0"), F.lit(0.0)) + F.col(f"{s}_sum"))
                .alias(f"{s}_adj"))

    return j.select(*MATCH_KEY, side("h"), side("v"))


def ledger_of(totals: DataFrame, prior: DataFrame) -> DataFrame:
    """The ledger from each match's stream total and its prior row, or from one of them."""
    untouched = prior.select(*MATCH_KEY, "h_adj", "v_adj").join(totals, MATCH_KEY, "left_anti")
    return _with_prior(totals, prior).unionByName(untouched)


def current_ledger(spark: SparkSession, sink: str, prior: DataFrame) -> DataFrame:
    """The ledger as the sink holds it."""
    totals = read_published(spark, sink, "totals")
    if totals is None:  # no micro-batch has run yet: the feed was empty so far
        return prior.select(*MATCH_KEY, "h_adj", "v_adj")
    return ledger_of(totals, prior)


DELTAS = ["change_id", *MATCH_KEY, "h_delta", "v_delta"]


def manual_deltas(changes: DataFrame, valid: DataFrame) -> DataFrame:
    """Deltas of the manual edits of valid tournaments, replays included."""
    return L.with_deltas(changes.where(L.is_manual()).join(valid.select("tourn", "mode"), "tourn")).select(*DELTAS)


def ledger_stream(spark: SparkSession, path: str, checkpoint: str | None = None,
                  sink: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Keep the ledger current from the change feed and return it.

    Runs the stream over everything available (a bounded number of files per
    micro-batch), then returns the ledger as recorded in the sink. Replays are recognised however late they come.
    """
    checkpoint, sink = stream_dirs(spark, "ledger_stream", path, checkpoint, sink)
    ids = f"{sink}/ids"
    valid = ST.valid_settings(read_table(spark, path, "tournaments"))

    def add_edits(batch: DataFrame, batch_id: int) -> None:
        for root in (sink, ids):
            merge_runs(spark, root)
        new = first_deliveries(spark, ids, manual_deltas(batch, valid), batch_id)
        touched = Touched(new, new, batch_id, MATCH_KEY)
        publish(spark, sink, {"totals": totals_so_far(spark, sink, new, touched)}, touched.keys, batch_id)

    run_available(read_stream(spark, path, "changes", files_per_batch).writeStream.foreachBatch(add_edits), checkpoint)
    return current_ledger(spark, sink, M.distinct_ledger(read_table(spark, path, "ledger")))


def ledger_stream_watermark(spark: SparkSession, path: str, lateness: str = "2 days",
                            checkpoint: str | None = None, sink: str | None = None,
                            files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """The ledger kept from the feed with bounded state: replays are removed only
    within ``lateness`` of the newest edit seen, and edits older than that bound
    are dropped. State stays small whatever the feed's length, at the price of
    losing very late edits; :func:`ledger_stream` is the exact variant."""
    checkpoint, sink = stream_dirs(spark, "ledger_stream_watermark", path, checkpoint, sink)
    valid = ST.valid_settings(read_table(spark, path, "tournaments"))
    prior = M.distinct_ledger(read_table(spark, path, "ledger"))
    changes = read_stream(spark, path, "changes", files_per_batch)
    kept = (changes.withWatermark("ts", lateness)
            .dropDuplicatesWithinWatermark(["change_id"]))

    def record(batch: DataFrame, batch_id: int) -> None:
        merge_runs(spark, sink)
        totals = cut_lineage(batch)
        publish(spark, sink, {"totals": totals}, totals.select(*MATCH_KEY), batch_id)

    totals = edit_totals(manual_deltas(kept, valid))
    run_available(totals.writeStream.outputMode("update").foreachBatch(record), checkpoint)
    return current_ledger(spark, sink, prior)
