"""The ranking of every tournament kept current during play.

Two feeds change it: score entries and manual correction edits. Both are read by one streaming query, so one
checkpoint holds the progress of both and they can never disagree after a stop. A batch

1. adds its score rows to the counts of their boards, and its edits to those of their matches,
   where a replayed ``change_id`` is already known;
2. works out the points of the matches it touches;
3. ranks the tournaments of these matches anew from the points of all their matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teamscore.operators import boards as B
from teamscore.operators import matches as M
from teamscore.operators import settings as ST
from teamscore.plans.rescore import RESULT_COLUMNS, rescored_matches
from teamscore.plans.standings import match_sides, rank_teams
from teamscore.sources.publish import cut_lineage, merge_runs, publish, read_published
from teamscore.sources.schemas import CHANGES, MATCH_KEY, SCORES
from teamscore.sources.tables import read_table, read_tables
from teamscore.streaming.common import read_stream, run_available, stream_dirs
from teamscore.streaming.ledger_stream import ledger_of, manual_deltas
from teamscore.streaming.match_state import Touched, boards_so_far, first_deliveries, totals_so_far

def live_standings(spark: SparkSession, path: str, checkpoint: str | None = None,
                   sink: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Rank teams anew after each batch of score rows and correction edits; returns the
    published ranking once everything available has been read, as ``standings`` would give it.

    ``files_per_batch`` bounds the files of each feed in a batch.
    """
    checkpoint, sink = stream_dirs(spark, "live_standings", path, checkpoint, sink)
    memory, ids = f"{sink}/matches", f"{sink}/ids"
    base = read_tables(spark, path)
    valid = ST.valid_settings(base.tournaments)
    teams = read_table(spark, path, "teams")
    lineups = read_table(spark, path, "lineups").join(valid.select("tourn"), "tourn", "left_semi")

    def rank_batch(batch: DataFrame, batch_id: int) -> None:
        for root in (memory, ids, sink):
            merge_runs(spark, root)
        batch = cut_lineage(batch.join(valid.select("tourn"), "tourn", "left_semi"))
        scores = batch.where("change_id is null").select(*SCORES.names)
        changes = batch.where("change_id is not null").select(*CHANGES.names)
        edits = first_deliveries(spark, ids, manual_deltas(changes, valid), batch_id)

        touched = Touched(batch, base.matches.join(valid.select("tourn"), "tourn", "left_semi"), batch_id, MATCH_KEY)
        boards = boards_so_far(spark, memory, scores, touched)
        totals = totals_so_far(spark, memory, edits, touched)
        ledger = ledger_of(totals, touched.of(M.distinct_ledger(base.ledger)))
        scored = rescored_matches(base.with_(matches=touched.of(base.matches)), ledger, valid, boards=B.with_flags(boards))
        publish(spark, memory, {"boards": boards, "totals": totals, "points": scored.select(*RESULT_COLUMNS)}, touched.keys, batch_id)

        ranked = Touched(batch, lineups, batch_id, ["tourn"])
        points = ranked.of(read_published(spark, memory, "points", tourns=ranked.tourns))
        playing = cut_lineage(ranked.of(lineups))
        rows = rank_teams(match_sides(points, playing), playing, teams)
        publish(spark, sink, {"standings": rows}, ranked.keys, batch_id)

    feeds = read_stream(spark, path, "scores", files_per_batch).unionByName(
        read_stream(spark, path, "changes", files_per_batch), allowMissingColumns=True)
    run_available(feeds.writeStream.foreachBatch(rank_batch), checkpoint)
    if read_published(spark, sink, "standings") is None:  # neither feed has a row so far
        rank_batch(spark.createDataFrame([], feeds.schema), 0)
    return read_published(spark, sink, "standings")
