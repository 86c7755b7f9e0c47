"""Corrections republished while a tournament is played.

Score rows arrive as a stream. Each micro-batch adds its rows to the counts of their boards, then rescores the matches
with a row in it and replaces their published rows. The first batch
publishes every match, so those without any score row are there as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teamscore.operators import boards as B
from teamscore.operators import settings as ST
from teamscore.plans.rescore import ARCHIVE_COLUMNS, archive_rows, rescored_matches
from teamscore.sources.publish import merge_runs, publish, read_published
from teamscore.sources.schemas import MATCH_KEY, SCORES
from teamscore.sources.tables import read_tables
from teamscore.streaming.common import read_stream, run_available, stream_dirs
from teamscore.streaming.match_state import Touched, boards_so_far


def live_rescore_stream(spark: SparkSession, path: str, checkpoint: str | None = None,
                        sink: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Republish corrections after each batch of score rows; returns the
    published rows once everything available has been read."""
    checkpoint, sink = stream_dirs(spark, "live_rescore_stream", path, checkpoint, sink)
    base = read_tables(spark, path)
    valid = ST.valid_settings(base.tournaments)

    def rescore_batch(batch: DataFrame, batch_id: int) -> None:
        merge_runs(spark, sink)
        touched = Touched(batch, base.matches, batch_id, MATCH_KEY)
        boards = boards_so_far(spark, sink, batch, touched)
        t = base.with_(matches=touched.of(base.matches))
        scored = rescored_matches(t, touched.of(t.ledger), valid, boards=B.with_flags(boards))
        publish(spark, sink, {"boards": boards, "published": archive_rows(scored)}, touched.keys, batch_id)

    scores = read_stream(spark, path, "scores", files_per_batch)
    run_available(scores.writeStream.foreachBatch(rescore_batch), checkpoint)
    if read_published(spark, sink, "published") is None:  # no score row so far
        rescore_batch(spark.createDataFrame([], SCORES), 0)
    return read_published(spark, sink, "published").select(*ARCHIVE_COLUMNS)
