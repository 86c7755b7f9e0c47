"""Round progress kept current while score entries stream in.

Each batch adds its rows to the counts of their boards, then counts the matches of every round with
a row in it again and replaces that round's published row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teamscore.operators import boards as B
from teamscore.operators import settings as ST
from teamscore.plans.audits import round_progress_from
from teamscore.sources.publish import merge_runs, publish, read_published
from teamscore.sources.schemas import SCORES
from teamscore.sources.tables import read_tables
from teamscore.streaming.common import read_stream, run_available, stream_dirs
from teamscore.streaming.match_state import Touched, boards_so_far


def round_progress_stream(spark: SparkSession, path: str, checkpoint: str | None = None,
                          sink: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Keep per-round progress current from streamed score rows; returns the
    published progress once everything available has been read."""
    checkpoint, sink = stream_dirs(spark, "round_progress_stream", path, checkpoint, sink)
    base = read_tables(spark, path)
    valid = ST.valid_settings(base.tournaments)

    def progress_batch(batch: DataFrame, batch_id: int) -> None:
        merge_runs(spark, sink)
        touched = Touched(batch, base.matches, batch_id, ["tourn", "rnd"])
        boards = boards_so_far(spark, sink, batch, touched)
        rows = round_progress_from(B.with_flags(boards), touched.of(base.matches), valid)
        publish(spark, sink, {"boards": boards, "published": rows}, touched.keys, batch_id)

    scores = read_stream(spark, path, "scores", files_per_batch)
    run_available(scores.writeStream.foreachBatch(progress_batch), checkpoint)
    if read_published(spark, sink, "published") is None:  # no score row so far
        progress_batch(spark.createDataFrame([], SCORES), 0)
    return read_published(spark, sink, "published").select("tourn", "rnd", "matches", "started", "finished")
