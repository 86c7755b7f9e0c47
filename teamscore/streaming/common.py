"""Shared plumbing of the streaming jobs: sources, folders and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teamscore.sources.publish import output_root, source_tag
from teamscore.sources.schemas import SCHEMAS


def stream_location(path: str, name: str) -> str:
    """Location pattern of table ``name`` for a file stream source.

    A table may be one Parquet file or a folder of files; the pattern matches
    exactly ``<name>.parquet`` in both cases (a file stream needs a pattern to
    read a single file).
    """
    return f"{path.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_stream(spark: SparkSession, path: str, name: str,
                files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` as a stream of its files in arrival order, with its schema.

    A micro-batch takes ``BATCH_BYTES`` of files, or ``files_per_batch`` when given.
    """
    r = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    else:
        r = r.option("maxBytesPerTrigger", BATCH_BYTES)
    return r.parquet(stream_location(path, name))


def stream_dirs(spark: SparkSession, job: str, path: str,
                checkpoint: str | None = None, sink: str | None = None) -> tuple[str, str]:
    """Checkpoint folder and sink folder of ``job`` reading the archive at
    ``path``. The sink defaults to a folder under the output root tagged with
    the input location; the checkpoint defaults to a folder inside the sink, so
    progress and the rows it accounts for always move together."""
    sink = sink or f"{output_root(spark, path)}/streams/{job}-{source_tag(path)}"
    return checkpoint or f"{sink}/_checkpoint", sink


# Bytes of the input table read per micro-batch: large enough to amortise the per-batch work, such as
# reading the matches and what was published before, however small the files of a long backlog are.
BATCH_BYTES = 1 << 30
# Files per micro-batch where late edits are dropped between batches, so that they must not grow long.
FILES_PER_BATCH = 64

def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available now, in as many
    micro-batches as the source yields, and wait for it to finish."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
