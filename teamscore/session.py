"""A SparkSession configured for the scoring jobs.

On a cluster, pass the cluster's own settings; the defaults here only pin what
the jobs rely on: UTC timestamps, adaptive execution (runtime broadcast of small
sides, partition coalescing and skew-join splitting), a disk-backed state store
for streams and no web UI. Size ``spark.sql.shuffle.partitions`` to the data
(about 200 MB of shuffle per partition); it is also the number of write tasks of
published tables.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A join on the tournament alone must not decide how its boards and matches are
    # dealt out: one league can hold a tenth of all rows.
    "spark.sql.requireAllClusterKeysForDistribution": "true",
    # Stream state (seen change ids, per-match sums) can outgrow memory; RocksDB
    # keeps it on local disk with only a cache in memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "teamscore",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above, overridden by ``conf``."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()
