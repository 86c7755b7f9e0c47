"""Ordered scans within a key that still spread a very large key over many tasks.

A window partitioned by a key puts all rows of one key in one task, which is right for
keys of usual size. The rows of keys with more than ``LONG`` rows
are instead range-partitioned on the key *and* the ordering columns, so a key with
millions of rows is cut into consecutive slices held by different tasks. Each
slice is scanned locally; a small table with one row per (key, slice) then carries
running totals and the last row of each slice over to the next slice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teamscore.sources.publish import cut_lineage

SLICE = "_slice"

# Keys with more rows than this are scanned in slices.
LONG = 1_000_000


def _scanned(df: DataFrame, keys: list[str], whole: Callable[[DataFrame], DataFrame],
             in_slices: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows with a key, scanned ``whole`` or ``in_slices`` by the number of rows of their key. They are
    materialised first, so that counting and slicing do not compute them again."""
    rows = cut_lineage(df.dropna(subset=keys))
    long = cut_lineage(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
                       .where(F.col("_rows") > LONG).select(*keys))
    if long.isEmpty():
        return whole(rows)
    return whole(rows.join(long, keys, "left_anti").select(*df.columns)).unionByName(
        in_slices(rows.join(long, keys, "left_semi").select(*df.columns)))


def sliced(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Rows range-partitioned on ``keys + order`` with ``_slice``, the task that
    holds them; slices of one key are consecutive in the ordering.

    The slice a row lands in depends on the sampled range bounds, so the sliced
    rows are materialised once in the shared checkpoint folder: the local scan
    and the per-slice totals then read the very same assignment, also when a
    task is retried."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(df.repartitionByRange(tasks, *keys, *order)
                       .withColumn(SLICE, F.spark_partition_id()))


def running_sums(df: DataFrame, keys: list[str], order: list[str],
                 values: list[str]) -> DataFrame:
    """Adds, per value column ``v``, ``v_sum`` (sum of ``v`` over this and all
    earlier rows of the key) and ``v_nulls`` (how many of them were NULL)."""
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return _scanned(df, keys, lambda rows: rows.select(
        "*", *[F.coalesce(F.sum(v).over(so_far), F.lit(0.0)).alias(f"{v}_sum") for v in values],
        *[F.count(F.when(F.col(v).isNull(), 1)).over(so_far).alias(f"{v}_nulls") for v in values]),
        lambda rows: _sliced_sums(rows, keys, order, values))


def _sliced_sums(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    s = sliced(df, keys, order)
    local = Window.partitionBy(*keys, SLICE).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    scanned = s.select("*", *[F.sum(v).over(local).alias(f"_{v}_sum") for v in values],
                       *[F.count(F.when(F.col(v).isNull(), 1)).over(local).alias(f"_{v}_nulls")
                         for v in values])
    totals = s.groupBy(*keys, SLICE).agg(
        *[F.sum(v).alias(f"_{v}_tsum") for v in values],
        *[F.count(F.when(F.col(v).isNull(), 1)).alias(f"_{v}_tnulls") for v in values])
    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, SLICE,
                            *[F.coalesce(F.sum(f"_{v}_tsum").over(before), F.lit(0.0))
                              .alias(f"_{v}_off") for v in values],
                            *[F.coalesce(F.sum(f"_{v}_tnulls").over(before), F.lit(0))
                              .alias(f"_{v}_offn") for v in values])
    out = scanned.join(offsets, keys + [SLICE])
    cols = [c for c in df.columns]
    return out.select(
        *cols,
        *[(F.coalesce(F.col(f"_{v}_sum"), F.lit(0.0)) + F.col(f"_{v}_off")).alias(f"{v}_sum")
          for v in values],
        *[(F.col(f"_{v}_nulls") + F.col(f"_{v}_offn")).alias(f"{v}_nulls") for v in values])


def previous_row(df: DataFrame, keys: list[str], order: list[str],
                 values: list[str]) -> DataFrame:
    """Adds ``prev_<v>`` for each value column: its value in the key's previous
    row by ``order``, NULL on the key's first row; ``has_prev`` tells which."""
    ordered = Window.partitionBy(*keys).orderBy(*order)
    return _scanned(df, keys, lambda rows: rows.select(
        "*", (F.row_number().over(ordered) > 1).alias("has_prev"),
        *[F.lag(v).over(ordered).alias(f"prev_{v}") for v in values]),
        lambda rows: _sliced_previous(rows, keys, order, values))


def _sliced_previous(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    s = sliced(df, keys, order)
    local = Window.partitionBy(*keys, SLICE).orderBy(*order)
    scanned = s.select("*", F.row_number().over(local).alias("_k"),
                       *[F.lag(v).over(local).alias(f"_lag_{v}") for v in values])
    ordering: Column = F.struct(*order)
    last = s.groupBy(*keys, SLICE).agg(
        F.max_by(F.struct(*values), ordering).alias("_last"))
    prev_slice = Window.partitionBy(*keys).orderBy(SLICE)
    carried = last.select(*keys, SLICE, F.lag("_last").over(prev_slice).alias("_carried"))
    out = scanned.join(carried, keys + [SLICE])
    first = F.col("_k") == 1
    return out.select(
        *df.columns,
        (~first | F.col("_carried").isNotNull()).alias("has_prev"),
        *[F.when(first, F.col("_carried").getField(v)).otherwise(F.col(f"_lag_{v}"))
          .alias(f"prev_{v}") for v in values])
