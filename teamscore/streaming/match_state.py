"""What the live streams remember between batches.

A stream keeps small published tables of its own, such as the counts of every board seen so far. A
batch reads only what it touches there, adds its rows and publishes the result in place of the old, so its cost follows
the matches it changes and not the length of the stream. Each run carries the number of its batch: a batch
that is repeated after a failure starts from what was there before it, and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamscore.operators import boards as B
from teamscore.sources.publish import cut_lineage, publish, read_published
from teamscore.sources.schemas import MATCH_KEY

# Up to so many tournaments are named in the filters of a batch's reads; beyond, the reads scan all.
LISTED = 1000


class Touched:
    """The keys that a batch changes: whole matches, or only their first columns.

    The first batch touches everything in ``matches``, so that what has no row yet is published too.
    """

    def __init__(self, rows: DataFrame, matches: DataFrame, batch_id: int, keys: list[str]):
        found = rows.select(*keys)
        if batch_id == 0:
            found = found.unionByName(matches.select(*keys))
        self.keys = cut_lineage(found.distinct())
        self.batch_id = batch_id
        tourns = [r["tourn"] for r in self.keys.select("tourn").distinct().limit(LISTED + 1).collect()]
        self.tourns = tourns if len(tourns) <= LISTED else None

    def of(self, df: DataFrame) -> DataFrame:
        """The rows of ``df`` that belong to a touched key."""
        if self.tourns is not None:
            df = df.where(F.col("tourn").isin(self.tourns))
        return df.join(self.keys, self.keys.columns, "left_semi")

    def before(self, spark: SparkSession, root: str, name: str) -> DataFrame | None:
        """What the stream knew of the touched keys before this batch."""
        old = read_published(spark, root, name, self.batch_id, self.tourns)
        return None if old is None else self.of(old)


def boards_so_far(spark: SparkSession, root: str, scores: DataFrame, touched: Touched) -> DataFrame:
    """Counts of every touched board over all score rows up to this batch."""
    counts, old = B.board_counts(scores), touched.before(spark, root, "boards")
    return cut_lineage(counts if old is None else B.merge_counts(counts.unionByName(old)))


def first_deliveries(spark: SparkSession, root: str, edits: DataFrame, batch_id: int) -> DataFrame:
    """The edits that no earlier batch has brought, each once, however late a replay comes.

    What is remembered of an edit is one bit: ids are numbered as they are given out, so a
    bitmap of 4 KB stands for 32,768 of them.
    """
    new = cut_lineage(edits.dropDuplicates(["change_id"]).withColumns({
        "block": F.bitmap_bucket_number("change_id"), "bit": F.bitmap_bit_position("change_id")}))
    seen = read_published(spark, root, "seen", batch_id)
    if seen is not None:
        blocks = [r["block"] for r in new.select("block").distinct().limit(LISTED + 1).collect()]
        if len(blocks) <= LISTED:
            seen = seen.where(F.col("block").isin(blocks))
        byte = F.conv(F.hex(F.expr("substring(bits, cast(bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
        known = F.expr("shiftright(byte, cast(bit % 8 as int)) & 1") == 1
        new = cut_lineage(new.join(seen, "block", "left").withColumn("byte", byte)
                          .where(~F.coalesce(known, F.lit(False))).drop("bits", "byte"))
    marks = new.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    if seen is not None:
        marks = marks.unionByName(seen).groupBy("block").agg(F.bitmap_or_agg("bits").alias("bits"))
    marks = cut_lineage(marks)
    publish(spark, root, {"seen": marks}, marks.select("block"), batch_id)
    return new.drop("block", "bit")


# Sums of the deltas of a match's edits, and how many of them were NULL.
TOTALS = ["h_sum", "v_sum", "h_nulls", "v_nulls"]


def edit_totals(deltas: DataFrame) -> DataFrame:
    """Per match: the sum of the deltas per side and how many were NULL."""
    return deltas.groupBy(*MATCH_KEY).agg(
        *[F.sum(f"{s}_delta").alias(f"{s}_sum") for s in "hv"],
        *[F.count(F.when(F.col(f"{s}_delta").isNull(), 1)).alias(f"{s}_nulls") for s in "hv"])


def totals_so_far(spark: SparkSession, root: str, deltas: DataFrame, touched: Touched) -> DataFrame:
    """Totals of every touched match over all its edits up to this batch."""
    totals, old = edit_totals(deltas), touched.before(spark, root, "totals")
    if old is not None:
        totals = totals.unionByName(old).groupBy(*MATCH_KEY).agg(*[F.sum(c).alias(c) for c in TOTALS])
    return cut_lineage(totals)
