"""Audit and progress reports for tournament directors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamscore.operators import boards as B
from teamscore.operators import ledger as L
from teamscore.operators import matches as M
from teamscore.operators import segments as S
from teamscore.operators import settings as ST
from teamscore.operators.ordered import previous_row, running_sums
from teamscore.sources.publish import cut_lineage, output_root, publish
from teamscore.sources.schemas import MATCH_KEY
from teamscore.sources.tables import read_table, read_tables


def _scores(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "scores")


def _valid(spark: SparkSession, path: str) -> DataFrame:
    return ST.valid_settings(read_table(spark, path, "tournaments"))


def ten_point_boards(spark: SparkSession, path: str) -> DataFrame:
    """Boards won by exactly ten points, which the method counts as ties."""
    return B.ten_point_boards(B.paired_boards(_scores(spark, path)), _valid(spark, path))


def odd_difference_boards(spark: SparkSession, path: str) -> DataFrame:
    """Paired boards whose rooms differ by one to nine points."""
    return B.odd_difference_boards(B.paired_boards(_scores(spark, path)), _valid(spark, path))


def threshold_edges(spark: SparkSession, path: str) -> DataFrame:
    """Segments whose balance lead sits exactly on a band edge."""
    segs = S.segment_scores(B.entered_boards(_scores(spark, path)))
    return S.threshold_edges(segs, _valid(spark, path))


def band_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per tournament, how its scored segments fall into the balance bands."""
    segs = S.segment_scores(B.entered_boards(_scores(spark, path)))
    return S.band_summary(segs, _valid(spark, path))


def segment_size_mismatch(spark: SparkSession, path: str) -> DataFrame:
    """Segments whose board count differs from the configured one."""
    return S.segment_size_mismatch(_scores(spark, path), _valid(spark, path))


def score_anomalies(spark: SparkSession, path: str) -> DataFrame:
    """Board-by-board faults of the score entries. The rows of boards that
    cannot be scored are published aside as the ``quarantine`` table."""
    scores = _scores(spark, path)
    anomalies = cut_lineage(B.score_anomalies(scores))
    publish(spark, output_root(spark, path), {"quarantine": B.quarantined_scores(scores, anomalies)})
    return anomalies


def quarantine_scores(spark: SparkSession, path: str) -> DataFrame:
    """Score rows, repeats included, of boards that cannot be scored as entered:
    more than two entered rows, both entered rows in one room, or a row in an
    unknown room. Directors fix these before the next rescoring run."""
    scores = _scores(spark, path)
    return B.quarantined_scores(scores, B.score_anomalies(scores))


def _match_progress(boards: DataFrame) -> DataFrame:
    """Per match with score rows: segments seen, paired boards, and the fewest
    paired boards of any of its segments."""
    return (M.segment_rows(boards).groupBy(*MATCH_KEY).agg(
        F.count(F.lit(1)).alias("segments"),
        F.sum("paired").cast("long").alias("paired"),
        F.min("paired").alias("min_paired")))


def unfinished_matches(spark: SparkSession, path: str) -> DataFrame:
    """Started matches with boards not yet paired."""
    progress = _match_progress(B.entered_boards(_scores(spark, path), all_rows=True)).join(
        _valid(spark, path).select("tourn", "n"), "tourn")
    expected = (F.col("n") * F.col("segments")).cast("long")
    return (progress.select(*MATCH_KEY, "segments", expected.alias("expected"), "paired",
                            (expected - F.col("paired")).alias("missing"))
            .where(F.col("missing") > 0))


def round_progress_from(boards: DataFrame, matches: DataFrame, valid: DataFrame) -> DataFrame:
    """Per round of a valid tournament: matches, started and finished ones."""
    progress = _match_progress(boards).select(*MATCH_KEY, F.lit(True).alias("started"),
                                              "min_paired")
    mv = M.distinct_matches(matches.select(*MATCH_KEY)).join(valid.select("tourn", "n"), "tourn")
    j = mv.join(progress, MATCH_KEY, "left")
    finished = F.col("started") & (F.col("min_paired") >= F.col("n"))
    return j.groupBy("tourn", "rnd").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("started"), 1)).alias("started"),
        F.count(F.when(finished, 1)).alias("finished"))


def round_progress(spark: SparkSession, path: str) -> DataFrame:
    """How many matches of each round have started and finished."""
    t = read_tables(spark, path)
    return round_progress_from(B.entered_boards(t.scores, all_rows=True), t.matches, ST.valid_settings(t.tournaments))


# Minutes without an entry in a round that count as a pause in play.
PAUSE = 30


def play_sessions(spark: SparkSession, path: str, pause: int = PAUSE) -> DataFrame:
    """When each round was played: its stretches of score entry, parted by pauses of more than ``pause``
    minutes, with the pause before each in minutes. Late entries count as they were made.

    The entries of a round are scanned in order by as many tasks as they need, so a round with very many is split.
    """
    key, at = ["tourn", "rnd"], F.col("entered_at")
    moments = (_scores(spark, path).where("score is not null").groupBy(*key, "entered_at").agg(F.count("*").alias("entries"))
               .join(_valid(spark, path).select("tourn"), "tourn"))
    waited = F.when(F.col("has_prev"), F.unix_micros(at) - F.unix_micros("prev_entered_at")) / 60_000_000
    begins = previous_row(moments, key, ["entered_at"], ["entered_at"]).withColumn("waited", waited)
    begins = begins.withColumn("begins", F.when(F.coalesce(F.col("waited") <= pause, F.lit(False)), 0.0).otherwise(1.0))
    numbered = running_sums(begins.select(*key, "entered_at", "entries", "waited", "begins"), key, ["entered_at"], ["begins"])
    return numbered.groupBy(*key, F.col("begins_sum").cast("int").alias("session")).agg(
        F.min("entered_at").alias("from_ts"), F.max("entered_at").alias("until_ts"), F.sum("entries").alias("entries"),
        F.max(F.when(F.col("begins") == 1, F.col("waited"))).alias("pause_minutes"))


def matches_without_segment1(spark: SparkSession, path: str) -> DataFrame:
    """Matches with scored segments but no scored segment 1."""
    t = read_tables(spark, path)
    ms = M.match_scores(S.segment_scores(B.entered_boards(t.scores)))
    keys = M.distinct_matches(t.matches.select(*MATCH_KEY))
    return (ms.where((F.col("scored_segments") > 0)
                     & (F.coalesce(F.col("paired1"), F.lit(0)) == 0))
            .join(keys, MATCH_KEY, "left_semi")
            .join(ST.valid_settings(t.tournaments).select("tourn"), "tourn")
            .select(*MATCH_KEY, F.col("scored_segments").cast("long")))


def orphan_scores(spark: SparkSession, path: str) -> DataFrame:
    """Matches with score rows but no row in matches.

    Both tables are counted in one grouping, so no task holds the keys of all matches.
    """
    t = read_tables(spark, path)
    rows = t.scores.select(*MATCH_KEY, "score", F.lit(1).alias("row")).unionByName(
        t.matches.select(*MATCH_KEY, F.lit(True).alias("listed")).dropna(), allowMissingColumns=True)
    per_match = rows.groupBy(*MATCH_KEY).agg(
        F.count("row").alias("score_rows"), F.count("score").alias("entered"), F.count("listed").alias("listed"))
    valid = ST.valid_settings(t.tournaments).select("tourn", F.lit(True).alias("_v"))
    return (per_match.where("listed = 0")
            .join(valid, "tourn", "left")
            .select(*MATCH_KEY, "score_rows", "entered",
                    F.coalesce(F.col("_v"), F.lit(False)).alias("valid")))


def missing_draw_rows(spark: SparkSession, path: str) -> DataFrame:
    """IMP tournaments whose VP scale lacks the zero-difference row."""
    imp = ST.mode_settings(read_table(spark, path, "tournaments"), "imp")
    scale = read_table(spark, path, "tabvp").groupBy("tourn").agg(
        F.count(F.lit(1)).alias("vp_rows"), F.max(F.col("dimp") == 0).alias("_zero"))
    return (imp.join(scale, "tourn", "left")
            .where(~F.coalesce(F.col("_zero"), F.lit(False)))
            .select("tourn", "n",
                    F.coalesce(F.col("vp_rows"), F.lit(0)).cast("long").alias("vp_rows")))


def stale_imp_tournaments(spark: SparkSession, path: str) -> DataFrame:
    """IMP tournaments with score rows still counted in the host's result."""
    imp = ST.mode_settings(read_table(spark, path, "tournaments"), "imp")
    counted = (_scores(spark, path).where(F.col("mecz") != 0)
               .groupBy("tourn").agg(F.count(F.lit(1)).alias("counted_rows"),
                                     F.max("entered_at").alias("last_entry")))
    return counted.join(imp.select("tourn"), "tourn").select("tourn", "counted_rows", "last_entry")


def tournament_summary(spark: SparkSession, path: str) -> DataFrame:
    """Size, completeness, entry period and manual corrections per tournament."""
    t = read_tables(spark, path)
    valid = ST.valid_settings(t.tournaments)
    rows = t.scores.groupBy("tourn").agg(
        F.count(F.lit(1)).alias("score_rows"), F.count("score").alias("entered"),
        F.min("entered_at").alias("first_entry"), F.max("entered_at").alias("last_entry"))
    segs = (S.scored(S.segment_scores(B.entered_boards(t.scores)))
            .groupBy("tourn").agg(F.sum("paired").cast("long").alias("paired"),
                                  F.count(F.lit(1)).alias("segments")))
    matches = (t.matches.select(*MATCH_KEY).distinct().groupBy("tourn")
               .agg(F.count(F.lit(1)).alias("matches")))
    manual = (t.changes.where(L.is_manual()).select("tourn", "change_id").distinct()
              .groupBy("tourn").agg(F.count(F.lit(1)).alias("manual_changes")))
    out = (valid.join(matches, "tourn", "left").join(rows, "tourn", "left")
           .join(segs, "tourn", "left").join(manual, "tourn", "left"))

    def n0(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return out.select("tourn", "mode", "n", n0("matches"), n0("score_rows"), n0("entered"),
                      n0("paired"), n0("segments"), n0("manual_changes"),
                      "first_entry", "last_entry")
